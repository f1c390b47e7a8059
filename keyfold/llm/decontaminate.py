"""Benchmark items that leaked into training documents, also as edited copies.

An edited copy that scores high enough keeps many pairs of neighbouring words, at most one
word apart: otherwise its edits would cost more than its matches earn. So of an item's pairs,
the most common ones can be left out, and every copy still has some of the rare ones, which
are the seeds. Where several seeds of an item stand together, it is aligned with the words
around them (Smith-Waterman), and the score decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.staging import Shared

# Items of fewer words are searched for as whole texts only.
SHORTEST = 3
# Seeds that every copy keeps at least.
SEEDS = 2
MATCH, MISMATCH, GAP = 2, -1, -1
# More than any text has words.
SPAN = 1 << 40
# Text of the benchmark items searched for at once, in bytes; more are searched in turns.
HELD_BYTES = 64 * 1024 * 1024
# White space and signs separate words.
SPLIT = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode(errors="replace").translate(SPLIT).split()


@dataclass
class Items:
    """Benchmark items as word numbers, and where their seeds stand in them."""

    ids: list
    words: dict[bytes, int]
    texts: list[np.ndarray]
    seeds: np.ndarray  # sorted; item and place follow
    item: np.ndarray
    place: np.ndarray
    needed: np.ndarray  # seeds that a copy of each item keeps
    short: dict[tuple[bytes, ...], list[int]]

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Word numbers of a text, -1 for words that no item has."""
        return np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))

    def pairs(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One number for each two words that are neighbours or have one word between them, and their places."""
        both = [(numbers[:-apart], numbers[apart:]) for apart in (1, 2)]
        found = [np.where((a < 0) | (b < 0), -1, a * len(self.words) + b) for a, b in both]
        return np.concatenate(found), np.concatenate([np.arange(len(part)) for part in found])


def index_items(ids: list, texts: list[str | None], least: float) -> Items:
    split, words, short = [words_of(text) for text in texts], {}, {}
    numbers = [np.array([words.setdefault(word, len(words)) for word in text], dtype=np.int64) for text in split]
    for k, text in enumerate(split):
        if 0 < len(text) < SHORTEST:
            short.setdefault(tuple(text), []).append(k)
    none = np.zeros(0, np.int64)
    items = Items(ids, words, numbers, none, none, none, none, short)
    found = [items.pairs(own) if len(own) >= SHORTEST else (none, none) for own in numbers]
    item = np.repeat(np.arange(len(found)), [len(pairs) for pairs, _ in found])
    seeds, place = (np.concatenate([none, *side]) for side in zip(*found, strict=True)) if found else (none, none)
    _, own, times = np.unique(seeds, return_inverse=True, return_counts=True)
    # With m matches, a score of least * 2n leaves at most 2m - 2 * least * n edits, so at least
    # least * n - 1 of the m - 1 stretches between matches have one edit or none.
    kept = np.maximum(1, np.ceil(least * np.array([len(text) for text in numbers], dtype=np.float64) - 1)).astype(np.int64)
    items.needed = np.minimum(SEEDS, kept)
    order = np.lexsort((-times[own], item))
    rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
    order = order[rank >= (kept - items.needed)[item[order]]]
    order = order[np.argsort(seeds[order], kind="stable")]
    items.seeds, items.item, items.place = seeds[order], item[order], place[order]
    return items


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Best local alignment score, and where it ends in ``text``."""
    steps = np.arange(len(text) + 1) * -GAP
    row, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new + steps) - steps
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
    return best, end


def most_added(length: int | np.ndarray, least: float) -> np.ndarray:
    """Words that a copy may have besides an item's own and still reach ``least``."""
    return np.int64(np.ceil(2 * (1 - least) * np.asarray(length)))


def copies(item: np.ndarray, text: np.ndarray, least: float) -> Iterator[tuple[int, int, int]]:
    """(score, start, end) of each copy of ``item`` in ``text``; copies don't overlap."""
    needed, longest = least * MATCH * len(item), len(item) + most_added(len(item), least)
    parts = [(0, len(text))]
    while parts:
        low, high = parts.pop()
        # A copy that starts in the first half of a piece ends in it.
        stop = min(high, low + 2 * longest)
        piece = text[low:stop]
        # No alignment matches more words than the item and the piece share.
        shared = min(np.isin(item, piece).sum(), np.isin(piece, item).sum())
        score, end = align(item, piece) if shared >= least * len(item) else (0, 0)
        if score < needed or not score:
            if stop < high:
                parts.append((low + longest, high))
            continue
        start = end - align(item[::-1], piece[:end][::-1])[1]
        if start >= longest and stop < high:
            parts += [(low + start, high), (low, low + start)]
            continue
        yield score, low + start, low + end
        parts += [(low + end, high), (low, low + start)]


def leaks(items: Items, words: list[bytes], least: float) -> Iterator[tuple[int, float, int, int]]:
    """(item, score, start, end) of items whose alignment reaches ``least`` of a full match."""
    for item in items.short.get(tuple(words), ()) if len(words) < SHORTEST else ():
        yield item, 1.0, 0, len(words)
    if len(words) < 2 or not len(items.seeds):
        return
    text = items.numbers(words)
    pairs, at = items.pairs(text)
    known = pairs >= 0
    pairs, at = pairs[known], at[known]
    first = np.searchsorted(items.seeds, pairs)
    counts = np.searchsorted(items.seeds, pairs, side="right") - first
    at = np.repeat(at, counts)
    hit = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    starts = at - items.place[hit]
    order = np.lexsort((starts, items.item[hit]))
    item, starts = items.item[hit][order], starts[order]
    lengths = np.array([len(own) for own in items.texts], dtype=np.int64)[item]
    added = most_added(lengths, least)
    # Seeds of one copy start within its added words of each other.
    near = np.searchsorted(item * SPAN + starts, item * SPAN + starts + added, side="right") - np.arange(len(item))
    enough = near >= items.needed[item]
    # All seeds near enough to one that starts a full set belong to it.
    covered = np.zeros(len(item) + 1, np.int64)
    np.add.at(covered, np.flatnonzero(enough), 1)
    np.add.at(covered, (np.arange(len(item)) + near)[enough], -1)
    held = np.cumsum(covered)[:-1] > 0
    item, starts, lengths, added = item[held], starts[held], lengths[held], added[held]
    # Windows that overlap are searched as one, so no copy is found twice.
    cut = np.flatnonzero((np.diff(item) != 0) | (np.diff(starts) > (lengths + 2 * added)[1:])) + 1
    for part in np.split(np.arange(len(item)), cut) if len(item) else []:
        own, more = items.texts[item[part[0]]], added[part[0]]
        low = max(0, starts[part[0]] - more)
        for score, start, end in copies(own, text[low : starts[part[-1]] + len(own) + more], least):
            yield int(item[part[0]]), score / (MATCH * len(own)), int(low + start), int(low + end)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """(id, item, score, start_word, end_word) for each benchmark item found in a document.

    ``score`` is the alignment's score as a part of a full match, at least ``least``.
    Copies that an item has several times in a document give a row each. Items of fewer than
    three words are found only where they are the whole text. Null and empty texts hold no
    item, and repeated rows or items are reported each. Other columns are ignored.
    """
    spark, found = docs.sparkSession, None
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    rows = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = max(1, -(-size // HELD_BYTES))
    for turn in range(turns):
        own = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(turns)) == turn).orderBy("item", "text").toPandas()
        shared = Shared(spark, index_items(own["item"].tolist(), own["text"].tolist(), least))

        def search(batches, shared=shared):
            items = shared.value
            for batch in batches:
                held = [
                    (doc, items.ids[item], *found)
                    for doc, text in zip(batch["id"], batch["text"], strict=True)
                    for item, *found in leaks(items, words_of(text), least)
                ]
                yield pd.DataFrame(held, columns=["id", "item", "score", "start_word", "end_word"])

        here = texts.mapInPandas(search, "id string, item string, score double, start_word long, end_word long")
        found = here if found is None else found.union(here)
    named = F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), F.col("item").cast(benchmark.schema[item_col].dataType).alias(item_col)
    return found.select(*named, "score", "start_word", "end_word")


def drop_leaking(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, text_col: str = "text", **columns: str) -> DataFrame:
    """Rows of ``docs`` in which no benchmark item is found; all columns are kept.

    Texts are told apart by their hash, so null and repeated ids do no harm.
    """
    of_text = F.xxhash64(F.col(text_col))
    hashed = docs.select(of_text.alias("of_text"), F.col(text_col).alias("text"))
    found = find_leaks(hashed, benchmark, least, id_col="of_text", **columns).select("of_text").distinct()
    return docs.join(found, of_text == found["of_text"], "left_anti")
