"""Packing token sequences of documents into as few training sequences as possible.

Only the number of pieces of each length matters for a packing, and there are at most
``capacity`` lengths. So the packing is planned on these counts, at the same cost for
any corpus, and pieces then look up their place by length and rank. The plan is a
linear grouping scheme: large lengths are cut into groups of equal size and rounded up
to the group's largest, full configurations of these few sizes are chosen, the real
lengths take their places, and small pieces go where they fit best.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from itertools import chain
from struct import pack

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyfold.llm.staging import given_id, held_id, staged, task_count

PIECES = "id long, piece int, start long, length long, ids_crc32 long"
# Words whose ids a task remembers.
WORDS_HELD = 600_000
# A length is large from this part of the capacity on; large lengths form so many groups.
LARGE, GROUPS = 1 / 4, 12
# A word of Latin letters and the signs after it, which the tokenizer always separates.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!#$%&()*+,\-./:;=?@\[\]^_`{}~]*)")
# Byte-level vocabularies write printable bytes as themselves, and the others from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_SIGNS = {byte: 0x100 + n for n, byte in enumerate(sorted({*range(0x100)} - PRINTABLE))}


class WordEncoder:
    """Token ids of texts for lower-case byte-level tokenizers that never join what blanks separate.

    Words recur, so the ids of each are kept as little-endian 32-bit numbers. Plain words
    need no normalising and go to the tokenizer's model directly.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    def part(self, text: str) -> bytes:
        """Ids of lower-case Latin letters, or of signs."""
        if (ids := self.parts.get(text)) is None:
            spelled = text if text.isascii() else text.encode().decode("latin-1").translate(BYTE_SIGNS)
            found = [token.id for token in self.model.tokenize(spelled)]
            ids = self.parts[text] = pack(f"<{len(found)}I", *found)
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > WORDS_HELD:
            self.known, self.parts = {}, {"": b""}
        known, part, other = self.known, self.part, []
        split = [text.replace("\n", " ").split(" ") for text in texts]
        for word in set(chain.from_iterable(split)).difference(known):
            if plain := PLAIN.fullmatch(word):
                letters, signs = plain.groups()
                known[word] = part(letters.lower()) + part(signs)
            else:
                other.append(word)
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            known[word] = pack(f"<{len(found.ids)}I", *found.ids)
        return [b"".join([known[word] for word in words]) for words in split]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of each document's ids, which end with ``end_id``; longer ones are cut at ``capacity``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches):
        encoder = WordEncoder(tokenizer.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, rows = batch.iloc[at : at + 256], []
                for doc, ids in zip(part["id"], encoder.encode(part["text"].tolist()), strict=True):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start : start + 4 * capacity]
                        rows.append((doc, piece, start // 4, len(own) // 4, zlib.crc32(own)))
                yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(held_id(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.mapInPandas(cut, PIECES)


class Plan:
    """Which places the pieces of each length take.

    Sequences with the same room left are kept as ranges of numbers. A run says that
    pieces ``rank .. rank+count-1`` of a length go to sequences ``sequence ..`` at ``offset``.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self.used: dict[int, int] = defaultdict(int)
        self.free: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.rooms: list[int] = []
        self.runs: list[tuple[int, int, int, int, int]] = []

    def open(self, count: int) -> tuple[int, int, int]:
        self.sequences += count
        return self.sequences - count, count, self.capacity

    def put(self, first: int, count: int, room: int, length: int) -> tuple[int, int, int]:
        self.runs.append((length, self.used[length], count, first, self.capacity - room))
        self.used[length] += count
        return first, count, room - length

    def leave(self, first: int, count: int, room: int) -> None:
        if room:
            if not self.free[room]:
                insort(self.rooms, room)
            self.free[room].append((first, count))

    def best_fit(self, length: int, count: int) -> None:
        while count:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                self.leave(*self.put(*self.open(fit := self._new(length, count)), length))
                count -= fit
                continue
            room = self.rooms[at]
            first, there = self.free[room].pop()
            if not self.free[room]:
                self.rooms.pop(at)
            fit = min(there, count)
            if there > fit:
                self.leave(first + fit, there - fit, room)
            self.leave(*self.put(first, fit, room, length))
            count -= fit

    def _new(self, length: int, count: int) -> int:
        """Sequences that ``count`` more pieces of this length need."""
        return -(-count // (self.capacity // length))


def fullest(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each size to take, at most ``left``, to fill the capacity best."""
    last = {0: (0, -1)}  # sum -> (sum before, size taken)
    for k, size in enumerate(sizes):
        for total in sorted(last):
            for times in range(1, left[k] + 1):
                reached = total + times * size
                if reached > capacity or reached in last:
                    break
                last[reached] = (reached - size, k)
    taken, total = [0] * len(sizes), max(last)
    while total:
        total, k = last[total]
        taken[k] += 1
    return taken


def plan_packing(counts: dict[int, int], capacity: int) -> Plan:
    """Pack ``counts[length]`` pieces of each length into sequences of ``capacity``."""
    plan = Plan(capacity)
    large = [(length, counts[length]) for length in sorted(counts, reverse=True) if length > capacity * LARGE]
    share = -(-sum(n for _, n in large) // GROUPS)
    groups: list[list[tuple[int, int]]] = []
    room = 0
    for length, n in large:
        while n:
            if not room:
                groups.append([])
                room = share
            fit = min(room, n)
            groups[-1].append((length, fit))
            room, n = room - fit, n - fit
    sizes, left = [group[0][0] for group in groups], [sum(n for _, n in group) for group in groups]
    while any(left):
        taken = fullest(sizes, left, capacity)
        times = min(left[k] // n for k, n in enumerate(taken) if n)
        parts = [plan.open(times)]
        for k in [k for k, n in enumerate(taken) for _ in range(n)]:
            left[k] -= times
            after = []
            while parts:
                first, count, space = parts.pop()
                length, n = groups[k].pop()
                fit = min(count, n)
                after.append(plan.put(first, fit, space, length))
                if count > fit:
                    parts.append((first + fit, count - fit, space))
                if n > fit:
                    groups[k].append((length, n - fit))
            parts = after
        for part in parts:
            plan.leave(*part)
    for length in sorted(counts, reverse=True):
        if length <= capacity * LARGE:
            plan.best_fit(length, counts[length])
    return plan


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id, offset.

    A null or empty text is the end id alone. Repeated rows are packed each. Other
    columns are ignored, and an empty table gives no rows. Within a sequence, pieces
    follow one another from offset 0 without a gap.
    """
    pieces = staged(token_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col), "pieces")
    # One length may hold a third of all pieces, so ranks are counted in parts.
    parts = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(task_count(docs))))
    sizes = parts.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {row.length: row.n for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "part").orderBy("id", "piece", "ids_crc32")
    ranked = parts.withColumn("rank", F.row_number().over(own) - 1).join(sizes, ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before")).drop("part", "before")

    runs = np.array(sorted(plan_packing(counts, capacity).runs), dtype=np.int64).reshape(-1, 5)
    shared = docs.sparkSession.sparkContext.broadcast(runs)

    def place(batches):
        length, rank, _, sequence, offset = shared.value.T
        keys = (length << 48) | rank
        for batch in batches:
            at = np.searchsorted(keys, (batch["length"].to_numpy() << 48) | batch["rank"].to_numpy(), side="right") - 1
            yield batch.drop(columns="rank").assign(sequence_id=sequence[at] + batch["rank"].to_numpy() - rank[at], offset=offset[at])

    columns = ["id", "piece", "start", "length", "ids_crc32"]
    placed = ranked.select(*columns, "rank").mapInPandas(place, f"{PIECES}, sequence_id long, offset long")
    return placed.withColumn("id", given_id("id")).withColumnRenamed("id", id_col)
