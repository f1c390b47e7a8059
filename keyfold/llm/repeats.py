"""Removing passages that repeat from earlier documents, byte for byte.

A byte goes when it lies in a string of ``length`` bytes that also starts in a document
with a smaller id. That is where the longest previous factor, the longest match with an
earlier document, has at least ``length`` bytes. It comes from the suffix order: the
nearest suffixes of smaller documents before and after a suffix are its longest earlier
matches. How much longer than ``length`` they are decides nothing, so suffixes are sorted
by so many bytes only.

Suffixes need sorting only where texts repeat at all. Every string of ``length`` bytes is
keyed by the smallest hash among its short substrings. Equal strings have equal keys, and
neighbours mostly share one. Keys that occur in one document only are left out, and the
rest of the strings are sorted per key bucket.

A passage that most documents hold has the same keys everywhere. So what blocks send to a
bucket meets in groups of blocks first: only the earliest copy within a group goes on to the
next stage, and no task gets more for having more blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.staging import NO_ID, given_id, held_id, staged, task_count

# Bytes of text handled together, and bytes of text per bucket of keys.
BLOCK, BUCKET = 2 << 20, 4 << 20
# Blocks whose finds meet in one task. With more blocks, they are reduced in stages.
TOGETHER = 4096
SHORT = 20
SLICE = 1 << 16
# Parts of eight bytes that strings are first sorted by.
FIRST_PARTS = 2
CODES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15


def joined(x: np.ndarray, y: np.ndarray, step: int) -> np.ndarray:
    """Hashes of the substrings in ``x`` followed, ``step`` bytes on, by those in ``y``."""
    return x[: len(y)] * np.uint64(pow(BASE, step, 2**64)) + y


def keys_of(data: np.ndarray, length: int) -> np.ndarray:
    """The key of the string of ``length`` bytes at each place of ``data``."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    out = np.empty(len(data) - length + 1, np.uint64)
    for start in range(0, len(out), SLICE):
        one = CODES[data[start : start + SLICE + length - 1]]
        two = joined(one, one[1:], 1)
        four = joined(two, two[2:], 2)
        eight = joined(four, four[4:], 4)
        hashes = joined(joined(eight, eight[8:], 8), four[16:], 4)
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        least, width, wanted = hashes, 1, length - SHORT + 1
        while width < wanted:
            step = min(width, wanted - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        out[start : start + SLICE] = least[: SLICE]
    return out


def suffix_order(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Order of strings given by their parts, and where in it a new string begins.

    Most strings here are repeated ones, which are in order once the first parts are. Only
    groups in which later parts differ are sorted by all parts.
    """
    order = np.lexsort(parts[FIRST_PARTS - 1 :: -1])

    def differs(some: list[np.ndarray]) -> np.ndarray:
        new = np.zeros(len(order), bool)
        for part in some:
            own = part[order]
            new[1:] |= own[1:] != own[:-1]
        return new

    new, later = differs(parts[:FIRST_PARTS]), differs(parts[FIRST_PARTS:])
    group = np.cumsum(new)
    mixed = np.zeros(group[-1] + 1, bool)
    mixed[group[later & ~new]] = True
    at = np.flatnonzero(mixed[group])
    order[at] = order[at][np.lexsort([part[order[at]] for part in parts[:FIRST_PARTS - 1 : -1]] + [group[at]])]
    return order, new | differs(parts[FIRST_PARTS:])


def previous_smaller(docs: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Place of the nearest smaller document before each one in its run, or -1."""
    nearest = np.arange(len(docs)) - 1
    nearest[np.flatnonzero(np.diff(run, prepend=run[:1] - 1))] = -1
    left = np.flatnonzero(nearest >= 0)
    while len(left := left[docs[nearest[left]] >= docs[left]]):
        # What lies between a place and its nearest one is not smaller, so it can be passed over.
        nearest[left] = nearest[nearest[left]]
        left = left[nearest[left] >= 0]
    return nearest


def repeats_earlier(data: np.ndarray, starts: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """For each start: whether its longest previous factor has ``length`` bytes or more.

    In suffix order, those that agree in ``length`` bytes form a run. The longest match
    with a smaller document is the nearest such suffix before or after, so it is long
    enough if one of them stands in the same run.
    """
    if not len(starts):
        return np.zeros(0, bool)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))  # eight bytes from every place
    parts = []
    for at in range(0, length, 8):
        part = eights[starts + at].astype(np.uint64)
        parts.append(part >> np.uint64(8 * max(0, at + 8 - length)))
    order, new = suffix_order(parts)
    run, own = np.cumsum(new), docs[order]
    before, after = previous_smaller(own, run), previous_smaller(own[::-1], -run[::-1])[::-1]
    found = np.empty(len(order), bool)
    found[order] = (before >= 0) | (after >= 0)
    return found


def ranges(places: np.ndarray) -> np.ndarray:
    """Sorted places as rows (first, number of places in a row)."""
    cut = np.flatnonzero(np.diff(places) != 1) + 1
    first = np.concatenate([places[:1], places[cut]])
    return np.stack([first, np.diff(np.concatenate([[0], cut, [len(places)]]))[: len(first)]], axis=1).astype("<u4")


def spread(runs: np.ndarray) -> np.ndarray:
    """The places of ``ranges``."""
    first, count = runs[:, 0].astype(np.int64), runs[:, 1].astype(np.int64)
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def packed(data: np.ndarray, starts: np.ndarray, places: np.ndarray, run: np.ndarray, docs: np.ndarray, length: int) -> tuple[bytes, bytes, bytes]:
    """Strings at ``starts`` of ``data``, neighbours together: their places as ranges, documents and bytes.

    ``run`` says for each string which of ``docs`` holds it; strings of different runs stay apart.
    """
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (np.diff(run) != 0)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    whole = np.stack([starts[first], count + length - 1], axis=1)
    return np.stack([places[first], count], axis=1).astype("<u4").tobytes(), docs[run[first]].astype("<i8").tobytes(), data[spread(whole)].tobytes()


class Block:
    """Some documents' bytes in one array, and the keyed strings in them.

    Strings that would cross from one document into the next are left out.
    """

    def __init__(self, rows: pd.DataFrame, length: int, buckets: int):
        rows = rows.sort_values(["id", "data"], kind="stable", ignore_index=True)
        self.ids = rows["id"].to_numpy("int64")
        self.sizes = rows["data"].map(len).to_numpy("int64")
        self.data = np.frombuffer(b"".join(rows["data"]), np.uint8)
        self.rows, self.length, self.buckets = rows, length, buckets

    def index(self) -> None:
        """Runs of neighbouring strings with one key: first place, number, document, code.

        The upper half of a code is the key's bucket.
        """
        keys, ends = keys_of(self.data, self.length), np.cumsum(self.sizes)
        doc = np.repeat(np.arange(len(ends)), self.sizes)[: len(keys)]
        inside = np.arange(len(keys)) + self.length <= ends[doc]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])
        self.first = np.flatnonzero(new & inside)
        stop = np.flatnonzero(np.concatenate([new[1:] | ~inside[1:], [True]]) & inside) if len(keys) else self.first
        self.count = stop - self.first + 1
        self.doc = self.ids[doc[self.first]] if len(keys) else self.ids[:0]
        mixed = keys[self.first] * np.uint64(0x94D049BB133111EB)
        self.codes = ((mixed >> np.uint64(32)) % np.uint64(self.buckets) << np.uint64(32)) | (mixed & np.uint64(0xFFFFFFFF))
        self.known, self.of = np.unique(self.codes, return_inverse=True)

    def by_bucket(self, codes: np.ndarray):
        """Yield (bucket, slice of the sorted ``codes`` in it)."""
        bucket = codes >> np.uint64(32)
        cut = np.flatnonzero(np.diff(bucket)) + 1
        for start, stop in zip([0, *cut], [*cut, len(codes)], strict=True) if len(codes) else []:
            yield int(bucket[start]), slice(start, stop)


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, spans, kept) for every row of ``docs``.

    ``spans`` lists the removed (start, end) in UTF-8 bytes, ``kept`` is the rest of the
    text as bytes, because a span may end within a character. A null text is empty. A
    null id counts as larger than all others. Rows that repeat an id don't remove
    each other's text. Other columns are ignored.
    """
    if length < SHORT + 8:
        raise ValueError(f"length must be at least {SHORT + 8}")
    data = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    total = docs.select(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks, buckets = max(task_count(docs), total // BLOCK), max(task_count(docs), total // BUCKET)
    texts = docs.select(held_id(id_col).alias("id"), data.alias("data"))
    texts = texts.select(F.pmod(F.xxhash64("id", F.length("data")), F.lit(blocks)).alias("block"), "id", "data")

    def list_keys(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """The block's distinct keys by bucket, and which of them several documents have."""
        (own := Block(rows, length, buckets)).index()
        low, high = np.full(len(own.known), NO_ID), np.full(len(own.known), -NO_ID)
        np.minimum.at(low, own.of, own.doc)
        np.maximum.at(high, own.of, own.doc)
        out = [
            (bucket, key[0], own.known[part].astype("<u4").tobytes(), np.packbits(low[part] < high[part]).tobytes())
            for bucket, part in own.by_bucket(own.known)
        ]
        return pd.DataFrame(out, columns=["bucket", "block", "keys", "several"])

    def several_of(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """All keys of some rows, which of them several documents have, and each row's places among them."""
        keys = [np.frombuffer(x, "<u4") for x in rows["keys"]]
        known, of, seen = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        places = np.split(of, np.cumsum([len(x) for x in keys])[:-1])
        several = seen > 1
        for own, bits in zip(places, rows["several"], strict=True):
            several[own] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=len(own)).astype(bool)
        return known, several, places

    def join_keys(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        known, several, _ = several_of(rows)
        return pd.DataFrame([(*key, known.tobytes(), np.packbits(several).tobytes())], columns=["bucket", "block", "keys", "several"])

    def find_shared(rows: pd.DataFrame) -> pd.DataFrame:
        """For each block, which of its keys in this bucket another document has too."""
        _, several, places = several_of(rows)
        return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "shared": [np.packbits(several[own]).tobytes() for own in places]})

    def hand_down(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        """``find_shared`` for a group of blocks, from what was found for their joined keys."""
        known, _, places = several_of(rows)
        shared = np.unpackbits(np.frombuffer(found["shared"][0], np.uint8), count=len(known))
        return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "shared": [np.packbits(shared[own]).tobytes() for own in places]})

    def pick_strings(key: tuple, rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        """Strings with shared keys, to be judged per bucket.

        Those that repeat within the block are judged here, so a passage that very many
        documents have leaves each block once.
        """
        (own := Block(rows, length, buckets)).index()
        bits = dict(zip(found["bucket"], found["shared"], strict=True))
        shared = [np.unpackbits(np.frombuffer(bits[bucket], np.uint8), count=part.stop - part.start) for bucket, part in own.by_bucket(own.known)]
        chosen = np.flatnonzero(np.concatenate(shared)[own.of]) if shared else np.zeros(0, np.int64)
        starts = spread(np.stack([own.first[chosen], own.count[chosen]], axis=1))
        run = np.repeat(chosen, own.count[chosen])
        again = repeats_earlier(own.data, starts, own.doc[run], length)
        out = [(int(key[0]) % buckets, key[0], ranges(starts[again]).tobytes(), b"", b"")] if again.any() else []
        order = np.flatnonzero(~again)
        order = order[np.argsort(own.codes[run[order]], kind="stable")]
        starts, run = starts[order], run[order]
        for bucket, part in own.by_bucket(own.codes[run]):
            out.append((bucket, key[0], *packed(own.data, starts[part], starts[part], run[part], own.doc, length)))
        return pd.DataFrame(out, columns=["bucket", "block", "runs", "docs", "data"])

    def judge(rows: pd.DataFrame, last: bool) -> pd.DataFrame:
        """Settle the places whose string starts in an earlier document of these rows; pass on the others, if any stage follows."""
        done, rows = rows[rows["data"] == b""], rows[rows["data"] != b""]
        if not len(rows):
            return done
        runs = [np.frombuffer(x, "<u4").reshape(-1, 2) for x in rows["runs"]]
        every = np.concatenate(runs).astype(np.int64)
        here = np.cumsum(every[:, 1] + length - 1) - every[:, 1] - length + 1
        starts = spread(np.stack([here, every[:, 1]], axis=1))
        places, run = spread(every), np.repeat(np.arange(len(every)), every[:, 1])
        docs, data = np.frombuffer(b"".join(rows["docs"]), "<i8"), np.frombuffer(b"".join(rows["data"]), np.uint8)
        again = repeats_earlier(data, starts, docs[run], length)
        out, stop = [], 0
        for bucket, block, own in zip(rows["bucket"], rows["block"], runs, strict=True):
            part = slice(stop, stop := stop + int(own[:, 1].sum()))
            gone, left = part.start + np.flatnonzero(again[part]), part.start + np.flatnonzero(~again[part])
            if len(gone):
                out.append((block % buckets, block, ranges(places[gone]).tobytes(), b"", b""))
            if len(left) and not last:
                out.append((bucket, block, *packed(data, starts[left], places[left], run[left], docs, length)))
        return pd.concat([done, pd.DataFrame(out, columns=done.columns)])

    def cut(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        own = Block(rows, length, buckets)
        runs = np.frombuffer(b"".join(found["runs"]), "<u4").reshape(-1, 2).astype(np.int64)
        edges = np.zeros(len(own.data) + 1, np.int32)
        np.add.at(edges, runs[:, 0], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1] + length - 1, -1)
        gone, out, at = np.cumsum(edges[:-1]) > 0, [], 0
        for doc, size in zip(own.rows["id"], own.sizes, strict=True):
            data, lost = own.data[at : at + size], gone[at : at + size]
            turns = np.flatnonzero(np.diff(np.concatenate([[False], lost, [False]]).astype(np.int8)))
            spans = [{"start": int(a), "end": int(b)} for a, b in turns.reshape(-1, 2)]
            out.append((doc, size, spans, data[~lost].tobytes()))
            at += size
        return pd.DataFrame(out, columns=["id", "n_bytes", "spans", "kept"])

    listed, picked = "bucket long, block long, keys binary, several binary", "bucket long, block long, runs binary, docs binary, data binary"

    def shared_keys(keys: DataFrame, members: int) -> DataFrame:
        found = "block long, bucket long, shared binary"
        if members <= TOGETHER:
            return keys.groupBy("bucket").applyInPandas(find_shared, found)
        keys = staged(keys, "keys")
        group = F.floor(F.col("block") / TOGETHER).alias("group")
        above = shared_keys(keys.groupBy("bucket", group).applyInPandas(join_keys, listed), -(-members // TOGETHER))
        return keys.groupBy("bucket", group).cogroup(above.groupBy("bucket", "block")).applyInPandas(hand_down, found)

    shared = shared_keys(texts.groupBy("block").applyInPandas(list_keys, listed), blocks)
    found = texts.groupBy("block").cogroup(shared.groupBy("block")).applyInPandas(pick_strings, picked)
    size = TOGETHER
    while size < blocks:
        found = found.groupBy("bucket", F.floor(F.col("block") / size)).applyInPandas(lambda rows: judge(rows, last=False), picked)
        size *= TOGETHER
    found = found.groupBy("bucket").applyInPandas(lambda rows: judge(rows, last=True), picked).select("block", "runs")
    out = "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    kept = texts.groupBy("block").cogroup(found.groupBy("block")).applyInPandas(cut, out)
    return kept.select(given_id("id").alias(id_col), "n_bytes", "spans", "kept")
