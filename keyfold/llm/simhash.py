"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

A fingerprint has 64 bits. Two texts are linked when their fingerprints differ in
few bits, and groups are what links connect. The search space is split by the
Hamming distance to vantage points: fingerprints within radius ``m`` of the point go
inside, the others outside, and those outside by no more than the linking distance
also go inside. By the triangle inequality every linked pair then meets in a shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.graph import connected_components, local_components
from keyfold.llm.staging import staged, task_count

SEED = 42
# Shingles hashed at a time, so that a very long text needs no more memory.
SLICE = 1 << 18
# Fingerprints that the shared upper part of the tree is built from, at most.
TREE_SAMPLE = 1 << 17
# Fingerprints a shard should hold, and how many are compared directly.
SHARD, LEAF = 20_000, 512
# Fingerprints per block of a shard that holds more.
BLOCK = 40_000
# Links a task holds before it merges them into groups.
PAIRS_HELD = 1 << 20


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 for a text without words.

    Words are separated by ASCII white space and A-Z count as a-z. A bit is set when
    it is set in more than half of the word shingles' hashes. A text of fewer words
    than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, SLICE):
        part = words[start : start + SLICE + shingle - 1]
        grams = zip(*(part[k:] for k in range(shingle)), strict=False) if len(words) > shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > total, bitorder="little")
    return int(bits.view("<i8")[0])


def distance(fingerprints: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(fingerprints ^ point).astype(np.int16)


def split(prints: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that halve ``prints`` with little overlap, or None.

    Several points and the radii around the median are tried. None means that both
    sides would stay nearly as large as the whole, as in one tight cluster.
    """
    best, least = None, 0.9 * len(prints)
    for point in prints[np.linspace(0, len(prints) - 1, 5).astype(int)]:
        upto = np.cumsum(np.bincount(distance(prints, point), minlength=65 + reach))
        for radius in np.flatnonzero((upto[:64] > 0.3 * len(prints)) & (upto[:64] < 0.75 * len(prints))):
            inside, outside = upto[radius + reach], len(prints) - upto[radius]
            if max(inside, outside) < 0.9 * len(prints) and inside + outside - len(prints) / 2 < least:
                best, least = (point, int(radius)), inside + outside - len(prints) / 2
    return best


def grow(prints: np.ndarray, reach: int, leaves: int) -> tuple | None:
    """Upper tree as nested (point, radius, inside, outside); None is a shard."""
    if leaves < 2 or len(prints) < 64 or (cut := split(prints, reach)) is None:
        return None
    far = distance(prints, cut[0])
    return (*cut, grow(prints[far <= cut[1] + reach], reach, leaves // 2), grow(prints[far > cut[1]], reach, leaves // 2))


def route(tree: tuple | None, prints: np.ndarray, reach: int, shard: int = 1):
    """Yield (shard number, its fingerprints) for every shard that gets any."""
    if not len(prints):
        return
    if tree is None:
        yield shard, prints
        return
    point, radius, inside, outside = tree
    far = distance(prints, point)
    yield from route(inside, prints[far <= radius + reach], reach, 2 * shard)
    yield from route(outside, prints[far > radius], reach, 2 * shard + 1)


def close_pairs(prints: np.ndarray, reach: int):
    """Yield arrays (a, b) of fingerprints within ``reach`` bits; every such pair at least once."""
    if len(prints) > LEAF and (cut := split(prints, reach)) is not None:
        far = distance(prints, cut[0])
        yield from close_pairs(prints[far <= cut[1] + reach], reach)
        yield from close_pairs(prints[far > cut[1]], reach)
        return
    for start in range(0, len(prints), LEAF):
        block, rest = prints[start : start + LEAF], prints[start:]
        for at in range(0, len(rest), 8 * LEAF):
            i, j = np.nonzero(np.bitwise_count(block[:, None] ^ rest[None, at : at + 8 * LEAF]) <= reach)
            yield block[i], rest[at + j]


def local_groups(prints: np.ndarray, reach: int) -> np.ndarray:
    """For each of the sorted ``prints``, the place of the first that links lead to."""
    label, found, held = np.arange(len(prints)), [], 0

    def merge() -> np.ndarray:
        i, j = (np.concatenate(side) for side in zip(*found, strict=True))
        return local_components(len(prints), i, j)[label]

    for a, b in close_pairs(prints, reach):
        i, j = label[np.searchsorted(prints, a)], label[np.searchsorted(prints, b)]
        # After a merge, the later of two fingerprints may have the smaller label.
        apart = i != j
        found.append((i[apart], j[apart]))
        held += apart.sum()
        if held > PAIRS_HELD:
            label, found, held = merge(), [], 0
    return merge() if found else label


def in_blocks(shards: DataFrame) -> DataFrame:
    """``shards`` with low and high, which number the blocks compared in one task.

    Distances don't divide a tight group, so its shard may hold any number of fingerprints.
    Such a shard is dealt to blocks, and every two of them meet in a task.
    """
    # At most one row for each BLOCK fingerprints.
    full = shards.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    dealt = shards.join(F.broadcast(full), "shard", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("print"), F.col("blocks")))
    dealt = dealt.withColumn("beside", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = dealt.where("blocks = 1 or own <> beside")
    return met.select("shard", "print", F.least("own", "beside").alias("low"), F.greatest("own", "beside").alias("high"))


def linked_texts(docs: DataFrame, max_bits: int, shingle: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """(id, of_text, print) for every row, with a hash of its text, and the component of each print."""
    hashed = F.pandas_udf(lambda texts: pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64"), "long")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("of_text"), hashed(F.col(text_col).cast("binary")).alias("print"))
    rows = staged(rows, "simhash")
    prints = staged(rows.groupBy("print").agg(F.min("id").alias("first")), "simhash")

    sample = prints.orderBy(F.xxhash64("print")).limit(TREE_SAMPLE).select("print").toPandas()["print"].to_numpy("int64")
    leaves = max(task_count(docs), prints.count() // SHARD)
    tree = prints.sparkSession.sparkContext.broadcast(grow(sample.view("uint64"), max_bits, leaves))

    def deal(batches):
        for batch in batches:
            for shard, part in route(tree.value, batch["print"].to_numpy("int64").view("uint64"), max_bits):
                yield pd.DataFrame({"shard": shard, "print": part.view("int64")})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        """Each linked fingerprint with one of its group in this shard."""
        own = np.sort(shard["print"].to_numpy("int64").view("uint64"))
        label = local_groups(own, max_bits)
        linked = label != np.arange(len(own))
        return pd.DataFrame({"a": own[linked].view("int64"), "b": own[label[linked]].view("int64")})

    shards = staged(prints.select("print").mapInPandas(deal, "shard long, print long"), "simhash")
    links = in_blocks(shards).groupBy("shard", "low", "high").applyInPandas(link, "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "print")
    keyed = prints.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    return rows, keyed


def simhash_groups(docs: DataFrame, max_bits: int, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest id reachable
    over links of at most ``max_bits`` differing bits. Null and empty texts have
    fingerprint zero and are linked like others. Repeated rows are all returned. A
    null id gets the smallest id of its group, or null if the group has none. Other
    columns are ignored; an empty table gives no rows.
    """
    rows, keyed = linked_texts(docs, max_bits, shingle, id_col, text_col)
    smallest = keyed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = keyed.join(smallest, "component").select("print", "component_id")
    return rows.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, max_bits: int, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without near copies: exactly one row of each group stays, with all its columns.

    It is the one with the smallest id, nulls last. Texts tell documents apart, so null ids
    and ids that several documents share do no harm.
    """
    rows, keyed = linked_texts(docs, max_bits, shingle, id_col, text_col)
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "of_text")
    prints = rows.groupBy("print").agg(F.min(order).alias("first"))
    kept = prints.join(keyed.select("print", "component"), "print").groupBy("component").agg(F.min("first").alias("first"))
    kept = kept.select(F.col("first.id").alias("kept_id"), F.col("first.of_text").alias("kept_text"))
    own = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("of_text"))
    left = own.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("of_text") == F.col("kept_text")), "left_semi")
    return left.dropDuplicates(["id", "of_text"]).select("doc.*")
