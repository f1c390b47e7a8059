"""Connected components of graphs too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.staging import staged


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes ``0..n-1`` and edges ``a[i]-b[i]``: the smallest node each one reaches."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, label[a], low)
        np.minimum.at(after, label[b], low)
        while not np.array_equal(jumped := after[after], after):
            after = jumped
        if np.array_equal(after, label):
            return label
        label = after


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, both long).

    ``component`` is the smallest node reachable. Each round hangs the larger
    neighbours of every node, then the smaller ones, onto its smallest neighbour
    until only stars are left. The smallest neighbour is an aggregate, so a node
    with very many edges is reduced before the shuffle.
    """
    pairs = staged(_ordered(edges), "components")
    before = _digest(pairs)
    while True:
        both = pairs.union(pairs.select("lo", "hi")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        large = _ordered(large)
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(lowest, "hi").select(F.col("lo").alias("a"), F.col("m").alias("b"))
        small = small.union(lowest.select("hi", "m"))
        pairs = staged(_ordered(small), "components")
        after = _digest(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)


def _ordered(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()


def _digest(pairs: DataFrame) -> tuple:
    mixed = F.xxhash64("hi", "lo")
    return tuple(pairs.agg(F.count("*"), F.sum(mixed % 2**31), F.bit_xor(mixed)).first())
