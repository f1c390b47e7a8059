"""Where two tables differ, found by digests first, so that equal parts are never compared by row.

Rows are dealt to branches: groups such as folders, then hash ranges within them. Each branch
has a digest that doesn't depend on the order of its rows. Only rows of branches whose digests
differ are counted one against the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.sources.writers import write_tasks

# Hash ranges of a group.
RANGES = 256
# Branches are opened by number. There are so many numbers however many branches, so a list of them can be broadcast.
# A power of two.
NUMBERS = 2**20
_HASH, _RANGE, _SIDE, _BRANCH = "__keyfold_hash", "__keyfold_range", "__keyfold_side", "__keyfold_branch"


def _hashed(rows: DataFrame, side: int) -> DataFrame:
    """``rows`` with their hash, its range and the side they come from (1 or -1)."""
    # A hash skips nulls, so it also gets the places where they stand.
    nulls = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in rows.columns))
    mixed = rows.withColumn(_HASH, F.xxhash64(*rows.columns, nulls))
    return mixed.withColumns({_RANGE: F.pmod(_HASH, F.lit(RANGES)), _SIDE: F.lit(side)})


def differing_branches(a: DataFrame, b: DataFrame, groups: Sequence[str]) -> DataFrame:
    """(groups, range, rows_a, rows_b, differs) of all branches of groups that differ."""
    both = _hashed(a, 1).unionByName(_hashed(b, -1))
    # Halves of the hash, so that sums of billions stay within a long.
    high, low = F.shiftright(_HASH, 32), F.col(_HASH).bitwiseAND(0xFFFFFFFF)
    branches = both.groupBy(*groups, _RANGE).agg(
        F.count(F.when(F.col(_SIDE) == 1, 1)).alias("rows_a"),
        F.count(F.when(F.col(_SIDE) == -1, 1)).alias("rows_b"),
        F.sum(high * F.col(_SIDE)).alias("high"),
        F.sum(low * F.col(_SIDE)).alias("low"),
        F.bit_xor(_HASH).alias("mixed"),
    )
    differs = (F.col("rows_a") != F.col("rows_b")) | (F.col("high") != 0) | (F.col("low") != 0) | (F.col("mixed") != 0)
    return branches.select(*groups, _RANGE, "rows_a", "rows_b", differs.alias("differs"))


def compare_rows(a: DataFrame, b: DataFrame, groups: Sequence[str]) -> DataFrame:
    """(groups, rows_a, rows_b, only_in_a, only_in_b) of the groups whose rows differ.

    Rows are compared as often as they occur, whatever their order; null equals null only.
    ``only_in_a`` counts rows of ``a`` left over after each row of ``b`` has cancelled an equal
    one. Both tables need the same columns, and none of them may be a map.
    """
    branches = differing_branches(a, b, groups)
    # Branches that share a number are opened together, which does no harm: equal rows cancel.
    branch = F.xxhash64(*groups, _RANGE).bitwiseAND(NUMBERS - 1).alias(_BRANCH)
    both = _hashed(a, 1).unionByName(_hashed(b, -1)).select(*a.columns, _SIDE, branch)
    opened = both.join(F.broadcast(branches.where("differs").select(branch).distinct()), _BRANCH, "left_semi")
    # Only opened rows move, once, to as many tasks as all rows would need, and meet their equals there.
    opened = opened.repartition(write_tasks(both), _BRANCH)
    left = opened.groupBy(_BRANCH, *a.columns).agg(F.sum(_SIDE).alias("left"))
    counts = left.groupBy(*groups).agg(
        F.sum(F.greatest("left", F.lit(0))).alias("only_in_a"), F.sum(F.greatest(-F.col("left"), F.lit(0))).alias("only_in_b")
    )
    sizes = branches.groupBy(*groups).agg(F.sum("rows_a").alias("rows_a"), F.sum("rows_b").alias("rows_b"), F.max("differs").alias("differs"))
    sizes = sizes.where("differs").select(*groups, "rows_a", "rows_b", F.lit(0).alias("only_in_a"), F.lit(0).alias("only_in_b"))
    every = sizes.unionByName(counts, allowMissingColumns=True).groupBy(*groups)
    return every.agg(*(F.sum(c).alias(c) for c in ("rows_a", "rows_b", "only_in_a", "only_in_b"))).where("only_in_a + only_in_b > 0")
