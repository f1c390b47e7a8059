"""Approximate monitoring jobs with bounded state.

Each estimate comes from a mergeable sketch, so Spark aggregates it partially on
the map side and only sketches cross the shuffle, whatever the data size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.costs import COST_KEY
from keyfold.plans.inputs import cost_history
from keyfold.plans.merge import snapshot
from keyfold.sources.workspace import checkpoint_root

# HLL sketch size (2^12 buckets): about 1.6% relative standard error, and exact
# while a batch holds few distinct keys, because the sketch keeps a plain list
# of hashed keys until it fills.
HLL_LG_K = 14
# Keys that an overlap sketch holds: 2^12, so estimates are exact up to 4,096 keys and off by about 1.6% beyond.
OVERLAP_LG_K = 12
# Relative accuracy of the quantile sketch: 1 / QUANTILE_ACCURACY of the count.
QUANTILE_ACCURACY = 10_000
# Regions at or above this share of history rows are reported.
HEAVY_SHARE = 0.05
# Items the frequent-items sketch tracks per task (bounds its memory).
HEAVY_TRACKED = 10_000


def _key_hash():
    # A 64-bit hash of the whole key as the sketch input. The null flags keep
    # keys apart that differ only in which part is null.
    return F.xxhash64(*[F.col(k) for k in COST_KEY], *[F.col(k).isNull() for k in COST_KEY])


def approx_distinct_keys_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct keys in every batch, from one HLL sketch per batch."""
    history = cost_history(spark, tables_dir)
    return history.groupBy("file_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(_key_hash(), HLL_LG_K)).cast("bigint").alias("approx_keys")
    )


def approx_cost_quantiles_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of current cost per region, from a quantile sketch."""
    current = snapshot(cost_history(spark, tables_dir)).where(F.col("cogs").isNotNull())
    q = F.percentile_approx("cogs", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        current.groupBy("region_code")
        .agg(F.count("cogs").alias("n"), q.alias("q"))
        .select(
            "region_code",
            F.col("n").cast("bigint").alias("n"),
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_heavy_regions(spark: SparkSession, tables_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Regions holding at least ``share`` of all history rows, with their estimated row counts.

    A frequent-items sketch (``approx_top_k``) tracks at most ``HEAVY_TRACKED``
    items per task and merges across tasks, so memory stays bounded however
    many distinct codes the history holds. At most 1 / (0.8 * share) regions
    can come within 80% of the threshold, so that many top items suffice; the
    sketch's count error (a few parts in ``HEAVY_TRACKED`` of all rows) stays
    under 1% of any region that large.
    """
    history = cost_history(spark, tables_dir)
    # The total is one number (from file metadata); as a literal it makes the threshold a plain filter.
    total = history.count()
    k = max(1, math.ceil(1.0 / (0.8 * share)))
    top = history.select(
        F.expr(f"approx_top_k(region_code, {k}, {HEAVY_TRACKED})").alias("top")
    ).select(F.explode("top").alias("t"))
    return top.where(F.col("t.count") >= F.lit(share * total)).select(
        F.col("t.item").alias("region_code"), F.col("t.count").cast("bigint").alias("approx_rows")
    )


def batch_key_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of keys that each two batches share, where they share any.

    Every batch gets one sketch of its keys, and only sketches are intersected, so the history
    is read once however many pairs there are.
    """
    sketch = F.theta_sketch_agg(_key_hash(), OVERLAP_LG_K).alias("keys")
    checkpoint_root(spark)
    # One row a batch, written down so that the sketches are made once.
    batches = cost_history(spark, tables_dir).groupBy("file_id").agg(sketch).checkpoint()
    earlier, later = (batches.select(F.col("file_id").alias(name), F.col("keys").alias(f"keys_{name}")) for name in ("earlier", "later"))
    pairs = earlier.join(later, F.col("earlier") < F.col("later"))
    shared = F.theta_sketch_estimate(F.theta_intersection("keys_earlier", "keys_later"))
    counts = [F.theta_sketch_estimate(f"keys_{name}").alias(f"{name}_keys") for name in ("earlier", "later")]
    return pairs.select("earlier", "later", *counts, shared.alias("shared_keys")).where("shared_keys > 0")
