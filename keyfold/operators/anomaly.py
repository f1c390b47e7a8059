"""A learned score of how unusual each supplied cost update is.

Every supplied version of a key (one row per key and DELTA or FULL batch) gets
a few features computed with Spark windows and aggregates:

* ``jump``: size of the move against the key's previous supplied cost (log ratio);
* ``off_product``: distance from the product's median cost over all regions
  (log ratio), which exposes wrong currencies or units;
* ``spread``: distance between ``acogs`` and ``cogs`` (log ratio);
* flags for a negative cost and for a window that ends before it starts.

The model is learned from the history itself: the median and the median
absolute deviation of each continuous feature (two one-row aggregates, so only
a handful of numbers reach the Spark driver). A version's score is a logistic
of its largest robust z-score, with the flags counting as certain outliers;
rows at or above ``SUSPICIOUS_AT`` can be routed to the bad set. Keys flagged
by an outside review are marked alongside, so both kinds of rejection can be
combined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTINUOUS = ("jump", "off_product", "spread")
FLAGS = ("negative", "reversed")
FEATURES = CONTINUOUS + FLAGS
# Probability at or above which an update counts as suspicious.
SUSPICIOUS_AT = 0.5
# Robust z-score that maps to a score of 0.5.
Z_MIDPOINT = 6.0
# Offset that keeps the log ratios finite for zero costs.
_EPS = 0.01
# Lower bound of a deviation, so that a feature that is almost always 0 still scales.
_MIN_SCALE = 0.01


def _log_ratio(a: Column, b: Column) -> Column:
    return F.abs(F.log((F.abs(a) + F.lit(_EPS)) / (F.abs(b) + F.lit(_EPS))))


def update_features(
    versions: DataFrame,
    keys: Sequence[str],
    product_col: str = "product_id",
    id_col: str = "file_id",
) -> DataFrame:
    """Feature columns for each supplied version (one row per key and batch)."""
    w = Window.partitionBy(*keys).orderBy(F.col(id_col))
    medians = versions.groupBy(product_col).agg(F.percentile_approx("cogs", 0.5, 1000).alias("product_median"))
    with_prev = versions.withColumn("prev_cogs", F.lag("cogs").over(w)).join(medians, product_col, "left")
    cogs = F.col("cogs")
    return with_prev.select(
        *versions.columns,
        "prev_cogs",
        F.coalesce(_log_ratio(cogs, F.col("prev_cogs")), F.lit(0.0)).alias("jump"),
        F.coalesce(_log_ratio(cogs, F.col("product_median")), F.lit(0.0)).alias("off_product"),
        F.coalesce(_log_ratio(F.col("acogs"), cogs), F.lit(0.0)).alias("spread"),
        F.coalesce((cogs < 0).cast("double"), F.lit(0.0)).alias("negative"),
        F.coalesce((F.col("end_date") < F.col("start_date")).cast("double"), F.lit(0.0)).alias("reversed"),
    )


@dataclass(frozen=True)
class RobustModel:
    """Median and scale (1.4826 x median absolute deviation) of each continuous feature."""

    center: Mapping[str, float]
    scale: Mapping[str, float]


def fit(features: DataFrame) -> RobustModel:
    medians = features.agg(*[F.percentile_approx(f, 0.5, 10_000).alias(f) for f in CONTINUOUS]).first()
    center = {f: float(medians[f] or 0.0) for f in CONTINUOUS}
    mads = features.agg(
        *[F.percentile_approx(F.abs(F.col(f) - F.lit(center[f])), 0.5, 10_000).alias(f) for f in CONTINUOUS]
    ).first()
    scale = {f: max(1.4826 * float(mads[f] or 0.0), _MIN_SCALE) for f in CONTINUOUS}
    return RobustModel(center, scale)


def score(model: RobustModel, features: DataFrame, threshold: float = SUSPICIOUS_AT) -> DataFrame:
    zs = [(F.col(f) - F.lit(model.center[f])) / F.lit(model.scale[f]) for f in CONTINUOUS]
    flag_z = [F.col(f) * F.lit(10.0 * Z_MIDPOINT) for f in FLAGS]
    worst = F.greatest(*zs, *flag_z)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-(worst - F.lit(Z_MIDPOINT))))
    return features.withColumn("score", p).withColumn("suspicious", p >= F.lit(threshold))


def mark_flagged(scored: DataFrame, flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds ``flagged``: the key was flagged by an outside review (plain key equality)."""
    flags = flagged.select(*[F.col(k).alias(f"f_{k}") for k in keys]).distinct().withColumn("flag", F.lit(True))
    cond = None
    for k in keys:
        term = F.col(k) == F.col(f"f_{k}")
        cond = term if cond is None else cond & term
    joined = scored.join(flags, cond, "left").drop(*[f"f_{k}" for k in keys])
    return joined.withColumn("flagged", F.coalesce(F.col("flag"), F.lit(False))).drop("flag")
