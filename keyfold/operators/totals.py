"""Totals of groups of rows, kept current by taking out old rows and adding new ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def totals_of(rows: DataFrame, groups: Sequence[str], amounts: Sequence[str], sign: int = 1) -> DataFrame:
    """Per group the number of rows, and of each amount how many there are and their sum.

    With ``sign`` -1 the totals take these rows out of others.
    """
    parts = [F.count("*").alias("key_count")]
    for amount in amounts:
        parts += [F.count(amount).alias(f"{amount}_count"), F.coalesce(F.sum(amount), F.lit(0.0)).alias(f"{amount}_sum")]
    names = ["key_count", *(f"{a}_{part}" for a in amounts for part in ("count", "sum"))]
    return rows.groupBy(*groups).agg(*parts).select(*groups, *((F.col(name) * sign).alias(name) for name in names))


def added_totals(totals: Sequence[DataFrame], groups: Sequence[str]) -> DataFrame:
    """Totals of all rows together; groups that lose their last row are gone."""
    every = totals[0]
    for more in totals[1:]:
        every = every.unionByName(more)
    sums = [F.sum(name).alias(name) for name in every.columns if name not in groups]
    return every.groupBy(*groups).agg(*sums).where("key_count > 0")
