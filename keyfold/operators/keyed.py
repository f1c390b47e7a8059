"""Keyed DataFrame helpers: upsert, key joins, key exclusion, column clean-up.

Null key parts behave like SQL: the upsert groups them (a null part equals a
null part), while the key join and the exclusion use plain ``=``, so a key with
a null part never matches and such rows are never excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.keys import plain_key_match
from keyfold.operators.merge import tie_order

_SIDE = "__keyfold_side"
_RANK = "__keyfold_rank"


def upsert(
    base: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    tie_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge ``updates`` into ``base`` by key: an update replaces the whole row.

    Columns are matched by name; a column missing on one side is null there.
    One row per key results. Both inputs are shuffled once, together, on the
    key; each key carries at most one row from each side after reduction, so
    no key can pile up in one task.
    """
    both = updates.withColumn(_SIDE, F.lit(1)).unionByName(base.withColumn(_SIDE, F.lit(0)), allowMissingColumns=True)
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col(_SIDE).desc(), *tie_order(both, tie_cols))
    return both.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK, _SIDE)


def key_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on a composite key with plain equality; both sides keep their columns."""
    return left.join(right, plain_key_match(left, right, keys), how)


def drop_side_columns(joined: DataFrame, side: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop the columns that came from ``side`` in a join, by reference rather than by name.

    A plain name would be ambiguous after a key join, where both sides carry the
    key columns; a column reference of the joined frame is not.
    """
    names = side.columns if columns is None else columns
    return joined.drop(*[side[c] for c in names])


def unqualify_columns(df: DataFrame, alias: str) -> DataFrame:
    """Select every column of ``df`` through ``alias`` under its bare name."""
    aliased = df.alias(alias)
    return aliased.select(*[F.col(f"{alias}.`{c}`").alias(c) for c in df.columns])


def exclude_keys(rows: DataFrame, rejected: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct rows whose key equals no rejected key (plain equality).

    An anti join, so the rejected side only has to provide keys; a row with a
    null key part never matches and always survives. Exact duplicates collapse.
    """
    rejected_keys = rejected.select(*keys).distinct()
    return rows.join(rejected_keys, plain_key_match(rows, rejected_keys, keys), "left_anti").distinct()


def reject_rows(rows: DataFrame, rule: Column | None) -> DataFrame:
    """Rows that satisfy a reject rule; a null outcome is not a match. No rule, no rows."""
    if rule is None:
        return rows.limit(0)
    return rows.where(rule)
