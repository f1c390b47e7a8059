"""Change tracking between states of a keyed table.

Comparisons of two states are one null-safe full outer join on the key. Per-key
sequences (a change feed, type-2 validity ranges) shuffle the history by key once,
reduce it there to one version per (key, batch), and order each key's versions with
a window, which holds at most one row per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.batch_ids import batch_kind

INSERT, UPDATE, DELETE, SAME = "insert", "update", "delete", "same"

_BEST = "__keyfold_best"


def _differs(a: Sequence[Column], b: Sequence[Column]) -> Column:
    out = F.lit(False)
    for x, y in zip(a, b):
        out = out | ~x.eqNullSafe(y)
    return out


def diff_states(
    old: DataFrame, new: DataFrame, keys: Sequence[str], payload: Sequence[str], id_col: str = "file_id"
) -> DataFrame:
    """Keys inserted, deleted or updated from ``old`` to ``new`` (one row each per key)."""
    o = old.select(*[F.col(k).alias(f"o_{k}") for k in keys], *[F.col(p).alias(f"old_{p}") for p in payload], F.col(id_col).alias("old_file_id"), F.lit(True).alias("o_present"))
    n = new.select(*[F.col(k).alias(f"n_{k}") for k in keys], *[F.col(p).alias(f"new_{p}") for p in payload], F.col(id_col).alias("new_file_id"), F.lit(True).alias("n_present"))
    cond = None
    for k in keys:
        term = F.col(f"o_{k}").eqNullSafe(F.col(f"n_{k}"))
        cond = term if cond is None else cond & term
    joined = o.join(n, cond, "full_outer")
    in_old, in_new = F.col("o_present").isNotNull(), F.col("n_present").isNotNull()
    change = (
        F.when(~in_old, F.lit(INSERT))
        .when(~in_new, F.lit(DELETE))
        .when(_differs([F.col(f"old_{p}") for p in payload], [F.col(f"new_{p}") for p in payload]), F.lit(UPDATE))
    )
    interleaved = [c for p in payload for c in (f"old_{p}", f"new_{p}")]
    return joined.select(
        *[F.when(in_new, F.col(f"n_{k}")).otherwise(F.col(f"o_{k}")).alias(k) for k in keys],
        change.alias("change"),
        *interleaved,
        "old_file_id",
        "new_file_id",
    ).where(F.col("change").isNotNull())


def versions_per_batch(
    rows: DataFrame, keys: Sequence[str], tie_cols: Sequence[str], payload: Sequence[str], id_col: str = "file_id"
) -> DataFrame:
    """One row per (key, batch): the batch's greatest row by ``tie_cols``, nulls lowest."""
    order = list(tie_cols) + [p for p in payload if p not in tie_cols]
    rows = rows.select(*keys, id_col, *order).repartition(*keys)
    best = rows.groupBy(*keys, id_col).agg(F.max(F.struct(*[F.col(c) for c in order])).alias(_BEST))
    return best.select(*keys, id_col, *[F.col(f"{_BEST}.{c}").alias(c) for c in order])


def change_feed(
    versions: DataFrame, keys: Sequence[str], payload: Sequence[str], id_col: str = "file_id", cost_col: str = "cogs"
) -> DataFrame:
    """For each DELTA version: insert, update or same against the key's previous version."""
    w = Window.partitionBy(*keys).orderBy(F.col(id_col))
    prev = {p: F.lag(p).over(w) for p in payload}
    staged = versions.select(
        *keys,
        id_col,
        *payload,
        F.lag(id_col).over(w).alias("prev_file_id"),
        *[prev[p].alias(f"prev_{p}") for p in payload],
    )
    change = (
        F.when(F.col("prev_file_id").isNull(), F.lit(INSERT))
        .when(_differs([F.col(p) for p in payload], [F.col(f"prev_{p}") for p in payload]), F.lit(UPDATE))
        .otherwise(F.lit(SAME))
    )
    return staged.where(batch_kind(id_col) == "DELTA").select(
        *keys,
        id_col,
        change.alias("change_type"),
        "prev_file_id",
        F.col(f"prev_{cost_col}").alias(f"prev_{cost_col}"),
        cost_col,
    )


def validity_ranges(
    versions: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    id_col: str = "file_id",
    full_ids: Sequence[str] = (),
) -> DataFrame:
    """Type-2 ranges: each run of equal payloads of a key, from the batch that brought it to the end.

    A run ends at the batch that brings a different value, or at a full load
    (``full_ids``, a catalog-sized list) that no longer holds the key, which
    deletes it; a key that comes back after such a deletion starts a new run
    even with the same value. ``ended_by`` says which ended the run ('change',
    'full_load', or null while it is current).
    """
    fulls = F.array(*[F.lit(f) for f in sorted(full_ids)]).cast("array<string>")
    w = Window.partitionBy(*keys).orderBy(F.col(id_col))
    whole_key = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Full loads that hold the key: its versions that come from a full load.
    holding = F.collect_set(F.when(F.array_contains(fulls, F.col(id_col)), F.col(id_col))).over(whole_key)
    prev_id = F.lag(id_col).over(w)
    staged = versions.withColumn("__holding", holding).withColumn("__prev", prev_id)

    def deleted_between(low: Column, high: Column | None) -> Column:
        """First full load above ``low`` (and below ``high``) that lacks the key, or null."""
        lacking = F.filter(
            fulls,
            lambda f: (f > low) & ~F.array_contains(F.col("__holding"), f) & (F.lit(True) if high is None else (f < high)),
        )
        return F.try_element_at(F.array_sort(lacking), F.lit(1))

    changed = (
        F.col("__prev").isNull()
        | _differs([F.col(p) for p in payload], [F.lag(p).over(w) for p in payload])
        | deleted_between(F.col("__prev"), F.col(id_col)).isNotNull()
    )
    runs = staged.withColumn("__new_run", changed.cast("int")).withColumn(
        "version", F.sum("__new_run").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    per_run = runs.groupBy(*keys, "version").agg(
        F.min(id_col).alias("valid_from_file_id"),
        F.max(id_col).alias("__last"),
        F.first("__holding").alias("__holding"),
        *[F.first(p, ignorenulls=False).alias(p) for p in payload],
    )
    wr = Window.partitionBy(*keys).orderBy("version")
    next_start = F.lead("valid_from_file_id").over(wr)
    deleted_at = deleted_between(F.col("__last"), None)
    end = F.when(deleted_at.isNotNull() & (next_start.isNull() | (deleted_at < next_start)), deleted_at).otherwise(next_start)
    ended_by = F.when(end.isNull(), F.lit(None).cast("string")).when(end == deleted_at, F.lit("full_load")).otherwise(F.lit("change"))
    return per_run.select(
        *keys,
        F.col("version").cast("int").alias("version"),
        *payload,
        "valid_from_file_id",
        end.alias("valid_to_file_id"),
        end.isNull().alias("is_current"),
        ended_by.alias("ended_by"),
    )


def top_movers(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    group_col: str,
    order_cols: Sequence[str],
    k: int = 10,
    cost_col: str = "cogs",
) -> DataFrame:
    """Per group, the ``k`` keys whose cost changed most in relative terms.

    The rank filter sits directly on the window, so Spark keeps a partial top-k
    per input partition before the shuffle: a group holding a large share of the
    keys sends at most k rows per partition to its task.
    """
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in keys], F.col(cost_col).alias("old_cogs"))
    cond = None
    for c in keys:
        term = new[c].eqNullSafe(F.col(f"o_{c}"))
        cond = term if cond is None else cond & term
    both = new.select(*keys, F.col(cost_col).alias("new_cogs")).join(o, cond, "inner")
    both = both.where(F.col("old_cogs").isNotNull() & (F.col("old_cogs") != 0) & F.col("new_cogs").isNotNull())
    rel = (F.col("new_cogs") - F.col("old_cogs")) / F.abs(F.col("old_cogs"))
    w = Window.partitionBy(group_col).orderBy(F.abs(F.col("rel_change")).desc(), *[F.col(c).asc_nulls_first() for c in order_cols])
    ranked = both.withColumn("rel_change", rel).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        group_col, F.col("rank").cast("int").alias("rank"), *order_cols, "old_cogs", "new_cogs", "rel_change"
    )
