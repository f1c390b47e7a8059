"""The batch catalog: which batches a history holds and which ones a merge reads.

Merge planning aggregates the batch-id column alone, so a columnar scan reads
one column and, for a history partitioned by batch, only folder metadata and
row counts. The only values that reach the Spark driver are the few bounds in
:class:`MergePlan`; they become literal filters that prune batch folders. The
other listings here aggregate to one row per batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.batch_ids import (
    DELTA,
    FULL,
    SNAPSHOT,
    batch_kind,
    batch_stamp,
    kind_of,
    snapshot_id_for,
    snapshot_id_of,
    stamp_of,
)
from keyfold.functions.keys import key_struct

# Merge statuses, decided before anything is written.
READY = "READY"
UP_TO_DATE = "UP_TO_DATE"
NO_BASE = "NO_BASE"
EMPTY = "EMPTY"


@dataclass(frozen=True)
class MergePlan:
    """Bounds of the next merge, computed from one aggregate over the ids."""

    head: str | None
    latest_full: str | None
    latest_snapshot: str | None
    latest_delta: str | None
    bootstrap: bool = False

    @property
    def head_kind(self) -> str | None:
        return kind_of(self.head)

    @property
    def base(self) -> str | None:
        """Newer of the newest FULL and newest SNAPSHOT by stamp; SNAPSHOT wins ties."""
        return choose_base(self.latest_full, self.latest_snapshot)

    @property
    def base_kind(self) -> str | None:
        return kind_of(self.base)

    @property
    def status(self) -> str:
        if self.head is None:
            return EMPTY
        if self.head_kind == SNAPSHOT:
            return UP_TO_DATE
        if self.head_kind == FULL or self.base is not None or self.bootstrap:
            return READY
        return NO_BASE

    @property
    def low(self) -> str | None:
        """Lowest id the merge reads (inclusive); the base, or nothing for a bootstrap."""
        if self.status != READY:
            return None
        if self.head_kind == FULL:
            return self.head
        return self.base

    @property
    def snapshot_id(self) -> str | None:
        return snapshot_id_of(self.head) if self.status == READY else None

    def range_filter(self, id_col: str = "file_id"):
        """Predicate on the batch id selecting the replay range, as literals."""
        c = F.col(id_col)
        if self.status != READY:
            return F.lit(False)
        if self.low is None:
            return c <= F.lit(self.head)
        return c.between(F.lit(self.low), F.lit(self.head))


def choose_base(latest_full: str | None, latest_snapshot: str | None) -> str | None:
    if latest_full is None:
        return latest_snapshot
    if latest_snapshot is None:
        return latest_full
    return latest_full if stamp_of(latest_full) > stamp_of(latest_snapshot) else latest_snapshot


def _bounds(history: DataFrame, id_col: str) -> DataFrame:
    c = F.col(id_col)
    kind = batch_kind(c)
    return history.agg(
        F.max(c).alias("head"),
        F.max(F.when(kind == FULL, c)).alias("latest_full"),
        F.max(F.when(kind == SNAPSHOT, c)).alias("latest_snapshot"),
        F.max(F.when(kind == DELTA, c)).alias("latest_delta"),
        F.count(F.when(c.isNull(), 1)).alias("null_ids"),
    )


def plan_merge(history: DataFrame, id_col: str = "file_id", bootstrap: bool = False) -> MergePlan:
    """Collect the one row of bounds that decides the next merge."""
    row = _bounds(history, id_col).first()
    if row["null_ids"]:
        raise ValueError(f"{row['null_ids']} history rows have a null {id_col}; every row needs a batch id")
    return MergePlan(row["head"], row["latest_full"], row["latest_snapshot"], row["latest_delta"], bootstrap)


def batch_ids(history: DataFrame, id_col: str = "file_id") -> DataFrame:
    """Distinct batch ids; newest first when shown."""
    return history.select(id_col).distinct()


def batch_kinds(history: DataFrame, id_col: str = "file_id") -> DataFrame:
    return batch_ids(history, id_col).select(id_col, batch_kind(id_col).alias("kind"))


def batch_stamps(history: DataFrame, id_col: str = "file_id") -> DataFrame:
    return batch_ids(history, id_col).select(id_col, batch_stamp(id_col).alias("stamp"))


def batch_catalog(
    history: DataFrame, keys: Sequence[str], id_col: str = "file_id", region_col: str = "region_code"
) -> DataFrame:
    """Per batch: kind, stamp, rows, distinct keys (null parts kept) and regions.

    When the region is part of the key, three stacked aggregates count it all
    (per batch and key, per batch and region, per batch), each shuffling far
    fewer rows than the one before and none duplicating rows for two distinct
    counts.
    """
    if region_col in keys:
        others = [k for k in keys if k != region_col]
        per_key = history.groupBy(id_col, region_col, *others).agg(F.count(F.lit(1)).alias("n"))
        per_region = per_key.groupBy(id_col, region_col).agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("k")
        )
        counted = per_region.groupBy(id_col).agg(
            F.sum("n").alias("row_count"), F.sum("k").alias("key_count"), F.count(F.lit(1)).alias("region_count")
        )
    else:
        counted = history.groupBy(id_col).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(key_struct(keys)).alias("key_count"),
            F.count_distinct(F.col(region_col)).alias("region_count"),
        )
    return counted.select(
        id_col,
        batch_kind(id_col).alias("kind"),
        batch_stamp(id_col).alias("stamp"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("key_count").cast("bigint").alias("key_count"),
        F.col("region_count").cast("bigint").alias("region_count"),
    )


def latest_batch(history: DataFrame, id_col: str = "file_id") -> DataFrame:
    return history.agg(F.max(id_col).alias("head_file_id"))


def latest_batch_of_kind(history: DataFrame, id_col: str = "file_id") -> DataFrame:
    """Three rows, one per kind, with the greatest id of that kind or null."""
    b = _bounds(history, id_col)
    return b.select(
        F.inline(
            F.array(
                F.struct(F.lit(DELTA).alias("kind"), F.col("latest_delta").alias("latest_file_id")),
                F.struct(F.lit(FULL).alias("kind"), F.col("latest_full").alias("latest_file_id")),
                F.struct(F.lit(SNAPSHOT).alias("kind"), F.col("latest_snapshot").alias("latest_file_id")),
            )
        )
    )


def _base_expr(full, snap):
    return F.when(full.isNull(), snap).when(snap.isNull(), full).when(batch_stamp(full) > batch_stamp(snap), full).otherwise(snap)


def base_batch(history: DataFrame, id_col: str = "file_id") -> DataFrame:
    b = _bounds(history, id_col)
    base = _base_expr(F.col("latest_full"), F.col("latest_snapshot"))
    return b.select(
        "latest_full",
        "latest_snapshot",
        base.alias("base_file_id"),
        batch_kind(base).alias("base_kind"),
    )


def next_snapshot_id(history: DataFrame, id_col: str = "file_id") -> DataFrame:
    b = _bounds(history, id_col)
    head = F.col("head")
    has_base = F.col("latest_full").isNotNull() | F.col("latest_snapshot").isNotNull()
    ready = (batch_kind(head) == FULL) | ((batch_kind(head) == DELTA) & has_base)
    return b.select(F.when(ready, snapshot_id_for(head)).alias("snapshot_id"))


def replay_range(history: DataFrame, plan: MergePlan, id_col: str = "file_id") -> DataFrame:
    """Ids the merge reads, with position 1 at the head.

    The window runs over distinct batch ids only, one row per batch in the range.
    """
    ids = history.where(plan.range_filter(id_col)).select(id_col).distinct()
    w = Window.orderBy(F.col(id_col).desc())
    return ids.select(
        id_col,
        batch_kind(id_col).alias("kind"),
        F.dense_rank().over(w).cast("int").alias("position"),
    )


def merge_status(history: DataFrame, plan: MergePlan, id_col: str = "file_id") -> DataFrame:
    counted = history.where(plan.range_filter(id_col)).agg(F.count_distinct(id_col).alias("range_batches"))
    return counted.select(
        F.lit(plan.status).alias("status"),
        F.lit(plan.head).cast("string").alias("head_file_id"),
        F.lit(plan.base).cast("string").alias("base_file_id"),
        F.lit(plan.snapshot_id).cast("string").alias("snapshot_id"),
        F.col("range_batches").cast("bigint").alias("range_batches"),
    )


def unmerged_batches(
    history: DataFrame, plan: MergePlan, id_col: str = "file_id", parent_col: str = "o_file_id"
) -> DataFrame:
    """DELTA batches below the base that no checkpoint row points to.

    They hold rows that never reached a checkpoint and that the next merge
    skips: superseded by a full load before being merged, or delivered late.
    ``next_base`` is the first FULL or SNAPSHOT id above each of them.
    """
    if plan.base is None:
        return history.sparkSession.createDataFrame([], "file_id string, row_count bigint, next_base string")
    c = F.col(id_col)
    per_batch = history.groupBy(id_col).agg(F.count(F.lit(1)).alias("row_count"))
    referenced = (
        history.where(c.contains(".SNAPSHOT") & F.col(parent_col).isNotNull())
        .select(F.col(parent_col).alias(id_col))
        .distinct()
    )
    following = Window.orderBy(c).rowsBetween(1, Window.unboundedFollowing)
    with_next = per_batch.withColumn(
        "next_base", F.first(F.when(batch_kind(c) != DELTA, c), ignorenulls=True).over(following)
    )
    return (
        with_next.where((batch_kind(c) == DELTA) & (c < F.lit(plan.base)))
        .join(referenced, id_col, "left_anti")
        .select(c.alias("file_id"), "row_count", "next_base")
    )
