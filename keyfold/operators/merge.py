"""Merging a history into its current state.

The rules, by the kind of the head (greatest batch id):

* FULL head: the snapshot is that batch as delivered, repeated rows included.
  A filter on one id; no shuffle.
* DELTA head on a base (the newer of the newest FULL and newest checkpoint):
  from the base up to the head, each key keeps its row from the greatest batch.
* SNAPSHOT head: already merged; nothing to do.
* DELTA head without any base: nothing, unless a bootstrap replays every batch.

Newest-row-per-key is a ``row_number`` window filtered to 1. Rows first meet by
key, in as many tasks as their stored size calls for. Ranked where they are read,
they would be sorted in tasks as large as file splits, and sorted rows take many
times their stored size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.batch_ids import FULL, SNAPSHOT, SNAPSHOT_MARKER
from keyfold.operators.catalog import READY, MergePlan, plan_merge
from keyfold.sources.writers import write_tasks

# Reserved name for the working row number; chosen so that it cannot collide
# with a payload column.
_RANK = "__keyfold_rank"


def default_tie_columns(df: DataFrame, keys: Sequence[str], id_col: str = "file_id") -> list[str]:
    """Every column that is neither key nor batch id, in frame order."""
    skip = set(keys) | {id_col}
    return [c for c in df.columns if c not in skip]


def _orderable(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.MapType):
        # Maps have no order; compare their JSON text instead.
        return F.to_json(F.col(name))
    return F.col(name)


def tie_order(df: DataFrame, tie_cols: Sequence[str]) -> list[Column]:
    return [_orderable(df, c).desc_nulls_last() for c in tie_cols]


def newest_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str = "file_id",
    tie_cols: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key (null parts grouped): greatest batch id, then greatest tie columns."""
    ties = default_tie_columns(df, keys, id_col) if tie_cols is None else list(tie_cols)
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col(id_col).desc(), *tie_order(df, ties))
    by_key = df.repartition(write_tasks(df), *[F.col(k) for k in keys])
    return by_key.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def representative_row_per_key(
    df: DataFrame, keys: Sequence[str], tie_cols: Sequence[str], partition_extra: Sequence[str] = ()
) -> DataFrame:
    """One row per key (and per ``partition_extra``), greatest by ``tie_cols``, nulls last."""
    w = Window.partitionBy(*[F.col(k) for k in (*partition_extra, *keys)]).orderBy(*tie_order(df, tie_cols))
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def full_refresh(history: DataFrame, batch_id: str, id_col: str = "file_id") -> DataFrame:
    """Every row of one batch, verbatim."""
    return history.where(F.col(id_col) == F.lit(batch_id))


def latest_per_key(
    history: DataFrame,
    keys: Sequence[str],
    low: str | None,
    high: str,
    id_col: str = "file_id",
    tie_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Newest row per key among batches ``low <= id <= high`` (no lower bound if ``low`` is None)."""
    c = F.col(id_col)
    cond = c <= F.lit(high) if low is None else c.between(F.lit(low), F.lit(high))
    return newest_row_per_key(history.where(cond), keys, id_col, tie_cols)


def merge_history(
    history: DataFrame,
    keys: Sequence[str],
    plan: MergePlan | None = None,
    id_col: str = "file_id",
    tie_cols: Sequence[str] | None = None,
    bootstrap: bool = False,
) -> tuple[DataFrame, MergePlan]:
    """Current state of a history by the merge rules; rows keep their source batch id."""
    if plan is None:
        plan = plan_merge(history, id_col, bootstrap=bootstrap)
    if plan.status != READY:
        return history.limit(0), plan
    if plan.head_kind == FULL:
        return full_refresh(history, plan.head, id_col), plan
    return latest_per_key(history, keys, plan.low, plan.head, id_col, tie_cols), plan


def stamp_provenance(
    snapshot: DataFrame, snapshot_id: str, id_col: str = "file_id", parent_col: str = "o_file_id"
) -> DataFrame:
    """Move each row's source batch into the parent column and stamp the new id.

    Column order is kept; a history without a parent column gains one at the end.
    """
    cols = []
    for c in snapshot.columns:
        if c == parent_col:
            cols.append(F.col(id_col).alias(parent_col))
        elif c == id_col:
            cols.append(F.lit(snapshot_id).cast("string").alias(id_col))
        else:
            cols.append(F.col(c))
    if parent_col not in snapshot.columns:
        cols.append(F.col(id_col).alias(parent_col))
    return snapshot.select(*cols)


def extract_delta(snapshot: DataFrame, source_col: str = "file_id") -> DataFrame:
    """Rows supplied by a DELTA or FULL batch rather than carried over from a checkpoint.

    ``source_col`` names the source batch: ``file_id`` before stamping,
    ``o_file_id`` after.
    """
    return snapshot.where(~F.col(source_col).contains(SNAPSHOT_MARKER))


def state_of(
    history: DataFrame, keys: Sequence[str], id_col: str = "file_id", tie_cols: Sequence[str] | None = None
) -> DataFrame:
    """The merged state of a history; if its newest batch is a checkpoint, that checkpoint is the state."""
    plan = plan_merge(history, id_col)
    if plan.head_kind == SNAPSHOT:
        return full_refresh(history, plan.head, id_col)
    return merge_history(history, keys, plan, id_col, tie_cols)[0]


def snapshot_as_of(
    history: DataFrame,
    keys: Sequence[str],
    batch_id: str,
    id_col: str = "file_id",
    tie_cols: Sequence[str] | None = None,
) -> DataFrame:
    """The state a merge would have produced when ``batch_id`` was the newest batch."""
    return state_of(history.where(F.col(id_col) <= F.lit(batch_id)), keys, id_col, tie_cols)
