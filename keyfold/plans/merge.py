"""Merge jobs over the cost history: the current snapshot and its building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold.costs import COST_KEY, COST_TIE_ORDER
from keyfold.operators import catalog as cat
from keyfold.operators import merge as ops
from keyfold.plans.catalog import RANGE_SQL
from keyfold.plans.inputs import cost_history

# Default batches of the parameterised jobs.
SNAPSHOT_AS_OF_DEFAULT = "20240301T020000"

# Newest row per key, ties in a batch to the greatest cost figures then parent id, nulls last.
_NEWEST_ORDER = (
    "ORDER BY file_id DESC, cogs DESC NULLS LAST, acogs DESC NULLS LAST, "
    "ocogs DESC NULLS LAST, o_file_id DESC NULLS LAST"
)
_KEY_PARTITION = "PARTITION BY product_id, region_code, start_date, end_date"

BUILD_SNAPSHOT_SQL = f"""
WITH {RANGE_SQL.strip()}
SELECT h.* FROM cost_history h, bounds b
WHERE b.head_kind = 'FULL' AND h.file_id = b.head
UNION ALL
SELECT product_id, start_date, end_date, cogs, acogs, ocogs, o_file_id, file_id, region_code FROM (
  SELECT h.*, row_number() OVER ({_KEY_PARTITION} {_NEWEST_ORDER}) AS rn
  FROM cost_history h, bounds b
  WHERE b.head_kind = 'DELTA' AND b.base IS NOT NULL AND h.file_id BETWEEN b.base AND b.head
) WHERE rn = 1
"""

FULL_REFRESH_SQL = """
SELECT * FROM cost_history
WHERE file_id = (SELECT max(file_id) FROM cost_history
                 WHERE file_id LIKE '%.FULL%' AND file_id NOT LIKE '%.SNAPSHOT%')
"""

STAMP_PROVENANCE_SQL = f"""
WITH snap AS ({BUILD_SNAPSHOT_SQL}),
ids AS (SELECT max(file_id) AS head FROM cost_history)
SELECT product_id, start_date, end_date, cogs, acogs, ocogs, s.file_id AS o_file_id,
       CASE WHEN ids.head LIKE '%.FULL%' THEN split_part(ids.head, '.FULL', 1) || '.SNAPSHOT'
            ELSE ids.head || '.SNAPSHOT' END AS file_id,
       region_code
FROM snap s, ids
"""

EXTRACT_DELTA_SQL = f"""
SELECT * FROM ({BUILD_SNAPSHOT_SQL}) WHERE file_id NOT LIKE '%.SNAPSHOT%'
"""



def snapshot_as_of_sql(batch_id: str) -> str:
    """SQL of the merged state when ``batch_id`` was the newest batch."""
    upto = f"(SELECT * FROM cost_history WHERE file_id <= '{batch_id}')"
    return BUILD_SNAPSHOT_SQL.replace("FROM cost_history", f"FROM {upto}") + f"""
UNION ALL
SELECT * FROM cost_history
WHERE file_id = (SELECT max(file_id) FROM cost_history WHERE file_id <= '{batch_id}')
  AND file_id LIKE '%.SNAPSHOT%'
"""


SNAPSHOT_AS_OF_BATCH_SQL = snapshot_as_of_sql(SNAPSHOT_AS_OF_DEFAULT)


def snapshot(history: DataFrame) -> DataFrame:
    """Current rows of a cost history, unstamped (file_id names the source batch)."""
    rows, _ = ops.merge_history(history, COST_KEY, tie_cols=COST_TIE_ORDER)
    return rows


def build_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every cost key, replayed from the newest full load or checkpoint."""
    return snapshot(cost_history(spark, tables_dir))


def full_refresh(spark: SparkSession, tables_dir: str, batch_id: str | None = None) -> DataFrame:
    """One full load taken verbatim, by default the newest; repeats are kept."""
    history = cost_history(spark, tables_dir)
    if batch_id is None:
        batch_id = cat.plan_merge(history).latest_full
    if batch_id is None:
        return history.limit(0)
    return ops.full_refresh(history, batch_id)


def latest_per_key(
    spark: SparkSession, tables_dir: str, low: str | None = None, high: str | None = None
) -> DataFrame:
    """Newest row per key between two batch ids, by default the next merge's base and head."""
    history = cost_history(spark, tables_dir)
    if high is None or low is None:
        plan = cat.plan_merge(history)
        low = plan.base if low is None else low
        high = plan.head if high is None else high
    if high is None or low is None:
        return history.limit(0)
    return ops.latest_per_key(history, COST_KEY, low, high, tie_cols=COST_TIE_ORDER)


def stamp_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows stamped with the new checkpoint id, source batch moved to o_file_id."""
    history = cost_history(spark, tables_dir)
    rows, plan = ops.merge_history(history, COST_KEY, tie_cols=COST_TIE_ORDER)
    if plan.snapshot_id is None:
        return rows
    return ops.stamp_provenance(rows, plan.snapshot_id)


def extract_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows newly supplied by a DELTA or FULL batch of the replay range."""
    return ops.extract_delta(build_snapshot(spark, tables_dir))


def snapshot_as_of_batch(spark: SparkSession, tables_dir: str, batch_id: str = SNAPSHOT_AS_OF_DEFAULT) -> DataFrame:
    """Time travel: the merged state as it stood when ``batch_id`` was the newest batch."""
    return ops.snapshot_as_of(cost_history(spark, tables_dir), COST_KEY, batch_id, tie_cols=COST_TIE_ORDER)
