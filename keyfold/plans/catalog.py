"""Batch catalog jobs: what the history holds and what the next merge will do.

Each job takes a Spark session and the folder that holds the cost tables. The
SQL constants state the same results in plain SQL over tables named like the
files; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold.costs import COST_KEY
from keyfold.operators import catalog as ops
from keyfold.plans.inputs import cost_history

# Kind of an id, as SQL: SNAPSHOT tested first, markers case-sensitive.
KIND_SQL = (
    "CASE WHEN file_id LIKE '%.SNAPSHOT%' THEN 'SNAPSHOT' "
    "WHEN file_id LIKE '%.FULL%' THEN 'FULL' ELSE 'DELTA' END"
)

# Bounds of the next merge: head, newest FULL and SNAPSHOT, and the base chosen by stamp.
BOUNDS_SQL = f"""
bounds0 AS (
  SELECT max(file_id) AS head,
         max(CASE WHEN {KIND_SQL} = 'FULL' THEN file_id END) AS latest_full,
         max(CASE WHEN {KIND_SQL} = 'SNAPSHOT' THEN file_id END) AS latest_snapshot,
         max(CASE WHEN {KIND_SQL} = 'DELTA' THEN file_id END) AS latest_delta
  FROM cost_history
),
bounds AS (
  SELECT *,
         CASE WHEN latest_full IS NULL THEN latest_snapshot
              WHEN latest_snapshot IS NULL THEN latest_full
              WHEN split_part(latest_full, '.', 1) > split_part(latest_snapshot, '.', 1) THEN latest_full
              ELSE latest_snapshot END AS base,
         CASE WHEN head LIKE '%.SNAPSHOT%' THEN 'SNAPSHOT' WHEN head LIKE '%.FULL%' THEN 'FULL'
              WHEN head IS NOT NULL THEN 'DELTA' END AS head_kind
  FROM bounds0
)"""

BATCH_CATALOG_SQL = f"""
SELECT file_id, {KIND_SQL} AS kind, split_part(file_id, '.', 1) AS stamp,
       count(*) AS row_count,
       count(DISTINCT (product_id, region_code, start_date, end_date)) AS key_count,
       count(DISTINCT region_code) AS region_count
FROM cost_history GROUP BY file_id
"""

BATCH_KIND_SQL = f"SELECT DISTINCT file_id, {KIND_SQL} AS kind FROM cost_history"

BATCH_STAMP_SQL = "SELECT DISTINCT file_id, split_part(file_id, '.', 1) AS stamp FROM cost_history"

LATEST_BATCH_SQL = "SELECT max(file_id) AS head_file_id FROM cost_history"

LATEST_BATCH_OF_KIND_SQL = f"""
WITH {BOUNDS_SQL.strip()}
SELECT 'DELTA' AS kind, latest_delta AS latest_file_id FROM bounds
UNION ALL SELECT 'FULL', latest_full FROM bounds
UNION ALL SELECT 'SNAPSHOT', latest_snapshot FROM bounds
"""

BASE_BATCH_SQL = f"""
WITH {BOUNDS_SQL.strip()}
SELECT latest_full, latest_snapshot, base AS base_file_id,
       CASE WHEN base LIKE '%.SNAPSHOT%' THEN 'SNAPSHOT' WHEN base IS NOT NULL THEN 'FULL' END AS base_kind
FROM bounds
"""

# Lowest id the merge reads: the head itself for a FULL head, else the base; null when not READY.
RANGE_SQL = f"""
{BOUNDS_SQL.strip()},
merge_range AS (
  SELECT head,
         CASE WHEN head_kind = 'FULL' THEN head WHEN head_kind = 'DELTA' THEN base END AS low
  FROM bounds
)"""

REPLAY_RANGE_SQL = f"""
WITH {RANGE_SQL.strip()}
SELECT file_id, {KIND_SQL} AS kind,
       CAST(dense_rank() OVER (ORDER BY file_id DESC) AS INTEGER) AS position
FROM (SELECT DISTINCT h.file_id FROM cost_history h, merge_range r
      WHERE h.file_id BETWEEN r.low AND r.head)
"""

NEXT_SNAPSHOT_ID_SQL = f"""
WITH {BOUNDS_SQL.strip()}
SELECT CASE WHEN head_kind = 'FULL' THEN split_part(head, '.FULL', 1) || '.SNAPSHOT'
            WHEN head_kind = 'DELTA' AND base IS NOT NULL THEN head || '.SNAPSHOT' END AS snapshot_id
FROM bounds
"""

MERGE_STATUS_SQL = f"""
WITH {RANGE_SQL.strip()},
status AS (
  SELECT CASE WHEN head IS NULL THEN 'EMPTY' WHEN head_kind = 'SNAPSHOT' THEN 'UP_TO_DATE'
              WHEN head_kind = 'FULL' OR base IS NOT NULL THEN 'READY' ELSE 'NO_BASE' END AS status,
         head, base,
         CASE WHEN head_kind = 'FULL' THEN split_part(head, '.FULL', 1) || '.SNAPSHOT'
              WHEN head_kind = 'DELTA' AND base IS NOT NULL THEN head || '.SNAPSHOT' END AS snapshot_id
  FROM bounds
)
SELECT s.status, s.head AS head_file_id, s.base AS base_file_id, s.snapshot_id,
       (SELECT count(DISTINCT h.file_id) FROM cost_history h, merge_range r
        WHERE s.status = 'READY' AND h.file_id BETWEEN r.low AND r.head) AS range_batches
FROM status s
"""

UNMERGED_BATCHES_SQL = f"""
WITH {BOUNDS_SQL.strip()},
per_batch AS (SELECT file_id, {KIND_SQL} AS kind, count(*) AS row_count FROM cost_history GROUP BY file_id)
SELECT d.file_id, d.row_count,
       (SELECT min(n.file_id) FROM per_batch n WHERE n.kind <> 'DELTA' AND n.file_id > d.file_id) AS next_base
FROM per_batch d, bounds b
WHERE d.kind = 'DELTA' AND b.base IS NOT NULL AND d.file_id < b.base
  AND NOT EXISTS (SELECT 1 FROM cost_history s
                  WHERE s.file_id LIKE '%.SNAPSHOT%' AND s.o_file_id = d.file_id)
"""


def batch_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batch with its kind, stamp, rows, distinct keys and regions."""
    return ops.batch_catalog(cost_history(spark, tables_dir), COST_KEY).orderBy("file_id", ascending=False)


def batch_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DELTA, FULL or SNAPSHOT for each batch id, by case-sensitive marker."""
    return ops.batch_kinds(cost_history(spark, tables_dir))


def batch_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time-stamp text of each batch id (before its first '.')."""
    return ops.batch_stamps(cost_history(spark, tables_dir))


def latest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The head: greatest batch id in binary order."""
    return ops.latest_batch(cost_history(spark, tables_dir))


def latest_batch_of_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest id of each kind, null for a kind that is absent."""
    return ops.latest_batch_of_kind(cost_history(spark, tables_dir))


def base_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest FULL, newest SNAPSHOT and which of them the next merge starts from."""
    return ops.base_batch(cost_history(spark, tables_dir))


def replay_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches the next merge reads, position 1 being the head."""
    history = cost_history(spark, tables_dir)
    return ops.replay_range(history, ops.plan_merge(history))


def next_snapshot_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id of the checkpoint the next merge writes, or null when there is none to write."""
    return ops.next_snapshot_id(cost_history(spark, tables_dir))


def merge_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """READY, UP_TO_DATE, NO_BASE or EMPTY, decided before any write."""
    history = cost_history(spark, tables_dir)
    return ops.merge_status(history, ops.plan_merge(history))


def unmerged_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DELTA batches below the base whose rows no checkpoint ever took in."""
    history = cost_history(spark, tables_dir)
    return ops.unmerged_batches(history, ops.plan_merge(history))
