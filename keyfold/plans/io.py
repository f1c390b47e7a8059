"""Source and sink jobs over the cost history and the landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.costs import HISTORY_PARTITIONING, HISTORY_SCHEMA
from keyfold.operators import landing
from keyfold.plans.inputs import cost_files, cost_history
from keyfold.sources.history import empty_like as empty_frame
from keyfold.sources.history import read_history
from keyfold.sources.history import safe_read as safe_read_path
from keyfold.sources.workspace import new_run_dir
from keyfold.sources.writers import write_table

# A batch id that no history holds, the default of the safe read.
ABSENT_BATCH = "20240399T000000"

HISTORY_SCAN_SQL = "SELECT * FROM cost_history"
EMPTY_LIKE_SQL = "SELECT * FROM cost_history WHERE false"
SAFE_READ_SQL = f"SELECT * FROM cost_history WHERE file_id = '{ABSENT_BATCH}'"
PARTITIONED_WRITE_SQL = HISTORY_SCAN_SQL


def import_history(spark: SparkSession, tables_dir: str, label: str = "history") -> str:
    """Copy the cost history table into a fresh partitioned history folder; returns its path."""
    path = f"{new_run_dir(spark, label)}/cost_history"
    write_table(cost_history(spark, tables_dir), path, "parquet", "errorifexists", HISTORY_PARTITIONING)
    return path


def read_stored_history(spark: SparkSession, path: str) -> DataFrame:
    return read_history(spark, path, "parquet", schema=HISTORY_SCHEMA)


def history_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole history with an explicit schema; nothing is inferred."""
    return cost_history(spark, tables_dir)


def empty_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero rows with exactly the history's columns and types."""
    return empty_frame(spark, cost_history(spark, tables_dir).schema)


def partitioned_write(spark: SparkSession, tables_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Write the history partitioned by batch and region, and read that folder back."""
    path = f"{new_run_dir(spark, 'partitioned-write')}/cost_history"
    write_table(cost_history(spark, tables_dir), path, "parquet", mode, HISTORY_PARTITIONING)
    return read_stored_history(spark, path)


def safe_read(spark: SparkSession, tables_dir: str, batch_id: str = ABSENT_BATCH) -> DataFrame:
    """One batch of the history; no rows, same schema, when its folder is missing.

    The history is the cost history table (read-only, where the batch is a
    filter pushed into the scan) plus a live root of batch folders, where the
    batch's folder is read safely: a missing or empty folder gives no rows.
    """
    live_root = f"{new_run_dir(spark, 'safe-read')}/cost_history"
    folder = safe_read_path(spark, f"{live_root}/file_id={batch_id}", HISTORY_SCHEMA, base_path=live_root)
    archived = cost_history(spark, tables_dir).where(F.col("file_id") == F.lit(batch_id))
    return archived.unionByName(folder)


def scan_with_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every landing file that is one JSON array, values as written."""
    parsed = landing.parsed_deliveries(cost_files(spark, tables_dir))
    records = landing.landing_records(parsed)
    return records.select("path", "record_index", *landing.RECORD_FIELDS)
