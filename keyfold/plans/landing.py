"""Landing-zone jobs: ingest delivered JSON files, quarantine what is wrong, monitor arrivals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.costs import HISTORY_PARTITIONING
from keyfold.functions.batch_ids import stamp_time
from keyfold.operators import landing
from keyfold.plans.inputs import cost_files
from keyfold.sources.workspace import new_run_dir
from keyfold.sources.history import scan
from keyfold.sources.writers import append_once, finish_appends, recorded_deliveries, write_table

# A delivery counts as late when it arrives more than a day after its batch stamp.
LATE_AFTER_SECONDS = 86400

DELIVERY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("file_id", "region_code", "content_sha")])

DUPLICATE_DELIVERIES_SQL = """
SELECT file_id, region_code, count(*) AS deliveries,
       arg_min(path, (received_at, path)) AS first_path,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM cost_files GROUP BY file_id, region_code, content HAVING count(*) >= 2
"""

LANDING_ARRIVAL_LAG_SQL = f"""
WITH d AS (
  SELECT file_id, received_at,
         CAST(floor(epoch(received_at) - epoch(try_strptime(substr(file_id, 1, 15), '%Y%m%dT%H%M%S'))) AS BIGINT) AS lag
  FROM cost_files
)
SELECT file_id, count(*) AS files, min(lag) AS min_lag_seconds, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > {LATE_AFTER_SECONDS}) AS late_files,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM d GROUP BY file_id
"""


@dataclass
class IngestResult:
    records: DataFrame
    quarantine: DataFrame
    added_files: list[str]


def ingest_landing(spark: SparkSession, files: DataFrame, history_path: str, run_root: str) -> IngestResult:
    """Parse, validate and append landing files to a stored history; quarantine the rest.

    The strict parse runs once: its output is written to the run folder and both
    the accepted records and the quarantine are read from there. The history records
    which deliveries it has, by batch, region and a hash of the text; only others are
    appended, also to batches and regions that it already holds.
    """
    finish_appends(spark, history_path)
    kept = landing.kept_deliveries(files)
    parsed_path = f"{run_root}/parsed"
    write_table(landing.parsed_deliveries(kept).withColumn("content_sha", F.sha2("content", 256)).drop("content"), parsed_path, "parquet", "errorifexists")
    parsed = scan(spark, parsed_path, "parquet")
    records = landing.landing_records(parsed)
    valid = landing.typed_records(records)
    quarantine_path = f"{run_root}/quarantine"
    write_table(landing.quarantine(files, parsed, parsed, records), quarantine_path, "parquet", "errorifexists")
    delivery = parsed.select("path", "file_id", "region_code", "content_sha")
    new = delivery.join(recorded_deliveries(spark, history_path, DELIVERY_SCHEMA), DELIVERY_SCHEMA.names, "left_anti")
    rows = landing.as_history_rows(valid.join(new.select("path"), "path", "left_semi"))
    added = append_once(spark, rows, new.select(*DELIVERY_SCHEMA.names), history_path, HISTORY_PARTITIONING)
    return IngestResult(valid, scan(spark, quarantine_path, "parquet"), added)


def _ingest(spark: SparkSession, tables_dir: str, label: str) -> IngestResult:
    # New batches go to a fresh live root of the history; the table itself is only read.
    run_root = new_run_dir(spark, label)
    return ingest_landing(spark, cost_files(spark, tables_dir), f"{run_root}/cost_history", run_root)


def ingest_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records of the accepted landing files, after adding them to the history."""
    return _ingest(spark, tables_dir, "ingest").records


def landing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped repeat deliveries, malformed files and invalid records, each with a reason."""
    return _ingest(spark, tables_dir, "quarantine").quarantine


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files delivered more than once with identical content."""
    return landing.duplicate_deliveries(cost_files(spark, tables_dir))


def landing_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: deliveries, earliest and latest lag behind the batch stamp, late files."""
    files = cost_files(spark, tables_dir)
    # Zone-free difference in microseconds, floored to whole seconds.
    micros = F.timestamp_diff("MICROSECOND", stamp_time("file_id"), F.col("received_at"))
    lag = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return (
        files.withColumn("lag", lag)
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.min("lag").alias("min_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
            F.count(F.when(F.col("lag") > LATE_AFTER_SECONDS, 1)).alias("late_files"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
