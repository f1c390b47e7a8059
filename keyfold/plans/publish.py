"""Publishing jobs: merge runs, checkpoints, the daily refresh and its control totals.

The cost history table is the read-only archive of a history whose live root
(where checkpoints and new batches are appended) is a fresh folder under the
session's checkpoint folder. Runs therefore never copy the history; they add
to the live root only.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.costs import COST_KEY, COST_TIE_ORDER, HISTORY_PARTITIONING, HISTORY_SCHEMA
from keyfold.functions.batch_ids import is_full, is_snapshot, snapshot_id_of
from keyfold.operators import keyed
from keyfold.operators.landing import BAD_RECORD, DUPLICATE_DELIVERY, MALFORMED_FILE
from keyfold.operators.merge import newest_row_per_key, stamp_provenance
from keyfold.plans.inputs import cost_files, cost_history, table
from keyfold.plans.landing import IngestResult, ingest_landing
from keyfold.plans.merge import BUILD_SNAPSHOT_SQL, STAMP_PROVENANCE_SQL, snapshot
from keyfold.plans.merge_job import MergeResult, MergeSettings, MergeStopped, read_settings_history, run_merge_job
from keyfold.sources.history import scan
from keyfold.sources.tables import table_path
from keyfold.sources.workspace import new_run_dir
from keyfold.sources.writers import append_checkpoint, write_table


def cost_reject_rule() -> Column:
    """Costs that cannot be right: a negative cost, or a window that ends before it starts."""
    return (F.col("cogs") < 0) | (
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("end_date") < F.col("start_date"))
    )


BAD_RECORDS_SQL = f"""
SELECT * FROM ({BUILD_SNAPSHOT_SQL})
WHERE cogs < 0 OR (start_date IS NOT NULL AND end_date IS NOT NULL AND end_date < start_date)
"""

MERGE_JOB_SQL = STAMP_PROVENANCE_SQL

CHECKPOINT_APPEND_SQL = f"SELECT * FROM cost_history UNION ALL SELECT * FROM ({STAMP_PROVENANCE_SQL})"

PUBLISH_VALIDATED_DELTA_SQL = f"""
WITH pub AS ({STAMP_PROVENANCE_SQL}),
rejected AS (
  SELECT product_id, region_code, start_date, end_date FROM ({BAD_RECORDS_SQL})
  UNION ALL SELECT product_id, region_code, start_date, end_date FROM bad_keys
)
SELECT DISTINCT * FROM pub p
WHERE o_file_id NOT LIKE '%.SNAPSHOT%'
  AND NOT EXISTS (SELECT 1 FROM rejected r WHERE r.product_id = p.product_id AND r.region_code = p.region_code
                  AND r.start_date = p.start_date AND r.end_date = p.end_date)
"""


def cost_merge_settings(run_root: str, history_path: str, archives: tuple[str, ...] = (), **overrides) -> MergeSettings:
    base = dict(
        history_path=history_path,
        archive_paths=archives,
        keys=COST_KEY,
        snapshot_path=f"{run_root}/snapshot",
        bad_path=f"{run_root}/bad",
        delta_path=f"{run_root}/delta",
        history_schema=HISTORY_SCHEMA,
        history_partitioning=HISTORY_PARTITIONING,
        tie_cols=COST_TIE_ORDER,
        partition_by="region_code",
    )
    base.update(overrides)
    return MergeSettings(**base)


def live_history(spark: SparkSession, tables_dir: str, label: str, **overrides) -> MergeSettings:
    """Settings for runs over the cost history table plus a fresh live root."""
    run_root = new_run_dir(spark, label)
    archives = (table_path(tables_dir, "cost_history"),)
    return cost_merge_settings(run_root, f"{run_root}/cost_history", archives, **overrides)


def whole_history(spark: SparkSession, settings: MergeSettings) -> DataFrame:
    return read_settings_history(spark, settings)


def _run_on_live_root(spark: SparkSession, tables_dir: str, label: str, **overrides) -> tuple[MergeResult, MergeSettings]:
    settings = live_history(spark, tables_dir, label, **overrides)
    return run_merge_job(spark, settings), settings


def merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One full merge run; returns the published snapshot as written."""
    result, _ = _run_on_live_root(spark, tables_dir, "merge-job")
    return result.snapshot


def checkpoint_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after a merge run appended its checkpoint."""
    _, settings = _run_on_live_root(spark, tables_dir, "checkpoint-append")
    return whole_history(spark, settings)


def coalesced_write(spark: SparkSession, tables_dir: str, max_files: int = 1) -> DataFrame:
    """The published snapshot written with at most ``max_files`` files per region folder."""
    result, _ = _run_on_live_root(spark, tables_dir, "coalesced-write", max_files_per_partition=max_files)
    return result.snapshot


def bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged rows that fail the cost reject rule (unstamped); the snapshot keeps them."""
    return keyed.reject_rows(snapshot(cost_history(spark, tables_dir)), cost_reject_rule())


def publish_validated_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's delta without keys rejected by the rule or flagged in bad_keys."""
    flagged = table(spark, tables_dir, "bad_keys")
    result, _ = _run_on_live_root(
        spark, tables_dir, "validated-delta", reject_rule=cost_reject_rule(), flagged_keys=flagged
    )
    return result.delta


def merge_rerun_after_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run stopped after its delta, then restarted: the checkpoint the history ends with."""
    settings = live_history(spark, tables_dir, "rerun")
    try:
        run_merge_job(spark, settings, stop_after="delta")
    except MergeStopped:
        pass
    result = run_merge_job(spark, settings)
    if result.plan.snapshot_id is None:
        return result.snapshot
    return whole_history(spark, settings).where(F.col("file_id") == F.lit(result.plan.snapshot_id))


@dataclass
class RefreshResult:
    ingested: IngestResult
    merged: MergeResult
    settings: MergeSettings


def _refresh(spark: SparkSession, tables_dir: str, label: str) -> RefreshResult:
    settings = live_history(spark, tables_dir, label)
    run_root = settings.history_path.rsplit("/", 1)[0]
    ingested = ingest_landing(spark, cost_files(spark, tables_dir), settings.history_path, run_root)
    return RefreshResult(ingested, run_merge_job(spark, settings), settings)


def daily_cost_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landing files into the history, then merge and publish."""
    return _refresh(spark, tables_dir, "daily-refresh").merged.snapshot


def landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control totals of a daily refresh: per delivered batch and region, what became of its files.

    Every source of rows is labelled with the total that it adds to, so that one
    aggregate, reduced before its shuffle, counts them all.
    """
    run = _refresh(spark, tables_dir, "reconciliation")
    quarantine = run.ingested.quarantine
    history = whole_history(spark, run.settings)
    if run.merged.plan.snapshot_id is not None:
        history = history.where(F.col("file_id") != F.lit(run.merged.plan.snapshot_id))
    sources = {
        "deliveries": cost_files(spark, tables_dir),
        "duplicate_deliveries": quarantine.where(F.col("reason") == DUPLICATE_DELIVERY),
        "malformed_files": quarantine.where(F.col("reason") == MALFORMED_FILE),
        "bad_records": quarantine.where(F.col("reason") == BAD_RECORD),
        "accepted_records": run.ingested.records,
        "history_rows": history,
        "current_rows": run.merged.snapshot.select(F.col("o_file_id").alias("file_id"), "region_code"),
    }
    labelled = [rows.select("file_id", "region_code", F.lit(name).alias("total")) for name, rows in sources.items()]
    totals = [F.count(F.when(F.col("total") == name, 1)).alias(name) for name in sources]
    return reduce(DataFrame.unionAll, labelled).groupBy("file_id", "region_code").agg(*totals).where("deliveries > 0")


def rebuild_with_late_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current costs from the source batches alone, so that batches that came too late count too.

    The landing files join the history first. Then everything from the newest full load
    on is replayed without later checkpoints; a history without full loads starts at
    its oldest checkpoint. The result also becomes the history's newest checkpoint, the
    base of the next merge.
    """
    settings = live_history(spark, tables_dir, "rebuild")
    run_root = settings.history_path.rsplit("/", 1)[0]
    ingest_landing(spark, cost_files(spark, tables_dir), settings.history_path, run_root)
    history = whole_history(spark, settings)
    oldest_checkpoint = F.min(F.when(is_snapshot(), F.col("file_id")))
    newest_full = F.max(F.when(is_full(), F.col("file_id")))
    start, head = history.agg(F.coalesce(newest_full, oldest_checkpoint), F.max("file_id")).first()
    if start is None:
        return history.limit(0)
    replayed = history.where((F.col("file_id") >= start) & (~is_snapshot() | (F.col("file_id") == start)))
    rebuilt_path = f"{run_root}/rebuilt"
    write_table(newest_row_per_key(replayed, COST_KEY, tie_cols=COST_TIE_ORDER), rebuilt_path, mode="errorifexists")
    rebuilt = scan(spark, rebuilt_path, schema=HISTORY_SCHEMA)
    # A checkpoint at the head is superseded by one whose id sorts right after it.
    checkpoint_id = snapshot_id_of(head) or f"{head}.REBUILT"
    append_checkpoint(spark, stamp_provenance(rebuilt, checkpoint_id), settings.history_path, checkpoint_id)
    return rebuilt
