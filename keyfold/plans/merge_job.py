"""The end-to-end merge run over a stored history.

A history is a writable live root (``file_id=<id>/region_code=<code>/``),
optionally with read-only archive inputs such as an older flat export; a run
never copies it. One run reads the history, decides whether there is work (see
:mod:`keyfold.operators.catalog`), merges, and publishes four things in this
order: the stamped snapshot, the bad set, the delta, and finally the checkpoint
appended to the history. The snapshot is computed once; the bad set, the delta
and the checkpoint are all read back from the written snapshot, so the merge
never runs twice and each later step starts from a materialised table.

Restarting after a stop at any point gives the outcome of one clean run: until
the checkpoint is in place the history is unchanged, the rerun finds the same
work and rewrites the outputs; the checkpoint itself appears in one rename, so
no reader ever sees half of it; once it is in place the head is a SNAPSHOT and
the next run writes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.operators import keyed
from keyfold.operators import merge as merge_ops
from keyfold.operators.catalog import READY, MergePlan, plan_merge
from keyfold.sources.history import empty_like, read_history, read_history_roots, safe_read
from keyfold.sources.writers import append_checkpoint, partition_columns, write_table

# Steps of a run, in order; ``stop_after`` names one of them.
STEPS = ("snapshot", "bad", "delta", "checkpoint")


# The settings of a job file, by section.
JOB_OPTIONS = {
    "input": ("path", "file_type", "options", "pk_columns"),
    "output": ("path", "path_bad", "path_delta", "file_type", "write_mode", "partition_column"),
}


class MergeStopped(RuntimeError):
    """Raised when a run is told to stop after a step, to rehearse recovery."""


@dataclass(frozen=True)
class MergeSettings:
    history_path: str
    keys: Sequence[str]
    snapshot_path: str
    bad_path: str
    delta_path: str
    history_format: str = "parquet"
    history_schema: T.StructType | None = None
    history_options: Mapping[str, object] = field(default_factory=dict)
    checkpoint_options: Mapping[str, object] | None = None
    history_partitioning: Sequence[str] = ("file_id", "region_code")
    output_format: str = "parquet"
    output_options: Mapping[str, object] = field(default_factory=dict)
    write_mode: str = "overwrite"
    partition_by: str | Sequence[str] | None = "region_code"
    max_files_per_partition: int | None = None
    tie_cols: Sequence[str] | None = None
    reject_rule: Column | None = None
    flagged_keys: DataFrame | None = None
    bootstrap: bool = False
    archive_paths: Sequence[str] = ()
    archive_format: str | None = None
    id_col: str = "file_id"
    parent_col: str = "o_file_id"

    @classmethod
    def from_options(cls, options: Mapping[str, Mapping[str, object]], **further: object) -> MergeSettings:
        """Settings of a job file: an ``input`` and an ``output`` section of ten settings, all required.

        ``partition_column`` may be null for unpartitioned outputs. ``further`` sets what
        job files do not name, such as ``history_schema``.
        """
        missing = [f"{part}.{name}" for part, names in JOB_OPTIONS.items() for name in names if name not in (options.get(part) or {})]
        if missing:
            raise ValueError(f"the job options lack {', '.join(missing)}")
        source, target = options["input"], options["output"]
        return cls(
            history_path=source["path"],
            history_format=source["file_type"],
            history_options=source["options"] or {},
            keys=partition_columns(source["pk_columns"]),
            snapshot_path=target["path"],
            bad_path=target["path_bad"],
            delta_path=target["path_delta"],
            output_format=target["file_type"],
            write_mode=target["write_mode"],
            partition_by=target["partition_column"],
            **further,
        )


@dataclass
class MergeResult:
    status: str
    plan: MergePlan
    snapshot: DataFrame
    bad: DataFrame
    delta: DataFrame
    checkpoint_written: bool = False


def _read_back(spark: SparkSession, path: str, settings: MergeSettings, schema: T.StructType, batch_id: str) -> DataFrame:
    # An output with no rows may have left no folder; it reads as no rows.
    rows = safe_read(spark, path, schema, settings.output_format, settings.output_options)
    # Only this run's rows: in append mode the folder also holds earlier runs.
    return rows.where(F.col(settings.id_col) == F.lit(batch_id)).select(*schema.fieldNames())


def checkpoint_options_of(settings: MergeSettings) -> Mapping[str, object]:
    """Reader and writer options of checkpoints: those of the history unless set apart."""
    return settings.history_options if settings.checkpoint_options is None else settings.checkpoint_options


def read_settings_history(spark: SparkSession, settings: MergeSettings) -> DataFrame:
    """The history a run works on: the live root, plus archives when there are any.

    With a schema, a live root that does not exist yet reads as an empty history.
    """
    if settings.history_schema is None:
        return read_history(
            spark,
            settings.history_path,
            settings.history_format,
            settings.history_schema,
            settings.history_options,
            checkpoint_options_of(settings),
            settings.id_col,
        )
    return read_history_roots(
        spark,
        settings.history_path,
        settings.archive_paths,
        settings.history_format,
        settings.history_schema,
        settings.history_options,
        checkpoint_options_of(settings),
        settings.archive_format,
        settings.id_col,
    )


def run_merge_job(spark: SparkSession, settings: MergeSettings, stop_after: str | None = None) -> MergeResult:
    """Run one merge; returns the status and the published frames (read back from storage)."""
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"stop_after must be one of {STEPS}")
    history = read_settings_history(spark, settings)
    plan = plan_merge(history, settings.id_col, settings.bootstrap)
    merged, _ = merge_ops.merge_history(
        history, settings.keys, plan, settings.id_col, settings.tie_cols, settings.bootstrap
    )
    published = merge_ops.stamp_provenance(
        merged, plan.snapshot_id or "", settings.id_col, settings.parent_col
    )
    schema = published.schema
    if plan.status != READY:
        nothing = empty_like(spark, schema)
        return MergeResult(plan.status, plan, nothing, nothing, nothing)

    def write(df: DataFrame, path: str, cap: int | None = None, spread: bool = True) -> None:
        if settings.write_mode == "append":
            # Each run's output is its own batch folder, published whole by one rename. One that a
            # stopped run left is replaced: more batches may have arrived since.
            cols = (settings.id_col, *partition_columns(settings.partition_by))
            append_checkpoint(spark, df, path, plan.snapshot_id, settings.output_format, cols, settings.output_options, cap, replace=True)
            return
        write_table(df, path, settings.output_format, settings.write_mode, settings.partition_by, settings.output_options, cap, spread)

    def stop(step: str) -> None:
        if stop_after == step:
            raise MergeStopped(f"stopped after {step}")

    write(published, settings.snapshot_path, settings.max_files_per_partition)
    snapshot = _read_back(spark, settings.snapshot_path, settings, schema, plan.snapshot_id)
    stop("snapshot")

    bad = keyed.reject_rows(snapshot, settings.reject_rule)
    write(bad, settings.bad_path, spread=False)
    bad = _read_back(spark, settings.bad_path, settings, schema, plan.snapshot_id)
    stop("bad")

    delta = merge_ops.extract_delta(snapshot, settings.parent_col)
    rejected = None
    if settings.reject_rule is not None:
        rejected = bad.select(*settings.keys)
    if settings.flagged_keys is not None:
        flagged = settings.flagged_keys.select(*settings.keys)
        rejected = flagged if rejected is None else rejected.unionByName(flagged)
    if rejected is not None:
        delta = keyed.exclude_keys(delta, rejected, settings.keys)
    write(delta, settings.delta_path, spread=False)
    delta = _read_back(spark, settings.delta_path, settings, schema, plan.snapshot_id)
    stop("delta")

    # Checkpoints are written with the options they will be read with (a CSV
    # header, for one), so that the next run reads back every row.
    checkpoint_options = checkpoint_options_of(settings)
    written = append_checkpoint(
        spark,
        snapshot,
        settings.history_path,
        plan.snapshot_id,
        settings.history_format,
        settings.history_partitioning,
        checkpoint_options,
    )
    stop("checkpoint")
    return MergeResult(plan.status, plan, snapshot, bad, delta, written)
