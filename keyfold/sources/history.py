"""Scans of a batch history.

A stored history is a folder partitioned by batch id and then by region
(``file_id=<id>/region_code=<code>/``), in any format Spark reads. Reading it
with an explicit schema keeps ids and codes as text: partition inference would
turn a folder value ``007`` into the number 7 and all-digit ids into integers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.batch_ids import SNAPSHOT_MARKER
from keyfold.sources.workspace import list_dir

# Read errors that mean "there is nothing there yet", as opposed to a broken input.
NOTHING_TO_READ = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")

# A file of this name and a batch id says that the batch's folder is not complete yet.
PENDING = "_pending-"


def pending_batches(spark: SparkSession, path: str) -> list[str]:
    """Batches of a stored history that are being moved into place, or were when a run stopped."""
    names = (p.rstrip("/").rsplit("/", 1)[-1] for p in list_dir(spark, path.rstrip("/")))
    return sorted(name.removeprefix(PENDING) for name in names if name.startswith(PENDING))


def scan(
    spark: SparkSession,
    path: str | list[str],
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    options: Mapping[str, object] | None = None,
    base_path: str | None = None,
) -> DataFrame:
    """``spark.read`` with a format, reader options and an optional schema."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    opts = {k: (str(v).lower() if isinstance(v, bool) else str(v)) for k, v in (options or {}).items()}
    if base_path is not None:
        opts["basePath"] = base_path
    reader = reader.options(**opts)
    return reader.load(path)


def read_history(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    options: Mapping[str, object] | None = None,
    checkpoint_options: Mapping[str, object] | None = None,
    id_col: str = "file_id",
) -> DataFrame:
    """Load a whole history, without batches that are not complete yet."""
    history = _read_batches(spark, path, fmt, schema, options, checkpoint_options, id_col)
    pending = pending_batches(spark, path)
    return history.where(~F.col(id_col).isin(pending)) if pending else history


def _read_batches(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: T.StructType | None,
    options: Mapping[str, object] | None,
    checkpoint_options: Mapping[str, object] | None,
    id_col: str,
) -> DataFrame:
    """All batch folders.

    Ingested batches and checkpoints may need different reader options: a
    landing feed of multi-line JSON arrays is read with ``multiLine``, while
    checkpoints are written by Spark as JSON Lines. When ``checkpoint_options``
    differ from ``options``, the two kinds of batch folders are scanned apart,
    each with its own options, and unioned by name. Both scans keep the filter
    on the batch id, which prunes the other kind's folders.
    """
    if schema is None:
        # Without a schema, merge file schemas (a checkpoint adds o_file_id) and
        # never infer partition values as numbers.
        options = {"mergeSchema": "true", **(options or {})}
        spark_conf = spark.conf.get("spark.sql.sources.partitionColumnTypeInference.enabled")
        spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
        try:
            # Partition values are resolved when the relation is created, so the
            # setting only needs to hold for this call.
            df = scan(spark, path, fmt, None, options)
        finally:
            spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", spark_conf)
        return df
    if checkpoint_options is None or dict(checkpoint_options) == dict(options or {}):
        return scan(spark, path, fmt, schema, options)
    root = path.rstrip("/")
    batches = scan(spark, root, fmt, schema, options).where(~F.col(id_col).contains(SNAPSHOT_MARKER))
    try:
        checkpoints = scan(
            spark, f"{root}/{id_col}=*{SNAPSHOT_MARKER}*", fmt, schema, checkpoint_options, base_path=root
        ).where(F.col(id_col).contains(SNAPSHOT_MARKER))
    except AnalysisException as err:
        if err.getCondition() not in NOTHING_TO_READ:
            raise
        return batches
    return batches.unionByName(checkpoints, allowMissingColumns=True)


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """Zero rows carrying ``schema``; Catalyst folds it to an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def safe_read(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: Mapping[str, object] | None = None,
    base_path: str | None = None,
) -> DataFrame:
    """Read ``path``; a missing path or an empty folder gives no rows with ``schema``.

    Any other analysis error (a corrupt file, a wrong format) still fails.
    """
    try:
        df = scan(spark, path, fmt, schema, options, base_path=base_path)
    except AnalysisException as err:
        if err.getCondition() in NOTHING_TO_READ:
            return empty_like(spark, schema)
        raise
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_history_roots(
    spark: SparkSession,
    live_path: str,
    archives: Sequence[str] = (),
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    options: Mapping[str, object] | None = None,
    checkpoint_options: Mapping[str, object] | None = None,
    archive_format: str | None = None,
    id_col: str = "file_id",
) -> DataFrame:
    """A history kept as a writable live root plus read-only archive inputs.

    New batches and checkpoints are appended to the live root, which may not
    exist yet; archives (older exports, other layouts) are only read. The
    union needs a schema, so that every part yields the same columns.
    """
    if schema is None:
        raise ValueError("a history spread over several roots needs an explicit schema")
    parts = [scan(spark, a, archive_format or fmt, schema, options) for a in archives]
    try:
        parts.append(read_history(spark, live_path, fmt, schema, options, checkpoint_options, id_col))
    except AnalysisException as err:
        if err.getCondition() not in NOTHING_TO_READ:
            raise
    if not parts:
        return empty_like(spark, schema)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*schema.fieldNames())
