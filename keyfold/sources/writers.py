"""Sinks: partitioned writes, capped writes and atomic checkpoint appends."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.sources.history import PENDING, pending_batches
from keyfold.sources.json_arrays import array_texts, is_multi_line
from keyfold.sources.workspace import list_dir, new_hidden_dir, path_exists, remove_owned, rename, write_empty_file

# Size up to which compaction joins a folder's files.
TARGET_FILE_BYTES = 256 * 1024 * 1024
# Stored data per write task. Tasks sort their rows by folder, which takes 20 to 40 times as much memory.
TASK_BYTES = 4 * 1024 * 1024
# Small tables may have thousands of folders, whose files one task would write in turn.
FEWEST_WRITE_TASKS = 16
_PARALLEL_MOVES = 16


def partition_columns(partition_by: str | Sequence[str] | None) -> list[str]:
    """``None``, a comma-separated string or a sequence of column names."""
    if partition_by is None:
        return []
    if isinstance(partition_by, str):
        return [c.strip() for c in partition_by.split(",") if c.strip()]
    return list(partition_by)


def _str_options(options: Mapping[str, object] | None) -> dict[str, str]:
    return {k: (str(v).lower() if isinstance(v, bool) else str(v)) for k, v in (options or {}).items()}


def input_bytes(df: DataFrame) -> int | None:
    """Stored size of what ``df`` reads, after partition pruning; None if a source doesn't tell.

    Only sources count: Spark's estimates of joins and filters may be far off.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    return None if any(size >= 2**62 for size in sizes) else sum(sizes)


def write_tasks(df: DataFrame, target_bytes: int = TASK_BYTES) -> int:
    """Tasks for a write of ``df``: one for each ``target_bytes`` that it reads."""
    size = input_bytes(df)
    if size is None:
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(FEWEST_WRITE_TASKS, -(-size // target_bytes))


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: str | Sequence[str] | None = None,
    options: Mapping[str, object] | None = None,
    max_files_per_partition: int | None = None,
    spread: bool = True,
    target_bytes: int = TASK_BYTES,
) -> None:
    """Write ``df`` with a save mode, a format and optional partition columns.

    Without a cap, rows are range-partitioned on the partition columns and a
    hash of the whole row: neighbouring small folders share one task (one file
    each), while a folder holding a large share of the rows spans several hash
    ranges and so several tasks, instead of landing on one. There is one write
    task for each ``target_bytes`` of input. With ``max_files_per_partition``
    = N, rows are hashed into N buckets per folder (a deterministic hash of the
    whole row, so a retried task rebuilds the same buckets) and each bucket goes
    to one task, so no folder gets more than N files and no single task has to
    take a whole large folder unless N is 1.

    JSON with the ``multiLine`` option is written as arrays, so that the same
    options read it back, and compressed unless the options say how. With ``spread`` off, rows stay in the tasks they are in:
    right for rows just read from files that are split by folder already.
    """
    cols = partition_columns(partition_by)
    out = df
    options = _str_options(options)
    arrays = is_multi_line(fmt, options)
    if max_files_per_partition is not None:
        if max_files_per_partition < 1:
            raise ValueError("max_files_per_partition must be at least 1")
        if cols:
            bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(max_files_per_partition))
            out = df.repartition(write_tasks(df, target_bytes), *[F.col(c) for c in cols], bucket)
        else:
            out = df.repartition(max_files_per_partition)
    elif cols and spread and not arrays:
        row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
        out = df.repartitionByRange(write_tasks(df, target_bytes), *[F.col(c) for c in cols], row_hash)
    if arrays:
        # One text row is one array, and a file holds one of them.
        compression = next((v for k, v in options.items() if k.lower() == "compression"), "gzip")
        out, fmt, options = array_texts(df, cols, write_tasks(df, target_bytes), max_files_per_partition), "text", {"maxRecordsPerFile": "1", "compression": compression}
    writer = out.write.mode(mode).format(fmt).options(**options)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.save(path)


def append_checkpoint(
    spark: SparkSession,
    rows: DataFrame,
    history_path: str,
    batch_id: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = ("file_id", "region_code"),
    options: Mapping[str, object] | None = None,
    max_files_per_partition: int | None = None,
    replace: bool = False,
) -> bool:
    """Add ``rows`` to a stored history as the batch ``batch_id``, all at once.

    The rows are written to a hidden staging folder inside the history (Spark
    skips names starting with ``_``) and the finished batch folder is then
    renamed into place, so readers see the whole checkpoint or none of it. Object
    stores copy instead of renaming, so a small file marks the batch as pending
    meanwhile, and ``read_history`` leaves it out. If the batch folder already exists
    nothing is written and False is returned: appending the same checkpoint twice is a
    no-op. With ``replace``, or when a stopped run has left the batch pending, the
    existing folder is set aside under a hidden name, and the new one takes its place.
    The first partition column must be the batch id, so that one folder holds the
    whole batch.
    """
    cols = list(partition_by)
    if not cols:
        raise ValueError("a checkpoint needs the history's partition columns, batch id first")
    id_col = cols[0]
    root = history_path.rstrip("/")
    batch_rows = rows.withColumn(id_col, F.lit(batch_id))
    old = _batch_folder(spark, root, id_col, batch_id)
    if old is not None and not replace and batch_id not in pending_batches(spark, root):
        return False
    staging = new_hidden_dir(root, "staging")
    write_table(batch_rows, staging, fmt=fmt, mode="errorifexists", partition_by=cols, options=options, max_files_per_partition=max_files_per_partition)
    written = [p for p in list_dir(spark, staging) if p.rstrip("/").rsplit("/", 1)[-1].startswith(f"{id_col}=")]
    if old is not None and not rename(spark, old, new_hidden_dir(root, "replaced")):
        raise OSError(f"could not set the earlier {batch_id} aside in {root}")
    if written:
        target = f"{root}/{written[0].rstrip('/').rsplit('/', 1)[-1]}"
        if path_exists(spark, target):
            return False
        pending = f"{root}/{PENDING}{batch_id}"
        write_empty_file(spark, pending)
        if not rename(spark, written[0], target):
            raise OSError(f"could not move checkpoint {batch_id} into {root}")
        remove_owned(spark, pending)
    # An empty checkpoint leaves no folder: there is nothing to publish.
    remove_owned(spark, staging)
    return bool(written)


def _batch_folder(spark: SparkSession, root: str, id_col: str, batch_id: str) -> str | None:
    for p in list_dir(spark, root):
        name = p.rstrip("/").rsplit("/", 1)[-1]
        if name == f"{id_col}={batch_id}":
            return p
    return None


def append_once(
    spark: SparkSession,
    rows: DataFrame,
    deliveries: DataFrame,
    table_path: str,
    partition_by: Sequence[str],
    fmt: str = "parquet",
    options: Mapping[str, object] | None = None,
) -> list[str]:
    """Add ``rows`` to a partitioned table and ``deliveries``, which they came from, to its record.

    Both are staged in a hidden folder, which one rename then commits. From there on the
    append will be completed: every staged file is moved into its partition folder, and
    what a stopped run has left to move, ``finish_appends`` moves later. So new files join
    existing folders, and nothing is added twice. Returns the new folders and files.
    """
    root = table_path.rstrip("/")
    staging = new_hidden_dir(root, "staging")
    write_table(rows, f"{staging}/rows", fmt=fmt, mode="errorifexists", partition_by=partition_by, options=options)
    deliveries.write.parquet(f"{staging}/deliveries")
    if not rename(spark, staging, staging.replace("_staging-", "_commit-")):
        raise OSError(f"could not commit an append to {root}")
    return finish_appends(spark, root)


def finish_appends(spark: SparkSession, table_path: str) -> list[str]:
    """Move committed appends into the table; returns the new folders and files.

    A folder that the table lacks is moved whole, else its files are moved.
    """
    root, moved = table_path.rstrip("/"), []

    def moves(source: str, target: str) -> list[tuple[str, str]]:
        found = []
        for child in list_dir(spark, source):
            name = child.rstrip("/").rsplit("/", 1)[-1]
            if "=" in name and path_exists(spark, f"{target}/{name}"):
                found += moves(child, f"{target}/{name}")
            elif not name.startswith(("_", ".")):
                found.append((child, f"{target}/{name}"))
        return found

    def place(pair: tuple[str, str]) -> None:
        # File names are unique, so one already there was copied before a stop.
        if not rename(spark, *pair) and not path_exists(spark, pair[1]):
            raise OSError(f"could not move {pair[0]}")

    for folder in list_dir(spark, root):
        name = folder.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith("_commit-"):
            pairs = moves(f"{folder}/rows", root)
            with ThreadPool(_PARALLEL_MOVES) as pool:
                pool.map(place, pairs)
            moved += [target for _, target in pairs]
            # The record keeps the commit's deliveries; its name says that nothing is left to move.
            if not rename(spark, folder, f"{root}/_done-{name.removeprefix('_commit-')}"):
                raise OSError(f"could not close {name}")
    return moved


def recorded_deliveries(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """What ``append_once`` has recorded for the table so far."""
    folders = [f for f in list_dir(spark, table_path.rstrip("/")) if f.rstrip("/").rsplit("/", 1)[-1].startswith("_done-")]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/deliveries" for folder in folders])
