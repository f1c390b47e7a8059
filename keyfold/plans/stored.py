"""Upkeep of a stored history: tracing a key, retention, withdrawing a batch, compaction,
correcting codes.

All of them take the history's folder (``file_id=<id>/region_code=<code>/``). What
they take out of it is set aside in a hidden folder of the history, which no reader
sees; emptying that folder is left to the storage's own retention. Run them while
nothing else writes to the history.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.batch_ids import FULL, SNAPSHOT, batch_kind, kind_of
from keyfold.operators import lineage
from keyfold.operators.catalog import choose_base, plan_merge
from keyfold.operators.merge import stamp_provenance, state_of
from keyfold.operators.quality import orphan_codes
from keyfold.operators.respelling import join_spellings
from keyfold.operators.sizing import broadcast_if_small
from keyfold.sources.history import pending_batches, read_history
from keyfold.sources.workspace import list_dir, new_hidden_dir, new_run_dir, remove_owned, rename
from keyfold.sources.writers import TARGET_FILE_BYTES, write_table, write_tasks

_PARALLEL_MOVES = 16


def trace_stored_key(
    spark: SparkSession,
    path: str,
    fmt: str,
    options: Mapping[str, object],
    keys: Sequence[str],
    values: Sequence[str | None],
    start: str | None,
    schema: T.StructType | None = None,
    tie_cols: Sequence[str] = (),
) -> DataFrame:
    """One key's rows from the batch ``start`` back to the batch that supplied its value.

    Values are given as text (dates as yyyy-MM-dd) and match literally; None matches a
    null. An unknown key or batch gives no rows, a history without parents one at most.
    """
    if len(keys) != len(values):
        raise ValueError(f"{len(keys)} key columns but {len(values)} values")
    history = read_history(spark, path, fmt, schema, options)
    rows = history
    for key, value in zip(keys, values):
        rows = rows.where(F.col(key).cast("string").eqNullSafe(F.lit(value)))
    payload = [c for c in history.columns if c not in (*keys, "file_id", "o_file_id")]
    chains = lineage.versions_by_key(rows, keys, payload, tie_cols)
    traced = lineage.trace(chains, F.lit(start).cast("string"), keys)
    return lineage.trace_levels(traced, keys, payload).select("level", *history.columns)


def _batches(spark: SparkSession, path: str) -> dict[str, str]:
    """Ids and folders of the complete batches; no reader sees others, so none can be a base."""
    pending = pending_batches(spark, path)
    folders = {f.rstrip("/").rsplit("/", 1)[-1]: f for f in list_dir(spark, path)}
    return {name.removeprefix("file_id="): f for name, f in folders.items() if name.startswith("file_id=") and name.removeprefix("file_id=") not in pending}


def _set_aside(spark: SparkSession, path: str, batch_ids: Sequence[str], label: str) -> None:
    aside, folders = new_hidden_dir(path.rstrip("/"), label), _batches(spark, path)
    for batch_id in batch_ids:
        if not rename(spark, folders[batch_id], f"{aside}/file_id={batch_id}"):
            raise OSError(f"could not take {batch_id} out of {path}")


def prune_history(spark: SparkSession, path: str) -> list[str]:
    """Take out the batches below the next merge's base; without a base, none. Returns their ids."""
    ids = _batches(spark, path)
    newest = {kind: max((b for b in ids if kind_of(b) == kind), default=None) for kind in (FULL, SNAPSHOT)}
    base = choose_base(newest[FULL], newest[SNAPSHOT])
    old = sorted(b for b in ids if base is not None and b < base)
    _set_aside(spark, path, old, "pruned")
    return old


def batches_to_keep(history: DataFrame, keys: Sequence[str], id_col: str = "file_id", parent_col: str = "o_file_id") -> set[str]:
    """Batches that a merge or a trace still needs.

    These are the newest full load or checkpoint and all after it, and every batch that one
    of them takes a row from, on through earlier checkpoints. A pointer counts if the older
    batch holds the row's key. What reaches Spark's driver are pairs of batch ids.
    """
    ids = {row[0] for row in history.select(id_col).distinct().collect()}
    base = max((b for b in ids if kind_of(b) in (FULL, SNAPSHOT)), default=None)
    if base is None:
        return ids
    version = F.struct(F.col(id_col).alias("child"), F.col(parent_col).alias("parent"))
    held = history.groupBy(*keys).agg(F.collect_set(version).alias("versions"))
    found = F.filter("versions", lambda v: (v["parent"] < v["child"]) & (v["parent"] < F.lit(base)) & F.array_contains(F.col("versions.child"), v["parent"]))
    parents: dict[str, set[str]] = {}
    for child, parent in held.select(F.inline(found)).distinct().collect():
        parents.setdefault(child, set()).add(parent)
    kept = {b for b in ids if b >= base}
    # A parent sorts below its child, so each batch is settled before its parents are.
    for batch in sorted(parents, reverse=True):
        if batch in kept:
            kept |= parents[batch]
    return kept


def retain_lineage(spark: SparkSession, path: str, history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Take out the stored batches that no merge and no trace needs.

    ``history`` is what the folder holds. Returns (file_id, kind, row_count, removable) for every
    batch, as before. A stopped run can be started again: what it left is judged the same way.
    """
    kept = batches_to_keep(history, keys)
    counts = history.groupBy("file_id").agg(F.count("*").alias("row_count"))
    report = counts.select("file_id", batch_kind("file_id").alias("kind"), "row_count", (~F.col("file_id").isin(list(kept))).alias("removable"))
    # One row a batch, written down before the batches go.
    reported = f"{new_run_dir(spark, 'retention')}/report"
    report.write.parquet(reported)
    _set_aside(spark, path, sorted(set(_batches(spark, path)) - kept), "expired")
    return spark.read.schema(report.schema).parquet(reported)


def batches_to_withdraw(batch_ids: Sequence[str], batch_id: str) -> list[str]:
    """``batch_id`` and the checkpoints that may contain it: those up to the next full load.

    Nothing if the batch is unknown, or if no FULL or SNAPSHOT would remain. The batch
    itself comes last, so that a stopped withdrawal can be started again.
    """
    if batch_id not in batch_ids:
        return []
    next_full = min((b for b in batch_ids if b > batch_id and kind_of(b) == FULL), default=None)
    tainted = [
        b for b in batch_ids if kind_of(b) == SNAPSHOT and b > batch_id and (next_full is None or b < next_full)
    ]
    remaining = set(batch_ids) - {batch_id, *tainted}
    if all(kind_of(b) not in (FULL, SNAPSHOT) for b in remaining):
        return []
    return [*sorted(tainted, reverse=True), batch_id]


def withdraw_from_history(spark: SparkSession, path: str, batch_id: str) -> list[str]:
    """Take a faulty batch, and the checkpoints built on it, out of a stored history; returns their ids."""
    ids = batches_to_withdraw(sorted(_batches(spark, path)), batch_id)
    _set_aside(spark, path, ids, "withdrawn")
    return ids


def _folder() -> Column:
    return F.regexp_extract(F.col("_metadata.file_path"), r"^(.*)/[^/]+$", 1)


def _crowded_folders(spark: SparkSession, path: str, target_bytes: int) -> DataFrame:
    """Folders with more files than their size calls for: their files, and how many there should be."""
    # Only listed, never opened: the content column is pruned.
    files = spark.read.format("binaryFile").load(path).select("path", "length", _folder().alias("folder"))
    return (
        files.groupBy("folder")
        .agg(F.collect_list("path").alias("files"), F.ceil(F.sum("length") / target_bytes).cast("int").alias("wanted"))
        .withColumn("wanted", F.greatest("wanted", F.lit(1)))
        .where(F.size("files") > F.col("wanted"))
    )


def compact_history(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: Mapping[str, object] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> int:
    """Rewrite folders that hold many small files; returns how many data files were replaced.

    New files and the list of those that they replace are staged, then committed by one
    rename. From there on the exchange is completed, by a later call if this one stops,
    so no row is lost or doubled. A compacted history is left as it is.
    """
    root = path.rstrip("/")
    replaced = _finish_exchange(spark, root)
    staging = new_hidden_dir(root, "staging")
    # Written first, so that the rows rewritten and the files replaced come from one listing.
    _crowded_folders(spark, root, target_bytes).write.parquet(f"{staging}/replaced")
    crowded = spark.read.parquet(f"{staging}/replaced")
    if crowded.isEmpty():
        remove_owned(spark, staging)
        return replaced
    rows = read_history(spark, root, fmt, schema, options).withColumn("folder", _folder())
    # Joined where they are read: sorted by folder first, rows would take many times their stored size.
    chosen = rows.join(broadcast_if_small(crowded.select("folder", "wanted")), "folder")
    row_hash = F.pmod(F.xxhash64(*schema.names), F.col("wanted"))
    # A task for each bite of data, however small: what takes time is the number of files.
    grouped = chosen.repartition(write_tasks(rows), "folder", row_hash).select(*schema.names)
    write_table(grouped, f"{staging}/rows", fmt, "errorifexists", ("file_id", "region_code"), options, spread=False)
    if not rename(spark, staging, staging.replace("_staging-", "_exchange-")):
        raise OSError(f"could not commit new files of {root}")
    return replaced + _finish_exchange(spark, root)


def repair_codes(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    known: DataFrame,
    keys: Sequence[str],
    tie_cols: Sequence[str],
    fmt: str = "parquet",
    options: Mapping[str, object] | None = None,
    code_col: str = "region_code",
) -> DataFrame:
    """Correct codes that differ from one of ``known`` only in case or outer blanks, in every stored batch.

    Keys that were split over several spellings keep the row with the newest source. That state
    becomes a checkpoint, and so the base of the next merge; if the newest batch is a checkpoint
    already, its rows are replaced. Returns the state, rows naming their source batch.

    New files are committed by one rename, as in compaction. A run that stops later must be
    started again before the next merge; it then completes the exchange and changes nothing else.
    """
    root = path.rstrip("/")
    _finish_exchange(spark, root)
    if pending_batches(spark, root):
        raise RuntimeError(f"a merge into {root} has stopped half-way; run it again first")
    history = read_history(spark, root, fmt, schema, options)
    # One row for each misspelled folder name.
    likely = orphan_codes(history, known, code_col).where("suggested_code IS NOT NULL")
    fixes = dict(likely.groupBy(code_col).agg(F.min("suggested_code")).collect())
    if not fixes:
        return state_of(history, keys, tie_cols=tie_cols)
    plan = plan_merge(history)
    state = join_spellings(state_of(history, keys, tie_cols=tie_cols), history, fixes, keys, tie_cols, plan.latest_snapshot, code_col)
    # Written down first: it is read again after the files that it comes from have moved.
    repaired = f"{new_run_dir(spark, 'repair')}/state"
    state.write.parquet(repaired)
    state = spark.read.schema(schema).parquet(repaired)

    merged = plan.head_kind == SNAPSHOT
    rewritten = F.col(code_col).isin(list(fixes))
    if merged:
        rewritten |= F.col("file_id") == F.lit(plan.head)
    staging = new_hidden_dir(root, "staging")
    files = spark.read.format("binaryFile").load(root).select("path", _folder().alias("folder"))
    folders = history.where(rewritten).select(_folder().alias("folder")).distinct()
    files.join(folders, "folder").groupBy("folder").agg(F.collect_list("path").alias("files")).write.parquet(f"{staging}/replaced")
    rows = history.where(rewritten).replace(fixes, subset=[code_col])
    if merged:
        rows = rows.where(F.col("file_id") != F.lit(plan.head)).unionByName(state)
    elif plan.snapshot_id is not None:
        rows = rows.unionByName(stamp_provenance(state, plan.snapshot_id))
    write_table(rows, f"{staging}/rows", fmt, "errorifexists", ("file_id", code_col), options)
    if not rename(spark, staging, staging.replace("_staging-", "_exchange-")):
        raise OSError(f"could not commit new files of {root}")
    _finish_exchange(spark, root)
    return state


def _finish_exchange(spark: SparkSession, root: str) -> int:
    """Exchange the folders of committed rewrites; those exchanged before a stop are skipped.

    Every replaced folder is set aside whole before the first new one is moved in.
    """
    moved = 0

    def move(pair: tuple[str, str]) -> None:
        source, target = pair
        if not rename(spark, source, target):
            raise OSError(f"could not move {source}")

    def regions(top: str) -> dict[str, str]:
        """Region folders below ``top``, by batch and region."""
        batches = [b for b in list_dir(spark, top) if "/file_id=" in b]
        return {_last(r, 2): r for b in batches for r in list_dir(spark, b) if "=" in _last(r, 1)}

    for commit in list_dir(spark, root):
        name = _last(commit, 1)
        if not name.startswith("_exchange-"):
            continue
        old = [r[0] for r in spark.read.parquet(f"{commit}/replaced").select("files").toLocalIterator()]
        aside = regions(f"{commit}/old")
        replaced = {_last(files[0].rsplit("/", 1)[0], 2): files[0].rsplit("/", 1)[0] for files in old}
        with ThreadPool(_PARALLEL_MOVES) as pool:
            pool.map(move, [(folder, f"{commit}/old/{f}") for f, folder in replaced.items() if f not in aside])
            new, there = regions(f"{commit}/rows"), regions(root)
            # New files join a folder that holds others.
            joined = [(file, f"{there[f]}/{_last(file, 1)}") for f in new.keys() & there.keys() for file in list_dir(spark, new[f])]
            pool.map(move, joined + [(folder, f"{root}/{f}") for f, folder in new.items() if f not in there])
        if not rename(spark, commit, f"{root}/_exchanged-{name.removeprefix('_exchange-')}"):
            raise OSError(f"could not close {name}")
        moved += sum(map(len, old))
    return moved


def _last(path: str, names: int) -> str:
    return "/".join(path.rstrip("/").rsplit("/", names)[-names:])
