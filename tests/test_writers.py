"""Write-path guarantees: staged checkpoints stay invisible, appends lose and repeat nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from keyfold.costs import HISTORY_SCHEMA
from keyfold.operators.catalog import plan_merge
from keyfold.sources import writers
from keyfold.sources.history import read_history
from keyfold.sources.writers import append_checkpoint, write_table
from keyfold.sources.workspace import rename

D = dt.date(2024, 1, 1)


def _rows(spark, data):
    """Made-up history rows from (product, cogs, file_id, region)."""
    return spark.createDataFrame([(p, D, D, c, c, c, None, f, r) for p, c, f, r in data], HISTORY_SCHEMA)


def test_a_half_written_checkpoint_is_invisible(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="keyfold-test-"), "h")
    write_table(_rows(spark, [("a", 1.0, "T1.FULL", "R"), ("a", 2.0, "T2", "R")]), root, "parquet", "errorifexists", ("file_id", "region_code"))
    # What a run that died while staging its checkpoint leaves behind.
    write_table(_rows(spark, [("a", 2.0, "T2.SNAPSHOT", "R")]), f"{root}/_staging-dead", "parquet", "errorifexists", ("file_id", "region_code"))
    history = read_history(spark, root, "parquet", HISTORY_SCHEMA)
    assert history.count() == 2
    assert plan_merge(history).head == "T2"


def test_checkpoint_append_is_atomic_and_refuses_a_second_copy(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="keyfold-test-"), "h")
    write_table(_rows(spark, [("a", 1.0, "T1.FULL", "R")]), root, "parquet", "errorifexists", ("file_id", "region_code"))
    rows = _rows(spark, [("a", 1.0, "ignored", "R"), ("b", 2.0, "ignored", "S")])
    assert append_checkpoint(spark, rows, root, "T1.SNAPSHOT")
    assert not append_checkpoint(spark, rows, root, "T1.SNAPSHOT")
    history = read_history(spark, root, "parquet", HISTORY_SCHEMA)
    assert history.where(F.col("file_id") == "T1.SNAPSHOT").count() == 2


def test_appends_join_existing_folders_and_are_completed_after_a_stop(spark, monkeypatch):
    root = os.path.join(tempfile.mkdtemp(prefix="keyfold-test-"), "h")
    write_table(_rows(spark, [("a", 1.0, "T1", "R1")]), root, "parquet", "errorifexists", ("file_id", "region_code"))
    new = _rows(spark, [("x", 9.0, "T1", "R1"), ("b", 2.0, "T1", "R2"), ("c", 3.0, "T2", "R1")])
    record = new.select("file_id")

    def stops_half_way(session, source, target):
        if "/_commit-" in source and "file_id=T1" in source:
            raise OSError("stopped")
        return rename(session, source, target)

    monkeypatch.setattr(writers, "rename", stops_half_way)
    with pytest.raises(OSError, match="stopped"):
        writers.append_once(spark, new, record, root, ("file_id", "region_code"))
    monkeypatch.undo()
    assert len(writers.finish_appends(spark, root)) == 2
    assert writers.finish_appends(spark, root) == []
    got = sorted((r["product_id"], r["file_id"]) for r in read_history(spark, root, "parquet", HISTORY_SCHEMA).collect())
    assert got == [("a", "T1"), ("b", "T1"), ("c", "T2"), ("x", "T1")]
    assert writers.recorded_deliveries(spark, root, record.schema).count() == 3


def test_write_tasks_follow_from_the_data_and_not_from_shuffle_settings(spark):
    root = tempfile.mkdtemp(prefix="keyfold-test-")
    spark.range(200_000).selectExpr("cast(id % 3 as string) part", "uuid() text").write.parquet(f"{root}/in")
    table = spark.read.parquet(f"{root}/in")
    stored = sum(os.path.getsize(f"{root}/in/{name}") for name in os.listdir(f"{root}/in") if name.endswith(".parquet"))
    assert writers.input_bytes(table.groupBy("part").count()) == stored
    write_table(table, f"{root}/out", partition_by="part", target_bytes=stored // 40)
    files = [name for _, _, names in os.walk(f"{root}/out") for name in names if name.endswith(".parquet")]
    assert 38 <= len(files) <= 46
    assert spark.read.parquet(f"{root}/out").count() == 200_000
    assert writers.write_tasks(table) == writers.FEWEST_WRITE_TASKS
    # Rows that come from an RDD have no known size.
    assert writers.write_tasks(spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "x int")) == 8


def _plans(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(extended=True)
    return out.getvalue()
