"""Merge runs on stored histories: several runs, four file formats, stops and restarts.

The histories are made up for the tests, a few rows each.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from keyfold.costs import COST_KEY, COST_TIE_ORDER, HISTORY_SCHEMA
from keyfold.operators.catalog import READY, UP_TO_DATE
from keyfold.plans.merge_job import MergeSettings, MergeStopped, read_settings_history, run_merge_job
from keyfold.sources.writers import write_table

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 12, 31)

FORMATS = {
    "parquet": {},
    "orc": {},
    "json": {},
    "csv": {"header": "true"},
}


def _rows(spark, data):
    return spark.createDataFrame([(p, D1, D2, c, c + 1, c + 2, None, f, r) for p, r, c, f in data], HISTORY_SCHEMA)


def _settings(root: str, fmt: str, history_options=None, **kw) -> MergeSettings:
    opts = FORMATS[fmt]
    return MergeSettings(
        history_path=f"{root}/history",
        keys=COST_KEY,
        snapshot_path=f"{root}/snapshot",
        bad_path=f"{root}/bad",
        delta_path=f"{root}/delta",
        history_format=fmt,
        history_schema=HISTORY_SCHEMA,
        history_options=opts if history_options is None else history_options,
        output_format=fmt,
        output_options=opts,
        tie_cols=COST_TIE_ORDER,
        **kw,
    )


def _append(df, settings: MergeSettings) -> None:
    write_table(df, settings.history_path, settings.history_format, "append", ("file_id", "region_code"), settings.history_options)


@pytest.mark.parametrize("stop", ["snapshot", "bad", "delta"])
def test_restart_after_a_stop_equals_one_clean_run(spark, stop):
    clean_root, stopped_root = tempfile.mkdtemp(prefix="keyfold-test-"), tempfile.mkdtemp(prefix="keyfold-test-")
    data = [("a", "R1", 1.0, "T1.FULL"), ("b", "R2", 2.0, "T1.FULL"), ("a", "R1", 3.0, "T2")]
    clean, stopped = _settings(clean_root, "parquet"), _settings(stopped_root, "parquet")
    _append(_rows(spark, data), clean)
    _append(_rows(spark, data), stopped)
    expected = run_merge_job(spark, clean)
    with pytest.raises(MergeStopped):
        run_merge_job(spark, stopped, stop_after=stop)
    assert read_settings_history(spark, stopped).where(F.col("file_id").contains(".SNAPSHOT")).count() == 0
    restarted = run_merge_job(spark, stopped)
    for a, b in ((expected.snapshot, restarted.snapshot), (expected.delta, restarted.delta), (expected.bad, restarted.bad)):
        assert sorted(a.collect()) == sorted(b.collect())
    checkpoint = read_settings_history(spark, stopped).where(F.col("file_id") == "T2.SNAPSHOT")
    assert checkpoint.count() == 2
    assert run_merge_job(spark, stopped).status == UP_TO_DATE


def test_reject_rule_fills_bad_set_and_flagged_keys_leave_the_delta(spark):
    root = tempfile.mkdtemp(prefix="keyfold-test-")
    flagged = spark.createDataFrame([("b", "R1", D1, D2)], "product_id string, region_code string, start_date date, end_date date")
    s = _settings(root, "parquet", reject_rule=F.col("cogs") < 0, flagged_keys=flagged)
    _append(_rows(spark, [("a", "R1", -1.0, "T1.FULL"), ("b", "R1", 2.0, "T1.FULL"), ("c", "R1", 3.0, "T1.FULL")]), s)
    run = run_merge_job(spark, s)
    assert [r["product_id"] for r in run.bad.collect()] == ["a"]
    assert [r["product_id"] for r in run.delta.collect()] == ["c"]
    assert run.snapshot.count() == 3


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_merge_prunes_batch_folders_and_shuffles_once(spark):
    from keyfold.operators.merge import merge_history
    from keyfold.sources.history import read_history

    root = tempfile.mkdtemp(prefix="keyfold-test-")
    s = _settings(root, "parquet")
    _append(_rows(spark, [("a", "R1", 1.0, "T0"), ("a", "R1", 2.0, "T1.FULL"), ("a", "R1", 3.0, "T2")]), s)
    history = read_history(spark, s.history_path, "parquet", HISTORY_SCHEMA)
    snap, _ = merge_history(history, COST_KEY, tie_cols=COST_TIE_ORDER)
    plan = _plan(snap)
    assert "PartitionFilters: [isnotnull(file_id" in plan and "T1.FULL" in plan
    tree = plan.split("\n\n")[0]
    assert tree.count("Exchange (") == 1
    assert "WindowGroupLimit" in plan


def test_full_head_needs_no_shuffle(spark):
    from keyfold.operators.merge import merge_history
    from keyfold.sources.history import read_history

    root = tempfile.mkdtemp(prefix="keyfold-test-")
    s = _settings(root, "parquet")
    _append(_rows(spark, [("a", "R1", 1.0, "T0"), ("a", "R1", 2.0, "T1.FULL")]), s)
    snap, plan = merge_history(read_history(spark, s.history_path, "parquet", HISTORY_SCHEMA), COST_KEY, tie_cols=COST_TIE_ORDER)
    assert plan.head_kind == "FULL"
    assert "Exchange (" not in _plan(snap).split("\n\n")[0]


def test_history_path_in_a_fresh_folder_is_created(spark):
    root = tempfile.mkdtemp(prefix="keyfold-test-")
    assert not os.path.exists(f"{root}/history")
    s = _settings(root, "parquet")
    assert run_merge_job(spark, s).status == "EMPTY"


def test_multiline_json_history_loses_no_row_over_two_merges(spark):
    import json

    root = tempfile.mkdtemp(prefix="keyfold-test-")
    s = _settings(root, "json", history_options={"multiLine": True})

    def deliver(file_id: str, region: str, records: list[dict]) -> None:
        folder = f"{root}/history/file_id={file_id}/region_code={region}"
        os.makedirs(folder)
        with open(f"{folder}/data.json", "w") as fh:
            json.dump(records, fh, indent=2)

    deliver("T1.FULL", "R1", [{"product_id": p, "start_date": "2024-01-01", "end_date": "2024-12-31", "cogs": c} for p, c in (("a", 1.0), ("b", 2.0), ("c", 3.0))])
    assert run_merge_job(spark, s).snapshot.count() == 3
    deliver("T2", "R1", [{"product_id": "d", "start_date": "2024-01-01", "end_date": "2024-12-31", "cogs": 4.0}])
    run = run_merge_job(spark, s)
    assert run.plan.base == "T1.SNAPSHOT"
    assert sorted(r["product_id"] for r in run.snapshot.collect()) == ["a", "b", "c", "d"]


@pytest.mark.parametrize("cap", [1, 2])
def test_capped_write_keeps_rows_and_files_per_folder(spark, cap):
    root = tempfile.mkdtemp(prefix="keyfold-test-")
    s = _settings(root, "parquet", max_files_per_partition=cap)
    data = [(f"p{i}", f"R{i % 3}", float(i), "T1.FULL") for i in range(300)]
    _append(_rows(spark, data), s)
    run = run_merge_job(spark, s)
    assert run.snapshot.count() == 300
    for region in os.listdir(f"{root}/snapshot"):
        if region.startswith("region_code="):
            files = [f for f in os.listdir(f"{root}/snapshot/{region}") if f.endswith(".parquet")]
            assert 1 <= len(files) <= cap, (region, files)


def test_history_without_region_in_append_mode_gets_each_checkpoint_once(spark):
    from pyspark.sql import types as T

    schema = T.StructType([f for f in HISTORY_SCHEMA.fields if f.name != "region_code"])
    keys = ("product_id", "start_date", "end_date")
    root = tempfile.mkdtemp(prefix="keyfold-test-")
    s = MergeSettings(
        history_path=f"{root}/history",
        keys=keys,
        snapshot_path=f"{root}/snapshot",
        bad_path=f"{root}/bad",
        delta_path=f"{root}/delta",
        history_schema=schema,
        history_partitioning=("file_id",),
        partition_by=None,
        write_mode="append",
        tie_cols=COST_TIE_ORDER,
    )

    def deliver(data):
        df = spark.createDataFrame([(p, D1, D2, c, c, c, None, f) for p, c, f in data], schema)
        write_table(df, s.history_path, "parquet", "append", ("file_id",))

    deliver([("a", 1.0, "T1.FULL"), ("b", 2.0, "T1.FULL"), ("a", 3.0, "T2")])
    first = run_merge_job(spark, s)
    deliver([("c", 4.0, "T3")])
    second = run_merge_job(spark, s)
    assert first.snapshot.count() == 2 and second.snapshot.count() == 3
    assert sorted(r["product_id"] for r in second.delta.collect()) == ["c"]
    history = read_settings_history(spark, s)
    counts = {r["file_id"]: r["count"] for r in history.groupBy("file_id").count().collect()}
    assert counts["T2.SNAPSHOT"] == 2 and counts["T3.SNAPSHOT"] == 3
    assert run_merge_job(spark, s).status == UP_TO_DATE


@pytest.mark.parametrize("stop", ["snapshot", "delta"])
def test_append_mode_restart_publishes_each_output_once(spark, stop):
    root = tempfile.mkdtemp(prefix="keyfold-test-")
    s = _settings(root, "parquet", write_mode="append")
    _append(_rows(spark, [("a", "R1", 1.0, "T1.FULL"), ("b", "R2", 2.0, "T1.FULL"), ("a", "R1", 3.0, "T2")]), s)
    with pytest.raises(MergeStopped):
        run_merge_job(spark, s, stop_after=stop)
    run = run_merge_job(spark, s)
    assert run.snapshot.count() == 2 and run.delta.count() == 2  # on a FULL base every row is new
    _append(_rows(spark, [("c", "R1", 4.0, "T3")]), s)
    second = run_merge_job(spark, s)
    assert second.snapshot.count() == 3 and [r["product_id"] for r in second.delta.collect()] == ["c"]
    everything = spark.read.parquet(s.snapshot_path)
    assert sorted((r["file_id"], r["product_id"]) for r in everything.select("file_id", "product_id").collect()) == [
        ("T2.SNAPSHOT", "a"), ("T2.SNAPSHOT", "b"), ("T3.SNAPSHOT", "a"), ("T3.SNAPSHOT", "b"), ("T3.SNAPSHOT", "c")
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pruned_history_merges_to_the_same_snapshot(spark, data_root, scale):
    from collections import Counter

    from keyfold.operators.merge import merge_history
    from keyfold.plans.inputs import cost_history
    from keyfold.plans.io import import_history, read_stored_history
    from keyfold.plans.stored import prune_history

    tables = os.path.join(data_root, scale)
    whole, _ = merge_history(cost_history(spark, tables), COST_KEY, tie_cols=COST_TIE_ORDER)
    path = import_history(spark, tables)
    assert prune_history(spark, path)
    pruned_history = read_stored_history(spark, path)
    pruned, _ = merge_history(pruned_history, COST_KEY, tie_cols=COST_TIE_ORDER)
    assert Counter(map(tuple, pruned.collect())) == Counter(map(tuple, whole.select(*pruned.columns).collect()))
    assert pruned_history.count() < cost_history(spark, tables).count()


def test_append_mode_restart_takes_up_batches_that_arrived_meanwhile(spark):
    root = tempfile.mkdtemp(prefix="keyfold-test-")
    settings = _settings(root, "parquet", write_mode="append")
    _append(_rows(spark, [("p1", "R", 1.0, "20240101T000000.FULL"), ("p1", "R", 3.0, "20240103T000000")]), settings)
    with pytest.raises(MergeStopped):
        run_merge_job(spark, settings, stop_after="delta")
    _append(_rows(spark, [("p2", "R", 2.0, "20240102T000000")]), settings)
    result = run_merge_job(spark, settings)
    assert sorted((r["product_id"], r["cogs"]) for r in result.snapshot.collect()) == [("p1", 3.0), ("p2", 2.0)]
    checkpoint = read_settings_history(spark, settings).where(F.col("file_id") == result.plan.snapshot_id)
    assert sorted(r["product_id"] for r in checkpoint.collect()) == ["p1", "p2"]


def test_a_checkpoint_that_a_stopped_run_left_half_moved_is_unseen_and_written_again(spark):
    root = tempfile.mkdtemp(prefix="keyfold-test-")
    settings = _settings(root, "parquet")
    _append(_rows(spark, [("p1", "R", 1.0, "20240101T000000.FULL"), ("p2", "R", 3.0, "20240103T000000")]), settings)
    checkpoint = "20240103T000000.SNAPSHOT"
    # What an object store shows when the run stops between two copies.
    write_table(_rows(spark, [("p1", "R", 1.0, checkpoint)]), settings.history_path, "parquet", "append", ("file_id", "region_code"))
    pending = f"{settings.history_path}/_pending-{checkpoint}"
    open(pending, "w").close()
    assert read_settings_history(spark, settings).count() == 2
    result = run_merge_job(spark, settings)
    assert (result.status, result.plan.snapshot_id, result.checkpoint_written) == (READY, checkpoint, True)
    assert not os.path.exists(pending)
    stored = read_settings_history(spark, settings).where(F.col("file_id") == checkpoint)
    assert sorted(r["product_id"] for r in stored.collect()) == ["p1", "p2"]
    assert run_merge_job(spark, settings).status == UP_TO_DATE


@pytest.mark.parametrize("upkeep", ["prune", "withdraw"])
def test_upkeep_takes_no_half_moved_checkpoint_for_a_base(spark, upkeep):
    from keyfold.plans import stored

    snapshots = []
    for kept in (True, False):
        settings = _settings(tempfile.mkdtemp(prefix="keyfold-test-"), "parquet")
        rows = [("p0", "R", 9.0, "20240101T000000"), ("p1", "R", 1.0, "20240102T000000.FULL"), ("p2", "R", 3.0, "20240103T000000")]
        _append(_rows(spark, rows), settings)
        with contextlib.suppress(MergeStopped):
            run_merge_job(spark, settings, stop_after="delta")
        # What an object store shows when the run stops while it copies the checkpoint.
        _append(_rows(spark, [("p1", "R", 1.0, "20240103T000000.SNAPSHOT")]), settings)
        open(f"{settings.history_path}/_pending-20240103T000000.SNAPSHOT", "w").close()
        if upkeep == "withdraw":
            # The full load is the only base left, so it can't be withdrawn.
            assert stored.withdraw_from_history(spark, settings.history_path, "20240102T000000.FULL") == []
        elif not kept:
            assert stored.prune_history(spark, settings.history_path) == ["20240101T000000"]
        result = run_merge_job(spark, settings)
        assert (result.status, result.plan.base) == (READY, "20240102T000000.FULL")
        snapshots.append(sorted(map(str, result.snapshot.collect())))
    assert snapshots[0] == snapshots[1] and len(snapshots[0]) == 2
