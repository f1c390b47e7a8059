"""Upkeep of stored histories, timelines and late batches, on small made-up histories."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from keyfold.costs import COST_TIE_ORDER, HISTORY_PARTITIONING, HISTORY_SCHEMA
from keyfold.operators.timeline import timeline
from keyfold.plans import publish, stored
from keyfold.plans.merge_job import MergeSettings, read_settings_history, run_merge_job
from keyfold.sources.history import read_history
from keyfold.sources.writers import write_table

D = dt.date(2024, 5, 1)
ARRAYS = {"multiLine": True}


def _history(spark, rows, fmt="parquet", options=None):
    """Stores rows of (product, cost, parent, batch, region)."""
    path = os.path.join(tempfile.mkdtemp(prefix="keyfold-test-"), "history")
    data = spark.createDataFrame([(p, D, D, c, c, c, o, f, r) for p, c, o, f, r in rows], HISTORY_SCHEMA)
    write_table(data, path, fmt, "errorifexists", HISTORY_PARTITIONING, options)
    return path


def _options(path):
    root = os.path.dirname(path)
    return {
        "input": {"path": path, "file_type": "json", "options": ARRAYS, "pk_columns": ["product_id"]},
        "output": {
            "path": f"{root}/out", "path_bad": f"{root}/bad", "path_delta": f"{root}/delta",
            "file_type": "json", "write_mode": "overwrite", "partition_column": None,
        },
    }


def test_a_job_file_runs_a_merge_that_its_own_settings_read_back(spark):
    path = _history(spark, [("007", 1.0, None, "T1.FULL", "01"), ("007", 2.5, "", "T2", " b"), ("é\"'", 3.0, None, "T2", "01")], "json", ARRAYS)
    settings = MergeSettings.from_options(_options(path), history_schema=HISTORY_SCHEMA)
    result = run_merge_job(spark, settings)
    assert sorted((r["product_id"], r["cogs"], r["region_code"]) for r in result.snapshot.collect()) == [("007", 2.5, " b"), ("é\"'", 3.0, "01")]
    again = read_settings_history(spark, settings)
    assert again.count() == 5 and again.where(F.col("file_id") == "T2.SNAPSHOT").count() == 2
    assert run_merge_job(spark, settings).status == "UP_TO_DATE"


def test_a_job_file_without_a_setting_is_refused():
    options = _options("/nowhere/history")
    del options["output"]["write_mode"]
    with pytest.raises(ValueError, match="output.write_mode"):
        MergeSettings.from_options(options)


def test_tracing_a_stored_key(spark):
    rows = [
        ("a'b", 1.0, None, "T1.FULL", "R"), ("a'b", 1.0, "T1.FULL", "T1.SNAPSHOT", "R"), ("a'b", 0.5, "T0", "T1.SNAPSHOT", "R"),
        ("a'b", 1.0, "T1.SNAPSHOT", "T3.SNAPSHOT", "R"), ("c", 9.0, None, "T2", "R"), ("c", 9.0, "T2", "T3.SNAPSHOT", "R"),
    ]
    path = _history(spark, rows, "json", ARRAYS)

    def trace(values, start="T3.SNAPSHOT"):
        found = stored.trace_stored_key(spark, path, "json", ARRAYS, ("product_id", "start_date"), values, start, HISTORY_SCHEMA, COST_TIE_ORDER)
        return sorted((r["level"], r["file_id"]) for r in found.collect())

    assert trace(["a'b", "2024-05-01"]) == [(1, "T3.SNAPSHOT"), (2, "T1.SNAPSHOT"), (3, "T1.FULL")]
    assert trace(["c", "2024-05-01"]) == [(1, "T3.SNAPSHOT"), (2, "T2")]
    assert trace(["c", "2024-5-1"]) == trace(["x", None]) == trace(["c", "2024-05-01"], "T9") == []
    with pytest.raises(ValueError):
        trace(["c"])


def test_withdrawing_a_batch_takes_out_the_checkpoints_that_hold_it():
    ids = ["T1.FULL", "T2", "T2.SNAPSHOT", "T3", "T3.SNAPSHOT", "T4.FULL", "T5.SNAPSHOT"]
    assert stored.batches_to_withdraw(ids, "T2") == ["T3.SNAPSHOT", "T2.SNAPSHOT", "T2"]
    assert stored.batches_to_withdraw(ids, "T9") == []
    # Nothing to merge on would remain.
    assert stored.batches_to_withdraw(["T1.FULL", "T2", "T2.SNAPSHOT"], "T1.FULL") == []


def test_compaction_keeps_every_row_also_when_stopped_half_way(spark, monkeypatch):
    rows = [(f"p{i % 7}", float(i % 5), None, f"T{i % 3}", f"0{i % 2}") for i in range(60)]
    path = _history(spark, rows)
    for _ in range(3):
        write_table(read_history(spark, path, schema=HISTORY_SCHEMA).limit(9), f"{path}-more", mode="overwrite")
        write_table(spark.read.schema(HISTORY_SCHEMA).parquet(f"{path}-more"), path, "parquet", "append", HISTORY_PARTITIONING)

    def content():
        return Counter(map(tuple, read_history(spark, path, schema=HISTORY_SCHEMA).collect()))

    before, moves, rename = content(), [], stored.rename

    def stops_half_way(session, source, target):
        moves.append(source)
        if len(moves) == 6:
            raise OSError("stopped")
        return rename(session, source, target)

    monkeypatch.setattr(stored, "rename", stops_half_way)
    with pytest.raises(OSError):
        stored.compact_history(spark, path, HISTORY_SCHEMA)
    monkeypatch.undo()
    assert stored.compact_history(spark, path, HISTORY_SCHEMA) > 6
    assert content() == before
    files = Counter(root for root, _, names in os.walk(path) for n in names if n.endswith(".parquet") and "/_" not in root)
    assert len(files) == 6 and set(files.values()) == {1}
    assert stored.compact_history(spark, path, HISTORY_SCHEMA) == 0


def test_timeline_equals_a_day_by_day_choice(spark):
    draw = random.Random(5)
    day = dt.timedelta(days=1)
    rows = []
    for i in range(400):
        start = D + draw.randrange(40) * day
        rows.append((draw.choice(["a", "b", None]), start, start + draw.randrange(-2, 25) * day, draw.choice([None, float(i)])))
    rows += [("z", None, D, 1.0), ("z", D, None, 1.0), ("y", D, dt.date(9999, 12, 31), 1.0)]
    frame = spark.createDataFrame(rows, "p string, s date, e date, c double")
    got = timeline(frame, ["p"], "s", "e", ["c"], ["c"]).collect()
    chosen = defaultdict(dict)
    for r in got:
        if r["p"] == "y":
            assert (r["valid_from"], r["valid_to"]) == (D, dt.date(9999, 12, 31))
            continue
        for n in range((r["valid_to"] - r["valid_from"]).days + 1):
            assert r["valid_from"] + n * day not in chosen[r["p"]]
            chosen[r["p"]][r["valid_from"] + n * day] = (r["s"], r["e"], r["c"])
    for p in ("a", "b", None):
        for n in range(70):
            today = D + n * day
            held = [r for r in rows if r[0] == p and r[1] and r[2] and r[1] <= today <= r[2]]
            best = min(held, key=lambda r: (-r[1].toordinal(), r[2], r[3] is None, -(r[3] or 0)), default=None)
            assert chosen[p].get(today) == (best and best[1:])
    assert "z" not in chosen


def test_reconciliation_totals_agree(spark, sf001):
    totals = publish.landing_reconciliation(spark, sf001).collect()
    before = Counter((r[0], r[1]) for r in publish.cost_history(spark, sf001).select("file_id", "region_code").collect())
    assert totals and sum(r["accepted_records"] for r in totals) > 0
    for r in totals:
        assert r["history_rows"] == r["accepted_records"] + before[r["file_id"], r["region_code"]]
        assert r["deliveries"] >= r["duplicate_deliveries"] + r["malformed_files"]


def test_rebuild_equals_a_replay_of_source_batches(spark, sf001):
    from keyfold.plans.landing import ingest_landing_files

    landed = [(r["product_id"], r["start_date"], r["end_date"], r["cogs"], r["acogs"], r["ocogs"], None, r["file_id"], r["region_code"]) for r in ingest_landing_files(spark, sf001).collect()]
    history = [tuple(r) for r in publish.cost_history(spark, sf001).collect()] + landed
    start = max(r[7] for r in history if ".FULL" in r[7])
    newest = {}
    for r in history:
        if r[7] < start or ".SNAPSHOT" in r[7]:
            continue
        key = (r[0], r[8], r[1], r[2])
        rank = (r[7], *[(v is not None, v if v is not None else 0) for v in r[3:6]], (r[6] is not None, r[6] or ""))
        if key not in newest or rank > newest[key][0]:
            newest[key] = (rank, r)
    assert Counter(map(tuple, publish.rebuild_with_late_batches(spark, sf001).collect())) == Counter(r for _, r in newest.values())


def test_repaired_codes_join_split_keys_also_when_stopped_half_way(spark, monkeypatch):
    from keyfold.costs import COST_KEY
    from keyfold.operators.merge import state_of

    known = spark.createDataFrame([("US",), ("DE",)], "region_code string")
    old = [
        ("a", 1.0, None, "T1.FULL", "US"), ("a", 2.0, None, "T2", " us"), ("b", 3.0, None, "T1.FULL", "us"), ("c", 4.0, None, "T1.FULL", "??"),
        ("a", 1.0, "T1.FULL", "T3.SNAPSHOT", "US"), ("a", 2.0, "T2", "T3.SNAPSHOT", " us"), ("b", 3.0, "T1.FULL", "T3.SNAPSHOT", "us"),
        ("c", 4.0, "T1.FULL", "T3.SNAPSHOT", "??"), ("d", 5.0, "T1.FULL", "T3.SNAPSHOT", "DE"),
    ]
    repaired = [("a", 2.0, "US"), ("b", 3.0, "US"), ("c", 4.0, "??"), ("d", 5.0, "DE")]
    rename = stored.rename

    # A head that is merged already, and one with a new batch.
    for newer, expected in ([], repaired), ([("b", 7.0, None, "T4", "Us")], [("b", 7.0, "US") if r[0] == "b" else r for r in repaired]):
        path = _history(spark, old + newer)

        def read():
            return read_history(spark, path, schema=HISTORY_SCHEMA)

        def costs(rows):
            return sorted((r["product_id"], r["cogs"], r["region_code"]) for r in rows.collect())

        def repair():
            return costs(stored.repair_codes(spark, path, HISTORY_SCHEMA, known, COST_KEY, COST_TIE_ORDER))

        moves = []

        def stops(session, source, target):
            moves.append(source)
            if len(moves) == 5:
                raise OSError("stopped")
            return rename(session, source, target)

        monkeypatch.setattr(stored, "rename", stops)
        with pytest.raises(OSError):
            repair()
        monkeypatch.undo()
        assert repair() == expected == repair() == costs(state_of(read(), COST_KEY, tie_cols=COST_TIE_ORDER))
        assert {r[0] for r in read().select("region_code").distinct().collect()} == {"US", "DE", "??"}
        # Every delivered row is still there once.
        delivered = Counter((r[0], r[1], r[3]) for r in old + newer if "SNAPSHOT" not in r[3])
        assert Counter((r["product_id"], r["cogs"], r["file_id"]) for r in read().collect() if "SNAPSHOT" not in r["file_id"]) == delivered
