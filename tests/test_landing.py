"""Landing ingestion against a plain-Python reading of the same files."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyfold.costs import HISTORY_SCHEMA, LANDING_SCHEMA
from keyfold.plans import landing, publish
from keyfold.plans.merge import STAMP_PROVENANCE_SQL
from keyfold.sources.history import read_history
from tests.oracle import assert_same_rows, duck, rows_of

FIELDS = ("product_id", "start_date", "end_date", "cogs", "acogs", "ocogs")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


class Num(str):
    pass


def _reject(name):
    raise ValueError(name)


def _parse(content):
    try:
        doc = json.loads(content, parse_float=Num, parse_int=Num, parse_constant=_reject)
    except ValueError:
        return None
    if not isinstance(doc, list) or not all(isinstance(e, dict) for e in doc):
        return None
    return doc


def _date(v):
    if v is None:
        return True, None
    if isinstance(v, str) and not isinstance(v, Num) and ISO.match(v):
        try:
            return True, dt.date.fromisoformat(v)
        except ValueError:
            return False, None
    return False, None


def _number(v):
    if v is None:
        return True, None
    if isinstance(v, Num):
        return True, float(v)
    return False, None


def brute_force(tables_dir):
    con = duck(tables_dir)
    files = con.execute("SELECT path, file_id, region_code, received_at, content FROM cost_files").fetchall()
    first = {}
    for path, fid, region, received, content in files:
        k = (fid, region, content)
        if k not in first or (received, path) < first[k][:2]:
            first[k] = (received, path)
    kept_paths = {v[1] for v in first.values()}
    valid, quarantine = [], []
    for path, fid, region, _received, content in files:
        if path not in kept_paths:
            quarantine.append((path, fid, region, None, "duplicate_delivery"))
            continue
        doc = _parse(content)
        if doc is None:
            quarantine.append((path, fid, region, None, "malformed_file"))
            continue
        for i, rec in enumerate(doc):
            pid = rec.get("product_id")
            ok = isinstance(pid, str) and not isinstance(pid, Num)
            d_ok = [_date(rec.get(f)) for f in ("start_date", "end_date")]
            n_ok = [_number(rec.get(f)) for f in ("cogs", "acogs", "ocogs")]
            if ok and all(o for o, _ in d_ok) and all(o for o, _ in n_ok):
                valid.append((path, i, fid, region, pid, d_ok[0][1], d_ok[1][1], n_ok[0][1], n_ok[1][1], n_ok[2][1]))
            else:
                quarantine.append((path, fid, region, i, "bad_record"))
    return valid, quarantine


def _counter(rows):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ingestion_and_quarantine_match_a_plain_reading(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    valid, quarantine = brute_force(tables)
    assert_same_rows(rows_of(landing.ingest_landing_files(spark, tables)), _counter(valid))
    assert_same_rows(rows_of(landing.landing_quarantine(spark, tables)), _counter(quarantine))


def test_daily_refresh_equals_merging_the_history_with_the_ingested_rows(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    valid, _ = brute_force(tables)
    con = duck(tables)
    con.execute("CREATE TABLE landed (product_id VARCHAR, start_date DATE, end_date DATE, cogs DOUBLE, acogs DOUBLE, ocogs DOUBLE, o_file_id VARCHAR, file_id VARCHAR, region_code VARCHAR)")
    con.executemany(
        "INSERT INTO landed VALUES (?, ?, ?, ?, ?, ?, NULL, ?, ?)",
        [(r[4], r[5], r[6], r[7], r[8], r[9], r[2], r[3]) for r in valid],
    )
    con.execute("CREATE VIEW whole AS SELECT * FROM cost_history UNION ALL SELECT * FROM landed")
    expected = _counter(con.execute(STAMP_PROVENANCE_SQL.replace("cost_history", "whole")).fetchall())
    assert_same_rows(rows_of(publish.daily_cost_refresh(spark, tables)), expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_scan_keeps_values_as_written(spark, data_root, scale):
    from keyfold.plans.io import scan_with_options

    tables = os.path.join(data_root, scale)
    con = duck(tables)
    expected = []
    for path, content in con.execute("SELECT path, content FROM cost_files").fetchall():
        doc = _parse(content)
        if doc is None:
            continue
        for i, rec in enumerate(doc):
            texts = []
            for f in FIELDS:
                v = rec.get(f)
                if v is None:
                    texts.append(None)
                elif isinstance(v, (Num, str)):
                    texts.append(str(v))
                elif isinstance(v, bool):
                    texts.append("true" if v else "false")
                else:
                    texts.append(json.dumps(v, ensure_ascii=False))
            expected.append((path, i, *texts))
    assert_same_rows(rows_of(scan_with_options(spark, tables)), Counter(expected))


def test_ingest_and_refresh_reruns_add_and_write_nothing(spark, data_root):
    from keyfold.plans.inputs import cost_files
    from keyfold.plans.merge_job import read_settings_history, run_merge_job

    tables = os.path.join(data_root, "sf0.001")
    settings = publish.live_history(spark, tables, "rerun-test")
    run_root = settings.history_path.rsplit("/", 1)[0]
    first = landing.ingest_landing(spark, cost_files(spark, tables), settings.history_path, f"{run_root}/first")
    assert first.added_files
    rows_after_first = read_settings_history(spark, settings).count()
    second = landing.ingest_landing(spark, cost_files(spark, tables), settings.history_path, f"{run_root}/second")
    assert second.added_files == []
    assert read_settings_history(spark, settings).count() == rows_after_first
    assert run_merge_job(spark, settings).status == "READY"
    again = run_merge_job(spark, settings)
    assert again.status == "UP_TO_DATE" and not again.checkpoint_written


def test_landing_folder_reads_whole_files_with_folder_values(spark):
    from keyfold.operators import landing as landing_ops
    from keyfold.sources.landing import read_landing_folder

    root = tempfile.mkdtemp(prefix="keyfold-test-")
    # Made-up deliveries: a multi-line array, a JSON Lines file and a truncated file.
    files = {
        "file_id=20240101T020000/region_code=R1/a.json": json.dumps(
            [{"product_id": "0001", "start_date": "2024-01-01", "cogs": 12.30}, {"product_id": "0002", "cogs": 1}], indent=2
        ).replace("12.3", "12.30"),
        "file_id=20240101T020000/region_code=R2/b.json": '{"product_id": "0003"}\n{"product_id": "0004"}',
        "file_id=20240102T020000/region_code=R1/c.json": '[{"product_id": "0005", "cogs": 1.5}',
    }
    for rel, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "w") as fh:
            fh.write(text)
    delivered = read_landing_folder(spark, root)
    assert sorted((r["file_id"], r["region_code"]) for r in delivered.collect()) == [
        ("20240101T020000", "R1"),
        ("20240101T020000", "R2"),
        ("20240102T020000", "R1"),
    ]
    parsed = landing_ops.parsed_deliveries(landing_ops.kept_deliveries(delivered))
    records = landing_ops.landing_records(parsed)
    assert sorted((r["product_id"], r["cogs"]) for r in records.collect()) == [("0001", "12.30"), ("0002", "1")]
    assert parsed.where(F.col("records").isNull()).count() == 2


def _delivered(spark, files):
    """Made-up deliveries from (path, batch, region, hour of arrival, content)."""
    rows = [(p, f, r, dt.datetime(2024, 1, 1, hour), text) for p, f, r, hour, text in files]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_a_later_file_of_the_same_batch_and_region_reaches_the_history(spark):
    root = tempfile.mkdtemp(prefix="keyfold-test-")
    first = ("a", "20240101T010000", "R1", 1, '[{"product_id": "1", "cogs": 1}]')
    second = ("b", "20240101T010000", "R1", 5, '[{"product_id": "2", "cogs": 2}]')
    copy = ("c", "20240101T010000", "R1", 6, first[4])
    for run, files in enumerate([[first], [first, second], [second, copy]]):
        landing.ingest_landing(spark, _delivered(spark, files), f"{root}/history", f"{root}/run{run}")
    history = read_history(spark, f"{root}/history", "parquet", HISTORY_SCHEMA)
    assert sorted(r["product_id"] for r in history.collect()) == ["1", "2"]


def test_texts_that_are_not_json_are_quarantined_beside_good_files(spark):
    root = tempfile.mkdtemp(prefix="keyfold-test-")
    # Deliberately corrupted files, made up for the test.
    bad = ['[{"cogs": NaN}]', '[{"cogs": -Infinity}]', "[" * 200_000, '[{"product_id": "\\ud83d"}]']
    files = [(f"bad{k}", "20240101T010000", "R1", 1, text) for k, text in enumerate(bad)]
    files.append(("good", "20240101T010000", "R1", 1, '[{"product_id": "\\ud83d\\ude00"}]'))
    found = landing.ingest_landing(spark, _delivered(spark, files), f"{root}/history", f"{root}/run")
    assert [r["product_id"] for r in found.records.collect()] == ["\U0001f600"]
    assert sorted((r["path"], r["reason"]) for r in found.quarantine.collect()) == [(f"bad{k}", "malformed_file") for k in range(4)]
