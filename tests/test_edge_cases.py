"""Edge cases of ids, keys, schemas and reads, on small made-up histories built by each test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from keyfold.costs import COST_KEY, COST_TIE_ORDER, HISTORY_SCHEMA
from keyfold.functions.batch_ids import snapshot_id_of
from keyfold.operators import keyed
from keyfold.operators.catalog import EMPTY, NO_BASE, READY, plan_merge
from keyfold.operators.merge import merge_history
from keyfold.sources.history import empty_like, read_history, safe_read
from keyfold.sources.writers import write_table

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 12, 31)


def rows(spark, data):
    """History rows from (product, region, cogs, file_id) tuples; other columns fixed."""
    return spark.createDataFrame(
        [(p, D1, D2, c, 1.0, 2.0, None, f, r) for p, r, c, f in data], HISTORY_SCHEMA
    )


def test_snapshot_closing_a_full_is_the_base(spark):
    h = rows(spark, [("a", "R", 1.0, "T1"), ("a", "R", 2.0, "T1.FULL"), ("a", "R", 3.0, "T1.SNAPSHOT"), ("a", "R", 4.0, "T2")])
    plan = plan_merge(h)
    assert plan.base == "T1.SNAPSHOT" and plan.status == READY
    snap, _ = merge_history(h, COST_KEY, plan, tie_cols=COST_TIE_ORDER)
    assert [r["cogs"] for r in snap.collect()] == [4.0]


def test_only_deltas_has_no_base_and_no_rows_is_empty(spark):
    h = rows(spark, [("a", "R", 1.0, "T1"), ("b", "R", 1.0, "T2")])
    assert plan_merge(h).status == NO_BASE
    assert plan_merge(h.limit(0)).status == EMPTY
    snap, plan = merge_history(h, COST_KEY, tie_cols=COST_TIE_ORDER, bootstrap=True)
    assert plan.status == READY and snap.count() == 2


def test_lower_case_full_marker_is_a_delta(spark):
    assert snapshot_id_of("T.full") == "T.full.SNAPSHOT"
    assert snapshot_id_of("T.FULL") == "T.SNAPSHOT"
    assert plan_merge(rows(spark, [("a", "R", 1.0, "T.full")])).status == NO_BASE


def test_repeated_key_in_delta_has_one_winner_and_full_head_keeps_both(spark):
    h = rows(spark, [("a", "R", 1.0, "T1.FULL"), ("a", "R", 5.0, "T2"), ("a", "R", 7.0, "T2"), ("a", "R", None, "T2")])
    snap, _ = merge_history(h, COST_KEY, tie_cols=COST_TIE_ORDER)
    assert [r["cogs"] for r in snap.collect()] == [7.0]
    full = rows(spark, [("a", "R", 1.0, "T1.FULL"), ("a", "R", 2.0, "T1.FULL")])
    snap, _ = merge_history(full, COST_KEY, tie_cols=COST_TIE_ORDER)
    assert sorted(r["cogs"] for r in snap.collect()) == [1.0, 2.0]


def test_late_delta_below_base_is_ignored_and_missing_key_in_full_is_gone(spark):
    h = rows(
        spark,
        [("a", "R", 1.0, "T1"), ("b", "R", 1.0, "T1"), ("a", "R", 2.0, "T3.FULL"), ("a", "R", 9.0, "T2"), ("c", "R", 3.0, "T4")],
    )
    snap, _ = merge_history(h, COST_KEY, tie_cols=COST_TIE_ORDER)
    assert sorted((r["product_id"], r["cogs"]) for r in snap.collect()) == [("a", 2.0), ("c", 3.0)]


def test_partition_values_stay_text_with_an_explicit_schema(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="keyfold-test-"), "h")
    h = rows(spark, [("007", "007", 1.0, "20240101T000000"), ("x", " R ", 2.0, "20240101T000000.FULL")])
    write_table(h, path, "parquet", "errorifexists", ("file_id", "region_code"))
    back = read_history(spark, path, "parquet", HISTORY_SCHEMA)
    assert sorted(r["region_code"] for r in back.collect()) == [" R ", "007"]
    assert dict(back.dtypes)["region_code"] == "string"


def test_upsert_matches_columns_by_name_and_keeps_payload_named_rn(spark):
    base = spark.createDataFrame([("k", 1, "old")], "key string, rn int, version string")
    updates = spark.createDataFrame([("new", "k", 2)], "version string, key string, rn int")
    out = keyed.upsert(base, updates, ["key"]).collect()
    assert [(r["key"], r["rn"], r["version"]) for r in out] == [("k", 2, "new")]


def test_null_keys_merge_in_upsert_and_survive_exclusion(spark):
    base = spark.createDataFrame([(None, 1.0), ("a", 1.0)], "key string, v double")
    updates = spark.createDataFrame([(None, 2.0)], "key string, v double")
    assert sorted((r["key"] or "", r["v"]) for r in keyed.upsert(base, updates, ["key"]).collect()) == [("", 2.0), ("a", 1.0)]
    bad = spark.createDataFrame([(None,), ("a",)], "key string")
    kept = keyed.exclude_keys(base.union(base), bad, ["key"]).collect()
    assert [(r["key"], r["v"]) for r in kept] == [(None, 1.0)]


def test_safe_read_of_a_missing_path_has_the_schema(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="keyfold-test-"), "nothing-here")
    df = safe_read(spark, missing, HISTORY_SCHEMA)
    assert df.count() == 0 and df.schema == HISTORY_SCHEMA


def test_empty_output_written_and_read_back_keeps_schema(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="keyfold-test-"), "empty")
    write_table(empty_like(spark, HISTORY_SCHEMA), path, "parquet", "errorifexists", "region_code")
    back = safe_read(spark, path, HISTORY_SCHEMA)
    assert back.count() == 0 and back.schema == HISTORY_SCHEMA


def test_safe_read_of_an_existing_batch_returns_its_rows(spark, sf001):
    from keyfold.plans.io import safe_read as safe_read_batch
    from keyfold.plans.inputs import cost_history

    history = cost_history(spark, sf001)
    batch = history.agg(F.max("file_id")).first()[0]
    assert safe_read_batch(spark, sf001, batch).count() == history.where(F.col("file_id") == batch).count()
    absent = safe_read_batch(spark, sf001)
    assert absent.count() == 0 and absent.schema == history.schema
