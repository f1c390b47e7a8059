"""Properties: id expressions agree with their Python twins; merging equals folding upserts."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyfold.costs import COST_KEY, COST_TIE_ORDER
from keyfold.functions.batch_ids import batch_kind, batch_stamp, kind_of, snapshot_id_for, snapshot_id_of, stamp_of
from keyfold.operators import keyed
from keyfold.operators.catalog import plan_merge
from keyfold.operators.merge import merge_history, newest_row_per_key
from keyfold.plans.inputs import cost_history

stamps = st.sampled_from(["20240101T000000", "20240101T000001", "20231231T235959", "2024", ""])
markers = st.sampled_from(["", ".FULL", ".SNAPSHOT", ".full", ".FULL.SNAPSHOT", ".SNAPSHOT.FULL", ".x", "..FULL"])
ids = st.builds(lambda s, m, t: s + m + t, stamps, markers, st.sampled_from(["", "x", ".1"]))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ids, min_size=1, max_size=40))
def test_id_expressions_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "file_id string")
    got = df.select("file_id", batch_kind("file_id").alias("k"), batch_stamp("file_id").alias("s"), snapshot_id_for(F.col("file_id")).alias("n")).collect()
    for r in got:
        assert r["k"] == kind_of(r["file_id"])
        assert r["s"] == stamp_of(r["file_id"])
        assert r["n"] == snapshot_id_of(r["file_id"])


def test_merge_equals_folding_upserts_batch_by_batch(spark, sf001):
    history = cost_history(spark, sf001)
    plan = plan_merge(history)
    in_range = history.where(plan.range_filter())
    batches = sorted(r[0] for r in in_range.select("file_id").distinct().collect())
    state = newest_row_per_key(in_range.where(F.col("file_id") == batches[0]), COST_KEY, tie_cols=COST_TIE_ORDER)
    for b in batches[1:]:
        newest = newest_row_per_key(in_range.where(F.col("file_id") == b), COST_KEY, tie_cols=COST_TIE_ORDER)
        state = keyed.upsert(state, newest, COST_KEY)
    merged, _ = merge_history(history, COST_KEY, plan, tie_cols=COST_TIE_ORDER)
    assert Counter(map(tuple, state.collect())) == Counter(map(tuple, merged.select(*state.columns).collect()))


# Random small histories, made up by hypothesis: a few keys (some with null parts),
# batch ids with and without markers, repeated keys inside a batch, null costs.
_ids = st.sampled_from(["T1", "T2", "T2.FULL", "T3", "T3.SNAPSHOT", "T4", "T4.full", "T5.FULL", "T6"])
_products = st.sampled_from(["a", "b", None])
_costs = st.one_of(st.none(), st.sampled_from([1.0, 2.0, -1.0]))
_rows = st.lists(st.tuples(_products, st.sampled_from(["R", None]), _costs, _costs, _ids), min_size=0, max_size=14)


def _brute_merge(rows):
    """The merge rules, applied row by row in Python."""
    if not rows:
        return "EMPTY", []
    ids = {r[4] for r in rows}
    head = max(ids)
    fulls = [i for i in ids if kind_of(i) == "FULL"]
    snaps = [i for i in ids if kind_of(i) == "SNAPSHOT"]
    lf, ls = (max(fulls) if fulls else None), (max(snaps) if snaps else None)
    base = ls if lf is None else lf if ls is None else (lf if stamp_of(lf) > stamp_of(ls) else ls)
    if kind_of(head) == "SNAPSHOT":
        return "UP_TO_DATE", []
    if kind_of(head) == "FULL":
        return "READY", sorted((r for r in rows if r[4] == head), key=repr)
    if base is None:
        return "NO_BASE", []
    best = {}
    for r in rows:
        if not (base <= r[4] <= head):
            continue
        rank = (r[4], tuple((v is not None, v if v is not None else 0) for v in (r[2], r[3])))
        k = (r[0], r[1])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return "READY", sorted((v[1] for v in best.values()), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(_rows)
def test_merge_matches_the_rules_on_random_histories(spark, rows):
    import datetime as dt

    from keyfold.costs import HISTORY_SCHEMA

    day = dt.date(2024, 1, 1)
    data = [(p, day, day, c, a, 0.0, None, f, r) for p, r, c, a, f in rows]
    history = spark.createDataFrame(data, HISTORY_SCHEMA)
    merged, plan = merge_history(history, COST_KEY, tie_cols=COST_TIE_ORDER)
    status, expected = _brute_merge(rows)
    assert plan.status == status
    got = sorted(((r["product_id"], r["region_code"], r["cogs"], r["acogs"], r["file_id"]) for r in merged.collect()), key=repr)
    assert got == expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(_products, _costs), max_size=6),
    st.lists(st.tuples(_products, _costs), max_size=6),
)
def test_upsert_replaces_whole_rows_by_key(spark, base_rows, update_rows):
    base = spark.createDataFrame(base_rows, "key string, v double")
    updates = spark.createDataFrame(update_rows, "key string, v double")
    expected = {}
    for k, v in base_rows:
        if k not in expected or (v is not None, v or 0) > (expected[k] is not None, expected[k] or 0):
            expected[k] = v
    newest = {}
    for k, v in update_rows:
        if k not in newest or (v is not None, v or 0) > (newest[k] is not None, newest[k] or 0):
            newest[k] = v
    expected.update(newest)
    got = {r["key"]: r["v"] for r in keyed.upsert(base, updates, ["key"], tie_cols=["v"]).collect()}
    assert got == expected
