"""Stored totals and adjustments with what was known, against plain SQL and over several merges."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from keyfold.costs import COST_KEY, COST_TIE_ORDER, HISTORY_SCHEMA
from keyfold.operators.merge import merge_history, stamp_provenance
from keyfold.plans import adjustments, rollup
from keyfold.sources.workspace import new_run_dir
from tests.oracle import assert_same_rows, rows_of, sql_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(adjustments.adjustment_context, adjustments.ADJUSTMENT_CONTEXT_SQL), (rollup.rollup_maintenance, rollup.ROLLUP_MAINTENANCE_SQL)], ids=["context", "totals"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    tables = os.path.join(data_root, scale)
    assert_same_rows(rows_of(job(spark, tables)), sql_rows(tables, sql))


def test_totals_follow_merge_after_merge(spark, monkeypatch):
    draw = random.Random(3)
    day = dt.date(2024, 1, 1)

    def batch(name, n):
        """Made-up rows with repeated keys and missing costs."""
        return [(draw.choice(["a", "b", "c", "d", None]), draw.choice([day, None]), None, draw.choice([None, 1.5, 2.0, float(k)]), 1.0, None, None, name, draw.choice(["R", "S"])) for k in range(n)]

    products = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", None)], "product_id string, category string")
    regions = spark.createDataFrame([("R", "DE")], "region_code string, country_code string")
    store = rollup.TotalsStore(spark, new_run_dir(spark, "totals-test"), products, regions)
    rebuilt, changed = [], rollup._changed
    monkeypatch.setattr(rollup, "_changed", lambda *args: rebuilt.append(args[2]) or changed(*args))
    history = []
    for name, n in [("T1.FULL", 30), ("T2", 5), ("T3", 4), ("T4.FULL", 20), ("T5", 6)]:
        history += batch(name, n)
        table = spark.createDataFrame(history, HISTORY_SCHEMA)
        merged, plan = merge_history(table, COST_KEY, tie_cols=COST_TIE_ORDER)
        _, after = rollup.maintain_totals(table, store)
        assert_same_rows(rows_of(after), rows_of(store.totals(merged)))
        assert_same_rows(rows_of(rollup.maintain_totals(table, store)[1]), rows_of(after))
        history += [tuple(row) for row in stamp_provenance(merged, plan.snapshot_id).collect()]
        assert_same_rows(rows_of(rollup.maintain_totals(spark.createDataFrame(history, HISTORY_SCHEMA), store)[1]), rows_of(after))
    # Only full loads are totalled from all rows.
    assert rebuilt == ["T1.SNAPSHOT", "T2.SNAPSHOT", "T4.SNAPSHOT"]
