"""The anomaly score, learned on the history, singles out anomalies it has not seen."""

from __future__ import annotations

import datetime as dt
import os

from keyfold.costs import COST_KEY, COST_PAYLOAD, COST_TIE_ORDER
from keyfold.functions.batch_ids import is_snapshot
from keyfold.operators import anomaly
from keyfold.operators.changes import versions_per_batch
from keyfold.plans.inputs import cost_history


def _fitted(spark, tables):
    versions = versions_per_batch(
        cost_history(spark, tables).where(~is_snapshot("file_id")), COST_KEY, COST_TIE_ORDER, COST_PAYLOAD
    )
    return anomaly.fit(anomaly.update_features(versions, COST_KEY))


def test_injected_anomalies_score_high_and_ordinary_updates_low(spark, data_root):
    model = _fitted(spark, os.path.join(data_root, "sf0.01"))
    d0, d1 = dt.date(2024, 1, 1), dt.date(2024, 6, 30)
    rows = []
    # Made-up cost series for the test: ten keys whose cost moves by under 2% per batch.
    for k in range(10):
        for b in range(6):
            cogs = 50.0 + k + 0.5 * b
            rows.append((f"{k:010d}", "XX01", d0, d1, cogs, cogs * 1.05, cogs * 1.1, None, f"2024010{b + 1}T020000", "normal"))
    # Odd rows: a cost ten times too high, a negative cost, and a window that ends before it starts.
    rows.append(("0000000000", "XX01", d0, d1, 600.0, 630.0, 660.0, None, "20240107T020000", "odd"))
    rows.append(("0000000001", "XX01", d0, d1, -51.0, 53.0, 56.0, None, "20240107T020000", "odd"))
    rows.append(("0000000002", "XX01", d1, d0, 53.0, 55.0, 58.0, None, "20240107T020000", "odd"))
    schema = "product_id string, region_code string, start_date date, end_date date, cogs double, acogs double, ocogs double, o_file_id string, file_id string, kind string"
    made = spark.createDataFrame(rows, schema)
    versions = versions_per_batch(made, COST_KEY, COST_TIE_ORDER, (*COST_PAYLOAD, "kind"))
    scored = anomaly.score(model, anomaly.update_features(versions, COST_KEY)).collect()
    odd = [r for r in scored if r["kind"] == "odd"]
    normal = [r for r in scored if r["kind"] == "normal"]
    assert len(odd) == 3 and all(r["suspicious"] for r in odd)
    assert not any(r["suspicious"] for r in normal)
    assert min(r["score"] for r in odd) > max(r["score"] for r in normal)
