"""The merge rules on four small histories of made-up costs, one per kind of head and base."""

from __future__ import annotations

import datetime as dt

import pytest

from keyfold.costs import COST_KEY, COST_TIE_ORDER, HISTORY_SCHEMA
from keyfold.operators.catalog import READY, UP_TO_DATE
from keyfold.operators.merge import extract_delta, merge_history

SPRING = (dt.date(2024, 3, 1), dt.date(2024, 5, 31))
MON, TUE, WED, THU = (f"202403{day}T060000" for day in (11, 12, 13, 14))

# Each history lists (product, cost, batch). What a merge keeps follows from the rules:
# nothing from before the base, the newest row of a product, and of a FULL head every row.
HISTORIES = {
    "delta_on_full": [
        ("nut", 4.1, MON), ("rivet", 1.2, MON),
        ("nut", 4.2, f"{TUE}.FULL"), ("bolt", 7.5, f"{TUE}.FULL"),
        ("gear", 30.0, WED), ("nut", 4.3, WED), ("nut", 4.4, THU),
    ],
    "full_head": [
        ("gear", 30.0, f"{MON}.FULL"), ("bolt", 7.5, TUE),
        ("nut", 4.2, f"{WED}.FULL"), ("nut", 4.6, f"{WED}.FULL"), ("cog", 12.0, f"{WED}.FULL"),
    ],
    "delta_on_snapshot": [
        ("rivet", 1.2, f"{MON}.FULL"), ("bolt", 7.5, f"{TUE}.SNAPSHOT"), ("nut", 4.2, f"{TUE}.SNAPSHOT"),
        ("bolt", 7.9, WED), ("gear", 31.0, THU),
    ],
    "snapshot_head": [("nut", 4.2, f"{MON}.FULL"), ("nut", 4.3, TUE), ("nut", 4.3, f"{TUE}.SNAPSHOT")],
}
MERGED = {
    "delta_on_full": (f"{THU}.SNAPSHOT", {("nut", 4.4), ("bolt", 7.5), ("gear", 30.0)}, {("nut", 4.4), ("bolt", 7.5), ("gear", 30.0)}),
    "full_head": (f"{WED}.SNAPSHOT", {("nut", 4.2), ("nut", 4.6), ("cog", 12.0)}, {("nut", 4.2), ("nut", 4.6), ("cog", 12.0)}),
    "delta_on_snapshot": (f"{THU}.SNAPSHOT", {("bolt", 7.9), ("nut", 4.2), ("gear", 31.0)}, {("bolt", 7.9), ("gear", 31.0)}),
}


def merged(spark, name):
    rows = [(product, *SPRING, cost, cost / 2, None, None, batch, "north") for product, cost, batch in HISTORIES[name]]
    return merge_history(spark.createDataFrame(rows, HISTORY_SCHEMA), COST_KEY, tie_cols=COST_TIE_ORDER)


def costs(df):
    return {(row["product_id"], row["cogs"]) for row in df.collect()}


@pytest.mark.parametrize("name", list(MERGED))
def test_a_merge_keeps_what_the_rules_say(spark, name):
    rows, plan = merged(spark, name)
    assert (plan.snapshot_id, costs(rows), costs(extract_delta(rows))) == MERGED[name]
    assert plan.status == READY


def test_nothing_is_merged_after_a_snapshot(spark):
    rows, plan = merged(spark, "snapshot_head")
    assert (plan.status, plan.snapshot_id, rows.count()) == (UP_TO_DATE, None, 0)
