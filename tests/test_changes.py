"""Hand-worked results of change reports on made-up histories."""

from __future__ import annotations

import datetime as dt

import pytest
from keyfold.plans.reports import region_ancestors

DAY = dt.date(2024, 1, 1)
FIRST = [("a", 1.0, "T1.FULL"), ("b", 2.0, "T1.FULL"), ("c", 3.0, "T1.FULL")]


def test_region_trees_deeper_than_a_hundred_levels_and_cycles(spark):
    chain = [(f"r{k}", f"r{k - 1}" if k else None) for k in range(130)]
    cycle = [("x", "y"), ("y", "x")]
    found = region_ancestors(spark, spark.createDataFrame(chain + cycle, "region_code string, parent_code string")).collect()
    assert len(found) == 130 * 131 // 2 + 4
