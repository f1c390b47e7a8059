"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import pytest

from keyfold.plans import approx
from keyfold.plans.merge import BUILD_SNAPSHOT_SQL
from tests.oracle import duck


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_distinct_keys_within_five_percent_and_exact_when_small(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    got = {r["file_id"]: r["approx_keys"] for r in approx.approx_distinct_keys_per_batch(spark, tables).collect()}
    con = duck(tables)
    exact = dict(
        con.execute(
            "SELECT file_id, count(DISTINCT (product_id, region_code, start_date, end_date)) FROM cost_history GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for fid, n in exact.items():
        if n <= 100:
            assert got[fid] == n, fid
        else:
            assert abs(got[fid] - n) <= 0.05 * n, fid


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quantiles_are_values_of_the_right_rank(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    got = {r["region_code"]: r for r in approx.approx_cost_quantiles_by_region(spark, tables).collect()}
    con = duck(tables)
    values = {}
    for region, cogs in con.execute(
        f"SELECT region_code, cogs FROM ({BUILD_SNAPSHOT_SQL}) WHERE cogs IS NOT NULL"
    ).fetchall():
        values.setdefault(region, []).append(cogs)
    assert set(got) == set(values)
    for region, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[region]["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[region][name]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (region, name)
            assert min(abs(r - target) for r in ranks) <= slack, (region, name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.1"])
def test_heavy_regions_cover_five_percent_and_nothing_below_four(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    got = {r["region_code"]: r["approx_rows"] for r in approx.approx_heavy_regions(spark, tables).collect()}
    con = duck(tables)
    total = con.execute("SELECT count(*) FROM cost_history").fetchall()[0][0]
    counts = dict(con.execute("SELECT region_code, count(*) FROM cost_history GROUP BY 1").fetchall())
    for region, n in counts.items():
        if n >= 0.05 * total:
            assert region in got
        if n < 0.04 * total:
            assert region not in got
    for region, est in got.items():
        assert abs(est - counts[region]) <= 0.01 * counts[region]
