"""Suggested codes and shared keys against comparisons of all pairs."""

from __future__ import annotations

import random

from keyfold.operators.suggestions import similar_codes
from keyfold.plans import approx, reports
from keyfold.plans.reports import COSTS_WITHOUT_PRODUCT_SQL
from tests.oracle import duck


def one_edit(a, b):
    if a == b:
        return False
    swaps = {a[:k] + a[k + 1] + a[k] + a[k + 2 :] for k in range(len(a) - 1)}
    letters = set(b)
    removed = {a[:k] + a[k + 1 :] for k in range(len(a))}
    added = {a[:k] + x + a[k:] for k in range(len(a) + 1) for x in letters}
    changed = {a[:k] + x + a[k + 1 :] for k in range(len(a)) for x in letters}
    return b in swaps | removed | added | changed


def test_similar_codes_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(6)
    codes = [["".join(draw.choice("01é ") for _ in range(draw.randint(0, 6))) for _ in range(150)] + [None] for _ in range(2)]
    unknown, known = (spark.createDataFrame([(code,) for code in some], "code string") for some in codes)
    expected = {(a, b) for a in codes[0] for b in codes[1] if None not in (a, b) and one_edit(a, b)}
    assert {tuple(row) for row in similar_codes(unknown, known, "code").collect()} == expected and len(expected) > 300


def test_suggested_products_are_those_of_the_master_closest_in_cost(spark, sf001):
    found = reports.product_id_suggestions(spark, sf001).collect()
    con = duck(sf001)
    master = {row[0] for row in con.execute("SELECT DISTINCT product_id FROM products").fetchall()}
    lacking = {row[0] for row in con.execute(COSTS_WITHOUT_PRODUCT_SQL).fetchall() if row[0]}
    expected = {product: sum(one_edit(product, other) for other in master) for product in lacking}
    counts = {product: 0 for product in lacking}
    for row in found:
        assert row.suggested_id in master and one_edit(row.product_id, row.suggested_id)
        counts[row.product_id] += 1
    assert counts == {product: min(3, n) for product, n in expected.items()} and found
    gaps = {(row.product_id, row["rank"]): row.cost_gap for row in found}
    assert all(gap is None or gaps.get((product, rank - 1), 0) <= gap for (product, rank), gap in gaps.items())


def test_shared_keys_of_batches(spark, sf001):
    con = duck(sf001)
    con.execute("CREATE TABLE k AS SELECT DISTINCT file_id, product_id, region_code, start_date, end_date FROM cost_history")
    exact = con.execute("""
        SELECT a.file_id, b.file_id, count(*) FROM k a JOIN k b ON a.file_id < b.file_id AND a.product_id IS NOT DISTINCT FROM b.product_id
        AND a.region_code IS NOT DISTINCT FROM b.region_code AND a.start_date IS NOT DISTINCT FROM b.start_date
        AND a.end_date IS NOT DISTINCT FROM b.end_date GROUP BY ALL""").fetchall()
    assert {(r.earlier, r.later, r.shared_keys) for r in approx.batch_key_overlap(spark, sf001).collect()} == set(exact)
