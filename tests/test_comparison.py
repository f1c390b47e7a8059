"""Tables that differ in few rows, against a plain count."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from keyfold.operators import comparison
from keyfold.operators.comparison import compare_rows, differing_branches

SCHEMA = "folder string, name string, a double, b double"


def plain(a, b):
    found = {}
    for rows, side in ((a, 0), (b, 1)):
        for row in rows:
            found.setdefault(row[0], [0, 0, 0, 0])[side] += 1
    for side, left in ((2, Counter(a) - Counter(b)), (3, Counter(b) - Counter(a))):
        for row, n in left.items():
            found[row[0]][side] += n
    return {(folder, *counts) for folder, counts in found.items() if counts[2] or counts[3]}


@pytest.mark.parametrize("ranges", [1, 256])
def test_differences_equal_a_count_of_all_rows(spark, monkeypatch, ranges):
    monkeypatch.setattr(comparison, "RANGES", ranges)
    draw = random.Random(4)
    values = [None, 0.0, 1.0, 2.0]
    a = [(draw.choice(["f1", "f2", "f3", None]), draw.choice([None, "", "x"]), draw.choice(values), draw.choice(values)) for _ in range(600)]
    b = [row for row in a if row[0] != "f2"][3:] + [row for row in a if row[0] == "f2"][::-1]
    # A null that moved to another column, an empty text for a null, and a folder of its own.
    b += [("f3", "x", 1.0, None), ("f3", "", None, None), ("f4", None, None, None)]
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in (a + [("f3", "x", None, 1.0), ("f3", None, None, None)], b)]
    expected = plain(a + [("f3", "x", None, 1.0), ("f3", None, None, None)], b)
    assert {tuple(row) for row in compare_rows(*frames, ["folder"]).collect()} == expected
    assert {tuple(row) for row in compare_rows(*frames[::-1], ["folder"]).collect()} == {(f, rb, ra, ob, oa) for f, ra, rb, oa, ob in expected}
    assert compare_rows(frames[0], frames[0].repartition(3), ["folder"]).isEmpty()


def test_equal_ranges_are_not_opened(spark):
    a = spark.range(10_000).selectExpr("'f' folder", "cast(id as string) name", "1D a", "2D b")
    b = a.where("name <> '77'")
    assert differing_branches(a, b, ["folder"]).where("differs").count() == 1
    assert [tuple(row) for row in compare_rows(a, b, ["folder"]).collect()] == [("f", 10_000, 9_999, 1, 0)]


def test_rows_of_equal_branches_stay_where_they_are(spark, monkeypatch):
    # So few numbers that many branches share one.
    monkeypatch.setattr(comparison, "NUMBERS", 64)
    folders = [None, "f1", "f2", "f3", "f4"]
    a = [(folders[i % 5], None if i % 7 == 0 else f"n{i}", float(i % 3), None) for i in range(3000)]
    b = [row for i, row in enumerate(a) if i not in (5, 7, 1000)] + a[8:10]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        compared = compare_rows(*(spark.createDataFrame(rows, SCHEMA) for rows in (a, b)), ["folder"])
        plan = compared._jdf.queryExecution().executedPlan().toString()
        found = {tuple(row) for row in compared.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The list of differing branches goes to the rows, however large the tables are.
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert found == plain(a, b)
