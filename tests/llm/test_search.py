"""The highest inner products and hard negatives against all scores, computed plainly."""

import math

import numpy as np
import pyarrow as pa
import pytest

from keyfold.llm import blocks, search
from keyfold.llm.negatives import Coded, coded, hard_negatives, intervals
from keyfold.llm.search import top_products

SCHEMA = "vec_id long, embedding array<float>, label int, id long, score string"
ODD = [None, [], [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0], [1e30] * 8, [-1e30] * 8]


def made_up(seed, n=400):
    """Clustered vectors with one repeated many times, odd ones, and columns of clashing names."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(8, 8))[rng.integers(8, size=n)] / 4 + rng.normal(scale=0.1, size=(n, 8))
    vectors[n // 2 : n // 2 + 60] = vectors[0]
    labels = rng.integers(4, size=n)
    rows = [(k, v, int(label)) for k, (v, label) in enumerate(zip(vectors.astype("float32").tolist(), labels, strict=True))]
    rows += [(1000 + k, v, k % 3) for k, v in enumerate(ODD)] + [(None, rows[5][1], 1), (1020, rows[5][1], None), rows[7]]
    return [(*row, 0, "x") for row in rows]


def whole(vector):
    """Components as whole numbers, or None for a vector that takes no part."""
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(256 * float(np.float32(x))) for x in vector]


def product(a, b):
    return max(-(2**62), min(2**62, sum(x * y for x, y in zip(a, b, strict=True))))


@pytest.mark.parametrize("block", [blocks.BLOCK, 90])
def test_top_products_equal_a_full_sort(spark, monkeypatch, block):
    monkeypatch.setattr(blocks, "BLOCK", block)
    rows = made_up(1)
    table = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in top_products(table, table.where("vec_id % 5 = 0"), 5, 256).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    held = [(r[0], whole(r[1])) for r in rows if r[0] is not None and whole(r[1]) is not None]
    expected = {}
    for query, vector in held:
        if query % 5 == 0:
            ordinary = [(-product(vector, v), i) for i, v in held if i != query and len(v) == len(vector)]
            expected[query] = [(k, i, -s) for k, (s, i) in enumerate(sorted(ordinary)[:5], 1)]
    assert {q: sorted(f) for q, f in found.items()} == {q: e for q, e in expected.items() if e}


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(k, [1.0, float(k)], 0, 0, "x") for k in range(3)], SCHEMA)
    assert sorted(map(tuple, top_products(table, table.where("vec_id = 0"), 5, 1).collect())) == [(0, 1, 1, 1), (0, 2, 2, 1)]
    assert top_products(table.limit(0), table.limit(0), 5, 1).count() == 0


def test_the_cutoff_leaves_few_vectors_to_total():
    rng = np.random.default_rng(3)
    a, b = np.round(rng.normal(size=(20, 64)) * 40), np.round(rng.normal(size=(20_000, 64)) * 40)
    partial = [blocks.inner_products(x, y) for x, y in zip(search.slices(a), search.slices(b), strict=True)]
    cutoff = np.sort(sum(partial), axis=1)[:, -5]
    marks = search.sufficient(partial, np.ones(partial[0].shape, bool), cutoff)
    assert marks.mean() < 0.05 and (marks | (sum(partial) < cutoff[:, None])).all()


@pytest.mark.parametrize("block", [blocks.BLOCK, 90])
def test_hard_negatives_equal_a_full_sort(spark, monkeypatch, block):
    monkeypatch.setattr(blocks, "BLOCK", block)
    rows = made_up(2)
    table = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(table, table.where("vec_id % 10 = 0"), 5, 10, (30, 90), 256)
    held = [(r[0], r[2], whole(r[1])) for r in rows if r[0] is not None and r[2] is not None and whole(r[1]) is not None]
    expected = []
    for anchor, label, vector in held:
        if anchor % 10:
            continue
        scores = [(-product(vector, v), i, other) for i, other, v in held if i != anchor and len(v) == len(vector)]
        for negated, positive, _ in sorted(s for s in scores if s[2] == label)[:5]:
            high = sorted(s for s in scores if s[2] != label and -30 * negated <= -100 * s[0] <= -90 * negated)[:10]
            expected += [(anchor, positive, k, i, -negated, -s) for k, (s, i, _) in enumerate(high, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 500


def test_intervals_hold_every_score_and_rule_some_out():
    rng = np.random.default_rng(5)
    near = rng.normal(size=(1, 70)) + rng.normal(scale=0.05, size=(40, 70))
    matrix = np.floor(256 * np.vstack([near, -near, rng.normal(size=(100, 70)), np.zeros((1, 70))]))
    table = pa.table({"id": range(len(matrix)), "label": ["x"] * len(matrix), "vector": list(matrix), "length": [70] * len(matrix)})
    own = Coded(pa.Table.from_batches(list(coded(iter(table.to_batches()), 1))))
    least, most = intervals(own, slice(None), own, slice(None))
    scores = matrix @ matrix.T
    assert (least <= scores).all() and (scores <= most).all()
    assert (most[:40, 40:80] < scores[:40, :40].min()).all()
