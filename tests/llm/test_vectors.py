"""Links between vectors against all cosines."""

import numpy as np
import pytest

from keyfold.llm import vectors as module
from keyfold.llm.vectors import link_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id long, component string"


@pytest.mark.parametrize("rounds", [module.ROUNDS, 0])
def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch, rounds):
    monkeypatch.setattr(module, "ROUNDS", rounds)
    rng = np.random.default_rng(6)
    base = rng.normal(size=(150, 16))
    near = base[:40] + rng.normal(scale=0.05, size=(40, 16))
    # One tight cluster with more links than a neighbour list starts with.
    tight = base[60] + rng.normal(scale=0.08, size=(90, 16))
    vectors = np.vstack([base, near, tight, tight[:5]]).astype("float32")
    labels = np.arange(len(vectors)) % 2
    labels[150:190], labels[190:] = labels[:40], 0
    rows = [(k, vector.tolist(), int(label), 0, "x") for k, (vector, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(1000 + k, vector, 0, 0, "x") for k, vector in enumerate(odd)] + [(1010, vectors[0].tolist(), None, 0, "x")]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(spark.createDataFrame(rows, SCHEMA), 0.98).collect()}

    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    smallest = np.arange(len(vectors))
    for _ in range(len(vectors)):
        smallest = np.where(linked, smallest, len(vectors)).min(axis=1)
    expected = {k: (int(linked[k].sum()) - 1, int(smallest[k]), bool(smallest[k] == k)) for k in range(len(vectors))}
    expected |= {row[0]: (0, row[0], True) for row in rows[len(vectors) :]}
    assert found == expected


def test_links_between_clusters_that_fill_all_neighbour_lists_are_kept(spark):
    rng = np.random.default_rng(4)
    centres = np.zeros((2, 16))
    centres[:, 0], centres[1, 1] = 1, np.tan(np.arccos(0.978))
    vectors = np.vstack([centre + rng.normal(scale=0.004, size=(150, 16)) for centre in centres]).astype("float32")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.98
    assert linked[:150, :150].all() and linked[150:, 150:].all() and 0 < linked[:150, 150:].mean() < 0.1
    rows = [(k, vector.tolist(), 0, 0, "x") for k, vector in enumerate(vectors)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(spark.createDataFrame(rows, SCHEMA), 0.98).collect()}
    assert found == {k: (int(linked[k].sum()) - 1, 0) for k in range(300)}


def test_separate_pairs_are_found_without_comparing_all_vectors(spark, monkeypatch):
    monkeypatch.setattr(module, "all_links", lambda *_: pytest.fail("all vectors were compared"))
    rng = np.random.default_rng(9)
    base = rng.normal(size=(10_000, 16))
    near = base + rng.normal(scale=0.12, size=base.shape) * np.linalg.norm(base, axis=1, keepdims=True) / 4
    vectors = np.vstack([base, near]).astype("float32")
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in np.split(vectors.astype(float), 2))
    linked = (a * b).sum(axis=1) >= 0.98
    rows = [(k, vector, 0, 0, "x") for k, vector in enumerate(vectors.tolist())]
    found = {r.vec_id: r.component_id for r in link_vectors(spark.createDataFrame(rows, SCHEMA), 0.98).collect()}
    missed = [k for k in np.flatnonzero(linked) if found[10_000 + k] != k]
    assert 5000 < linked.sum() and len(missed) <= 3


def test_an_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
