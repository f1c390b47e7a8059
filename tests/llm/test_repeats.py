"""Removed passages against a dictionary of all strings."""

import random

import pytest

from keyfold.llm import repeats
from keyfold.llm.repeats import remove_repeats

NO_ID = 2**63


def plain_rest(rows, length):
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for start in range(len(data) - length + 1):
            own = data[start : start + length]
            first[own] = min(first.get(own, NO_ID), NO_ID if doc is None else doc)
    rest = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first[data[start : start + length]] < (NO_ID if doc is None else doc):
                gone[start : start + length] = b"\1" * length
        rest.append((doc, len(data), bytes(c for c, lost in zip(data, gone, strict=True) if not lost)))
    return sorted(rest, key=str)


@pytest.mark.parametrize("together", [repeats.TOGETHER, 3])
def test_rest_equals_a_search_for_every_string(spark, monkeypatch, together):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    rng = random.Random(5)
    shared = "".join(rng.choice("abcdé fgh") for _ in range(3000))
    rows = [(70, None), (71, ""), (72, "ab" * 100), (73, "ab" * 90 + "c"), (74, shared), (75, shared), (2**60 + 1, shared), (None, shared[:300]), (5, shared[:90]), (5, shared[:90])]
    for doc in range(50):
        parts = [shared[(at := rng.randrange(2900)) : at + rng.randint(5, 150)] if rng.random() < 0.6 else rng.choice("xyzw") * rng.randint(1, 60) for _ in range(rng.randint(0, 6))]
        rows.append((doc, "".join(parts)))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, block int")
    found = remove_repeats(docs, 50).collect()
    assert sorted(((r.doc_id, r.n_bytes, bytes(r.kept)) for r in found), key=str) == plain_rest(rows, 50)
    assert all(sum(s.end - s.start for s in r.spans) == r.n_bytes - len(r.kept) for r in found)


def test_an_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
