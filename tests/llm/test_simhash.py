"""Fingerprints and groups against a plain comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from keyfold.llm import simhash
from keyfold.llm.graph import local_components

SCHEMA = "doc_id long, text string, fingerprint string, shard int"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [words[k : k + 3] for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(g), 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    """Smallest id reachable from each id over links of at most ``max_bits`` bits."""
    smallest = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and smallest[b] < smallest[a]:
                    smallest[a], changed = smallest[b], True
    return smallest


@pytest.mark.parametrize(("block", "held"), [(simhash.BLOCK, simhash.PAIRS_HELD), (9, 3)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, block, held):
    monkeypatch.setattr(simhash, "BLOCK", block)
    monkeypatch.setattr(simhash, "PAIRS_HELD", held)
    rng = random.Random(1)
    words = [f"w{k}" for k in range(300)]
    texts = [None, "", " \n", "One", "one", "two words", "Ünï ünï ÜNÏ é"]
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.randint(3, 400))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append("\t".join(base))
    rng.shuffle(texts)
    # Extra columns share names with those that the operator adds.
    docs = spark.createDataFrame([(k, text, "x", 0) for k, text in enumerate(texts)], SCHEMA)
    prints = {k: plain_fingerprint(text) for k, text in enumerate(texts)}
    groups = plain_groups(prints, 2)
    found = {row.doc_id: (row.fingerprint, row.component_id) for row in simhash.simhash_groups(docs, 2, 3).collect()}
    assert found == {k: (f"{prints[k]:016x}", groups[k]) for k in prints}
    kept = simhash.drop_near_copies(docs, 2, 3)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(groups.values()))


@pytest.mark.parametrize("reach", [0, 2, 5])
def test_the_tree_finds_every_close_pair(reach):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2**63, 300, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (300, 12), dtype=np.uint64)
    prints = np.unique(np.bitwise_xor.accumulate(np.column_stack([centres, flips]), axis=1))
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= reach
    expected = {tuple(pair) for pair in np.argwhere(near).tolist()}

    def pairs(part):
        return {(int(i), int(j)) for a, b in simhash.close_pairs(part, reach) for i, j in zip(np.searchsorted(prints, a), np.searchsorted(prints, b), strict=True)}

    found = pairs(prints)
    assert found | {(j, i) for i, j in found} == expected
    tree = simhash.grow(prints, reach, 16)
    assert tree is not None
    shards = set().union(*(pairs(part) for _, part in simhash.route(tree, prints, reach)))
    assert shards | {(j, i) for i, j in shards} == expected


def test_a_tight_group_keeps_all_links_when_they_are_merged_in_turns(monkeypatch):
    monkeypatch.setattr(simhash, "PAIRS_HELD", 50)
    rng = np.random.default_rng(3)
    for _ in range(8):
        bits = rng.permutation(64)[:24].tolist()
        near = [sum(1 << bit for bit in some) for size in range(6) for some in combinations(bits, size)]
        prints = np.unique(rng.choice(np.array(near, dtype=np.uint64), 1200, replace=False))
        assert len(prints) > simhash.LEAF and simhash.split(prints, 2) is None
        i, j = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None]) <= 2)
        assert np.array_equal(simhash.local_groups(prints, 2), local_components(len(prints), i, j))


def test_a_long_text_is_hashed_in_slices(monkeypatch):
    text = " ".join(f"w{k % 37} x{k % 11}" for k in range(400))
    monkeypatch.setattr(simhash, "SLICE", 50)
    assert simhash.fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


def test_empty_tables_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.simhash_groups(empty, 2, 3).count() == 0
    twice = spark.createDataFrame([(4, "a b c d", "", 0)] * 2 + [(None, "a b c d", "", 0)], SCHEMA)
    assert [row.component_id for row in simhash.simhash_groups(twice, 2, 3).collect()] == [4, 4, 4]
    assert simhash.drop_near_copies(twice, 2, 3).count() == 1


def test_documents_without_an_id_of_their_own_are_kept(spark):
    texts = ["one two three four five", "six seven eight nine ten", "red green blue pink grey", "one two three four five"]
    ids = [None, None, 7, 7]
    docs = spark.createDataFrame([(i, text, "", 0) for i, text in zip(ids, texts, strict=True)] * 2, SCHEMA)
    kept = simhash.drop_near_copies(docs, 2, 3)
    assert sorted(row.text for row in kept.collect()) == sorted(set(texts)) and kept.columns == docs.columns
