"""Packing: an exact round trip of the ids, and few sequences."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyfold.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    None,
    "",
    " \n ",
    "It's DON'T we'll o'RE!! x<|endoftext|>y",
    "İstanbul ΣΑΣ Áb e\u0301 naïve_x ª º µ",
    "\x1c\x1d a\x1cb\u2003c\u3000日本 123 ½\r\n\ttab",
    "Straße ÀÉ! ÷x× ß.ß",
]


def test_words_give_the_ids_of_whole_texts():
    plain = Tokenizer.from_file(TOKENIZER)
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    texts = [text or "" for text in ODD] * 2
    expected = [np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert encoder.encode(texts) == expected


def test_sequences_hold_every_piece_without_gaps(spark):
    rng = random.Random(4)
    texts = [*ODD, *(" ".join(rng.choice(["one", "Two,", "three!!"]) for _ in range(rng.choice([2, 9, 30, 90, 150]))) for _ in range(200))]
    docs = spark.createDataFrame([(k, text, 1) for k, text in enumerate(texts)] + [(3, texts[3], 1)], "doc_id long, text string, length int")
    rows = packing.pack_documents(docs, TOKENIZER, capacity=64, end_id=1).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    expected = Counter()
    for doc, text, _ in docs.collect():
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 64):
            part = ids[start : start + 64]
            expected[doc, start // 64, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for own in sequences.values():
        own.sort()
        assert [offset for offset, _ in own] == [sum(length for _, length in own[:k]) for k in range(len(own))]
        assert sum(length for _, length in own) <= 64
    assert len(sequences) <= 1.05 * sum(row.length for row in rows) / 64


@pytest.mark.parametrize("seed", range(5))
def test_plans_are_close_to_the_least_possible(seed):
    rng = random.Random(seed)
    counts = Counter(min(1000, int(rng.lognormvariate(5, 1.2)) + 1) for _ in range(3000))
    plan = packing.plan_packing(counts, 1000)
    used = np.zeros(plan.sequences, int)
    for length, _, count, first, offset in sorted(plan.runs, key=lambda run: run[4]):
        assert (used[first : first + count] == offset).all()
        used[first : first + count] += length
    assert used.max() <= 1000 and plan.used == counts
    assert plan.sequences <= 1.01 * sum(length * n for length, n in counts.items()) / 1000 + 1


def test_an_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0
