"""Leaked, edited and absent benchmark items in made-up documents."""

import random

from keyfold.llm.decontaminate import align, drop_leaking, find_leaks, index_items, leaks


def test_exact_and_edited_copies_are_found_and_clean_documents_stay(spark):
    rng = random.Random(7)
    words = [f"w{k}" for k in range(2000)]

    def some(n):
        return [rng.choice(words) for _ in range(n)]

    items = [some(rng.randint(12, 60)) for _ in range(20)]
    docs = [(k, " ".join(some(rng.randint(0, 300)))) for k in range(60)]
    expected = set()
    for k, item in enumerate(items):
        edited = list(item)
        for at in range(4, len(edited), 9):
            edited[at] = rng.choice(words)
        del edited[len(edited) // 2]
        docs.append((100 + k, " ".join(some(100) + item + some(50)).upper()))
        docs.append((200 + k, ", ".join(some(100) + edited + some(50))))
        docs.append((300 + k, " ".join(some(100) + item[: len(item) // 3] + some(50))))
        expected |= {(100 + k, k), (200 + k, k)}
    docs += [(400, None), (401, ""), (None, " ".join(items[0])), (100, docs[60][1])]
    expected.add((None, 0))
    documents = spark.createDataFrame([(*doc, 0) for doc in docs], "doc_id long, text string, of_text int")
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)] + [(90, None), (91, "w1 w2")], "item_id long, text string")
    found = find_leaks(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    for row in found:
        if row.doc_id is not None and 100 <= row.doc_id < 200:
            assert (row.score, row.start_word, row.end_word) == (1.0, 100, 100 + len(items[row.item_id]))
    kept = drop_leaking(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(doc for doc, _ in docs if doc is not None and not 100 <= doc < 300)


def test_copies_with_every_fourth_word_replaced_and_copies_in_a_row_are_found(spark):
    item = [f"w{k}" for k in range(24)]
    edited = [word if k % 4 != 3 else f"x{k}" for k, word in enumerate(item)]
    # The triples that the edits destroyed occur nowhere, the others in several documents.
    docs = [(k, " ".join(["a"] * k + edited + ["b"] * 9)) for k in range(3)] + [(3, " ".join(item * 9 + edited))]
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    found = find_leaks(documents, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    part = (2 * 18 - 5) / 48
    expected = [(k, part, k, k + 23) for k in range(3)] + [(3, 1.0, 24 * k, 24 * k + 24) for k in range(9)] + [(3, part, 216, 239)]
    assert sorted((r.doc_id, r.score, r.start_word, r.end_word) for r in found) == sorted(expected)


def test_every_edited_copy_that_aligns_well_enough_is_found():
    rng = random.Random(5)
    words = [f"w{min(int(rng.expovariate(0.05)), 300)}" for _ in range(4000)]
    items = [[rng.choice(words) for _ in range(rng.randint(3, 40))] for _ in range(40)]
    own = index_items(list(range(40)), [" ".join(item) for item in items], 0.5)
    reached = 0
    for k in range(1500):
        item = rng.randrange(40)
        edited, odds = [], rng.choice([0.1, 0.3, 0.45])
        for word in items[item]:
            if k % 5 == 0:
                # A word put in after every second one leaves no three in a row.
                edited += [word, "x"] if len(edited) % 3 == 1 else [word]
            elif rng.random() > odds:
                edited.append(word)
            elif rng.random() < 0.6:
                edited += rng.sample([word, "x", rng.choice(words)], rng.randint(0, 3))
        text = [rng.choice(words) for _ in range(60)] + edited + [rng.choice(words) for _ in range(60)]
        # Every item is aligned with the whole text, without looking for seeds.
        numbers = own.numbers([word.encode() for word in text])
        expected = {n for n, number in enumerate(own.texts) if align(number, numbers)[0] >= len(number)}
        assert {n for n, *_ in leaks(own, [word.encode() for word in text], 0.5)} == expected
        reached += item in expected
    assert 700 < reached < 1500


def test_short_items_are_found_as_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Yes, please!"), (2, "yes please do"), (3, "no")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "yes please"), (8, "NO."), (9, "!")], "item_id long, text string")
    assert sorted(tuple(row) for row in find_leaks(docs, benchmark).collect()) == [(1, 7, 1.0, 0, 2), (3, 8, 1.0, 0, 1)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b c d")], "item_id long, text string")
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).count() == 0
    assert drop_leaking(docs, benchmark.limit(0)).count() == 1
