"""Language and quality models: held-out accuracy on the tables, and odd rows."""

import os
import random

from pyspark.sql import functions as F

from keyfold.llm import language, quality, queries, samples


def test_languages_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    found = queries.document_languages(spark, sf01).where("held_out").join(docs, "doc_id")
    assert found.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_quality_of_held_out_documents(spark, sf01):
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    found = queries.document_quality(spark, sf01).where("held_out").join(labels, "doc_id")
    by = {row.quality: row for row in found.groupBy("quality").agg(F.avg("predicted").alias("kept"), F.count("*").alias("n")).collect()}
    assert by[1].kept > 0.97 and by[0].kept < 0.2


def test_odd_texts_get_a_defined_language(spark):
    rows = [("der die und ist " * 9, "de"), ("the of and is " * 9, "en")] * 20 + [(None, "en"), ("the", None)]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, text string, lang string")
    model = language.fit_language_model(docs)
    asked = spark.createDataFrame([(1, None), (2, ""), (3, "12 !!"), (4, "the and of"), (5, "und die der " * 90_000)], "score int, text string")
    found = {r.text and r.text[:3]: (r.lang_pred, r.accepted) for r in language.identify_languages(asked, model).collect()}
    assert found == {None: ("und", False), "": ("und", False), "12 ": ("und", False), "the": ("en", True), "und": ("de", True)}
    untaught = language.fit_language_model(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(asked, untaught).collect()} == {"und"}


def test_labels_whose_texts_are_all_very_long_are_learned(spark, monkeypatch):
    monkeypatch.setattr(samples, "LONGEST", 300)
    texts = [(" ".join(["der", "und", "ist"] * 60), "de"), (" ".join(["the", "of"] * 60), "en")] * 60
    rows = [(k, *text) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = samples.labelled_sample(docs, docs, 18, "doc_id", "text", "lang")
    assert len(sample) == 36 and set(sample["text"].str.len()) == {300} and sample["text"].nunique() > 2
    model = language.fit_language_model(docs)
    assert model.predict("und der ist " * 9)[0] == "de" and model.predict("of the of " * 9)[0] == "en"


def test_odd_texts_get_a_score(spark):
    rng = random.Random(8)

    def line(plain):
        words = [rng.choice(["a", "plain", "line", "of", "text", "and", "more"]) for _ in range(rng.randint(4, 30))]
        return " ".join(words) + "." if plain else " ".join(word.upper() + "!!" for word in words)

    docs = spark.createDataFrame([(k, line(k % 2)) for k in range(200)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")).union(spark.createDataFrame([(99, None)], "doc_id long, quality int"))
    model = quality.fit_quality_model(docs, labels)
    asked = spark.createDataFrame([(None,), ("",), ("Another plain line.",), ("GO!! GO!! GO!!",)], "text string")
    found = {r.text: r for r in quality.score_quality(asked, model).collect()}
    assert all(0 <= r.score <= 1 for r in found.values()) and found[None].score == found[""].score
    assert found["Another plain line."].predicted == 1 and found["GO!! GO!! GO!!"].predicted == 0
    untaught = quality.fit_quality_model(docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(asked, untaught).collect()} == {0.5}
    assert quality.score_quality(asked.limit(0), model).count() == 0
