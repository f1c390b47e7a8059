"""The operators of this subpackage applied to a folder of corpus tables.

Each job takes a ``SparkSession`` and the folder, reads whole tables and returns its
result.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import decontaminate, language, licenses, packing, pii, quality, repeats, search, simhash, url_rules, vectors
from keyfold.llm.samples import fold
from keyfold.sources.tables import read_table

# Near copies: words per shingle, and bits by which fingerprints may differ.
SHINGLE, MAX_BITS = 3, 2
SEQUENCE, END_ID = 4096, 1
ALLOWED = ["org/", "com/fr/"]
BLOCKED = ["example.org/es/", "example.org/en/1", "com/de/"]
REPEATED_BYTES = 50
LINKED_COSINE = 0.98
GOOD_ENOUGH = 0.3
LANGUAGE_FOLDS, QUALITY_FOLDS = 3, 5
# Searches: every so many-th vector asks for its best matches, by components in 256ths.
ASKING, MATCHES, COMPONENT_SCALE = 50, 5, 256


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def surrogate_key(spark: SparkSession) -> str:
    """The secret behind surrogates; without the setting, a random one for this run."""
    return spark.conf.get("spark.keyfold.surrogateKey", None) or secrets.token_hex(16)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.simhash_groups(read_table(spark, tables, "documents"), MAX_BITS, SHINGLE)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every document's tokens in training sequences."""
    return packing.pack_documents(read_table(spark, tables, "documents"), tokenizer_file(), SEQUENCE, END_ID)


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's address may be used, and by which rule."""
    return url_rules.judge_urls(read_table(spark, tables, "pages"), ALLOWED, BLOCKED)


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Licence labels of every document, and where its standard phrases stand."""
    found = licenses.scan_licenses(read_table(spark, tables, "documents"))
    words, base = F.col("phrases.word"), F.col("phrases.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base, F.col("statements.label"))), ",").alias("labels"),
        "score",
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of every document without passages of earlier ones."""
    found = repeats.remove_repeats(read_table(spark, tables, "documents"), REPEATED_BYTES)
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, by a model that has not seen the held-out third."""
    docs = read_table(spark, tables, "documents")
    held_out = fold("doc_id", LANGUAGE_FOLDS) == 1
    model = language.fit_language_model(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def linked_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Near copies among the vectors of each label."""
    return vectors.link_vectors(read_table(spark, tables, "embeddings"), LINKED_COSINE)


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Fitted without the labels of the held-out fifth."""
    return quality.fit_quality_model(docs, labels.where(fold("doc_id", QUALITY_FOLDS) != 0))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(docs, read_table(spark, tables, "labels")), GOOD_ENOUGH)
    return scored.select("doc_id", (fold("doc_id", QUALITY_FOLDS) == 0).alias("held_out"), "score", "predicted")


def pseudonymised_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with surrogates in place of personal data."""
    return pii.replace_personal_data(read_table(spark, tables, "documents"), surrogate_key(spark))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def best_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The vectors with the highest inner products, for every fiftieth vector."""
    rows = read_table(spark, tables, "embeddings")
    return search.top_products(rows, rows.where(F.col("vec_id") % ASKING == 0), MATCHES, COMPONENT_SCALE)
