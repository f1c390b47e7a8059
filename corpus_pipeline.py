"""From raw documents to packed training sequences, one operator per stage.

Each stage reads what the one before it kept, from Parquet in the folder that all
executors share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold.llm import queries
from keyfold.llm.decontaminate import drop_leaking
from keyfold.llm.packing import pack_documents
from keyfold.llm.pii import replace_personal_data
from keyfold.llm.quality import score_quality
from keyfold.llm.simhash import drop_near_copies
from keyfold.llm.staging import staged
from keyfold.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = queries.quality_model(docs, read_table(spark, tables, "labels"))
    return score_quality(docs, model, queries.GOOD_ENOUGH).where("predicted = 1").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first document of each group of near copies."""
    return drop_near_copies(docs, queries.MAX_BITS, queries.SHINGLE)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaking(docs, read_table(spark, tables, "benchmark"))


def replace_private_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    return replace_personal_data(docs, queries.surrogate_key(spark)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token pieces of the documents and their places in training sequences."""
    return pack_documents(docs, queries.tokenizer_file(), queries.SEQUENCE, queries.END_ID)


STAGES = [
    ("quality", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
