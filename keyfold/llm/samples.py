"""Bounded labelled samples for fitting models on the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Of a longer text, a passage of this many characters is taken, so a sample's size is bounded.
LONGEST = 100_000
PARTS = 64


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, id_col: str, text_col: str, label_col: str) -> pd.DataFrame:
    """Rows (text, label) for up to ``per_label`` ids of each label, chosen by a hash of the id.

    ``labels`` has the id and label columns; null labels, null texts and ids without a
    document are left out. Of texts over ``LONGEST`` characters, a passage that a hash of the
    id chooses is taken. Only ids are sorted, and only chosen texts are moved.
    """
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(F.col("label").isNotNull())
    # One label may hold most ids, so its parts are cut to size before they meet.
    order = F.xxhash64("id"), F.col("id")
    ids = rows.withColumn("part", F.pmod(F.hash("id"), F.lit(PARTS)))
    for keys in (["label", "part"], ["label"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        ids = ids.withColumn("rank", rank).where(F.col("rank") <= per_label)
    ids = ids.select("id", "label")
    start = F.pmod(F.xxhash64(id_col), F.greatest(F.length(text_col) - LONGEST + 1, F.lit(1))).cast("int") + 1
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.substr(text_col, start, F.lit(LONGEST)).alias("text"))
    chosen = texts.join(F.broadcast(ids.distinct()), "id").select("id", "text", "label").toPandas()
    return chosen.sort_values(["id", "text"], ignore_index=True)[["text", "label"]]


def fold(id_col: str, folds: int):
    """CRC-32 of the id's decimal text, modulo ``folds``; null for a null id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
