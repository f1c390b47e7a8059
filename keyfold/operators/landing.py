"""Landing-zone ingestion: delivered JSON files become validated history rows.

A delivery is one file with its folder values (batch id, region), arrival time
and text. The same file may be delivered more than once; copies count once,
the earliest arrival (then the smallest path) being kept. Copies are collapsed
by an aggregate, so each input partition first reduces its own copies before
anything is shuffled: a file delivered a million times costs a million
map-side updates, not a million rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions import json_records as jr

# Fields of a landing record that the history takes.
RECORD_FIELDS = ("product_id", "start_date", "end_date", "cogs", "acogs", "ocogs")
DATE_FIELDS = ("start_date", "end_date")
NUMBER_FIELDS = ("cogs", "acogs", "ocogs")

# Reasons recorded in the quarantine output.
DUPLICATE_DELIVERY = "duplicate_delivery"
MALFORMED_FILE = "malformed_file"
BAD_RECORD = "bad_record"

_DELIVERY = ("file_id", "region_code", "content")


def delivery_groups(files: DataFrame) -> DataFrame:
    """One row per distinct (batch, region, content) with its first delivery and copy count."""
    first = F.min(F.struct("received_at", "path"))
    return files.groupBy(*_DELIVERY).agg(
        first.alias("first"),
        F.count(F.lit(1)).alias("deliveries"),
        F.max("received_at").alias("last_received_at"),
    )


def kept_deliveries(files: DataFrame) -> DataFrame:
    """The first delivery of each distinct file, with its content."""
    return delivery_groups(files).select(
        F.col("first.path").alias("path"), "file_id", "region_code", F.col("first.received_at").alias("received_at"), "content"
    )


def duplicate_deliveries(files: DataFrame) -> DataFrame:
    """Files delivered two or more times with byte-identical content."""
    return delivery_groups(files).where(F.col("deliveries") >= 2).select(
        "file_id",
        "region_code",
        F.col("deliveries").cast("bigint").alias("deliveries"),
        F.col("first.path").alias("first_path"),
        F.col("first.received_at").alias("first_received_at"),
        "last_received_at",
    )


def parsed_deliveries(kept: DataFrame) -> DataFrame:
    """Adds ``records``: the strictly parsed array, null for a malformed file."""
    return kept.withColumn("records", jr.json_array_records("content", RECORD_FIELDS))


def landing_records(parsed: DataFrame) -> DataFrame:
    """One row per element of every accepted file, fields as literal text plus JSON type."""
    exploded = parsed.where(F.col("records").isNotNull()).select(
        "path", "file_id", "region_code", F.posexplode("records").alias("record_index", "r")
    )
    cols = [F.col(f"r.{f}").alias(f) for f in RECORD_FIELDS] + [
        F.col(f"r.{f}__type").alias(f"{f}__type") for f in RECORD_FIELDS
    ]
    return exploded.select("path", F.col("record_index").cast("int").alias("record_index"), "file_id", "region_code", *cols)


def _absent_or_null(f: str) -> Column:
    t = F.col(f"{f}__type")
    return t.isNull() | (t == jr.NULL)


def _iso_date(f: str) -> Column:
    text = F.col(f)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def record_is_valid() -> Column:
    """product_id a JSON string; dates absent, null or ISO dates; figures absent, null or numbers."""
    ok = F.col("product_id__type") == jr.STRING
    for f in DATE_FIELDS:
        ok = ok & (_absent_or_null(f) | ((F.col(f"{f}__type") == jr.STRING) & _iso_date(f).isNotNull()))
    for f in NUMBER_FIELDS:
        ok = ok & (_absent_or_null(f) | ((F.col(f"{f}__type") == jr.NUMBER) & F.col(f).try_cast("double").isNotNull()))
    return F.coalesce(ok, F.lit(False))


def typed_records(records: DataFrame) -> DataFrame:
    """Valid records, typed: folder batch id and region, dates and doubles."""
    return records.where(record_is_valid()).select(
        "path",
        "record_index",
        "file_id",
        "region_code",
        "product_id",
        *[_iso_date(f).alias(f) for f in DATE_FIELDS],
        *[F.col(f).try_cast("double").alias(f) for f in NUMBER_FIELDS],
    )


def rejected_content(parsed: DataFrame, records: DataFrame) -> DataFrame:
    """Every malformed file and invalid record, with its reason."""
    malformed = parsed.where(F.col("records").isNull()).select(
        "path", "file_id", "region_code", F.lit(None).cast("int").alias("record_index"), F.lit(MALFORMED_FILE).alias("reason")
    )
    bad = records.where(~record_is_valid()).select(
        "path", "file_id", "region_code", "record_index", F.lit(BAD_RECORD).alias("reason")
    )
    return malformed.unionByName(bad)


def quarantine(files: DataFrame, kept: DataFrame, parsed: DataFrame, records: DataFrame) -> DataFrame:
    """Every dropped delivery, malformed file and invalid record, with its reason."""
    dropped = files.join(kept.select("path"), "path", "left_anti").select(
        "path", "file_id", "region_code", F.lit(None).cast("int").alias("record_index"), F.lit(DUPLICATE_DELIVERY).alias("reason")
    )
    return dropped.unionByName(rejected_content(parsed, records))


def as_history_rows(valid: DataFrame) -> DataFrame:
    """Valid records shaped as history rows of their folder's batch, with no parent."""
    return valid.select(
        "product_id",
        "start_date",
        "end_date",
        "cogs",
        "acogs",
        "ocogs",
        F.lit(None).cast("string").alias("o_file_id"),
        "file_id",
        "region_code",
    )
