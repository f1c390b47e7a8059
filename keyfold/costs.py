"""The cost-of-goods history: its schema, key and tie order.

Everything generic in the library takes key and id columns as parameters; this
module names the ones the cost tables use, so that jobs over those tables say
``COST_KEY`` instead of repeating four column names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Composite key of a cost row; null parts are legitimate (an open validity window).
COST_KEY = ("product_id", "region_code", "start_date", "end_date")
# Cost figures carried by a row.
COST_PAYLOAD = ("cogs", "acogs", "ocogs")
# Batch id of a row, and the batch a checkpoint row was taken from.
FILE_ID = "file_id"
PARENT_ID = "o_file_id"
REGION = "region_code"
# Within one batch a repeated key keeps the row that is greatest by these, nulls last.
COST_TIE_ORDER = ("cogs", "acogs", "ocogs", "o_file_id")

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("cogs", T.DoubleType()),
        T.StructField("acogs", T.DoubleType()),
        T.StructField("ocogs", T.DoubleType()),
        T.StructField("o_file_id", T.StringType()),
        T.StructField("file_id", T.StringType()),
        T.StructField("region_code", T.StringType()),
    ]
)
HISTORY_COLUMNS = tuple(f.name for f in HISTORY_SCHEMA.fields)

# Partition layout of a stored history: one folder per batch, then per region.
HISTORY_PARTITIONING = ("file_id", "region_code")

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_id", T.StringType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)
