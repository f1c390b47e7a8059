"""Reading a landing folder of delivered files: ``<root>/file_id=<id>/region_code=<code>/*.json``.

Each file is read whole as one text value (a multi-line JSON array stays one
value); the folder names give the batch id and region, and the file's
modification time is its arrival time. The result has the columns the
ingestion jobs take (path, file_id, region_code, received_at, content), for a
batch read or for a stream that picks up new files as they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text files keep folder values as partition columns; both are read as text.
_FOLDER_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("file_id", T.StringType()),
        T.StructField("region_code", T.StringType()),
    ]
)


def _shape(files: DataFrame) -> DataFrame:
    return files.select(
        F.col("_metadata.file_path").alias("path"),
        "file_id",
        "region_code",
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("content"),
    )


def read_landing_folder(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """Every delivered file under ``root`` as one row."""
    files = (
        spark.read.format("text")
        .schema(_FOLDER_SCHEMA)
        .option("wholetext", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    return _shape(files)


def stream_landing_folder(spark: SparkSession, root: str, glob: str = "*.json", files_per_trigger: int = 100) -> DataFrame:
    """The same rows as a stream: each micro-batch takes the files that landed since the last one."""
    files = (
        spark.readStream.format("text")
        .schema(_FOLDER_SCHEMA)
        .option("wholetext", "true")
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(root)
    )
    return _shape(files)
