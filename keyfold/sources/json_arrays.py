"""Writing JSON files that each hold one array of records, as ``multiLine`` readers expect.

Spark's own JSON writer puts one record on each line, of which a ``multiLine``
reader takes only the first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Records per array, which bounds the text that one task holds.
RECORDS_PER_FILE = 50_000
_OF, _PARTS, _PART, _COUNT = "__keyfold_of_", "__keyfold_parts", "__keyfold_part", "__keyfold_count"


def is_multi_line(fmt: str, options: dict[str, str]) -> bool:
    return fmt == "json" and any(k.lower() == "multiline" and v == "true" for k, v in options.items())


def array_texts(df: DataFrame, partition_by: Sequence[str], tasks: int, most_parts: int | None = None, records_per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """One row per file to write: the partition columns and ``value``, an array of up to so many records.

    Rows are dealt to ``tasks`` tasks by folder and, in folders with more records than a file
    takes, by a hash of the row, to ``most_parts`` parts of a folder at most. So each row moves
    once, and before it becomes text.
    """
    cols = list(partition_by)
    parts = F.ceil(F.count(F.lit(1)) / records_per_file)
    if most_parts is not None:
        parts = F.least(parts, F.lit(most_parts))
    # One row per folder.
    folders = df.groupBy(*[F.col(c).alias(f"{_OF}{c}") for c in cols]).agg(parts.alias(_PARTS))
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"{_OF}{c}"))
    # Maps can't be hashed.
    hashed = F.xxhash64(*[c for c, kind in df.dtypes if "map<" not in kind])
    part = F.pmod(hashed, F.coalesce(_PARTS, F.lit(1)))
    dealt = df.join(F.broadcast(folders), same, "left").select(*df.columns, part.alias(_PART)).repartition(tasks, *cols, _PART)
    # Equal rows share a part, however many there are, so records are also counted off.
    count = F.floor(F.monotonically_increasing_id() / records_per_file)
    counted = dealt.sortWithinPartitions(*cols, _PART).withColumn(_COUNT, count)
    record = F.to_json(F.struct(*[c for c in df.columns if c not in cols]), {"ignoreNullFields": "false"})
    texts = counted.groupBy(*cols, _PART, _COUNT).agg(F.array_join(F.collect_list(record), ",\n").alias("records"))
    return texts.select(*cols, F.concat(F.lit("[\n"), "records", F.lit("\n]")).alias("value"))
