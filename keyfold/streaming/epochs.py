"""Per-epoch outputs of ``foreachBatch`` sinks, written so that a replay is harmless.

Each micro-batch writes its results to a hidden staging folder and renames it
to ``<root>/<name>/epoch=<id>``, so an epoch's output appears whole or not at
all. A micro-batch that Spark runs again after a failure has the same epoch id
and the same input: outputs it already committed are kept as they are and only
the missing ones are written, so nothing is written twice. Readers of the state
that earlier micro-batches left behind look only at epochs below the current
one, which were committed before it started.

Some outputs are a whole state instead of an addition: there only the newest
epoch counts (``read_latest_epoch``), and ``drop_older_states`` removes the ones
it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.sources.history import empty_like, safe_read
from keyfold.sources.workspace import adopt, list_dir, new_hidden_dir, path_exists, remove_if_owned, rename


def epoch_folder(root: str, name: str, epoch_id: int) -> str:
    return f"{root.rstrip('/')}/{name}/epoch={epoch_id}"


def write_epoch(df: DataFrame, root: str, name: str, epoch_id: int) -> bool:
    """Commit ``df`` as this epoch's output of ``name``; False when it was committed before."""
    spark = df.sparkSession
    target = epoch_folder(root, name, epoch_id)
    if path_exists(spark, target):
        return False
    staging = new_hidden_dir(f"{root.rstrip('/')}/{name}", "staging")
    df.write.mode("errorifexists").parquet(staging)
    if not rename(spark, staging, target):
        raise OSError(f"could not commit epoch {epoch_id} of {name}")
    adopt(target)
    return True


def read_epochs(
    spark: SparkSession, root: str, name: str, schema: T.StructType, before: int | None = None
) -> DataFrame:
    """All epoch outputs of ``name`` (only those below ``before`` when given)."""
    with_epoch = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
    rows = safe_read(spark, f"{root.rstrip('/')}/{name}", with_epoch)
    if before is not None:
        rows = rows.where(F.col("epoch") < F.lit(before))
    return rows


def _epochs(spark: SparkSession, root: str, name: str) -> list[int]:
    names = [p.rstrip("/").rsplit("/", 1)[-1] for p in list_dir(spark, f"{root.rstrip('/')}/{name}")]
    return sorted(int(n.removeprefix("epoch=")) for n in names if n.startswith("epoch="))


def read_latest_epoch(
    spark: SparkSession, root: str, name: str, schema: T.StructType, before: int | None = None
) -> DataFrame:
    """The newest epoch output of ``name`` (below ``before`` when given); no rows if there is none."""
    epochs = [e for e in _epochs(spark, root, name) if before is None or e < before]
    if not epochs:
        return empty_like(spark, schema)
    return spark.read.schema(schema).parquet(epoch_folder(root, name, epochs[-1]))


def drop_older_states(spark: SparkSession, root: str, name: str, epoch_id: int) -> None:
    """Remove this run's states before the previous one, which readers may still be using."""
    for epoch in _epochs(spark, root, name):
        if epoch < epoch_id - 1:
            remove_if_owned(spark, epoch_folder(root, name, epoch))
