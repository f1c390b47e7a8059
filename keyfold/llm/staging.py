"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.sources.workspace import new_run_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and return the written table.

    Later jobs read the table instead of computing ``df`` again, also after an
    executor is lost.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(df: DataFrame) -> int:
    """Tasks that a shuffle of this session is dealt to."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


# Stands for a null id in tasks, where pandas would turn ids beside a null into fractions.
NO_ID = 2**63 - 1


def held_id(name: str) -> Column:
    """The id column as a long without nulls; a null comes after all other ids."""
    return F.coalesce(F.col(name).cast("long"), F.lit(NO_ID))


def given_id(held: str) -> Column:
    return F.nullif(held, F.lit(NO_ID))


class Shared:
    """An object of this package for all tasks, sent once to each executor.

    It travels by value: a plain broadcast would look for the package's modules on executors.
    """

    def __init__(self, spark: SparkSession, value: object):
        self.packed, self.held = spark.sparkContext.broadcast(cloudpickle.dumps(value)), None

    @property
    def value(self) -> object:
        if self.held is None:
            self.held = cloudpickle.loads(self.packed.value)
        return self.held
