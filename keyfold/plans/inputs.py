"""Inputs of the cost jobs: the named tables of a folder, read with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold.costs import HISTORY_SCHEMA, LANDING_SCHEMA
from keyfold.sources.history import read_history
from keyfold.sources.tables import read_table, table_path


def cost_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history with its explicit schema: ids and codes stay text."""
    return read_history(spark, table_path(tables_dir, "cost_history"), "parquet", schema=HISTORY_SCHEMA)


def cost_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cost_files", LANDING_SCHEMA)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)
