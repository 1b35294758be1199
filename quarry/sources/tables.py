"""Parquet tables stored one per name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.session import path_exists


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections reach the scan.

    With ``schema`` (DDL) the columns are read as declared instead of as stored."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table that a job keeps at ``path``; no rows before the first write, or
    after a first write that was cut short."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
