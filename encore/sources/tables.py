"""Reading and writing catalog tables.

A catalog root is a folder (local, HDFS or object store) holding one Parquet
dataset per table, ``<root>/<name>.parquet``. Tables are read with their
declared schema so a missing optional column reads as NULL rather than
failing, and so no schema inference pass is spent on large tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema (``table_scan``)."""
    declared = schema if schema is not None else TABLES[name]
    return spark.read.schema(declared).parquet(table_path(root, name))


def table_scan(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read chosen columns of a table; Catalyst prunes the Parquet read to them."""
    df = read_table(spark, root, name)
    return df.select(*columns) if columns else df


class Catalog:
    """Lazy access to the tables under one root, each read once per instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def lookup_table(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """A small literal table (spelling pools, rule lists); safe to broadcast."""
    return F.broadcast(spark.createDataFrame(rows, schema))


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite") -> str:
    path = table_path(root, name)
    df.write.mode(mode).parquet(path)
    return path
