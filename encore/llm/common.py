"""What the operators of this package share: per-text work inside tasks, and small tables joined by size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from encore.session import checkpoint_root

ROWS_AT_ONCE = 256  # rows turned into Python objects at a time
BROADCAST_ROWS = 200_000  # of a narrow table; beyond, joins shuffle


def read_documents(spark: SparkSession, root: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def import_on_workers(spark: SparkSession) -> None:
    """Lets Python workers that have no import path of their own import this package from where the driver did."""
    package = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", package)


def map_columns(rows: DataFrame, make: Callable[[], Callable[..., list[list]]], schema: str) -> DataFrame:
    """Rows made from ``rows`` by a function of column lists, called in the tasks.

    ``make`` runs once per task (to load a model or vocabulary) and returns
    the function, which gets one list per column and returns one list per
    column of ``schema``, of any common length.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    import_on_workers(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = None
        for batch in batches:
            work = work or make()
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                out = work(*(c.to_pylist() for c in part.columns))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, arrow)], schema=arrow)

    return rows.mapInArrow(run, schema)


def runs(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """(key, rows) for each run of equal first ``n_keys`` columns in sorted batches; holds one run at a time."""
    key, held = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:n_keys] != key:
                if held:
                    yield key, held
                key, held = row[:n_keys], []
            held.append(row)
    if held:
        yield key, held


def saved(rows: DataFrame) -> DataFrame:
    """``rows``, computed once and kept in the shared checkpoint folder."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint(eager=True)


def by_cores(rows: DataFrame) -> DataFrame:
    """A saved narrow table in no more partitions than the cluster has cores.

    For sums and counts, which otherwise write shuffle files for each of its many, often tiny, partitions.
    """
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def small(rows: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """A saved narrow table, to be broadcast if it has at most ``limit`` rows."""
    return F.broadcast(rows) if by_cores(rows).limit(limit + 1).count() <= limit else rows


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def ascii_words(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
