"""Loading the STG tables, appending to RAW tables, and publishing views to SQL users."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.scores import NOW, timestamp_lit
from encore.operators.cleaning import CLEANERS
from encore.sources.schemas import ENTITIES, TABLES
from encore.sources.tables import read_table, table_path

# STG tables whose files are laid out by a column, so date filters prune whole folders.
STG_PARTITIONING = {"stg_streaming_metrics": ["metric_date"]}


def write_partitioned(rows: DataFrame, path: str, columns: list[str] | None) -> None:
    """Replaces the table at ``path``. Rows of one partition folder are gathered first, into files of even size."""
    if columns:
        rows.hint("rebalance", *columns).write.mode("overwrite").partitionBy(*columns).parquet(path)
    else:
        rows.write.mode("overwrite").parquet(path)


def bulk_load_staging(spark: SparkSession, raw_root: str, warehouse: str, now: dt.datetime = NOW) -> DataFrame:
    """Read the four RAW tables with declared schemas, clean them and replace the four STG tables.

    Cleaning is a projection, so each table is one scan and one write; only
    a table laid out by a column is shuffled, by that column. Returns ``(table_name, row_count)`` per written table,
    counted from the written files.
    """
    counts = []
    for entity, (_, raw_name, stg_name, _) in ENTITIES.items():
        cleaned = CLEANERS[entity](read_table(spark, raw_root, raw_name), now)
        write_partitioned(cleaned, table_path(warehouse, stg_name), STG_PARTITIONING.get(stg_name))
        written = read_table(spark, warehouse, stg_name)
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(stg_name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def read_staged(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """An STG table from the warehouse, columns in declared order."""
    return read_table(spark, warehouse, name).select(*TABLES[name].fieldNames())


# Defaults of RAW columns that an append may leave out (others become NULL).
COLUMN_DEFAULTS = {"is_explicit": "false", "stream_count": "0", "playlist_adds": "0"}


def with_defaults(rows: DataFrame, table: str, now: dt.datetime = NOW) -> DataFrame:
    """Complete partial rows to a RAW table's schema: absent columns take their default, ``created_at``
    the load time, anything else NULL."""
    out = []
    for f in TABLES[table].fields:
        if f.name in rows.columns:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "created_at":
            out.append(timestamp_lit(now).alias(f.name))
        elif f.name in COLUMN_DEFAULTS:
            out.append(F.lit(COLUMN_DEFAULTS[f.name]).cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return rows.select(*out)


def append_with_defaults(target_path: str, rows: DataFrame, table: str, now: dt.datetime = NOW) -> None:
    """Append partial rows to the RAW table stored at ``target_path``; existing files are untouched."""
    with_defaults(rows, table, now).write.mode("append").parquet(target_path)


def new_artist_announcements(artist_changes: DataFrame) -> DataFrame:
    """Plain INSERT rows of the artist feed (not updates), one per change, as partial artist rows."""
    ins = artist_changes.filter((F.col("action") == "INSERT") & ~F.col("is_update")).dropDuplicates(["seq"])
    return ins.select("artist_id", "artist_name", "country_of_origin", "genre_primary", "label_signed_date", "contract_end_date")


def publish_views(spark: SparkSession, views: dict[str, DataFrame]) -> list[str]:
    """Expose DataFrames to SQL users under their names (session temporary views)."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
