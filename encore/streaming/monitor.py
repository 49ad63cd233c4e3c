"""Reports over the refresh log kept by derived-table refreshes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.scores import NOW, timestamp_lit


def _unique(log: DataFrame) -> DataFrame:
    """Rows logged twice share a refresh id and are identical; keep one."""
    return log.dropDuplicates(["refresh_id"])


def refresh_history(log: DataFrame, name: str = "stg_artists_dt", k: int = 10) -> DataFrame:
    """The latest refreshes of one derived table."""
    rows = _unique(log.filter(F.col("name") == name))
    return rows.select("refresh_id", "name", "refresh_mode", "target_lag", "state", "data_timestamp").orderBy(
        F.col("data_timestamp").desc_nulls_last(), F.col("refresh_id").desc()
    ).limit(k)


def refresh_durations(log: DataFrame, name: str = "stg_metrics_dt", k: int = 10) -> DataFrame:
    """Whole seconds taken by the latest successful refreshes of one derived table."""
    rows = _unique(log.filter((F.col("name") == name) & (F.col("state") == "SUCCEEDED")))
    return rows.select(
        "refresh_id",
        "name",
        "refresh_start_time",
        "refresh_end_time",
        F.timestamp_diff("SECOND", F.col("refresh_start_time"), F.col("refresh_end_time")).alias("duration_seconds"),
        "state",
    ).orderBy(F.col("refresh_start_time").desc_nulls_last(), F.col("refresh_id").desc()).limit(k)


def data_freshness(log: DataFrame, now: dt.datetime = NOW) -> DataFrame:
    """Per derived table: latest successful data timestamp, whole minutes behind ``now`` and the target lag."""
    g = log.groupBy("name").agg(
        F.max(F.when(F.col("state") == "SUCCEEDED", F.col("data_timestamp"))).alias("data_timestamp"),
        F.max_by("target_lag", F.struct("refresh_start_time", "refresh_id")).alias("target_lag"),
    )
    return g.select(
        "name",
        "target_lag",
        "data_timestamp",
        F.timestamp_diff("MINUTE", F.col("data_timestamp"), timestamp_lit(now)).alias("minutes_behind"),
    ).orderBy("name")
