"""Change feed semantics: de-duplication, latest change per key, applying a feed to a
table, and computing a feed from two snapshots.

A feed row carries ``seq`` (its order within the feed), ``action`` (INSERT or
DELETE), ``is_update`` and a full row image. Rows may arrive out of order and
more than once; rows with equal ``seq`` are the same change. An update is a
DELETE of the old image followed by an INSERT of the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE_COLUMNS = ["seq", "action", "is_update"]


def image_columns(feed: DataFrame) -> list[str]:
    return [c for c in feed.columns if c not in CHANGE_COLUMNS]


def latest_per_key(feed: DataFrame, key: str, inserts_only: bool = False) -> DataFrame:
    """Per key, the change with the highest ``seq`` (optionally among INSERT rows only).

    Repeated deliveries are identical to the original, so taking the maximum
    de-duplicates them as well. The aggregation combines each key's rows
    map-side before the shuffle.
    """
    rows = feed.filter(F.col("action") == "INSERT") if inserts_only else feed
    others = [c for c in feed.columns if c != key]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*others), F.col("seq")).alias("_c"))
    return latest.select(key, *[F.col(f"_c.{c}").alias(c) for c in others]).select(*feed.columns)


def apply_feed(table: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """The table after the feed: ids in the feed take their latest change (a DELETE leaves no row,
    an INSERT exactly one row, its image); other ids keep all their rows, copies included."""
    latest = latest_per_key(feed, key)
    kept = table.join(latest.select(key), key, "left_anti")
    inserted = latest.filter(F.col("action") == "INSERT").select(*table.columns)
    return kept.unionByName(inserted)


def upsert_inserts(table: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """The table after upserting the feed's INSERT images: each id with an INSERT is replaced by its
    latest INSERT image; DELETE rows change nothing."""
    latest = latest_per_key(feed, key, inserts_only=True)
    kept = table.join(latest.select(key), key, "left_anti")
    return kept.unionByName(latest.select(*table.columns))


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Net changes between two snapshots in feed encoding.

    Per key, rows are compared as multisets of whole rows (NULL equals
    NULL): each surplus copy in ``before`` gives a DELETE, each surplus copy
    in ``after`` an INSERT. ``is_update`` marks keys with both. Rows are
    counted per distinct whole row first (hashing the row, NULL-safe), so
    the comparison is one full outer join on (key, row) — no pairing of
    rows within a key.
    """
    cols = before.columns
    row = F.struct(*[F.col(c) for c in cols])
    b = before.groupBy(key, row.alias("_row")).agg(F.count(F.lit(1)).alias("_nb"))
    a = after.select(*cols).groupBy(key, row.alias("_row")).agg(F.count(F.lit(1)).alias("_na"))
    joined = b.join(a, [key, "_row"], "full_outer").select(
        key, "_row", F.coalesce("_nb", F.lit(0)).alias("_nb"), F.coalesce("_na", F.lit(0)).alias("_na")
    )
    diff = joined.filter(F.col("_nb") != F.col("_na")).withColumn(
        "_action", F.when(F.col("_nb") > F.col("_na"), F.lit("DELETE")).otherwise(F.lit("INSERT"))
    ).withColumn("_n", F.abs(F.col("_nb") - F.col("_na")))
    per_key = diff.groupBy(key).agg(F.count_distinct("_action").alias("_kinds"))
    out = diff.join(per_key, key).select(
        F.col("_action").alias("action"),
        (F.col("_kinds") > 1).alias("is_update"),
        F.explode(F.array_repeat(F.col("_row"), F.col("_n").cast("int"))).alias("_r"),
    )
    return out.select("action", "is_update", *[F.col(f"_r.{c}").alias(c) for c in cols])
