"""Assigning records to weighted shards by rendezvous hashing, with gapless places inside each shard."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import free_name, saved, small

PARTS_PER_SHARD = 4096  # independent stretches in which a shard's rows are numbered


def _draw(key: Column, shard: Column, weight: Column) -> Column:
    """The waiting time of a shard for a key: exponential with the shard's weight as its rate."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return -F.log(uniform) / weight


def rendezvous_shard(key: Column, weights: dict[int, float]) -> Column:
    """A struct (``wait``, ``shard``) naming the shard that draws the shortest wait for ``key``.

    The draw of a shard depends on the key and that shard alone, so a new
    shard takes over only the keys for which its own draw is the shortest, and
    a removed shard gives up only its own. A shard gets keys in proportion to
    its weight. Rows with a null key all go to one shard.
    """
    if not weights or not all(w > 0 and math.isfinite(w) for w in weights.values()):
        raise ValueError("every shard needs a positive, finite weight")
    shards = F.array(*(F.struct(F.lit(int(s)).alias("id"), F.lit(float(w)).alias("weight")) for s, w in sorted(weights.items())))
    draws = F.transform(shards, lambda s: F.struct(_draw(key, s["id"], s["weight"]).alias("wait"), s["id"].alias("shard")))
    return F.array_min(draws)


def assign_shards(records: DataFrame, key: str, weights: dict[int, float], added: tuple[int, float] | None = None) -> DataFrame:
    """``records`` with ``shard`` and ``slot``; with ``added`` (a shard and its weight) also ``grown_shard``.

    ``slot`` numbers a shard's rows from 0 without gaps, in an order fixed by
    the key. ``grown_shard`` is where the record lies once the added shard has
    joined. Columns of ``records`` with these names are replaced. Equal rows
    get slots of their own. Select the columns needed before calling: the
    records are written once to the checkpoint folder, and then ordered
    within parts of each shard, so that no task orders a whole shard.
    """
    names = ["shard", "slot"] + ["grown_shard"] * (added is not None)
    records = records.drop(*(n for n in names if n != key))
    best, part = free_name(records, "_best"), free_name(records, "_part")
    placed = records.withColumn(best, rendezvous_shard(F.col(key), weights))
    shard = F.col(best)["shard"]
    if added is not None:
        id_, weight = added
        taken = _draw(F.col(key), F.lit(int(id_)), F.lit(float(weight))) < F.col(best)["wait"]
        placed = placed.withColumn("grown_shard", F.when(taken, F.lit(int(id_))).otherwise(shard))
    placed = placed.withColumn("shard", shard).withColumn(part, F.pmod(F.xxhash64(F.col(key), F.lit("part")), F.lit(PARTS_PER_SHARD)))
    placed = saved(placed.drop(best))

    counts = placed.groupBy("shard", part).agg(F.count("*").alias("slot"))
    before = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", part, F.coalesce(F.sum("slot").over(before), F.lit(0)).alias("slot"))
    within, start = free_name(records, "_within"), free_name(records, "_start")
    order = Window.partitionBy("shard", part).orderBy(*(F.col(c) for c in [key, *(c for c in records.columns if c != key)]))
    numbered = placed.withColumn(within, F.row_number().over(order) - 1)
    joined = numbered.join(small(starts.withColumnRenamed("slot", start)), ["shard", part])
    return joined.withColumn("slot", (F.col(within) + F.col(start)).cast("long")).select(*records.columns, *names)
