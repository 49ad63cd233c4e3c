"""A gapless ordinal over a whole table, without moving the table into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def dense_index(df: DataFrame, order_by: list[str | Column], start: int = 0, name: str = "idx") -> DataFrame:
    """``df`` with ``name`` = ``start``, ``start + 1``, ... in ``order_by`` order, with no gaps.

    ``row_number()`` over an unpartitioned window would pull every row into
    one task. Instead the table is range-partitioned by the sort, each row
    takes its partition index and position from ``monotonically_increasing_id``,
    and the result is checkpointed to the shared checkpoint folder so those
    ids stay fixed if a task is re-run. The per-partition row counts (one
    row per partition) give each partition its offset, and a broadcast join
    on the partition index adds it. Ties in ``order_by`` are numbered in an
    arbitrary but fixed order.
    """
    checkpoint_root(df.sparkSession)
    numbered = df.orderBy(*order_by).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    # The running sum runs over the per-partition counts only: one row per partition.
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(running) - F.col("_n")).alias("_offset"),
    )
    joined = numbered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return joined.select(*df.columns, (F.col("_offset") + pos + F.lit(start)).alias(name))

