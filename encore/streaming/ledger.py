"""A ledger of what each run of a nightly clean consumed and changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.files import Files
from encore.streaming.store import SEQ, KeyedStore


class NightLedger:
    """One folder per night with a row per table, which also names the last batch that the night covers.

    A night covers all batches since the one before, so a run that repeats an
    unlogged night writes the entries that the first attempt would have.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.night, self.covered = 1, {}
        if Files(spark).complete(f"{self.path}/night=1"):
            tables = spark.read.parquet(self.path).groupBy("table_name").agg(F.max("night").alias("night"), F.max("last_batch").alias("last_batch"))
            last = tables.collect()
            self.night = 1 + max(r.night for r in last)
            self.covered = {r.table_name: r.last_batch for r in last}

    def entry(self, table: str, store: KeyedStore, received: str) -> DataFrame:
        """The row of a table whose batches left their changes in ``store`` and their sequence numbers in ``received``."""
        since, columns = self.covered.get(table, -1), ("changes_consumed", "ids_changed", "last_batch")
        found = self.spark.range(1).select(*(F.lit(n).cast("bigint").alias(c) for c, n in zip(columns, (0, 0, since))))
        new = store.sequence(since=since + 1)
        if new is not None:
            batches = [f"{received}/batch={b.first}" for b in store.batches() if b.first > since]
            seqs = self.spark.read.parquet(*batches).agg(F.count_distinct("seq").alias("changes_consumed"))
            earlier = store.sequence(before=since + 1)
            if earlier is not None:
                late = new.withColumnRenamed(SEQ, "_new").join(earlier, store.keys).where(F.col(SEQ) >= F.col("_new"))
                new = new.join(late.select(*store.keys), store.keys, "left_anti")
            changed = new.agg(F.count("*").alias("ids_changed"))
            found = seqs.crossJoin(changed).withColumn("last_batch", F.lit(store.last_batch()).cast("bigint"))  # one row each
        rows = store.current().agg(F.count("*").alias("row_count"))
        return found.crossJoin(rows).select(F.lit(table).alias("table_name"), "changes_consumed", "ids_changed", "row_count", "last_batch")

    def append(self, entries: list[DataFrame]) -> None:
        """Log the night."""
        reduce(DataFrame.unionByName, entries).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/night={self.night}")

    def nights(self) -> DataFrame:
        return self.spark.read.parquet(self.path).select("night", "table_name", "changes_consumed", "ids_changed", "row_count")
