"""Moving tables from one build to another: what differs, which build is served, and the way back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.streaming.journal import StepJournal


def differing_ids(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """(``row_id``, ``old_rows``, ``new_rows``): ids whose rows aren't the same in both builds, and how many rows each has.

    Rows are compared whole, copies counted, null equal to null. Equal rows
    are counted before they meet, so the copies of an id are never paired.
    """
    tagged = [build.select(F.struct(*old.columns).alias("row"), F.lit(o).alias("o"), F.lit(n).alias("n")) for build, o, n in ((old, 1, 0), (new, 0, 1))]
    counted = tagged[0].unionByName(tagged[1]).groupBy("row").agg(F.sum("o").alias("o"), F.sum("n").alias("n"))
    ids = counted.groupBy(F.col(f"row.{key}").alias("row_id")).agg(F.sum("o").alias("old_rows"), F.sum("n").alias("new_rows"), F.count_if(F.col("o") != F.col("n")).alias("differ"))
    return ids.where("differ > 0").drop("differ")


class ServedBuild:
    """Which of several builds the staging names stand for. Switching moves no data, so every build stays until it is dropped."""

    def __init__(self, spark: SparkSession, path: str, builds: dict[str, dict[str, DataFrame]]):
        self.journal, self.builds = StepJournal(spark, path), builds

    def serve(self, build: str) -> None:
        """Let the names read another build from now on, in later sessions too."""
        self.journal.run("served", {"build": build}, self.builds[build].keys)
        self.publish()

    @property
    def served(self) -> str:
        """The build that was switched to last, at first the first one."""
        return (self.journal.covered("served") or {"build": next(iter(self.builds))})["build"]

    def publish(self) -> None:
        """Views by the staging names over the served build, for this session."""
        for name, rows in self.builds[self.served].items():
            rows.createOrReplaceTempView(name)
