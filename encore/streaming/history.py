"""Every version of every artist, with the changes that began and ended it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.cleaning import clean_artists
from encore.plans.marts import latest_rows
from encore.streaming.incremental import feed_stream, run_available
from encore.streaming.store import DELETED, SEQ, KeyedStore


class ArtistHistory:
    """A table of changes, one row per artist and sequence number, that later changes extend.

    Each artist of ``raw_artists`` starts with its latest row, which has no sequence number.
    A change that is delivered twice, or by a batch that runs again, is recorded once.
    """

    def __init__(self, spark: SparkSession, path: str, raw_artists: DataFrame):
        self.spark, self.changes = spark, KeyedStore(spark, path, ["artist_id", "seq"])
        if not self.changes.has_base():
            first = latest_rows(raw_artists, "artist_id").withColumns({"seq": F.lit(None).cast("long"), "opens": F.lit(True)})
            self.changes.write_base(clean_artists(first, extra=("seq", "opens")).drop("processed_at"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rows = clean_artists(batch.dropDuplicates(["seq"]).withColumn("opens", F.col("action") == "INSERT"), extra=("seq", "opens"))
        self.changes.write_changes(rows.drop("processed_at").withColumns({SEQ: F.col("seq"), DELETED: F.lit(False)}), batch_id)

    def follow(self, feed_path: str, checkpoint: str) -> None:
        """Record all changes available now."""
        run_available(feed_stream(self.spark, feed_path, "artist_changes"), self.apply, checkpoint)
        self.changes.merge_runs()

    def versions(self) -> DataFrame:
        """One row per version, numbered by artist: valid from its own change until the artist's next one, of either kind."""
        by_change = Window.partitionBy("artist_id").orderBy(F.col("seq").asc_nulls_first())
        rows = self.changes.current().withColumn("valid_to", F.lead("seq").over(by_change)).where("opens")
        return rows.select(
            "artist_id", F.row_number().over(by_change).cast("long").alias("version"), F.col("seq").alias("valid_from"), "valid_to",
            "artist_name", "country_code", "genre_primary", "genre_secondary", "label_signed_date", "contract_end_date",
            "social_followers", "monthly_listeners", "quality_score")

    def as_of(self, seq: int) -> DataFrame:
        """The artists as they stood right after the change ``seq``."""
        open_then = (F.coalesce("valid_from", F.lit(seq)) <= seq) & (F.coalesce("valid_to", F.lit(seq + 1)) > seq)
        return self.versions().where(open_then)
