"""Play trends kept current while play changes stream in, from sums that changes add to and take from.

Three stores hold the state: the current plays, laid out by a hash of their id;
how many plays each song has in each group; and each group's sums. A batch looks up
the plays it changes, whose former images count negative and whose new ones
positive. It reads only the folders of the ids, dates and groups it touches,
and no group is computed again from its plays.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.scores import NOW, mean_of
from encore.session import checkpoint_root
from encore.streaming.incremental import cleaned_changes, derived_store, feed_stream, run_available
from encore.streaming.store import DELETED, SEQ, KeyedStore

TREND_KEYS = ["metric_date", "platform", "region_code"]
SONG_KEYS = [*TREND_KEYS, "song_id"]
# Sums over plays, each beside the number of values in it, as a sum of no values is null.
SUMS = {"streams": ("stream_count", "long"), "skips": ("skip_rate", "decimal(28,4)"), "saves": ("save_rate", "decimal(28,4)"), "adds": ("playlist_adds", "long")}
MEASURES = {"plays": "long", **{k: v for name, (_, kind) in SUMS.items() for k, v in ((name, kind), (f"n_{name}", "long"))}}
PLAYS_PER_BUCKET = 1_000_000


def _measured(plays: DataFrame, sign: int = 1) -> DataFrame:
    """What each play adds to its song and group, or takes from it."""
    columns = [F.lit(sign).cast("long").alias("plays")]
    for name, (source, kind) in SUMS.items():
        columns.append((F.coalesce(F.col(source), F.lit(0)).cast(kind) * sign).cast(kind).alias(name))
        columns.append(F.when(F.col(source).isNotNull(), sign).otherwise(0).cast("long").alias(f"n_{name}"))
    return plays.select(*SONG_KEYS, *columns)


def _added(parts: list[DataFrame], keys: list[str]) -> DataFrame:
    """The sums of several tables of measures by some keys; measures that a table lacks count 0."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    kinds = MEASURES | {"songs": "long"}
    return rows.groupBy(*keys).agg(*(F.coalesce(F.sum(c), F.lit(0)).cast(kinds[c]).alias(c) for c in rows.columns if c in kinds))


def _existing(songs: DataFrame, sign: int = 1) -> DataFrame:
    """One song more, or less, for the group of each row."""
    return songs.where("song_id IS NOT NULL").select(*TREND_KEYS, F.lit(sign).cast("long").alias("songs"))


class LiveTrends:
    """The state of the trends in one folder; ``plays`` gives the cleaned plays to start from."""

    def __init__(self, spark: SparkSession, path: str, plays: DataFrame):
        self.spark = spark
        self.plays = derived_store(spark, f"{path}/plays", "streaming_metrics", buckets=1)
        self.songs = KeyedStore(spark, f"{path}/songs", SONG_KEYS, [*SONG_KEYS, "plays"], buckets=1, bucket_by=["metric_date"])
        self.groups = KeyedStore(spark, f"{path}/groups", TREND_KEYS)
        if not self.groups.has_base():
            self.plays.buckets = self.songs.buckets = 1 + plays.count() // PLAYS_PER_BUCKET
            self.plays.write_base(plays)
            # Nearly every play has a song and group of its own, so only their number is shuffled by song; sums go straight to their group.
            measured = _measured(self.plays.base())
            self.songs.write_base(_added([measured.select(*SONG_KEYS, "plays")], SONG_KEYS))
            self.groups.write_base(_added([measured, _existing(self.songs.base())], TREND_KEYS))

    def apply(self, batch: DataFrame, batch_id: int, now: dt.datetime = NOW) -> None:
        """Apply one batch of play changes. All it reads is as of before the batch, so a replay writes the same."""
        changes = cleaned_changes(batch, "streaming_metrics", inserts_only=False, now=now)
        seen = self.plays.sequence(before=batch_id)
        if seen is not None:
            late = changes.select("metric_id", F.col(SEQ).alias("_new")).join(seen, "metric_id").where(F.col(SEQ) >= F.col("_new"))
            changes = changes.join(late.select("metric_id"), "metric_id", "left_anti")
        changes = changes.checkpoint()
        former = self.plays.rows_of(changes.select("metric_id"), before=batch_id)
        delta = _added([_measured(former, -1), _measured(changes.where(~F.col(DELETED)))], SONG_KEYS).checkpoint()

        # Looked up once for the three uses below; no more rows than the batch touches.
        songs = self.songs.rows_of(delta.select(*SONG_KEYS), before=batch_id).checkpoint()
        left = _added([songs, delta.select(*SONG_KEYS, "plays")], SONG_KEYS)
        moved = _added([delta.drop("song_id"), _existing(songs, -1), _existing(left.where("plays > 0"))], TREND_KEYS)
        groups = _added([self.groups.rows_of(delta.select(*TREND_KEYS).distinct(), before=batch_id), moved], TREND_KEYS)
        self.plays.write_changes(changes, batch_id)
        for store, rows in ((self.songs, left), (self.groups, groups)):
            store.write_changes(rows.withColumns({SEQ: F.lit(batch_id).cast("long"), DELETED: F.col("plays") == 0}), batch_id)

    def follow(self, feed_path: str, checkpoint: str, max_files_per_trigger: int | None = None, now: dt.datetime = NOW) -> None:
        """Apply all changes available now. There is no watermark: late plays count for the day they belong to."""
        checkpoint_root(self.spark)
        changes = feed_stream(self.spark, feed_path, "metric_changes", max_files_per_trigger)
        run_available(changes, lambda batch, batch_id: self.apply(batch, batch_id, now), checkpoint)
        for store in (self.plays, self.songs, self.groups):
            store.merge_runs()

    def current(self) -> DataFrame:
        """Per day, platform and region: distinct songs, streams, mean rates, playlist adds."""
        total = lambda name: F.when(F.col(f"n_{name}") > 0, F.col(name))
        return self.groups.current().select(
            *TREND_KEYS, F.col("songs").alias("songs_streamed"), total("streams").alias("total_streams"),
            mean_of(F.col("skips"), F.col("n_skips")).alias("avg_skip_rate"), mean_of(F.col("saves"), F.col("n_saves")).alias("avg_save_rate"),
            total("adds").alias("total_playlist_adds"))
