"""The catalog layer: play-level chain, song rollup, artist performance and summaries.

All functions take cleaned (STG) DataFrames. The play table is by far the
largest and one song may hold a large share of its rows, so every
aggregate over plays is first reduced per ``song_id`` with map-side partial
aggregation and only then joined to the (much smaller) artist/album/song
chain. Means are carried as exact sums and non-NULL counts and divided
once, so pre-aggregation never changes a result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.scores import (
    AS_OF,
    contract_status,
    date_lit,
    days_between,
    engagement_score,
    mean_of,
    performance_tier,
)
from encore.operators.joins import left_join_few_matches, left_join_skew_safe

# Columns of the catalog that describe the artist, album and song (the rollup's grouping key).
DIMENSION_COLUMNS = [
    "artist_id", "artist_name", "artist_country", "primary_genre", "secondary_genre",
    "monthly_listeners", "social_followers", "label_signed_date", "contract_end_date",
    "contract_days_remaining", "contract_status", "artist_data_quality_score",
    "album_id", "album_title", "album_title_english", "album_release_date",
    "days_since_album_release", "album_type", "album_track_count", "label_name",
    "distribution_region", "song_id", "song_title", "song_title_english",
    "duration_seconds", "is_explicit", "language_original", "featuring_artists",
    "is_collaboration", "isrc_code", "track_number",
]
PLAY_COLUMNS = ["metric_id", "platform", "region_code", "metric_date", "stream_count", "skip_rate", "save_rate", "playlist_adds"]
ROLLUP_MEASURES = ["total_streams", "avg_skip_rate", "avg_save_rate", "total_playlist_adds", "engagement_score", "performance_tier"]


def _artist_side(artists: DataFrame, as_of: dt.date) -> DataFrame:
    return artists.select(
        "artist_id",
        "artist_name",
        F.col("country_code").alias("artist_country"),
        F.col("genre_primary").alias("primary_genre"),
        F.col("genre_secondary").alias("secondary_genre"),
        "monthly_listeners",
        "social_followers",
        "label_signed_date",
        "contract_end_date",
        days_between(date_lit(as_of), F.col("contract_end_date")).alias("contract_days_remaining"),
        contract_status(F.col("contract_end_date"), as_of, "catalog").alias("contract_status"),
        F.col("quality_score").alias("artist_data_quality_score"),
    )


def _album_side(albums: DataFrame, as_of: dt.date) -> DataFrame:
    return albums.select(
        "artist_id",
        "album_id",
        "album_title",
        "album_title_english",
        F.col("release_date").alias("album_release_date"),
        days_between(F.col("release_date"), date_lit(as_of)).alias("days_since_album_release"),
        "album_type",
        F.col("total_tracks").alias("album_track_count"),
        "label_name",
        "distribution_region",
    )


def _song_side(songs: DataFrame) -> DataFrame:
    return songs.select(
        "album_id",
        "song_id",
        "song_title",
        "song_title_english",
        "duration_seconds",
        "is_explicit",
        "language_original",
        "featuring_artists",
        "isrc_code",
        "track_number",
    )


def catalog_chain(artists: DataFrame, albums: DataFrame, songs: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Artists left-joined to their albums, and albums to their songs (songs reach artists via albums)."""
    chain = _artist_side(artists, as_of).join(_album_side(albums, as_of), "artist_id", "left")
    chain = left_join_few_matches(chain, _song_side(songs), "album_id")
    return chain.withColumn("is_collaboration", F.coalesce(F.col("featuring_artists").isNotNull(), F.lit(False)))


def catalog_base(
    artists: DataFrame, albums: DataFrame, songs: DataFrame, metrics: DataFrame, as_of: dt.date = AS_OF
) -> DataFrame:
    """The play-level catalog: every artist chained to albums, songs and the songs' plays."""
    chain = catalog_chain(artists, albums, songs, as_of)
    plays = metrics.select("song_id", *PLAY_COLUMNS)
    return left_join_skew_safe(chain, plays, "song_id").select(*DIMENSION_COLUMNS, *PLAY_COLUMNS)


def song_play_totals(metrics: DataFrame) -> DataFrame:
    """Per ``song_id``: exact sums and non-NULL counts of the play measures.

    Partial aggregation combines a hot song's rows inside each map task, so
    the shuffle carries at most one row per song per task.
    """
    return metrics.groupBy("song_id").agg(
        F.sum("stream_count").alias("sum_streams"),
        F.sum("skip_rate").alias("sum_skip"),
        F.count("skip_rate").alias("n_skip"),
        F.sum("save_rate").alias("sum_save"),
        F.count("save_rate").alias("n_save"),
        F.sum("playlist_adds").alias("sum_adds"),
        F.count("*").alias("n_plays"),
    )


def rollup_from_chain(chain: DataFrame, totals: DataFrame) -> DataFrame:
    """Group chain rows joined with per-song totals by the 31 dimension columns."""
    joined = left_join_few_matches(chain, totals, "song_id")
    grouped = joined.groupBy(*DIMENSION_COLUMNS).agg(
        F.sum("sum_streams").alias("total_streams"),
        F.sum("sum_skip").alias("_sum_skip"),
        F.sum("n_skip").alias("_n_skip"),
        F.sum("sum_save").alias("_sum_save"),
        F.sum("n_save").alias("_n_save"),
        F.sum("sum_adds").alias("total_playlist_adds"),
    )
    rolled = (
        grouped.withColumn("avg_skip_rate", mean_of(F.col("_sum_skip"), F.col("_n_skip")))
        .withColumn("avg_save_rate", mean_of(F.col("_sum_save"), F.col("_n_save")))
        .withColumn(
            "engagement_score",
            engagement_score(F.col("total_streams"), F.col("avg_skip_rate"), F.col("avg_save_rate"), F.col("total_playlist_adds")),
        )
        .withColumn("performance_tier", performance_tier(F.col("engagement_score")))
    )
    return rolled.select(*DIMENSION_COLUMNS, *ROLLUP_MEASURES)


def catalog_rollup(
    artists: DataFrame, albums: DataFrame, songs: DataFrame, metrics: DataFrame, as_of: dt.date = AS_OF, totals: DataFrame | None = None
) -> DataFrame:
    """One row per artist, album and song with summed plays, mean rates, engagement and tier.

    ``totals`` is ``song_play_totals(metrics)``, for callers that have it stored.
    """
    return rollup_from_chain(catalog_chain(artists, albums, songs, as_of), song_play_totals(metrics) if totals is None else totals)


def artist_performance(
    artists: DataFrame,
    albums: DataFrame,
    songs: DataFrame,
    metrics: DataFrame,
    as_of: dt.date = AS_OF,
    fanout: bool = True,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Per artist: attributes, contract status, album and song counts, streams and mean rates.

    The published view joins albums and songs to the artist independently,
    which multiplies every play by the artist's album rows (and artist
    copies). That product is never built: per-artist album and song
    aggregates are joined to the grouped artists and the fan-out factor is
    applied arithmetically. ``fanout=False`` gives the true totals.
    ``totals`` is ``song_play_totals(metrics)``, for callers that have it stored.
    """
    keys = ["artist_id", "artist_name", "country_code", "genre_primary", "monthly_listeners",
            "social_followers", "contract_end_date", "quality_score"]
    groups = artists.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))

    album_rows = albums.groupBy("artist_id", "album_id").agg(F.count(F.lit(1)).alias("_n"))
    album_stats = album_rows.groupBy("artist_id").agg(
        F.sum("_n").alias("_album_rows"), F.count(F.lit(1)).alias("album_count")
    )

    totals = song_play_totals(metrics) if totals is None else totals
    per_song = left_join_few_matches(songs.select("artist_id", "song_id"), totals, "song_id")
    song_stats = per_song.groupBy("artist_id").agg(
        F.count_distinct("song_id").alias("song_count"),
        F.sum("sum_streams").alias("_streams"),
        F.sum("sum_skip").alias("_sum_skip"),
        F.sum("n_skip").alias("_n_skip"),
        F.sum("sum_save").alias("_sum_save"),
        F.sum("n_save").alias("_n_save"),
    )

    joined = left_join_few_matches(left_join_few_matches(groups, album_stats, "artist_id"), song_stats, "artist_id")
    factor = F.col("_copies") * F.greatest(F.coalesce(F.col("_album_rows"), F.lit(0)), F.lit(1))
    streams = F.col("_streams") * factor if fanout else F.col("_streams")
    return joined.select(
        "artist_id",
        "artist_name",
        "country_code",
        "genre_primary",
        "monthly_listeners",
        "social_followers",
        "contract_end_date",
        contract_status(F.col("contract_end_date"), as_of, "performance").alias("contract_status"),
        F.coalesce(F.col("album_count"), F.lit(0)).cast("bigint").alias("album_count"),
        F.coalesce(F.col("song_count"), F.lit(0)).cast("bigint").alias("song_count"),
        streams.cast("bigint").alias("total_streams"),
        mean_of(F.col("_sum_skip"), F.col("_n_skip")).alias("avg_skip_rate"),
        mean_of(F.col("_sum_save"), F.col("_n_save")).alias("avg_save_rate"),
        "quality_score",
    )


def song_context(songs: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Every song with its album's title, release date and type and its own artist's name and country.

    Songs whose album or artist is missing stay, with NULLs. Copies of an
    album or artist repeat the song, as a left join does. The songs of a hot album or artist
    are split across tasks.
    """
    s = songs.select("song_id", "song_title", "album_id", "artist_id", "language_original", "is_explicit")
    al = albums.select("album_id", "album_title", F.col("release_date").alias("album_release_date"), "album_type")
    ar = artists.select("artist_id", "artist_name", F.col("country_code").alias("artist_country"))
    joined = left_join_few_matches(left_join_few_matches(s, al, "album_id"), ar, "artist_id")
    return joined.select(
        "song_id", "song_title", "album_id", "album_title", "album_release_date", "album_type",
        "artist_id", "artist_name", "artist_country", "language_original", "is_explicit",
    )


def catalog_health(artists: DataFrame, albums: DataFrame, songs: DataFrame) -> DataFrame:
    """One summary row over songs joined to their album and their own artist (copies multiply rows).

    Each song row's multiplicity in the join is the product of its album's
    and artist's row counts, so the summary is computed from one pass over
    songs joined to two per-key counts, without building the join.
    """
    album_n = albums.groupBy("album_id").agg(F.count(F.lit(1)).alias("_na"))
    artist_n = artists.groupBy("artist_id").agg(F.count(F.lit(1)).alias("_nr"))
    s = left_join_few_matches(left_join_few_matches(songs, album_n, "album_id"), artist_n, "artist_id")
    mult = F.coalesce(F.col("_na"), F.lit(1)) * F.coalesce(F.col("_nr"), F.lit(1))
    rows = F.sum(mult)
    explicit = F.sum(F.when(F.col("is_explicit"), mult).otherwise(0))
    agg = s.agg(
        F.count_distinct("song_id").alias("total_songs"),
        F.count_distinct(F.when(F.col("_na").isNotNull(), F.col("album_id"))).alias("total_albums"),
        F.count_distinct(F.when(F.col("_nr").isNotNull(), F.col("artist_id"))).alias("total_artists"),
        explicit.alias("explicit_songs"),
        rows.alias("_rows"),
        F.count_distinct("language_original").alias("language_count"),
        F.sum(F.when(F.col("language_original") != "en", mult).otherwise(0)).alias("non_english_songs"),
        F.sum(F.when(F.col("song_title_english").isNotNull(), mult).otherwise(0)).alias("translated_songs"),
        F.sum(F.col("duration_seconds") * mult).alias("_dur"),
        F.sum(F.when(F.col("duration_seconds").isNotNull(), mult)).alias("_n_dur"),
        F.sum(F.when(F.col("featuring_artists").isNotNull(), mult).otherwise(0)).alias("collaboration_songs"),
    )
    return agg.select(
        "total_songs",
        "total_albums",
        "total_artists",
        F.coalesce(F.col("explicit_songs"), F.lit(0)).cast("bigint").alias("explicit_songs"),
        percent_half_up(F.col("explicit_songs"), F.col("_rows"), 2).alias("explicit_percentage"),
        "language_count",
        F.coalesce(F.col("non_english_songs"), F.lit(0)).cast("bigint").alias("non_english_songs"),
        F.coalesce(F.col("translated_songs"), F.lit(0)).cast("bigint").alias("translated_songs"),
        mean_of(F.col("_dur"), F.col("_n_dur")).alias("avg_duration_seconds"),
        F.coalesce(F.col("collaboration_songs"), F.lit(0)).cast("bigint").alias("collaboration_songs"),
    )


def percent_half_up(part, whole, digits: int = 2):
    """``100 * part / whole`` rounded half up at ``digits`` decimals, exactly, for non-negative counts."""
    scale = 10 ** digits
    num = part.cast("bigint") * (100 * scale * 2) + whole.cast("bigint")
    den = whole.cast("bigint") * 2
    return F.when(whole > 0, F.floor(num / den).cast("double") / scale)


def streaming_trends(metrics: DataFrame) -> DataFrame:
    """Plays per day, platform and region: distinct songs, streams, mean rates, playlist adds.

    Two-level aggregation: first per (group, song) — combining a hot song
    map-side — then per group, where the distinct song count is a plain count.
    """
    keys = ["metric_date", "platform", "region_code"]
    per_song = metrics.groupBy(*keys, "song_id").agg(
        F.sum("stream_count").alias("s"),
        F.sum("skip_rate").alias("sk"),
        F.count("skip_rate").alias("nsk"),
        F.sum("save_rate").alias("sv"),
        F.count("save_rate").alias("nsv"),
        F.sum("playlist_adds").alias("ad"),
    )
    g = per_song.groupBy(*keys).agg(
        F.count("song_id").alias("songs_streamed"),
        F.sum("s").alias("total_streams"),
        F.sum("sk").alias("sk"),
        F.sum("nsk").alias("nsk"),
        F.sum("sv").alias("sv"),
        F.sum("nsv").alias("nsv"),
        F.sum("ad").alias("total_playlist_adds"),
    )
    return g.select(
        *keys,
        "songs_streamed",
        "total_streams",
        mean_of(F.col("sk"), F.col("nsk")).alias("avg_skip_rate"),
        mean_of(F.col("sv"), F.col("nsv")).alias("avg_save_rate"),
        "total_playlist_adds",
    )


def approx_streaming_trends(metrics: DataFrame, lg_nominal_entries: int = 14) -> DataFrame:
    """``streaming_trends`` with a sketched distinct song count per group, in one aggregation.

    A theta sketch keeps up to 2^14 hashes, so groups with fewer songs are
    counted exactly and larger ones with a standard error of about 0.8%.
    Sketches merge map-side: no per-song stage or second shuffle is needed.
    """
    keys = ["metric_date", "platform", "region_code"]
    g = metrics.groupBy(*keys).agg(
        F.theta_sketch_agg("song_id", lg_nominal_entries).alias("_sketch"),
        F.sum("stream_count").alias("total_streams"),
    )
    return g.select(
        *keys, F.theta_sketch_estimate("_sketch").cast("double").alias("approx_songs_streamed"), "total_streams"
    )


def contract_alerts(artists: DataFrame, as_of: dt.date = AS_OF, horizon_days: int = 90, k: int | None = None) -> DataFrame:
    """Contracts ending within the horizon or already ended, with days left and an alert level."""
    days = days_between(date_lit(as_of), F.col("contract_end_date"))
    out = (
        artists.filter(F.col("contract_end_date") < F.date_add(date_lit(as_of), horizon_days))
        .select(
            "artist_id",
            "artist_name",
            "country_code",
            "contract_end_date",
            days.alias("days_until_expiry"),
            contract_status(F.col("contract_end_date"), as_of, "alert").alias("alert_level"),
            "monthly_listeners",
            "social_followers",
        )
        .orderBy(F.col("contract_end_date").asc(), F.col("artist_id").asc())
    )
    return out.limit(k) if k else out
