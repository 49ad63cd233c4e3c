"""RAW to STG cleaning: one projection per table, no shuffle, no Python.

Each ``clean_*`` keeps every input row (copies included) and maps it through
the column rules of :mod:`encore.functions.text`, so cleaning is embarrassingly
parallel and can be applied to a full table or to a change feed alike
(``extra`` names input columns to carry through, such as a feed's ``seq``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import text as tx
from encore.functions.scores import NOW, artist_quality_score, timestamp_lit


def clean_artists(raw: DataFrame, now: dt.datetime = NOW, country_aliases: dict[str, str] | None = None,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Title-case names and genres, map countries to codes and add the id-derived quality score."""
    return raw.select(
        "artist_id",
        tx.normalize_name("artist_name").alias("artist_name"),
        tx.standardize_country("country_of_origin", country_aliases).alias("country_code"),
        tx.normalize_genre("genre_primary").alias("genre_primary"),
        tx.normalize_name("genre_secondary").alias("genre_secondary"),
        "label_signed_date",
        "contract_end_date",
        "social_followers",
        "monthly_listeners",
        artist_quality_score(F.col("artist_id")).alias("quality_score"),
        timestamp_lit(now).alias("processed_at"),
        *extra,
    )


def clean_albums(raw: DataFrame, now: dt.datetime = NOW, extra: tuple[str, ...] = ()) -> DataFrame:
    """Title-case titles and genres, standardize album type and label, flag non-ASCII titles."""
    return raw.select(
        "album_id",
        "artist_id",
        tx.normalize_name("album_title").alias("album_title"),
        tx.album_english_title("album_title").alias("album_title_english"),
        "release_date",
        tx.standardize_album_type("album_type").alias("album_type"),
        tx.normalize_name("genre").alias("genre"),
        "total_tracks",
        tx.standardize_label("label_name").alias("label_name"),
        "distribution_region",
        timestamp_lit(now).alias("processed_at"),
        *extra,
    )


def clean_songs(raw: DataFrame, now: dt.datetime = NOW, extra: tuple[str, ...] = ()) -> DataFrame:
    """Title-case titles, copy an English title for non-English songs, unify the featuring prefix."""
    return raw.select(
        "song_id",
        "album_id",
        "artist_id",
        tx.normalize_name("song_title").alias("song_title"),
        tx.song_english_title("song_title", "language_original").alias("song_title_english"),
        "duration_seconds",
        "is_explicit",
        "language_original",
        tx.normalize_featuring("featuring_artists").alias("featuring_artists"),
        "isrc_code",
        "track_number",
        timestamp_lit(now).alias("processed_at"),
        *extra,
    )


def clean_metrics(raw: DataFrame, now: dt.datetime = NOW, region_aliases: dict[str, str] | None = None,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """One name per platform and a two-character region code for every play row."""
    return raw.select(
        "metric_id",
        "song_id",
        tx.standardize_platform("platform").alias("platform"),
        tx.standardize_region("region", region_aliases).alias("region_code"),
        "metric_date",
        "stream_count",
        "skip_rate",
        "save_rate",
        "playlist_adds",
        timestamp_lit(now).alias("processed_at"),
        *extra,
    )


CLEANERS = {
    "artists": clean_artists,
    "albums": clean_albums,
    "songs": clean_songs,
    "streaming_metrics": clean_metrics,
}

# Default name patterns of the artist search: case-sensitive LIKE patterns.
DEFAULT_NAME_PATTERNS = ["%lil%", "%DJ%", "%Harbor%"]


def search_names(raw_artists: DataFrame, patterns: list[str] | None = None) -> DataFrame:
    """Raw artist rows whose name matches any case-sensitive ``LIKE`` pattern."""
    pats = DEFAULT_NAME_PATTERNS if patterns is None else patterns
    return raw_artists.filter(tx.like_any(F.col("artist_name"), pats)).select(
        "artist_id", "artist_name", "country_of_origin", "genre_primary"
    )


# Country spellings counted as a standardization issue (case-sensitive).
US_SPELLINGS = ["USA", "United States", "U.S.A."]


def classify_issue(raw_artists: DataFrame) -> DataFrame:
    """Label each raw artist with its main issue: Capitalization, Standardization or Spelling."""
    name = F.col("artist_name")
    issue = (
        F.when(name != tx.title_case("artist_name"), F.lit("Capitalization"))
        .when(F.col("country_of_origin").isin(US_SPELLINGS), F.lit("Standardization"))
        .otherwise(F.lit("Spelling"))
    )
    return raw_artists.select("artist_id", "artist_name", issue.alias("issue_type"))


def before_after(raw_artists: DataFrame, stg_artists: DataFrame) -> DataFrame:
    """Raw beside cleaned artist values for every pair of equal id where name or country changed.

    A plain inner join on ``artist_id``: ids are near-unique, so the join is
    linear; a comparison with NULL is not a difference.
    """
    r = raw_artists.select(
        "artist_id",
        F.col("artist_name").alias("raw_name"),
        F.col("country_of_origin").alias("raw_country"),
        F.col("genre_primary").alias("raw_genre"),
    )
    c = stg_artists.select(
        "artist_id",
        F.col("artist_name").alias("clean_name"),
        F.col("country_code").alias("clean_country"),
        F.col("genre_primary").alias("clean_genre"),
        "quality_score",
    )
    changed = (F.col("raw_name") != F.col("clean_name")) | (F.col("raw_country") != F.col("clean_country"))
    return (
        r.join(c, "artist_id", "inner")
        .filter(F.coalesce(changed, F.lit(False)))
        .select("artist_id", "raw_name", "clean_name", "raw_country", "clean_country", "raw_genre", "clean_genre", "quality_score")
    )
