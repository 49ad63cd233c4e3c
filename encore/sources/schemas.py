"""Declared schemas of the catalog tables. Tables are read with these, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

L, S, D, B = T.LongType(), T.StringType(), T.DateType(), T.BooleanType()
TS = T.TimestampNTZType()
RATE = T.DecimalType(5, 4)
SCORE = T.DecimalType(5, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, typ, nullable) for name, typ, nullable in fields])


RAW_ARTISTS = _schema(
    ("artist_id", L, False),
    ("artist_name", S, False),
    ("country_of_origin", S, True),
    ("genre_primary", S, True),
    ("genre_secondary", S, True),
    ("label_signed_date", D, True),
    ("contract_end_date", D, True),
    ("social_followers", L, True),
    ("monthly_listeners", L, True),
    ("created_at", TS, True),
)

RAW_ALBUMS = _schema(
    ("album_id", L, False),
    ("artist_id", L, False),
    ("album_title", S, False),
    ("release_date", D, True),
    ("album_type", S, True),
    ("genre", S, True),
    ("total_tracks", L, True),
    ("label_name", S, True),
    ("distribution_region", S, True),
    ("created_at", TS, True),
)

RAW_SONGS = _schema(
    ("song_id", L, False),
    ("album_id", L, False),
    ("artist_id", L, False),
    ("song_title", S, False),
    ("duration_seconds", L, True),
    ("is_explicit", B, True),
    ("language_original", S, True),
    ("featuring_artists", S, True),
    ("isrc_code", S, True),
    ("track_number", L, True),
    ("created_at", TS, True),
)

RAW_METRICS = _schema(
    ("metric_id", L, False),
    ("song_id", L, False),
    ("platform", S, False),
    ("region", S, False),
    ("metric_date", D, False),
    ("stream_count", L, True),
    ("skip_rate", RATE, True),
    ("save_rate", RATE, True),
    ("playlist_adds", L, True),
    ("created_at", TS, True),
)

STG_ARTISTS = _schema(
    ("artist_id", L, False),
    ("artist_name", S, False),
    ("country_code", S, True),
    ("genre_primary", S, True),
    ("genre_secondary", S, True),
    ("label_signed_date", D, True),
    ("contract_end_date", D, True),
    ("social_followers", L, True),
    ("monthly_listeners", L, True),
    ("quality_score", SCORE, True),
    ("processed_at", TS, True),
)

STG_ALBUMS = _schema(
    ("album_id", L, False),
    ("artist_id", L, False),
    ("album_title", S, False),
    ("album_title_english", S, True),
    ("release_date", D, True),
    ("album_type", S, True),
    ("genre", S, True),
    ("total_tracks", L, True),
    ("label_name", S, True),
    ("distribution_region", S, True),
    ("processed_at", TS, True),
)

STG_SONGS = _schema(
    ("song_id", L, False),
    ("album_id", L, False),
    ("artist_id", L, False),
    ("song_title", S, False),
    ("song_title_english", S, True),
    ("duration_seconds", L, True),
    ("is_explicit", B, True),
    ("language_original", S, True),
    ("featuring_artists", S, True),
    ("isrc_code", S, True),
    ("track_number", L, True),
    ("processed_at", TS, True),
)

STG_METRICS = _schema(
    ("metric_id", L, False),
    ("song_id", L, False),
    ("platform", S, False),
    ("region_code", S, False),
    ("metric_date", D, False),
    ("stream_count", L, True),
    ("skip_rate", RATE, True),
    ("save_rate", RATE, True),
    ("playlist_adds", L, True),
    ("processed_at", TS, True),
)

CHANGE_PREFIX = [("seq", L, False), ("action", S, False), ("is_update", B, False)]


def change_feed_schema(raw: T.StructType) -> T.StructType:
    """A change feed row: sequence number, INSERT or DELETE, update flag, then the RAW columns."""
    return _schema(*CHANGE_PREFIX, *[(f.name, f.dataType, f.nullable) for f in raw.fields])


REFRESH_LOG = _schema(
    ("refresh_id", L, False),
    ("name", S, False),
    ("refresh_mode", S, False),
    ("target_lag", S, False),
    ("state", S, False),
    ("refresh_start_time", TS, False),
    ("refresh_end_time", TS, True),
    ("data_timestamp", TS, False),
)

QUALITY_HISTORY = _schema(
    ("metric_name", S, False),
    ("metric_value", T.DoubleType(), True),
    ("measured_at", TS, False),
)

NAME_DICTIONARY = _schema(("entry_id", L, False), ("canonical_name", S, False))

TITLE_GLOSSARY = _schema(
    ("glossary_id", L, False),
    ("language_code", S, False),
    ("title_foreign", S, False),
    ("title_english", S, False),
)

# Table name -> declared schema.
TABLES: dict[str, T.StructType] = {
    "raw_artists": RAW_ARTISTS,
    "raw_albums": RAW_ALBUMS,
    "raw_songs": RAW_SONGS,
    "raw_streaming_metrics": RAW_METRICS,
    "stg_artists": STG_ARTISTS,
    "stg_albums": STG_ALBUMS,
    "stg_songs": STG_SONGS,
    "stg_streaming_metrics": STG_METRICS,
    "artist_changes": change_feed_schema(RAW_ARTISTS),
    "album_changes": change_feed_schema(RAW_ALBUMS),
    "song_changes": change_feed_schema(RAW_SONGS),
    "metric_changes": change_feed_schema(RAW_METRICS),
    "refresh_log": REFRESH_LOG,
    "quality_history": QUALITY_HISTORY,
    "name_dictionary": NAME_DICTIONARY,
    "title_glossary": TITLE_GLOSSARY,
}

# Entity -> (key column, RAW table, STG table, change feed).
ENTITIES: dict[str, tuple[str, str, str, str]] = {
    "artists": ("artist_id", "raw_artists", "stg_artists", "artist_changes"),
    "albums": ("album_id", "raw_albums", "stg_albums", "album_changes"),
    "songs": ("song_id", "raw_songs", "stg_songs", "song_changes"),
    "streaming_metrics": ("metric_id", "raw_streaming_metrics", "stg_streaming_metrics", "metric_changes"),
}

# Declared maximum string lengths of the RAW tables, checked by the constraint report.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "raw_artists": {"artist_name": 500, "country_of_origin": 100, "genre_primary": 100, "genre_secondary": 100},
    "raw_albums": {
        "album_title": 500,
        "album_type": 50,
        "genre": 100,
        "label_name": 200,
        "distribution_region": 100,
    },
    "raw_songs": {"song_title": 500, "language_original": 50, "featuring_artists": 500, "isrc_code": 20},
    "raw_streaming_metrics": {"platform": 100, "region": 100},
}


def required_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if not f.nullable]
