"""A deterministic dirty sample catalog of any size, for demos, load tests and cleaning checks.

Artists take their names from a dictionary of known spellings and songs their
titles from a glossary of translated ones, both numbered without gaps. Each row
draws its entry, parent and measures from a hash of its id, so a run is
reproducible however it is partitioned. Names and categories are then soiled the
way deliveries soil them: other case, stray spaces, a lost letter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.scores import AS_OF, date_lit
from encore.operators.ordering import dense_index
from encore.sources.schemas import TABLES

DEFAULT_SIZES = {"artists": 500, "albums": 1500, "songs": 5000, "metrics": 50000}
HISTORY_DAYS = 120

# Plain spellings of each category; soiling makes the variants.
COUNTRIES = ["Norway", "Germany", "Deutschland", "Japan", "USA", "UK", "France", "South Korea"]
GENRES = ["Pop", "Rock", "Jazz", "Country", "Electronic", "Hip Hop", "Latin"]
TYPES = ["LP", "EP", "Single"]
LABELS = ["Sony", "Universal", "Warner", "Independent"]
PLATFORMS = ["Spotify", "Apple Music", "Tidal", "Deezer", "Pandora"]


def draw(id_col: str, purpose: str, n: int | Column) -> Column:
    """A number from 0 to ``n - 1`` that depends on the row's id and what it is for."""
    return F.pmod(F.xxhash64(F.col(id_col), F.lit(purpose)), F.lit(n) if isinstance(n, int) else n)


def choose(id_col: str, purpose: str, values: list[str]) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (draw(id_col, purpose, len(values)) + 1).cast("int"))


def soiled(text: Column, id_col: str, purpose: str) -> Column:
    """``text`` as delivered: half the rows unchanged, the others in one of five wrong forms."""
    lost = (draw(id_col, purpose + " letter", F.greatest(F.length(text) - 1, F.lit(1))) + 1).cast("int")
    kind = draw(id_col, purpose + " dirt", 10)
    return (
        F.when(kind == 0, F.upper(text))
        .when(kind == 1, F.lower(text))
        .when(kind == 2, F.concat(F.lit(" "), text))
        .when(kind == 3, F.replace(text, F.lit(" "), F.lit("  ")))
        .when(kind == 4, F.concat(F.substring(text, F.lit(1), lost), F.substring(text, lost + 2, F.length(text))))
        .otherwise(text)
    )


def numbered(spark: SparkSession, n: int, key: str, partitions: int | None) -> DataFrame:
    return spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", key)


def with_entry(rows: DataFrame, key: str, entries: DataFrame, order_by: str) -> DataFrame:
    """``rows``, each with one of ``entries``, which are numbered by ``order_by``. Without entries, their columns are null."""
    listed = dense_index(entries, [order_by], name="entry")
    count = entries.count()
    return rows.withColumn("entry", draw(key, "entry", max(count, 1))).join(listed, "entry", "left").drop("entry")


def generate_catalog(
    spark: SparkSession,
    names: DataFrame,
    titles: DataFrame,
    sizes: dict[str, int] | None = None,
    as_of: dt.date = AS_OF,
    partitions: int | None = None,
) -> dict[str, DataFrame]:
    """The four RAW tables of a sample catalog, keyed by table name.

    ``names`` has ``canonical_name``; ``titles`` has ``title_foreign``,
    ``title_english`` and ``language_code``. Every album, song and play names
    an existing parent, whose ids are 1 to its table's size. A fifth of the
    songs have a foreign title.
    """
    n = {**DEFAULT_SIZES, **(sizes or {})}
    today = date_lit(as_of)

    artists = with_entry(numbered(spark, n["artists"], "artist_id", partitions), "artist_id", names.select("canonical_name"), "canonical_name")
    artists = artists.select(
        "artist_id",
        soiled(F.coalesce("canonical_name", F.concat(F.lit("Artist "), "artist_id")), "artist_id", "name").alias("artist_name"),
        soiled(choose("artist_id", "country", COUNTRIES), "artist_id", "country").alias("country_of_origin"),
        soiled(choose("artist_id", "genre", GENRES), "artist_id", "genre").alias("genre_primary"),
        F.date_sub(today, (draw("artist_id", "signed", 2000) + 1).cast("int")).alias("label_signed_date"),
        F.date_add(today, (draw("artist_id", "end", 700) - 100).cast("int")).alias("contract_end_date"),
        draw("artist_id", "followers", 10_000_000).alias("social_followers"),
        draw("artist_id", "listeners", 20_000_000).alias("monthly_listeners"),
    )

    def titled(rows: DataFrame, key: str) -> DataFrame:
        known = with_entry(rows, key, titles.select("title_foreign", "title_english", "language_code"), "title_foreign")
        foreign = (draw(key, "language", 5) == 0) & F.col("title_foreign").isNotNull()
        title = F.when(foreign, F.col("title_foreign")).otherwise(F.coalesce("title_english", F.concat(F.lit("Title "), key)))
        return known.withColumn("title", soiled(title, key, "title")).withColumn("language", F.when(foreign, F.col("language_code")).otherwise("en"))

    albums = titled(numbered(spark, n["albums"], "album_id", partitions), "album_id").select(
        "album_id",
        (draw("album_id", "artist", n["artists"]) + 1).alias("artist_id"),
        F.col("title").alias("album_title"),
        F.date_sub(today, (draw("album_id", "release", 2500) - 60).cast("int")).alias("release_date"),
        soiled(choose("album_id", "type", TYPES), "album_id", "type").alias("album_type"),
        soiled(choose("album_id", "genre", GENRES), "album_id", "genre").alias("genre"),
        (draw("album_id", "tracks", 20) + 1).alias("total_tracks"),
        soiled(choose("album_id", "label", LABELS), "album_id", "label").alias("label_name"),
        choose("album_id", "region", COUNTRIES).alias("distribution_region"),
    )

    # A song's artist is its album's, drawn again by the album's rule.
    songs = titled(numbered(spark, n["songs"], "song_id", partitions), "song_id").withColumn("album_id", draw("song_id", "album", n["albums"]) + 1)
    guest = F.concat_ws(" ", choose("song_id", "prefix", ["feat.", "Ft.", "featuring"]), F.concat(F.lit("Guest "), draw("song_id", "guest", 500)))
    songs = songs.select(
        "song_id",
        "album_id",
        (draw("album_id", "artist", n["artists"]) + 1).alias("artist_id"),
        F.col("title").alias("song_title"),
        (draw("song_id", "duration", 300) + 60).alias("duration_seconds"),
        (draw("song_id", "explicit", 8) == 0).alias("is_explicit"),
        F.col("language").alias("language_original"),
        F.when(draw("song_id", "guests", 4) == 0, guest).alias("featuring_artists"),
        F.concat(F.lit("XX"), F.lpad(F.col("song_id").cast("string"), 10, "0")).alias("isrc_code"),
        (draw("song_id", "track", 20) + 1).alias("track_number"),
    )

    day = F.date_sub(today, (draw("metric_id", "day", HISTORY_DAYS) + 1).cast("int"))
    metrics = numbered(spark, n["metrics"], "metric_id", partitions).select(
        "metric_id",
        (draw("metric_id", "song", n["songs"]) + 1).alias("song_id"),
        soiled(choose("metric_id", "platform", PLATFORMS), "metric_id", "platform").alias("platform"),
        choose("metric_id", "region", COUNTRIES).alias("region"),
        day.alias("metric_date"),
        draw("metric_id", "streams", 100_000).alias("stream_count"),
        (draw("metric_id", "skips", 10_001) / 10_000).alias("skip_rate"),
        (draw("metric_id", "saves", 10_001) / 10_000).alias("save_rate"),
        draw("metric_id", "adds", 1000).alias("playlist_adds"),
    )

    tables = {"raw_artists": artists, "raw_albums": albums, "raw_songs": songs, "raw_streaming_metrics": metrics}
    return {
        name: df.select(*(F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TABLES[name].fields))
        for name, df in tables.items()
    }
