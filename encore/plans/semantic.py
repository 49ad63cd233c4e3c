"""The semantic layer over the catalog rollup and the business questions asked of it.

:func:`semantic_query` aggregates any catalog fact by any dimension, named
directly or by a synonym, taking Python arguments (no text parsing). The
remaining functions answer the catalog questions as parameterized queries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.scores import date_lit
from encore.plans.catalog import catalog_rollup
from encore.plans.reports import asc, compare_songs_by, desc

# Other words for each fact of the catalog.
FACTS: dict[str, list[str]] = {
    "monthly_listeners": ["audience", "people listening each month"],
    "social_followers": ["follower count", "subscribers"],
    "artist_data_quality_score": ["record quality"],
    "album_track_count": ["tracks per album"],
    "duration_seconds": ["seconds", "playing time"],
    "total_streams": ["plays", "streams", "listens"],
    "avg_skip_rate": ["share skipped"],
    "avg_save_rate": ["share saved"],
    "total_playlist_adds": ["playlist additions"],
    "engagement_score": ["engagement"],
    "contract_days_remaining": ["days left on contract"],
    "days_since_album_release": ["album age in days"],
}

# Other words for each dimension.
DIMENSIONS: dict[str, list[str]] = {
    "artist_id": ["artist key"],
    "artist_name": ["artist", "act", "who"],
    "artist_country": ["country", "where from"],
    "primary_genre": ["genre", "kind of music"],
    "secondary_genre": ["other genre"],
    "label_signed_date": ["signed on"],
    "contract_end_date": ["contract ends on"],
    "contract_status": ["contract"],
    "album_id": ["album key"],
    "album_title": ["album", "record"],
    "album_title_english": ["title in english"],
    "album_release_date": ["released on", "release day"],
    "album_type": ["kind of album"],
    "label_name": ["label"],
    "distribution_region": ["sold in"],
    "song_id": ["song key"],
    "song_title": ["song", "track"],
    "song_title_english": ["title in english"],
    "is_explicit": ["explicit"],
    "language_original": ["language", "sung in"],
    "featuring_artists": ["guests"],
    "is_collaboration": ["has guests"],
    "isrc_code": ["isrc"],
    "track_number": ["place on album"],
    "performance_tier": ["tier"],
}

AGGREGATES = {
    "sum": F.sum,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
    "count": F.count,
    "count_distinct": F.count_distinct,
}


class AmbiguousName(ValueError):
    """A synonym that names more than one column."""


def resolve(name: str, vocabulary: dict[str, list[str]]) -> str:
    """Map a column name or synonym (case-insensitive) to its column; ambiguous synonyms raise."""
    key = name.strip().lower()
    if key.replace(" ", "_") in vocabulary:
        return key.replace(" ", "_")
    hits = [col for col, syns in vocabulary.items() if key in (s.lower() for s in syns)]
    if len(hits) > 1:
        raise AmbiguousName(f"{name!r} may mean any of {sorted(hits)}")
    if not hits:
        raise KeyError(f"unknown name {name!r}")
    return hits[0]


def semantic_query(
    catalog: DataFrame,
    dimensions: list[str],
    measures: list[tuple[str, str]],
    where: Column | None = None,
    order: list[tuple[str, str]] | None = None,
    k: int | None = None,
) -> DataFrame:
    """Aggregate facts by dimensions of the catalog.

    ``measures`` are ``(aggregate, fact)`` pairs such as ``("sum", "plays")``;
    each output column is named ``<aggregate>_<fact column>``. ``order`` holds
    ``(output column, "asc"/"desc")`` pairs (NULLs last); the grouping columns
    follow as tie-breakers.
    """
    vocab = {**FACTS, **DIMENSIONS}
    dims = [resolve(d, DIMENSIONS) for d in dimensions]
    aggs = []
    for agg_name, fact in measures:
        col = resolve(fact, vocab)
        aggs.append(AGGREGATES[agg_name](col).alias(f"{agg_name}_{col}"))
    df = catalog if where is None else catalog.filter(where)
    out = df.groupBy(*dims).agg(*aggs) if dims else df.agg(*aggs)
    spec = [desc(c) if d == "desc" else asc(c) for c, d in (order or [])]
    spec += [asc(c) for c in dims if c not in {c for c, _ in (order or [])}]
    if spec:
        out = out.orderBy(*spec)
    return out.limit(k) if k else out


def renewal_priorities(catalog: DataFrame, genre: str = "Pop", country: str = "US", min_score: float = 500) -> DataFrame:
    """Artists of one genre and country with a Critical or Expiring Soon contract and high mean engagement."""
    keys = ["artist_id", "artist_name", "contract_end_date", "contract_days_remaining", "contract_status"]
    g = (
        catalog.filter(
            (F.col("primary_genre") == genre)
            & (F.col("artist_country") == country)
            & F.col("contract_status").isin("Critical", "Expiring Soon")
        )
        .groupBy(*keys)
        .agg(F.count_distinct("song_id").alias("song_count"), F.avg("engagement_score").alias("avg_engagement"))
        .filter(F.col("avg_engagement") >= min_score)
    )
    return g.orderBy(desc("avg_engagement"), asc("artist_id"), *[asc(c) for c in keys[1:]])


def explicit_vs_clean(catalog: DataFrame) -> DataFrame:
    """The song comparison measures by explicit flag."""
    return compare_songs_by(catalog, "is_explicit").orderBy(F.col("is_explicit").desc_nulls_last())


DEFAULT_COUNTRIES = ["US", "GB", "KR"]


def country_comparison(catalog: DataFrame, countries: list[str] | None = None) -> DataFrame:
    """The song comparison measures per artist country for the chosen countries."""
    chosen = DEFAULT_COUNTRIES if countries is None else countries
    return compare_songs_by(catalog.filter(F.col("artist_country").isin(chosen)), "artist_country").orderBy("artist_country")


def albums_below_genre_average(catalog: DataFrame, start: dt.date = dt.date(2025, 7, 1),
                               end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Albums released in ``[start, end]`` with fewer streams than their genre's mean album streams.

    Genre means come from a second aggregate over the album totals; there are
    few genres, so that join is a broadcast chosen by the planner from the
    aggregate's measured size.
    """
    keys = ["album_id", "album_title", "artist_name", "album_release_date", "primary_genre"]
    albums = (
        catalog.filter(F.col("album_id").isNotNull() & F.col("primary_genre").isNotNull())
        .groupBy(*keys)
        .agg(F.sum("total_streams").alias("album_streams"))
    )
    means = albums.groupBy("primary_genre").agg(F.avg("album_streams").alias("genre_avg_streams"))
    chosen = albums.filter(F.col("album_release_date").between(date_lit(start), date_lit(end)))
    out = chosen.join(means, "primary_genre").filter(F.col("album_streams") < F.col("genre_avg_streams"))
    return out.select(*keys, "album_streams", "genre_avg_streams").orderBy(
        asc("album_streams"), asc("album_id"), asc("album_title"), asc("artist_name")
    )


def top_artist_collaboration_rate(catalog: DataFrame, k: int = 20) -> DataFrame:
    """For the artists with most streams, the share of their songs that feature other artists."""
    g = catalog.filter(F.col("artist_id").isNotNull()).groupBy("artist_id", "artist_name").agg(
        F.sum("total_streams").alias("total_streams"),
        F.count_distinct("song_id").alias("song_count"),
        F.count_distinct(F.when(F.col("is_collaboration"), F.col("song_id"))).alias("collaboration_songs"),
    )
    rate = F.when(F.col("song_count") > 0, F.col("collaboration_songs").cast("double") / F.col("song_count"))
    return (
        g.select("artist_id", "artist_name", "total_streams", "song_count", "collaboration_songs", rate.alias("collaboration_rate"))
        .orderBy(desc("total_streams"), asc("artist_id"), asc("artist_name"))
        .limit(k)
    )


def emerging_hits(catalog: DataFrame, max_streams: int = 100_000, min_score: float = 200) -> DataFrame:
    """Songs with few streams but a high engagement score."""
    cols = ["song_id", "song_title", "artist_name", "total_streams", "engagement_score", "performance_tier"]
    rows = catalog.filter(
        F.col("song_id").isNotNull() & (F.col("total_streams") < max_streams) & (F.col("engagement_score") > min_score)
    ).select(*cols).distinct()
    return rows.orderBy(desc("engagement_score"), asc("song_id"), *[asc(c) for c in cols[1:4]], asc("performance_tier"))


def rollup_for_period(artists: DataFrame, albums: DataFrame, songs: DataFrame, metrics: DataFrame,
                      start: dt.date, end: dt.date, as_of: dt.date) -> DataFrame:
    """The catalog rollup built from the plays of one date period only (the filter reaches the scan)."""
    period = metrics.filter(F.col("metric_date").between(date_lit(start), date_lit(end)))
    return catalog_rollup(artists, albums, songs, period, as_of)
