"""Reports over the catalog rollup, the artist performance view and play trends.

``catalog`` below is the output of :func:`encore.plans.catalog.catalog_rollup`
(one row per artist, album and song), ``performance`` that of
``artist_performance`` and ``daily`` that of :func:`platform_daily_streams`.
Top-k reports order by the stated keys with every remaining column as a
tie-breaker, so their rows are deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.scores import AS_OF, date_lit, mean_of, round_half_up
from encore.functions.text import KNOWN_PLATFORMS
from encore.operators.joins import left_join_few_matches


def asc(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def desc(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def _ordered_top(df: DataFrame, first: list[tuple[str, str]], k: int | None) -> DataFrame:
    """Order by ``first`` (column, "asc"/"desc", NULLs last), then every other column ascending."""
    named = [c for c, _ in first]
    order = [desc(c) if d == "desc" else asc(c) for c, d in first]
    order += [asc(c) for c in df.columns if c not in named]
    out = df.orderBy(*order)
    return out.limit(k) if k else out


def top_artists(performance: DataFrame, k: int = 50) -> DataFrame:
    """Artist performance rows with the most streams (NULLs last); ties on id, name, then the rest."""
    return _ordered_top(performance, [("total_streams", "desc"), ("artist_id", "asc"), ("artist_name", "asc")], k)


def expiring_contracts(catalog: DataFrame, k: int = 20) -> DataFrame:
    """Distinct song-grain rows whose contract is Critical or Expiring Soon, soonest first."""
    cols = ["artist_name", "contract_end_date", "contract_days_remaining", "contract_status", "monthly_listeners",
            "social_followers", "total_streams", "engagement_score", "primary_genre"]
    rows = catalog.filter(F.col("contract_status").isin("Critical", "Expiring Soon")).select(*cols).distinct()
    return _ordered_top(rows, [("contract_days_remaining", "asc"), ("total_streams", "desc"), ("artist_name", "asc")], k)


def contracts_in_window(chain: DataFrame, plays: DataFrame, as_of: dt.date = AS_OF, days: int = 90, k: int = 20) -> DataFrame:
    """Play-level catalog rows whose contract ends in ``[as_of, as_of + days)``; duplicates kept.

    ``plays`` has the number of plays per song. Equal rows are counted, and
    only the ``k`` first different ones are written out, ``k`` times at most.
    """
    start = date_lit(as_of)
    rows = chain.filter(
        (F.col("contract_end_date") >= start) & (F.col("contract_end_date") < F.date_add(start, days))
    )
    cols, order = ["artist_name", "contract_end_date", "monthly_listeners"], [asc("contract_end_date"), asc("artist_name"), desc("monthly_listeners")]
    rows = left_join_few_matches(rows.select("song_id", *cols), plays.select("song_id", "n_plays"), "song_id")
    rows = rows.groupBy(*cols).agg(F.sum(F.coalesce("n_plays", F.lit(1))).alias("_n")).orderBy(*order).limit(k)
    rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.least("_n", F.lit(k)))))
    return rows.select(*cols).orderBy(*order).limit(k)


SONG_REPORT_COLUMNS = ["song_title", "artist_name", "album_title", "total_streams", "avg_skip_rate", "avg_save_rate",
                       "engagement_score", "performance_tier", "primary_genre", "album_release_date"]


def top_songs_by_engagement(catalog: DataFrame, k: int = 10) -> DataFrame:
    """Distinct song rows with the highest engagement score."""
    rows = catalog.filter(F.col("song_id").isNotNull()).select(*SONG_REPORT_COLUMNS).distinct()
    return _ordered_top(
        rows, [("engagement_score", "desc"), ("total_streams", "desc"), ("song_title", "asc"), ("artist_name", "asc"), ("album_title", "asc")], k
    )


def top_songs_by_streams(catalog: DataFrame, k: int = 10) -> DataFrame:
    """Distinct song rows with the most streams."""
    cols = ["song_title", "artist_name", "total_streams", "avg_skip_rate", "engagement_score"]
    rows = catalog.filter(F.col("song_id").isNotNull()).select(*cols).distinct()
    return rows.orderBy(desc("total_streams"), desc("engagement_score"), asc("song_title"), asc("artist_name"),
                        asc("avg_skip_rate")).limit(k)


def song_title_stream_totals(chain: DataFrame, totals: DataFrame, k: int = 10) -> DataFrame:
    """Streams per (song title, artist name) over all plays, equal names merged across ids.

    ``chain`` is the catalog down to its songs, ``totals`` the play totals per song.
    """
    g = left_join_few_matches(chain.select("song_id", "song_title", "artist_name"), totals, "song_id")
    g = g.groupBy("song_title", "artist_name").agg(
        F.sum("sum_streams").alias("total_streams"),
        F.sum("sum_skip").alias("_sk"),
        F.sum("n_skip").alias("_n"),
    )
    out = g.select("song_title", "artist_name", "total_streams", mean_of(F.col("_sk"), F.col("_n")).alias("avg_skip_rate"))
    return out.orderBy(desc("total_streams"), asc("song_title"), asc("artist_name")).limit(k)


def recent_albums(catalog: DataFrame, max_days: int = 180, k: int = 20) -> DataFrame:
    """Distinct albums at most ``max_days`` old (future releases pass), newest first."""
    cols = ["album_title", "artist_name", "album_release_date", "album_type", "days_since_album_release"]
    rows = catalog.filter(F.col("album_id").isNotNull() & (F.col("days_since_album_release") <= max_days)).select(*cols).distinct()
    return _ordered_top(rows, [("album_release_date", "desc"), ("album_title", "asc"), ("artist_name", "asc"), ("album_type", "asc")], k)


def recent_albums_six_months(artists: DataFrame, albums: DataFrame, as_of: dt.date = AS_OF, months: int = 6) -> DataFrame:
    """All distinct albums released on or after ``as_of`` minus ``months`` calendar months, newest first."""
    since = F.add_months(date_lit(as_of), -months)
    cols = ["album_title", "artist_name", "album_release_date", "album_type"]
    recent = albums.withColumnRenamed("release_date", "album_release_date").filter(F.col("album_release_date") >= since)
    rows = recent.join(artists.select("artist_id", "artist_name"), "artist_id").select(*cols).distinct()
    return rows.orderBy(desc("album_release_date"), asc("album_title"), asc("artist_name"), asc("album_type"))


def genre_performance(catalog: DataFrame) -> DataFrame:
    """Per primary genre: distinct names, streams, mean engagement and mean rates as percents."""
    g = catalog.filter(F.col("primary_genre").isNotNull()).groupBy("primary_genre").agg(
        F.count_distinct("artist_name").alias("artist_count"),
        F.count_distinct("album_title").alias("album_count"),
        F.count_distinct("song_title").alias("song_count"),
        F.sum("total_streams").alias("total_genre_streams"),
        F.avg("engagement_score").alias("avg_engagement_score"),
        F.avg("avg_skip_rate").alias("_skip"),
        F.avg("avg_save_rate").alias("_save"),
    )
    return g.select(
        "primary_genre", "artist_count", "album_count", "song_count", "total_genre_streams", "avg_engagement_score",
        round_half_up(F.col("_skip") * 100, 2).alias("avg_skip_rate_pct"),
        round_half_up(F.col("_save") * 100, 2).alias("avg_save_rate_pct"),
    ).orderBy(desc("total_genre_streams"), asc("primary_genre"))


def underperforming_albums(catalog: DataFrame, max_days: int = 180, threshold: int = 100_000,
                           attention_below: int = 50_000, k: int = 15) -> DataFrame:
    """Recent albums with fewer streams than ``threshold``, weakest first, with an assessment."""
    keys = ["album_title", "artist_name", "album_release_date", "days_since_album_release", "album_track_count",
            "label_name", "primary_genre"]
    g = (
        catalog.filter(F.col("album_id").isNotNull() & (F.col("days_since_album_release") <= max_days))
        .groupBy(*keys)
        .agg(F.sum("total_streams").alias("album_total_streams"), F.avg("engagement_score").alias("album_avg_engagement"))
        .filter(F.col("album_total_streams") < threshold)
    )
    out = g.select(
        "album_title", "artist_name", "album_release_date", "days_since_album_release", "album_track_count",
        "album_total_streams", "album_avg_engagement", "label_name", "primary_genre",
        F.when(F.col("album_total_streams") < attention_below, F.lit("Needs Attention"))
        .otherwise(F.lit("Below Target")).alias("performance_assessment"),
    )
    return _ordered_top(out, [("album_total_streams", "asc"), ("album_title", "asc"), ("artist_name", "asc"), ("album_release_date", "asc")], k)


def comparison_measures() -> list[Column]:
    """The song comparison measures shared by the collaboration, explicit and country reports."""
    return [
        F.count_distinct("song_id").alias("song_count"),
        F.avg("total_streams").alias("avg_streams_per_song"),
        F.avg("engagement_score").alias("avg_engagement"),
        F.avg("avg_skip_rate").alias("avg_skip_rate"),
        F.avg("avg_save_rate").alias("avg_save_rate"),
        round_half_up(F.avg("total_playlist_adds"), 0).alias("avg_playlist_adds"),
        F.count_distinct(F.when(F.col("performance_tier") == "Hit", F.col("song_id"))).alias("hit_count"),
        F.count_distinct(F.when(F.col("performance_tier") == "Popular", F.col("song_id"))).alias("popular_count"),
    ]


def compare_songs_by(catalog: DataFrame, key: str) -> DataFrame:
    return catalog.filter(F.col("song_id").isNotNull()).groupBy(key).agg(*comparison_measures())


def collaboration_vs_solo(catalog: DataFrame) -> DataFrame:
    """Songs with featured artists against solo songs; collaborations first."""
    return compare_songs_by(catalog, "is_collaboration").orderBy(F.col("is_collaboration").desc())


def artist_portfolio(catalog: DataFrame, k: int = 20) -> DataFrame:
    """Artists (grouped by name and attributes) with the most streams and their portfolio figures."""
    keys = ["artist_name", "primary_genre", "artist_country", "contract_status", "contract_days_remaining",
            "monthly_listeners", "social_followers", "artist_data_quality_score"]
    g = catalog.filter(F.col("artist_id").isNotNull()).groupBy(*keys).agg(
        F.count_distinct("album_id").alias("album_count"),
        F.count_distinct("song_id").alias("song_count"),
        F.sum("total_streams").alias("total_artist_streams"),
        F.avg("engagement_score").alias("avg_engagement"),
        F.max("album_release_date").alias("most_recent_release"),
    )
    out = g.select(
        "artist_name", "primary_genre", "artist_country", "contract_status", "contract_days_remaining", "album_count",
        "song_count", "total_artist_streams", "avg_engagement", "monthly_listeners", "social_followers",
        F.round(F.col("artist_data_quality_score"), 0).cast("decimal(4,0)").alias("data_quality"),
        "most_recent_release",
    )
    return _ordered_top(out, [("total_artist_streams", "desc"), ("artist_name", "asc")], k)


def top_collaborators(catalog: DataFrame, k: int = 20) -> DataFrame:
    """Artist names with the most distinct collaboration song titles."""
    g = catalog.filter(F.col("is_collaboration")).groupBy("artist_name").agg(
        F.count_distinct("song_title").alias("collaboration_count"),
        F.avg("engagement_score").alias("avg_collaboration_engagement"),
    )
    return g.orderBy(desc("collaboration_count"), asc("artist_name")).limit(k)


def platform_daily_streams(trends: DataFrame) -> DataFrame:
    """Streams per day and platform, rolled up from the per-region trends."""
    return trends.groupBy("metric_date", "platform").agg(F.sum("total_streams").alias("streams"))


def platform_market_share(daily: DataFrame) -> DataFrame:
    """Streams and percent of all streams per platform; 0 for all when the total is not positive.

    The grand total is a sum over the per-platform aggregate, which has one
    row per cleaned platform name (a handful), so that small table — never
    the plays — is the only input of the total.
    """
    per = daily.groupBy("platform").agg(F.coalesce(F.sum("streams"), F.lit(0)).cast("bigint").alias("streams"))
    with_total = per.withColumn("_total", F.sum("streams").over(Window.partitionBy()))
    share = F.when(F.col("_total") > 0, F.col("streams") * 100.0 / F.col("_total")).otherwise(F.lit(0.0))
    return with_total.select("platform", "streams", share.alias("share_pct")).orderBy(desc("streams"), asc("platform"))


def _column_name(platform: str) -> str:
    return platform.lower().replace(" ", "_")


def platform_pivot(daily: DataFrame, platforms: list[str] | None = None) -> DataFrame:
    """Day-by-platform matrix of streams for the known platforms; gaps are 0.

    Conditional sums instead of ``pivot`` keep it one aggregation with a fixed
    output schema even for platforms that never occur.
    """
    names = KNOWN_PLATFORMS if platforms is None else platforms
    cols = [
        F.coalesce(F.sum(F.when(F.col("platform") == p, F.col("streams"))), F.lit(0)).cast("bigint").alias(_column_name(p))
        for p in names
    ]
    return daily.groupBy("metric_date").agg(*cols).orderBy("metric_date")


def contract_status_counts(top: DataFrame) -> DataFrame:
    """How many of the top artists are in each contract status."""
    return top.groupBy("contract_status").agg(F.count(F.lit(1)).alias("artist_count"))


def genre_distribution(top: DataFrame, k: int = 10) -> DataFrame:
    """The most frequent non-NULL primary genres among the top artists."""
    g = top.filter(F.col("genre_primary").isNotNull()).groupBy("genre_primary").agg(F.count(F.lit(1)).alias("artist_count"))
    return g.orderBy(desc("artist_count"), asc("genre_primary")).limit(k)
