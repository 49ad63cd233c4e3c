"""Runnable jobs: each takes a SparkSession and a catalog root and returns a DataFrame.

The root holds one Parquet dataset per RAW table (``raw_artists.parquet``
and so on). Every job reads the RAW tables with their declared schemas,
cleans them with the same row-wise rules as the staging load and builds
its result from there, so results always reflect the current RAW data.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.scores import AS_OF
from encore.operators import cleaning as cl
from encore.operators import enrich as en
from encore.operators import quality as qa
from encore.plans import catalog as cat
from encore.plans import reports as rp
from encore.plans import semantic as sm
from encore.sources.staging import publish_views
from encore.sources.tables import read_table
from encore.streaming import monitor as mon


class Staged:
    """The four cleaned tables derived from the RAW tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def artists(self) -> DataFrame:
        return cl.clean_artists(self.raw("raw_artists"))

    @property
    def albums(self) -> DataFrame:
        return cl.clean_albums(self.raw("raw_albums"))

    @property
    def songs(self) -> DataFrame:
        return cl.clean_songs(self.raw("raw_songs"))

    @property
    def metrics(self) -> DataFrame:
        return cl.clean_metrics(self.raw("raw_streaming_metrics"))

    def base(self, as_of: dt.date = AS_OF) -> DataFrame:
        return cat.catalog_base(self.artists, self.albums, self.songs, self.metrics, as_of)

    def chain(self, as_of: dt.date = AS_OF) -> DataFrame:
        return cat.catalog_chain(self.artists, self.albums, self.songs, as_of)

    def play_totals(self) -> DataFrame:
        return cat.song_play_totals(self.metrics)

    def rollup(self, as_of: dt.date = AS_OF) -> DataFrame:
        return cat.catalog_rollup(self.artists, self.albums, self.songs, self.metrics, as_of)

    def performance(self, fanout: bool = True, as_of: dt.date = AS_OF) -> DataFrame:
        return cat.artist_performance(self.artists, self.albums, self.songs, self.metrics, as_of, fanout)


# --- cleaning -------------------------------------------------------------

def clean_artists_job(spark: SparkSession, root: str) -> DataFrame:
    return Staged(spark, root).artists


def clean_albums_job(spark: SparkSession, root: str) -> DataFrame:
    return Staged(spark, root).albums


def clean_songs_job(spark: SparkSession, root: str) -> DataFrame:
    return Staged(spark, root).songs


def clean_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return Staged(spark, root).metrics


def search_names_job(spark: SparkSession, root: str) -> DataFrame:
    return cl.search_names(Staged(spark, root).raw("raw_artists"))


def classify_issue_job(spark: SparkSession, root: str) -> DataFrame:
    return cl.classify_issue(Staged(spark, root).raw("raw_artists"))


def before_after_job(spark: SparkSession, root: str) -> DataFrame:
    st = Staged(spark, root)
    return cl.before_after(st.raw("raw_artists"), st.artists)


# --- catalog --------------------------------------------------------------

def catalog_base_job(spark: SparkSession, root: str) -> DataFrame:
    return Staged(spark, root).base()


def catalog_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return Staged(spark, root).rollup()


def artist_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return Staged(spark, root).performance(fanout=True)


def artist_performance_true_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return Staged(spark, root).performance(fanout=False)


def song_context_job(spark: SparkSession, root: str) -> DataFrame:
    st = Staged(spark, root)
    return cat.song_context(st.songs, st.albums, st.artists)


def catalog_health_job(spark: SparkSession, root: str) -> DataFrame:
    st = Staged(spark, root)
    return cat.catalog_health(st.artists, st.albums, st.songs)


def streaming_trends_job(spark: SparkSession, root: str) -> DataFrame:
    return cat.streaming_trends(Staged(spark, root).metrics)


def approx_streaming_trends_job(spark: SparkSession, root: str) -> DataFrame:
    return cat.approx_streaming_trends(Staged(spark, root).metrics)


def contract_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return cat.contract_alerts(Staged(spark, root).artists)


# --- reports --------------------------------------------------------------

def top_artists_job(spark: SparkSession, root: str) -> DataFrame:
    return rp.top_artists(Staged(spark, root).performance())


def contract_status_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return rp.contract_status_counts(top_artists_job(spark, root))


def genre_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return rp.genre_distribution(top_artists_job(spark, root))


def expiring_contracts_job(spark: SparkSession, root: str) -> DataFrame:
    return rp.expiring_contracts(Staged(spark, root).rollup())


def contracts_in_window_job(spark: SparkSession, root: str) -> DataFrame:
    return rp.contracts_in_window(Staged(spark, root).chain(), Staged(spark, root).play_totals())


def top_songs_by_engagement_job(spark: SparkSession, root: str) -> DataFrame:
    return rp.top_songs_by_engagement(Staged(spark, root).rollup())


def top_songs_by_streams_job(spark: SparkSession, root: str) -> DataFrame:
    return rp.top_songs_by_streams(Staged(spark, root).rollup())


def song_title_stream_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return rp.song_title_stream_totals(Staged(spark, root).chain(), Staged(spark, root).play_totals())


def recent_albums_job(spark: SparkSession, root: str) -> DataFrame:
    return rp.recent_albums(Staged(spark, root).rollup())


def recent_albums_six_months_job(spark: SparkSession, root: str) -> DataFrame:
    return rp.recent_albums_six_months(Staged(spark, root).artists, Staged(spark, root).albums)


def genre_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return rp.genre_performance(Staged(spark, root).rollup())


def underperforming_albums_job(spark: SparkSession, root: str) -> DataFrame:
    return rp.underperforming_albums(Staged(spark, root).rollup())


def collaboration_vs_solo_job(spark: SparkSession, root: str) -> DataFrame:
    return rp.collaboration_vs_solo(Staged(spark, root).rollup())


def artist_portfolio_job(spark: SparkSession, root: str) -> DataFrame:
    return rp.artist_portfolio(Staged(spark, root).rollup())


def top_collaborators_job(spark: SparkSession, root: str) -> DataFrame:
    return rp.top_collaborators(Staged(spark, root).rollup())


def platform_daily_streams_job(spark: SparkSession, root: str) -> DataFrame:
    return rp.platform_daily_streams(streaming_trends_job(spark, root))


def platform_market_share_job(spark: SparkSession, root: str) -> DataFrame:
    return rp.platform_market_share(platform_daily_streams_job(spark, root))


def platform_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    return rp.platform_pivot(platform_daily_streams_job(spark, root))


# --- semantic layer and questions ------------------------------------------

def semantic_query_job(spark: SparkSession, root: str) -> DataFrame:
    """Example: plays and mean engagement by genre and contract status, named by synonyms."""
    return sm.semantic_query(
        Staged(spark, root).rollup(),
        dimensions=["genre", "contract status"],
        measures=[("sum", "plays"), ("avg", "engagement"), ("count_distinct", "song id")],
        order=[("sum_total_streams", "desc")],
    )


def renewal_priorities_job(spark: SparkSession, root: str) -> DataFrame:
    return sm.renewal_priorities(Staged(spark, root).rollup())


def explicit_vs_clean_job(spark: SparkSession, root: str) -> DataFrame:
    return sm.explicit_vs_clean(Staged(spark, root).rollup())


def country_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    return sm.country_comparison(Staged(spark, root).rollup())


def albums_below_genre_average_job(spark: SparkSession, root: str) -> DataFrame:
    return sm.albums_below_genre_average(Staged(spark, root).rollup())


def top_artist_collaboration_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return sm.top_artist_collaboration_rate(Staged(spark, root).rollup())


def emerging_hits_job(spark: SparkSession, root: str) -> DataFrame:
    return sm.emerging_hits(Staged(spark, root).rollup())


def top_songs_in_period_job(spark: SparkSession, root: str, start: dt.date = dt.date(2025, 12, 1),
                            end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    st = Staged(spark, root)
    return rp.top_songs_by_engagement(sm.rollup_for_period(st.artists, st.albums, st.songs, st.metrics, start, end, AS_OF))


def top_songs_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """The flagship: read RAW, clean, build the catalog rollup, return the ten most engaging songs."""
    return top_songs_by_engagement_job(spark, root)


# --- enrichment -------------------------------------------------------------

def translate_titles_job(spark: SparkSession, root: str) -> DataFrame:
    st = Staged(spark, root)
    return en.translate_titles(st.songs, st.raw("title_glossary"))


def classify_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return en.classify_genre(Staged(spark, root).raw("raw_artists"))


def detect_language_job(spark: SparkSession, root: str) -> DataFrame:
    return en.detect_language(Staged(spark, root).raw("raw_songs"))


def model_enrich_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw artist name sent once to a text model (here an offline stand-in)."""

    def title_case_model(prompts: list[str]) -> list[str]:
        # Stand-in model: replies with the title-cased text after the prompt's colon.
        return [p.split(":", 1)[-1].strip().title() for p in prompts]

    raw = Staged(spark, root).raw("raw_artists").select("artist_id", "artist_name")
    return en.model_enrich(raw, "artist_name", "Artist name, as a catalog entry should have it: ",
                           title_case_model, output="model_name")


def estimate_model_cost_job(spark: SparkSession, root: str) -> DataFrame:
    return qa.estimate_model_cost(Staged(spark, root).raw("raw_artists"), "artist_name")


# --- quality ------------------------------------------------------------------

def quality_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    st = Staged(spark, root)
    return qa.quality_scorecard(st.artists, st.songs, st.metrics)


def quality_overview_job(spark: SparkSession, root: str) -> DataFrame:
    return qa.quality_overview(quality_scorecard_job(spark, root))


def name_consistency_job(spark: SparkSession, root: str) -> DataFrame:
    return qa.name_consistency(Staged(spark, root).raw("raw_artists"))


def genre_standardization_job(spark: SparkSession, root: str) -> DataFrame:
    return qa.genre_standardization(Staged(spark, root).artists)


def translation_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return qa.translation_coverage(Staged(spark, root).songs)


def metadata_completeness_job(spark: SparkSession, root: str) -> DataFrame:
    return qa.metadata_completeness(Staged(spark, root).artists)


def quality_history_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return qa.quality_history_latest(Staged(spark, root).raw("quality_history"))


def quality_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return qa.quality_alerts(Staged(spark, root).raw("quality_history"))


def constraint_violations_job(spark: SparkSession, root: str) -> DataFrame:
    st = Staged(spark, root)
    return qa.constraint_violations({n: st.raw(n) for n in qa.PRIMARY_KEYS})


# --- refresh log ------------------------------------------------------------------

def refresh_history_job(spark: SparkSession, root: str) -> DataFrame:
    return mon.refresh_history(Staged(spark, root).raw("refresh_log"))


def refresh_durations_job(spark: SparkSession, root: str) -> DataFrame:
    return mon.refresh_durations(Staged(spark, root).raw("refresh_log"))


def data_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    return mon.data_freshness(Staged(spark, root).raw("refresh_log"))


# --- views for SQL users -------------------------------------------------------------

def publish_views_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the reporting views under their names in this session; list each one's columns and number of rows."""
    names = publish_views(spark, {
        "V_ARTIST_PERFORMANCE": artist_performance_job(spark, root),
        "V_CATALOG_HEALTH": catalog_health_job(spark, root),
        "V_STREAMING_TRENDS": streaming_trends_job(spark, root),
        "V_DATA_QUALITY_SCORECARD": quality_scorecard_job(spark, root),
        "V_CONTRACT_ALERTS": contract_alerts_job(spark, root),
        "V_CATALOG_BASE": catalog_base_job(spark, root),
        "V_CATALOG_AGGREGATED": catalog_rollup_job(spark, root),
    })
    listed = [
        spark.table(name).agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("view_name"), F.array(*map(F.lit, spark.table(name).columns)).alias("column_names"), "row_count")
        for name in names
    ]
    return reduce(DataFrame.unionByName, listed)
