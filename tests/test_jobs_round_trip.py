"""Jobs without a SQL statement, checked against direct recomputation or an exact round trip."""

import pytest
from pyspark.sql import functions as F

from encore.operators import cleaning as cl
from encore.operators import quality as qa
from encore.plans import jobs as q
from encore.plans import semantic as sm
from encore.sources.schemas import ENTITIES
from encore.sources.staging import new_artist_announcements, with_defaults
from encore.sources.tables import read_table
from encore.streaming import jobs as w
from encore.streaming.changes import apply_feed, upsert_inserts
from tests.helpers import same_rows


def test_semantic_query_equals_direct_grouping(spark, sf001):
    catalog = q.Staged(spark, sf001).rollup()
    got = sm.semantic_query(catalog, ["genre", "contract status"],
                            [("sum", "plays"), ("avg", "engagement"), ("count_distinct", "song id")])
    expected = catalog.groupBy("primary_genre", "contract_status").agg(
        F.sum("total_streams"), F.avg("engagement_score"), F.count_distinct("song_id"))
    assert same_rows(got.collect(), expected.collect())


def test_semantic_query_filter_order_limit(spark, sf001):
    catalog = q.Staged(spark, sf001).rollup()
    got = sm.semantic_query(catalog, ["artist name"], [("sum", "streams")], where=F.col("is_explicit"),
                            order=[("sum_total_streams", "desc")], k=3).collect()
    expected = (catalog.filter("is_explicit").groupBy("artist_name").agg(F.sum("total_streams").alias("s"))
                .orderBy(F.desc_nulls_last("s"), F.asc_nulls_last("artist_name")).limit(3).collect())
    assert [tuple(r) for r in got] == [tuple(r) for r in expected]


def test_semantic_query_rejects_unknown_and_ambiguous_names(spark, sf001):
    catalog = q.Staged(spark, sf001).rollup()
    with pytest.raises(Exception):
        sm.semantic_query(catalog, ["no such thing"], [("sum", "plays")])
    with pytest.raises(Exception):
        sm.semantic_query(catalog, ["title in english"], [("sum", "plays")])


def test_quality_run_appends_exactly_its_measurements(spark, sf001):
    got = w.quality_monitoring_run_job(spark, sf001)
    raw = read_table(spark, sf001, "raw_artists")
    artists, songs = cl.clean_artists(raw), cl.clean_songs(read_table(spark, sf001, "raw_songs"))
    parts = [qa.name_consistency(raw), qa.genre_standardization(artists), qa.translation_coverage(songs),
             qa.metadata_completeness(artists)]
    expected = {r.metric_name: r.metric_value for p in parts for r in p.collect()}
    assert {r.metric_name: r.metric_value for r in got.collect()} == expected


def test_append_with_defaults_keeps_old_rows_and_fills_defaults(spark, sf001):
    got = w.append_with_defaults_job(spark, sf001)
    raw = read_table(spark, sf001, "raw_artists")
    announced = with_defaults(new_artist_announcements(read_table(spark, sf001, "artist_changes")), "raw_artists")
    assert announced.count() > 0
    assert same_rows(got.collect(), raw.unionByName(announced).collect())
    added = got.exceptAll(raw)
    assert added.filter(F.col("created_at").isNull() | F.col("artist_name").isNull()).count() == 0


def test_reconcile_counts_match_the_current_tables(spark, sf001):
    got = {(r.source, r.table_name): r.row_count for r in w.reconcile_counts_job(spark, sf001).collect()}
    expected = {}
    for key, raw, stg, feed in ENTITIES.values():
        raw, feed = read_table(spark, sf001, raw), read_table(spark, sf001, feed)
        expected |= {("old", stg): upsert_inserts(raw, feed, key).count(), ("new", stg): apply_feed(raw, feed, key).count()}
    assert got == expected


def test_reconcile_samples_show_the_first_artists_of_both_builds(spark, sf001):
    raw, feed = read_table(spark, sf001, "raw_artists"), read_table(spark, sf001, "artist_changes")
    expected = []
    for source, build in (("Old pattern", upsert_inserts), ("New pattern", apply_feed)):
        rows = cl.clean_artists(build(raw, feed, "artist_id")).select("artist_id", "artist_name", "country_code", "quality_score").collect()
        rows.sort(key=lambda r: (r.artist_id, r.artist_name, r.country_code is None, r.country_code or ""))
        expected += [(source, *r) for r in rows[:5]]
    assert sorted(map(str, map(tuple, w.reconcile_samples_job(spark, sf001).collect()))) == sorted(map(str, expected))
