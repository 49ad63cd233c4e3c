"""Catalog joins and aggregates on small built tables, including copies, NULL keys and a hot key."""

import datetime as dt

from pyspark.sql import functions as F

from encore.operators.cleaning import clean_albums, clean_artists, clean_metrics, clean_songs
from encore.operators.joins import left_join_skew_safe
from encore.plans import catalog as cat
from encore.sources.schemas import RAW_ALBUMS, RAW_ARTISTS, RAW_METRICS, RAW_SONGS
from tests.helpers import same_rows

D = dt.date(2020, 1, 1)


def artist(i, name="A", end=None):
    return (i, name, "USA", "pop", None, D, end, 10, 20, None)


def album(i, a, title="Album"):
    return (i, a, title, D, "LP", "pop", 10, "Sony", "US", None)


def song(i, al, a, title="Song", feat=None):
    return (i, al, a, title, 200, False, "en", feat, "X", 1, None)


def play(i, s, streams, skip="0.1000", adds=1):
    from decimal import Decimal
    return (i, s, "spotify", "USA", D, streams, Decimal(skip), Decimal("0.2000"), adds, None)


def tables(spark, artists, albums, songs, plays):
    return (
        clean_artists(spark.createDataFrame(artists, RAW_ARTISTS)),
        clean_albums(spark.createDataFrame(albums, RAW_ALBUMS)),
        clean_songs(spark.createDataFrame(songs, RAW_SONGS)),
        clean_metrics(spark.createDataFrame(plays, RAW_METRICS)),
    )


def test_fanout_multiplies_by_album_rows(spark):
    a, al, s, m = tables(spark, [artist(1)], [album(10, 1), album(11, 1)], [song(100, 10, 1)], [play(1, 100, 10)])
    fan = cat.artist_performance(a, al, s, m, fanout=True).first()
    true = cat.artist_performance(a, al, s, m, fanout=False).first()
    assert fan["total_streams"] == 20 and true["total_streams"] == 10
    assert fan["album_count"] == 2 and fan["song_count"] == 1
    assert abs(fan["avg_skip_rate"] - 0.1) < 1e-12


def test_fanout_counts_artist_copies_and_childless_artists(spark):
    a, al, s, m = tables(
        spark,
        [artist(1), artist(1), artist(2, "B")],
        [album(10, 1)],
        [song(100, 10, 1), song(101, 10, 1)],
        [play(1, 100, 5), play(2, 101, 7), play(3, 101, None)],
    )
    rows = {r["artist_id"]: r for r in cat.artist_performance(a, al, s, m).collect()}
    # Two identical artist copies form one group whose joined rows double every play.
    assert rows[1]["total_streams"] == 24
    assert rows[2]["total_streams"] is None and rows[2]["album_count"] == 0 and rows[2]["song_count"] == 0
    true = {r["artist_id"]: r for r in cat.artist_performance(a, al, s, m, fanout=False).collect()}
    assert true[1]["total_streams"] == 12


def plain_left_join(left, right, key):
    return left.join(right, key, "left")


def test_skew_safe_join_equals_plain_left_join(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "n"), (3, "c"), (None, "n")], "k bigint, l string")
    # Key 1 is hot on the right side; key 3 has no partner.
    right = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 7), (None, 9)], "k bigint, r int")
    got = left_join_skew_safe(left, right, "k").select("k", "l", "r").collect()
    want = plain_left_join(left, right, "k").select("k", "l", "r").collect()
    assert same_rows(got, want) and len(got) == 2 * 50 + 1 + 2 + 1


def test_rollup_collapses_copies_and_sums_their_plays(spark):
    a, al, s, m = tables(
        spark,
        [artist(1), artist(1), artist(2, "Lonely")],
        [album(10, 1), album(11, 1)],
        [song(100, 10, 1, feat="ft. X"), song(100, 10, 1, feat="ft. X"), song(101, 99, 1)],
        [play(1, 100, 10, adds=0), play(2, 100, 20, adds=0)],
    )
    rows = cat.catalog_rollup(a, al, s, m).collect()
    by = {(r["artist_id"], r["album_id"], r["song_id"]): r for r in rows}
    r = by[(1, 10, 100)]
    # 2 artist copies x 2 song copies x 30 streams.
    assert r["total_streams"] == 120 and r["is_collaboration"] and r["featuring_artists"] == "feat. X"
    assert r["engagement_score"] == 0.0 and r["performance_tier"] == "Emerging"
    assert by[(1, 11, None)]["total_streams"] is None and by[(1, 11, None)]["is_collaboration"] is False
    assert by[(2, None, None)]["performance_tier"] == "Emerging"
    # Song 101 names a missing album, so it never reaches the catalog.
    assert all(k[2] != 101 for k in by)


def test_rollup_matches_plain_group_by_of_base(spark, sf001):
    from encore.plans.jobs import Staged

    st = Staged(spark, sf001)
    base = st.base()
    plain = base.groupBy(*cat.DIMENSION_COLUMNS).agg(
        F.sum("stream_count").alias("total_streams"),
        F.avg("skip_rate").cast("double").alias("avg_skip_rate"),
        F.sum("playlist_adds").alias("total_playlist_adds"),
    )
    rolled = st.rollup().select(*cat.DIMENSION_COLUMNS, "total_streams", "avg_skip_rate", "total_playlist_adds")
    # Spark's avg of decimal(5,4) keeps 8 decimals, so means agree to about 1e-8.
    assert same_rows(rolled.collect(), plain.collect(), rel=1e-7)


def test_trends_two_level_equals_distinct_count(spark, sf001):
    from encore.plans.jobs import Staged

    m = Staged(spark, sf001).metrics
    direct = m.groupBy("metric_date", "platform", "region_code").agg(
        F.count_distinct("song_id").alias("n"), F.sum("stream_count").alias("s"))
    mine = cat.streaming_trends(m).select("metric_date", "platform", "region_code", "songs_streamed", "total_streams")
    assert same_rows(mine.collect(), direct.collect())


def test_approx_trends_within_bounds(spark, sf01):
    from encore.plans.jobs import Staged

    m = Staged(spark, sf01).metrics
    exact = {tuple(r[:3]): r[3] for r in cat.streaming_trends(m).select(
        "metric_date", "platform", "region_code", "songs_streamed").collect()}
    approx = {tuple(r[:3]): r[3] for r in cat.approx_streaming_trends(m).select(
        "metric_date", "platform", "region_code", "approx_songs_streamed").collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        if n <= 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) / n <= 0.05
