"""Data-quality checks find planted problems; plans keep the shapes that make them scale."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from encore.operators import quality as qa
from encore.plans import jobs as q
from encore.sources.schemas import RAW_ALBUMS, RAW_ARTISTS, RAW_METRICS, RAW_SONGS
from encore.streaming import jobs as w

D = dt.date(2024, 1, 1)


def test_constraint_violations_finds_planted_rows(spark):
    artists = spark.createDataFrame(
        [(1, "A", "US", "pop", None, D, D, 1, 1, None),
         (1, "A copy", "US", "pop", None, D, D, 1, 1, None),          # duplicate key
         (2, "x" * 501, "US", "pop", None, D, D, 1, 1, None)],         # name too long
        RAW_ARTISTS,
    )
    albums = spark.createDataFrame(
        [(10, 1, "Album", D, "LP", "pop", 10, "Sony", "US", None),
         (11, 99, "Orphan", D, "LP", "pop", 10, "Sony", "US", None)],   # unknown artist
        RAW_ALBUMS,
    )
    songs = spark.createDataFrame(
        [(100, 10, 1, "Song", 200, False, "en", None, "X", 1, None),
         (101, 77, 2, "Lost", 200, False, "en", None, "X", 1, None)],   # unknown album
        RAW_SONGS,
    )
    plays = spark.createDataFrame(
        [(1000, 100, "spotify", "US", D, 5, Decimal("0.1000"), Decimal("0.2000"), 1, None),
         (1001, 555, "spotify", "US", D, 5, Decimal("1.5000"), Decimal("0.2000"), 1, None),    # orphan, bad rate
         (1002, 100, "spotify", "US", D, 5, Decimal("-0.1000"), None, 1, None)],              # bad rate
        RAW_METRICS,
    )
    tables = {"raw_artists": artists, "raw_albums": albums, "raw_songs": songs, "raw_streaming_metrics": plays}
    got = {(r.table_name, r.check_name): r.violations for r in qa.constraint_violations(tables).collect()}
    assert got[("raw_artists", "duplicate_key")] == 1
    assert got[("raw_artists", "too_long")] == 1
    assert got[("raw_albums", "orphan_artist_id")] == 1
    assert got[("raw_songs", "orphan_album_id")] == 1
    assert got[("raw_songs", "orphan_artist_id")] == 0
    assert got[("raw_streaming_metrics", "orphan_song_id")] == 1
    assert got[("raw_streaming_metrics", "rate_out_of_range")] == 2
    assert got[("raw_albums", "duplicate_key")] == 0


def test_quality_alerts_report_drops_and_misses(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    history = spark.createDataFrame(
        [("name_consistency", 97.0, t[0]), ("name_consistency", 96.0, t[1]), ("name_consistency", 96.0, t[1]),
         ("name_consistency", 99.0, t[2]), ("translation_coverage", 100.0, t[0]), ("translation_coverage", 99.5, t[1]),
         ("translation_coverage", None, t[2])],
        "metric_name string, metric_value double, measured_at timestamp",
    )
    got = {(r.metric_name, r.measured_at, r.fell, r.missed_target) for r in qa.quality_alerts(history).collect()}
    assert got == {("name_consistency", t[1], True, False), ("translation_coverage", t[1], True, True)}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [q.clean_artists_job, q.clean_albums_job, q.clean_songs_job, q.clean_metrics_job,
                                 q.search_names_job, q.classify_issue_job, q.detect_language_job])
def test_row_wise_jobs_do_not_shuffle(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("name", ["top_songs_end_to_end", "catalog_rollup_job", "artist_performance_job",
                                  "streaming_trends_job", "genre_performance_job", "platform_market_share_job",
                                  "quality_alerts_job", "song_title_stream_totals_job"])
def test_no_python_no_cartesian_no_unpartitioned_window_over_plays(spark, sf001, name):
    plan = _plan(getattr(q, name)(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    for window in re.findall(r"Window \[[^\n]*", plan):
        partitioned = re.search(r"\], \[[^\]]+\], \[", window) is not None
        # The only unpartitioned window allowed sums the per-platform totals (one row per platform).
        assert partitioned or "AS _total" in window


def test_play_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(q.streaming_trends_job(spark, sf001))
    scan = re.search(r"FileScan parquet [^\n]*raw_streaming_metrics[^\n]*", plan).group(0)
    assert "created_at" not in scan and "metric_id" not in scan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = q.catalog_rollup_job(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = q.catalog_rollup_job(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

    def key(r):
        return tuple((x is None, str(x)) for x in r)

    assert sorted(a, key=key) == sorted(b, key=key)


def test_row_count_audit_after_load(spark, sf001):
    got = {r.table_name: r.row_count for r in w.row_count_audit_job(spark, sf001).collect()}
    assert got["raw_artists"] == got["stg_artists"] and got["raw_streaming_metrics"] == got["stg_streaming_metrics"]
    assert all(v > 0 for v in got.values())
