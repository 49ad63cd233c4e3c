"""Jobs that keep their state in a folder carry on from it, and the results that once went wrong at the edges."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from encore.functions.scores import artist_quality_score
from encore.functions.text import like_any
from encore.operators.cleaning import clean_artists
from encore.plans.catalog import approx_streaming_trends
from encore.sources.tables import read_table
from encore.streaming import jobs
from encore.streaming.changes import upsert_inserts
from tests.helpers import same_rows


@pytest.fixture
def catalog(spark, sf001, tmp_path):
    """A copy of the tables whose artist feed is a folder with half of the changes so far."""
    root = tmp_path / "catalog"
    root.mkdir()
    for table in os.listdir(sf001):  # the copies get modes of their own, as the originals may be read-only
        if not table.startswith("artist_changes"):
            shutil.copyfile(f"{sf001}/{table}", root / table)
    feed = read_table(spark, sf001, "artist_changes")
    feed.where("seq % 2 = 0").coalesce(1).write.parquet(str(root / "artist_changes.parquet"))
    return str(root), feed.where("seq % 2 = 1")


def test_a_second_run_takes_only_the_new_file(spark, catalog, tmp_path):
    root, rest = catalog
    state = str(tmp_path / "state")
    jobs.incremental_clean_artists_job(spark, root, state=state).collect()
    changes = f"{state}/warehouse/stg_artists.changes/changes"
    assert os.listdir(changes) == ["batch=0"]
    assert sorted(os.listdir(f"{state}/warehouse")) == ["stg_artists.changes", "stg_artists.parquet"]

    rest.coalesce(1).write.mode("append").parquet(f"{root}/artist_changes.parquet")
    got = jobs.incremental_clean_artists_job(spark, root, state=state)
    assert sorted(os.listdir(changes)) == ["batch=0", "batch=1"]
    expected = clean_artists(upsert_inserts(read_table(spark, root, "raw_artists"), read_table(spark, root, "artist_changes"), "artist_id"))
    assert same_rows(got.collect(), expected.collect())


def test_a_quiet_night_writes_only_quality_measurements(spark, sf001, tmp_path):
    state = str(tmp_path / "state")
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(state) for f in names if f.startswith("part-")}
    first = jobs.nightly_refresh_job(spark, sf001, state=state).collect()
    tables = (("artist_id", "stg_artists", "raw_artists", "artist_changes"), ("album_id", "stg_albums", "raw_albums", "album_changes"),
              ("song_id", "stg_songs", "raw_songs", "song_changes"), ("metric_id", "stg_streaming_metrics", "raw_streaming_metrics", "metric_changes"))
    loaded = lambda key, raw, feed: upsert_inserts(read_table(spark, sf001, raw), read_table(spark, sf001, feed), key)
    assert {r.table_name: r.row_count for r in first} == {stg: loaded(key, raw, feed).count() for key, stg, raw, feed in tables}
    before = files()
    assert same_rows(jobs.nightly_refresh_job(spark, sf001, state=state).collect(), first)
    assert {os.path.relpath(f, state).split("/")[0] for f in files() - before} == {"quality_history"}
    assert before <= files()


def test_quality_score_of_the_largest_ids(spark):
    ids = [2**62, 2**63 - 1, 101]
    got = spark.createDataFrame([(i,) for i in ids], "id long").select(artist_quality_score(F.col("id"))).collect()
    assert [round(float(r[0]), 2) for r in got] == [round(70 + i % 30 + i * 7 % 100 / 100, 2) for i in ids]


def test_backslashes_in_patterns_match_themselves(spark):
    names = spark.createDataFrame([("a\\b c",), ("ab c",)], "name string")
    assert [r.name for r in names.where(like_any(F.col("name"), ["%a\\b%"])).collect()] == ["a\\b c"]


def test_small_groups_are_counted_exactly(spark):
    plays = spark.range(2_000_000).select(
        F.expr("date'2025-01-01'").alias("metric_date"), F.lit("x").alias("platform"),
        F.floor(F.col("id") / 100).cast("string").alias("region_code"), F.col("id").alias("song_id"), F.lit(1).cast("long").alias("stream_count"),
    )
    assert approx_streaming_trends(plays).where("approx_songs_streamed != 100").count() == 0
