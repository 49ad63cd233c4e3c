"""Change feeds: batch boundaries, restarts, idle runs, replays, late rows and deletes."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from encore.operators.cleaning import clean_artists, clean_metrics
from encore.plans.catalog import streaming_trends
from encore.sources.schemas import TABLES
from encore.sources.staging import bulk_load_staging
from encore.sources.tables import read_table, table_path
from encore.streaming import incremental as inc
from encore.streaming.changes import apply_feed, table_changes, upsert_inserts
from encore.streaming.store import KeyedStore
from encore.streaming.trends import SONG_KEYS, LiveTrends
from tests.helpers import same_rows
from tests.test_marts import rows_for


def split_feed(spark, feed, parts):
    """Write a feed as several files, each a slice of rows in scrambled order."""
    folder = tempfile.mkdtemp(prefix="feed-")
    for i in range(parts):
        piece = feed.filter(F.pmod(F.xxhash64("seq"), F.lit(parts)) == i)
        piece.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
        os.rename(next(p for p in glob_parquet(f"{folder}/part{i}")), f"{folder}/file{i}.parquet")
    return folder


def glob_parquet(path):
    return [os.path.join(path, n) for n in os.listdir(path) if n.endswith(".parquet")]


def staged(spark, root):
    warehouse = tempfile.mkdtemp(prefix="wh-")
    bulk_load_staging(spark, root, warehouse).collect()
    return warehouse


def test_upsert_does_not_depend_on_batches_and_survives_restart(spark, sf01):
    feed = read_table(spark, sf01, "artist_changes")
    expected = clean_artists(upsert_inserts(read_table(spark, sf01, "raw_artists"), feed, "artist_id"))

    warehouse = staged(spark, sf01)
    store = inc.staging_store(spark, warehouse, "artists")
    folder = split_feed(spark, feed, 3)
    ckpt = tempfile.mkdtemp(prefix="ck-")
    inc.incremental_clean(spark, "artists", folder, store, ckpt, max_files_per_trigger=1)
    first = store.current().collect()
    assert same_rows(first, expected.collect())
    batches = sorted(os.listdir(store.changes_path))
    assert len(batches) == 3

    # A restart with no new files runs no batch and changes nothing.
    inc.incremental_clean(spark, "artists", folder, store, ckpt, max_files_per_trigger=1)
    assert sorted(os.listdir(store.changes_path)) == batches
    assert same_rows(store.current().collect(), first)


def test_replayed_batch_changes_nothing(spark, sf01):
    warehouse = staged(spark, sf01)
    store = inc.staging_store(spark, warehouse, "artists")
    feed = read_table(spark, sf01, "artist_changes")
    changes = inc.cleaned_changes(feed, "artists", inserts_only=True)
    store.write_changes(changes, 0)
    once = store.current().collect()
    store.write_changes(changes, 0)
    assert same_rows(store.current().collect(), once)


def artist_change(seq, action, aid, name, update=False):
    return (seq, action, update, aid, name, "USA", "pop", None, None, None, None, None, None)


def test_latest_seq_wins_even_when_it_arrives_first(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    raw = spark.createDataFrame([(1, "orig", "USA", "pop", None, None, None, 1, 1, None),
                                 (1, "orig", "USA", "pop", None, None, None, 1, 1, None),
                                 (2, "keep", "UK", "rock", None, None, None, 1, 1, None)], TABLES["raw_artists"])
    raw.write.parquet(table_path(root, "raw_artists"))
    store = KeyedStore(spark, f"{root}/stg", "artist_id", columns=TABLES["stg_artists"].fieldNames())
    store.write_base(clean_artists(raw))
    feed_dir = f"{root}/feed"
    # The newest change lands in the first file, an older one (and a repeat) afterwards.
    spark.createDataFrame([artist_change(5, "INSERT", 1, "NEWEST")], TABLES["artist_changes"]).coalesce(1) \
        .write.parquet(f"{feed_dir}/a")
    spark.createDataFrame([artist_change(3, "INSERT", 1, "older"), artist_change(3, "INSERT", 1, "older"),
                           artist_change(4, "DELETE", 2, "keep")], TABLES["artist_changes"]).coalesce(1) \
        .write.parquet(f"{feed_dir}/b")
    for sub in ("a", "b"):
        for p in glob_parquet(f"{feed_dir}/{sub}"):
            os.rename(p, f"{feed_dir}/{sub}.parquet")
    inc.incremental_clean(spark, "artists", feed_dir, store, f"{root}/ck", max_files_per_trigger=1)
    rows = sorted((r["artist_id"], r["artist_name"]) for r in store.current().collect())
    # Id 1's two copies become one row of its highest-seq insert; the delete of id 2 is ignored.
    assert rows == [(1, "Newest"), (2, "Keep")]


def test_full_and_incremental_refresh_agree(spark, sf01):
    raw = read_table(spark, sf01, "raw_artists")
    feed = read_table(spark, sf01, "artist_changes")
    work = tempfile.mkdtemp(prefix="dt-")
    full = inc.derived_store(spark, f"{work}/full", "artists")
    inc.full_refresh(spark, "artists", raw, feed, full, log_path=f"{work}/log")
    incr = inc.derived_store(spark, f"{work}/incr", "artists")
    incr.write_base(clean_artists(raw))
    inc.incremental_refresh(spark, "artists", split_feed(spark, feed, 4), incr, f"{work}/ck", log_path=f"{work}/log",
                            max_files_per_trigger=1)
    assert same_rows(full.current().collect(), incr.current().collect())
    log = inc.read_refresh_log(spark, f"{work}/log")
    assert log.count() == 5 and {r[0] for r in log.select("refresh_mode").distinct().collect()} == {"FULL", "INCREMENTAL"}


def test_live_trends_equal_trends_of_current_plays(spark, sf01):
    raw = read_table(spark, sf01, "raw_streaming_metrics")
    feed = read_table(spark, sf01, "metric_changes")
    work = tempfile.mkdtemp(prefix="live-")
    trends = LiveTrends(spark, f"{work}/trends", clean_metrics(raw))
    trends.follow(split_feed(spark, feed, 3), f"{work}/ck", max_files_per_trigger=1)
    expected = streaming_trends(clean_metrics(apply_feed(raw, feed, "metric_id"))).collect()
    assert same_rows(trends.current().collect(), expected)
    # A batch that runs once more after a failure adds nothing twice.
    trends.apply(feed, trends.plays.last_batch() + 1)
    trends.apply(feed, trends.plays.last_batch())
    assert same_rows(trends.current().collect(), expected)


def test_live_trends_look_songs_up_once_by_their_number_of_plays(spark, tmp_path, monkeypatch, capsys):
    play = lambda metric, song, **more: {"metric_id": metric, "song_id": song, "platform": "deezer", "region": "USA", "metric_date": dt.date(2025, 1, 1)} | more
    raw = rows_for(spark, "raw_streaming_metrics", [
        play(1, 7, stream_count=5), play(1, 7, stream_count=5), play(2, 7), play(3, None, stream_count=2), play(4, None, platform=None), play(5, 8, region="France")])
    feed = rows_for(spark, "metric_changes", [
        {"seq": seq, "action": action, "is_update": False} | row for seq, action, row in
        ((1, "DELETE", play(2, 7)), (2, "INSERT", play(6, None)), (3, "INSERT", play(1, 9, playlist_adds=3)), (4, "DELETE", play(5, 8)), (5, "INSERT", play(7, 8)))])
    trends = LiveTrends(spark, str(tmp_path / "trends"), clean_metrics(raw))
    assert trends.songs.base().columns == [*SONG_KEYS, "plays"]
    assert same_rows(trends.current().collect(), streaming_trends(clean_metrics(raw)).collect())

    capsys.readouterr()
    with monkeypatch.context() as m:
        m.setattr(trends.songs, "write_changes", lambda rows, batch, write=trends.songs.write_changes: (rows.explain(), write(rows, batch)))
        trends.apply(feed, 0)
    assert "FileScan" not in capsys.readouterr().out
    assert same_rows(trends.current().collect(), streaming_trends(clean_metrics(apply_feed(raw, feed, "metric_id"))).collect())


def test_table_changes_round_trip(spark, sf01):
    before = read_table(spark, sf01, "raw_artists")
    after = apply_feed(before, read_table(spark, sf01, "artist_changes"), "artist_id")
    diff = table_changes(before, after, "artist_id")
    cols = before.columns
    # Applying the net changes to the old table gives the new one, copies included.
    deleted = diff.filter(F.col("action") == "DELETE").select(*cols)
    inserted = diff.filter(F.col("action") == "INSERT").select(*cols)
    rebuilt = before.exceptAll(deleted).unionByName(inserted)
    assert same_rows(rebuilt.collect(), after.collect())
    assert same_rows(table_changes(before, before, "artist_id").collect(), [])
