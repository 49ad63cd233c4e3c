"""Loads with quarantine and the ledger of nightly runs, with expected values written by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from encore.plans import catalog
from encore.sources import quarantine
from encore.sources.quarantine import load_with_quarantine, standing_rows
from encore.sources.schemas import ENTITIES
from encore.sources.tables import read_table, write_table
from encore.streaming import jobs
from tests.helpers import same_rows
from tests.test_marts import rows_for

DAY = lambda d: dt.datetime(2025, 1, d)


@pytest.fixture
def soiled(spark, tmp_path):
    """RAW tables with one case of every reason for quarantine; song 1 is played twice by the same row."""
    tables = {
        "raw_artists": [
            {"artist_id": 1, "artist_name": "first", "created_at": DAY(1)},
            {"artist_id": 1, "artist_name": "latest", "created_at": DAY(2)},
            {"artist_id": 1, "artist_name": "latest", "created_at": DAY(2)},
            {"artist_id": 2, "artist_name": "x" * 501, "created_at": DAY(3)},
            {"artist_id": None, "artist_name": "no id"},
        ],
        "raw_albums": [{"album_id": 10, "artist_id": 1, "album_title": "a"}, {"album_id": 11, "artist_id": 2, "album_title": "b"}],
        "raw_songs": [
            {"song_id": 100, "album_id": 10, "artist_id": 1, "song_title": "s"},
            {"song_id": 101, "album_id": 11, "artist_id": 1, "song_title": "its album is an orphan"},
        ],
        "raw_streaming_metrics": [
            {"metric_id": i, "song_id": s, "platform": "spotify", "region": "USA", "metric_date": dt.date(2025, 1, 1), "skip_rate": r}
            for i, s, r in ((1, 100, None), (1, 100, None), (2, 101, None), (3, 100, Decimal("1.5")))
        ],
    }
    for name, rows in tables.items():
        write_table(rows_for(spark, name, rows).coalesce(1), str(tmp_path / "raw"), name)
    return str(tmp_path / "raw")


def test_every_row_is_trusted_or_quarantined(spark, soiled, tmp_path):
    out = str(tmp_path / "out")
    refused = lambda: sorted((r.table_name, r.row_id or 0, r.reason) for r in load_with_quarantine(spark, soiled, out).collect())
    expected = [
        ("raw_albums", 11, "orphan"),
        ("raw_artists", 0, "invalid"), ("raw_artists", 1, "superseded"), ("raw_artists", 1, "superseded"), ("raw_artists", 2, "invalid"),
        ("raw_songs", 101, "orphan"),
        ("raw_streaming_metrics", 1, "superseded"), ("raw_streaming_metrics", 2, "orphan"), ("raw_streaming_metrics", 3, "invalid"),
    ]
    assert refused() == expected
    assert refused() == expected  # a second load replaces the first
    trusted = {name: [r[0] for r in read_table(spark, f"{out}/trusted", name).collect()]
               for name in ("stg_artists", "stg_albums", "stg_songs", "stg_streaming_metrics")}
    assert trusted == {"stg_artists": [1], "stg_albums": [10], "stg_songs": [100], "stg_streaming_metrics": [1]}
    assert read_table(spark, f"{out}/trusted", "stg_artists").first().artist_name == "Latest"


def test_only_rows_of_repeated_ids_are_sorted(spark, capsys):
    rows = spark.createDataFrame([(1, DAY(1), "a"), (1, DAY(2), "b"), (1, DAY(2), "c"), (2, DAY(1), None), (3, None, "d")], "id long, created_at timestamp_ntz, name string")
    standing = standing_rows(rows, "id")
    assert sorted((r.id, r.name, r._loads) for r in standing.collect()) == [(1, "c", 3), (2, None, 1), (3, "d", 1)]
    capsys.readouterr()
    standing.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    below_sort = plan[plan.rindex(" Sort ["):]
    assert "LeftSemi" in below_sort


def test_refused_rows_are_found_without_reading_a_table_again(spark, soiled, tmp_path, monkeypatch, capsys):
    scans = {}

    def counted(rows, root, name, write=quarantine.write_table):
        capsys.readouterr()
        rows.explain()
        scans.setdefault(name, []).append("_metadata" in capsys.readouterr().out)  # which only scans of RAW tables have
        return write(rows, root, name)

    songs = [{"song_id": s, "album_id": 10, "artist_id": a, "song_title": t} for s, a, t in
             ((100, 1, "stands"), (100, 1, None), (101, None, "no artist"), (None, 1, "no id"), (None, None, None), (102, 1, "twice"), (102, 1, "twice"), (103, 9, "orphan"))]
    write_table(rows_for(spark, "raw_songs", songs), soiled, "raw_songs")
    monkeypatch.setattr(quarantine, "write_table", counted)
    refused = load_with_quarantine(spark, soiled, str(tmp_path / "out")).where("table_name = 'raw_songs'").collect()
    assert sorted((r.row_id or 0, r.reason) for r in refused) == [
        (0, "invalid"), (0, "invalid"), (100, "invalid"), (101, "invalid"), (102, "superseded"), (103, "orphan")]
    assert set(map(tuple, scans.values())) == {(True, False)}  # once to judge all rows, then no more


def test_each_night_logs_what_it_brought(spark, soiled, tmp_path):
    feeds, state = str(tmp_path / "feeds"), str(tmp_path / "state")
    change = lambda seq, action, id_: {"seq": seq, "action": action, "is_update": False, "artist_id": id_, "artist_name": "n"}

    def night(*changes):
        for feed in ("artist_changes", "album_changes", "song_changes", "metric_changes"):
            if changes or not (tmp_path / "feeds" / f"{feed}.parquet").exists():
                write_table(rows_for(spark, feed, changes if feed == "artist_changes" else []), feeds, feed, mode="append")
        ledger = jobs.nightly_clean_job(spark, soiled, state, feeds)
        return {r.night: tuple(r)[2:] for r in ledger.where("table_name = 'stg_artists'").collect()}

    # Two loads of artist 1 become one; a deletion and a repeated change count once and change nothing.
    first = night(change(5, "INSERT", 1), change(5, "INSERT", 1), change(6, "DELETE", 2))
    assert first == {1: (2, 1, 3)}
    # An older change of artist 1 arrives late; artist 7 is new.
    second = night(change(4, "INSERT", 1), change(7, "INSERT", 7))
    assert second == first | {2: (2, 1, 4)}
    assert night() == second | {3: (0, 0, 4)}


def test_plays_are_summed_once_for_all_reports_of_a_night(spark, soiled, tmp_path, monkeypatch):
    play = {"action": "INSERT", "is_update": False, "platform": "deezer", "region": "USA", "metric_date": dt.date(2025, 1, 2), "stream_count": 7}
    changes = [play | {"seq": 1, "metric_id": 1, "song_id": 100}, play | {"seq": 2, "metric_id": 9, "song_id": None}]
    for _, _, _, feed in ENTITIES.values():
        write_table(rows_for(spark, feed, changes if feed == "metric_changes" else []), soiled, feed)
    write_table(rows_for(spark, "quality_history", []), soiled, "quality_history")

    summed, state = [], str(tmp_path / "state")
    with monkeypatch.context() as m:
        m.setattr(catalog, "song_play_totals", lambda plays, totals=catalog.song_play_totals: summed.append(1) or totals(plays))
        night = jobs.nightly_refresh_job(spark, soiled, state=state)
    assert len(summed) == 1
    # The two copies of play 1 become one.
    assert {r.table_name: r.row_count for r in night.collect()} == {"stg_artists": 5, "stg_albums": 2, "stg_songs": 2, "stg_streaming_metrics": 4}
    tables = [jobs.incremental_clean_job(spark, soiled, entity) for entity in ENTITIES]
    for report in (catalog.catalog_rollup, catalog.artist_performance):
        assert same_rows(spark.read.parquet(f"{state}/reports/{report.__name__}").collect(), report(*tables).collect())
