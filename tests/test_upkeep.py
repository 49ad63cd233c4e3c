"""Tables that change every night stay right and cheap to read, and a night that stops is completed by the next run."""

import pytest
from pyspark.sql import functions as F

from encore.plans import catalog
from encore.sources.tables import read_table
from encore.streaming import jobs
from encore.streaming.journal import StepJournal
from encore.streaming.store import RUNS_MERGED, KeyedStore
from tests.helpers import same_rows

COLUMNS = "id long, name string, _seq long, _deleted boolean"


@pytest.fixture
def store(spark, tmp_path):
    found = KeyedStore(spark, str(tmp_path / "store"), "id")
    found.write_base(spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c")], "id long, name string"))
    return found


def rows(store):
    return sorted(tuple(r) for r in store.current().collect())


def night(spark, store, number, *changes):
    store.write_changes(spark.createDataFrame(changes, COLUMNS), number)


def test_a_folded_table_takes_later_changes_and_refuses_older_ones(spark, store):
    night(spark, store, 0, (1, "new", 10, False), (2, None, 11, True))
    assert store.fold() and not store.fold()
    assert store.runs() == [] and store.base_path.endswith("bases/0")
    assert rows(store) == [(1, "new"), (3, "c")]
    # Older changes arrive after folding: of a replaced row, and of a deleted one.
    night(spark, store, 1, (1, "late", 9, False), (2, "late", 8, False), (4, "d", 12, False))
    assert rows(store) == [(1, "new"), (3, "c"), (4, "d")]
    assert store.fold() and rows(store) == [(1, "new"), (3, "c"), (4, "d")]
    night(spark, store, 2, (2, "back", 13, False), (1, "late", 9, False))
    assert rows(store) == [(1, "new"), (2, "back"), (3, "c"), (4, "d")]
    assert {r.id: r._seq for r in store.sequence().collect()} == {1: 10, 2: 13, 4: 12}


def test_a_fold_that_stops_leaves_the_table_readable(spark, store, tmp_path):
    night(spark, store, 0, (3, "new", 1, False))
    before = rows(store)
    # What a stop leaves behind: files, but not the mark that Spark writes last.
    spark.range(3).write.parquet(str(tmp_path / "store/bases/0"))
    (tmp_path / "store/bases/0/_SUCCESS").unlink()
    assert rows(store) == before and len(store.runs()) == 1
    assert store.fold() and store.runs() == [] and rows(store) == before


def test_many_nights_are_read_from_few_folders(spark, store):
    nights = RUNS_MERGED**2 + 3
    for number in range(nights):
        night(spark, store, number, (number % 5, f"n{number}", number, number % 7 == 0))
        store.merge_runs()
        assert len(store.runs()) < 2 * RUNS_MERGED
    assert [r.last - r.first + 1 for r in store.runs()] == [RUNS_MERGED**2, 1, 1, 1]
    latest = {n % 5: n for n in range(nights)}
    assert rows(store) == sorted((i, f"n{n}") for i, n in latest.items() if n % 7)
    # A replayed batch sees the table as it was.
    assert store.sequence(before=9).agg(F.max("_seq")).first()[0] == 8
    assert len(store.superseded()) == RUNS_MERGED**2 + RUNS_MERGED


def test_a_fold_waits_until_enough_has_changed(spark, store):
    night(spark, store, 0, (3, "new", 1, False))
    assert not store.fold(share=100.0) and store.fold(share=0.01)


def test_steps_run_again_only_for_something_new(spark, tmp_path):
    journal, taken = StepJournal(spark, str(tmp_path / "journal")), []
    assert journal.run("report", {"plays": 1}, lambda: taken.append(1))
    assert not journal.run("report", {"plays": 1}, lambda: taken.append(2))
    with pytest.raises(ZeroDivisionError):
        journal.run("report", {"plays": 2}, lambda: 1 / 0)
    assert StepJournal(spark, str(tmp_path / "journal")).covered("report") == {"plays": 1}
    assert journal.run("report", {"plays": 2}, lambda: taken.append(3)) and taken == [1, 3]


def test_a_stopped_night_is_completed_by_the_next_run(spark, sf001, tmp_path, monkeypatch):
    state = str(tmp_path / "state")

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(jobs.cat, "catalog_health", stop)
        with pytest.raises(InterruptedError):
            jobs.nightly_refresh_job(spark, sf001, state=state)
    rollups = tmp_path / "state/reports/catalog_rollup"
    jobs.nightly_refresh_job(spark, sf001, state=state)
    reports = {p.name for p in (tmp_path / "state/reports").iterdir() if (p / "_SUCCESS").exists()}
    assert reports == {"catalog_rollup", "artist_performance", "streaming_trends", "catalog_health", "contract_alerts", "quality_scorecard"}
    tables = [jobs.incremental_clean_job(spark, sf001, e) for e in ("artists", "albums", "songs")]
    assert same_rows(spark.read.parquet(str(rollups.parent / "catalog_health")).collect(), catalog.catalog_health(*tables).collect())


def test_refreshes_are_logged_once_and_by_their_cheaper_way(spark, sf001, tmp_path):
    feeds, state = tmp_path / "feeds", str(tmp_path / "state")
    names = ("artist_changes", "album_changes", "song_changes", "metric_changes")

    def run(condition):
        for name in names:
            if condition:
                read_table(spark, sf001, name).where(condition).write.mode("append").parquet(f"{feeds}/{name}.parquet")
        log = jobs.refresh_all_derived_job(spark, sf001, state, str(feeds)).collect()
        latest = max(r.run for r in log)
        return latest, {r.name: (r.refresh_mode, r.row_count) for r in log if r.run == latest}

    first, built = run("false")
    assert first == 1 and {mode for mode, _ in built.values()} == {"FULL"}
    assert built["stg_metrics_dt"][1] == read_table(spark, sf001, "raw_streaming_metrics").count()
    second, changed = run("true")
    assert second == 2 and {mode for mode, _ in changed.values()} <= {"FULL", "INCREMENTAL"}
    for entity, name in jobs.inc.REFRESH_NAMES.items():
        assert changed[name][1] == jobs.refresh_derived_job(spark, sf001, entity).count()
    assert run(None) == (3, {name: ("NO_DATA", count) for name, (_, count) in changed.items()})
