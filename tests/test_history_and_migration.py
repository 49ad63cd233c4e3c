"""Artist versions and the comparison and switch of two builds, with expected values written by hand."""

import pytest

from encore.operators.cleaning import clean_artists
from encore.sources.tables import read_table
from encore.streaming import jobs
from encore.streaming.changes import apply_feed
from encore.streaming.history import ArtistHistory
from encore.streaming.migration import ServedBuild, differing_ids
from tests.helpers import same_rows
from tests.test_marts import rows_for


@pytest.fixture
def history(spark, tmp_path):
    raw = [{"artist_id": 1, "artist_name": "first"}, {"artist_id": 1, "artist_name": "again"}, {"artist_id": 2, "artist_name": "other"}]
    found = ArtistHistory(spark, str(tmp_path / "history"), rows_for(spark, "raw_artists", raw))
    change = lambda seq, action, id_, name: {"seq": seq, "action": action, "is_update": False, "artist_id": id_, "artist_name": name}
    late = [change(9, "INSERT", 1, "third"), change(9, "INSERT", 1, "third"), change(4, "DELETE", 2, "other")]
    early = [change(2, "DELETE", 1, "first"), change(3, "INSERT", 1, "second"), change(5, "DELETE", 2, "other"), change(6, "INSERT", 7, "new")]
    for number, batch in ((0, late), (1, early), (1, early)):
        found.apply(rows_for(spark, "artist_changes", batch), number)
    return found


def test_each_version_lasts_until_the_next_change(history):
    got = sorted(tuple(r)[:5] for r in history.versions().collect())
    assert got == [(1, 1, None, 2, "First"), (1, 2, 3, 9, "Second"), (1, 3, 9, None, "Third"), (2, 1, None, 4, "Other"), (7, 1, 6, None, "New")]


def test_artists_as_they_stood(history):
    names = lambda seq: sorted(r.artist_name for r in history.as_of(seq).collect())
    assert [names(s) for s in (1, 2, 3, 4, 6, 9)] == [["First", "Other"], ["Other"], ["Other", "Second"], ["Second"], ["New", "Second"], ["New", "Third"]]


def test_open_versions_are_the_current_artists(spark, sf001):
    current = apply_feed(read_table(spark, sf001, "raw_artists"), read_table(spark, sf001, "artist_changes"), "artist_id")
    versions = jobs.artist_history_job(spark, sf001)
    last = versions.where("valid_to IS NULL")
    assert same_rows(last.select("artist_id").collect(), current.select("artist_id").distinct().collect())
    changed = last.where("valid_from IS NOT NULL").drop("version", "valid_from", "valid_to")
    assert same_rows(changed.collect(), clean_artists(current).select(*changed.columns).join(changed.select("artist_id"), "artist_id", "left_semi").collect())


def test_builds_differ_where_rows_or_copies_do(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "x"), (4, "y")], "id long, name string")
    new = spark.createDataFrame([("a", 1), (None, 2), ("z", 3), ("n", 5), ("y", 4)], "name string, id long")
    assert sorted(tuple(r) for r in differing_ids(old, new, "id").collect()) == [(1, 2, 1), (3, 1, 1), (5, 0, 1)]


def test_names_switch_to_the_new_build_and_back(spark, tmp_path):
    builds = {b: {"stg_shelf": spark.createDataFrame([(b,)], "build string")} for b in ("old", "new")}
    served = lambda: spark.table("stg_shelf").first().build
    switch = ServedBuild(spark, str(tmp_path / "serving"), builds)
    switch.publish()
    assert served() == "old"
    for build in ("new", "old", "new"):
        switch.serve(build)
        assert served() == build == ServedBuild(spark, str(tmp_path / "serving"), builds).served


def test_migration_lists_what_the_counts_differ_by(spark, sf001):
    found = {r.table_name: r.more for r in jobs.staging_migration_job(spark, sf001).groupBy("table_name").agg({"new_rows": "sum", "old_rows": "sum"})
             .selectExpr("table_name", "`sum(new_rows)` - `sum(old_rows)` AS more").collect()}
    counts = {(r.source, r.table_name): r.row_count for r in jobs.reconcile_counts_job(spark, sf001).collect()}
    assert found and all(found.get(t, 0) == counts["new", t] - counts["old", t] for _, t in counts)
