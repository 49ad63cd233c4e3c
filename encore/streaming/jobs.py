"""Runnable jobs that write: staging loads, feed consumption, derived refreshes, live trends,
quality monitoring and name correction.

Each takes a SparkSession and the catalog root holding the RAW tables and
change feeds, and returns the resulting table as a DataFrame read back from
what it wrote. Jobs with a ``state`` argument keep their tables and stream
positions in that folder and carry on from there in the next run; without it,
and for all other jobs, a run works in a fresh folder under the cluster's
shared checkpoint directory (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.scores import NOW, timestamp_lit
from encore.operators import cleaning as cl
from encore.operators import enrich as en
from encore.operators import quality as qa
from encore.plans import catalog as cat
from encore.plans import marts
from encore.plans.credits import song_credits
from encore.session import scratch_folder
from encore.sources.files import Files
from encore.sources.quarantine import load_with_quarantine
from encore.sources.schemas import ENTITIES, TABLES
from encore.sources.staging import append_with_defaults, bulk_load_staging, new_artist_announcements
from encore.sources.generate import generate_catalog
from encore.sources.tables import read_table, table_path, write_table
from encore.streaming import incremental as inc
from encore.streaming.changes import apply_feed, table_changes, upsert_inserts
from encore.streaming.history import ArtistHistory
from encore.streaming.journal import StepJournal
from encore.streaming.ledger import NightLedger
from encore.streaming.migration import ServedBuild, differing_ids
from encore.streaming.store import KeyedStore
from encore.streaming.trends import LiveTrends


class Workspace:
    """The folder of a job: the STG warehouse, stream checkpoints and change stores; a fresh one unless ``state`` names it."""

    def __init__(self, spark: SparkSession, name: str, state: str | None = None):
        self.spark = spark
        self.root = state.rstrip("/") if state else scratch_folder(spark, name)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])


# --- staging load -------------------------------------------------------------------

def bulk_load_staging_job(spark: SparkSession, root: str) -> DataFrame:
    ws = Workspace(spark, "staging")
    return bulk_load_staging(spark, root, ws.path("warehouse"))


def generate_sample_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Generate a dirty sample catalog as large as the RAW catalog under ``root``, write its four
    tables to a fresh folder and report their row counts as read back from storage."""
    names, titles = read_table(spark, root, "name_dictionary"), read_table(spark, root, "title_glossary")
    sizes = {entity: read_table(spark, root, raw).count() for entity, (_, raw, _, _) in ENTITIES.items()}
    generated = generate_catalog(spark, names, titles, {"artists": max(sizes["artists"], 1), "albums": max(sizes["albums"], 1),
                                         "songs": max(sizes["songs"], 1), "metrics": sizes["streaming_metrics"]})
    out = Workspace(spark, "generated").path("catalog")
    for name, df in generated.items():
        write_table(df, out, name)
    return qa.row_count_audit({name: read_table(spark, out, name) for name in generated})


def load_with_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Load trusted tables that keep all declared constraints; return the rows that went to quarantine."""
    return load_with_quarantine(spark, root, Workspace(spark, "quarantine").path("warehouse"))


def row_count_audit_job(spark: SparkSession, root: str) -> DataFrame:
    counted = {}
    for entity, (_, raw, stg, _) in ENTITIES.items():
        counted[raw] = read_table(spark, root, raw)
    for entity, (_, raw, stg, _) in ENTITIES.items():
        counted[stg] = cl.CLEANERS[entity](read_table(spark, root, raw))
    return qa.row_count_audit(counted)


def append_with_defaults_job(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Land raw_artists in a writable warehouse, append the feed's newly announced artists, read back."""
    ws = Workspace(spark, "append")
    target = table_path(ws.path("warehouse"), "raw_artists")
    read_table(spark, root, "raw_artists").write.mode("overwrite").parquet(target)
    announced = new_artist_announcements(read_table(spark, root, "artist_changes"))
    append_with_defaults(target, announced, "raw_artists", now)
    return spark.read.schema(TABLES["raw_artists"]).parquet(target)


# --- change feeds -----------------------------------------------------------------------

def consume_feed(spark: SparkSession, root: str, ws: Workspace, entity: str, max_files_per_trigger: int | None = None,
                 feeds: str | None = None, received: str | None = None) -> KeyedStore:
    """One entity's STG table after all changes available now; cleaned from RAW if the workspace has none yet.

    ``feeds`` is the folder of the change feeds, if they don't lie beside the RAW tables.
    """
    store = inc.staging_store(spark, ws.path("warehouse"), entity)
    _, raw, _, feed = ENTITIES[entity]
    if not store.has_base():
        store.write_base(cl.CLEANERS[entity](read_table(spark, root, raw)))
    inc.incremental_clean(spark, entity, table_path(feeds or root, feed), store, ws.path("checkpoints", feed),
                          max_files_per_trigger, received=received)
    return store


def incremental_clean_job(spark: SparkSession, root: str, entity: str, state: str | None = None) -> DataFrame:
    return consume_feed(spark, root, Workspace(spark, f"upsert-{entity}", state), entity).current()


def incremental_clean_artists_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    return incremental_clean_job(spark, root, "artists", state)


def incremental_clean_albums_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    return incremental_clean_job(spark, root, "albums", state)


def incremental_clean_songs_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    return incremental_clean_job(spark, root, "songs", state)


def incremental_clean_metrics_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    return incremental_clean_job(spark, root, "streaming_metrics", state)


def refresh_derived_job(spark: SparkSession, root: str, entity: str, ws: Workspace | None = None, feeds: str | None = None,
                        count_rows: bool = False) -> DataFrame:
    """Derived table = cleaned RAW, then the feed streamed in with deletes applied."""
    ws = ws or Workspace(spark, f"derived-{entity}")
    _, _, stg, feed = ENTITIES[entity]
    store = inc.derived_store(spark, ws.path(f"{stg}_dt"), entity)
    inc.refresh_derived_table(spark, entity, root, table_path(feeds or root, feed), store, ws.path("checkpoints", f"{stg}_dt"),
                              ws.path("refresh_log"), count_rows=count_rows)
    return store.current()


def refresh_all_derived_job(spark: SparkSession, root: str, state: str | None = None, feeds: str | None = None) -> DataFrame:
    """Refresh the four derived tables; return the log of all runs that ``state`` has seen, a row per run and table."""
    ws = Workspace(spark, "derived", state)
    for entity in ENTITIES:
        refresh_derived_job(spark, root, entity, ws, feeds, count_rows=True)
    run = (1 + F.floor(F.col("refresh_id") / len(ENTITIES))).cast("int")
    return spark.read.parquet(ws.path("refresh_log")).select(run.alias("run"), "name", "refresh_mode", "state", "row_count")


def refresh_derived_artists_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    return refresh_derived_job(spark, root, "artists", Workspace(spark, "derived-artists", state))


def refresh_derived_albums_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    return refresh_derived_job(spark, root, "albums", Workspace(spark, "derived-albums", state))


def refresh_derived_songs_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    return refresh_derived_job(spark, root, "songs", Workspace(spark, "derived-songs", state))


def refresh_derived_metrics_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    return refresh_derived_job(spark, root, "streaming_metrics", Workspace(spark, "derived-streaming_metrics", state))


def table_changes_artists_job(spark: SparkSession, root: str) -> DataFrame:
    before = read_table(spark, root, "raw_artists")
    after = apply_feed(before, read_table(spark, root, "artist_changes"), "artist_id")
    return table_changes(before, after, "artist_id")


def streaming_trends_live_job(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None, state: str | None = None
) -> DataFrame:
    ws = Workspace(spark, "live-trends", state)
    trends = LiveTrends(spark, ws.path("trends"), cl.clean_metrics(read_table(spark, root, "raw_streaming_metrics")))
    trends.follow(table_path(root, "metric_changes"), ws.path("checkpoints", "trends"), max_files_per_trigger)
    return trends.current()


def reconcile_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the upsert-built STG tables beside the refresh-built derived tables."""
    ws = Workspace(spark, "reconcile")
    parts = []
    for entity, (_, _, stg, _) in ENTITIES.items():
        old = consume_feed(spark, root, ws, entity).current()
        new = refresh_derived_job(spark, root, entity, ws)
        for source, df in (("old", old), ("new", new)):
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(source).alias("source"), F.lit(stg).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


def reconcile_samples_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    ws = Workspace(spark, "samples")
    old = consume_feed(spark, root, ws, "artists").current()
    new = refresh_derived_job(spark, root, "artists", ws)
    order = [F.col(c).asc_nulls_last() for c in ("artist_id", "artist_name", "country_code", "quality_score")]
    cols = ["artist_id", "artist_name", "country_code", "quality_score"]
    first_old = old.select(*cols).orderBy(*order).limit(k).select(F.lit("Old pattern").alias("source"), *cols)
    first_new = new.select(*cols).orderBy(*order).limit(k).select(F.lit("New pattern").alias("source"), *cols)
    return first_old.unionByName(first_new)


def staging_builds(spark: SparkSession, root: str, ws: Workspace) -> ServedBuild:
    """The staging tables as the upserts keep them, and as the refreshes do."""
    old = {stg: consume_feed(spark, root, ws, entity).current() for entity, (_, _, stg, _) in ENTITIES.items()}
    new = {stg: refresh_derived_job(spark, root, entity, ws) for entity, (_, _, stg, _) in ENTITIES.items()}
    return ServedBuild(spark, ws.path("serving"), {"upserts": old, "refreshes": new})


def staging_migration_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Build the staging tables anew beside the present ones, list every id that differs, and switch their names over.

    ``staging_builds(...).serve("upserts")`` goes back.
    """
    ws = Workspace(spark, "migration", state)
    builds, parts = staging_builds(spark, root, ws), []
    for key, _, stg, _ in ENTITIES.values():
        old, new = (builds.builds[b][stg] for b in ("upserts", "refreshes"))
        parts.append(differing_ids(old, new, key).select(F.lit(stg).alias("table_name"), "row_id", "old_rows", "new_rows"))
    found = spark.read.parquet(write_table(reduce(DataFrame.unionByName, parts), ws.path("reports"), "migration_differences"))
    builds.serve("refreshes")
    return found


def artist_history_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """All versions of all artists, after the changes available now."""
    ws = Workspace(spark, "artist-history", state)
    history = ArtistHistory(spark, ws.path("artist_history"), read_table(spark, root, "raw_artists"))
    history.follow(table_path(root, "artist_changes"), ws.path("checkpoints", "artist_history"))
    return history.versions()


# --- quality ------------------------------------------------------------------------------

def quality_history_of(spark: SparkSession, root: str, ws: Workspace) -> str:
    """The path of the workspace's quality history, which starts as the given one."""
    history = ws.path("quality_history")
    if not Files(spark).complete(history):
        read_table(spark, root, "quality_history").write.mode("overwrite").parquet(history)
    return history


def quality_monitoring_run_job(spark: SparkSession, root: str, now: dt.datetime = NOW, state: str | None = None) -> DataFrame:
    """Measure the four metrics and append them to the quality history of earlier runs."""
    history = quality_history_of(spark, root, Workspace(spark, "quality", state))
    raw_artists = read_table(spark, root, "raw_artists")
    rows = qa.quality_monitoring_run(
        spark, raw_artists, cl.clean_artists(raw_artists), cl.clean_songs(read_table(spark, root, "raw_songs")), history, now
    )
    return rows.select("metric_name", "metric_value", "target", "passed", "measured_at")


def nightly_refresh_job(spark: SparkSession, root: str, now: dt.datetime = NOW, state: str | None = None) -> DataFrame:
    """The daily run: feeds into STG (parents first), catalog and dashboard tables rebuilt, quality recorded.

    With ``state``, a journal keeps which change batches each report has seen.
    A report is built again only if a table it reads has changed since, and a
    run that stopped at any step is completed by the next one.

    Changes are merged and folded in first, so that the reports read the
    tables as they are instead of each resolving the changes again. The plays
    are summed per song once, for the two reports and the row count that need it.
    """
    ws = Workspace(spark, "nightly", state)
    journal = StepJournal(spark, ws.path("journal"))
    stores = {entity: consume_feed(spark, root, ws, entity) for entity in ENTITIES}
    seen = {entity: store.last_batch() for entity, store in stores.items()}
    journal.run("upkeep", seen, lambda: keep_up(stores.values()))
    tables = {entity: store.current() for entity, store in stores.items()}
    sums = cat.song_play_totals(tables["streaming_metrics"]).write.mode("overwrite").option("path", ws.path("song_play_totals"))
    journal.run("song_play_totals", {"streaming_metrics": seen["streaming_metrics"]}, sums.save)
    totals = spark.read.parquet(ws.path("song_play_totals"))
    everything = tuple(ENTITIES)
    reports = {
        "catalog_rollup": (everything, partial(cat.catalog_rollup, totals=totals)),
        "artist_performance": (everything, partial(cat.artist_performance, totals=totals)),
        "streaming_trends": (("streaming_metrics",), cat.streaming_trends),
        "catalog_health": (("artists", "albums", "songs"), cat.catalog_health),
        "contract_alerts": (("artists",), cat.contract_alerts),
        "quality_scorecard": (("artists", "songs", "streaming_metrics"), partial(qa.quality_scorecard, now=now)),
    }
    for name, (reads, build) in reports.items():
        report = build(*(tables[entity] for entity in reads))
        journal.run(name, {entity: seen[entity] for entity in reads}, report.write.mode("overwrite").option("path", ws.path("reports", name)).save)
    loaded = upsert_inserts(read_table(spark, root, "raw_artists"), read_table(spark, root, "artist_changes"), "artist_id")
    qa.quality_monitoring_run(spark, loaded, tables["artists"], tables["songs"], quality_history_of(spark, root, ws), now)
    # A number rather than a query of the sums, which the next run replaces.
    plays = spark.range(1).select(F.lit(totals.agg(F.sum("n_plays")).first()[0] or 0).cast("bigint").alias("row_count"))
    counts = {e: table.agg(F.count(F.lit(1)).alias("row_count")) for e, table in tables.items()} | {"streaming_metrics": plays}
    return reduce(DataFrame.unionByName, [n.select(F.lit(ENTITIES[e][2]).alias("table_name"), "row_count") for e, n in counts.items()])


def keep_up(stores: Iterable[KeyedStore], share: float = 0.1) -> None:
    """Keep tables cheap to read after any number of nights: merge their changes, and fold them in once a share of the table has changed."""
    for store in stores:
        store.merge_runs()
        store.fold(share)


def nightly_clean_job(spark: SparkSession, root: str, state: str | None = None, feeds: str | None = None) -> DataFrame:
    """One night's clean: upsert what the feeds brought since the last night, parents first, and log it.

    Returns the ledger of all nights that ``state`` has seen. A night that
    stopped halfway is finished, and logged as one night, by the next run.
    """
    ws = Workspace(spark, "nightly-clean", state)
    ledger = NightLedger(spark, ws.path("ledger"))
    stores, entries = [], []
    for entity, (_, _, stg, feed) in ENTITIES.items():
        received = ws.path("received", feed)
        stores.append(consume_feed(spark, root, ws, entity, feeds=feeds, received=received))
        entries.append(ledger.entry(stg, stores[-1], received))
    ledger.append(entries)
    keep_up(stores)
    return ledger.nights()


def upsert_night_job(spark: SparkSession, root: str, state: str, feeds: str | None = None) -> None:
    """One night's upserts into the STG tables, parents first, whose changes stay beside the tables."""
    ws = Workspace(spark, "upserts", state)
    for entity in ENTITIES:
        consume_feed(spark, root, ws, entity, feeds=feeds).merge_runs()


def fold_staging_job(spark: SparkSession, root: str, state: str, feeds: str | None = None) -> DataFrame:
    """Fold all changes of earlier nights into the STG tables themselves, and report each table as read after that."""
    ws, parts = Workspace(spark, "fold", state), []
    for entity, (key, _, stg, _) in ENTITIES.items():
        store = consume_feed(spark, root, ws, entity, feeds=feeds)
        store.fold()
        rows = store.current().agg(F.count("*").alias("row_count"), F.count_distinct(key).alias("id_count"))
        sequence = store.sequence()
        changed = sequence.count() if sequence is not None else 0
        parts.append(rows.select(F.lit(stg).alias("table_name"), "row_count", "id_count", F.lit(changed).cast("bigint").alias("ids_changed")))
    return reduce(DataFrame.unionByName, parts)


# --- name correction -------------------------------------------------------------------------

def correct_names_job(spark: SparkSession, root: str) -> DataFrame:
    artists = cl.clean_artists(read_table(spark, root, "raw_artists"))
    return en.correct_names(artists, read_table(spark, root, "name_dictionary"))


def name_correction_run_job(spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None,
                            now: dt.datetime = NOW) -> DataFrame:
    """Clean the artists, then write corrected names for ids in ``[lo, hi]`` as a new table version."""
    ws = Workspace(spark, "names")
    stg = cl.clean_artists(read_table(spark, root, "raw_artists"))
    fixed = en.apply_corrections(stg, read_table(spark, root, "name_dictionary"), lo, hi, timestamp_lit(now))
    out = table_path(ws.path("warehouse_v2"), "stg_artists")
    fixed.write.mode("overwrite").parquet(out)
    return spark.read.schema(TABLES["stg_artists"]).parquet(out)


# --- tables for other consumers -------------------------------------------------------------------

def weekly_song_chart_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.weekly_song_chart(read_table(spark, root, "raw_songs"), cl.clean_metrics(read_table(spark, root, "raw_streaming_metrics")))


def star_schema_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Write four dimension tables, then the play facts that use their keys; return the facts."""
    out = Workspace(spark, "star").path("warehouse")
    raw = {name: read_table(spark, root, name) for _, name, _, _ in ENTITIES.values()}
    dimensions = marts.star_dimensions(raw["raw_artists"], raw["raw_albums"], raw["raw_songs"], raw["raw_streaming_metrics"])
    written = {name: spark.read.parquet(write_table(table, out, name)) for name, table in dimensions.items()}
    facts = marts.star_facts(cl.clean_metrics(raw["raw_streaming_metrics"]), written)
    return spark.read.parquet(write_table(facts, out, "fact_plays"))


def unified_artists_job(spark: SparkSession, root: str) -> DataFrame:
    """Write which artist every id belongs to, then report each artist once."""
    identities = marts.artist_identities(read_table(spark, root, "raw_artists"), read_table(spark, root, "name_dictionary"))
    written = spark.read.parquet(write_table(identities, Workspace(spark, "identities").path("warehouse"), "artist_identities"))
    return marts.unified_artists(written, read_table(spark, root, "raw_songs"), read_table(spark, root, "raw_streaming_metrics"))


def song_credits_job(spark: SparkSession, root: str) -> DataFrame:
    """Write which artist every id belongs to, then credit each song's own artist and guests."""
    dictionary = read_table(spark, root, "name_dictionary")
    identities = marts.artist_identities(read_table(spark, root, "raw_artists"), dictionary)
    written = spark.read.parquet(write_table(identities, Workspace(spark, "credits").path("warehouse"), "artist_identities"))
    return song_credits(read_table(spark, root, "raw_songs"), written, dictionary)


def enriched_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the enriched song catalog as a table and return it."""
    given = (read_table(spark, root, n) for n in ("raw_artists", "raw_albums", "raw_songs", "name_dictionary", "title_glossary"))
    return spark.read.parquet(write_table(marts.enriched_catalog(*given), Workspace(spark, "enriched").path("warehouse"), "enriched_catalog"))
