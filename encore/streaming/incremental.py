"""Keeping STG and derived tables current from change feeds with Structured Streaming.

Each job reads a change feed folder as a file stream with the feed's
declared schema and applies every micro-batch through ``foreachBatch`` to a
:class:`~encore.streaming.store.KeyedStore`. Offsets live in the stream's
checkpoint, so a restarted job resumes after the last committed batch; a
batch that is re-run after a failure rewrites only its own change folder;
an idle run (``availableNow`` with no new files) runs no batch at all.
There is no watermark: a late change is applied like any other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.scores import NOW, timestamp_lit
from encore.operators.cleaning import CLEANERS
from encore.sources.files import Files
from encore.sources.schemas import ENTITIES, TABLES
from encore.sources.staging import STG_PARTITIONING
from encore.sources.tables import read_table
from encore.streaming.changes import latest_per_key
from encore.streaming.store import DELETED, SEQ, KeyedStore

FULL_SHARE = 0.25  # of a derived table: once more than that has changed, a rebuild is cheaper than resolving the changes in every read


def feed_stream(spark: SparkSession, feed_path: str, feed_table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A change feed folder as a streaming DataFrame with the feed's declared schema.

    New files landing in the folder are picked up by later runs. A feed
    given as a single file is watched through its folder with a file-name
    filter, since a file stream source needs a directory.
    """
    reader = spark.readStream.schema(TABLES[feed_table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = feed_path.rstrip("/")
    if Files(spark).is_file(path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_available(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    q = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def cleaned_changes(batch: DataFrame, entity: str, inserts_only: bool, now: dt.datetime = NOW) -> DataFrame:
    """One row per key of the batch: its latest (INSERT) change, cleaned, with ``_seq`` and ``_deleted``."""
    key = ENTITIES[entity][0]
    latest = latest_per_key(batch, key, inserts_only=inserts_only)
    cleaned = CLEANERS[entity](latest, now, extra=("seq", "action"))
    deleted = F.col("action") == "DELETE"
    image_cols = [c for c in cleaned.columns if c not in ("seq", "action", key)]
    return cleaned.select(
        key,
        *[F.when(deleted, F.lit(None)).otherwise(F.col(c)).alias(c) for c in image_cols],
        F.col("seq").alias(SEQ),
        deleted.alias(DELETED),
    )


def staging_store(spark: SparkSession, warehouse: str, entity: str) -> KeyedStore:
    """The store over an STG table written by the bulk load, with its change folders beside it."""
    key, _, stg, _ = ENTITIES[entity]
    return KeyedStore(spark, f"{warehouse.rstrip('/')}/{stg}.changes", key,
                      columns=TABLES[stg].fieldNames(), base_path=f"{warehouse.rstrip('/')}/{stg}.parquet",
                      schema=TABLES[stg], partition_by=STG_PARTITIONING.get(stg))


def incremental_clean(spark: SparkSession, entity: str, feed_path: str, store: KeyedStore, checkpoint: str,
                      max_files_per_trigger: int | None = None, now: dt.datetime = NOW, received: str | None = None) -> None:
    """Upsert the cleaned INSERT images of a change feed into an STG table by its key; ignore deletes.

    Per key the INSERT with the highest ``seq`` wins, across batches too,
    because the store resolves on sequence number, not arrival order.
    ``received`` names a folder to keep the ``seq`` of all changes in, deletes
    included, by batch.
    """
    feed_table = ENTITIES[entity][3]

    def apply(batch: DataFrame, batch_id: int) -> None:
        if received:
            batch.select("seq").distinct().write.mode("overwrite").parquet(f"{received}/batch={batch_id}")
        store.write_changes(cleaned_changes(batch, entity, inserts_only=True, now=now), batch_id)

    run_available(feed_stream(spark, feed_path, feed_table, max_files_per_trigger), apply, checkpoint)


REFRESH_NAMES = {"artists": "stg_artists_dt", "albums": "stg_albums_dt", "songs": "stg_songs_dt", "streaming_metrics": "stg_metrics_dt"}


def refresh_number(entity: str, batch_id: int) -> int:
    """The id of a batch's refresh: another for every table, the same when a batch is replayed."""
    return batch_id * len(ENTITIES) + list(ENTITIES).index(entity)


def log_refresh(spark: SparkSession, log_path: str, refresh_id: int, name: str, mode: str, started: dt.datetime,
                target_lag: str = "1 hour", state: str = "SUCCEEDED", row_count: int | None = None, last_batch: int | None = None) -> None:
    """Append one refresh log row (idempotent per refresh id: its folder is overwritten).

    ``row_count`` is what the table holds now, ``last_batch`` the last change batch that the refresh covers.
    """
    ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = spark.range(1).select(
        F.lit(refresh_id).cast("bigint").alias("refresh_id"),
        F.lit(name).alias("name"),
        F.lit(mode).alias("refresh_mode"),
        F.lit(target_lag).alias("target_lag"),
        F.lit(state).alias("state"),
        timestamp_lit(started).alias("refresh_start_time"),
        timestamp_lit(ended).alias("refresh_end_time"),
        timestamp_lit(started).alias("data_timestamp"),
        F.lit(row_count).cast("bigint").alias("row_count"),
        F.lit(last_batch).cast("bigint").alias("last_batch"),
    )
    folder = f"{log_path.rstrip('/')}/name={name}/mode={mode}/refresh={refresh_id}"
    row.coalesce(1).write.mode("overwrite").parquet(folder)


def derived_store(spark: SparkSession, path: str, entity: str, buckets: int | None = None) -> KeyedStore:
    key, _, stg, _ = ENTITIES[entity]
    return KeyedStore(spark, path, key, columns=TABLES[stg].fieldNames(), schema=TABLES[stg], buckets=buckets)


def full_refresh(spark: SparkSession, entity: str, raw: DataFrame, feed: DataFrame, store: KeyedStore,
                 log_path: str | None = None, refresh_id: int | None = None, now: dt.datetime = NOW) -> None:
    """Rebuild a derived table as the cleaned current RAW table (feed applied, deletes included).

    The log row's id defaults to the start time in milliseconds.
    """
    from encore.streaming.changes import apply_feed

    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if refresh_id is None:
        refresh_id = int(started.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    key = ENTITIES[entity][0]
    store.write_base(CLEANERS[entity](apply_feed(raw, feed, key), now))
    if log_path:
        log_refresh(spark, log_path, refresh_id, REFRESH_NAMES[entity], "FULL", started)


def incremental_refresh(spark: SparkSession, entity: str, feed_path: str, store: KeyedStore, checkpoint: str,
                        log_path: str | None = None, max_files_per_trigger: int | None = None,
                        now: dt.datetime = NOW) -> None:
    """Apply a feed's inserts, updates and deletes to a derived table, recomputing changed keys only.

    The store's base must hold the cleaned RAW table as of the feed's start.
    Each micro-batch is one refresh and appends one log row.
    """
    feed_table = ENTITIES[entity][3]

    def apply(batch: DataFrame, batch_id: int) -> None:
        started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        changes = cleaned_changes(batch, entity, inserts_only=False, now=now)
        store.write_changes(changes, batch_id)
        if log_path:
            log_refresh(spark, log_path, refresh_number(entity, batch_id), REFRESH_NAMES[entity], "INCREMENTAL", started)

    run_available(feed_stream(spark, feed_path, feed_table, max_files_per_trigger), apply, checkpoint)


def refresh_derived_table(spark: SparkSession, entity: str, raw_root: str, feed_path: str, store: KeyedStore, checkpoint: str,
                          log_path: str, now: dt.datetime = NOW, count_rows: bool = False) -> None:
    """Bring a derived table up to its change feed in the cheaper way, and log it as one refresh.

    Changes are stored beside the table and resolved when it is read. Once
    they exceed ``FULL_SHARE`` of the table, it is rebuilt with them. A
    refresh that stopped before it was logged is logged by the next one.
    """
    started, name = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), REFRESH_NAMES[entity]
    known, covered = 0, -1
    if Files(spark).names(f"{log_path}/name={name}"):
        earlier = spark.read.parquet(f"{log_path}/name={name}")
        known, covered = earlier.agg(F.count_distinct("refresh_id"), F.coalesce(F.max("last_batch"), F.lit(-1))).first()
    if not store.has_base():
        store.write_base(CLEANERS[entity](read_table(spark, raw_root, ENTITIES[entity][1]), now))
    incremental_refresh(spark, entity, feed_path, store, checkpoint, now=now)
    arrived = store.last_batch() > covered
    if arrived:
        store.merge_runs()
    mode = "FULL" if not known or arrived and store.fold(FULL_SHARE) else "INCREMENTAL" if arrived else "NO_DATA"
    log_refresh(spark, log_path, refresh_number(entity, known), name, mode, started, last_batch=store.last_batch(),
                row_count=store.current().count() if count_rows else None)


def read_refresh_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.parquet(log_path).select(*TABLES["refresh_log"].fieldNames())
