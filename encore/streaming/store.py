"""A keyed table kept current by change batches, readable at any time.

Parquet files cannot be updated in place, and rewriting a whole table for
every batch does not scale. A ``KeyedStore`` therefore keeps:

* a base: a Parquet snapshot (for example the bulk-loaded STG table);
* ``changes/batch=<id>``: one folder per applied batch with, per changed
  key, the row image the batch decided (or a deletion marker) and the change's
  sequence number. A replayed batch leaves the same files;
* ``runs/<first>-<last>``: the changes of several batches merged into one
  folder, so that a reader opens few folders however many batches there were;
* ``bases/<last>``: a later snapshot with all changes up to that batch folded
  in, beside ``decided/<last>``, the sequence number that each folded key is at.

The table is resolved on read: base rows whose key never changed, plus for
each changed key its highest-sequence change if that is not a delete. A change
that arrives late with a lower sequence number never overrides a newer one,
folded or not. Nothing is rewritten in place: merged runs and new bases take
effect once Spark has marked them complete, so a stop on the way leaves the
table as it was. ``superseded`` lists what is no longer read.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.sources.files import Files
from encore.sources.staging import write_partitioned

SEQ = "_seq"
DELETED = "_deleted"
BUCKET, BUCKETS = "_bucket", "_buckets"  # of snapshots laid out by key: a row's folder, and their number
RUNS_MERGED = 8  # of about the same number of batches, into one


class Run(NamedTuple):
    """A folder with the changes of the batches ``first`` to ``last``."""

    first: int
    last: int
    path: str

    @property
    def level(self) -> int:
        """How often batches were merged to get here."""
        level, size = 0, self.last - self.first + 1
        while size >= RUNS_MERGED:
            level, size = level + 1, size // RUNS_MERGED
        return level


class KeyedStore:
    """``buckets`` lays snapshots out by a hash of the key, or of its columns ``bucket_by``, so that ``rows_of`` opens
    only the folders of the keys it is asked for."""

    def __init__(self, spark: SparkSession, path: str, key: str | list[str], columns: list[str] | None = None,
                 base_path: str | None = None, schema: StructType | None = None, partition_by: list[str] | None = None,
                 buckets: int | None = None, bucket_by: list[str] | None = None):
        self.spark = spark
        self.files = Files(spark)
        self.path = path.rstrip("/")
        self.keys = [key] if isinstance(key, str) else list(key)
        self.partition_by = partition_by
        self.buckets = buckets
        self.bucket_by = bucket_by or self.keys
        self._columns = columns
        self._first_base = base_path or f"{self.path}/base"
        self._schema = schema

    # --- what there is ---

    @property
    def changes_path(self) -> str:
        return f"{self.path}/changes"

    def folded_through(self) -> int:
        """The last batch that the base contains; -1 for the first base."""
        folded = sorted((int(n) for n in self.files.names(f"{self.path}/bases")), reverse=True)
        return next((n for n in folded if self.files.complete(f"{self.path}/bases/{n}")), -1)

    @property
    def base_path(self) -> str:
        through = self.folded_through()
        return self._first_base if through < 0 else f"{self.path}/bases/{through}"

    def has_base(self) -> bool:
        """Whether a snapshot was written to its end."""
        return self.files.complete(self._first_base)

    def batches(self) -> list[Run]:
        """All batches, those included that were merged or folded since."""
        ids = sorted(int(n.split("=")[1]) for n in self.files.names(self.changes_path) if n.startswith("batch="))
        return [Run(i, i, f"{self.changes_path}/batch={i}") for i in ids]

    def _merged(self) -> list[Run]:
        return [Run(*map(int, n.split("-")), f"{self.path}/runs/{n}") for n in self.files.names(f"{self.path}/runs")]

    def last_batch(self) -> int:
        """The latest batch, -1 if there is none."""
        return max([self.folded_through(), *(r.last for r in self.batches() + self._merged())])

    def runs(self, before: int | None = None) -> list[Run]:
        """The fewest folders that together hold all changes since the base (and before a batch)."""
        covered, found = self.folded_through(), []
        for run in sorted(self._merged() + self.batches(), key=lambda r: (r.first, -r.last)):
            if run.first > covered and (before is None or run.last < before) and self.files.complete(run.path):
                covered = run.last
                found.append(run)
        return found

    def superseded(self) -> list[str]:
        """Folders that readers no longer open: merged or folded changes and earlier snapshots, for the caller to retire."""
        used = {r.path for r in self.runs()}
        changes = [r.path for r in self.batches() + self._merged() if r.path not in used]
        earlier = [f"{self.path}/{kind}/{n}" for kind in ("bases", "decided") for n in self.files.names(f"{self.path}/{kind}") if int(n) < self.folded_through()]
        return sorted(changes + earlier)

    # --- writing ---

    def _write_snapshot(self, rows: DataFrame, path: str, partition_by: list[str] | None) -> None:
        if self.buckets:
            rows = rows.withColumns({BUCKETS: F.lit(self.buckets), BUCKET: self._bucket(self.buckets)})
            partition_by = [BUCKETS, BUCKET]
        write_partitioned(rows, path, partition_by)

    def _bucket(self, count: int) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(count)).cast("int")

    def write_base(self, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Write the first snapshot (the initial load), or replace it in a store without changes."""
        self._write_snapshot(df, self._first_base, partition_by or self.partition_by)

    def write_changes(self, changes: DataFrame, batch_id: int) -> None:
        """Record one batch: rows carry the key, ``_seq``, ``_deleted`` and the row image columns.

        The batch should hold at most one row per key (its latest change);
        the folder is overwritten, so replaying the batch is harmless.
        """
        changes.write.mode("overwrite").parquet(f"{self.changes_path}/batch={batch_id}")

    def merge_runs(self) -> None:
        """Merge changes as they pile up: every ``RUNS_MERGED`` runs of a level become one of the next.

        A change is rewritten once a level, and a reader opens fewer than
        ``RUNS_MERGED`` folders a level, whose number grows with the logarithm of the nights.
        """
        held: list[Run] = []
        for run in self.runs():
            held.append(run)
            while len(held) >= RUNS_MERGED and len({r.level for r in held[-RUNS_MERGED:]}) == 1:
                parts = held[-RUNS_MERGED:]
                merged = Run(parts[0].first, parts[-1].last, f"{self.path}/runs/{parts[0].first}-{parts[-1].last}")
                self._latest(self._read(parts)).write.mode("overwrite").parquet(merged.path)
                held[-RUNS_MERGED:] = [merged]

    def changed_share(self) -> float:
        """The size of the changes since the base, as a share of the base's."""
        return sum(self.files.size(r.path) for r in self.runs()) / max(1, self.files.size(self.base_path))

    def fold(self, share: float = 0.0) -> bool:
        """Write a new base with all changes folded in, if they amount to more than ``share`` of the base; tell whether it did.

        Rewriting the base only after it changed by a fixed share keeps the
        rewritten bytes in proportion to the changed ones.
        """
        runs = self.runs()
        if not runs or self.changed_share() <= share:
            return False
        through = runs[-1].last
        # The new base takes effect when it is complete, and this must be there by then.
        self.sequence().write.mode("overwrite").parquet(f"{self.path}/decided/{through}")
        self._write_snapshot(self.current(), f"{self.path}/bases/{through}", self.partition_by)
        return True

    # --- reading ---

    def base(self) -> DataFrame:
        reader = self.spark.read if self._schema is None else self.spark.read.schema(self._schema)
        rows = reader.parquet(self.base_path)
        return rows.drop(BUCKETS, BUCKET) if self.buckets else rows

    def _read(self, runs: list[Run]) -> DataFrame:
        return self.spark.read.parquet(*(r.path for r in runs))

    def _latest(self, changes: DataFrame) -> DataFrame:
        """Per key, the change with the highest sequence number."""
        cols = [c for c in changes.columns if c not in self.keys]
        latest = changes.groupBy(*self.keys).agg(F.max_by(F.struct(*cols), F.col(SEQ)).alias("_c"))
        return latest.select(*self.keys, *[F.col(f"_c.{c}").alias(c) for c in cols])

    def _decided(self) -> DataFrame | None:
        """(key, ``_seq``) of all keys whose changes are in the base."""
        through = self.folded_through()
        return None if through < 0 else self.spark.read.parquet(f"{self.path}/decided/{through}")

    def sequence(self, before: int | None = None, since: int | None = None) -> DataFrame | None:
        """(key, ``_seq``): the highest sequence number of each changed key in all batches, those before one, or those since one."""
        runs, parts = self.runs(before), [self._decided()]
        if since is not None:
            runs, parts = [b for b in self.batches() if b.first >= since], []
        if runs:
            parts.append(self._read(runs).select(*self.keys, SEQ))
        found = [p for p in parts if p is not None]
        return reduce(DataFrame.unionByName, found).groupBy(*self.keys).agg(F.max(SEQ).alias(SEQ)) if found else None

    def latest_changes(self, before: int | None = None) -> DataFrame | None:
        """Per key changed since the base, its highest-sequence change (image columns, ``_seq``, ``_deleted``).

        Late changes, older than what the base has of their key, are left out.
        """
        runs, decided = self.runs(before), self._decided()
        if not runs:
            return None
        latest = self._latest(self._read(runs))
        if decided is None:
            return latest
        late = latest.select(*self.keys, F.col(SEQ).alias("_new")).join(decided, self.keys).where(F.col(SEQ) >= F.col("_new"))
        return latest.join(late.select(*self.keys), self.keys, "left_anti")

    def _resolved(self, base: DataFrame, latest: DataFrame | None) -> DataFrame:
        cols = self._columns or base.columns
        if latest is None:
            return base.select(*cols)
        kept = base.join(latest.select(*self.keys), self.keys, "left_anti")
        return kept.select(*cols).unionByName(latest.filter(~F.col(DELETED)).select(*cols))

    def current(self) -> DataFrame:
        """The resolved table: unchanged base rows (copies kept) plus the latest image of every changed key."""
        return self._resolved(self.base(), self.latest_changes())

    def rows_of(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """The rows of some keys, as they were before a batch if one is given.

        ``keys`` holds each key once. Of the base, only the folders that can
        hold them are read: by bucket, or by a key column that the base is laid out by.
        """
        base, latest = self.spark.read.parquet(self.base_path), self.latest_changes(before)
        if self.buckets:
            # Written with a number of buckets that may have changed since.
            count = int(next(n for n in self.files.names(self.base_path) if n.startswith(BUCKETS)).split("=")[1])
            folders = {BUCKET: self._bucket(count)}
        else:
            folders = {c: F.col(c) for c in self.partition_by or [] if c in self.keys}
        for column, value in folders.items():
            # As many values as the base has folders, at most.
            base = base.where(F.col(column).isin([r[0] for r in keys.select(value).distinct().collect()]))
        base = base.join(keys, self.keys, "left_semi").drop(BUCKETS, BUCKET)
        return self._resolved(base, None if latest is None else latest.join(keys, self.keys, "left_semi"))
