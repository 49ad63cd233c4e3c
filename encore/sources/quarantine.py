"""Loading the RAW tables with their declared constraints enforced.

Every row either becomes a cleaned row of a trusted table, in which ids are
unique and every parent exists, or goes to quarantine as it was, with a reason:

* ``invalid``: a required value is missing, a text too long or a rate out of range.
* ``superseded``: a later load of the same id stands, or an identical copy does.
* ``orphan``: it names a parent that isn't in the trusted tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.scores import NOW
from encore.operators.cleaning import CLEANERS
from encore.operators.joins import left_join_few_matches
from encore.operators.quality import FOREIGN_KEYS, row_checks
from encore.session import checkpoint_root
from encore.sources.schemas import ENTITIES, TABLES
from encore.sources.staging import STG_PARTITIONING, write_partitioned
from encore.sources.tables import read_table, table_path, write_table

PLACE = "_place"  # the file and line of a row, which tells identical copies apart
IDS_PER_TASK = 1_000_000
BROADCAST_IDS = 1_000_000


def repeated_ids(valid: DataFrame, key: str) -> DataFrame:
    """The ids that more than one row has; broadcast in joins unless they are very many.

    Only ids are shuffled, ``IDS_PER_TASK`` rows to a task, so that no task needs more memory for a larger table.
    """
    checkpoint_root(valid.sparkSession)
    ids = valid.select(key)
    counts = ids.repartition(1 + ids.count() // IDS_PER_TASK, key).groupBy(key).count()
    found = counts.where("count > 1").select(key).checkpoint(eager=True)
    return F.broadcast(found) if found.count() <= BROADCAST_IDS else found


def standing_rows(valid: DataFrame, key: str) -> DataFrame:
    """The latest row of each ``key``, with ``_loads``, the number of its rows.

    The latest has the highest ``created_at``, then the highest other columns
    in order, NULLs lowest. Rows are compared, which sorts them, only where an
    id has several; all others stand as they are read.
    """
    repeated = repeated_ids(valid, key)
    once = valid.join(repeated, key, "left_anti").withColumn("_loads", F.lit(1).cast("long"))
    others = [c for c in valid.columns if c not in (key, "created_at")]
    latest = valid.join(repeated, key, "left_semi").groupBy(key)
    latest = latest.agg(F.max(F.struct("created_at", *others)).alias("_row"), F.count("*").alias("_loads"))
    return once.unionByName(latest.select(*(F.col(c if c == key else f"_row.{c}").alias(c) for c in valid.columns), "_loads"))


def judged_rows(rows: DataFrame, name: str, key: str, parents: list[tuple[str, DataFrame]]) -> DataFrame:
    """All rows of a RAW table with the ``reason`` to refuse them, NULL for accepted ones.

    ``rows`` has each row's ``PLACE``; ``parents`` has, per column that names a parent, the ids there are, as ``_parent`` and ``_known``.
    """
    broken = reduce(lambda x, y: x | y, row_checks(name).values())
    # Ids with one row have nothing to compare, so only the others are looked up.
    latest = standing_rows(rows.where(~broken), key).where("_loads > 1").select(key, F.col(PLACE).alias("_stands"))
    judged = left_join_few_matches(rows, latest, key)
    judged = judged.withColumn("reason", F.when(broken, "invalid").when(F.col(PLACE) != F.col("_stands"), "superseded"))
    for column, known in parents:
        # Refused rows look for no parent.
        judged = left_join_few_matches(judged.withColumn("_parent", F.when(F.col("reason").isNull(), F.col(column))), known, "_parent")
        judged = judged.withColumn("reason", F.coalesce("reason", F.when(F.col("_known").isNull(), "orphan"))).drop("_parent", "_known")
    return judged


def load_with_quarantine(spark: SparkSession, raw_root: str, warehouse: str, now: dt.datetime = NOW) -> DataFrame:
    """Write ``trusted/<STG table>`` and ``quarantine/<RAW table>`` under ``warehouse``; return what was quarantined.

    Parents are loaded before the tables that name them. The result has one
    row (``table_name``, ``row_id``, ``created_at``, ``reason``) per RAW row
    that wasn't accepted, copies included. A second run over the same input
    writes the same tables.
    """
    trusted, quarantine, judged_root = (f"{warehouse.rstrip('/')}/{part}" for part in ("trusted", "quarantine", "judged"))
    staged = {raw: (key, stg) for key, raw, stg, _ in ENTITIES.values()}
    reports = []
    for entity, (key, name, stg, _) in ENTITIES.items():
        place = F.struct("_metadata.file_path", "_metadata.row_index").alias(PLACE)
        rows, columns = read_table(spark, raw_root, name).select("*", place), TABLES[name].fieldNames()
        parents = [(column, read_table(spark, trusted, staged[parent][1]).select(F.col(parent_key).alias("_parent"), F.col(parent_key).alias("_known")))
                   for child, column, parent, parent_key, _ in FOREIGN_KEYS if child == name]
        write_table(judged_rows(rows, name, key, parents).select(*columns, "reason"), judged_root, name)
        judged = spark.read.parquet(table_path(judged_root, name))

        accepted = CLEANERS[entity](judged.where("reason IS NULL"), now)
        write_partitioned(accepted, table_path(trusted, stg), STG_PARTITIONING.get(stg))
        write_table(judged.where("reason IS NOT NULL"), quarantine, name)
        written = spark.read.parquet(table_path(quarantine, name))
        reports.append(written.select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"), "created_at", "reason"))
    return reduce(DataFrame.unionByName, reports)
