"""Data quality: the scorecard, the four tracked quality metrics, their history and alerts,
constraint checks of the RAW tables, and row count audits.

Every measure is a single aggregation pass (``count_if`` style sums) over a
table, so each costs one scan and a one-row result; nothing is collected
to the driver except through the returned DataFrame.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import text as tx
from encore.functions.scores import NOW, timestamp_lit
from encore.plans.catalog import percent_half_up
from encore.sources.schemas import MAX_LENGTHS, TABLES, required_columns


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def quality_scorecard(artists: DataFrame, songs: DataFrame, metrics: DataFrame, now: dt.datetime = NOW) -> DataFrame:
    """Three rows (Artists, Songs, Streaming Metrics): totals, high-quality count and percent, standardized count."""
    a = artists.agg(
        F.lit("Artists").alias("entity"),
        F.count(F.lit(1)).alias("total_records"),
        F.avg(F.col("quality_score").cast("double")).alias("avg_quality_score"),
        _count_if(F.col("quality_score") >= 90).alias("high_quality_count"),
        _count_if(F.col("country_code").isNotNull()).alias("standardized_count"),
    )
    s = songs.agg(
        F.lit("Songs").alias("entity"),
        F.count(F.lit(1)).alias("total_records"),
        F.lit(None).cast("double").alias("avg_quality_score"),
        _count_if(F.col("song_title") == tx.title_case("song_title")).alias("high_quality_count"),
        _count_if(F.col("featuring_artists").isNull() | F.col("featuring_artists").startswith("feat.")).alias(
            "standardized_count"
        ),
    )
    m = metrics.agg(
        F.lit("Streaming Metrics").alias("entity"),
        F.count(F.lit(1)).alias("total_records"),
        F.lit(None).cast("double").alias("avg_quality_score"),
        _count_if(F.col("platform").isin(tx.KNOWN_PLATFORMS)).alias("high_quality_count"),
        _count_if(F.length("region_code") == 2).alias("standardized_count"),
    )
    return a.unionByName(s).unionByName(m).select(
        "entity",
        "total_records",
        "avg_quality_score",
        F.coalesce(F.col("high_quality_count"), F.lit(0)).cast("bigint").alias("high_quality_count"),
        percent_half_up(F.col("high_quality_count"), F.col("total_records"), 2).alias("high_quality_pct"),
        F.coalesce(F.col("standardized_count"), F.lit(0)).cast("bigint").alias("standardized_count"),
        timestamp_lit(now).alias("measured_at"),
    )


def quality_overview(scorecard: DataFrame) -> DataFrame:
    """Total records scored and the unweighted mean of the scorecard percents."""
    return scorecard.agg(
        F.sum("total_records").cast("bigint").alias("total_records"),
        F.avg("high_quality_pct").alias("overall_quality_pct"),
    )


# Tracked quality metrics: name -> (target, comparison). "above" passes when the value exceeds
# the target, "equal" when it equals it.
QUALITY_TARGETS: dict[str, tuple[float, str]] = {
    "name_consistency": (95.0, "above"),
    "genre_standardization": (90.0, "above"),
    "translation_coverage": (100.0, "equal"),
    "metadata_completeness": (98.0, "above"),
}

# The standard genre list that cleaned primary genres should belong to.
STANDARD_GENRES = ["Rock", "Pop", "Hip-Hop", "R&B", "Country", "Electronic", "Jazz", "Classical"]

# Cleaned artist columns that must be filled for a complete record.
REQUIRED_ARTIST_FIELDS = ["artist_name", "country_code", "genre_primary", "label_signed_date", "contract_end_date"]


def _passes(value: Column, name: str) -> Column:
    target, how = QUALITY_TARGETS[name]
    ok = value == target if how == "equal" else value > target
    return F.coalesce(ok, F.lit(False))


def _metric_row(df: DataFrame, name: str, numerator: Column, denominator: Column) -> DataFrame:
    target = QUALITY_TARGETS[name][0]
    value = F.try_divide(numerator.cast("double") * 100.0, denominator.cast("double"))
    agg = df.agg(value.alias("metric_value"))
    return agg.select(
        F.lit(name).alias("metric_name"),
        "metric_value",
        F.lit(target).alias("target"),
        _passes(F.col("metric_value"), name).alias("passed"),
    )


def name_consistency(raw_artists: DataFrame) -> DataFrame:
    """Percent of incoming names already in cleaned form (exact comparison)."""
    same = F.col("artist_name") == tx.normalize_name("artist_name")
    return _metric_row(raw_artists, "name_consistency", _count_if(same), F.count(F.lit(1)))


def genre_standardization(artists: DataFrame, genres: list[str] | None = None) -> DataFrame:
    """Percent of non-NULL cleaned primary genres that are in the standard list."""
    listed = STANDARD_GENRES if genres is None else genres
    g = F.col("genre_primary")
    return _metric_row(artists, "genre_standardization", _count_if(g.isin(listed)), F.count(g))


def translation_coverage(songs: DataFrame) -> DataFrame:
    """Percent of non-English cleaned songs with an English title."""
    non_en = F.col("language_original").isNotNull() & (F.col("language_original") != "en")
    return _metric_row(
        songs, "translation_coverage", _count_if(non_en & F.col("song_title_english").isNotNull()), _count_if(non_en)
    )


def metadata_completeness(artists: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Percent of required cleaned artist cells that are neither NULL nor blank."""
    cols = REQUIRED_ARTIST_FIELDS if required is None else required
    types = dict(artists.dtypes)
    complete = []
    for c in cols:
        filled = F.col(c).isNotNull()
        if types[c] == "string":
            filled = filled & ~tx.is_blank(F.col(c))
        complete.append(F.when(filled, 1).otherwise(0))
    numerator = F.sum(reduce(lambda x, y: x + y, complete))
    denominator = F.count(F.lit(1)) * len(cols)
    return _metric_row(artists, "metadata_completeness", numerator, denominator)


def quality_metrics(raw_artists: DataFrame, artists: DataFrame, songs: DataFrame) -> DataFrame:
    """The four tracked metrics as rows of name, value, target and pass flag."""
    return (
        name_consistency(raw_artists)
        .unionByName(genre_standardization(artists))
        .unionByName(translation_coverage(songs))
        .unionByName(metadata_completeness(artists))
    )


def quality_monitoring_run(
    spark: SparkSession, raw_artists: DataFrame, artists: DataFrame, songs: DataFrame, history_path: str,
    now: dt.datetime = NOW,
) -> DataFrame:
    """Measure the four metrics, append them to the quality history at ``history_path`` and return them.

    The history is an append-only Parquet dataset: earlier rows are never
    rewritten, and each run adds one small file.
    """
    rows = quality_metrics(raw_artists, artists, songs).withColumn("measured_at", timestamp_lit(now))
    rows.select("metric_name", "metric_value", "measured_at").coalesce(1).write.mode("append").parquet(history_path)
    return rows


def quality_history_latest(history: DataFrame, k: int = 20) -> DataFrame:
    """The latest measurements, copies kept."""
    return history.select("metric_name", "metric_value", "measured_at").orderBy(
        F.col("measured_at").desc_nulls_last(), F.col("metric_name").asc_nulls_last(), F.col("metric_value").desc_nulls_last()
    ).limit(k)


def quality_alerts(history: DataFrame) -> DataFrame:
    """Measurements that fell since the previous run of the same metric or miss their target.

    The window is partitioned by metric name; the history holds a handful
    of rows per metric per day, so each partition stays small.
    """
    h = history.filter(F.col("metric_value").isNotNull()).select("metric_name", "metric_value", "measured_at").distinct()
    w = Window.partitionBy("metric_name").orderBy(F.col("measured_at").asc(), F.col("metric_value").asc())
    h = h.withColumn("previous_value", F.lag("metric_value").over(w))
    missed = F.lit(False)
    for name, (target, how) in QUALITY_TARGETS.items():
        ok = F.col("metric_value") == target if how == "equal" else F.col("metric_value") > target
        missed = F.when(F.col("metric_name") == name, ~ok).otherwise(missed)
    out = h.select(
        "metric_name",
        "measured_at",
        "metric_value",
        "previous_value",
        F.coalesce(F.col("previous_value").isNotNull() & (F.col("metric_value") < F.col("previous_value")), F.lit(False)).alias("fell"),
        missed.alias("missed_target"),
    )
    return out.filter(F.col("fell") | F.col("missed_target")).orderBy("metric_name", "measured_at", "metric_value")


# Foreign keys of the RAW tables: (child table, column, parent table, parent key, check name).
FOREIGN_KEYS = [
    ("raw_albums", "artist_id", "raw_artists", "artist_id", "orphan_artist_id"),
    ("raw_songs", "artist_id", "raw_artists", "artist_id", "orphan_artist_id"),
    ("raw_songs", "album_id", "raw_albums", "album_id", "orphan_album_id"),
    ("raw_streaming_metrics", "song_id", "raw_songs", "song_id", "orphan_song_id"),
]
PRIMARY_KEYS = {"raw_artists": "artist_id", "raw_albums": "album_id", "raw_songs": "song_id",
                "raw_streaming_metrics": "metric_id"}
RATE_COLUMNS = {"raw_streaming_metrics": ["skip_rate", "save_rate"]}


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose ``column`` value is absent from the parent's key.

    The child is first reduced to one row per key value with its row count
    (partial aggregation absorbs hot keys), so the anti join shuffles
    distinct keys rather than every child row.
    """
    per_key = child.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    parent_keys = parent.select(F.col(parent_key).alias(column)).distinct()
    missing = per_key.join(parent_keys, column, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"))


def row_checks(name: str) -> dict[str, Column]:
    """Per check of single rows of a RAW table, whether a row breaks it (never NULL)."""
    either = lambda conditions: reduce(lambda x, y: x | y, [F.coalesce(c, F.lit(False)) for c in conditions])
    checks = {
        "null_required": either([F.col(c).isNull() for c in required_columns(TABLES[name])]),
        "too_long": either([F.length(c) > n for c, n in MAX_LENGTHS[name].items()]),
    }
    if name in RATE_COLUMNS:
        checks["rate_out_of_range"] = either([(F.col(c) < 0) | (F.col(c) > 1) for c in RATE_COLUMNS[name]])
    return checks


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Counts of rows breaking declared keys, required columns, lengths, foreign keys and rate ranges."""
    parts = []
    for name, key in PRIMARY_KEYS.items():
        df = tables[name]
        checks = [("duplicate_key", F.count(F.lit(1)) - F.count_distinct(key))]
        checks += [(check, _count_if(broken)) for check, broken in row_checks(name).items()]
        one = df.agg(*[F.coalesce(expr, F.lit(0)).cast("bigint").alias(check) for check, expr in checks])
        stacked = one.select(
            F.explode(F.array(*[F.struct(F.lit(check).alias("check_name"), F.col(check).alias("violations"))
                                for check, _ in checks])).alias("r")
        ).select(F.lit(name).alias("table_name"), "r.check_name", "r.violations")
        parts.append(stacked)
    for child, col, parent, pkey, check in FOREIGN_KEYS:
        parts.append(
            orphan_count(tables[child], col, tables[parent], pkey).select(
                F.lit(child).alias("table_name"), F.lit(check).alias("check_name"), "violations"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def row_count_audit(counted: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per table (e.g. the four RAW and four STG tables)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in counted.items()]
    return reduce(DataFrame.unionByName, parts)


# Model pricing assumptions: about 4 characters per token, 0.0001 dollars per 1000 tokens.
CHARS_PER_TOKEN = 4
DOLLARS_PER_1000_TOKENS = "0.0001"


def estimate_model_cost(df: DataFrame, column: str = "artist_name") -> DataFrame:
    """Rows, mean and total length of a text column and the cost of sending it to a text model.

    The cost ``chars / 4 / 1000 * 0.0001`` equals ``chars / 40,000,000``; it is
    rounded half up to 4 decimals in exact integer arithmetic.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.avg(F.length(column)).alias("avg_name_length"),
        F.coalesce(F.sum(F.length(column)), F.lit(0)).cast("bigint").alias("total_characters"),
    )
    units = F.expr("(total_characters + 2000) div 4000")
    cost = (units.cast("decimal(20,0)") / F.lit(10000)).cast("decimal(20,4)")
    return agg.select("total_records", "avg_name_length", "total_characters", cost.alias("estimated_cost_usd"))
