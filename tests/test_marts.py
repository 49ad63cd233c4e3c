"""Published views, unified artists, latest loads and the folders that live trends read, with expected values written by hand."""

import datetime as dt
import re

from pyspark.sql import types as T

from encore.operators.cleaning import clean_metrics
from encore.plans import jobs
from encore.sources.schemas import TABLES
from encore.sources.tables import read_table
from encore.streaming import incremental as inc
from tests.helpers import same_rows


def rows_for(spark, table, rows):
    """Rows of a table from dicts; columns left out are NULL."""
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in TABLES[table].fields])
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_published_views_answer_sql_and_can_be_replaced(spark, sf001):
    first = {r.view_name: r for r in jobs.publish_views_job(spark, sf001).collect()}
    assert len(first) == 7
    health = jobs.catalog_health_job(spark, sf001)
    assert same_rows(spark.sql("SELECT * FROM v_catalog_health").collect(), health.collect())
    assert first["V_CATALOG_HEALTH"].column_names == health.columns and first["V_CATALOG_HEALTH"].row_count == 1
    assert first["V_CATALOG_BASE"].row_count == jobs.catalog_base_job(spark, sf001).count()
    assert {r.view_name: r for r in jobs.publish_views_job(spark, sf001).collect()} == first


def test_changed_plays_are_found_without_reading_the_table(spark, sf001, tmp_path):
    plays = clean_metrics(read_table(spark, sf001, "raw_streaming_metrics"))
    store = inc.derived_store(spark, str(tmp_path / "plays"), "streaming_metrics", buckets=50)
    store.write_base(plays)
    some = plays.select("metric_id").distinct().orderBy("metric_id").limit(3)
    found = store.rows_of(some)
    assert same_rows(found.collect(), plays.join(some, "metric_id").select(*found.columns).collect())
    scan = found._jdf.queryExecution().executedPlan().toString()
    buckets = re.search(r"PartitionFilters: \[[^]]*_bucket#\d+ (?:IN \(([\d,]+)\)|= (\d+))", scan)
    assert buckets and len((buckets[1] or buckets[2]).split(",")) <= 3
