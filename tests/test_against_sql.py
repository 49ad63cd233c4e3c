"""Every query that has a SQL statement agrees with it, computed by DuckDB over the same tables."""

import glob
import os

import duckdb
import pytest

from encore.plans import jobs as q
from encore.plans.statements import ORACLE_SQL
from encore.streaming import jobs as w
from tests.helpers import same_rows


def job_for(name):
    if name == "entry_top_songs":
        return q.top_songs_end_to_end
    return getattr(q, f"{name}_job", None) or getattr(w, f"{name}_job")


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(sf001, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, sf001, duck, name):
    df = job_for(name)(spark, sf001)
    rel = duck.sql(ORACLE_SQL[name])
    assert df.columns == rel.columns
    assert same_rows(df.collect(), rel.fetchall())
