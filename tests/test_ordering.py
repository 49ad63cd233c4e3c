"""dense_index against row_number on small built tables, with ties, NULLs and many partitions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.operators.ordering import dense_index


def test_matches_row_number_on_a_unique_key(spark):
    df = spark.range(0, 5000, numPartitions=13).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id").alias("v"))
    got = dense_index(df, ["k"], start=1).select("k", "idx")
    expected = df.select("k", F.row_number().over(Window.orderBy("k")).alias("idx"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_gapless_and_ordered_with_ties_and_nulls(spark):
    rows = [(None,), (3,), (1,), (3,), (None,), (2,), (1,)] * 11
    df = spark.createDataFrame(rows, "k int").repartition(5)
    out = dense_index(df, [F.col("k").asc_nulls_first()], start=0).orderBy("idx").collect()
    assert [r.idx for r in out] == list(range(len(rows)))
    keys = [r.k for r in out]
    assert keys == sorted(keys, key=lambda x: (x is not None, x if x is not None else 0))


def test_empty_table(spark):
    df = spark.createDataFrame([], "k int")
    assert dense_index(df, ["k"]).count() == 0
