"""Connected components of a link table, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import by_cores, saved

LINKS_PER_PARTITION = 100_000  # two numbers each


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every linked node that isn't the smallest of its component.

    ``links`` has two id columns. Each turn links every node's larger
    neighbours, then its smaller ones, to the smallest neighbour, which
    turns every component into a star around its smallest node in few turns.

    The links are kept in as many partitions as they need, whatever the
    session's number of shuffle partitions: the files of many tiny partitions
    would take far more room than a few thousand links do.
    """
    a, b = links.columns
    edges = saved(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    )
    state = None
    while True:
        now = by_cores(edges).agg(F.count("*"), F.expr("bit_xor(xxhash64(node, component))")).first()
        if now == state or now[0] == 0:
            return edges
        state = now
        tasks = 1 + now[0] // LINKS_PER_PARTITION
        both = edges.union(edges.select("component", "node")).toDF("node", "other").coalesce(tasks)
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = both.join(least, "node").where("other > node")
        larger = larger.select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct().coalesce(tasks)
        least = larger.groupBy("node").agg(F.min("other").alias("least"))
        smaller = larger.join(least, "node").select("least", F.explode(F.array("node", "other")).alias("node"))
        edges = saved(smaller.where("node != least").select("node", F.col("least").alias("component")).distinct().coalesce(tasks))
