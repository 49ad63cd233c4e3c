"""Approximate nearest neighbours by cosine, from the order in which vectors see a set of pivots.

Every vector is represented by its nearest pivots in order. Blocks of vectors
post that order in one inverted file per pivot. A query collects, over the files
of its own pivots, how much of each vector's order agrees with its own (Spearman's
footrule on the truncated orders, turned round), and the best share of a block
is reranked by exact cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import import_on_workers, saved

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048
PIVOT_CANDIDATES = 1024  # rows looked at to find distinct pivots


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


class PivotIndex:
    """Inverted files of one block of unit vectors, one per pivot."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, depth: int):
        self.vectors, self.pivots, self.depth = vectors, pivots, min(depth, len(pivots))
        order = self.order(vectors)
        by_pivot = np.argsort(order, axis=None, kind="stable")
        self.rows, self.places = (x.astype(np.int32) for x in np.divmod(by_pivot, self.depth))
        self.starts = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest pivots of each vector, nearest first."""
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, : self.depth]

    def candidates(self, order: np.ndarray, share: float, least: int) -> np.ndarray:
        """Rows with the smallest footrule distance to a query's order, all rows at the last distance included.

        A pivot at places a and b of two orders of length n brings them
        2 * (n - max(a, b)) closer than if one of them lacked it.
        """
        files = [slice(self.starts[p], self.starts[p + 1]) for p in order]
        rows = np.concatenate([self.rows[f] for f in files])
        nearer = np.concatenate([self.depth - np.maximum(self.places[f], place) for place, f in enumerate(files)])
        closeness = np.bincount(rows, nearer, len(self.vectors))
        wanted = min(len(closeness), max(least, int(share * len(closeness))))
        return np.flatnonzero(closeness >= np.partition(closeness, -wanted)[-wanted])


def nearest_neighbours(
    vectors: DataFrame,
    queries: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 5,
    n_pivots: int = 256,
    depth: int = 64,
    share: float = 0.2,
) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): for each row that ``queries`` marks, the ``k`` others found nearest.

    ``score`` is the cosine in double precision; ties go to the smaller id.
    Every row is indexed; only the pivots, at most ``n_pivots`` and half the
    rows, come from a sample. ``share`` is the part of a block that is
    reranked. Vectors that are null, zero or hold a null or non-finite
    component take no part, nor do those whose length isn't the most common
    one. Of rows with equal ids, each counts, and the best result is returned.
    """
    import_on_workers(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"), queries.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("v")))
    lengths = rows.groupBy(F.size("v").alias("d")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asking"))
    found = lengths.orderBy(F.desc("n"), "d").first()
    result = "query_id long, vec_id long, score double"
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == found.d)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOT_CANDIDATES).select("v").collect()
    pivots = np.array(list(dict.fromkeys(tuple(r.v) for r in sample))[: max(1, min(n_pivots, found.n // 2))])
    pivots = _units(pivots)

    blocks, asking_blocks = (-(-max(1, n) // size) for n, size in ((found.n, BLOCK_VECTORS), (found.asking, BLOCK_QUERIES)))
    own, every = (lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n))), (lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))
    indexed = rows.select("id", "v", F.lit(False).alias("asks"), own(blocks, "row").alias("block"), every(asking_blocks).alias("asking"))
    asked = rows.where("asks").select("id", "v", "asks", every(blocks).alias("block"), own(asking_blocks, "query").alias("asking"))

    def search(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        asks = cell["asks"].to_numpy()
        ids = cell["id"].to_numpy()
        units = _units(cell["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1))
        own_ids, asking = ids[~asks], np.flatnonzero(asks)
        out = []
        if len(own_ids) and len(asking):
            index = PivotIndex(units[~asks], pivots, depth)
            for i, order in zip(asking, index.order(units[asking])):
                near = index.candidates(order, share, 40 * k)
                near = near[own_ids[near] != ids[i]]
                scores = (index.vectors[near] * units[i]).sum(axis=1)
                best = np.lexsort((own_ids[near], -scores))[:k]
                out += [(ids[i], own_ids[near[b]], scores[b]) for b in best]
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})

    near = indexed.union(asked).groupBy("block", "asking").applyInArrow(search, result)
    near = saved(near).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
