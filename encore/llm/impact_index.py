"""Exact top-k search by inner product of integer vectors, over postings ordered by impact.

A block of vectors posts every vector in one file per component, in order of that
component's value. What a posting adds to a query's scores, its impact, then falls
along each file, or rises for a negative weight. A query takes all files together,
one impact class after the other, each an eighth as high as the one before. What the
classes still to come can add at most bounds every score; once that proves all but
a few vectors to lie below the k best, the few are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import import_on_workers

BLOCK_VECTORS = 32_768
PACK_QUERIES = 256
LOWEST = -(1 << 62)
FEW = 32  # one in so many vectors of a block may be left to be scored one by one


class ImpactIndex:
    """Postings of one block of integer vectors, a row each, ordered by value in every component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        columns = np.ascontiguousarray(vectors.T, np.int32 if np.abs(vectors).max() < 1 << 30 else np.int64)
        self.rows = np.argsort(columns, axis=1, kind="stable")
        self.values = np.take_along_axis(columns, self.rows, axis=1)

    def best(self, query: np.ndarray, own: int, k: int, reached: int = LOWEST) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` vectors with the highest inner product but the one called ``own``; ties to smaller ids.

        Vectors that score below ``reached`` may be missing.
        """
        weights = np.abs(query)
        # Impacts count from the component's worst value, so that none is negative.
        ends = self.values[:, [0, -1]].astype(np.int64)
        worst = np.where(query > 0, ends[:, 0], ends[:, 1])
        highest = weights * (ends[:, 1] - ends[:, 0])
        base = int((worst * query).sum())
        # Short numbers, where they do, halve the time.
        kind = np.dtype(np.int32 if int(highest.sum()) + abs(base) < 1 << 29 else np.int64)
        sums, room = np.full(len(self.ids), base, kind), np.empty(len(self.ids), kind)
        sums[self.ids == own] = np.iinfo(kind).min // 2
        taken, floor = np.zeros(len(query), np.int64), int(highest.max(initial=0))
        while floor:
            floor //= 8
            for c in np.flatnonzero(highest > floor).tolist():
                rows, gains = self._segment(c, int(query[c]), int(worst[c]), int(taken[c]), floor, room)
                np.add.at(sums, rows, gains)
                taken[c] += len(rows)
            possible = self._possible(sums, int(np.minimum(highest, floor).sum()), k, reached)
            if len(possible) <= max(4 * k, len(self.ids) // FEW):
                break
        possible = possible if highest.any() else np.arange(len(sums))
        possible = possible[self.ids[possible] != own]
        scores = self.vectors[possible] @ query
        first = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible][first], scores[first]

    def _segment(self, component: int, weight: int, worst: int, taken: int, floor: int, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The postings of a component with an impact above ``floor`` that follow the ``taken`` highest ones, and their impacts, put in ``room``."""
        values, n = self.values[component], len(self.ids)
        if weight > 0:
            begin, end = values.searchsorted(worst + floor // weight, "right"), n - taken
        else:
            begin, end = taken, values.searchsorted(worst - floor // -weight, "left")
        gains = np.subtract(values[begin:end], worst, out=room[: end - begin])
        return self.rows[component, begin:end], np.multiply(gains, weight, out=gains)

    def _possible(self, sums: np.ndarray, more: int, k: int, reached: int) -> np.ndarray:
        """The vectors that may be among the best ``k`` if each score exceeds its sum by ``more`` at most."""
        known = int(np.partition(sums, -k)[-k]) if len(sums) > k else LOWEST
        return np.flatnonzero(sums >= max(known, reached) - more)


def whole_numbers(vector: Column, scale: float) -> Column:
    """``floor(scale * x)`` for each component x, in double precision; null if a component is null or not finite."""
    components = vector.cast("array<double>")
    finite = F.forall(components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(components, lambda x: F.floor(x * F.lit(float(scale)))))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)


def highest_products(vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "vector", k: int = 20) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): for each row that ``queries`` marks, the ``k`` others with the highest inner product.

    ``vector_col`` holds arrays of whole numbers, and scores must fit a long.
    Results are exact: every vector takes part in every query of its length,
    and ties go to the smaller id. Vectors that are null, empty or hold a null take no
    part, nor do rows without an id. Rows that share an id never find each other,
    and each of them counts as a vector of its own.

    Queries are answered in packs. A task holds one pack and one block of
    vectors at a time, and carries the scores that each query has reached
    from block to block.
    """
    import_on_workers(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("v"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull())).withColumn("d", F.size("v"))
    packs = max(1, -(-rows.where("asks").count() // PACK_QUERIES))
    asked = rows.where("asks").withColumn("pack", F.pmod(F.xxhash64("id"), F.lit(packs)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(packs - 1)))
    pairs = asked.unionByName(rows.withColumn("asks", F.lit(False)).withColumn("pack", every))
    # A pack's queries come first.
    dealt = pairs.repartition("d", "pack").sortWithinPartitions("d", "pack", F.desc("asks"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asking, held = [], []
        best: list[tuple[np.ndarray, np.ndarray]] = []

        def answer() -> None:
            block = ImpactIndex(*(np.concatenate(part) for part in zip(*held)))
            held.clear()
            for i, (own, query) in enumerate(asking):
                ids, scores = best[i]
                found = block.best(query, own, k, int(scores[-1]) if len(scores) == k else LOWEST)
                ids, scores = np.append(ids, found[0]), np.append(scores, found[1])
                first = np.lexsort((ids, -scores))[:k]
                best[i] = ids[first], scores[first]

        for batch in batches:
            ids, vectors = batch["id"].to_numpy(), _matrix(batch["v"])
            split = int(np.count_nonzero(batch["asks"].to_numpy(zero_copy_only=False)))
            asking += zip(ids[:split].tolist(), vectors[:split])
            best += [(np.empty(0, np.int64), np.empty(0, np.int64))] * split
            if split < len(ids) and asking:
                held.append((ids[split:], vectors[split:]))
                if sum(len(part) for part, _ in held) >= BLOCK_VECTORS:
                    answer()
        if held:
            answer()
        for (own, _), (ids, scores) in zip(asking, best):
            columns = [np.full(len(ids), own), np.arange(1, len(ids) + 1, dtype=np.int32), ids, scores]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "rank", "vec_id", "score"])

    return dealt.groupBy("d", "pack").applyInArrow(search, "query_id long, rank int, vec_id long, score long")
