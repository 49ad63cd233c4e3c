"""Mixing sources to target weights by balanced sampling with the cube method.

Every document of a source is to be taken ``target / size of the source`` times
on average. The whole part is taken outright. For the fractional part, the
cube method moves the inclusion probabilities of a few documents at a time
along directions that change neither the expected number of documents nor the
expected number of words, until each is 0 or 1. Blocks of a source are treated
apart; the two or so documents that each leaves open meet in the next turn, and
what is left in the end, the landing, is settled among the smallest documents.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import ascii_words, free_name, import_on_workers, saved, small
from encore.operators.ordering import dense_index

BLOCK_ROWS = 4096
_SETTLED = 1e-9


def source_targets(sources: DataFrame, weights: Sequence[float], max_repeat: float) -> DataFrame:
    """``sources`` with a ``target`` each: its share of all sizes by weight, at most ``max_repeat`` times its ``source_size``.

    The ``weights`` go round by ``place``. What the bound cuts off is reshared
    by weight, so every source below its bound gets the same size per weight,
    the level. It rises from pass to pass until no further source reaches its
    bound; a pass brings one row per weight to the driver.
    """
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod("place", F.lit(len(weights))) + 1).cast("int"))
    bound = F.lit(float(max_repeat)) * F.col("source_size")
    every = sources.agg(F.sum("source_size")).first()[0] or 0
    level, below = 0.0, None
    while True:
        free = sources.where(bound >= weight * level).groupBy(weight.alias("weight"))
        free = free.agg(F.count("*").alias("n"), F.sum("source_size").alias("size")).orderBy("weight").collect()
        count, shares = sum(r.n for r in free), sum(r.n * r.weight for r in free)
        if count == below or not shares:
            return sources.withColumn("target", F.least(bound, weight * level) if count else bound)
        below, level = count, (every - max_repeat * (every - sum(r["size"] for r in free))) / shares


def _direction(sizes: list[float]) -> list[float]:
    """A change of inclusion probabilities that keeps the sums of documents and of words (of words only, for two)."""
    if len(sizes) == 3:
        a, b, c = sizes
        if a != b or b != c:
            return [c - b, a - c, b - a]
        return [1.0, -1.0, 0.0]
    a, b = sizes
    return [b, -a] if a and b else [1.0, 0.0] if not a else [0.0, 1.0]


def flight(sizes: Sequence[int], chances: Sequence[float], draw: random.Random, land: bool) -> list[float]:
    """Inclusion probabilities moved to 0 or 1, but for two at most; with ``land``, all of them.

    Large documents are settled first, so that the last open ones are small.
    """
    chances = list(chances)
    waiting = sorted((i for i, p in enumerate(chances) if _SETTLED < p < 1 - _SETTLED), key=lambda i: sizes[i])
    active: list[int] = []
    while True:
        while waiting and len(active) < 3:
            active.append(waiting.pop())
        if len(active) < (2 if land else 3):
            break
        step = _direction([float(sizes[i]) for i in active])
        ahead = min((1 - chances[i] if u > 0 else chances[i]) / abs(u) for i, u in zip(active, step) if u)
        back = min((chances[i] if u > 0 else 1 - chances[i]) / abs(u) for i, u in zip(active, step) if u)
        move = ahead if draw.random() * (ahead + back) < back else -back
        for i, u in zip(active, step):
            chances[i] = min(1.0, max(0.0, chances[i] + move * u))
        active = [i for i in active if _SETTLED < chances[i] < 1 - _SETTLED]
    if land:
        for i in active:
            chances[i] = float(draw.random() < chances[i])
    return [p if _SETTLED < p < 1 - _SETTLED else float(round(p)) for p in chances]


def mix_sources(
    documents: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    size: Column | None = None,
    weights: Sequence[float] = (1, 2, 3),
    max_repeat: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Per document: its id, ``size``, ``source_size``, ``target`` of its source, and the ``copies`` the mix takes.

    Sources in code point order, null last, get the ``weights`` in turn and
    share the sum of all sizes by them, each up to ``max_repeat`` times its
    own size. ``size`` counts the words of ``text`` by default; null sizes
    count as 0. The choice depends on ids, sizes and ``seed`` alone, so reruns
    agree. Repeated rows are documents of their own. There may be any number
    of sources: they stay in a table, and small ones are settled many at a time.
    """
    size = ascii_words(F.col("text")) if size is None else F.coalesce(size, F.lit(0)).cast("long")
    rows = saved(documents.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size")))
    import_on_workers(documents.sparkSession)
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = saved(dense_index(sources, [F.col("source").isNull(), "source"], name="place"))
    named = source_targets(sources, weights, max_repeat).withColumnRenamed("source", "name")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(rate + _SETTLED)
    open_ = (
        rows.join(small(named), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("whole", whole)
        .withColumn("chance", F.greatest(F.lit(0.0), rate - whole))
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS))
        .drop("name", "n", "source")
    )

    def settle(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["place", "block", "size", "doc_id"], ignore_index=True)
        starts = np.flatnonzero((cell[["place", "block"]].diff() != 0).any(axis=1))
        sizes, chances, settled = cell["size"].tolist(), cell["chance"].tolist(), []
        for start, end in zip(starts, [*starts[1:], len(cell)]):
            place, block, blocks = (int(cell[c].iat[start]) for c in ("place", "block", "blocks"))
            settled += flight(sizes[start:end], chances[start:end], random.Random(f"{seed} {turn} {place} {block}"), blocks == 1)
        return cell.assign(chance=settled)

    done, turn, count = None, 0, sources.agg(F.sum("n")).first()[0] or 0
    while True:
        cells = F.lit(-(-count // BLOCK_ROWS) or 1)
        blocked = open_.withColumn("block", F.pmod(F.xxhash64("doc_id", "size"), F.col("blocks")))
        cell = F.pmod(F.xxhash64("place") + F.col("block"), cells)  # the blocks of a large source lie in cells of their own
        settled = saved(blocked.groupBy(cell).applyInPandas(settle, blocked.schema))
        fractional = F.col("chance").between(_SETTLED, 1 - _SETTLED)
        closed = settled.where(~fractional)
        done = closed if done is None else done.unionByName(closed)
        left = saved(settled.where(fractional).groupBy("place").agg(F.count("*").alias("n")))
        count = left.agg(F.sum("n")).first()[0]
        if not count:
            break
        turn += 1
        open_ = settled.where(fractional).drop("block", "blocks").join(small(left), "place").withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS)).drop("n")
    return done.select(
        F.col("doc_id").alias(id_col), "size", "source_size", "target", (F.col("whole") + F.round("chance")).cast("int").alias("copies")
    )


def repeat_documents(documents: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", **options) -> DataFrame:
    """``documents`` as the mix takes them: each as many times as its ``copies``, with the columns it had.

    Rows that share an id, source and length are repeated alike.
    """
    size = ascii_words(F.col(text_col))
    counts = mix_sources(documents, id_col, source_col, size, **options)
    key, length, times, copy = (free_name(documents, n) for n in ("_key", "_length", "_times", "_copy"))
    counts = counts.where("copies > 0").groupBy(F.col(id_col).alias(key), F.col("size").alias(length)).agg(F.max("copies").alias(times))
    same = F.col(id_col).eqNullSafe(F.col(key)) & (size == F.col(length))
    taken = documents.join(counts, same).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times))))
    return taken.select(*documents.columns)
