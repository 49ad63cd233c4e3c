"""Near-duplicate documents: sketches and bands propose pairs, whole shingle sets decide, links form groups.

Texts with equal shingle sets are one class, and only one member of a class is
compared further, so thousands of copies cost no more than one. Documents that
share a band form a bucket. Each bucket is first compared with one of its
members, then with another, which links large groups of near copies with a
number of comparisons that grows with their size, not its square. Whatever
members of a bucket are still in different groups is then compared
exhaustively by sketch, in blocks of bounded size, so no link depends on the
choice of the first members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import free_name, map_columns, runs, saved, small
from encore.llm.components import connected_components
from encore.llm.sketches import band_keys, jaccard_at_least, shingle_set, similarity_sketch

SKETCH_SIZE = 128
BAND_ROWS = 4  # 32 bands: a pair at 0.75 shares none with a probability of 5e-6
BLOCK_MEMBERS = 512
# Equal coordinates of 128 below which a pair can't reach 0.75 (6 standard deviations).
LIKELY_COORDINATES = 64


def _fingerprinter(width: int):
    def make():
        def work(ids, texts):
            sizes, keys, bands, coordinates = [], [], [], []
            for text in texts:
                shingles = shingle_set(text, width)
                sizes.append(len(shingles))
                if len(shingles):
                    sketch = similarity_sketch(shingles, SKETCH_SIZE)
                    keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    bands.append(band_keys(sketch, BAND_ROWS).view(np.int64))
                    coordinates.append(sketch.astype(np.uint8).tobytes())
                else:
                    keys.append(None), bands.append(None), coordinates.append(None)
            return ids, sizes, keys, bands, coordinates

        return work

    return make


def _confirmer(width: int, percent: int):
    def make():
        known: dict[int, np.ndarray] = {}

        def shingles(node, text):
            if node not in known:
                if len(known) >= 64:
                    known.clear()
                known[node] = shingle_set(text, width)
            return known[node]

        def work(a, b, text_a, text_b):
            kept = [(x, y) for x, y, s, t in zip(a, b, text_a, text_b) if jaccard_at_least(shingles(x, s), shingle_set(t, width), percent)]
            return [x for x, _ in kept], [y for _, y in kept]

        return work

    return make


_BLOCK = "bucket long, low long, high long, block long, node long, component long"


def _sides(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nodes and components of a pair of blocks; which rows are in the first and in the second one (the same, if it is one)."""
    low, high = rows[0][1], rows[0][2]
    side, nodes, groups = (np.array([r[i] for r in rows], np.int64) for i in (3, 4, 5))
    return nodes, groups, np.flatnonzero(side == low), side == high, np.arange(len(rows))


def _likely_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of a pair of blocks that may be linked with a member of another component there, as their sketches tell."""
    for _, rows in runs(batches, 3):
        _, groups, first, second, _ = _sides(rows)
        sketches = np.frombuffer(b"".join(r[6] for r in rows), np.uint8).reshape(len(rows), -1)
        likely = np.zeros(len(rows), bool)
        for i in first:
            others = np.flatnonzero(second & (groups != groups[i]))
            others = others[(sketches[others] == sketches[i]).sum(axis=1) >= LIKELY_COORDINATES]
            likely[others] = True
            likely[i] |= len(others) > 0
        kept = [r[:6] for r, k in zip(rows, likely) if k]
        if kept:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*kept)], names=["bucket", "low", "high", "block", "node", "component"])


def _block_links(width: int, percent: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between components within a pair of blocks, confirmed on whole sets; one for components that links already join."""
        for _, rows in runs(batches, 3):
            nodes, groups, first, second, order = _sides(rows)
            sets = [shingle_set(r[6], width) for r in rows]
            sizes = np.array([len(x) for x in sets])
            starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
            has = np.zeros(codes.max() + 1, bool)
            found = []
            for i in first:
                own = codes[starts[i] : starts[i] + sizes[i]]
                has[own] = True
                shared = np.add.reduceat(has[codes], starts, dtype=np.int64)
                has[own] = False
                alike = second & (groups != groups[i]) & (100 * shared >= percent * (sizes + sizes[i] - shared))
                for j in order[alike]:
                    if groups[j] != groups[i]:
                        found.append((nodes[i], nodes[j]))
                        groups[groups == groups[j]] = groups[i]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    return work


def near_duplicate_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, width: int = 5
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if ``100 * intersection >= percent * union`` of
    their sets of ``width``-word shingles, ``percent`` being at least 75.
    ``component_id`` is the smallest id reachable over links, and ``kept``
    marks the document that bears it. Texts that are null or without words
    have no shingles and link with nothing. Rows with equal ids count as one
    document. Rows without an id are returned as kept, without a component.
    """
    documents = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    prints = saved(
        map_columns(documents, _fingerprinter(width), "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary")
    )
    classes = (
        prints.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    )
    classes = saved(classes)

    # Buckets with the same members need to be looked at once.
    banded = classes.select("node", F.explode("bands").alias("bucket"))
    buckets = (
        banded.groupBy("bucket")
        .agg(F.count("node").alias("n"), F.expr("bit_xor(xxhash64(node))").alias("members"), F.min("node").alias("least"))
        .where("n > 1")
        .groupBy("n", "members", "least")
        .agg(F.min("bucket").alias("bucket"))
    )
    buckets = saved(buckets.select("bucket", "n"))
    members = saved(banded.join(small(buckets), "bucket"))
    nodes = small(saved(members.select("node").distinct()))
    texts = saved(documents.join(nodes, F.col("doc_id") == F.col("node"), "left_semi").select(F.col("doc_id").alias("node"), "text"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        first, second = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
        whole = pairs.join(second, "b").join(first, "a").select("a", "b", "text_a", "text_b")
        return saved(map_columns(whole, _confirmer(width, percent), "a long, b long"))

    def grouped(groups: DataFrame | None) -> DataFrame:
        if groups is None:
            return members.withColumn("component", F.col("node"))
        return members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))

    links, groups = None, None
    for pick in (F.min, F.max):
        current = grouped(groups)
        leaders = current.groupBy("bucket").agg(pick(F.struct("node", "component")).alias("leader"))
        pairs = current.join(leaders, "bucket").where("component != leader.component")
        pairs = pairs.select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b")).distinct()
        found = confirmed(pairs)
        links = found if links is None else links.union(found)
        groups = connected_components(links)

    current = grouped(groups)
    open_buckets = current.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    blocks = F.ceil(F.col("n") / BLOCK_MEMBERS)
    spread = (
        current.join(open_buckets.select("bucket"), "bucket", "left_semi")
        .join(classes.select("node", "sketch"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "component", "sketch")
    )
    block = ["bucket", "low", "high"]
    likely = spread.repartition(*block).sortWithinPartitions(*block).mapInArrow(_likely_members, _BLOCK)
    whole = likely.join(texts, "node").select(*block, "block", "node", "component", "text")
    rest = saved(whole.repartition(*block).sortWithinPartitions(*block).mapInArrow(_block_links(width, percent), "a long, b long"))
    groups = connected_components(links.union(rest))

    component = F.coalesce("component", "node", "doc_id")
    named = classes.select("set_key", "node").join(groups, "node", "left").select("set_key", "node", "component")
    return prints.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        F.col("doc_id").alias(id_col),
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def with_groups(documents: DataFrame, group: str, first: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with the number of each row's ``group`` of near duplicates, and whether the row is the ``first`` of it.

    Every row is a document of its own, whatever its id. The first row of a
    group is one with the smallest id; rows without an id come last.
    """
    row = free_name(documents, "_row")
    rows = saved(documents.withColumn(row, F.monotonically_increasing_id()))
    found = near_duplicate_groups(rows, row, text_col).where("NOT kept")
    surplus = saved(found.select(F.col(row).alias("member"), F.col("component_id").alias("in_group")))
    linked = saved(surplus.union(surplus.select("in_group", "in_group").distinct()))
    ids = rows.select(F.col(row).alias("member"), F.col(id_col).alias("id")).join(small(linked), "member")
    firsts = ids.groupBy("in_group").agg(F.min(F.struct(F.col("id").isNull(), "id", "member")).alias("least"))
    firsts = saved(firsts.select(F.col("least.member").alias("member"), F.lit(True).alias("leads")))
    number, leads = free_name(rows, "_number"), free_name(rows, "_leads")
    members = saved(linked.join(small(firsts), "member", "left").select("member", "in_group", F.coalesce("leads", F.lit(False))))
    member = free_name(rows, "_member")
    marked = rows.join(small(members.toDF(member, number, leads)), F.col(row) == F.col(member), "left")
    return marked.select(
        *documents.columns, F.coalesce(number, row).alias(group), F.coalesce(leads, F.lit(True)).alias(first)
    )
