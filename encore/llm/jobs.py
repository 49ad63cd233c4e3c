"""The package's operators applied to whole tables with production settings.

Each job takes a session and the folder that holds the tables, one Parquet
dataset each, and returns one row per document, page or query with the
operator's decisions and digests by which they can be compared across runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.boilerplate import drop_boilerplate_lines, host_of, visible_lines
from encore.llm.common import read_documents, saved
from encore.llm.impact_index import highest_products, whole_numbers
from encore.llm.mixing import mix_sources
from encore.llm.near_duplicates import near_duplicate_groups
from encore.llm.packing import pack_sequences
from encore.llm.permutation_index import nearest_neighbours
from encore.llm.personal_data import KINDS, find_personal_data
from encore.llm.quality import quality_cascade
from encore.llm.repetitions import find_repetitions
from encore.llm.shards import assign_shards
from encore.llm.toxicity import score_toxicity, train_toxicity
from encore.llm.turn_repair import repair_conversations

N_SHARDS = 40


def default_ranks() -> str:
    """The vocabulary file of packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack_sequences(read_documents(spark, root), default_ranks())


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 1, 2, 3 takes."""
    mix = mix_sources(read_documents(spark, root))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text measures and whether it passes the quality rules."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = quality_cascade(read_documents(spark, root), measures=measures)
    return judged.select("doc_id", *measures, failed.alias("base_failed"), "kept", "rejected_by")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shard out of 40 equal ones, its place there, and its shard out of 41."""
    text = F.coalesce("text", F.lit(""))
    records = read_documents(spark, root).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = assign_shards(records, "doc_id", dict.fromkeys(range(N_SHARDS), 1.0), added=(N_SHARDS, 1.0))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def grouped_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near duplicates and whether it is the one to keep."""
    return near_duplicate_groups(read_documents(spark, root))


def pages_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """The visible lines of each page, without those that its host repeats across the site."""
    pages = read_documents(spark, root, "pages").select("page_id", host_of(F.col("url")).alias("host"), visible_lines(F.col("html")).alias("text"))
    return drop_boilerplate_lines(saved(pages), "host", "text", dropped="n_dropped")


def neighbour_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return nearest_neighbours(read_documents(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much personal data each document holds and where, and a digest of what the patterns alone find."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    counts = [F.size(F.array_remove(F.transform("spans", lambda s: s["kind"] == F.lit(k)), F.lit(False))).cast("long").alias(f"n_{k}") for k in KINDS]
    digest = F.sha2(listed(base), 256).alias("base_sha256")
    return find_personal_data(read_documents(spark, root)).select("doc_id", *counts, digest, listed(F.col("spans")).alias("spans"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity, by a model that never sees the labels of a fifth of all ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = read_documents(spark, root)
    scored = score_toxicity(documents, train_toxicity(documents, read_documents(spark, root, "labels"), ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repetition_digests(documents: DataFrame) -> DataFrame:
    """Each document's periodic runs of words: how many, the one with the most repeats, and digests of all and of the text without them."""
    found = find_repetitions(documents)
    # Runs come by start and period, so the first of equally long ones stays.
    more = lambda a, b: F.when(a.isNull() | (b["length"] * a["period"] > a["length"] * b["period"]), b).otherwise(a)
    longest = F.reduce("runs", F.get("runs", F.lit(0)), more)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def highest_vector_products(spark: SparkSession, root: str) -> DataFrame:
    """The twenty vectors with the highest inner product with every twentieth one, in steps of 1/64."""
    vectors = read_documents(spark, root, "embeddings").select("vec_id", whole_numbers(F.col("embedding"), 64).alias("vector"))
    return highest_products(vectors, F.col("vec_id") % 20 == 0)


def repaired_digests(turns: DataFrame) -> DataFrame:
    """Each conversation's faults, its cheapest repair, and a digest of the repaired turns."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair_conversations(turns).withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("turns")
