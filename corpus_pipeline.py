"""From raw documents to packed training sequences, stage by stage.

Each stage takes (session, documents, folder of the tables) and returns the
documents it keeps, with their columns; the last returns packed pieces. ``run``
writes each stage's result as Parquet to the shared checkpoint folder, from
which the next one reads, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.boilerplate import drop_boilerplate_lines, drop_repeated_passages, longest_line
from encore.llm.common import free_name, read_documents, saved
from encore.llm.jobs import default_ranks
from encore.llm.mixing import repeat_documents
from encore.llm.near_duplicates import with_groups
from encore.llm.packing import pack_sequences
from encore.llm.quality import passing_documents
from encore.session import scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that a quality rule rejects."""
    return passing_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the lines that a source repeats in many of its documents, and with one occurrence of each long passage.

    Documents with the same longest line count as one, so that copies don't make their own text
    boilerplate, and documents without a source as one source.
    """
    lead, site = free_name(docs, "_lead"), free_name(docs, "_source")
    named = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    once = drop_repeated_passages(docs, "text", "doc_id").withColumns({lead: longest_line(F.col("text")), site: named})
    kept = drop_boilerplate_lines(saved(once), site, "text", group=lead).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    group, first = free_name(docs, "_group"), free_name(docs, "_first")
    return with_groups(docs, group, first).where(F.col(first)).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the mix of sources takes it."""
    return repeat_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return pack_sequences(docs, default_ranks())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs, folder = read_documents(spark, sf_dir), scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
