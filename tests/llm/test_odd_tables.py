"""Every document operator and pipeline stage on empty tables, on rows of nulls, and beside columns named like its own."""

import os

import pytest

import corpus_pipeline
from encore.llm import chat_format, toxicity
from encore.llm.boilerplate import drop_boilerplate_lines
from encore.llm.mixing import mix_sources, repeat_documents
from encore.llm.near_duplicates import near_duplicate_groups
from encore.llm.packing import pack_sequences
from encore.llm.permutation_index import nearest_neighbours
from encore.llm.personal_data import find_personal_data
from encore.llm.quality import passing_documents, quality_cascade
from encore.llm.repetitions import find_repetitions
from encore.llm.shards import assign_shards

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use inside or for results.
CLASHING = ("id", "node", "component_id", "kept", "copies", "size", "target", "block", "sequence_id", "offset", "length", "_best", "_part", "_site",
            "_lines", "_copies", "_copy", "_key", "_length", "_times", "_surplus", "shard", "slot", "layout", "score", "spans")
TEXT = "Plain words about the weather of a small town, written once and then forgotten by everyone who read number "
FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tables(spark):
    extra = ", ".join(f"{c} string" for c in CLASHING)
    row = lambda i, text, source: (i, text, "en", source, len(text or ""), *CLASHING)
    rows = [row(i, " ".join(f"{TEXT}{i} of {i + k}" for k in range(4)), "ab"[i % 2]) for i in range(8)]
    rows += [rows[0], (None,) * (5 + len(CLASHING)), row(9, "", None)]
    full = spark.createDataFrame(rows, f"{DOCUMENTS}, {extra}").repartition(3)
    return {"empty": full.limit(0), "nulls": full.where("doc_id IS NULL"), "full": full}


def scored(documents):
    return toxicity.score_toxicity(documents, toxicity.ToxicityModel([], []))


ONE_ROW_EACH = {
    "personal data": find_personal_data,
    "chat": lambda d: chat_format.format_conversations(d, "doc_id", "text"),
    "mix": mix_sources,
    "quality": quality_cascade,
    "toxicity": scored,
    "shards": lambda d: assign_shards(d, "doc_id", {0: 1.0, 1: 2.0}, (2, 1.0)),
    "near duplicates": near_duplicate_groups,
    "repetitions": find_repetitions,
    "boilerplate": lambda d: drop_boilerplate_lines(d, "source", "text", dropped="n_dropped"),
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_operators_return_every_row(tables, name):
    for rows, n in (("empty", 0), ("nulls", 1), ("full", 11)):
        got = ONE_ROW_EACH[name](tables[rows]).collect()
        assert len(got) == n, rows


def test_documents_keep_their_columns(tables):
    for take in (passing_documents, repeat_documents, lambda d: drop_boilerplate_lines(d, "source", "text")):
        for documents in tables.values():
            got = take(documents)
            assert got.columns == documents.columns
            assert {r.target for r in got.collect()} <= {"target", None}


@pytest.mark.skipif(not FOLDER, reason="needs vocabulary files")
def test_packing_and_the_pipeline(spark, tables, tmp_path):
    for name, n in (("empty", 0), ("nulls", 1), ("full", 11)):
        assert pack_sequences(tables[name], RANKS).count() == n
        tables[name].write.parquet(str(tmp_path / name / "documents.parquet"))
        docs = tables[name]
        for stage, take in corpus_pipeline.STAGES[:-1]:
            docs = take(spark, docs, "")
            assert docs.columns == tables[name].columns, stage
        packed = corpus_pipeline.run(spark, str(tmp_path / name))
        assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}


def test_neighbours_of_nothing(spark):
    vectors = spark.createDataFrame([(None, None, "x"), (0, None, "y"), (1, [None], "z")], "vec_id long, embedding array<float>, score string")
    for rows in (vectors, vectors.limit(0)):
        assert nearest_neighbours(rows, rows.vec_id % 50 == 0).collect() == []
