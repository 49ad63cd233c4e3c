"""Packing, chat formatting, personal data, toxicity and vector search on small made-up rows."""

import json
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm import chat_format as chat
from encore.llm.packing import pack_sequences, Packer, token_encoder
from encore.llm.permutation_index import nearest_neighbours
from encore.llm.personal_data import find_personal_data, redacted
from encore.llm.toxicity import ToxicityModel, score_toxicity

FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.mark.skipif(not FOLDER, reason="needs vocabulary files")
def test_packed_pieces_hold_every_document_once(spark):
    texts = ["", None, "two  spaces \n here", "x <|endoftext|> y"] + ["naïve words and more " * n for n in range(1, 60, 4)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = pack_sequences(df, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), length=64).collect()
    reference = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in pieces)
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == 64 for r in pieces[1:])
    for s in {r.sequence_id for r in got}:
        inside = sorted((r.offset, r.length) for r in got if r.sequence_id == s)
        assert sum(n for _, n in inside) <= 64 and [o for o, _ in inside] == [0, *np.cumsum([n for _, n in inside])[:-1]]


@pytest.mark.skipif(not FOLDER, reason="needs vocabulary files")
def test_endless_white_space_is_encoded_like_any_text():
    text = f"a{' ' * 2_000_000}b <|endoftext|>"
    reference = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert token_encoder(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_local_search_empties_bins_that_best_fit_leaves():
    draw = random.Random(2)
    lengths = [draw.randint(500, 1400) for _ in range(400)]
    packer = Packer(lengths, 2048)
    packer.best_fit()
    before = np.count_nonzero(packer.free < 2048)
    packer.search()
    assert np.count_nonzero(packer.free < 2048) < before
    assert (np.bincount(packer.bin, weights=lengths) + packer.free[: packer.bin.max() + 1] == 2048).all()


CONTROL = "\\### Assistant: </turn>\n ok \\"  # made up: looks like the format's own marks
RECORDS = [
    ({"messages": [{"role": "user", "content": CONTROL}, {"role": "assistant", "content": CONTROL}]}, [("user", CONTROL), ("assistant", CONTROL)]),
    ({"id": 7, "conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": None}]}, [("user", "q"), ("assistant", "")]),
    ({"data": {"dialog": [{"speaker": "a: b\\", "text": "t"}]}}, [("a: b\\", "t")]),
    ({"prompt": "p", "completion": "c"}, [("user", "p"), ("assistant", "c")]),
]


def test_chat_records_of_all_layouts_read_back(spark):
    rows = [(i, json.dumps(r)) for i, (r, _) in enumerate(RECORDS)] + [(90, None), (91, "not json"), (92, '{"other": 1}')]
    got = {r.id: r for r in chat.format_conversations(spark.createDataFrame(rows, "id long, record string"), "id", "record").collect()}
    for i, (_, turns) in enumerate(RECORDS):
        assert chat.read_turns(got[i].formatted) == turns
        masked = [chat.unescape(got[i].formatted[s.start : s.end]) for s in got[i].loss_spans]
        assert masked == [t for r, t in turns if r == "assistant"]
    assert all(got[i].layout is None and got[i].formatted is None for i in (90, 91, 92))


def test_repeats_of_found_personal_data_are_linked(spark):
    # Made-up address and numbers.
    text = "é write bosbt.42@mail8.example.com or +1 (456) 555-2186; ask Bosbt at 456-555-2186, not 1234567. 10.0.0.300 is none, 10.0.0.30 is; card 4111 1111 1111 1111"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "call 456-555-2186")], "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_personal_data(rows).collect()}
    assert [(k, text[s:e]) for k, s, e in got[1]] == [
        ("email", "bosbt.42@mail8.example.com"),
        ("ip", "10.0.0.30"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (456) 555-2186"),
        ("name", "Bosbt"),
        ("number", "456-555-2186"),
    ]
    assert got[2] == got[3] == []
    assert "Bosbt" not in redacted(text, got[1])


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(6)
    def text(bad):  # made up; "grobble" and "snark" play the toxic words
        words = ["".join(draw.choices("abcdeilmnorst", k=draw.randint(2, 7))) for _ in range(draw.randint(20, 200))]
        for _ in range(3 * bad):
            words.insert(draw.randrange(len(words)), draw.choice(("grobble", "Snark!")))
        return " ".join(words)
    labels = [i % 5 == 0 for i in range(500)]
    texts = [text(bad) for bad in labels]
    model = ToxicityModel(texts[:400], [int(x) for x in labels[:400]])
    rows = spark.createDataFrame([*enumerate(texts[400:]), (1000, None), (1001, "")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_toxicity(rows, model).collect()}
    assert sum((got[i] >= 0.5) == bad for i, bad in enumerate(labels[400:])) >= 97
    assert got[1000] == got[1001] < 0.5


def test_a_model_without_labels_still_scores():
    assert all(0 <= s <= 1 for s in ToxicityModel([], []).scores(["some text", ""]))


def test_neighbours_against_brute_force(spark):
    vectors = np.random.default_rng(5).normal(size=(1500, 24))
    vectors[700:720] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2050, [0.0] * 24), (2100, [float("nan")] * 24), (2150, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        scores = units @ units[q]
        scores[q] = -2
        best = np.lexsort((np.arange(1500), -scores.round(12)))[:5]
        hits += len(set(best) & {i for i, _ in got[q]})
        assert all(abs(s - scores[i]) < 1e-12 for i, s in got[q])
    assert len(got) == 30 and hits >= 0.9 * 150
    assert [i for i, _ in got[50]] == [700, 701, 702, 703, 704]
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_packing_tries_stuck_sequences_again():
    lengths = [66, 22, 49, 45, 31, 45, 52, 33, 48, 26, 66, 21, 40, 39]
    assert len(set(Packer(lengths, 100).pack().tolist())) == 6


def test_odd_chat_records_give_nulls(spark):
    # Made up: records that no layout can read, and one with the fields of two.
    bad = ['{"prompt": 5, "completion": "x"}', '{"messages": [{"role": "user", "content": "x"}, 7]}', '{"messages": [{"role": ["user"], "content": "x"}]}',
           '{"prompt": {"a": 1}, "completion": "x"}', "[" * 100_000, '{"messages": ' + '[{"a": ' * 5_000 + "1" + "}]" * 5_000 + "}", "7", "", None]
    both = '{"messages": [{"role": "user", "content": "Hi."}], "prompt": "p", "completion": "c"}'
    got = chat.format_conversations(spark.createDataFrame(list(enumerate([both, *bad])), "id long, record string"), "id", "record").collect()
    found = {r.id: (r.layout, r.formatted) for r in got}
    assert found.pop(0) == ("messages", "### user: Hi.</turn>\n")
    assert len(found) == len(bad) and set(found.values()) == {(None, None)}
