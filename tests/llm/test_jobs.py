"""Columns of the document jobs against plain Python, over whole tables of random texts. All addresses and numbers are made up."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from encore.llm import jobs

PIECES = ["ann.lee@mail.example", "a@b", "x@y.z@w.v", "10.0.0.7", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (212) 555-0147",
          "+12", "+44 20 7946 0958 12345", "word", "Word", "so it goes", "#tag", "<b>", "é", " ", " ", "\n", "\n\n", "\t", "\x1f", " ", "", "."]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """The folder of a documents table, and its rows by id."""
    draw = random.Random(12)
    texts = [None, "", " ", "so it goes " * 200]
    texts += ["".join(draw.choice(PIECES) + draw.choice(("", " ", " ", "\n")) for _ in range(draw.choice((3, 30, 150)))) for _ in range(400)]
    rows = [(i, t, draw.choice(("a", "b", "b", "c", "\U0001f600", "～", None))) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    return folder, {i: (t or "", s) for i, t, s in rows}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def is_valid(kind, found):
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_equals_plain_patterns(spark, corpus):
    folder, docs = corpus
    got = {r.doc_id: r for r in jobs.personal_data_in_documents(spark, folder).collect()}
    assert got.keys() == docs.keys()
    for i, (text, _) in docs.items():
        spans = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if is_valid(k, m[0])]
        listed = [f"{k}:{s}:{e}" for k, s, e in spans]
        assert got[i].base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest(), text
        assert set(listed) <= set(got[i].spans.split(","))
        counts = Counter(k for k, _, _ in spans)
        assert (got[i].n_email, got[i].n_ip, got[i].n_card, got[i].n_phone) == tuple(counts[k] for k in PATTERNS)


def test_text_measures_equal_plain_counts(spark, corpus):
    folder, docs = corpus
    got = {r.doc_id: r for r in jobs.judged_documents(spark, folder).collect()}
    assert got.keys() == docs.keys()
    for i, (text, _) in docs.items():
        words, seen, repeated_lines = words_of(text), set(), 0
        for line in text.split("\n"):
            repeated_lines += bool(words_of(line)) and line in seen
            seen.add(line)
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {j + k for j, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (repeated_lines, len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_mix_shares_all_words_by_weight(spark, corpus):
    folder, docs = corpus
    got = {r.doc_id: r for r in jobs.mixed_documents(spark, folder).collect()}
    sizes, taken = Counter(), Counter()
    for i, (text, source) in docs.items():
        assert got[i].size == len(words_of(text)) and got[i].taken % max(1, got[i].size) == 0 and got[i].taken <= 3 * got[i].size
        sizes[source] += got[i].size
        taken[source] += got[i].taken
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, targets, left = {s: 1 + n % 3 for n, s in enumerate(order)}, {}, sum(sizes.values())
    while over := [s for s in order if s not in targets and left * weights[s] > 3 * sizes[s] * sum(w for o, w in weights.items() if o not in targets)]:
        targets |= {s: 3 * sizes[s] for s in over}
        left = sum(sizes.values()) - sum(targets.values())
    rest = sum(w for s, w in weights.items() if s not in targets)
    targets |= {s: left * w / rest for s, w in weights.items() if s not in targets}
    for i, (_, source) in docs.items():
        assert got[i].source_size == sizes[source] and got[i].target == pytest.approx(targets[source])
    longest = max(r.size for r in got.values())
    assert all(abs(taken[s] - t) <= max(0.02 * t, longest) for s, t in targets.items())


def test_shards_are_gapless_and_grow_by_moving_rows_into_the_new_one(spark, corpus):
    folder, docs = corpus
    got = jobs.sharded_documents(spark, folder).collect()
    assert sorted(r.doc_id for r in got) == sorted(docs)
    slots = {}
    for r in got:
        text = docs[r.doc_id][0].encode()
        assert (r.size, r.text_crc32, r.law) == (len(text) + 16, zlib.crc32(text), "key")
        assert 0 <= r.shard < 40 and r.grown_shard in (r.shard, 40)
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0 < sum(r.grown_shard == 40 for r in got) < len(got) / 10
    alone = jobs.assign_shards(spark.createDataFrame([(7,)], "doc_id long"), "doc_id", dict.fromkeys(range(40), 1.0)).select(F.col("shard")).first()
    assert alone.shard == next(r.shard for r in got if r.doc_id == 7)
