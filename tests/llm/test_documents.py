"""Operators on documents against brute force, on small rows with nulls, empty and repeated texts."""

import random
import time
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from encore.llm.boilerplate import drop_boilerplate_lines, host_of, visible_lines
from encore.llm.components import connected_components
from encore.llm.mixing import mix_sources, repeat_documents, source_targets
from encore.llm.near_duplicates import near_duplicate_groups
from encore.llm.quality import TextMeasures, passing_documents, quality_cascade
from encore.llm.shards import assign_shards

COLUMNS = "doc_id long, text string, source string"


def words(draw, n):
    return [draw.choice("abcdefgh") * draw.randint(1, 3) + str(draw.randint(0, 400)) for _ in range(n)]


def documents(n=120, seed=1):
    """Made up: originals, copies with a few words changed, exact copies, and odd rows."""
    draw, rows = random.Random(seed), []
    while len(rows) < n:
        text = words(draw, draw.choice((3, 30, 80)))
        for _ in range(draw.choice((1, 1, 4))):
            copy = [w if draw.random() > 0.02 else "new" for w in text]
            rows.append((len(rows), " ".join(copy), draw.choice(("a", "b", None))))
    return [*rows, (n + 20, None, "a"), (n + 21, " \n ", "b"), (n + 22, rows[0][1].upper(), "a"), (None, rows[0][1], None)]


def shingles(text):
    found = (text or "").lower().split()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_match_all_pairs(spark):
    rows = documents()
    sets = {i: shingles(t) for i, t, _ in rows if i is not None}
    root = {i: i for i in sets}
    find = lambda x: x if root[x] == x else find(root[x])
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    got = near_duplicate_groups(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {i: (len(s), find(i)) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id or r.doc_id is None) for r in got)


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(1, 31)} | {(i, 100) for i in range(101, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_text_measures_by_hand():
    m = TextMeasures("a b c a b c x\n\na | d\na | d\n")
    assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == (13, 13, 2, 1, 12)
    assert TextMeasures(None).n_repeat_words == 0


def test_cascade_keeps_what_no_rule_rejects(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(1, good), (2, good.upper()), (3, "short"), (4, None), (5, "same old line\n" * 60), (1, good), (None, good)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("another column"))
    judged = quality_cascade(df, measures=("n_words",)).collect()
    assert Counter((r.doc_id, r.kept) for r in judged) == Counter({(1, True): 2, (2, False): 1, (3, False): 1, (4, False): 1, (5, False): 1, (None, True): 1})
    passed = passing_documents(df)
    assert passed.columns == df.columns and sorted(r.doc_id or 0 for r in passed.collect()) == [0, 1, 1]
    assert quality_cascade(df.limit(0)).count() == 0


def test_boilerplate_by_host(spark):
    rows = [(i, "h", f"Menu\nonly {i}\n  Menu ") for i in range(20)] + [(30, "h", "Menu"), (31, None, "Menu"), (32, "other", "Menu\nx"), (33, "h", None)]
    df = spark.createDataFrame(rows, "id long, host string, text string").withColumn("_lines", F.lit(1))
    got = {r.id: (r.text, r.dropped) for r in drop_boilerplate_lines(df, "host", "text", 0.5, 10, "dropped").collect()}
    assert all(got[i] == (f"only {i}", 2) for i in range(20))
    assert got[30] == ("Menu", 0) and got[31] == ("Menu", 0) and got[32] == ("Menu\nx", 0) and got[33] == (None, 0)
    assert drop_boilerplate_lines(df.limit(0), "host", "text").columns == df.columns


def test_boilerplate_of_small_hosts(spark):
    rows = [(i, f"host of {n}", f"only {i}" + "\nBuy now" * (i % 3 == 0) + "\nSaid twice" * (i < 2)) for n in (9, 24, 320) for i in range(n)]
    texts = [r.text for r in drop_boilerplate_lines(spark.createDataFrame(rows, "id long, host string, text string"), "host", "text").collect()]
    assert len(texts) == len(rows) and not any("Buy now" in t for t in texts)
    assert sum("Said twice" in t for t in texts) == 6


def test_one_ratio_for_hosts_of_any_size(spark):
    rows = [(i, f"host of {n}", f"only {i}" + "\nOn a twentieth" * (i % 20 == 0) + "\nOn a fifth" * (i % 5 == 0)) for n in (60, 100, 1000) for i in range(n)]
    texts = [r.text for r in drop_boilerplate_lines(spark.createDataFrame(rows, "id long, host string, text string"), "host", "text").collect()]
    assert sum("twentieth" in t for t in texts) == 58 and not any("fifth" in t for t in texts)


@pytest.mark.parametrize("part", [" ", "<!--", "<", "<script ", "<p ", "\n ", "</script "])
def test_pages_of_one_repeated_part_take_little_time(spark, part):
    html = f"<p>a</p>{part * (1_000_000 // len(part))}<p>b</p>"
    started = time.monotonic()
    lines = spark.createDataFrame([(html,)], "h string").select(visible_lines(F.col("h"))).first()[0]
    assert lines.startswith("a") and time.monotonic() - started < 15


def test_lines_and_host_of_a_page(spark):
    html = "<head><title>T &amp; U</title><script>x<1</script></head><p>one<b>two</b></p><!-- no --><div>three<br>four</div>"
    row = spark.createDataFrame([(html, "HTTPS://me@Www.Example.org:80/a?b")], "h string, u string").select(visible_lines(F.col("h")), host_of(F.col("u"))).first()
    assert tuple(row) == ("T & U\nonetwo\nthree\nfour", "www.example.org")


def test_shards_move_keys_only_to_the_new_one(spark):
    df = spark.range(4000).select(F.col("id").alias("key"), F.lit("x").alias("slot"))
    df = df.union(df.where("key < 50"))
    got = assign_shards(df, "key", {0: 1.0, 1: 1.0, 2: 2.0}, added=(3, 1.0)).collect()
    assert len(got) == 4050 and all(r.grown_shard in (r.shard, 3) for r in got)
    assert 700 < sum(r.grown_shard == 3 for r in got) < 920
    sizes = Counter(r.shard for r in got)
    assert abs(sizes[2] - 2025) < 150
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(4)
    rows = [(i, " ".join(["w"] * draw.randint(0, 90)), "abc"[i % 3] if i % 50 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, COLUMNS)
    got = mix_sources(df).collect()
    assert len(got) == 3000 and sorted(map(tuple, mix_sources(df.repartition(5)).collect())) == sorted(map(tuple, got))
    taken, targets = Counter(), {}
    for r in got:
        assert r.copies <= 3
        taken[r.source_size] += r.copies * r.size
        targets[r.source_size] = r.target
    assert len(targets) == 4 and all(abs(taken[s] - t) <= 0.01 * t + 20 for s, t in targets.items())
    assert sum(1 for _ in repeat_documents(df).collect()) == sum(r.copies for r in got)
    assert mix_sources(df.limit(0)).count() == 0


def test_targets_stop_at_the_cap(spark):
    def targets(sizes, weights):
        sources = spark.createDataFrame(list(enumerate(sizes)), "place long, source_size long")
        return [r.target for r in source_targets(sources, weights, 3).orderBy("place").collect()]

    assert targets([10, 100, 0], [3, 1, 1]) == pytest.approx([30, 80, 0])
    assert targets([0, 0], [1]) == [0, 0]
    draw = random.Random(8)
    sizes = [draw.choice((0, 1, 30, 2000)) * draw.randint(1, 9) for _ in range(300)]
    got, weights = targets(sizes, [1, 2, 3]), [1 + i % 3 for i in range(300)]
    assert sum(got) == pytest.approx(sum(sizes))
    levels = [t / w for t, s, w in zip(got, sizes, weights) if t < 3 * s * (1 - 1e-12)]
    assert levels == pytest.approx([max(levels)] * len(levels)) and all(t <= 3 * s for t, s in zip(got, sizes))
    assert all(3 * s / w <= max(levels) * (1 + 1e-12) for t, s, w in zip(got, sizes, weights) if t >= 3 * s * (1 - 1e-12))


def test_more_sources_than_one_machine_would_list(spark):
    many = spark.range(150_000).select(
        F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("site"), "id")).alias("source"))
    got = mix_sources(many).agg(F.count("*").alias("n"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.countDistinct("target").alias("targets")).first()
    assert got.n == 150_000 and abs(got.taken - 450_000) < 4500 and got.targets == 3


def test_few_links_take_few_tasks_whatever_the_session_shuffles_into(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        groups = connected_components(spark.createDataFrame([(1, 2), (3, 2), (4, 3), (9, 8)], "a long, b long"))
        assert sorted(map(tuple, groups.collect())) == [(2, 1), (3, 1), (4, 1), (9, 8)]
        assert groups.rdd.getNumPartitions() == 1
    finally:
        spark.conf.set(setting, before)
