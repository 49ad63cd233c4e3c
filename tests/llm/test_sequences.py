"""Repetition search, inner-product search and conversation repair against brute force, on small rows made up here."""

import hashlib
import random
import re
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from encore.llm.impact_index import highest_products, whole_numbers
from encore.llm.jobs import repaired_digests, repetition_digests
from encore.llm.repetitions import find_repetitions, runs_of_words
from encore.llm.turn_repair import SuffixAutomaton, repair_conversations


def runs_by_hand(words, min_length, repeats):
    """All runs, found by walking through the text once per period."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = None
        for i in range(len(words) - period + 1):
            equal = i < len(words) - period and words[i] == words[i + period]
            if equal and start is None:
                start = i
            if not equal and start is not None:
                if i + period - start >= max(min_length, repeats * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def looping_text(draw):
    words = [str(draw.randrange(draw.choice((1, 2, 3, 30)))) for _ in range(draw.choice((0, 1, 7, 40, 150)))]
    for _ in range(draw.randint(0, 2)):
        at, period = draw.randint(0, len(words)), draw.randint(1, 12)
        words[at:at] = (words[:period] or ["x"]) * draw.randint(2, 9)
    return words


@pytest.mark.parametrize("min_length, repeats", [(6, 4), (2, 2), (9, 3)])
def test_runs_match_a_walk_through_each_text(min_length, repeats):
    draw = random.Random(repeats)
    for _ in range(60):
        texts = [looping_text(draw) for _ in range(draw.randint(0, 9))]
        assert runs_of_words(texts, min_length, repeats) == [runs_by_hand(w, min_length, repeats) for w in texts]


def test_a_very_long_text_of_one_word():
    assert runs_of_words([["a"] * 300_000], 6, 4) == [[(0, 300_000, 1)]]


def test_repetition_digests(spark):
    rows = [(1, "x a b a b a b a\tb y"), (2, None), (3, " "), (4, "no repeats here"), (1, "a a a a a a b"), (None, "q")]
    got = repetition_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    loops = (1, 1, 8, 2, 4000, sha("1,8,2\n"), sha("x a b y"))
    assert {tuple(r)[1:] for r in got if r.doc_id == 1} == {loops, (1, 0, 6, 1, 6000, sha("0,6,1\n"), sha("a b"))}
    assert {r.doc_id: tuple(r)[1:] for r in got if r.doc_id != 1} == {
        i: (0, None, None, None, None, sha(""), sha(text)) for i, text in ((2, ""), (3, ""), (4, "no repeats here"), (None, "q"))}


def test_the_longest_run_is_the_one_with_most_repeats(spark):
    text = "c d e " * 5 + "| " + "a b " * 6 + "| " + "f g " * 6
    row = repetition_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 16, 12, 2, 6000)


def test_repetitions_keep_rows_of_odd_tables(spark):
    rows = spark.createDataFrame([("a", None, 1, 2), (None, "z", 3, 4)], "name string, body string, runs int, n_words int")
    assert [tuple(r) for r in find_repetitions(rows, "name", "body").orderBy("n_words").collect()] == [("a", 0, [], ""), (None, 1, [], "z")]
    assert find_repetitions(rows.limit(0), "name", "body").count() == 0


def test_highest_products_match_all_products(spark):
    draw = random.Random(5)
    rows = [(i, [draw.randint(-9, 9) for _ in range(6)]) for i in range(700)]
    rows += [(i + 1000, v) for i, v in rows[:40]] + [(5000, None), (5020, []), (5040, [1, None, 2, 3, 4, 5]), (None, [1] * 6), (5060, [0] * 6), (5080, [2, 3])]
    table = spark.createDataFrame([(i, v, 0, 0) for i, v in rows], "vec_id long, vector array<int>, score int, pack int").repartition(4)
    got = {}
    for r in highest_products(table, F.col("vec_id") % 20 == 0, k=7).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    usable = {i: v for i, v in rows if i is not None and v and None not in v}
    for i, v in usable.items():
        if i % 20 == 0:
            scores = [(-sum(a * b for a, b in zip(v, w)), j) for j, w in usable.items() if j != i and len(w) == len(v)]
            assert got.pop(i, {}) == {rank: (j, -s) for rank, (s, j) in enumerate(sorted(scores)[:7], 1)}
    assert got == {}
    assert highest_products(table.limit(0), F.lit(True)).count() == 0


def test_whole_numbers(spark):
    rows = spark.createDataFrame([([0.5, -0.01],), ([1.0, float("nan")],), ([None, 1.0],), (None,), ([float("inf")],)], "v array<float>")
    assert [r[0] for r in rows.select(whole_numbers(F.col("v"), 64)).collect()] == [[32, -1], None, None, None, None]


def cheapest_by_hand(signature):
    """The cheapest edits of all with up to three inserted turns."""
    best = None
    for inserts in range(4):
        n = len(signature) + inserts
        for places in combinations(range(n), inserts):
            options, turns = [], iter(signature)
            for i in range(n):
                if i in places:
                    options.append([("I", "u", 3), ("I", "a", 3)])
                    continue
                turn = next(turns)
                late = 3 * turn.isupper()
                kept = [("K", turn.lower(), late), ("R", "u", 3 + late), ("R", "a", 3 + late)]
                options.append([("D", "", 4), *(kept if turn != "-" else [])])
            for edits in product(*options):
                if re.fullmatch("(s?(ua)+)?", "".join(e[1] for e in edits)):
                    found = sum(e[2] for e in edits), "".join(e[0] for e in edits)
                    best = min(best or found, found)
    return best


def test_repairs_match_all_possible_edits():
    signatures = ["".join(s) for n in range(4) for s in product("suaoUA-", repeat=n)]
    automaton = SuffixAutomaton()
    for end in sorted(s[::-1] for s in random.Random(2).sample(signatures, 150)):
        assert automaton.repair(end)[:2] == cheapest_by_hand(end[::-1]), end[::-1]


def test_conversation_faults_and_repairs(spark):
    # Made up: chats with faults of every kind.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 4, "user", "Are you there"), (1, 5, "assistant", "Yes."),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 1, "assistant", " \n"),
        (3, None, None, None), (4, 7, "tool", "42."), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me! \t"),
    ]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "conv_id long, turn int, role string, text string, t string, fault string").repartition(3)
    got = {r.conv_id: r for r in repair_conversations(table).collect()}
    facts = {i: tuple(r)[1:8] for i, r in got.items()}
    assert facts[1] == (2, 0, 0, 1, 1, 4, "KKDK")
    assert facts[2] == (0, 1, 1, 0, 1, 11, "KDDI") and [tuple(t) for t in got[2].turns] == [("user", "Hi."), ("assistant", "")]
    assert facts[3] == (0, 1, 0, 0, 0, 4, "D") and got[3].turns == []
    assert facts[4] == (0, 0, 0, 0, 0, 4, "D")
    assert facts[None] == (0, 0, 0, 0, 0, 0, "KK") and [tuple(t) for t in got[None].turns] == [("user", "Who?"), ("assistant", "Me! \t")]
    assert repair_conversations(table.limit(0)).count() == 0
    digest = {r.conv_id: r.repaired_sha256 for r in repaired_digests(table).collect()}
    assert digest[None] == hashlib.sha256("user:Who?\nassistant:Me! \t".encode()).hexdigest()
