"""What the corpus stages leave of texts that repeat each other in part."""

import random

from corpus_pipeline import drop_repeated_lines, keep_one_of_each_group

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def line(seed, words=12):
    """A line of made-up words that no other seed gives."""
    draw = random.Random(str(seed))
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=7)) for _ in range(words))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, len(text)) for i, text, source in rows], COLUMNS).repartition(3)


def test_near_copies_do_not_make_their_text_boilerplate(spark):
    shared = [line(f"shared {k}") for k in range(20)]
    copies = [(i, "\n".join([*shared, line(f"edited {i}")]), "a") for i in range(30)]
    copies += [(i, "\n".join(shared), "a") for i in range(30, 35)]
    others = [(i, "\n".join(["Share this page", *(line(f"{i} {k}") for k in range(5))]), "a") for i in range(100, 160)]
    stripped = drop_repeated_lines(spark, documents(spark, copies + others), "")
    left = {r.doc_id: r.text for r in keep_one_of_each_group(spark, stripped, "").collect()}
    assert left == {0: copies[0][1]} | {i: text.removeprefix("Share this page\n") for i, text, _ in others}


def test_long_passages_stay_once(spark):
    passage, other = line("passage", 60), line("other passage", 55)
    rows = [(i, "\n".join([line(f"{i} a", 40), passage, line(f"{i} b", 40)]), f"source {i % 20}") for i in range(40)]
    rows += [(50, f"{passage}\n{other}", None), (51, f"{other}\n{line('last', 70)}", "a"), (7, f"{other}\n{line('least', 80)}", "b")]
    rows += [(i, f"{line(i, 30)}\nNo source, one footer", None) for i in range(100, 120)]
    left = {(r.doc_id, r.source): r.text for r in drop_repeated_lines(spark, documents(spark, rows), "").collect()}
    assert [k for k, text in left.items() if passage in text] == [(0, "source 0")]
    assert [k for k, text in left.items() if other in text] == [(7, "b")]
    assert (50, None) not in left and len(left) == len(rows) - 1
    assert left[1, "source 1"] == f"{line('1 a', 40)}\n{line('1 b', 40)}"
    assert all(left[i, None] == line(i, 30) for i in range(100, 120))


def test_rows_that_share_an_id_are_judged_apart(spark):
    copied, clean, unnamed = (line(k, 90) for k in ("copied", "clean", "unnamed"))
    rows = [(1, copied, "a"), (2, copied, "a"), (2, clean, "a"), (3, clean, "b"), (3, clean, "b"), (None, unnamed, "a"), (None, unnamed, "b")]
    left = keep_one_of_each_group(spark, documents(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, unnamed), (1, copied), (2, clean)]
