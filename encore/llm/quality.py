"""Quality rules applied as a cascade: the rule that rejects most for its cost comes first, and a rejected text meets no further rule."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import ROWS_AT_ONCE, import_on_workers, map_columns

_WHITE = " \t\n\x0b\x0c\r"


class TextMeasures:
    """Counts over one text, each made when first asked for. Words are runs of characters other than ASCII white space."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, _WHITE))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, "#*$%&|<>"))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(_WHITE)]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in a three-word window found at least twice."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        times = Counter(windows)
        covered, end = 0, 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                covered += i + 3 - max(i, end)
                end = i + 3
        return covered

    @cached_property
    def upper_share(self) -> float:
        """Upper-case characters among those that have case."""
        upper = sum(map(str.isupper, self.text))
        return upper / max(1, upper + sum(map(str.islower, self.text)))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextMeasures], bool]


#: The first two are a text's base requirements; the others find shouting, markup debris and pages of repeated lines.
DEFAULT_RULES = (
    Rule("few_words", lambda m: m.n_words < 50),
    Rule("repeated_windows", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > len(m.lines)),
    Rule("long_words", lambda m: m.word_chars > 25 * m.n_words),
    Rule("shouting", lambda m: m.upper_share > 0.6),
)


def cascade_order(texts: Sequence[str | None], rules: Sequence[Rule]) -> list[Rule]:
    """``rules``, most rejections per second first, as measured one by one on sample texts.

    Ties, rules that reject nothing among them, go by cost and then by name.
    """
    rates = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sum(rule.rejects(TextMeasures(t)) for t in texts)
        cost = time.perf_counter() - began
        rates[rule.name] = (-rejected / max(cost, 1e-9), cost, rule.name)
    return sorted(rules, key=lambda r: rates[r.name])


def _ordered(documents: DataFrame, text_col: str, rules: Sequence[Rule], sample_rows: int) -> list[Rule]:
    """The cascade for a table, from every fourth text or so of its first partitions."""
    thinned = documents.select(F.col(text_col).alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(4)) == 0)
    return cascade_order([r.text for r in thinned.limit(sample_rows).collect()], rules)


def passing_documents(documents: DataFrame, text_col: str = "text", rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = 1000) -> DataFrame:
    """The rows of ``documents`` that no rule rejects, all columns as they were; see ``quality_cascade``. Nothing is shuffled."""
    ordered, place = _ordered(documents, text_col, rules, sample_rows), documents.columns.index(text_col)

    import_on_workers(documents.sparkSession)

    def passes(text: str | None) -> bool:
        measures = TextMeasures(text)
        return not any(rule.rejects(measures) for rule in ordered)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                yield part.filter(pa.array([passes(t) for t in part.column(place).to_pylist()], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


def quality_cascade(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Sequence[Rule] = DEFAULT_RULES,
    measures: Sequence[str] = (),
    sample_rows: int = 1000,
) -> DataFrame:
    """Per document: its id, the chosen ``measures`` of its whole text, ``rejected_by`` and ``kept``.

    The order of the rules is set once, on at most ``sample_rows`` texts from
    the first partitions of the table, so its cost doesn't grow with the
    table. It decides only how soon a bad text is given up and which of the
    rules that apply is named in ``rejected_by``: ``kept`` is true where no
    rule applies, in any order. A null text counts as empty. Repeated rows
    and rows without an id are judged like all others.
    """
    documents = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ordered = _ordered(documents, "text", rules, sample_rows)

    def make():
        def work(ids, texts):
            out = [ids, *([] for _ in measures), [], []]
            for text in texts:
                m = TextMeasures(text)
                found = next((r.name for r in ordered if r.rejects(m)), None)
                for column, value in zip(out[1:], (*(getattr(m, n) for n in measures), found, found is None)):
                    column.append(value)
            return out

        return work

    kind = documents.schema["doc_id"].dataType.simpleString()
    counted = "".join(f"{n} long, " for n in measures)
    return map_columns(documents, make, f"doc_id {kind}, {counted}rejected_by string, kept boolean").withColumnRenamed("doc_id", id_col)
