"""Stretches of words that repeat over and over, and texts without the repeats."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import map_columns
from encore.llm.recompression import RunLengthGrammar

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _candidates(words: np.ndarray, text_starts: np.ndarray, lengths: np.ndarray, min_length: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) pairs that include one of every run, for texts in ascending order of length.

    In a run of period q, places q apart are equal from its start to q words before its end. That is
    (repeats - 1) * q places at least, so every run contains a point of the grid with that spacing,
    and at least one of the point's neighbours agrees as well.
    """
    found = []
    for period in range(1, int(lengths.max(initial=0)) // repeats + 1):
        first = np.searchsorted(lengths, max(min_length, repeats * period))
        if first == len(lengths):
            break
        here, there = words[text_starts[first] : -period], words[text_starts[first] + period :]
        step = (repeats - 1) * period
        at = np.flatnonzero(here[::step] == there[::step]) * step
        if len(at):
            if repeats * period > 2:
                after = np.minimum(at + 1, len(here) - 1)
                at = at[(here[after] == there[after]) | (here[at - 1] == there[at - 1])]
            found.append((at + text_starts[first], np.full(len(at), period)))
    places, periods = zip(*found) if found else ((np.empty(0, np.int64),), (np.empty(0, np.int64),))
    return np.concatenate(places), np.concatenate(periods)


def runs_of_words(texts: list[list[str]], min_length: int, repeats: int) -> list[list[tuple[int, int, int]]]:
    """The (start, length, period) of every run of each text, by start, then period."""
    order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
    numbers, words, text_starts = {}, [-1], []
    for place, i in enumerate(order):
        text_starts.append(len(words))
        words += [numbers.setdefault(w, len(numbers)) for w in texts[i]]
        words.append(-2 - place)
    words, text_starts = np.array(words, np.int64), np.array(text_starts, np.int64)
    lengths = np.array([len(texts[i]) for i in order], np.int64)
    places, periods = _candidates(words, text_starts, lengths, min_length, repeats)
    own = np.searchsorted(text_starts, places, "right") == np.searchsorted(text_starts, places + periods, "right")
    places, periods = places[own], periods[own]
    runs = [[] for _ in texts]
    if not len(places):
        return runs
    grammar, last = RunLengthGrammar(words), len(words) - 1
    ends = places + periods + grammar.agreement(places, places + periods)
    starts = places + 1 - grammar.mirrored().agreement(last - places, last - places - periods)
    long = ends - starts >= np.maximum(min_length, repeats * periods)
    # A stretch that repeats with several periods does so with the smallest one, which divides the others.
    found = np.stack((starts[long], ends[long], periods[long]))
    found = found[:, np.lexsort(found[::-1])]
    found = found[:, np.append(True, (found[:2, 1:] != found[:2, :-1]).any(axis=0))[: found.shape[1]]]
    for start, end, period in sorted(zip(*found.tolist()), key=lambda r: (r[0], r[2])):
        text = int(np.searchsorted(text_starts, start, "right")) - 1
        runs[order[text]].append((start - int(text_starts[text]), end - start, period))
    return runs


def _collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by one space, without those that a run repeats."""
    dropped = bytearray(len(words))
    for start, length, period in runs:
        dropped[start + period : start + length] = b"\1" * (length - period)
    return " ".join(w for w, out in zip(words, dropped) if not out) if runs else " ".join(words)


def find_repetitions(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 6, repeats: int = 4) -> DataFrame:
    """(``id_col``, ``n_words``, ``runs``, ``collapsed``): the periodic runs of words of every text, and the text without repeats.

    A run is a stretch of at least ``min_length`` words and ``repeats`` times
    its smallest period (2 or more), in which words one period apart are equal
    and which no neighbouring word extends. ``runs`` holds the ``start`` (word number,
    from 0), ``length`` and ``period`` of each, by start, then period.
    ``collapsed`` joins by single spaces the words that are in no run
    or among the first ``period`` words of each run they are in.

    Words are parted by ASCII white space. A null text has no words. Every
    row gives one row; null and repeated ids are kept as they are.
    """

    def make() -> Callable[..., list[list]]:
        def work(ids: list, texts: list[str | None]) -> list[list]:
            words = [WORD.findall(text or "") for text in texts]
            runs = runs_of_words(words, min_length, repeats)
            named = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs]
            return [ids, [len(w) for w in words], named, [_collapsed(w, r) for w, r in zip(words, runs)]]

        return work

    kind = documents.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return map_columns(documents.select(F.col(id_col), F.col(text_col)), make, schema)
