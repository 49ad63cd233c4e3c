"""Toxicity of texts by a bidirectional gated recurrent network with attention pooling, trained and run in numpy.

A word enters the network by what the labelled texts say about it and about
its character trigrams. The network reads overlapping windows over the whole text,
and a text is as toxic as its most toxic window.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import map_columns

WINDOW, STRIDE = 64, 32  # words; every word but a text's first and last few is in two windows
HIDDEN = 8
_EDGE_SIGNS = b".,;:!?\"'()[]{}<>*_-#&$%|"
_KNOWN_WORDS = 500_000
_WORD_INPUTS = 3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "surrogatepass").split()


def _trigrams(word: bytes) -> list[bytes]:
    word = b"^%b$" % word
    return [word[i : i + 3] for i in range(len(word) - 2)]


def _leaning(clean: int, toxic: int, n_clean: int, n_toxic: int) -> float:
    """How surely an item's presence goes with toxic texts (or, below 0, with clean ones): the signed root of a likelihood ratio."""
    n, present = n_clean + n_toxic, clean + toxic
    cells = ((toxic, n_toxic * present), (clean, n_clean * present), (n_toxic - toxic, n_toxic * (n - present)), (n_clean - clean, n_clean * (n - present)))
    ratio = 2 * sum(seen * math.log(seen * n / expected) for seen, expected in cells if seen)
    return math.copysign(math.sqrt(max(0.0, ratio)), toxic * n_clean - clean * n_toxic)


class Evidence:
    """Inputs for words: how surely a word, and its trigrams at most and on average, go with toxic texts.

    Items that could lean that far by chance have no input, so most words of most texts have none.
    """

    def __init__(self, texts: Sequence[Sequence[bytes]], labels: Sequence[int], surely: float = 4.0):
        bare = [{w.strip(_EDGE_SIGNS) for w in words} for words in texts]
        self.words = self._strengths(bare, labels, surely)
        self.trigrams = self._strengths([{g for w in words for g in _trigrams(w)} for words in bare], labels, surely)
        self.forget()

    def forget(self) -> None:
        """Empties the memory of seen words; row 0 of the table is for all words without an input."""
        self.places: dict[bytes, int] = {}
        self.table = np.zeros((1, _WORD_INPUTS), np.float32)

    @staticmethod
    def _strengths(sets: Sequence[set[bytes]], labels: Sequence[int], surely: float) -> dict[bytes, float]:
        within = Counter(), Counter()
        for items, label in zip(sets, labels):
            within[label].update(items)
        n = len(labels) - sum(labels), sum(labels)
        leanings = {i: _leaning(within[0][i], within[1][i], *n) for i in within[0].keys() | within[1].keys()}
        return {i: max(-3.0, min(3.0, x / 3)) for i, x in leanings.items() if abs(x) >= surely}

    def _inputs(self, word: bytes) -> tuple[float, float, float] | None:
        word = word.strip(_EDGE_SIGNS)
        grams = self.trigrams.keys() & _trigrams(word)
        if not grams and word not in self.words:
            return None
        grams = [self.trigrams[g] for g in grams]
        return self.words.get(word, 0.0), max(grams, default=0.0), sum(grams) / max(1, len(word))

    def __call__(self, words: list[bytes]) -> np.ndarray:
        """One row of inputs per word."""
        if len(self.places) > _KNOWN_WORDS:
            self.forget()
        new = []
        for word in set(words).difference(self.places):
            found = self._inputs(word)
            self.places[word] = len(self.table) + len(new) if found else 0
            if found:
                new.append(found)
        if new:
            self.table = np.concatenate((self.table, np.array(new, np.float32)))
        return self.table[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))]


def windows(inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a text, padded to one length, and their true lengths. A text without words has one empty window."""
    starts = range(0, max(1, len(inputs) - WINDOW + STRIDE), STRIDE)
    padded = np.zeros((starts[-1] + WINDOW, inputs.shape[1]), np.float32)
    padded[: len(inputs)] = inputs[: len(padded)]
    view = np.lib.stride_tricks.sliding_window_view(padded, WINDOW, axis=0)[::STRIDE].transpose(0, 2, 1)
    return view, np.array([min(WINDOW, max(0, len(inputs) - s)) for s in starts])


class Network:
    """Two gated recurrent readers, one per direction, attention over their states, and a logistic output."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        shape = lambda *n: draw.normal(0, 1 / math.sqrt(n[0]), n).astype(np.float32)
        self.weights = {}
        for way in "fb":
            self.weights |= {f"in_{way}": shape(_WORD_INPUTS, 3 * HIDDEN), f"state_{way}": shape(HIDDEN, 3 * HIDDEN), f"bias_{way}": np.zeros(3 * HIDDEN, np.float32)}
        self.weights |= {"attend": shape(2 * HIDDEN, 1), "out": shape(2 * HIDDEN, 1), "base": np.full(1, -1.0, np.float32)}

    def _read(self, x: np.ndarray, mask: np.ndarray, way: str, steps: list | None) -> np.ndarray:
        """States of one direction, time first. ``steps`` collects what the backward pass needs."""
        given = x @ self.weights[f"in_{way}"] + self.weights[f"bias_{way}"]
        recurrent, h = self.weights[f"state_{way}"], np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(WINDOW) if way == "f" else reversed(range(WINDOW)):
            from_state = h @ recurrent
            gates = _sigmoid(given[t, :, : 2 * HIDDEN] + from_state[:, : 2 * HIDDEN])
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[t, :, 2 * HIDDEN :] + reset * from_state[:, 2 * HIDDEN :])
            if steps is not None:
                steps.append((t, h, keep, reset, new, from_state[:, 2 * HIDDEN :]))
            h = h + mask[t] * (1 - keep) * (new - h)
            states[t] = h
        return states

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = states @ self.weights["attend"] - 1e4 * (1 - mask)
        share = np.exp(scores - scores.max(axis=0)) * mask
        share /= np.maximum(share.sum(axis=0), 1e-9)
        return share, (share * states).sum(axis=0)

    def logits(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        x, mask = x.transpose(1, 0, 2), (np.arange(WINDOW)[:, None] < lengths)[..., None].astype(np.float32)
        states = np.concatenate([self._read(x, mask, way, None) for way in "fb"], axis=2)
        return (self._pool(states, mask)[1] @ self.weights["out"] + self.weights["base"])[:, 0]

    def gradients(self, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss over a batch of windows."""
        x, mask = x.transpose(1, 0, 2), (np.arange(WINDOW)[:, None] < lengths)[..., None].astype(np.float32)
        steps = {"f": [], "b": []}
        states = np.concatenate([self._read(x, mask, way, steps[way]) for way in "fb"], axis=2)
        share, pooled = self._pool(states, mask)
        w = self.weights
        error = ((_sigmoid(pooled @ w["out"] + w["base"])[:, 0] - labels) / len(labels))[:, None].astype(np.float32)
        found = {"out": pooled.T @ error, "base": error.sum(axis=0)}
        to_pooled = error @ w["out"].T
        to_share = (states * to_pooled).sum(axis=2, keepdims=True)
        to_score = share * (to_share - (share * to_share).sum(axis=0))
        found["attend"] = np.einsum("tbh,tbo->ho", states, to_score)
        to_states = share * to_pooled + to_score * w["attend"][:, 0]
        for way, part in (("f", slice(None, HIDDEN)), ("b", slice(HIDDEN, None))):
            recurrent, to_h = w[f"state_{way}"], np.zeros((x.shape[1], HIDDEN), np.float32)
            sums = {n: np.zeros_like(w[f"{n}_{way}"]) for n in ("in", "state", "bias")}
            for t, h, keep, reset, new, from_state in reversed(steps[way]):
                to_h = to_h + to_states[t, :, part]
                moved = mask[t] * to_h
                to_new = moved * (1 - keep) * (1 - new * new)
                to_keep = moved * (h - new) * keep * (1 - keep)
                to_reset = to_new * from_state * reset * (1 - reset)
                to_given = np.concatenate((to_keep, to_reset, to_new), axis=1)
                to_recurrent = np.concatenate((to_keep, to_reset, to_new * reset), axis=1)
                sums["in"] += x[t].T @ to_given
                sums["bias"] += to_given.sum(axis=0)
                sums["state"] += h.T @ to_recurrent
                to_h = to_h - moved * (1 - keep) + to_recurrent @ recurrent.T
            found |= {f"{n}_{way}": g for n, g in sums.items()}
        return found


class ToxicityModel:
    """Inputs and network, fitted to labelled texts."""

    def __init__(self, texts: Sequence[str | None], labels: Sequence[int], rounds: int = 2, passes: int = 10, seed: int = 3):
        words = [_words(t) for t in texts]
        self.evidence, self.network = Evidence(words, labels), Network(seed)
        if not words:
            return
        split = [windows(self.evidence(w)) for w in words]
        self.evidence.forget()
        x, lengths = np.concatenate([s[0] for s in split]), np.concatenate([s[1] for s in split])
        ends = np.cumsum([len(s[1]) for s in split])
        truth, draw = np.asarray(labels, np.float32), np.random.default_rng(seed)
        momentum = {n: (np.zeros_like(w), np.zeros_like(w)) for n, w in self.network.weights.items()}
        turn = 0
        for round_ in range(rounds):
            # A text is judged by its most toxic window, so that is the one to learn from.
            scores = x[..., 0].max(axis=1) if round_ == 0 else self._logits(x, lengths)
            chosen = np.array([b + scores[b:e].argmax() for b, e in zip(np.concatenate(([0], ends[:-1])), ends)])
            for _ in range(passes):
                for batch in np.array_split(draw.permutation(len(chosen)), -(-len(chosen) // (32 if len(chosen) < 1000 else 256))):
                    turn += 1
                    rows = chosen[batch]
                    for name, g in self.network.gradients(x[rows], lengths[rows], truth[batch]).items():
                        mean, square = momentum[name]
                        mean += 0.1 * (g - mean)
                        square += 0.01 * (g * g - square)
                        step = mean / (1 - 0.9**turn) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-6)
                        self.network.weights[name] -= 0.02 * step

    def _logits(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """One per window. Windows of one length in which no word has an input are all alike and read once."""
        blank = self.network.logits(np.zeros((WINDOW + 1, WINDOW, _WORD_INPUTS), np.float32), np.arange(WINDOW + 1))
        logits, rest = blank[lengths], np.flatnonzero(x.any(axis=(1, 2)))
        for i in range(0, len(rest), 2048):
            logits[rest[i : i + 2048]] = self.network.logits(x[rest[i : i + 2048]], lengths[rest[i : i + 2048]])
        return logits

    def scores(self, texts: Sequence[str | None]) -> list[float]:
        """The toxicity of each whole text, from 0 to 1."""
        split = [windows(self.evidence(_words(t))) for t in texts]
        logits = self._logits(np.concatenate([s[0] for s in split]), np.concatenate([s[1] for s in split]))
        starts = np.concatenate(([0], np.cumsum([len(s[1]) for s in split])[:-1]))
        return _sigmoid(np.maximum.reduceat(logits, starts).astype(np.float64)).tolist()


def train_toxicity(documents: DataFrame, labels: DataFrame, learn: Column, max_texts: int = 3000) -> ToxicityModel:
    """A model of ``labels.toxic`` from at most ``max_texts`` labelled documents, which the driver holds.

    ``learn`` marks the rows of ``labels`` to learn from; of these, the
    sample takes those whose ids have the smallest hashes, so reruns agree.
    """
    chosen = labels.where(learn & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = chosen.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_texts)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "toxic", "text").collect()
    return ToxicityModel([r.text for r in rows], [r.toxic for r in rows])


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id and ``score``. Null texts count as empty, and get the score of a text without words."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def make():
        return lambda ids, texts: (ids, shared.value.scores(texts))

    return map_columns(rows, make, f"id {kind}, score double").withColumnRenamed("id", id_col)
