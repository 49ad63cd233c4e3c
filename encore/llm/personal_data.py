"""Personal data in texts: fixed patterns, and further mentions of what they found.

Patterns find well-formed addresses and numbers. A skip-chain conditional random
field then labels other mentions in the same text, such as a phone number
written another way or the name part of an e-mail address: neighbouring mentions
share a potential, and so do distant ones with similar content, so that loopy
message passing carries a label from a found entity to its repeats.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache


import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import map_columns

KINDS = ("email", "ip", "card", "phone")
#: Kinds of the mentions that the field adds, by label; label 0 is no personal data.
ADDED = (None, "name", "number")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A run of digits that fails from its start fails from all its digits, so only starts are tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"\(?[0-9][\x20().0-9-]{5,28}[0-9]")
_NAME_PARTS = re.compile(r"[A-Za-z]{4,}")
_NOT_DIGITS = re.compile(r"[^0-9]+")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, @ and domain, found from each @ in linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind that pass its test, by kind and start."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _NOT_DIGITS.sub("", m[0])
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]


@dataclass
class Mention:
    """A node of the field. ``key`` is what similar mentions share; ``label`` is known for pattern matches only."""

    start: int
    end: int
    key: str
    label: int | None
    text: str


def _number_key(text: str) -> str:
    """The last seven digits, which a number keeps however its prefix is written."""
    return _NOT_DIGITS.sub("", text)[-7:]


def find_mentions(text: str, found: list[Span]) -> list[Mention]:
    """Pattern matches, and the places that may repeat one: numbers of seven digits or more, and words of found addresses."""
    mentions, names, taken = [], set(), sorted((s, e) for _, s, e in found)
    for kind, start, end in found:
        part = text[start:end]
        if kind == "email":
            keys = {w.lower() for w in _NAME_PARTS.findall(part.split("@")[0])} or {part.lower()}
            names |= keys
            mentions += [Mention(start, end, k, 1, part) for k in sorted(keys)]
        else:
            mentions.append(Mention(start, end, _number_key(part), 2, part))
    others = [(m.span(), _number_key(m[0])) for m in _NUMBER.finditer(text)]
    if names:
        word = re.compile(r"(?<![^\W\d_])(?:" + "|".join(map(re.escape, sorted(names, key=len, reverse=True))) + r")(?![^\W\d_])", re.I)
        others += [(m.span(), m[0].lower()) for m in word.finditer(text)]
    at = 0
    for (start, end), key in sorted(others):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if len(key) >= 4 and (at == len(taken) or taken[at][0] >= end):
            mentions.append(Mention(start, end, key, None, text[start:end]))
    return sorted(mentions, key=lambda m: (m.start, m.end, m.key))


def _features(m: Mention) -> list[float]:
    digits = sum(map(str.isdigit, m.text))
    return [1.0, digits >= 7, 9 <= digits <= 15, digits > 15, digits == 0, m.text[:1].isupper(), "@" in m.text, " " in m.text or "-" in m.text]


def _edges(mentions: list[Mention]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of mentions, and whether each is a skip edge: to the next one with the same key, however far; else to the next one nearby."""
    last, pairs, skips = {}, [], []
    for i, m in enumerate(mentions):
        if m.key in last:
            pairs.append((last[m.key], i)), skips.append(1)
        elif i and m.start - mentions[i - 1].end < 20:
            pairs.append((i - 1, i)), skips.append(0)
        last[m.key] = i
    return np.array(pairs, np.int64).reshape(-1, 2), np.array(skips, np.int64)


@dataclass(frozen=True)
class SkipChainField:
    """Weights of single mentions by label, and of equal labels on chain and skip edges."""

    single: np.ndarray
    agree: np.ndarray

    def label(self, mentions: list[Mention], turns: int = 30) -> np.ndarray:
        """The likeliest label of each mention by loopy belief propagation, known labels held fixed."""
        own = np.array([_features(m) for m in mentions]) @ self.single.T
        for i, m in enumerate(mentions):
            if m.label is not None:
                own[i] = -50.0
                own[i, m.label] = 0.0
        pairs, skips = _edges(mentions)
        if not len(pairs):
            return own.argmax(axis=1)
        source, target = np.concatenate((pairs, pairs[:, ::-1])).T
        back = np.roll(np.arange(len(source)), len(pairs))
        bonus = np.exp(self.agree[np.concatenate((skips, skips))])[:, None] - 1
        sent = np.zeros((len(source), own.shape[1]))
        for _ in range(turns):
            belief = own.copy()
            np.add.at(belief, target, sent)
            given = np.exp((given := belief[source] - sent[back]) - given.max(axis=1, keepdims=True))
            new = np.log(given.sum(axis=1, keepdims=True) + bonus * given)
            new -= new.max(axis=1, keepdims=True)
            change, sent = np.abs(new - sent).max(), 0.5 * (new + sent)
            if change < 1e-3:
                break
        belief = own.copy()
        np.add.at(belief, target, sent)
        return belief.argmax(axis=1)


def _practice_text(draw: random.Random) -> tuple[str, list[tuple[str, int]]]:
    """An invented text with entities, their repeats in other forms, and numbers and words that are neither."""
    letters = lambda n: "".join(draw.choices("abcdefghijklmnoprstuvw", k=n))
    digits = lambda n: "".join(draw.choices("0123456789", k=n))
    name, area, line = letters(draw.randint(4, 8)), digits(3), digits(4)
    parts = [(f"{name}.{digits(2)}@{letters(5)}.example", 1), (f"+1 ({area}) 555-{line}", 2)]
    parts += [(draw.choice((name, name.title())), 1), (draw.choice((f"{area}-555-{line}", f"({area}) 555 {line}", f"1{area}555{line}")), 2)]
    parts += [(digits(draw.randint(7, 18)), 0), (f"{digits(4)}-{digits(4)}", 0), (f"{digits(3)} {digits(3)} {digits(4)}", 0)]
    parts = draw.sample(parts, draw.randint(3, len(parts)))
    filler = lambda: " ".join(letters(draw.randint(2, 9)) for _ in range(draw.randint(1, 12)))
    return "".join(f"{filler()} {p} " for p, _ in parts) + filler(), parts


@cache
def trained_field(texts: int = 600, steps: int = 400, seed: int = 7) -> SkipChainField:
    """A field fitted by pseudo-likelihood to invented texts, in which every repeat's label is known."""
    draw, rows, answers = random.Random(seed), [], []
    for _ in range(texts):
        text, parts = _practice_text(draw)
        mentions = find_mentions(text, pattern_spans(text))
        truth = [next((label for p, label in parts if m.text.strip() in p or p in m.text), 0) for m in mentions]
        pairs, skips = _edges(mentions)
        near = np.zeros((len(mentions), 2, len(ADDED)))
        for (a, b), skip in zip(pairs, skips):
            near[a, skip, truth[b]] += 1
            near[b, skip, truth[a]] += 1
        for i, m in enumerate(mentions):
            if m.label is None:
                rows.append((_features(m), near[i]))
                answers.append(truth[i])
    own, near = np.array([r[0] for r in rows], float), np.array([r[1] for r in rows])
    right = np.eye(len(ADDED))[answers]
    single, agree = np.zeros((len(ADDED), own.shape[1])), np.zeros(2)
    for _ in range(steps):
        scores = own @ single.T + np.einsum("ise,s->ie", near, agree)
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = right - chance / chance.sum(axis=1, keepdims=True)
        single += error.T @ own / len(own) - 1e-3 * single
        agree += np.einsum("ie,ise->s", error, near) / len(own) - 1e-3 * agree
    return SkipChainField(single, np.maximum(agree, 0))


def linked_spans(text: str, found: list[Span], model: SkipChainField) -> list[Span]:
    """Mentions outside ``found`` that the field labels as personal data. A text without matches has nothing to link to."""
    if not found:
        return []
    mentions = find_mentions(text, found)
    if all(m.label is not None for m in mentions):
        return []
    labels = model.label(mentions)
    return sorted((ADDED[k], m.start, m.end) for m, k in zip(mentions, labels) if k and m.label is None)


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id and ``spans``, an array of (``kind``, ``start``, ``end``) over its whole text.

    Pattern matches come first, by kind in the order of ``KINDS`` and start;
    then the added mentions, of kinds ``name`` and ``number``. Positions are
    code points, ends exclusive. A null text has no spans. Every row is read
    by itself, so repeated rows and null ids need no special care.
    """
    model = trained_field()

    def make():
        def work(ids, texts):
            spans = []
            for text in texts:
                found = pattern_spans(text or "")
                spans.append([{"kind": k, "start": s, "end": e} for k, s, e in found + linked_spans(text or "", found, model)])
            return ids, spans

        return work

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_columns(rows, make, f"id {kind}, spans array<struct<kind: string, start: long, end: long>>").withColumnRenamed("id", id_col)


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in angle brackets; of overlapping ones, the first and longest."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
            at = end
    return "".join(out) + text[at:]
