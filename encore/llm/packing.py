"""Packing tokenized documents into sequences of one length.

Texts are tokenized once, in the tasks; only piece lengths travel further.
Blocks of pieces are packed apart: each piece goes where it fits best, then a
local search moves or exchanges pieces between sequences that aren't full, each
time making full ones fuller, until emptied sequences disappear.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm.common import map_columns, saved

BLOCK_PIECES = 20_000
#: How the byte-level BPE vocabularies split a text before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The vocabulary's special token, which its rank file leaves out; its id follows the last rank.
END_OF_TEXT = "<|endoftext|>"


def token_encoder(ranks: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its 32-bit token ids.

    ``ranks`` is a file of byte-level BPE ranks: a base64 token and its id per
    line. Where a text spells out ``END_OF_TEXT``, that is one token. Texts with
    more white space in a row than this encoder can split (about a million characters) go to a slower
    one, which reads the same vocabulary from the ``.json`` file beside ``ranks``.
    """
    with open(ranks, "rb") as lines:
        tokens = {base64.b64decode(token): int(id_) for token, id_ in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={END_OF_TEXT: max(tokens.values()) + 1})
    slower = cache(lambda: Tokenizer.from_file(f"{os.path.splitext(ranks)[0]}.json"))

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(slower().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def tokenized_pieces(documents: DataFrame, id_col: str, text_col: str, ranks: str, length: int, end_id: int) -> DataFrame:
    """(``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``) of every document's ids, which end with ``end_id``."""

    def make():
        encode = token_encoder(ranks)

        def work(ids, texts):
            out = ([], [], [], [], [])
            for id_, text in zip(ids, texts):
                tokens = np.append(encode(text or ""), end_id).astype("<u4")
                n = len(tokens)
                cuts = [0, *range(n % length or length, n + 1, length)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    for column, value in zip(out, (id_, piece, start, stop - start, zlib.crc32(tokens[start:stop]))):
                        column.append(value)
            return out

        return work

    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_columns(rows, make, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


class Packer:
    """Bins of one capacity under best fit and a swap-based local search."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = np.asarray(lengths, np.int64), capacity
        self.bin = np.full(len(lengths), -1, np.int64)
        self.free = np.empty(0, np.int64)

    def best_fit(self) -> None:
        """Longest first, each into the fullest bin that has room."""
        free, by_free, open_ = [], [[] for _ in range(self.capacity + 1)], 0
        for i in np.argsort(-self.lengths, kind="stable").tolist():
            n = int(self.lengths[i])
            fitting = open_ >> n
            if fitting:
                room = n + (fitting & -fitting).bit_length() - 1
                b = by_free[room].pop()
                if not by_free[room]:
                    open_ ^= 1 << room
            else:
                room, b = self.capacity, len(free)
                free.append(room)
            free[b] = room - n
            by_free[room - n].append(b)
            open_ |= 1 << (room - n)
            self.bin[i] = b
        self.free = np.array(free, np.int64)

    def _shift(self, moves: list[tuple[int, int]]) -> None:
        for item, to in moves:
            self.free[self.bin[item]] += self.lengths[item]
            self.free[to] -= self.lengths[item]
            self.bin[item] = to

    def _improve(self, low: int, items: np.ndarray, others: np.ndarray) -> bool:
        """One move or exchange that takes length out of bin ``low`` into a fuller one; whether there was any."""
        fuller = (self.free <= self.free[low]) & (self.free > 0)
        fuller[low] = False
        rooms = np.flatnonzero(fuller)
        others = others[fuller[self.bin[others]]]
        room_of, length_of = self.free[self.bin[others]], self.lengths[others]
        singles = [((i,), int(self.lengths[i])) for i in items]
        pairs = [((i, j), int(self.lengths[i] + self.lengths[j])) for k, i in enumerate(items) for j in items[k + 1 :]]
        for out, total in singles:
            fits = rooms[self.free[rooms] >= total]
            if len(fits):
                self._shift([(i, fits[np.argmin(self.free[fits])]) for i in out])
                return True
        for out, total in singles + pairs:
            gain = total - length_of
            fits = np.flatnonzero((gain > 0) & (gain <= room_of))
            if len(fits):
                back = others[fits[np.argmin(room_of[fits] - gain[fits])]]
                to = self.bin[back]
                self._shift([(back, low), *((i, to) for i in out)])
                return True
        return False

    def search(self) -> None:
        """Empties the least full bins while the total length leaves room for fewer bins.

        Every step raises the sum of squared fills, so the search ends; it
        stops after a round over all bins in which no step was found.
        """
        least = -(-int(self.lengths.sum()) // self.capacity)
        stuck: set[int] = set()
        moved = False
        while np.count_nonzero(self.free < self.capacity) > least:
            under = [b for b in np.flatnonzero((self.free > 0) & (self.free < self.capacity)) if b not in stuck]
            if not under:
                if not moved:
                    break
                stuck, moved = set(), False
                continue
            low = max(under, key=lambda b: self.free[b])
            others = np.flatnonzero((self.free[self.bin] > 0) & (self.bin != low))
            if self._improve(low, np.flatnonzero(self.bin == low), others):
                moved = True
            else:
                stuck.add(low)

    def pack(self) -> np.ndarray:
        self.best_fit()
        self.search()
        return self.bin


def pack_sequences(
    documents: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", length: int = 2048, end_id: int = 0
) -> DataFrame:
    """One row per piece of a document, with the ``sequence_id`` and the ``offset`` where it is placed.

    ``ranks`` is the path, on every worker, of the vocabulary (see
    ``token_encoder``). A document's tokens are its text's ids and ``end_id``; a null text has
    ``end_id`` alone. Documents longer than ``length`` are cut into pieces of
    that length, of which the first may be shorter. Sequences are filled from
    offset 0 without gaps. Repeated rows are packed as documents of their own.
    """
    pieces = saved(tokenized_pieces(documents, id_col, text_col, ranks, length, end_id))
    blocks = -(-max(1, pieces.count()) // BLOCK_PIECES)
    blocked = pieces.withColumn("sequence_id", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks))).withColumn("offset", F.lit(0).cast("long"))

    def place(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["length", "doc_id", "piece", "ids_crc32"], ignore_index=True)
        bins = Packer(block["length"].tolist(), length).pack()
        block["sequence_id"] = block["sequence_id"] * 2**32 + bins
        block["offset"] = block.groupby("sequence_id")["length"].cumsum() - block["length"]
        return block

    return blocked.groupBy("sequence_id").applyInPandas(place, blocked.schema).withColumnRenamed("doc_id", id_col)
