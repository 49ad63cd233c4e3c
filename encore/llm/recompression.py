"""A run-length grammar of many sequences at once, built by recompression, that tells how far two places agree.

Rounds of block and pair compression shorten the sequences until each is one
symbol: a block of one repeated symbol becomes a symbol, then symbols are
dealt into a left and a right class and every left-right pair becomes a symbol.
What a place is merged with depends on its neighbours alone, so equal stretches
are compressed alike but for their ends. Two places are therefore compared by
climbing while they agree and descending to the first difference, with one
step per round, however long they agree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Level:
    """One round's sequence. ``steps`` leads from a symbol to the next one that starts a symbol of the round above:
    to the end of its block, or over a symbol that can only end a pair. ``parents`` and ``children`` link to
    the round above, each symbol of which starts at its child."""

    symbols: np.ndarray
    steps: np.ndarray
    parents: np.ndarray | None = None
    children: np.ndarray | None = None
    blocks: bool = False

    def mirrored(self) -> Level:
        """The same round, read from the end."""
        n = len(self.symbols)
        if self.parents is None:
            return Level(self.symbols[::-1], self.steps[::-1])
        last = np.append(self.children[1:], n) - 1
        if self.blocks:
            steps = np.arange(n) - self.children[self.parents] + 1
        else:
            steps = 1 - self.steps
        return Level(self.symbols[::-1], steps[::-1], len(last) - 1 - self.parents[::-1], n - 1 - last[::-1], self.blocks)


def _named(keys: np.ndarray, first: int) -> tuple[np.ndarray, int]:
    """A symbol for each distinct key, from ``first`` on, and the next free one."""
    distinct, names = np.unique(keys, return_inverse=True)
    return names + first, first + len(distinct)


def _merged(symbols: np.ndarray, starts: np.ndarray, steps: np.ndarray, blocks: bool) -> Level:
    return Level(symbols, steps, np.cumsum(starts) - 1, np.flatnonzero(starts), blocks)


class RunLengthGrammar:
    """The grammar of sequences of non-negative symbols, each between two negative symbols that occur once."""

    def __init__(self, symbols: np.ndarray):
        free = int(symbols.max(initial=0)) + 1
        self.levels: list[Level] = []
        mixer = np.random.default_rng(0)
        while True:
            starts = np.append(True, symbols[1:] != symbols[:-1])
            if not starts.all():
                level = _merged(symbols, starts, None, True)
                lengths = np.diff(np.append(level.children, len(symbols)))
                level.steps = (level.children + lengths)[level.parents] - np.arange(len(symbols))
                self.levels.append(level)
                symbols = symbols[level.children]
                long = lengths > 1
                symbols[long], free = _named(symbols[long] * (lengths.max() + 1) + lengths[long], free)
            inner = symbols >= 0
            if not (inner[1:] & inner[:-1]).any():
                self.levels.append(Level(symbols, np.ones(len(symbols), np.int64)))
                return
            factor = int(mixer.integers(1 << 62)) | 1
            right = ((symbols + 1) * factor >> 61 & 1).astype(bool)
            pairs = np.flatnonzero(inner[1:] & inner[:-1] & ~right[:-1] & right[1:])
            if not len(pairs):
                continue
            starts = np.ones(len(symbols), bool)
            starts[pairs + 1] = False
            level = _merged(symbols, starts, right.astype(np.int64), False)
            self.levels.append(level)
            names, following = _named(symbols[pairs] * free + symbols[pairs + 1], free)
            symbols = symbols[level.children]
            symbols[level.parents[pairs]], free = names, following

    def mirrored(self) -> RunLengthGrammar:
        """The grammar of the same sequences, read from the end."""
        other = object.__new__(RunLengthGrammar)
        other.levels = [level.mirrored() for level in self.levels]
        return other

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from each place of ``a`` on equal those from its partner in ``b`` on; partners must differ."""
        start, a, b = a, a.copy(), b.copy()
        climbing, stopped = np.arange(len(a)), []
        for level in self.levels:
            x, y = a[climbing], b[climbing]
            x_steps, y_steps = level.steps[x], level.steps[y]
            same = level.symbols[x] == level.symbols[y]
            shared = np.where(same, np.minimum(x_steps, y_steps), 0)
            a[climbing], b[climbing] = x + shared, y + shared
            on = same & (x_steps == y_steps) & (level.parents is not None)
            stopped.append(climbing[~on])
            climbing = climbing[on]
            if not len(climbing):
                break
            a[climbing], b[climbing] = level.parents[a[climbing]], level.parents[b[climbing]]
        falling = stopped.pop()
        for level, more in zip(reversed(self.levels[: len(stopped)]), reversed(stopped)):
            x, y = level.children[a[falling]], level.children[b[falling]]
            shared = np.maximum(1, np.minimum(level.steps[x], level.steps[y])) * (level.symbols[x] == level.symbols[y])
            a[falling], b[falling] = x + shared, y + shared
            falling = np.concatenate((falling, more))
        return a - start
