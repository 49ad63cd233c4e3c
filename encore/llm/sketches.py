"""Word shingles of a text as 64-bit hashes, and their fast similarity sketch.

Both are plain numpy functions that tasks call per document.
"""

from __future__ import annotations

import numpy as np

_BLOCK_WORDS = 50_000  # words hashed at a time, so that a very long text needs no very long arrays
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that it has an inverse modulo 2**64
_LETTERS = np.random.default_rng(20_11).integers(0, 2**64, 256, dtype=np.uint64)  # a random value per byte
_ROUND_SEEDS = np.random.default_rng(17_04).integers(0, 2**64, 256, dtype=np.uint64)
_UNSET = np.uint64(2**64 - 1)

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (shift, multiply, shift)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


def _grow_powers(n: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        for name, base in (("_powers", _BASE), ("_inverse_powers", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps)


def _block_hashes(words: list[bytes], width: int) -> np.ndarray:
    joined = np.frombuffer(b" ".join(words), np.uint8)
    gaps = np.flatnonzero(joined == 32)
    starts = np.concatenate(([0], gaps + 1))[: len(words) - width + 1]
    ends = np.concatenate((gaps, [len(joined)]))[width - 1 :]
    _grow_powers(len(joined) + 1)
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(_LETTERS[joined] * _powers[: len(joined)], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * _inverse_powers[starts])


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """The distinct ``width``-word shingles of a text, as sorted 64-bit hashes.

    ``A-Z`` are lower-cased; words are runs of characters other than ASCII
    white space. A text with fewer words is one shingle; without words, none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    width = min(width, len(words))
    parts = [_block_hashes(words[i : i + _BLOCK_WORDS + width - 1], width) for i in range(0, len(words) - width + 1, _BLOCK_WORDS)]
    return np.unique(np.concatenate(parts))


def similarity_sketch(hashes: np.ndarray, size: int = 128) -> np.ndarray:
    """Fast similarity sketch of a non-empty set: ``size`` coordinates, each equal between two
    sets with a probability of about their Jaccard similarity.

    In each of the first ``size`` rounds every element is thrown into one bin
    by that round's hash, and a bin keeps its least value, earlier rounds
    first. Rounds stop once all bins are full. Bins that are still empty then
    take, one per further round, the least value over the whole set, so every
    coordinate is filled and the estimate keeps its concentration bounds.
    ``size`` is a power of two, at most 128.
    """
    bins = np.full(size, _UNSET, np.uint64)
    for i in range(2 * size):
        if i >= size and bins[i - size] != _UNSET:
            continue
        thrown = _mix(hashes ^ _ROUND_SEEDS[i])
        values = (thrown >> np.uint64(8)) | np.uint64(i << 56)
        if i >= size:
            bins[i - size] = values.min()
            continue
        np.minimum.at(bins, (thrown & np.uint64(size - 1)).astype(np.intp), values)
        if bins.max() != _UNSET:
            break
    return bins


def band_keys(sketch: np.ndarray, rows: int = 4) -> np.ndarray:
    """One 64-bit key per band of ``rows`` neighbouring coordinates; the band's number is part of the key."""
    bands = sketch.reshape(-1, rows)
    keys = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        keys = _mix(keys * np.uint64(_BASE) ^ column)
    return keys


def jaccard_at_least(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets of distinct hashes have 100 * intersection >= percent * union."""
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)
