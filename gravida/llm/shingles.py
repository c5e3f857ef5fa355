"""Sets of hashed word shingles and their MinHash signatures, with NumPy over whole texts."""

from __future__ import annotations

import functools
import hashlib

import numpy as np

WORDS = 5  # words in a shingle
POSITIONS = 48  # hash functions of a signature; each keeps one byte

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    def run(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


@functools.lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray]:
    seeds = _mix(np.arange(1, 2 * POSITIONS + 1, dtype=np.uint64))
    return seeds[:POSITIONS, None] | np.uint64(1), seeds[POSITIONS:, None]


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word: runs of characters other than white space, A-Z as a-z."""
    raw = np.frombuffer(text.encode(), np.uint8)
    if not len(raw):
        return np.zeros(0, np.uint64)
    edges = np.diff(np.concatenate(([True], _SPACE[raw], [True])).view(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    powers, inverse = _powers(max(1 << 16, 1 << len(raw).bit_length()))
    # A word is a polynomial in the base; differences of running sums give all words at once.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((_LOWER[raw] + np.uint64(1)) * powers[:len(raw)],
                                                             dtype=np.uint64)))
    return _mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str, words: int = WORDS) -> np.ndarray:
    """The sorted distinct shingles of a text; all its words as one if there are fewer."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    n = len(hashes) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = _mix(out * np.uint64(_BASE) + hashes[k:k + n])
    return np.unique(out)


def signature(shingles: np.ndarray) -> bytes:
    """One byte of the least value of each hash function over a set that isn't empty."""
    multiply, add = _functions()
    least = np.full(POSITIONS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 1 << 14):
        least = np.minimum(least, (shingles[i:i + (1 << 14)] * multiply + add).min(axis=1))
    return _mix(least).astype(np.uint8).tobytes()


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit id that equal sets share."""
    digest = hashlib.blake2b(shingles.tobytes(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)
