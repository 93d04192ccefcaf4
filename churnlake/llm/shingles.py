"""Word shingles of whole texts as sorted arrays of 64-bit hashes.

Words are hashed straight from the UTF-8 bytes with prefix sums of a random
polynomial, so no Python object is made per word.
"""

from __future__ import annotations

import hashlib

import numpy as np

_RNG = np.random.default_rng(20240607)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_PLACES = _RNG.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_WORD = np.arange(256) >= 128
_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1)]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of ``text``; words end at ASCII white space, A-Z count as a-z."""
    raw = np.frombuffer(text.lower(), np.uint8)
    if not len(raw):
        return np.empty(0, np.uint64)
    inside = np.concatenate(([False], ~_SPACE[raw], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[raw] * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def word_spans(text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of ``text`` in small letters, and where its runs of letters and digits start and end."""
    raw = np.frombuffer((text or b"").decode("utf-8", "replace").lower().encode(), np.uint8)
    inside = np.concatenate(([False], _WORD[raw], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return raw, edges[::2], edges[1::2]


def prefix_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, lengths: tuple[int, ...]) -> np.ndarray:
    """Hashes of the words between ``starts`` and ``ends``, then of the first bytes of those longer than each of ``lengths``."""
    powers, inverses = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[raw] * powers[:-1], out=sums[1:])
    found = [(sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64)]
    for length in lengths:
        first = starts[ends - starts > length]
        found.append((sums[first + length] - sums[first]) * inverses[first] + np.uint64(1000 + length))
    return mix(np.concatenate(found))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; a shorter text is one run."""
    words = word_hashes(text) if text else np.empty(0, np.uint64)
    if not len(words):
        return words
    span = min(width, len(words))
    total = np.full(len(words) - span + 1, span, np.uint64)
    for k in range(span):
        total += words[k : len(words) - span + 1 + k] * _PLACES[k]
    return np.unique(mix(total))


def set_key(shingles: np.ndarray) -> bytes:
    """A 128-bit key that equal sets share."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
