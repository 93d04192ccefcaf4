"""Keyed pseudorandom permutations of row numbers, as column expressions or over whole arrays."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def permuted(index: Column, size: Column, *key: Column, rounds: int = 24) -> Column:
    """The place of ``index`` in a permutation of ``0 .. size - 1`` chosen by ``key``.

    A swap-or-not shuffle: each round pairs every number with a partner and
    swaps the pairs a hash picks, so every number keeps exactly one place, no
    table is built, and different keys give unrelated orders.  ``size`` may
    differ from row to row and must be positive.
    """

    def swap(place: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, turn), size) - place, size)
        return F.when(F.xxhash64(F.greatest(place, partner), *key, turn) < 0, partner).otherwise(place)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index.cast("long"), swap)


P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turned(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def _mixed(word: np.ndarray) -> np.ndarray:
    return _turned(word * P2, 31) * P1


def hashed(seeds: np.ndarray, data: bytes | np.ndarray) -> np.ndarray:
    """XXH64 under each of ``seeds``: of the same bytes, or of one long for each seed.

    With the hash of one value as the seed of the next, starting from 42, this is ``F.xxhash64``.
    """
    size = 8 if isinstance(data, np.ndarray) else len(data)
    words = [data] if isinstance(data, np.ndarray) else [*np.frombuffer(data[: size & -8], "<u8").reshape(-1, 1)]
    rest = b"" if isinstance(data, np.ndarray) else data[size & -8 :]
    h = seeds + P5
    if size >= 32:
        lanes, whole = [seeds + P1 + P2, seeds + P2, seeds, seeds - P1], size // 32 * 4
        for i, word in enumerate(words[:whole]):
            lanes[i % 4] = _turned(lanes[i % 4] + word * P2, 31) * P1
        h = _turned(lanes[0], 1) + _turned(lanes[1], 7) + _turned(lanes[2], 12) + _turned(lanes[3], 18)
        for lane in lanes:
            h = (h ^ _mixed(lane)) * P1 + P4
        words = words[whole:]
    h = h + np.uint64(size)
    for word in words:
        h = _turned(h ^ _mixed(word), 27) * P1 + P4
    if len(rest) >= 4:
        h = _turned(h ^ np.frombuffer(rest[:4], "<u4").astype(np.uint64) * P1, 23) * P2 + P3
        rest = rest[4:]
    for byte in rest:
        h = _turned(h ^ np.array([byte], np.uint64) * P5, 11) * P1
    h = (h ^ (h >> np.uint64(33))) * P2
    h = (h ^ (h >> np.uint64(29))) * P3
    return h ^ (h >> np.uint64(32))


def _key_bytes(key: int | str) -> bytes:
    if isinstance(key, str):
        return key.encode()
    return key.to_bytes(4 if -(2**31) <= key < 2**31 else 8, "little", signed=True)


def permuted_array(index: np.ndarray, size: int, *key: int | str, rounds: int = 24) -> np.ndarray:
    """The places ``permuted`` gives to many numbers with one ``size`` and ``key``, at a small part of its time."""
    start, parts, place = np.array([42], np.uint64), [_key_bytes(k) for k in key], index.astype(np.int64)
    for turn in range(1, rounds + 1):
        parts_now = [*parts, _key_bytes(turn)]
        offset = int(reduce(hashed, parts_now, start).view(np.int64)[0]) % size
        partner = offset - place
        partner += size * (partner < 0)
        swaps = reduce(hashed, [np.maximum(place, partner).view(np.uint64), *parts_now], start).view(np.int64) < 0
        place = np.where(swaps, partner, place)
    return place
