"""Benchmark leaks found through templates, so that re-parameterised questions count too.

Numbers, units after numbers and names inside sentences become typed
placeholders.  Windows of the resulting templates are looked up in a hash
table of the benchmark's windows.  The values behind the placeholders must then
agree: wherever the benchmark item repeats a value, the document must repeat
its own counterpart.

Names are told by their capital, which a text in capitals or small letters does
not show.  Every text is therefore compared by two templates: one with
placeholders for names, one that keeps them as words in small letters.  A third
comparison, by the words and numbers themselves, finds verbatim copies where
little but placeholders is left of an item, or where it is short.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.shingles import _BYTE_CODES, _PLACES, _power_tables, mix

WINDOW = 8
MIN_LITERALS = 4
MIN_COVERAGE = 0.5
#: So many words of an item in a row are a leak, whatever their share of the item.
LONG_QUOTE = 30
#: With other values in it, one matching window is only a common way to ask ("What is the capital of ...").
LEAST_CHANGED = 2
BLOCK_WORDS = 2_000_000

#: Units of measure recognised after a number, in lower case.
UNITS = (
    "mm cm m km mg g kg t ml l s sec seconds min minutes h hours days weeks months years inches feet yards miles "
    "ounces pounds gallons dollars euros cents percent degrees meters metres kilometers kilometres grams kilograms liters litres"
).split()

_WORD = np.zeros(256, bool)
_WORD[ord("0") : ord("9") + 1] = _WORD[ord("a") : ord("z") + 1] = _WORD[ord("A") : ord("Z") + 1] = _WORD[0x80:] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0") : ord("9") + 1] = True
_JOINT, _STOP = np.zeros(256, bool), np.zeros(256, bool)
_JOINT[[ord("."), ord(",")]] = True
_STOP[[ord(c) for c in ".!?:;\n"]] = True
_NUMBER, _UNIT, _NAME = (np.uint64(k) for k in (11, 22, 33))


def _token_spans(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = np.frombuffer(text, np.uint8)
    word = _WORD[raw]
    digit = _DIGIT[raw]
    if len(raw) > 2:
        word[1:-1] |= _JOINT[raw[1:-1]] & digit[:-2] & digit[2:]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], word, [False]))))
    return raw, edges[::2], edges[1::2]


def _small_letters(text: bytes) -> bytes:
    """The text in small letters, byte for byte in place; a letter whose small form has another length stays."""
    if text.isascii():
        return text.lower()
    letters = text.decode("utf-8", "surrogateescape")
    low = letters.lower().encode("utf-8", "surrogateescape")
    if len(low) == len(text):
        return low
    pairs = ((c.encode("utf-8", "surrogateescape"), c.lower().encode("utf-8", "surrogateescape")) for c in letters)
    return b"".join(small if len(small) == len(letter) else letter for letter, small in pairs)


def _hash_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    low = np.frombuffer(_small_letters(text), np.uint8)
    powers, inverses = _power_tables(len(low) + 1)
    sums = np.zeros(len(low) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[low] * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def _hash_word(word: str) -> int:
    text = word.encode()
    return int(_hash_spans(text, np.array([0]), np.array([len(text)]))[0])


_UNIT_HASHES = np.sort(np.array([_hash_word(u) for u in UNITS], np.uint64))


def canonical(text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template codes with names as placeholders, codes with names as words, and word hashes; one of each per token."""
    none = np.empty(0, np.uint64)
    if not text:
        return none, none, none
    raw, starts, ends = _token_spans(text)
    if not len(starts):
        return none, none, none
    words = _hash_spans(text, starts, ends)
    codes = words.copy()
    number = _DIGIT[raw[starts]]
    second = np.where(ends - starts > 1, raw[np.minimum(starts + 1, len(raw) - 1)], ord("a"))
    accented = (raw[starts] == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    title = ((raw[starts] >= 65) & (raw[starts] <= 90) & ~((second >= 65) & (second <= 90))) | accented
    stops = np.concatenate(([0], np.cumsum(_STOP[raw])))
    inner = np.zeros(len(starts), bool)
    inner[1:] = stops[starts[1:]] == stops[ends[:-1]]
    at = np.minimum(np.searchsorted(_UNIT_HASHES, words), len(_UNIT_HASHES) - 1)
    unit = _UNIT_HASHES[at] == words
    unit[1:] &= number[:-1]
    unit[0] = False
    codes[unit] = _UNIT
    codes[number] = _NUMBER
    return np.where(title & inner & ~unit & ~number, _NAME, codes), codes, words


def _windows(codes: np.ndarray, width: int) -> np.ndarray:
    if len(codes) < width:
        return np.empty(0, np.uint64)
    total = np.full(len(codes) - width + 1, width, np.uint64)
    for k in range(width):
        total += codes[k : len(codes) - width + 1 + k] * _PLACES[k]
    return mix(total)


class TemplateIndex:
    """The hashed template windows of some benchmark items."""

    def __init__(self, items: list[tuple[int, bytes]]) -> None:
        self.items = []
        by_width = defaultdict(list)
        for item_id, text in items:
            *templates, words = canonical(text)
            width = min(WINDOW, len(words))
            if not width:
                continue
            for kind, codes in enumerate((*templates, words) if width >= 5 else (None, None, words)):
                if codes is None:
                    continue
                literal = (codes > 100).astype(int)
                least = MIN_LITERALS if kind < 2 else 0
                usable = np.flatnonzero(np.convolve(literal, np.ones(width, int), "valid") >= least)
                if len(usable):
                    by_width[kind, width].append((_windows(codes, width)[usable], usable, len(self.items)))
                    self.items.append((item_id, codes, words, len(usable)))
        self.tables = {}
        for place, found in by_width.items():
            hashes = np.concatenate([f[0] for f in found])
            order = np.argsort(hashes, kind="stable")
            filled = np.zeros(1 << 20, bool)
            filled[hashes >> np.uint64(44)] = True
            owner = np.concatenate([np.full(len(f[1]), f[2]) for f in found])
            self.tables[place] = (hashes[order], owner[order], np.concatenate([f[1] for f in found])[order], filled)

    def leaks(self, text: bytes | None) -> list[tuple[int, int, float, bool, int]]:
        """(item_id, matched windows, share of the item's windows, re-parameterised, words of the longest quote) per item found."""
        templates = canonical(text)
        words = templates[2]
        hits = defaultdict(set)
        for (kind, width), (hashes, owners, places, filled) in self.tables.items():
            if width == 1 and len(words) > 1:  # a single word says something only where it is the whole text
                continue
            windows = _windows(templates[kind], width)
            maybe = np.flatnonzero(filled[windows >> np.uint64(44)])
            low, high = np.searchsorted(hashes, windows[maybe]), np.searchsorted(hashes, windows[maybe], "right")
            for at in np.flatnonzero(high > low):
                for k in range(low[at], high[at]):
                    hits[int(owners[k])].add((int(maybe[at]), int(places[k])))
        found = {}
        for owner, pairs in hits.items():  # an item is listed once for each kind of comparison; the better match counts
            item_id, item_codes, item_words, total = self.items[owner]
            agreed, changed, quote = self._consistent(pairs, words, item_codes, item_words)
            if agreed >= (LEAST_CHANGED if changed else 1):
                known = found.get(item_id, (item_id, 0, 0.0, False, 0))
                better = (item_id, agreed, agreed / total, changed) if agreed / total > known[2] else known[:4]
                found[item_id] = (*better, max(quote, known[4]))
        return list(found.values())

    @staticmethod
    def _consistent(pairs: set[tuple[int, int]], words: np.ndarray, item_codes: np.ndarray, item_words: np.ndarray) -> tuple[int, bool, int]:
        """Distinct item windows whose placeholder values map one to one, whether a value differs, and the most words in a row."""
        forward, backward, agreed, changed = {}, {}, set(), False
        runs, longest = {}, 0  # by how far the text is shifted against the item: first and last window of the present quote
        width = min(WINDOW, len(item_codes))
        for at, place in sorted(pairs):
            slots = [k for k in range(width) if item_codes[place + k] <= 100]
            values = [(int(item_words[place + k]), int(words[at + k])) for k in slots]
            if all(forward.get(a, b) == b and backward.get(b, a) == a for a, b in values):
                forward.update(values)
                backward.update((b, a) for a, b in values)
                agreed.add(place)
                changed |= any(a != b for a, b in values)
                first, last = runs.get(at - place, (place, place))
                first = first if place - last <= width else place
                runs[at - place] = (first, place)
                longest = max(longest, place + width - first)
        return len(agreed), changed, longest


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other values in it.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``.  Returns ``doc_id``, ``item_id``, ``windows`` (matched template
    windows), ``coverage`` (their share of the item's) and ``reparameterised``
    for every pair with ``coverage`` of at least ``min_coverage`` or with
    ``LONG_QUOTE`` words of the item in a row.  NULL and
    empty texts match nothing; items shorter than a window are matched whole,
    and then only with their own values, those of fewer than five words only word by word, and those of one word only
    where it is the whole text; repeated rows give repeated pairs.

    The benchmark is used in blocks of about ``block_words`` words, which bounds
    what a task holds; the documents are read once per block.
    """
    source = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = "doc_id long, item_id long, windows long, coverage double, reparameterised boolean"
    return reduce(DataFrame.union, [source.mapInArrow(_search(shared, min_coverage), schema) for shared in _item_blocks(docs, benchmark, block_words)])


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which ``benchmark_leaks`` finds no item.

    The pass that reads a text also decides on its row, so nothing is shuffled.
    NULL and empty texts stay.
    """
    at = docs.columns.index("text")

    def clean(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = TemplateIndex(shared.value)
            for batch in batches:
                texts = batch.column(at).cast(pa.binary())
                yield batch.filter(pa.array([not any(_counts(leak, min_coverage) for leak in index.leaks(t.as_py())) for t in texts], pa.bool_()))

        return run

    for shared in _item_blocks(docs, benchmark, block_words):
        docs = docs.mapInArrow(clean(shared), docs.schema)
    return docs


def _item_blocks(docs: DataFrame, benchmark: DataFrame, block_words: int) -> list[Broadcast]:
    """The benchmark's (item_id, text) in blocks of about ``block_words`` words."""
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, found = int(size // (6 * block_words)) + 1, []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        found.append(docs.sparkSession.sparkContext.broadcast(sorted(((r.item_id, bytes(r.text)) for r in rows), key=lambda r: (r[0] is not None, r))))
    return found


def _counts(leak: tuple[int, int, float, bool, int], min_coverage: float) -> bool:
    return leak[2] >= min_coverage or leak[4] >= LONG_QUOTE


def _search(shared: Broadcast, min_coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(shared.value)
        for batch in batches:
            out = [
                (doc_id, *leak[:4])
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                for leak in index.leaks(text.as_py())
                if _counts(leak, min_coverage)
            ]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 5, kinds)], names=["doc_id", "item_id", "windows", "coverage", "reparameterised"]
            )

    return run
