"""Repairing the turn structure of conversations with the fewest and mildest edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  The turns of a conversation are brought to one
task, sorted, and streamed: four states (what the repaired conversation ends
with so far) carry the cheapest edits across Arrow batches, and every turn leaves
one small number from which the edits are read back at the end.  What a long
conversation leaves behind overflows into an unnamed file of the task, as
Spark's own sorts do, so memory does not grow with its length.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Keeping a truncated turn costs this much more.
TRUNCATED_COST = 5
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: What may follow each state; the empty start and an assistant turn may end a conversation.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: A state this much dearer than another can always be replaced by it: two inserts and a deletion bridge any two.
HOPELESS = 2 * COSTS[INSERT] + COSTS[DELETE]

REPAIRED = "conv_id long, place long, edit string, turn long, found_role string, fault string, role string, text string"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
_FLUSH_BYTES = 8 << 20
_BATCH_ROWS = 2000


def _inserted(state: str) -> str:
    """The state after an inserted turn, always the user or assistant turn that fits."""
    return FOLLOWING[state][-1]


@lru_cache(maxsize=None)
def advance(costs: tuple, initial: str, fault: str) -> tuple[tuple, int, dict]:
    """Read one more turn.

    ``costs`` lists (state, cost above the cheapest) from the ASCII-least to the
    ASCII-greatest edits so far.  Returns the same for the turn read, the amount
    all costs rose by, and for each state the earlier state and the edits since.
    Distances between states are bounded, so few different calls exist.
    """
    best: dict[str, tuple] = {}
    for rank, (start, cost) in enumerate(costs):
        state, edits = start, ""
        for _ in range(3):
            options = [(DELETE, state)]
            if fault not in ("blank", "duplicate"):
                options += [(KEEP, initial)] if initial and initial in FOLLOWING[state] else []
                options += [(REROLE, _inserted(state))]
            for edit, reached in options:
                extra = TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0
                option = (cost + COSTS[edit] + extra, rank, edits + edit, start)
                best[reached] = min(best.get(reached, option), option)
            state, edits, cost = _inserted(state), edits + INSERT, cost + COSTS[INSERT]
    least = min(option[0] for option in best.values())
    kept = {state: option for state, option in best.items() if option[0] - least <= HOPELESS}
    order = sorted(kept, key=lambda state: kept[state][1:3])
    return tuple((state, kept[state][0] - least) for state in order), least, {state: (kept[state][3], kept[state][2]) for state in order}


def _finish(costs: tuple) -> tuple[str, str]:
    """The last state before, and the turns inserted at, the end of the cheapest repaired conversation."""
    options = []
    for rank, (start, cost) in enumerate(costs):
        state, edits = start, ""
        while state not in ENDS:
            state, edits, cost = _inserted(state), edits + INSERT, cost + COSTS[INSERT]
        options.append((cost, rank, edits, start))
    _, _, edits, start = min(options)
    return start, edits


class Overflow:
    """A list that keeps its older items in an unnamed file once they take much memory."""

    def __init__(self) -> None:
        self.recent, self.size, self.file, self.starts = [], 0, None, []

    def append(self, item: object, size: int) -> None:
        self.recent.append(item)
        self.size += size
        if self.size > _FLUSH_BYTES:
            self.file = self.file or tempfile.TemporaryFile()
            self.starts.append(self.file.seek(0, 2))
            pickle.dump(self.recent, self.file)
            self.recent, self.size = [], 0

    def _block(self, start: int) -> list:
        self.file.seek(start)
        return pickle.load(self.file)

    def __iter__(self) -> Iterator:
        for start in self.starts:
            yield from self._block(start)
        yield from self.recent

    def __reversed__(self) -> Iterator:
        yield from reversed(self.recent)
        for start in reversed(self.starts):
            yield from reversed(self._block(start))

    def close(self) -> None:
        if self.file:
            self.file.close()


class _Conversation:
    """The turns read so far and the cheapest edits that lead to each state."""

    def __init__(self, conv_id: str | None) -> None:
        self.conv_id, self.costs = conv_id, (("", 0),)
        self.turns, self.steps = Overflow(), Overflow()

    def read(self, turn: str | None, role: str, text: str, fault: str | None) -> None:
        self.costs, _, back = advance(self.costs, role[:1], fault)
        self.steps.append(back, 16)
        self.turns.append((turn, role, text, fault), 100 + 4 * len(text))

    def repaired(self) -> Iterator[tuple]:
        """One row per edit, in order; a conversation without turns gives one row without an edit."""
        state, last = _finish(self.costs)
        edits = Overflow()
        for back in reversed(self.steps):
            state, word = back[state]
            edits.append(word, 16)
        place, state = 0, ""
        for word, (turn, role, text, fault) in zip(reversed(edits), self.turns):
            for edit in word:
                row = (None, None, None) if edit == INSERT else (turn, role, fault)
                if edit == DELETE:
                    yield (self.conv_id, place, edit, *row, None, None)
                else:
                    state = role[:1] if edit == KEEP else _inserted(state)
                    yield (self.conv_id, place, edit, *row, role if edit == KEEP else ROLES[state], "" if edit == INSERT else text)
                place += 1
        for edit in last:
            state = _inserted(state)
            yield (self.conv_id, place, edit, None, None, None, ROLES[state], "")
            place += 1
        if not place:
            yield (self.conv_id, None, None, None, None, None, None, None)
        for part in (edits, self.steps, self.turns):
            part.close()


def _long(values: list) -> pd.Series:
    return pd.Series([None if v is None else int(v) for v in values], dtype="Int64")


def _frames(rows: Iterator[tuple]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in REPAIRED.split(", ")]
    held, size = [], 0

    def frame() -> pd.DataFrame:
        columns = dict(zip(names, zip(*held)))
        return pd.DataFrame({n: _long(c) if n in ("conv_id", "place", "turn") else pd.Series(c, dtype=object) for n, c in columns.items()})

    for row in rows:
        held.append(row)
        size += len(row[-1] or "")
        if len(held) >= _BATCH_ROWS or size > _FLUSH_BYTES:
            yield frame()
            held, size = [], 0
    if held:
        yield frame()


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows() -> Iterator[tuple]:
        current = None
        for batch in batches:
            for conv_id, turn, role, text, fault in zip(*(batch[c].astype(object).where(batch[c].notna(), None) for c in batch.columns)):
                if current is None or current.conv_id != conv_id:
                    if current:
                        yield from current.repaired()
                    current = _Conversation(conv_id)
                if role is not None:
                    current.read(turn, role, text, fault)
        if current:
            yield from current.repaired()

    return _frames(rows())


def repair_turns(turns: DataFrame) -> DataFrame:
    """One row per edit that repairs the conversations of ``turns`` (conv_id, turn, role, text).

    ``edit`` is K (keep), R (change the role), D (delete) or I (insert an empty
    turn); ``role`` and ``text`` are the repaired turn's, NULL where it was deleted;
    ``turn``, ``found_role`` and ``fault`` describe the turn found, NULL where it was
    inserted.  A turn's fault is ``blank`` (only white space), ``duplicate`` (role
    and text occurred earlier in the conversation) or ``truncated`` (its last
    character ends no sentence).  Of the cheapest edits the ASCII-least are taken.

    Turns are read by ``turn``, NULL first, ties by role and text.  Rows of a NULL
    conv_id form a conversation.  A NULL role or text counts as empty; where both
    are NULL, the row only names its conversation, which then gives one row without
    an edit if it has no turns.  Further columns are ignored.  Rows of a
    conversation leave in order, next to each other.
    """
    named = F.col("role").isNull() & F.col("text").isNull()
    source = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.when(~named, F.coalesce("role", F.lit(""))).alias("role"), F.when(~named, F.coalesce("text", F.lit(""))).alias("text"),
    ).repartition("conv_id")
    same = Window.partitionBy("conv_id", F.xxhash64("role", "text"), "role", "text").orderBy(F.col("turn").asc_nulls_first())
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("nth") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    judged = source.withColumn("nth", F.row_number().over(same)).withColumn("fault", fault)
    ordered = judged.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    # As text, since pandas turns whole numbers beside NULLs into floats.
    return ordered.select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", "fault").mapInPandas(_repair, REPAIRED)


class _Report:
    """Counts, edits and fingerprint of one conversation, row by row."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.faults = conv_id, {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.initial = None
        self.distinct = self.illegal = self.cost = 0
        self.audit, self.digest = [], hashlib.sha256()
        self.empty = True

    def read(self, edit: str, turn: int | None, found_role: str | None, fault: str | None, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit]
        if edit != INSERT:
            if turn is not None and turn != self.last:
                self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
            if self.initial is not None and self.initial + found_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.initial = found_role[:1]
            if fault:
                self.faults[fault] += 1
                self.cost += TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0
        if edit != DELETE:
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in REPORT.split(", ")]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})

    current, done = None, []
    for batch in batches:
        for conv_id, edit, turn, *rest in zip(*(batch[c].astype(object).where(batch[c].notna(), None) for c in batch.columns)):
            conv_id = None if conv_id is None else int(conv_id)
            if current is None or current.conv_id != conv_id:
                done += [current.row()] if current else []
                current = _Report(conv_id)
            if edit is not None:
                current.read(edit, None if turn is None else int(turn), *rest)
        if len(done) >= _BATCH_ROWS:
            yield frame(done)
            done = []
    if current:
        yield frame([*done, current.row()])


def report_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repaired``, which must come straight from ``repair_turns``, in its order.

    ``gaps`` counts turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` the turns by fault; ``illegal`` the neighbours
    found whose roles may not follow each other.  ``cost`` and ``audit`` sum up the
    edits, and ``repaired_sha256`` is the SHA-256 of the repaired turns as
    ``role:text`` lines.
    """
    columns = (F.col("conv_id").cast("string"), "edit", F.col("turn").cast("string"), "found_role", "fault", "role", "text")
    return repaired.select(*columns).mapInPandas(_report, REPORT)
