"""Conversation repair and the prefix trie against plain versions, on made-up turns."""

import hashlib
import itertools
import random
import re

from churnlake.llm import repair, trie
from pyspark.sql import functions as F

TURNS = "conv_id long, turn long, role string, text string, place string"
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}


def _applied(rows, faults, edits):
    """Cost and repaired turns of one string of edits, or None where it is not allowed."""
    state, at, cost, out = "", 0, 0, []
    for edit in edits:
        if edit == "I":
            state, cost = FOLLOWING[state][-1], cost + 5
            out.append(({"u": "user", "a": "assistant"}[state], ""))
            continue
        if at == len(rows):
            return None
        (role, text), fault, at = rows[at], faults[at], at + 1
        if edit == "D":
            cost += 2
            continue
        if fault in ("blank", "duplicate") or (edit == "K" and (not role or role[0] not in FOLLOWING[state])):
            return None
        state = role[0] if edit == "K" else FOLLOWING[state][-1]
        cost += (edit == "R") + 5 * (fault == "truncated")
        out.append((role if edit == "K" else {"u": "user", "a": "assistant"}[state], text))
    return (cost, edits, out) if at == len(rows) and state in ("", "a") else None


def _cheapest(rows):
    seen, faults = set(), []
    for row in rows:
        end = row[1].rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if row in seen else None if end in ".!?" else "truncated")
        seen.add(row)
    every = ("".join(e) for n in range(len(rows) + 3) for e in itertools.product("DIKR", repeat=n))
    return faults, min(found for found in (_applied(rows, faults, e) for e in every) if found)


def test_repairs_equal_the_least_of_all_edits(spark):
    rng = random.Random(3)
    conversations = {i: [(rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice(["Yes.", "No", " ", "Why?", "a "])) for _ in range(rng.randint(1, 4))] for i in range(60)}
    rows = [(c, t, role, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    repaired = repair.repair_turns(spark.createDataFrame(rows, TURNS))
    reports = {r.conv_id: r for r in repair.report_repairs(repaired).collect()}
    turns = {}
    for r in repaired.where("role is not null").orderBy("place").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv_id, found in conversations.items():
        faults, (cost, edits, out) = _cheapest(found)
        report = reports[conv_id]
        assert (report.cost, report.audit, turns.get(conv_id, [])) == (cost, edits, out)
        assert [report.blank, report.duplicate, report.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert report.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_repair_of_odd_and_long_conversations(spark, monkeypatch):
    rows = [
        (None, None, "user", "Hi.", ""), (None, 2**60 + 1, "assistant", "Yes.", ""),  # no id, and a turn that no float holds
        (1, None, None, None, ""),  # known, without turns
        (2, 5, None, "Who?", ""), (2, 5, "user", None, ""), (2, 9, "user", "One.", ""), (2, 9, "user", "One.", ""),
    ]
    rows += [(3, t, ("user", "assistant")[t % 2], f"Turn {t}.", "") for t in range(4000)]
    reports = {r.conv_id: r for r in repair.report_repairs(repair.repair_turns(spark.createDataFrame(rows, TURNS))).collect()}
    nothing = hashlib.sha256().hexdigest()
    assert reports[None][1:-1] == (0, 0, 0, 0, 0, 0, "KK")
    assert reports[1][1:] == (0, 0, 0, 0, 0, 0, "", nothing)
    assert reports[2][1:-1] == (3, 1, 1, 0, 3, 6, "RDRD")
    assert reports[3].audit == "K" * 4000 and reports[3].illegal == 0
    assert repair.report_repairs(repair.repair_turns(spark.createDataFrame([], TURNS))).count() == 0

    monkeypatch.setattr(repair, "_FLUSH_BYTES", 100)  # every few items move to the file
    kept = repair.Overflow()
    for i in range(1000):
        kept.append(i, 30)
    assert list(kept) == list(range(1000)) and list(reversed(kept)) == list(range(999, -1, -1))
    kept.close()


def _plain_trie(conversations):
    nodes = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = {}
    for key, members in nodes.items():
        below = [k for k in nodes if k[: len(key)] == key]
        children = {k for k in below if len(k) == len(key) + 1}
        leaves = sum(not any(len(j) == len(k) + 1 and j[: len(k)] == k for j in below) for k in below)
        saved = sum((len(nodes[k]) - 1) * len(re.findall(r"\S+", k[-1][1])) for k in below if k)
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(key))
        rows[(min(members), len(key))] = (min(nodes[key[:-1]]) if key else None, len(members), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
    return rows


def test_trie_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(trie, "BLOCK", 3)
    rng = random.Random(5)
    line = [("user" if t % 2 == 0 else "assistant", f"turn {t}") for t in range(30)]  # one long common thread with side branches
    conversations = {c: line[: rng.randint(0, 30)] + [(rng.choice(["user", ""]), rng.choice(["", "a b", "c"])) for _ in range(rng.randint(0, 3))] for c in range(40)}
    conversations |= {100 + c: list(line) for c in range(5)}
    rows = [(c, t, role or None, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, "x") for c in conversations] + [(None, 1, "user", "lost", "x")]
    rng.shuffle(rows)
    found = trie.describe_trie(trie.build_trie(spark.createDataFrame(rows, TURNS))).collect()
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in found}
    assert len(found) == len(got) and got == _plain_trie(conversations)


def test_trie_of_one_and_of_no_conversation(spark):
    one = spark.createDataFrame([(7, None, "user", "a b", ""), (7, 1, "assistant", "c", "")], TURNS)
    rows = trie.describe_trie(trie.build_trie(one)).orderBy("depth").collect()
    assert [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in rows] == [(7, 0, None, 1, 1, 1, 0), (7, 1, 7, 1, 1, 1, 0), (7, 2, 7, 1, 0, 1, 0)]
    assert trie.describe_trie(trie.build_trie(one.where(F.lit(False)))).count() == 0
