"""Repair of conversations against a search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from orderlake.llm import turn_repair

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
SCHEMA = "conv_id long, turn long, role string, text string, audit string, position int"


def cheapest_edits(turns):
    """(cost, edits, repaired turns) by best-first search; turns are (role, text, must_go, cut_off)."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, kept = heapq.heappop(queue)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, audit, kept
        following = FOLLOWS[last]
        name = {"u": "user", "a": "assistant"}[following]
        heapq.heappush(queue, (cost + 2, audit + "I", i, following, (*kept, f"{name}:")))
        if i < len(turns):
            role, text, must_go, cut_off = turns[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, last, kept))
            initial = (role or "")[:1]
            if not must_go and (initial == following or last == "" and initial == "s"):
                heapq.heappush(queue, (cost + cut_off, audit + "K", i + 1, initial, (*kept, f"{role}:{text}")))
            if not must_go:
                heapq.heappush(queue, (cost + 2 + cut_off, audit + "R", i + 1, following, (*kept, f"{name}:{text}")))


def expected(rows):
    rows = sorted(rows, key=lambda r: [(v is not None, v) for v in r[1:]])
    turns, counts, seen = [], {"blank": 0, "duplicate": 0, "truncated": 0}, set()
    for _, _, role, text in rows:
        fault = ("blank" if not (text or "").strip() else "duplicate" if (role, text) in seen
                 else "truncated" if text.strip()[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        turns.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {r[1] for r in rows if r[1] is not None}
    initials = [(r[2] or "")[:1] for r in rows]
    cost, audit, kept = cheapest_edits(turns)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *counts.values(),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(kept).encode()).hexdigest())


def made_up_conversations():
    rng, rows = random.Random(4), []
    for conv in [None, *range(150)]:
        for turn in range(rng.choice([1, 2, 5, 8, 60])):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.3 else ["user", "assistant"][turn % 2]
            role = rng.choice([role] * 12 + ["system", None, "tool", ""])
            text = rng.choice([f"said {turn}."] * 6 + ["cut off", "Yes.", "", None, " \n", "é漢!  "])
            rows += [(conv, rng.choice([turn] * 9 + [None, 3]), role, text)] * rng.choice([1] * 9 + [2])
    return rows


@pytest.mark.parametrize("run_turns", [3, 24])
def test_repair_equals_search_over_all_edits(spark, monkeypatch, run_turns):
    rows = made_up_conversations()
    if run_turns != turn_repair.RUN_TURNS:  # tasks run in other processes, so check the fold itself here
        monkeypatch.setattr(turn_repair, "RUN_TURNS", run_turns)
        rng = random.Random(run_turns)
        for _ in range(500):
            turns = [(rng.choice(["user", "assistant", "system", "tool"]), f"{i}", rng.random() < 0.1, rng.random() < 0.2)
                     for i in range(rng.randrange(14))]
            audit = turn_repair._Audit()
            for role, text, must_go, cut_off in turns:
                audit.add(None, role, "" if must_go else text + "." * (not cut_off), False)
            assert audit.result()[5:] == cheapest_edits(turns)[:2]
        return
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    ids = spark.createDataFrame([(None,), (-5,), (-5,), *((i,) for i in range(150))], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in turn_repair.repair_summary(table, ids).collect()}
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    want = {conv: expected(own) for conv, own in groups.items()}
    want[-5] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == want


def test_repaired_turns_alternate(spark):
    rows = [(1, 0, "user", "Made up."), (1, 2, "user", "Again."), (2, 0, "assistant", "Hello."), (3, 0, "user", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    left = turn_repair.repair_conversations(table, turn_repair.audit_conversations(table)).collect()
    assert sorted(tuple(r) for r in left if r.conv_id == 1) == [
        (1, 0, "K", 0, "user", "Made up."), (1, 1, "R", 2, "assistant", "Again.")]
    assert sorted(r.role for r in left if r.conv_id == 2) == ["assistant", "user"]
    assert not [r for r in left if r.conv_id == 3]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.repair_summary(empty, empty).count() == 0
