"""Repairs of made-up conversations against a search of all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from parcelflow.llm import conversations
from parcelflow.llm.conversations import cheapest_edits, repair_conversations, summarize_repairs


def plain_repair(rows):
    """(cost, audit, lines): the first that a best-first search over single edits finds, in order of cost and letters."""
    faults, seen = [], set()
    for _, role, text in rows:
        ends = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not ends else "duplicate" if (role, text) in seen else "truncated" if ends[-1] not in ".!?" else None)
        seen.add((role, text))
    queue, done = [(0, "", 0, ())], set()
    while True:
        cost, audit, at, lines = heapq.heappop(queue)
        initials = "".join(line[:1] or "-" for line in lines)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return faults, cost, audit, lines
        if (at, initials[-1:]) in done or not re.fullmatch("s?(ua)*u?", initials):
            continue
        done.add((at, initials[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, (*lines, f"{role}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, lines))
            if faults[at] not in ("blank", "duplicate"):
                cut = 3 * (faults[at] == "truncated")
                heapq.heappush(queue, (cost + cut, audit + "K", at + 1, (*lines, f"{role}:{text}")))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3 + cut, audit + "R", at + 1, (*lines, f"{other}:{text}")))


def plain_summary(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    faults, cost, audit, lines = plain_repair(rows)
    turns = [t for t, *_ in rows if t is not None]
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len({*turns}) if turns else 0
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made_up_conversations():
    """Invented chat turns with faults of all kinds."""
    rng = random.Random(4)
    roles = ["user"] * 5 + ["assistant"] * 5 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?  ", "cut off", " ", "", None, "a\nb", "é.", ".　"]
    return {
        conv_id or None: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts) and f"{rng.choice(texts)} {rng.randrange(4)}{rng.choice(['.', '?', ''])}" if rng.random() < 0.6 else rng.choice(texts)) for _ in range(rng.randrange(1, 9))]
        for conv_id in range(250)
    }


@pytest.mark.parametrize("part", [1, 3, 256])
def test_same_as_searching_all_edits(spark, monkeypatch, part):
    monkeypatch.setattr(conversations, "_PART", part)
    made = made_up_conversations()
    turns = spark.createDataFrame([(c, *t, "x") for c, rows in made.items() for t in rows], "conv_id long, turn long, role string, text string, place string").repartition(3)
    for conv_id, *found in summarize_repairs(repair_conversations(turns)).collect():
        assert tuple(found) == plain_summary(made.pop(conv_id)), conv_id
    assert not made


@pytest.mark.parametrize("part", [1, 2, 7, 256])
def test_parts_change_nothing(monkeypatch, part):
    rng = random.Random(part)
    kinds = ["".join(rng.choices("uaUAsx-", k=rng.randrange(60))) for _ in range(200)]
    whole = [[*cheapest_edits(k)] for k in kinds]
    monkeypatch.setattr(conversations, "_PART", part)
    assert [[*cheapest_edits(k)] for k in kinds] == whole


def test_long_conversation(spark):
    # An invented chat of 100,000 turns, in which every tenth is missing.
    turns = spark.range(100_000).where("id % 10 <> 3").selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    row = summarize_repairs(repair_conversations(turns)).first()
    assert (row.gaps, row.blank, row.duplicate, row.truncated) == (10_000, 0, 0, 0)
    assert row.cost == 30_000 and row.audit.count("I") == 10_000


def test_empty_table(spark):
    assert summarize_repairs(repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
