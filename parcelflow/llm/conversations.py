"""Repair conversations so that roles alternate and no turn is blank, repeated or cut off for free.

A repair keeps, re-roles or deletes each turn and may insert empty ones. The
cheapest is found by dynamic programming over the turns and four states (what
the last kept turn was). Every path is one whole number: its cost in the high
digits, and below them its edits, three digits a turn, in the order of their
letters. Adding an edit is adding a number, so the least number is the cheapest
repair, and of equally cheap ones the first by alphabet.

Turns are taken in parts. A part needs only the numbers that its states start
with, so a conversation of any length takes little memory. Texts play no role
in the search; they stay in a table and meet their edits there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.workspace import Workspace

COST = {"Keep": 0, "Rerole": 3, "Delete": 4, "Insert": 3}
TRUNCATED_COST = 3
_EDITS = {e[0]: e for e in COST}
# What the last kept turn was: 0 nothing, 1 system, 2 user, 3 assistant. A conversation may end in 0 or 3.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_DIGITS = " DIKR"  # in the order of the alphabet; 0 fills up
_TURN_BITS, _RANK_BITS, _PART = 9, 2, 256


def _made_role(state: int) -> str:
    """The role of an inserted or re-roled turn: the one that may follow."""
    return "assistant" if state == 2 else "user"


def _code(edits: str) -> int:
    """Up to three edits as digits, filled up with zeros at the end."""
    return sum(_DIGITS.index(e) << 6 - 3 * i for i, e in enumerate(edits))


@lru_cache(maxsize=None)
def _choices(kind: str, state: int) -> list[tuple[int, int, int]]:
    """(cost, digits, next state) of every edit of one turn, after no, one or two inserted turns.

    ``kind`` is the role's initial (s, u, a, or x for others), in upper case if
    the text is cut off; ``-`` must go; ``.`` is the end, which takes inserts only.
    """
    found, cut = [], TRUNCATED_COST if kind.isupper() else 0
    for inserts in range(3):
        made, kept = _NEXT[state, _made_role(state)[0]], _NEXT.get((state, kind.lower()))
        options = {"": (0, state if state in (0, 3) else None)} if kind == "." else {"D": (COST["Delete"], state)}
        if kind not in "-.":
            options |= {"R": (COST["Rerole"] + cut, made), "K": (COST["Keep"] + cut, kept)}
        found += [(inserts * COST["Insert"] + cost, _code("I" * inserts + edit), to) for edit, (cost, to) in options.items() if to is not None]
        state = made
    return found


def _search(starts: dict[int, int], kinds: str) -> dict[int, tuple[int, int]]:
    """The least path to each state over the turns ``kinds``: its cost and rank, and its digits.

    ``starts`` has cost and rank of the best path to each state before; ranks
    put those paths in the order of their edits.
    """
    below = _TURN_BITS * len(kinds)
    best, place = {state: number << below for state, number in starts.items()}, below
    for kind in kinds:
        place -= _TURN_BITS
        after: dict[int, int] = {}
        for state, number in best.items():
            for cost, digits, to in _choices(kind, state):
                new = number + (cost << below + _RANK_BITS) + (digits << place)
                if to not in after or new < after[to]:
                    after[to] = new
        best = after
    return {state: (number >> below, number & (1 << below) - 1) for state, number in best.items()}


def cheapest_edits(kinds: Iterable[str]) -> Iterator[str]:
    """The edits of each turn, such as ``IK``, for the kinds of a conversation's turns; the last are those at its end."""
    kinds, starts, parts = chain(kinds, "."), {0: 0}, []
    while part := "".join(islice(kinds, _PART)):
        ranked = {number & (1 << _RANK_BITS) - 1: state for state, number in starts.items()}
        found = {state: (ranked[number & (1 << _RANK_BITS) - 1], digits, number) for state, (number, digits) in _search(starts, part).items()}
        order = sorted(found, key=lambda s: (found[s][2] & (1 << _RANK_BITS) - 1, found[s][1]))
        starts = {s: found[s][2] >> _RANK_BITS << _RANK_BITS | order.index(s) for s in found}
        parts.append((len(part), {s: found[s][:2] for s in found}))
    state, chosen = min(starts, key=starts.get), []
    while parts:
        size, found = parts.pop()
        state, digits = found[state]
        chosen.append((size, digits))
    for size, digits in reversed(chosen):
        for place in range(size - 1, -1, -1):
            turn = digits >> _TURN_BITS * place
            yield "".join(_DIGITS[turn >> shift & 7] for shift in (6, 3, 0)).strip()


def _placed(turns: DataFrame) -> DataFrame:
    """Turns in their order, with their first fault, missing turn numbers before them, and whether their role may follow the last."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id")
    order = ["turn", "role", "text"]
    told, of_text = Window.partitionBy("conv_id").orderBy(*order), Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    initial, last = F.substring("role", 1, 1), F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    rows = rows.withColumn("repeated", F.row_number().over(of_text) > 1).select(
        "*", F.row_number().over(told).alias("place"), F.lag("turn").over(told).alias("last_turn"), F.lag(initial).over(told).alias("last_initial")
    )
    fault = F.when(last == "", "blank").when(F.col("repeated"), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    missing = F.greatest(F.col("turn") - F.col("last_turn") - 1, F.lit(0))
    return rows.select(
        "conv_id", "place", "turn", "role", "text", fault.alias("fault"), F.coalesce(missing, F.lit(0)).cast("long").alias("missing_before"),
        F.coalesce(~F.concat("last_initial", initial).isin("su", "ua", "au"), F.lit(False)).alias("misplaced"),
    )


def _edits(placed: DataFrame) -> DataFrame:
    """(conv_id, place, step, edit, made_role) for every edit; those at the end of a conversation have a place of their own."""
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)

    def edits_of(conversation: Iterator[str]) -> Iterator[tuple[int, int, str, str | None]]:
        state, initials = 0, []

        def seen():
            for k in conversation:
                initials.append(k.lower())
                yield k

        for place, edits in enumerate(cheapest_edits(seen())):
            for step, edit in enumerate(edits):
                role = _made_role(state) if edit in "IR" else None
                if edit != "D":
                    state = _NEXT[state, role[0] if role else initials[place]]
                yield place + 1, step, _EDITS[edit], role

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (row for batch in batches for row in zip(batch.column("conv_id").to_pylist(), batch.column("kind").to_pylist()))
        rows = ((conv_id, *edit) for conv_id, group in groupby(turns, lambda t: t[0]) for edit in edits_of(k for _, k in group))
        while some := [*islice(rows, 10_000)]:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), kinds)], names)

    names, kinds = ["conv_id", "place", "step", "edit", "made_role"], [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string()]
    turns = placed.select("conv_id", "place", kind.alias("kind")).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return turns.select("conv_id", "kind").mapInArrow(run, "conv_id long, place int, step int, edit string, made_role string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair of each conversation in ``turns`` (conv_id, turn, role, text).

    After the repair a conversation is empty, or user and assistant turns
    alternate from the first to the last, perhaps after a system turn. Rows
    come with conv_id, place and step (their order), edit (Keep, Rerole, Delete
    or Insert), role and text after it, turn, fault (blank, duplicate of an
    earlier turn, or truncated: no mark ends the sentence), cost,
    missing_before (turn numbers that are missing before this turn) and misplaced
    (the role cannot follow the one before). Without the deleted rows they are
    the repaired conversation.

    Turns are taken by number, those without one first, equal numbers by role
    and text. A null text is blank, a null role matches none; rows without a
    conv_id form one conversation. Other columns play no part.
    """
    work = Workspace(turns.sparkSession, "conversations")
    placed = work.save(_placed(turns.withColumn("conv_id", F.col("conv_id").cast("long"))), "placed")
    edits = _edits(placed).select(F.col("conv_id").alias("id"), F.col("place").alias("at"), "step", "edit", "made_role")
    # Only a turn's own edit, the last of its place, has its text and faults; inserted turns are empty.
    own = F.col("id").eqNullSafe(F.col("conv_id")) & (F.col("at") == F.col("place")) & (F.col("edit") != "Insert")
    cost = F.create_map(*(F.lit(x) for pair in COST.items() for x in pair))[F.col("edit")]
    cut = F.when((F.col("fault") == "truncated") & (F.col("edit") != "Delete"), TRUNCATED_COST).otherwise(0)
    return edits.join(placed, own, "left").select(
        F.col("id").alias("conv_id"), F.col("at").alias("place"), "step", "edit", F.coalesce("made_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        "turn", "fault", (cost + cut).cast("long").alias("cost"), F.coalesce("missing_before", F.lit(0).cast("long")).alias("missing_before"), F.coalesce("misplaced", F.lit(False)).alias("misplaced"),
    )


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``.

    Returns conv_id, gaps, blank, duplicate, truncated, illegal (misplaced
    roles), cost, audit (initials of the edits in their order) and
    repaired_sha256, the digest of the repaired lines ``role:text``. A
    conversation streams through one task, as its digest needs every line in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conv_id, group in groupby(rows, lambda r: r[0]):
            audit, digest, between = [], hashlib.sha256(), b""
            for _, edit, role, text in group:
                audit.append(edit[0])
                if edit != "Delete":
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array(["".join(audit)]), pa.array([digest.hexdigest()])], ["id", "audit", "repaired_sha256"])

    edits = Workspace(edits.sparkSession, "repairs").save(edits, "edits")
    told = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "edit", "role", "text")
    counts = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    sums = edits.groupBy("conv_id").agg(F.sum("missing_before").alias("gaps"), *counts, F.count_if("misplaced").alias("illegal"), F.sum("cost").alias("cost"))
    return sums.join(told.mapInArrow(run, "id long, audit string, repaired_sha256 string"), F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
