"""Repairs the structure of conversations at the least cost.

A sound conversation may open with a system turn and then alternates between user and assistant, ending with an
assistant.  Turns can be kept, given another role or deleted, and empty turns inserted.  The cheapest repair is the
lightest derivation of a weighted hypergraph.  An item says how the turns from some place on can be repaired when a
given role came before; each edit deduces it from an item that lies further on.  Items wait in an agenda and are
final when they leave it, lightest first, because a deduction never weighs less than what it rests on.

Only a letter for each turn goes into a derivation, never its text, and long conversations are derived in blocks
from their end, so memory stays at a few bytes a turn.  Most conversations are alike in these letters, and workers
remember their repairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.tables import written

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
UNFINISHED_COST = 1

BLOCK = 1024

# Which role may follow: before the first turn, after a system, a user and an assistant turn.
_STATES = "-sua"
_END = "."
_FOLLOWS = {"-": "u", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
# The last character that isn't white space ends a sentence.
_FINISHED = r"[.!?][\x20\x09-\x0D]*\z"
_SAID = r"[^\x20\x09-\x0D]"


def _edits(letter: str, state: str) -> Iterator[tuple[str, str, int]]:
    """Ways to treat a turn after ``state``: the edit, the state after it and what it costs.

    ``letter`` is the initial of the turn's role, a capital if its text breaks off, or x if it must go.
    """
    yield DELETE, state, COSTS[DELETE]
    if letter == "x":
        return
    cost = UNFINISHED_COST if letter.isupper() else 0
    following = _FOLLOWS[state]
    yield REROLE, following, COSTS[REROLE] + cost
    if letter.lower() == following or (state == "-" and letter.lower() == "s"):
        yield KEEP, letter.lower(), COSTS[KEEP] + cost


class Derivation(NamedTuple):
    """For each state the least cost of repairing some turns, and at every place an edit and the state after it."""

    costs: dict[str, int]
    edits: dict[str, str]
    following: dict[str, str]


def derived(turns: str, after: dict[str, int]) -> Derivation:
    """The lightest repairs of ``turns``, given the costs of what follows them.

    Weights are (cost, turns covered, edit), in this order: an edit that is free covers a turn more, so none makes an
    item lighter.  An edit leads to one state only, which is why the first edit decides between repairs at the same
    cost: the rest can't differ where it is the same.
    """
    # Deductions by turn and by the state of the item they rest on: the edit, the state before it, its cost.
    backwards: dict[str, dict[str, list[tuple[str, str, int]]]] = {letter: {} for letter in set(turns)}
    for letter, rules in backwards.items():
        for state in _STATES:
            for edit, following, cost in _edits(letter, state):
                rules.setdefault(following, []).append((edit, state, cost))
    agenda = [(cost, 0, _END, state, state) for state, cost in after.items()]
    heapify(agenda)
    final: list[dict[str, tuple[int, str, str]]] = [{} for _ in range(len(turns) + 1)]
    while len(final[-1]) < len(_STATES):
        cost, covered, edit, state, following = heappop(agenda)
        if state in final[covered]:
            continue
        final[covered][state] = cost, edit, following
        for earlier in _STATES:
            if _FOLLOWS[earlier] == state:
                heappush(agenda, (cost + COSTS[INSERT], covered, INSERT, earlier, state))
        if covered < len(turns):
            for edit, earlier, more in backwards[turns[-1 - covered]].get(state, ()):
                heappush(agenda, (cost + more, covered + 1, edit, earlier, state))

    def letters(part: int, state: str) -> str:
        # Items that still waited when the goal was final are on no lightest repair.
        return "".join(items[state][part] if state in items else _END for items in reversed(final))

    return Derivation({state: final[-1][state][0] for state in _STATES}, {state: letters(1, state) for state in _STATES},
                      {state: letters(2, state) for state in _STATES})


def _steps(derivations: list[Derivation]) -> Iterator[tuple[str, str]]:
    """The edits of the whole repair in order, each with the state after it."""
    state = _STATES[0]
    for block in derivations:
        place = 0
        while (edit := block.edits[state][place]) != _END:
            state = block.following[state][place]
            yield edit, state
            place += edit != INSERT


def _repair(turns: str) -> tuple[int, str, str]:
    # A conversation is sound if nothing was said or an assistant had the last word.
    costs, blocks = {"-": 0, "a": 0}, []
    for end in range(len(turns), 0, -BLOCK):
        blocks.append(derived(turns[max(0, end - BLOCK):end], costs))
        costs = blocks[-1].costs
    steps = list(_steps(blocks[::-1]))
    return costs["-"], "".join(edit for edit, _ in steps), "".join(state for _, state in steps)


_remembered = lru_cache(maxsize=1 << 16)(_repair)


def cheapest_repair(turns: str) -> tuple[int, str, str]:
    """The cheapest repair of a conversation: its cost, its edits, and the initial of the last role after each.

    ``turns`` has a letter for each turn: the initial of its role (s, u, a, or o for any other), in capitals if its text
    breaks off, or x if the turn must go.  Of equally cheap repairs it is the one whose edits come first in ASCII.
    """
    return _remembered(turns) if len(turns) <= BLOCK else _repair(turns)


def _digest() -> Column:
    """A digest of a turn's role and text."""
    said = F.coalesce("text", F.lit(""))
    return F.unhex(F.md5(F.concat_ws(":", F.coalesce(F.length("role"), F.lit(-1)).cast("string"), F.col("role"), said)))


def judged_turns(turns: DataFrame) -> DataFrame:
    """Per turn: its conversation, number, place, a digest, its fault if any, its role's initial, and what was before it.

    Turns stand in the order of their numbers, those without one first; turns with the same number have a fixed order.
    """
    said = F.coalesce("text", F.lit(""))
    light = turns.select("conv_id", "turn", _digest().alias("digest"), F.coalesce(F.substring("role", 1, 1), F.lit("")).alias("initial"),
                         (~said.rlike(_SAID)).alias("blank"), said.rlike(_FINISHED).alias("finished"))
    spoken = Window.partitionBy("conv_id", "digest").orderBy("turn")
    order = Window.partitionBy("conv_id").orderBy("turn", "digest")
    fault = (F.when(F.col("blank"), "blank").when(F.row_number().over(spoken) > 1, "duplicate")
             .when(~F.col("finished"), "truncated"))
    # Both windows need the turns of a conversation together, which one shuffle of these short rows provides.
    return (light.repartition("conv_id").withColumn("fault", fault)
            .select("conv_id", "turn", "digest", "initial", "fault", F.row_number().over(order).alias("place"),
                    F.lag("initial").over(order).alias("before"), F.lag("turn").over(order).alias("turn_before")))


def repairs(judged: DataFrame) -> DataFrame:
    """Per conversation: its faults and the cheapest repair.

    Columns: conv_id, gaps (turn numbers that are missing), blank, duplicate, truncated, illegal (turns that may not follow
    the one before), cost, audit (the edits' initials in order), states (the role that spoke last after each edit).
    """
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known))
              .otherwise(known))
    follows = F.concat("before", "initial").isin("su", "ua", "au")
    new = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))
    counted = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(new), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if(~follows).alias("illegal"),
        F.array_sort(F.collect_list(F.struct("place", letter.alias("letter")))).alias("turns"))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [cheapest_repair(turns) for turns in batch.column(6).to_pylist()]
            cost, audit, states = zip(*found) if found else ((), (), ())
            yield pa.record_batch([*batch.columns[:6], pa.array(cost, pa.int64()), pa.array(audit, pa.string()), pa.array(states, pa.string())],
                                  [*batch.schema.names[:6], "cost", "audit", "states"])

    return counted.withColumn("turns", F.array_join("turns.letter", "")).mapInArrow(
        batches, "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                 "cost bigint, audit string, states string")


def _steps_taken(repaired: DataFrame) -> DataFrame:
    """A row for every turn that a repair leaves: conv_id, step, edit, the place it had, its role if that is new."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for conv_id, audit, states in zip(*(batch.column(n).to_pylist() for n in range(3))):
                place, steps = 0, []
                for step, (edit, state) in enumerate(zip(audit, states), 1):
                    place += edit != INSERT
                    if edit != DELETE:
                        steps.append((conv_id, step, edit, None if edit == INSERT else place, None if edit == KEEP else _ROLES[state]))
                if steps:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(zip(*steps), (pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.string()))],
                        ["conv_id", "step", "edit", "place", "new_role"])

    return repaired.select("conv_id", "audit", "states").mapInArrow(
        batches, "conv_id bigint, step bigint, edit string, place int, new_role string")


def repaired_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                           text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Repairs conversations; returns one row for each of them, and their repaired turns.

    The first has the columns of ``repairs``, the second conv_id, step (the order), edit, role and text.  Blank and
    repeated turns are deleted; a null text is blank.  A null or unknown role has to be replaced.  Turns without a
    conversation belong to none and are left out.  Repeated rows are repeated turns.  Other columns are ignored.
    """
    named = turns.select(F.col(conv_id).cast("bigint").alias("conv_id"), F.col(turn).cast("bigint").alias("turn"),
                         F.col(role).cast("string").alias("role"), F.col(text).cast("string").alias("text")).filter("conv_id IS NOT NULL")
    judged = written(judged_turns(named), "judged-turns")
    repaired = written(repairs(judged), "repairs")
    # Turns that stay differ from one another in a conversation, so their digest finds the text.
    texts = named.select("conv_id", _digest().alias("digest"), "role", "text").dropDuplicates(["conv_id", "digest"])
    rows = (_steps_taken(repaired).join(judged.select("conv_id", "place", "digest"), ["conv_id", "place"], "left")
            .join(texts, ["conv_id", "digest"], "left")
            .select("conv_id", "step", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    return repaired, rows


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256``, the digest of its turns as role:text in lines.  Texts pass by one after another."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None

        def done() -> pa.RecordBatch:
            return pa.record_batch([pa.array([current[0]], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

        for batch in rows:
            for key, role, text in zip(*(batch.column(n).to_pylist() for n in range(3))):
                if current != (key,):
                    if current:
                        yield done()
                    current, digest = (key,), sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role or ''}:{text or ''}".encode("utf-8", "surrogatepass"))
        if current:
            yield done()

    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "step").select("conv_id", "role", "text")
            .mapInArrow(batches, "conv_id bigint, sha256 string"))
