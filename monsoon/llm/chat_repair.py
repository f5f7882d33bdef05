"""Repair the structure of conversations with the fewest edits.

A sound conversation is empty, or has an optional system turn and then user and assistant in turn. Each
conversation is repaired by a lightest derivation: an item says that the first turns have been dealt with and
which role came last, and a deduction adds an edit of the next turn, or an inserted one, at a cost. Items wait
on an agenda and are final once they are popped, until the goal is. An item's weight is its cost and then its edits
as a text, and every deduction makes it larger, so the first weight popped is the least.

Edits are planned from a few bytes of each turn. The texts are then streamed past the plan in order, so a task
never holds the texts of a long conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from monsoon.llm.batches import map_rows, slices
from monsoon.session import new_run_dir

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
# An unfinished turn that stays costs this much more.
TRUNCATED_COST = 3

# The role that may follow each one; a conversation starts with any but an assistant, and ends with one.
START, SYSTEM, USER, ASSISTANT, GOAL = "", "s", "u", "a", "goal"
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}

WHITE_SPACE = " \t\n\x0b\x0c\r"


class Turn(NamedTuple):
    """What counts of a turn: the first letter of its role, and whether it must go or is unfinished."""

    initial: str
    spoilt: bool
    truncated: bool


class Edits(NamedTuple):
    """A list of edits that shares its beginning with others."""

    before: Edits | None
    letter: str
    length: int

    def text(self) -> str:
        letters, edits = [], self
        while edits.before is not None:
            letters.append(edits.letter)
            edits = edits.before
        return "".join(reversed(letters))


def comes_first(a: Edits, b: Edits) -> bool:
    """Whether ``a`` is less than ``b`` as a text. Only what follows their common beginning is compared."""
    own: list[str] = []
    other: list[str] = []
    while a is not b:
        if a.length >= b.length:
            own.append(a.letter)
            a = a.before
        else:
            other.append(b.letter)
            b = b.before
    return own[::-1] < other[::-1]


def deductions(turns: list[Turn], done: int, last: str) -> Iterator[tuple[int, str, str, int]]:
    """What follows from an item: turns dealt with, the last role, the edit and its cost."""
    yield done, NEXT[last], INSERT, COSTS[INSERT]
    if done == len(turns):
        if last in (START, ASSISTANT):
            yield done + 1, GOAL, "", 0
        return
    turn = turns[done]
    yield done + 1, last, DELETE, COSTS[DELETE]
    if turn.spoilt:
        return
    extra = TRUNCATED_COST if turn.truncated else 0
    if turn.initial == NEXT[last] or (last == START and turn.initial == SYSTEM):
        yield done + 1, turn.initial, KEEP, COSTS[KEEP] + extra
    yield done + 1, NEXT[last], REROLE, COSTS[REROLE] + extra


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The least cost of a sound conversation, and the edits that lead there; of equal ones the first as a text.

    Deductions from an item have a higher cost, or as high a one and one more turn dealt with. So items are popped in
    order of both, and then all ways to reach them at that cost are known.
    """
    best = {(0, START): (0, Edits(None, "", 0))}
    agenda, final = [(0, 0, START)], set()
    while True:
        cost, done, last = heappop(agenda)
        if (done, last) in final:
            continue
        final.add((done, last))
        edits = best[done, last][1]
        if last == GOAL:
            return cost, edits.text()
        for then, role, letter, more in deductions(turns, done, last):
            item, weight = (then, role), cost + more
            longer = Edits(edits, letter, edits.length + 1)
            known = best.get(item)
            if known is None or weight < known[0]:
                heappush(agenda, (weight, then, role))
                best[item] = weight, longer
            elif weight == known[0] and item not in final and comes_first(longer, known[1]):
                best[item] = weight, longer


def _order(rows: DataFrame) -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def _prepared(rows: DataFrame) -> DataFrame:
    whole = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), whole("role"), whole("text"))
    return rows.withColumn("digest", F.sha2("text", 256))


PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def plan_repairs(rows: DataFrame) -> DataFrame:
    """Faults of each conversation and the edits that repair it.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first and the last; how many turns are
    ``blank``, ``duplicate`` (role and text came before) and else ``truncated`` (without an end mark); ``illegal``, the
    neighbours whose roles may not follow each other; and the ``cost`` and letters (``audit``) of the cheapest edits:
    keep, change role, delete and insert. Turns are taken in order, nulls first, ties by role and text digest. Null
    roles and texts count as empty; rows without a ``conv_id`` are one conversation.
    """
    end = F.right(F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), F.lit(1))
    light = _prepared(rows).select("conv_id", F.struct("turn", "role", "digest", end.alias("end")).alias("row"))
    grouped = light.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def plan(own: list[dict]) -> tuple:
        numbers = {row["turn"] for row in own} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        seen, turns, blank, duplicate, truncated = set(), [], 0, 0, 0
        for row in own:
            text = row["role"], row["digest"]
            faults = [not row["end"], text in seen, row["end"] not in (".", "!", "?")]
            first = faults.index(True) if True in faults else None
            blank, duplicate, truncated = blank + (first == 0), duplicate + (first == 1), truncated + (first == 2)
            seen.add(text)
            turns.append(Turn(row["role"][:1], first in (0, 1), first == 2))
        initials = [turn.initial for turn in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        return gaps, blank, duplicate, truncated, illegal, *cheapest_edits(turns)

    names = [f.name for f in StructType.fromDDL(PLAN)][1:]

    def make():
        def apply(ids, conversations):
            made = [plan(own) for own in conversations]
            return {"conv_id": ids} | {name: [row[i] for row in made] for i, name in enumerate(names)}

        return apply

    return map_rows(grouped, make, PLAN)


def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Apply plans to turns: conversation, place from 0, role and text of each turn that is left.

    ``rows`` has conversation, plan, role and text; a row with a plan begins each conversation, its turns follow.
    """
    conversation, letters, last, place = None, iter(()), START, 0

    def inserted(letter: str) -> tuple:
        nonlocal last, place
        last, place = NEXT[last], place + 1
        return conversation, place - 1, NAMES[last], ""

    for conv_id, audit, role, text in rows:
        if audit is not None:
            yield from map(inserted, letters)
            conversation, letters, last, place = conv_id, iter(audit), START, 0
            continue
        for letter in letters:
            if letter != INSERT:
                break
            yield inserted(letter)
        if letter == DELETE:
            continue
        last = role[:1] if letter == KEEP else NEXT[last]
        yield conversation, place, role if letter == KEEP else NAMES[last], text
        place += 1
    yield from map(inserted, letters)


def repair_conversations(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id, place, role, text``, with places from 0.

    ``plans`` are those that ``plan_repairs`` made of ``rows``. A task has whole conversations, in order.
    """
    none = lambda kind: F.lit(None).cast(kind)
    heads = plans.select("conv_id", "audit", none("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    turns = _prepared(rows).select("conv_id", none("string").alias("audit"), "turn", "role", "text", "digest")
    both = heads.withColumn("digest", F.lit("")).unionByName(turns)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order(both))
    struct = StructType.fromDDL("conv_id long, place long, role string, text string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = to_arrow_schema(struct)
        parts = (part for batch in batches for part in slices(batch))
        made, size = [], 0
        for row in edited(row for part in parts for row in zip(*(column.to_pylist() for column in part.columns))):
            made.append(row)
            size += len(row[3]) + 64
            if size > 4 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), out)], schema=out)
                made, size = [], 0
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), out)], schema=out)

    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(run, struct)


def digest_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: the digest of ``role:text`` of each conversation's turns, joined by line ends.

    ``turns`` come from ``repair_conversations``, which keeps the order that this relies on.
    """
    struct = StructType.fromDDL("conv_id long, repaired_sha256 string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = to_arrow_schema(struct)
        conversation, digest = None, None
        for batch in batches:
            ids, digests = [], []
            for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 0:
                    if digest is not None:
                        ids.append(conversation)
                        digests.append(digest.hexdigest())
                    conversation, digest = conv_id, sha256()
                digest.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
            yield pa.RecordBatch.from_pydict({"conv_id": ids, "repaired_sha256": digests}, schema=out)
        if digest is not None:
            yield pa.RecordBatch.from_pydict({"conv_id": [conversation], "repaired_sha256": [digest.hexdigest()]}, schema=out)

    return turns.mapInArrow(run, struct)


def audit_repairs(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """The plan of every conversation in ``conversations``, with the digest of what it leads to.

    ``rows`` may lack some of them: those have no faults and stay empty. See ``plan_repairs`` for the columns.
    """
    spark, folder = rows.sparkSession, new_run_dir(rows.sparkSession, "chat-repair")
    plan_repairs(rows).write.parquet(f"{folder}/plans")
    plans = spark.read.parquet(f"{folder}/plans")
    digests = digest_turns(repair_conversations(rows, plans)).withColumnRenamed("conv_id", "digested")
    known = conversations.select(F.col("conv_id").cast("long").alias("known")).distinct()
    found = known.join(plans, F.col("known").eqNullSafe(F.col("conv_id")), "left")
    found = found.join(digests, F.col("known").eqNullSafe(F.col("digested")), "left")
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in plans.columns[1:-1]]
    empty = F.lit(sha256().hexdigest())
    return found.select(
        F.col("known").alias("conv_id"),
        *counts,
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", empty).alias("repaired_sha256"),
    )
