"""Repairs of conversations against a search through all short lists of edits. The chats are made up for the tests."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from monsoon.llm import chat_repair

SOUND = re.compile(r"(s?(ua)+)?\Z")


def _outcome(turns, audit):
    """Cost of some edits and the roles that each turn left may have; None if a turn that must go stays."""
    rest, cost, roles = iter(turns), 0, []
    for letter in audit:
        turn = None if letter == "I" else next(rest)
        if turn and letter != "D" and turn.spoilt:
            return None
        cost += {"K": 0, "R": 3, "D": 4, "I": 3}[letter] + 3 * bool(turn and letter != "D" and turn.truncated)
        roles += [turn.initial] if letter == "K" else [] if letter == "D" else ["ua"]
    return cost, roles


def _searched(turns):
    """The cheapest edits of a few turns, found by trying all with up to three insertions."""
    best = (99, "")
    for inserted in range(4):
        for audit in map("".join, product("DIKR", repeat=len(turns) + inserted)):
            outcome = _outcome(turns, audit) if audit.count("I") == inserted else None
            if outcome and (outcome[0], audit) < best and any(SOUND.match("".join(r)) for r in product(*outcome[1])):
                best = outcome[0], audit
    return best


@pytest.mark.parametrize("initials", ["", "s", "u", "ua", "uu", "au", "sau", "uaa", "ssu", "tua", "usa", "auu"])
def test_edits_are_the_cheapest_of_all(initials):
    for faults in product(("", "spoilt", "truncated"), repeat=len(initials)):
        turns = [chat_repair.Turn(r, f == "spoilt", f == "truncated") for r, f in zip(initials, faults)]
        assert chat_repair.cheapest_edits(turns) == _searched(turns), (initials, faults)


def test_faults_and_repaired_texts(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 4, "user", "Bye."),
        (2, 0, "system", "Be kind."), (2, 0, "system", "Be kind."), (2, 1, "user", "And"), (2, 2, "assistant", " \n"),
        (3, None, None, None),
        (4, 1, "assistant", "x!"), (4, None, "user", "y?"),
        (None, 0, "user", "a."), (None, 1, "assistant", "b."),
    ]
    table = spark.createDataFrame([(*r, "q") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    known = table.select("conv_id").union(spark.range(9, 10))
    found = {r["conv_id"]: tuple(r)[1:] for r in chat_repair.audit_repairs(table.repartition(3), known).collect()}
    sha = lambda *lines: sha256("\n".join(lines).encode()).hexdigest()
    assert found == {
        1: (2, 0, 0, 0, 0, 3, "KKKI", sha("user:Hi.", "assistant:Hello.", "user:Bye.", "assistant:")),
        2: (0, 1, 1, 1, 1, 14, "KDKDI", sha("system:Be kind.", "user:And", "assistant:")),
        3: (0, 1, 0, 0, 0, 4, "D", sha()),
        4: (0, 0, 0, 0, 0, 0, "KK", sha("user:y?", "assistant:x!")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:a.", "assistant:b.")),
        9: (0, 0, 0, 0, 0, 0, "", sha()),
    }
    assert chat_repair.audit_repairs(table.limit(0), table.limit(0)).collect() == []


def test_long_conversation_with_long_texts(spark):
    rows = spark.range(6000).select(
        F.lit(1).alias("conv_id"),
        F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.col("id").cast("string"), F.repeat(F.lit("x"), F.lit(2000)), F.lit(".")).alias("text"),
    )
    (row,) = chat_repair.audit_repairs(rows, rows).collect()
    lines = [f"{'assistant' if i % 2 else 'user'}:{i}{'x' * 2000}." for i in range(6000)]
    assert row["audit"] == "K" * 6000 and row["repaired_sha256"] == sha256("\n".join(lines).encode()).hexdigest()
