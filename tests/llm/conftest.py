"""Rows that every corpus operator must take: nulls, empty and long texts, repeats and clashing names."""

from __future__ import annotations

import os
import random
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, ROOT)
# Python workers import the package by this path.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, score string, size int, base string"


def _prose(seed: int, n: int) -> list[str]:
    words = "the river and a small boat went under old bridges while children watched from green hills near town".split()
    chosen = random.Random(seed)
    return [chosen.choice(words) + chosen.choice(["", "s", "ing", "ed"]) for _ in range(n)]


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Invented texts; the personal data and the license lines in them are made up for the tests."""
    long, near = _prose(1, 30_000), _prose(2, 120)
    changed = [*near[:60], "different", *near[61:]]
    return [
        (1, " ".join(near)),
        (2, " ".join(changed)),
        (3, " ".join(near) + "\n"),
        (4, None),
        (5, ""),
        (6, " \t\n"),
        (7, " ".join(long)),
        (8, "one two three four"),
        (8, "one two three four"),
        (9, "ONE two  three four"),
        (None, "a text without an id"),
        (10, "write to jo.doe@mail.example.com or +1 (017) 555-7713, host 10.0.0.1, not 300.1.1.1"),
        (11, "cards 4111 1111 1111 1111 and then 4111111111111111 4111111111111111"),
        (12, "Licensed under CC BY-NC 4.0. All rights reserved."),
        (13, "12345 !!! 67"),
        (14, "é ß 中文   ''s 'll x²  <|endoftext|>\r\n\t y"),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, None, None, None, "r", "s", 1, "b") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
