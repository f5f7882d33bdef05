"""Manifests against a tree built from plain lists."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from monsoon.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, branch string, place long"


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text):
    fields = (row[0], row[1], row[2], row[3], text)
    return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_digest(*last[i : i + 8]) for i in range(0, len(last), 8)])
    return levels


def _climb(levels, place, leaf):
    """The siblings on the way up from a place, and the node that another leaf there leads to."""
    beside = []
    for level in levels[:-1]:
        start = place - place % 8
        run = level[start : start + 8]
        beside += run[: place - start] + run[place - start + 1 :]
        leaf = _digest(*run[: place - start], leaf, *run[place - start + 1 :])
        place //= 8
    return beside, leaf


def _expected(rows, received):
    first = lambda value: (value is not None, value if value is not None else 0)
    branches = {}
    for row in rows:
        branches.setdefault(row[2], []).append(row)
    names = sorted(branches, key=lambda name: (name is not None, (name or "").encode()))
    for own in branches.values():
        own.sort(key=lambda r: (first(r[0]), _leaf(r, r[4])))
    trees = {name: _levels([_leaf(r, r[4]) for r in branches[name]]) for name in names}
    top = _levels([trees[name][-1][0] for name in names])
    root, out = top[-1][0], []
    for k, name in enumerate(names):
        for i, row in enumerate(branches[name]):
            low, node = _climb(trees[name], i, _leaf(row, received(row[4])))
            high, node = _climb(top, k, node)
            out.append((row[0], _leaf(row, row[4]), trees[name][-1][0], root, _digest(*low, *high), node, node == root))
    return sorted(out, key=str)


def _checked(spark, rows, received):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    return sorted((tuple(r) for r in manifest.verify_received(table, received).collect()), key=str)


@pytest.mark.parametrize("count", [1, 8, 9, 512, 513, 600])
def test_branches_of_every_height(spark, count):
    """The changed texts are made up for the test."""
    rows = [(i, "web", "en", None, f"Text {i}") for i in range(count)]
    rows += [(10_000 + i, None, lang, i, "É") for i, lang in enumerate([None, "", "de", "zh", "é"])]
    changed = F.when(F.col("text").endswith("7"), F.lower("text")).otherwise(F.col("text"))
    assert _checked(spark, rows, changed) == _expected(rows, lambda t: t.lower() if t.endswith("7") else t)


def test_nulls_and_repeated_rows(spark):
    rows = [(None, None, None, None, None), (1, "a", "en", 1, None), (1, "a", "en", 1, None), (1, "b", "en", 1, ""), (None, "a", "en", 2, "A" * 200_000)]
    assert _checked(spark, rows, F.col("text")) == _expected(rows, lambda t: t)
    # A text that got lost on the way is a change as well.
    assert sum(r[-1] for r in _checked(spark, rows, F.lit(None).cast("string"))) == 3
    assert _checked(spark, [], F.col("text")) == []


def test_versions_share_untouched_nodes():
    tree, height = manifest.build([str(i) for i in range(20)], None)
    version = manifest.replace_leaf(tree, height, 9, "changed")
    assert version.children[0] is tree.children[0] and version.children[2] is tree.children[2]
    assert [a is b for a, b in zip(version.children[1].children, tree.children[1].children)].count(False) == 1
    assert version.digest == manifest.build(["changed" if i == 9 else str(i) for i in range(20)], None)[0].digest != tree.digest
