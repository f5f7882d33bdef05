"""Links between vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from monsoon.llm import near_vectors

SCHEMA = "vec_id long, embedding array<float>, a string, cosine double, pivot long"


def _expected(vectors: dict[int, list[float]], least: float) -> dict[int, tuple[int, int]]:
    """Links and the smallest reachable id of each vector, by looking at all pairs."""
    ids = sorted(vectors)
    units = np.array([np.float64(vectors[i]) / np.linalg.norm(np.float64(vectors[i])) for i in ids])
    linked = units @ units.T >= least
    component = np.arange(len(ids))
    for _ in ids:
        component = np.where(linked, component[None, :], len(ids)).min(1)
    return {i: (int(linked[k].sum()) - 1, ids[component[k]]) for k, i in enumerate(ids)}


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, a tight group, one spread to the edge of a link, a chain, copies and multiples."""
    random = np.random.default_rng(3)
    rows = [list(v) for v in random.normal(size=(300, 24))]
    center, wide = random.normal(size=(2, 24))
    rows += [list(center + 0.05 * random.normal(size=24)) for _ in range(60)]
    rows += [list(wide + 0.33 * random.normal(size=24)) for _ in range(60)]
    chain = np.eye(24)
    rows += [list(np.cos(t) * chain[0] + np.sin(t) * chain[1]) for t in np.arange(0, 3, 0.4)]
    rows += [rows[0], [2 * x for x in rows[1]], [-x for x in rows[2]]]
    return {i + 1: [float(x) for x in np.float32(row)] for i, row in enumerate(rows)}


def test_links_equal_those_of_all_pairs(spark, vectors):
    rows = [(i, v, "a", 0.0, 1) for i, v in vectors.items()]
    found = near_vectors.group_near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    want = _expected(vectors, near_vectors.LEAST_COSINE)
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == want
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)
    assert max(n for n, _ in want.values()) >= 59


def test_vectors_without_direction_have_no_links(spark):
    one = [1.0, 2.0, 3.0]
    rows = [
        (1, one),
        (2, None),
        (3, []),
        (4, [0.0, 0.0, 0.0]),
        (5, [1.0, None, 3.0]),
        (6, [1.0, float("nan"), 3.0]),
        (7, [1.0, float("inf"), 3.0]),
        (8, [1.0, 2.0]),
        (9, one),
        (9, one),
        (None, one),
    ]
    table = spark.createDataFrame([(i, v, None, None, None) for i, v in rows], SCHEMA)
    found = [tuple(r) for r in near_vectors.group_near_vectors(table).collect()]
    own = [(i, 0, i, True) for i in range(2, 9)]
    assert sorted(found, key=str) == sorted([(1, 1, 1, True), (9, 1, 1, False), (9, 1, 1, False), (None, 0, None, False), *own], key=str)
    assert near_vectors.group_near_vectors(table.where("vec_id < 0")).collect() == []


@pytest.mark.parametrize("count", [1_000, 100_000, 10_000_000])
def test_linked_vectors_share_a_filter_at_every_size(count):
    random, least = np.random.default_rng(count), near_vectors.LEAST_COSINE
    a, side = random.normal(size=(2, 200, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    side -= (side * a).sum(1)[:, None] * a
    b = least * a + (1 - least**2) ** 0.5 * side / np.linalg.norm(side, axis=1)[:, None]
    pairs = zip(near_vectors.filters_of(a, count, least), near_vectors.filters_of(b, count, least))
    assert np.mean([len(np.intersect1d(x, y)) > 0 for x, y in pairs]) >= 0.98
