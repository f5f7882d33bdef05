"""Gradient-boosted trees learned from counts of feature combinations, compiled to Column expressions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import exp, log

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Cell:
    """One combination of feature values, with how many positive and negative examples have it."""

    values: tuple[int, ...]
    positive: float
    negative: float


@dataclass(frozen=True)
class Tree:
    """A split ``value[feature] <= bound``, or a leaf when ``feature`` is negative."""

    feature: int
    bound: int = 0
    score: float = 0.0
    below: Tree | None = None
    above: Tree | None = None

    def of(self, values: tuple[int, ...]) -> float:
        """The tree's score for one combination."""
        if self.feature < 0:
            return self.score
        return (self.below if values[self.feature] <= self.bound else self.above).of(values)

    def column(self, features: list[Column]) -> Column:
        """The same as nested conditions."""
        if self.feature < 0:
            return F.lit(self.score)
        below, above = self.below.column(features), self.above.column(features)
        return F.when(features[self.feature] <= self.bound, below).otherwise(above)


def _grow(cells: list[tuple[Cell, float, float]], depth: int, rate: float) -> Tree:
    """Fit gradients and curvatures with a tree of at most ``depth`` splits on a path."""

    def gain(part: list[tuple[Cell, float, float]]) -> float:
        slope, curve = sum(g for _, g, _ in part), sum(h for *_, h in part)
        return slope * slope / (curve + 1.0)

    best = (1e-6, -1, 0)
    if depth:
        for feature in range(len(cells[0][0].values)):
            for bound in sorted({c.values[feature] for c, *_ in cells})[:-1]:
                below = [x for x in cells if x[0].values[feature] <= bound]
                above = [x for x in cells if x[0].values[feature] > bound]
                best = max(best, (gain(below) + gain(above) - gain(cells), -feature - 2, -bound))
    if best[1] == -1:
        slope, curve = sum(g for _, g, _ in cells), sum(h for *_, h in cells)
        return Tree(-1, score=rate * slope / (curve + 1.0))
    feature, bound = -best[1] - 2, -best[2]
    below = [x for x in cells if x[0].values[feature] <= bound]
    above = [x for x in cells if x[0].values[feature] > bound]
    return Tree(feature, bound, below=_grow(below, depth - 1, rate), above=_grow(above, depth - 1, rate))


def boost(cells: list[Cell], rounds: int = 20, depth: int = 3, rate: float = 0.4) -> list[Tree]:
    """Trees whose summed scores are the log odds of a positive example."""
    trees: list[Tree] = []
    total = [0.0] * len(cells)
    for _ in range(rounds if cells else 0):
        slopes = []
        for cell, score in zip(cells, total):
            chance, n = 1 / (1 + exp(-score)), cell.positive + cell.negative
            slopes.append((cell, cell.positive - n * chance, n * chance * (1 - chance)))
        trees.append(_grow(slopes, depth, rate))
        total = [score + trees[-1].of(cell.values) for cell, score in zip(cells, total)]
    return trees


def log_odds(trees: list[Tree], features: list[Column]) -> Column:
    """The summed scores as one expression."""
    return reduce(Column.__add__, [tree.column(features) for tree in trees], F.lit(0.0))


def threshold_for(trees: list[Tree], cells: list[Cell], precision: float) -> float:
    """The lowest score from which on at least this share of the examples is positive; infinite if none."""
    scored = sorted(((sum(t.of(c.values) for t in trees), c) for c in cells), key=lambda x: -x[0])
    positive = negative = 0.0
    found = float("inf")
    for i, (score, cell) in enumerate(scored):
        positive, negative = positive + cell.positive, negative + cell.negative
        last = i + 1 == len(scored) or scored[i + 1][0] < score
        if last and positive and positive >= precision * (positive + negative) and score > log(precision / (1 - precision)) / 2:
            found = score
    return found
