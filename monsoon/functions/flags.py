"""Quality flag lists: merging within a group, combining two sides, formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def empty_flags() -> Column:
    return F.array().cast("array<string>")


def labels_where(pairs) -> Column:
    """Array of the labels whose condition holds, in the given order.

    Built from ``concat`` of one-element arrays so that it stays inside
    generated code (array filters with lambdas are interpreted per row).
    """
    parts = [F.when(F.coalesce(cond, F.lit(False)), F.array(F.lit(label))).otherwise(empty_flags()) for cond, label in pairs]
    return F.concat(*parts) if parts else empty_flags()


def any_true(c: Column, n: int) -> Column:
    """True when any of the first ``n`` elements of a boolean array column is true."""
    out = c[0]
    for i in range(1, n):
        out = out | c[i]
    return out


def count_true(c: Column, n: int) -> Column:
    """Number of true elements among the first ``n`` of a boolean array column."""
    out = c[0].cast("long")
    for i in range(1, n):
        out = out + c[i].cast("long")
    return out


def merge_flags(c: Column) -> Column:
    """Aggregate: sorted distinct union of a group's flag lists (empty, never null)."""
    # Empty lists, by far the most, add nothing and are not collected.
    lists = F.collect_set(F.when(F.size(c) > 0, c))
    return F.coalesce(F.array_sort(F.array_distinct(F.flatten(lists))), empty_flags())


def combine_flags(left: Column, right: Column) -> Column:
    """Sorted distinct union of two flag lists; an absent side counts as empty."""
    return F.array_sort(F.array_union(F.coalesce(left, empty_flags()), F.coalesce(right, empty_flags())))


def format_flags(c: Column) -> Column:
    """Flags as ``"A; B"``; no flags gives ``""``."""
    return F.coalesce(F.array_join(c, "; "), F.lit(""))
