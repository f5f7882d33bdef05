"""Vectors that point almost the same way, found by spherical-cap filters.

A filter is a direction; it holds the vectors that lean towards it by more than a threshold. Two similar vectors
meet in at least one of many filters almost surely, two unlike ones hardly ever. The directions are random product
codes: each joins one word from each block of coordinates, so a vector's filters are listed from its few scores
with the words, without a look at all directions. The number of vectors sets the threshold, so that filters
stay small, and the threshold sets the number of directions, so that linked vectors meet.

Near copies could make a quadratic number of links. Vectors within half the angle of a pivot are all linked with
each other, so they form a cap, and a vector is compared with whole caps: by the triangle inequality most are linked
as a whole or not at all. Only the members of the others are looked at one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import acos, ceil, cos, degrees

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from monsoon.llm.components import connected_components
from monsoon.session import new_run_dir

LEAST_COSINE = 0.9

# Filters that two vectors at the least cosine share on average; a pair is missed with a chance of about e to minus this.
SHARED_FILTERS = 12
# Vectors in a filter on average, and the largest share of all vectors that one may hold.
FILTER_VECTORS, LARGEST_SHARE = 64, 0.02
# Independent codes, and the words of a block that a code has at most before it takes one more block.
CODES, MOST_WORDS = 12, 1024
# Random half-spaces whose sides sketch a vector, 64 to a long, and how many standard deviations a sketch may be off.
SKETCH_LONGS, SKETCH_SLACK = 4, 5
# Vectors that are decoded at once.
DECODED_ROWS = 256
# Rounding errors never make a link by the triangle inequality; such pairs are computed.
MARGIN = 1e-9


def _cap_density(steps: np.ndarray, dims: int) -> np.ndarray:
    """How often a random unit vector has each of these inner products with a fixed one; sums to 1."""
    weights = np.maximum(1 - steps**2, 1e-300) ** (max(dims - 3, 0) / 2)
    return weights / weights.sum()


def choose_filters(vectors: int, dims: int, least: float) -> tuple[float, float]:
    """The threshold and the number of directions for so many vectors."""
    steps = np.linspace(-1, 1, 2001)
    density = _cap_density(steps, dims)
    share = min(LARGEST_SHARE, FILTER_VECTORS / max(vectors, 1))
    above = np.cumsum(density[::-1])[::-1]
    start = int(np.argmax(above <= share))
    threshold = steps[start]
    # The second vector leans as the first one does, plus a part at random.
    side = _cap_density(steps, max(dims - 1, 2))
    beyond = np.append(np.cumsum(side[::-1])[::-1], 0.0)
    lean = steps[start:]
    needed = (threshold - least * lean) / np.sqrt((1 - least**2) * np.maximum(1 - lean**2, 1e-12))
    both = float((density[start:] * beyond[np.searchsorted(steps, needed)]).sum())
    return float(threshold), SHARED_FILTERS / both


@dataclass(frozen=True)
class ProductCode:
    """Filter directions for vectors of one length."""

    threshold: float
    words: tuple[np.ndarray, ...]

    def decode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and number of every direction that a row of ``units`` exceeds the threshold of, and of its best one.

        Words are added block by block; a beginning is dropped once the best rest can't lift it over the threshold.
        """
        scores = [units @ words.T for words in self.words]
        rest = np.cumsum([s.max(1) for s in scores][::-1], axis=0)[::-1]
        # The best direction itself always counts, so every vector has a filter.
        needed = np.minimum(self.threshold, rest[0]) - 1e-12
        rows, codes, sums = np.arange(len(units)), np.zeros(len(units), np.int64), np.zeros(len(units))
        for k, block in enumerate(scores):
            reached = sums[:, None] + block[rows]
            later = rest[k + 1][rows] if k + 1 < len(scores) else 0.0
            keep, word = np.nonzero(reached >= (needed[rows] - later)[:, None])
            rows, codes, sums = rows[keep], codes[keep] * block.shape[1] + word, reached[keep, word]
        return rows, codes


@lru_cache(maxsize=4)
def product_codes(vectors: int, dims: int, least: float) -> list[ProductCode]:
    """The codes for so many vectors of this length; the same in every task."""
    random = np.random.default_rng(dims)
    threshold, directions = choose_filters(vectors, dims, least)
    blocks = min(2, dims)
    while blocks < dims and (directions / CODES) ** (1 / blocks) > MOST_WORDS:
        blocks += 1
    count = max(2, ceil((directions / CODES) ** (1 / blocks)))

    def code() -> ProductCode:
        # Blocks are stretches of coordinates after a random turn, which spreads every vector evenly over them.
        turn, words = np.linalg.qr(random.normal(size=(dims, dims)))[0], []
        for axes in np.array_split(turn, blocks):
            block = random.normal(size=(count, len(axes)))
            words.append(block / np.linalg.norm(block, axis=1)[:, None] * np.sqrt(len(axes) / dims) @ axes)
        return ProductCode(threshold, tuple(words))

    return [code() for _ in range(CODES)]


@lru_cache(maxsize=4)
def half_spaces(dims: int) -> np.ndarray:
    """The half-spaces of all sketches of vectors of this length."""
    return np.random.default_rng([dims, 1]).normal(size=(dims, 64 * SKETCH_LONGS))


def filters_of(units: np.ndarray, vectors: int, least: float) -> list[np.ndarray]:
    """The filters of each row of ``units``, one of so many vectors; other lengths have other filters."""
    dims = units.shape[1]
    found = [code.decode(units) for code in product_codes(vectors, dims, least)]
    rows = np.concatenate([r for r, _ in found])
    numbers = np.concatenate([(n * CODES + i) * 4096 + dims % 4096 for i, (_, n) in enumerate(found)])
    order = np.argsort(rows, kind="stable")
    return np.split(numbers[order], np.searchsorted(rows[order], np.arange(1, len(units))))


def _unit_rows(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the vectors of each length, and those vectors scaled to length 1 in double precision."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    for dims in np.unique(lengths):
        places = np.flatnonzero(lengths == dims)
        rows = values[starts[places][:, None] + np.arange(dims)]
        rows = rows / np.abs(rows).max(1, keepdims=True)
        yield places, rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _with_filters(vectors: DataFrame, count: int, least: float) -> DataFrame:
    """``vectors`` with their ``filters`` and ``sketch``. Vectors of different lengths share no filter."""
    new = StructType.fromDDL("filters array<long>, sketch array<long>")
    struct = StructType([*vectors.schema, *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = to_arrow_schema(struct)
        for whole in batches:
            for at in range(0, whole.num_rows, DECODED_ROWS):
                batch = whole.slice(at, DECODED_ROWS)
                filters: list = [None] * batch.num_rows
                sketches: list = [None] * batch.num_rows
                for places, units in _unit_rows(batch.column("vector")):
                    sides = np.packbits(units @ half_spaces(units.shape[1]) > 0, axis=1).view(np.int64)
                    for place, listed, sketch in zip(places, filters_of(units, count, least), sides):
                        filters[place], sketches[place] = listed, sketch
                made = [pa.array(column, out.field(f.name).type) for column, f in zip((filters, sketches), new)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *made], schema=out)

    return vectors.mapInArrow(run, struct)


def _with_cosine(pairs: DataFrame) -> DataFrame:
    """``pairs`` with the ``cosine`` of ``vector_a`` and ``vector_b`` instead of these."""
    rest = pairs.drop("vector_a", "vector_b")
    names, struct = rest.columns, StructType([*rest.schema]).add("cosine", DoubleType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = to_arrow_schema(struct)
        for batch in batches:
            cosines = np.zeros(batch.num_rows)
            sides = [_unit_rows(batch.column(name)) for name in ("vector_a", "vector_b")]
            # Vectors that share a filter have the same length, so both sides come in the same parts.
            for (places, a), (_, b) in zip(*sides):
                cosines[places] = np.einsum("ij,ij->i", a, b)
            columns = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(cosines)], schema=out)

    return pairs.select(*names, "vector_a", "vector_b").mapInArrow(run, struct)


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _apart(a: str, b: str, angle: float) -> Column:
    """Whether two sketches show that vectors lie further apart than ``angle``."""
    bits, share = 64 * SKETCH_LONGS, degrees(angle) / 180
    slack = SKETCH_SLACK * (bits * share * (1 - share)) ** 0.5
    differ = sum((F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(SKETCH_LONGS)), F.lit(0))
    return differ > bits * share + slack


def find_links(vectors: DataFrame, least: float = LEAST_COSINE) -> tuple[DataFrame, DataFrame]:
    """``id, n_links`` of linked vectors, and links ``a, b`` that connect them.

    ``vectors`` has unique ids ``id`` and usable vectors ``vector``. The links connect all that are linked, but
    aren't all of them: vectors of one cap are only joined with its pivot.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "near-vectors")
    angle = acos(least)

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def compared(pairs: DataFrame, other: str) -> DataFrame:
        """``pairs`` of column ``a`` and another one, with their cosine."""
        a = vectors.select(F.col("id").alias("a"), F.col("vector").alias("vector_a"))
        b = vectors.select(F.col("id").alias(other), F.col("vector").alias("vector_b"))
        return _with_cosine(pairs.join(a, "a").join(b, other))

    vectors = written(_with_filters(vectors, vectors.count(), least), "vectors")
    entries = vectors.select("id", F.explode("filters").alias("filter"))
    pivots = vectors.select(F.col("id").alias("pivot"), F.col("sketch").alias("pivot_sketch"))

    # The smallest id of each filter is a pivot; a vector takes the first pivot that is close enough, or itself.
    offered = entries.groupBy("filter").agg(F.min("id").alias("pivot"))
    offers = entries.join(offered, "filter").where("id != pivot").select("id", "pivot").distinct()
    likely = offers.join(vectors.select("id", "sketch"), "id").join(pivots, "pivot")
    likely = likely.where(~_apart("sketch", "pivot_sketch", angle / 2)).select(F.col("id").alias("a"), "pivot")
    tried = compared(likely, "pivot")
    taken = tried.where(F.col("cosine") >= cos(angle / 2) + MARGIN).groupBy("a").agg(
        F.min(F.struct("pivot", "cosine")).alias("best")
    )
    members = vectors.join(taken, F.col("id") == F.col("a"), "left").select(
        "id", F.coalesce("best.pivot", "id").alias("pivot"), F.coalesce("best.cosine", F.lit(1.0)).alias("lean")
    )
    members = written(members, "members")
    caps = members.groupBy("pivot").agg(
        F.count("*").alias("size"), F.acos(F.least(F.min("lean"), F.lit(1.0))).alias("radius")
    )

    # Vectors meet caps in filters. Sketches tell most unlike ones apart before vectors are shuffled.
    listed = vectors.join(members, "id").select("id", "pivot", "sketch", F.explode("filters").alias("filter"))
    present = listed.select("filter", "pivot").distinct().join(pivots, "pivot")
    meetings = (
        listed.withColumnRenamed("pivot", "own")
        .join(present, "filter")
        .where((F.col("own") != F.col("pivot")) & ~_apart("sketch", "pivot_sketch", 1.5 * angle))
        .select(F.col("id").alias("a"), "pivot")
        .distinct()
    )
    met = compared(meetings, "pivot").join(caps, "pivot")
    off = F.acos(F.greatest(F.least("cosine", F.lit(1.0)), F.lit(-1.0)))
    met = written(met.where(off - F.col("radius") <= angle + MARGIN).withColumn("whole", off + F.col("radius") < angle - MARGIN), "met")

    single = met.where("not whole").join(members.select("pivot", F.col("id").alias("b")), "pivot").where("a != b")
    single = written(compared(single.select("a", "b"), "b").where(F.col("cosine") >= least).select("a", "b"), "single")

    inside = members.join(caps, "pivot")
    counts = (
        inside.select("id", (F.col("size") - 1).alias("n"))
        .union(met.where("whole").select("a", "size"))
        .union(single.groupBy("a").agg(F.count("*")))
    )
    links = (
        members.where("id != pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b"))
        .union(met.where("whole").select("a", "pivot"))
        .union(single)
    )
    return counts.groupBy("id").agg(F.sum("n").alias("n_links")).where("n_links > 0"), links


def group_near_vectors(rows: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``rows``, from its ``embedding``.

    Two vectors are linked when their cosine, in double precision, is at least ``least``. ``component_id`` is the
    smallest id that links reach, the own one included, and that vector is kept. Vectors that are null, empty, zero or
    hold null or non-finite components have no links, and nor have vectors of different lengths with each other. Of
    rows that repeat an id, the one with the smallest usable vector is compared, and all get its result. A null id has no links,
    a null component and isn't kept. Other columns are ignored.
    """
    vectors = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    usable = vectors.where(F.col("id").isNotNull() & _usable(F.col("vector")))
    counts, links = find_links(usable.groupBy("id").agg(F.min("vector").alias("vector")), least)
    components = connected_components(links)
    found = rows.select(F.col("vec_id").cast("long").alias("vec_id"))
    found = found.join(counts.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    found = found.join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
