"""Pack documents into training sequences of fixed length, related texts together.

Stretches that fill a sequence go alone. What is left of each document is packed by lexical
retrieval: the leftovers are sorted by their telling tokens, so that related ones are neighbours, and cut
into shards of bounded size, each with a BM25 index over token ids. Rarity is that in the whole corpus. A seed is joined by its nearest unused neighbours until its sequence is full; the last one is cut,
and its rest stays in the index.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.llm import bpe
from monsoon.llm.batches import add_columns, map_rows
from monsoon.session import new_run_dir

WINDOW = 1024
END_OF_TEXT = 0

# Leftovers in one index: a few megabytes of token ids, however large the corpus. The last of a task has up to twice as many.
SHARD_ROWS = 2048

# Tasks that pack one shard each; larger corpora give up to 16 shards to a task.
SINGLE_SHARD_TASKS = 2000

# BM25 parameters.
SATURATION, LENGTH_SHARE = 1.2, 0.75

# Leftovers are sorted by this many of their weightiest tokens. Tokens in fewer leftovers than fill a window don't count.
KEY_TOKENS, KEY_LEFTOVERS = 16, 6

# Tokens in more than this share of a shard are compared by a matrix product, the others by posting lists.
DENSE_SHARE, SEEDS_AT_ONCE = 1 / 32, 128

# The branch of the split pattern that leaves the last of several white spaces to the next word, and where it matters.
LOOK_AHEAD = r"|\s+(?!\S)"
DOUBLE_SPACE = re.compile(r"\s\s")

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of token ids as little-endian 32-bit numbers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


class LibraryBpe:
    """An encoder for whole texts by a library, with the same ids as ``bpe.ByteBpe``.

    Only where white space stands before white space must the split look ahead; without that it is twice as fast.
    """

    def __init__(self, tokens: list[bytes]):
        ranks = {token: i for i, token in enumerate(tokens)}
        self.encode_any, self.encode_single_spaced = (
            tiktoken.Encoding("texts", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for pattern in (bpe.PATTERN, bpe.PATTERN.replace(LOOK_AHEAD, ""))
        )

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text."""
        return self.encode_any(text) if DOUBLE_SPACE.search(text) else self.encode_single_spaced(text)


_encoders: dict[str, LibraryBpe] = {}


def _encoder(path: str) -> LibraryBpe:
    if path not in _encoders:
        with open(path, "rb") as file:
            _encoders[path] = LibraryBpe(bpe.read_ranks(file.read()))
    return _encoders[path]


def cut_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Pieces of every whole text: full windows, then the leftover, which alone keeps its ``ids``."""
    name = bpe.share_file(docs, ranks_path)

    def make():
        encoder = _encoder(SparkFiles.get(name))

        def cut(doc_ids, texts):
            rows: dict[str, list] = {n: [] for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids")}
            for doc_id, text in zip(doc_ids, texts):
                tokens = encoder.encode(text or "")
                ids = np.fromiter(chain(tokens, (END_OF_TEXT,)), np.uint16, len(tokens) + 1)
                for start in range(0, len(ids), WINDOW):
                    part = ids[start : start + WINDOW]
                    full = len(part) == WINDOW
                    row = (doc_id, start, len(part), checksum(part), len(ids), None if full else part.tobytes())
                    for column, value in zip(rows.values(), row):
                        column.append(value)
            return rows

        return cut

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), make, f"{PIECE}, ids binary")


class Rarity:
    """How telling each token is, by the leftovers of the whole corpus that have it."""

    def __init__(self, found: np.ndarray, pieces: int, mean_length: float):
        self.found, self.pieces, self.mean_length = found, pieces, mean_length
        self.of = np.log(1 + (pieces - found + 0.5) / (found + 0.5))

    def weights(self, tokens: np.ndarray, times: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """BM25 weights of tokens that pieces of these lengths have so many times."""
        norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * lengths / self.mean_length)
        return (self.of[tokens] * times * (SATURATION + 1) / (times + norm)).astype(np.float32)

    def sort_key(self, piece: np.ndarray) -> bytes:
        """The weightiest tokens, rarest first; related pieces mostly begin alike."""
        tokens, times = np.unique(piece, return_counts=True)
        shared = self.found[tokens] >= KEY_LEFTOVERS
        tokens, times = tokens[shared], times[shared]
        top = tokens[np.argsort(-self.weights(tokens, times, len(piece)), kind="stable")[:KEY_TOKENS]]
        return top[np.lexsort((top, self.found[top]))].astype(">u2").tobytes()


def measure_rarity(leftovers: DataFrame) -> Rarity:
    """Count the leftovers that have each token; one number for each token of the vocabulary reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found[np.unique(np.frombuffer(ids.as_py(), np.uint16))] += 1
        tokens = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"token": tokens, "found": found[tokens]})

    counts = leftovers.select("ids").mapInArrow(count, "token long, found long").groupBy("token").agg(F.sum("found"))
    found = np.zeros(1 << 16, np.int64)
    for token, n in counts.collect():
        found[token] = n
    pieces, mean_length = leftovers.agg(F.count("*"), F.avg("length")).first()
    return Rarity(found, pieces, mean_length or 1.0)


class NeighbourIndex:
    """A BM25 index over pieces of token ids; all tokens of a piece are its query."""

    def __init__(self, pieces: list[np.ndarray], rarity: Rarity):
        sizes = np.array([len(p) for p in pieces])
        owner = np.repeat(np.arange(len(pieces), dtype=np.int64), sizes)
        pairs, times = np.unique(np.concatenate(pieces).astype(np.int64) << 32 | owner, return_counts=True)
        tokens, rows = pairs >> 32, pairs & 0xFFFFFFFF
        weights = rarity.weights(tokens, times, sizes[rows])
        _, first, found = np.unique(tokens, return_index=True, return_counts=True)
        dense = found > DENSE_SHARE * len(pieces)
        column, common = (np.cumsum(dense) - 1).repeat(found), dense.repeat(found)
        self.common = np.zeros((len(pieces), np.count_nonzero(dense)), np.float32)
        self.common[rows[common], column[common]] = weights[common]
        # Posting lists of the other tokens that several pieces have, and the lists that each piece looks up.
        self.rows, self.weights, self.first, self.last = rows, weights, first, first + found
        listed = (~dense & (found > 1)).repeat(found)
        terms, owners = np.arange(len(found)).repeat(found)[listed], rows[listed]
        order = np.argsort(owners, kind="stable")
        self.queries = np.split(terms[order], np.searchsorted(owners[order], np.arange(1, len(pieces))))

    def scores(self, seeds: np.ndarray) -> np.ndarray:
        """How well each piece answers each seed's query, one row for each seed."""
        total = (self.common[seeds] > 0).astype(np.float32) @ self.common.T
        for scores, seed in zip(total, seeds):
            if len(terms := self.queries[seed]):
                parts = [slice(a, b) for a, b in zip(self.first[terms].tolist(), self.last[terms].tolist())]
                rows, weights = (np.concatenate([x[part] for part in parts]) for x in (self.rows, self.weights))
                scores += np.bincount(rows, weights, len(scores)).astype(np.float32)
        return total


def fill_windows(pieces: list[np.ndarray], rarity: Rarity) -> list[tuple[int, int, int, int, int]]:
    """Sequences of one shard: rows of piece, start in it, length, the sequence's seed and offset.

    Seeds go from the longest piece to the shortest. All sequences but the last are full.
    """
    index = NeighbourIndex(pieces, rarity)
    sizes = np.array([len(p) for p in pieces])
    begins = np.zeros(len(pieces), np.int64)
    left, rows = sizes.copy(), []
    scored: dict[int, np.ndarray] = {}
    seeds = np.argsort(-sizes, kind="stable")
    for at, seed in enumerate(seeds):
        if not left[seed]:
            continue
        offset = 0

        def take(piece: int) -> None:
            nonlocal offset
            length = min(int(left[piece]), WINDOW - offset)
            rows.append((piece, int(begins[piece]), length, int(seed), offset))
            begins[piece] += length
            left[piece] -= length
            offset += length

        take(seed)
        if offset < WINDOW:
            if seed not in scored:
                ahead = seeds[at:][(left[seeds[at:]] > 0) | (seeds[at:] == seed)][:SEEDS_AT_ONCE]
                scored = dict(zip(ahead.tolist(), index.scores(ahead)))
            scores = np.where(left > 0, scored[seed], -1)
            nearest = np.argsort(-scores, kind="stable")
            for piece in nearest[: np.count_nonzero(left)]:
                take(int(piece))
                if offset == WINDOW:
                    break
    return rows


def _pack_shard(table: pa.Table, rarity: Rarity) -> pa.Table:
    pieces = [np.frombuffer(ids, np.uint16) for ids in table["ids"].to_pylist()]
    doc_ids, starts, totals, numbers = (table[n].to_pylist() for n in ("doc_id", "start", "doc_tokens", "row"))
    rows = fill_windows(pieces, rarity)
    return pa.table(
        {
            "doc_id": pa.array([doc_ids[p] for p, *_ in rows], pa.int64()),
            "start": pa.array([starts[p] + a for p, a, *_ in rows], pa.int64()),
            "length": pa.array([n for _, _, n, *_ in rows], pa.int64()),
            "ids_crc32": pa.array([checksum(pieces[p][a : a + n]) for p, a, n, *_ in rows], pa.int64()),
            "doc_tokens": pa.array([totals[p] for p, *_ in rows], pa.int64()),
            # A piece is the seed of one sequence at most.
            "sequence_id": pa.array([numbers[seed] * 2 + 1 for *_, seed, _ in rows], pa.int64()),
            "offset": pa.array([o for *_, o in rows], pa.int64()),
        }
    )


def _pack_leftovers(leftovers: DataFrame) -> DataFrame:
    """Sort leftovers so that related ones are neighbours, and pack each run of ``SHARD_ROWS``."""
    rarity = measure_rarity(leftovers)

    def make():
        return lambda ids: {"key": [rarity.sort_key(np.frombuffer(x, np.uint16)) for x in ids]}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            while sum(b.num_rows for b in waiting) >= 2 * SHARD_ROWS:
                table = pa.Table.from_batches(waiting)
                yield from _pack_shard(table.slice(0, SHARD_ROWS), rarity).to_batches()
                waiting = table.slice(SHARD_ROWS).to_batches()
        if any(b.num_rows for b in waiting):
            yield from _pack_shard(pa.Table.from_batches(waiting), rarity).to_batches()

    shards = -(-int(rarity.pieces) // SHARD_ROWS) or 1
    tasks = min(shards, max(SINGLE_SHARD_TASKS, shards // 16))
    # The row number splits runs of equal keys, also when one document is repeated very often.
    keyed = add_columns(leftovers, "ids", make, "key binary").repartitionByRange(tasks, "key", "row")
    return keyed.sortWithinPartitions("key", "row").drop("key").mapInArrow(pack, f"{PIECE}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """One row for each piece of a document: where it starts and lies, its length and checksum.

    A document is its token ids and an end mark, so null and empty texts are one token long. Every id
    lies in exactly one piece. ``sequence_id`` and ``offset`` place the piece; a sequence has no gaps and at most
    ``WINDOW`` ids. Repeated rows are documents of their own, a null id stays null, and other columns are
    left out. The pieces are written once to the shared folder and read from there.
    """
    folder = new_run_dir(docs.sparkSession, "packing")
    cut_documents(docs, ranks_path).write.parquet(folder)
    pieces = docs.sparkSession.read.parquet(folder).withColumn("row", F.monotonically_increasing_id())
    alone = pieces.where("ids is null").drop("ids")
    alone = alone.withColumn("sequence_id", F.col("row") * 2).withColumn("offset", F.lit(0).cast("long")).drop("row")
    return alone.unionByName(_pack_leftovers(pieces.where("ids is not null")))
