"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens. A minimal perfect hash over the vocabulary resolves the
pre-tokens that are single tokens; the others are merged byte by byte, lowest rank first, with a
heap over a linked list. Results equal those of any encoder that uses the same ranks and pattern.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from itertools import chain

import regex
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.llm.batches import map_rows

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The letters, numbers and white space of Latin-1, so that such texts need no Unicode tables.
LATIN_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
LATIN_NUMBERS = "0-9²³¹¼½¾"
LATIN_SPACES = "\t-\r \x85\xa0"

# Pre-tokens whose ids a worker remembers.
REMEMBERED = 300_000

_WIDE = regex.compile(PATTERN)
_LATIN = re.compile(
    f" ?[{LATIN_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)| ?[{LATIN_NUMBERS}]+"
    f"| ?[^{LATIN_SPACES}{LATIN_LETTERS}{LATIN_NUMBERS}]+"
    f"|[{LATIN_SPACES}]+(?![^{LATIN_SPACES}])|[{LATIN_SPACES}]+"
)


def split(text: str) -> list[str]:
    """The pre-tokens of a text; joined again they give the text."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return _WIDE.findall(text)
    return _LATIN.findall(text)


def read_ranks(lines: bytes) -> list[bytes]:
    """Tokens by id, from the content of a rank file: base64 token and rank on each line."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines.splitlines())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must be 0, 1, 2 and so on")
    return [ranks[i] for i in range(len(ranks))]


class PerfectHash:
    """A minimal perfect hash: ``n`` distinct keys fill ``n`` slots, one look at one slot each.

    Keys fall into buckets. The large buckets go first, each with the first seed that sends all its
    keys to free slots; a bucket of one key names its slot directly, as a negative seed.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.buckets = self.size // 2 + 1
        self.seeds = [0] * self.buckets
        self.slots: list[int] = [-1] * self.size
        self.keys = keys
        groups: dict[int, list[tuple[int, int]]] = {}
        for i, key in enumerate(keys):
            code = xxhash.xxh3_64_intdigest(key)
            groups.setdefault(code % self.buckets, []).append((code, i))
        single = []
        for bucket, group in sorted(groups.items(), key=lambda item: -len(item[1])):
            if len(group) == 1:
                single.append((bucket, group[0][1]))
                continue
            seed = 1
            while True:
                places = {self._place(code, seed) for code, _ in group}
                if len(places) == len(group) and all(self.slots[p] < 0 for p in places):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for code, i in group:
                self.slots[self._place(code, seed)] = i
        free = (p for p, i in enumerate(self.slots) if i < 0)
        for (bucket, i), place in zip(single, free):
            self.seeds[bucket] = -place - 1
            self.slots[place] = i

    def _place(self, code: int, seed: int) -> int:
        mixed = (code ^ (seed * 0x9E3779B97F4A7C15)) & 0xFFFFFFFFFFFFFFFF
        return ((mixed ^ (mixed >> 29)) * 0xBF58476D1CE4E5B9 >> 32) % self.size

    def find(self, key: bytes) -> int | None:
        """Position of the key in the list, or None for other keys."""
        if not self.size:
            return None
        code = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[code % self.buckets]
        i = self.slots[-seed - 1 if seed < 0 else self._place(code, seed)]
        return i if self.keys[i] == key else None


class ByteBpe:
    """Encoder and decoder for one vocabulary of byte sequences, ranked by id."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.whole = PerfectHash(tokens)
        self.ranks = {token: i for i, token in enumerate(tokens)}
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token: merge the adjacent pair of lowest rank, leftmost first, to the end."""
        ranks, n = self.ranks, len(piece)
        ends = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, left, end = heapq.heappop(heap)
            middle = ends[left]
            if not middle or middle >= n or ends[middle] != end:
                continue
            ends[left], ends[middle] = end, 0
            if end < n:
                before[end] = left
                if (r := ranks.get(piece[left : ends[end]])) is not None:
                    heapq.heappush(heap, (r, left, ends[end]))
            if left and (r := ranks.get(piece[before[left] : end])) is not None:
                heapq.heappush(heap, (r, before[left], end))
        ids, start = [], 0
        while start < n:
            ids.append(ranks[piece[start : ends[start]]])
            start = ends[start]
        return ids

    def piece_ids(self, piece: str) -> tuple[int, ...]:
        """Ids of one pre-token by the two tiers."""
        data = piece.encode()
        whole = self.whole.find(data)
        return tuple(self.merge(data)) if whole is None else (whole,)

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text."""
        pieces = split(text)
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        for piece in set(pieces).difference(known):
            known[piece] = self.piece_ids(piece)
        return list(chain.from_iterable(map(known.__getitem__, pieces)))

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of the ids."""
        return b"".join(map(self.tokens.__getitem__, ids))


_loaded: dict[str, ByteBpe] = {}


def load(path: str) -> ByteBpe:
    """The encoder of a rank file, built once in each process."""
    if path not in _loaded:
        with open(path, "rb") as file:
            _loaded[path] = ByteBpe(read_ranks(file.read()))
    return _loaded[path]


def share_file(docs: DataFrame, path: str) -> str:
    """Send a small vocabulary file to every executor; returns the name it has there."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids array<int>``: the token ids of every whole text; null and empty texts have none.

    Repeated rows give repeated results, a null id stays null and other columns are left out.
    """
    name = share_file(docs, ranks_path)

    def make():
        bpe = load(SparkFiles.get(name))
        return lambda ids, texts: {"doc_id": ids, "ids": [bpe.encode(t or "") for t in texts]}

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, ids array<int>")


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every whole text, decode the ids again, and return a digest of both.

    ``n_tokens`` counts the ids, ``ids_sha256`` digests the decimal ids joined by one space and
    ``decoded_sha256`` the decoded bytes. Null and empty texts have no ids: both digests are
    those of the empty string. Each row is encoded by itself, so neither repeated rows nor very
    long texts gather anywhere, and only digests leave the task.
    """
    name = share_file(docs, ranks_path)

    def make():
        bpe = load(SparkFiles.get(name))
        decimal = [str(i) for i in range(len(bpe.tokens))]

        def digests(doc_ids, texts):
            counts, encoded, decoded = [], [], []
            for text in texts:
                ids = bpe.encode(text or "")
                counts.append(len(ids))
                encoded.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            return {"doc_id": doc_ids, "n_tokens": counts, "ids_sha256": encoded, "decoded_sha256": decoded}

        return digests

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), make, schema)
