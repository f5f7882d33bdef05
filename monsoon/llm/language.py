"""Language identification with hyperdimensional profiles.

Each letter of any script has a random vector of ones and minus ones. Rotated by its place and multiplied with
its neighbours it gives the vector of a letter triple; the triples of a text add up to its profile, and
the profiles of a language to its prototype. A text gets the language with the nearest prototype.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.llm.batches import add_columns, map_rows

DIMENSIONS = 512
GAP = 0
UNDETERMINED = "und"

# A letter's number has up to 21 bits, and a vector is stored as bits in so many words; a set bit is a minus one.
LETTER_BITS = 21
WORDS = DIMENSIONS // 64

# Distinct triples whose vectors are in memory at once.
TRIPLES_AT_ONCE = 4096


def letter_vectors(points: np.ndarray) -> np.ndarray:
    """The random vectors of code points, by the SplitMix64 generator; equal in every process."""
    x = points.astype(np.uint64)[:, None] * np.uint64(WORDS) + np.arange(1, WORDS + 1, dtype=np.uint64)
    x *= np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Profiles:
    """Makes profiles of texts."""

    def __init__(self):
        points = range(sys.maxunicode + 1)
        letters = np.fromiter((chr(p).isalpha() for p in points), bool, len(points))
        # A letter's number is its code point; all else is a gap.
        self.numbers = np.where(letters, np.arange(len(points)), GAP).astype(np.int32)

    def of(self, text: str) -> np.ndarray | None:
        """The profile of a whole text, of length one; None without a letter."""
        points = np.frombuffer(text.lower().encode("utf-32-le"), "<u4")
        symbols = np.full(len(points) + 2, GAP, np.int64)
        symbols[1:-1] = self.numbers[points]
        if not symbols.any():
            return None
        triples = (symbols[:-2] << 2 * LETTER_BITS) | (symbols[1:-1] << LETTER_BITS) | symbols[2:]
        present, counts = np.unique(triples[triples != GAP], return_counts=True)
        profile = np.zeros(DIMENSIONS, np.float32)
        for start in range(0, len(present), TRIPLES_AT_ONCE):
            part = slice(start, start + TRIPLES_AT_ONCE)
            times = counts[part].astype(np.float32)
            profile += times.sum() - 2 * (times @ self.bind(present[part]))
        return profile / max(float(np.linalg.norm(profile)), 1e-9)

    def bind(self, triples: np.ndarray) -> np.ndarray:
        """The vectors of letter triples as bits: those of their letters, rotated by place and multiplied."""
        numbers = (triples >> np.arange(3)[:, None] * LETTER_BITS) & (1 << LETTER_BITS) - 1
        # A text has few different letters, so their vectors are made anew each time and none are kept.
        letters, places = np.unique(numbers, return_inverse=True)
        vectors, places = letter_vectors(letters), places.reshape(numbers.shape)
        last, middle, first = (np.roll(vectors, k, axis=1)[places[k]] for k in range(3))
        return np.unpackbits((last ^ middle ^ first).view(np.uint8), axis=1).astype(np.float32)


_profiles: list[Profiles] = []


def profiles() -> Profiles:
    """The profile maker of this process."""
    if not _profiles:
        _profiles.append(Profiles())
    return _profiles[0]


def learn_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """The prototype of each language in rows of ``doc_id, text, lang``; rows without text or lang don't count.

    All other rows do, so that rare languages have a prototype in any corpus. Only one sum for each language and
    dimension reaches the driver.
    """
    known = labelled.where("text is not null and lang is not null")

    def make():
        maker = profiles()

        def add(texts, langs):
            sums: dict[str, np.ndarray] = {}
            for text, lang in zip(texts, langs):
                if (profile := maker.of(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + profile.astype(np.float64)
            return {"lang": list(sums), "total": [x.tolist() for x in sums.values()]}

        return add

    sums = map_rows(known.select("text", "lang"), make, "lang string, total array<double>")
    totals = sums.select("lang", F.posexplode("total").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value"))
    found: dict[str, np.ndarray] = {}
    for lang, at, value in totals.collect():
        found.setdefault(lang, np.zeros(DIMENSIONS))[at] = value
    return {lang: (x / max(np.linalg.norm(x), 1e-9)).astype(np.float32) for lang, x in sorted(found.items())}


def with_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with the nearest prototype.

    Null texts, texts without a letter, and all texts when there is no prototype are ``und`` with score 0. Ties go
    to the first language by name. Each row stands alone.
    """
    names, matrix = list(prototypes), np.array(list(prototypes.values()), np.float32)

    def make():
        maker = profiles()

        def predict(text: str | None) -> tuple[str, float]:
            profile = maker.of(text) if text and names else None
            if profile is None:
                return UNDETERMINED, 0.0
            cosines = matrix @ profile
            best = int(cosines.argmax())
            return names[best], min(1.0, max(0.0, float(cosines[best])))

        def apply(texts):
            found = [predict(text) for text in texts]
            return {"lang_pred": [x for x, _ in found], "score": [x for _, x in found]}

        return apply

    return add_columns(docs, "text", make, "lang_pred string, score double")


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text; other columns are left out."""
    rows = with_language(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), prototypes)
    return rows.select("doc_id", "lang_pred", "score")
