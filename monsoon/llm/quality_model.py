"""A quality classifier: learned vectors of hashed words and letter groups, averaged over a text.

The features of a text are its words and its groups of four bytes, each hashed to a bucket. Every
bucket has a small vector; their mean goes through a softmax. Vectors and output weights are
learned together by stochastic gradient descent. As the output is linear in the mean, scoring needs one number
for each bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.llm.batches import map_rows
from monsoon.llm.word_hashes import word_hashes

BUCKETS = 1 << 16
GROUP = 4

# Labelled rows of each class that the model is learned from, at most about this many.
TRAINING_ROWS = 1_500


@dataclass(frozen=True)
class QualityModel:
    """Evidence of each bucket for the good class, and what speaks for it without any feature."""

    evidence: np.ndarray
    bias: float


def feature_buckets(text: str) -> np.ndarray:
    """A bucket for each word and each group of four bytes of a whole text; words have the lower half."""
    half = np.uint32(BUCKETS // 2 - 1)
    wide = np.frombuffer(b" " + text.encode() + b" " * GROUP, np.uint8).astype(np.uint32)
    groups = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    groups = (groups * np.uint32(2654435761) >> np.uint32(16)) & half
    words = (word_hashes(text.encode()) >> np.uint64(40)).astype(np.uint32) & half
    return np.concatenate([words, groups + half + np.uint32(1)]).astype(np.int32)


def train(texts: list[np.ndarray], counts: list[np.ndarray], labels: list[int], size: int = 8, epochs: int = 8,
          rate: float = 4.0, seed: int = 3) -> QualityModel:
    """Learn from the distinct buckets of each text, their counts and its class, 0 or 1."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-0.5, 0.5, (BUCKETS, size)) / size
    output, bias = random.normal(0, 0.5, (size, 2)), np.zeros(2)
    weights = len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(labels)):
            share = counts[i] / counts[i].sum()
            mean = share @ vectors[texts[i]]
            scores = mean @ output + bias
            chances = np.exp(scores - scores.max())
            error = chances / chances.sum()
            error[labels[i]] -= 1
            error *= weights[labels[i]]
            back = output @ error
            output -= 0.1 * step * np.outer(mean, error)
            bias -= 0.01 * step * error
            vectors[texts[i]] -= step * share[:, None] * back * 10
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def learn_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from ``labels`` (``doc_id, quality``) of the texts in ``docs``.

    ``training_rows`` bounds the rows of each class; a hash of the id chooses them. Their features, not
    their texts, come to the driver. Without labelled rows the model scores 0.5 everywhere.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    known = known.where("doc_id is not null and quality in (0, 1)")
    sizes = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    shares = {label: min(1.0, training_rows / size) for label, size in sizes.items()}
    share = F.coalesce(*(F.when(F.col("quality") == label, F.lit(x)) for label, x in shares.items()), F.lit(0.0))
    # About two times training_rows ids, whatever the size of the table.
    sample = F.broadcast(known.where(place < share))

    def make():
        def apply(texts, classes):
            found = [np.unique(feature_buckets(text or ""), return_counts=True) for text in texts]
            return {
                "buckets": [x.astype(np.int32).tobytes() for x, _ in found],
                "counts": [n.astype(np.int32).tobytes() for _, n in found],
                "quality": classes,
            }

        return apply

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(sample, "doc_id")
    rows = map_rows(texts.select("text", "quality"), make, "buckets binary, counts binary, quality int").collect()
    if not rows:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    rows.sort(key=lambda row: (row["quality"], row["buckets"]))
    return train(
        [np.frombuffer(row["buckets"], np.int32) for row in rows],
        [np.frombuffer(row["counts"], np.int32).astype(np.float64) for row in rows],
        [row["quality"] for row in rows],
    )


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id, score, predicted`` of every whole text: the chance of the good class, and 1 from the threshold on.

    Null texts count as empty and get the score of white space. Each row stands alone; other columns are left out.
    """

    def make():
        def apply(ids, texts):
            means = [float(model.evidence[feature_buckets(text or "")].mean()) for text in texts]
            scores = [float(1 / (1 + np.exp(-(m + model.bias)))) for m in means]
            return {"doc_id": ids, "score": scores, "predicted": [int(s >= threshold) for s in scores]}

        return apply

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, score double, predicted int")
