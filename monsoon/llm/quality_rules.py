"""Quality rules for texts: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monsoon.llm.text_columns import whole_text, without_white_space

SYMBOLS = "[#*$%&|<>]+"
CAPITALS = "[A-Z]+"

# Frequent function words of these languages; texts in other ones, or in none that is named, aren't judged by them.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the of and to in that is was for on it with as by this are be from or an "
    "der die und das den von zu mit ist im für auf nicht ein eine dem des sich es auch "
    "le la les et des du en que qui est dans pour une un par il elle sur au pas "
    "el los las una del se por con para su al lo como más de y a"
).split()


@dataclass(frozen=True)
class Threshold:
    """A text fails when ``part / whole`` lies outside the bounds; a zero whole passes."""

    name: str
    part: str
    whole: str
    low: float = 0.0
    high: float = float("inf")


# Bounds apply to whole texts; each measure is a column of ``measure_texts``.
THRESHOLDS = (
    Threshold("word_length", "word_chars", "n_words", low=2.0, high=20.0),
    Threshold("symbols_per_word", "n_symbols", "n_words", high=0.1),
    Threshold("stop_words", "n_stop_words", "n_listed_words", low=0.02),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", high=0.3),
    Threshold("capitals", "n_capitals", "word_chars", high=0.3),
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _with_next(name: str, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each element of an array column with the next one; the last has none and drops out."""
    n = F.greatest(F.size(name) - 1, F.lit(0))
    return F.zip_with(F.slice(name, F.lit(1), n), F.slice(name, F.lit(2), n), combine)


def measure_texts(docs: DataFrame) -> DataFrame:
    """Counts of every whole text, as long columns beside ``doc_id``.

    Words are runs without white space. ``n_repeat_words`` counts the words that lie in a window of
    three words found twice or more. ``n_listed_words`` counts the words of texts whose ``lang`` has a list of
    stop words. Null and empty texts have zero everywhere.
    """
    listed = F.col("lang").isin(*STOP_WORD_LANGUAGES) if "lang" in docs.columns else F.lit(False)
    words = F.filter(F.split("text", "[ \\t-\\r]+"), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    split = docs.select(F.col("doc_id").cast("long").alias("doc_id"), listed.alias("listed"), whole_text().alias("text")).select(
        "doc_id",
        "listed",
        words.alias("words"),
        lines.alias("lines"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).alias("n_symbols"),
        (F.length("text") - F.length(F.regexp_replace("text", CAPITALS, ""))).alias("n_capitals"),
        F.length(without_white_space(F.col("text"))).alias("word_chars"),
    )
    # Arrays are zipped with their own tails: reading neighbours by index costs several times as much.
    windows = (
        split.withColumn("n_stop_words", F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))))
        .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("pairs", _with_next("hashes", lambda x, y: F.xxhash64(x, y)))
        .withColumn("windows", _with_next("pairs", lambda x, y: F.xxhash64(x, y)))
    )
    # Sorted by hash, equal windows are neighbours. Most texts repeat none and need no sort.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    ordered = windows.withColumn("ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    same = lambda x, y: F.when(x["hash"] == y["hash"], F.array(x["at"], y["at"]))
    repeats = F.flatten(F.array_compact(_with_next("ordered", same)))
    covered = F.flatten(F.transform(repeats, lambda at: F.array(at, at + 1, at + 2)))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(F.col("ordered").isNull(), 0).otherwise(F.size(F.array_distinct(covered))),
        "n_lines": F.size("lines"),
        "n_stop_words": F.col("n_stop_words"),
        "n_listed_words": F.when(F.col("listed"), F.size("words")).otherwise(0),
        "n_capitals": F.col("n_capitals"),
    }
    return ordered.select("doc_id", *(count.cast("long").alias(name) for name, count in counts.items()))


def compile_thresholds(thresholds: tuple[Threshold, ...]) -> Column:
    """The names of the thresholds that a row of measures fails, as an array."""

    def failed(t: Threshold) -> Column:
        ratio = F.col(t.part) / F.col(t.whole)
        return F.when((F.col(t.whole) > 0) & ~ratio.between(t.low, t.high), F.lit(t.name))

    return F.array_compact(F.array(*map(failed, thresholds)))


def judge_texts(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """Measures of every text, ``failed_rules``, ``base_failed`` and ``kept``.

    A text fails the base rules with under 50 words, or when over half its words are repeated; it is
    kept when it passes these and every threshold. Null and empty texts fail. Each row is judged
    by itself, so repeated rows get equal verdicts; a null id stays null and other columns are left out.
    """
    base = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        measure_texts(docs)
        .withColumn("failed_rules", compile_thresholds(thresholds))
        .withColumn("base_failed", base)
        .withColumn("kept", reduce(Column.__and__, [~F.col("base_failed"), F.size("failed_rules") == 0]))
    )
