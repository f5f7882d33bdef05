"""Cleaning: keep the first arrival of each station hour, then repair flagged values.

Deduplication is an aggregate keyed by station hour that keeps the values of
the row with the smallest ``src_seq`` (``min_by``). Row-local rules are judged
on every arrival before the aggregate and packed into a bit mask, so every
kept value is fixed-width: the aggregate is hash-based with map-side partial
aggregation, needs no sort of the hourly rows, and a hot station hour shuffles
at most one row per map task. The repeated-hour rule cannot fire on a first
arrival, so the kept row's flags are exactly its row-local hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monsoon.config import DEFAULT_CONFIG, Config
from monsoon.functions.flags import labels_where
from monsoon.operators.rules import (
    DUPLICATE,
    Rule,
    air_specific_rules,
    apply_repairs,
    general_rules,
    rule_hit,
    source_rules,
    weather_specific_rules,
)
from monsoon.schemas import AIR_MEASURES, WEATHER_MEASURES

KEYS = ("station_id", "time")


def first_arrival_rows(parsed: DataFrame, carry: list[str]) -> DataFrame:
    """One row per station hour: the earliest arrival's ``carry`` columns and the copy count.

    Each carried column is its own ``min_by``; ``src_seq`` is unique, so all of
    them come from the same row. Fixed-width columns keep the aggregate hash-based.
    """
    return parsed.groupBy(*KEYS).agg(
        F.min("src_seq").alias("src_seq"),
        *[F.min_by(c, "src_seq").alias(c) for c in carry],
        F.count("*").alias("copies"),
    ).withColumn("first_src_seq", F.col("src_seq"))


def hit_mask(rules: list[Rule]) -> Column:
    """The rules that a reading fails, as the bits of one number."""
    mask = F.lit(0).cast("long")
    for i, r in enumerate(rules):
        mask = mask + F.when(rule_hit(r), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
    return mask


def masked_rules(mask: Column, rules: list[Rule]) -> list[tuple[Column, str]]:
    """Condition and id of each rule, read back from ``hit_mask``."""
    return [(mask.bitwiseAND(F.lit(1 << i)) != 0, r.id) for i, r in enumerate(rules)]


def _clean(parsed: DataFrame, source: str, measures, cfg: Config) -> DataFrame:
    local = [r for r in source_rules(source, cfg) if r.predicate is not None and r.id != DUPLICATE]
    judged = parsed.select("src_seq", *KEYS, *measures, hit_mask(local).alias("_hits"))
    kept = first_arrival_rows(judged, [*measures, "_hits"])
    flagged = kept.withColumn("qa_flags", labels_where(masked_rules(F.col("_hits"), local)))
    specific = weather_specific_rules(cfg) if source == "weather" else air_specific_rules(cfg)
    repaired = apply_repairs(flagged, specific + general_rules(cfg))
    return repaired.select("src_seq", *KEYS, *measures, "qa_flags", "copies")


def weather_clean(parsed: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """First arrivals with W-NEG-1, W-BOUND-1/2 values blanked and calm direction set to 0.

    Bad pressure is flagged but kept, and non-numeric texts are already null.
    Also returns ``copies``, the number of rows that arrived for the hour.
    """
    return _clean(parsed, "weather", list(WEATHER_MEASURES), cfg)


def air_clean(parsed: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """First arrivals with AQ-NEG-1 and AQ-LOGIC-1 values blanked and night UV set to 0."""
    return _clean(parsed, "air", list(AIR_MEASURES), cfg)


def dedup_first_arrival(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Per source and station hour: the kept ``src_seq`` and the number of copies."""

    def one(df: DataFrame, source: str) -> DataFrame:
        return df.groupBy(*KEYS).agg(F.min("src_seq").alias("src_seq"), F.count("*").alias("copies")).select(
            F.lit(source).alias("source"), *KEYS, "src_seq", "copies"
        )

    return one(weather, "weather").unionByName(one(air, "air"))
