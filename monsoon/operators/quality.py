"""Flagging hourly readings and the single-rule views of the flags.

Duplicate detection needs the first arrival of each station hour. It is found
with an aggregate (map-side combined, so a station hour with very many copies
never lands whole in one task) and joined back on the hour; adaptive execution
splits a skewed hour on the join side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monsoon.config import DEFAULT_CONFIG, Config
from monsoon.functions.flags import any_true, count_true, labels_where
from monsoon.functions.parsing import trim_space
from monsoon.operators.rules import (
    AQ_NEG,
    DUPLICATE,
    MISSING,
    apply_rules,
    source_rules,
)
from monsoon.schemas import AIR_MEASURES, WEATHER_MEASURES

KEYS = ("station_id", "time")


def first_arrivals(parsed: DataFrame) -> DataFrame:
    """Per station hour: the smallest ``src_seq`` and the number of rows."""
    return parsed.groupBy(*KEYS).agg(F.min("src_seq").alias("first_src_seq"), F.count("*").alias("copies"))


def with_first_arrival(parsed: DataFrame) -> DataFrame:
    """Attach ``first_src_seq`` and ``copies`` of each row's station hour."""
    return parsed.join(first_arrivals(parsed), list(KEYS), "inner")


def flag_rows(parsed: DataFrame, source: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Every parsed reading with ``qa_flags``: specific rules first, then general ones."""
    return apply_rules(with_first_arrival(parsed), source_rules(source, cfg))


def weather_flagged(parsed: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    flagged = flag_rows(parsed, "weather", cfg)
    return flagged.select("src_seq", "station_id", "time", "time_text", *WEATHER_MEASURES, "qa_flags")


def air_flagged(parsed: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    flagged = flag_rows(parsed, "air", cfg)
    return flagged.select("src_seq", "station_id", "time", "time_text", *AIR_MEASURES, "qa_flags")


def _rule(source: str, rule_id: str, cfg: Config):
    return next(r for r in source_rules(source, cfg) if r.id == rule_id)


def rule_rows(parsed: DataFrame, source: str, rule_id: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Rows failing one row-local rule, evaluated without the other rules."""
    r = _rule(source, rule_id, cfg)
    return parsed.where(F.coalesce(r.predicate(), F.lit(False)))


def missing_values(weather: DataFrame, air: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """MISSING-1 rows of both sources with their number of missing measures."""

    def one(df: DataFrame, source: str) -> DataFrame:
        return rule_rows(df, source, MISSING, cfg).select(
            F.lit(source).alias("source"),
            "src_seq",
            "station_id",
            "time",
            count_true(F.col("_missing"), 5).cast("int").alias("missing_cells"),
        )

    return one(weather, "weather").unionByName(one(air, "air"))


def non_numeric(weather: DataFrame) -> DataFrame:
    """DTYPE-1 rows with the names of the measures whose text is not a number."""
    names = labels_where([(F.col("_non_numeric")[i], m) for i, m in enumerate(WEATHER_MEASURES)])
    return (
        weather.where(any_true(F.col("_non_numeric"), len(WEATHER_MEASURES)))
        .select("src_seq", "station_id", "time", names.alias("bad_columns"))
    )


def duplicate_timestamps(weather: DataFrame, air: DataFrame) -> DataFrame:
    """GEN-DUP-1 rows of both sources: every later arrival of a station hour."""

    def one(df: DataFrame, source: str) -> DataFrame:
        return (
            with_first_arrival(df)
            .where(F.col("src_seq") > F.col("first_src_seq"))
            .select(F.lit(source).alias("source"), "src_seq", "station_id", "time", "first_src_seq")
        )

    return one(weather, "weather").unionByName(one(air, "air"))


def invalid_timezone(weather: DataFrame, air: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """GEN-TZ-1 rows of both sources with their converted local time."""

    def one(df: DataFrame, source: str) -> DataFrame:
        return df.where(~trim_space(F.col("time_text")).endswith(cfg.local_offset)).select(
            F.lit(source).alias("source"), "src_seq", "station_id", "time_text", "time"
        )

    return one(weather, "weather").unionByName(one(air, "air"))


def period_hours(cfg: Config = DEFAULT_CONFIG) -> int:
    from datetime import datetime

    start = datetime.fromisoformat(cfg.period_start)
    end = datetime.fromisoformat(cfg.period_end)
    return int((end - start).total_seconds() // 3600) + 1


def _on_period_hour(cfg: Config):
    """Whether ``time`` is one of the period's hours; a reading at half past fills no hour."""
    start = F.lit(cfg.period_start).cast("timestamp_ntz")
    end = F.lit(cfg.period_end).cast("timestamp_ntz")
    whole = F.expr("extract(MINUTE FROM time) = 0 AND extract(SECOND FROM time) = 0")
    return F.col("time").between(start, end) & whole


def missing_hours(readings: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """GEN-GAP-1: the period's hours without a row, per station that has rows.

    The hours seen on a station day are the bits of one number, so few rows are shuffled however many readings
    there are. Each day with readings also answers for the empty days up to the next one, and a station's first
    for those before it; no reading is invented.
    """
    start = F.lit(cfg.period_start).cast("timestamp_ntz")
    end = F.lit(cfg.period_end).cast("timestamp_ntz")
    # Readings outside the period only show that the station exists.
    inside = _on_period_hour(cfg)
    day = F.when(inside, F.to_date("time")).otherwise(F.to_date(start))
    bit = F.when(inside, F.expr("shiftleft(1, hour(time))")).otherwise(F.lit(0))
    days = readings.groupBy("station_id", day.alias("day")).agg(F.bit_or(bit).alias("seen"))
    order = Window.partitionBy("station_id").orderBy("day")
    since = F.when(F.lag("day").over(order).isNull(), F.to_date(start)).otherwise(F.col("day"))
    until = F.coalesce(F.date_sub(F.lead("day").over(order), 1), F.to_date(end))
    spans = days.select("station_id", "day", "seen", since.alias("since"), until.alias("until"))
    midnight = F.col("date").cast("timestamp_ntz")
    hours = spans.select("station_id", "day", "seen", F.explode(F.sequence("since", "until")).alias("date")).select(
        "station_id",
        F.when(F.col("date") == F.col("day"), F.col("seen")).otherwise(F.lit(0)).alias("seen"),
        F.explode(F.sequence(midnight, midnight + F.expr("INTERVAL 23 HOURS"), F.expr("INTERVAL 1 HOUR"))).alias("time"),
    )
    return hours.where(F.col("time").between(start, end) & F.expr("shiftright(seen, hour(time)) & 1 = 0")).select(*KEYS)


def missing_hour_counts(hours: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per station: number of gap hours, from distinct in-period hours alone (no grid)."""
    n = period_hours(cfg)
    return hours.groupBy("station_id").agg(
        (F.lit(n) - F.count_if(_on_period_hour(cfg))).cast("bigint").alias("gap_hours")
    )


def source_counts(parsed: DataFrame, clean: DataFrame, source: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per station, every counter the rule summary and cleaning audit need, in two aggregates.

    ``parsed`` holds all readings (duplicates included) and ``clean`` the kept first
    arrivals. Row-local rules are counted on ``parsed`` directly; GEN-DUP-1 is the
    number of rows beyond the first of each hour, and GEN-GAP-1 the period's hours
    minus the distinct hours inside it, so no join back to the readings is needed.
    """
    from monsoon.operators.audit import null_cells, text_missing_cells
    from monsoon.operators.rules import AQ_NIGHT_UV, GAP, W_CALM, rule_hit

    measures = WEATHER_MEASURES if source == "weather" else AIR_MEASURES
    local = [r for r in source_rules(source, cfg) if r.predicate is not None and r.id != DUPLICATE]
    before = parsed.groupBy("station_id").agg(
        F.count("*").alias("rows"),
        F.coalesce(F.sum(text_missing_cells()), F.lit(0)).cast("long").alias("initial_missing_cells"),
        *[F.count_if(rule_hit(r)).alias(r.id) for r in local],
    )
    correction = W_CALM if source == "weather" else AQ_NIGHT_UV
    after = clean.groupBy("station_id").agg(
        F.count("*").alias("kept_rows"),
        F.count_if(_on_period_hour(cfg)).alias("_period_hours_seen"),
        F.coalesce(F.sum(null_cells(list(measures))), F.lit(0)).cast("long").alias("clean_missing_cells"),
        F.count_if(F.array_contains("qa_flags", correction)).alias("rows_corrected"),
    )
    return before.join(after, "station_id").withColumns(
        {
            DUPLICATE: F.col("rows") - F.col("kept_rows"),
            GAP: (F.lit(period_hours(cfg)) - F.col("_period_hours_seen")).cast("long"),
        }
    ).drop("_period_hours_seen")


def rule_summary(weather_counts: DataFrame, air_counts: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per station and rule set: count and share of input rows for every rule, zeros included.

    The inputs come from ``source_counts``. The share's denominator is the
    station's rows in the source, duplicates included, so GEN-GAP-1 can pass 100.
    """
    from monsoon.operators.rules import rule_sets

    parts = []
    for set_name, (source, rules) in rule_sets(cfg).items():
        counts = weather_counts if source == "weather" else air_counts
        entries = F.array(
            *[
                F.struct(
                    F.lit(i).alias("ord"),
                    F.lit(r.id).alias("id"),
                    F.lit(r.description).alias("description"),
                    F.col(f"`{r.id}`").cast("bigint").alias("count"),
                )
                for i, r in enumerate(rules)
            ]
        )
        parts.append(counts.select("station_id", "rows", F.lit(set_name).alias("rule_set"), F.inline(entries)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "station_id",
        "rule_set",
        "id",
        "description",
        "count",
        (F.try_divide(F.col("count").cast("double"), F.col("rows")) * 100.0).alias("percentage"),
        "ord",
    )


def flag_rates_monthly(flagged: DataFrame, source: str) -> DataFrame:
    """Per station, local month and rule id present: flagged rows and their share.

    Each reading counts once for every id it carries and once without one, for the month's total, so the
    readings are flagged and counted in one pass.
    """
    ids = F.concat(F.array_distinct("qa_flags"), F.array(F.lit(None).cast("string")))
    counts = (
        flagged.select("station_id", F.trunc(F.to_date("time"), "month").alias("month"), F.explode(ids).alias("id"))
        .groupBy("station_id", "month", "id")
        .agg(F.count("*").alias("flagged"))
    )
    total = F.max(F.when(F.col("id").isNull(), F.col("flagged"))).over(Window.partitionBy("station_id", "month"))
    return counts.withColumn("rows", total).where(F.col("id").isNotNull()).select(
        F.lit(source).alias("source"),
        "station_id",
        "month",
        "id",
        "flagged",
        "rows",
        (F.col("flagged") / F.col("rows")).alias("share"),
    )


__all__ = [
    "AQ_NEG",
    "DUPLICATE",
    "air_flagged",
    "duplicate_timestamps",
    "first_arrivals",
    "flag_rates_monthly",
    "flag_rows",
    "invalid_timezone",
    "missing_hour_counts",
    "missing_hours",
    "missing_values",
    "non_numeric",
    "rule_rows",
    "rule_summary",
    "source_counts",
    "weather_flagged",
    "with_first_arrival",
]
