"""Readings of one source completed or explained by another: backfilled hours, nearest readings, restated days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.config import DEFAULT_CONFIG, Config
from monsoon.functions.numeric import round_half_even
from monsoon.functions.parsing import local_epoch_micros
from monsoon.operators.resample import daily_weather_aggs
from monsoon.operators.rules import air_specific_rules, apply_repairs, apply_rules
from monsoon.schemas import AIR_MEASURES, DAILY_WEATHER_MEASURES, WEATHER_MEASURES

KEYS = ["station_id", "time"]


def backfill_air_hours(air: DataFrame, steps: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Cleaned air readings, and the full hours that only API responses cover.

    ``steps`` are unpacked responses with their ``requested_at``. Of several steps for an hour the latest response
    counts, then the largest id, then the earliest step; its values are taken together and repaired like readings of the feed.
    A reading of the feed is never changed.
    """
    full_hour = F.col("time") == F.date_trunc("hour", "time")
    rank = F.struct("requested_at", "response_id", -F.col("step"))
    hours = (
        steps.where(full_hour)
        .groupBy(*KEYS)
        .agg(F.max_by(F.struct(*AIR_MEASURES), rank).alias("latest"))
        .select(*KEYS, "latest.*")
        .join(air.select(*KEYS), KEYS, "left_anti")
    )
    rules = air_specific_rules(cfg)
    repaired = apply_repairs(apply_rules(hours, rules), rules)
    one = lambda rows, origin: rows.select(*KEYS, F.lit(origin).alias("origin"), *AIR_MEASURES)
    return one(air, "feed").unionByName(one(repaired, "response"))


def nearest_weather(steps: DataFrame, weather: DataFrame, max_gap_seconds: int = 3600) -> DataFrame:
    """Each time step of the API responses with the station's weather reading nearest in time.

    A reading may lie ``max_gap_seconds`` before or after; of two equally near ones the earlier is taken. Steps and
    readings meet in slots as long as that gap, so a step only sees the readings around it. Steps without
    a match are kept.

    Unpacked steps are far more than the packed responses by whose size Spark would choose a join, so both
    joins are told to shuffle: no side is gathered in the driver.
    """
    gap = max_gap_seconds * 1_000_000
    # Slots are never null. A join on a nullable one would test it on every landed reading, parsing its time once more.
    micros = local_epoch_micros(F.col("time"), 0)
    slot = F.floor(F.col("at") / gap)
    readings = weather.select(
        "station_id", F.col("time").alias("weather_time"), micros.alias("weather_at"), *WEATHER_MEASURES
    ).withColumn("slot", F.coalesce(F.floor(F.col("weather_at") / gap), F.lit(0)))
    looked = steps.select("response_id", "step", "station_id", micros.alias("at")).withColumn(
        "slot", F.explode(F.sequence(slot - 1, slot + 1))
    )
    off = F.col("weather_at") - F.col("at")
    found = (
        looked.hint("merge").join(readings, ["station_id", "slot"])
        .where(F.abs(off) <= gap)
        .groupBy("response_id", "step")
        .agg(
            F.min(
                F.struct(F.abs(off).alias("distance"), "weather_time", off.alias("off"), *WEATHER_MEASURES)
            ).alias("nearest")
        )
        .select(
            "response_id",
            "step",
            "nearest.weather_time",
            (F.col("nearest.off") / 1_000_000).cast("long").alias("offset_s"),
            *[f"nearest.{m}" for m in WEATHER_MEASURES],
        )
    )
    return steps.hint("merge").join(found, ["response_id", "step"], "left").select(
        "response_id", "station_id", "step", "time", *AIR_MEASURES, "weather_time", "offset_s", *WEATHER_MEASURES
    )


def restated_daily_weather(published: DataFrame, clean: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Daily weather figures that differ between what was published when a day closed and all readings since.

    ``published`` is the live daily roll-up and ``clean`` the cleaned readings, late ones included. Both are rounded
    as in exports, and null equals null only.
    """
    measures = list(DAILY_WEATHER_MEASURES)
    restated = clean.groupBy("station_id", F.to_date("time").alias("time")).agg(
        *[value.alias(name) for name, value in daily_weather_aggs().items() if name in measures]
    )

    def rounded(rows: DataFrame, name: str) -> DataFrame:
        values = F.map_from_arrays(
            F.array(*map(F.lit, measures)), F.array(*[round_half_even(F.col(m), cfg.round_scale) for m in measures])
        )
        return rows.select(*KEYS, values.alias(name))

    both = rounded(restated, "after").join(rounded(published, "before"), KEYS, "left")
    cells = both.select(*KEYS, "before", F.explode("after").alias("measure", "restated")).select(
        *KEYS,
        "measure",
        F.element_at("before", F.col("measure")).alias("published"),
        "restated",
        F.col("before").isNotNull().alias("was_published"),
    )
    return cells.where(~F.col("published").eqNullSafe(F.col("restated")))
