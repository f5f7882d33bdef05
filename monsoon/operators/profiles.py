"""Arrival and coverage profiles of the hourly sources, and other per-row views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.config import DEFAULT_CONFIG, Config
from monsoon.functions.calendar import calendar_labels
from monsoon.functions.parsing import local_epoch_micros
from monsoon.schemas import WEATHER_MEASURES


def conflicting_duplicates(weather: DataFrame) -> DataFrame:
    """Station hours delivered more than once whose copies disagree in some measure.

    ``versions`` counts distinct five-measure tuples, a null equal to a null.
    The distinct count is planned as a two-level aggregate, so an hour with
    many copies is combined map-side.
    """
    tuple_ = F.struct(*[F.col(m) for m in WEATHER_MEASURES])
    return (
        weather.groupBy("station_id", "time")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(tuple_).alias("versions"),
            F.min("src_seq").alias("first_src_seq"),
            F.max("src_seq").alias("last_src_seq"),
        )
        .where(F.col("versions") > 1)
    )


def late_row_profile(parsed: DataFrame, source: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per station and local day: rows, rows later than ``late_after_hours`` and the largest delay."""
    delay = (F.unix_micros("ingested_at") - local_epoch_micros(F.col("time"), cfg.local_offset_seconds)) / 3.6e9
    return (
        parsed.select("station_id", F.to_date("time").alias("day"), delay.alias("_delay"))
        .groupBy("station_id", "day")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("_delay") > cfg.late_after_hours).alias("late_rows"),
            F.max("_delay").alias("max_delay_hours"),
        )
        .select(F.lit(source).alias("source"), "station_id", "day", "rows", "late_rows", "max_delay_hours")
    )


def _year_hours(year) -> F.Column:
    return (F.datediff(F.make_date(year + 1, F.lit(1), F.lit(1)), F.make_date(year, F.lit(1), F.lit(1))) * 24).cast("long")


def station_year_completeness(hours: DataFrame, source: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per station and local year: rows, distinct hours, repeated rows, missing hours and completeness.

    ``hours`` holds distinct station hours with their row counts (``copies``).
    """
    year = F.year("time")
    return (
        hours.where(year.isin(*cfg.years))
        .groupBy("station_id", year.alias("year"))
        .agg(F.sum("copies").alias("rows"), F.count("*").alias("distinct_hours"))
        .select(
            F.lit(source).alias("source"),
            "station_id",
            F.col("year").cast("int").alias("year"),
            "rows",
            "distinct_hours",
            (F.col("rows") - F.col("distinct_hours")).alias("duplicate_rows"),
            (_year_hours(F.col("year")) - F.col("distinct_hours")).alias("missing_hours"),
            (F.col("distinct_hours") / _year_hours(F.col("year"))).alias("completeness"),
        )
    )


def hourly_calendar_labels(weather: DataFrame) -> DataFrame:
    """Local calendar labels of each typed weather reading."""
    return calendar_labels(weather.select("src_seq", "station_id", "time")).select(
        "src_seq", "station_id",
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        F.col("hour").cast("int").alias("hour"),
        "weekday_label", "month_label", "day_label",
    )


def select_observations(
    weather: DataFrame,
    stations: DataFrame,
    code_prefix: str = "VN-",
    start: str = "2024-01-01 00:00:00",
    end: str = "2024-12-31 23:59:00",
    variables=WEATHER_MEASURES,
) -> DataFrame:
    """Readings of stations whose code starts with ``code_prefix`` inside an inclusive local period.

    The station list is applied as a semi join, which Spark broadcasts when the
    registry is small enough.
    """
    chosen = stations.where(F.col("station_code").startswith(code_prefix)).select("station_id")
    period = F.col("time").between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))
    return weather.where(period).join(chosen, "station_id", "left_semi").select(
        "src_seq", "station_id", "time", *variables
    )
