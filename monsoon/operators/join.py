"""Joining the two daily sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.functions.flags import combine_flags
from monsoon.schemas import DAILY_AIR_MEASURES, DAILY_WEATHER_MEASURES


def join_daily(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Full outer join on station and day with combined flags; an absent side stays null."""
    w = weather.withColumnRenamed("qa_flags", "_wf")
    a = air.withColumnRenamed("qa_flags", "_af")
    joined = w.join(a, ["station_id", "time"], "full")
    return joined.select(
        "station_id",
        "time",
        *DAILY_WEATHER_MEASURES,
        *DAILY_AIR_MEASURES,
        combine_flags(F.col("_wf"), F.col("_af")).alias("qa_flags"),
    )
