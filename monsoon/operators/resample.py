"""Calendar roll-ups: dense local days, Sunday-labelled weeks and month starts.

Each series is densified over its own span: every bucket from its first to its
last is emitted, empty buckets included, by exploding a per-key calendar on the
executors and left-joining the aggregates to it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monsoon.config import DEFAULT_CONFIG, Config
from monsoon.functions.calendar import week_ending_sunday
from monsoon.functions.flags import empty_flags, format_flags, merge_flags
from monsoon.functions.numeric import circular_mean_deg, round_measures

STEPS = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH"}


def bucket(time_col: Column, grain: str) -> Column:
    """Local calendar bucket of a local time or date: the day, the closing Sunday or the month start."""
    day = F.to_date(time_col)
    if grain == "day":
        return day
    if grain == "week":
        return week_ending_sunday(day)
    if grain == "month":
        return F.trunc(day, "month")
    raise ValueError(f"unknown grain {grain!r}")


def _step_back(c: Column, grain: str) -> Column:
    if grain == "day":
        return F.date_sub(c, 1)
    if grain == "week":
        return F.date_sub(c, 7)
    return F.add_months(c, -1)


def densify(
    agg: DataFrame,
    grain: str,
    keys: Sequence[str] = ("station_id",),
    time_col: str = "time",
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Emit every bucket between each key's first and last bucket; fill empty ones with ``defaults``.

    Each bucket row also emits the empty buckets up to the key's next bucket
    (found with ``lead``), so densifying needs no calendar join and no second
    look at the readings. The window is partitioned by the series key, whose
    bucketed rows are few, and later fills reuse that partitioning.
    """
    keys = list(keys)
    defaults = dict(defaults or {})
    order = Window.partitionBy(*keys).orderBy(time_col)
    t = F.col(time_col)
    stop = F.greatest(t, F.coalesce(_step_back(F.lead(time_col).over(order), grain), t))
    values = [c for c in agg.columns if c not in keys and c != time_col]
    spread = agg.withColumn("_stop", stop).select(
        *keys,
        F.posexplode(F.sequence(t, F.col("_stop"), F.expr(STEPS[grain]))).alias("_i", "_t"),
        *values,
    )
    filled = {
        c: F.when(F.col("_i") == 0, F.col(c)).otherwise(defaults.get(c, F.lit(None)).cast(agg.schema[c].dataType))
        for c in values
    }
    return spread.select(*keys, F.col("_t").alias(time_col), *[filled[c].alias(c) for c in values]).select(*agg.columns)


def resample_calendar(
    df: DataFrame,
    grain: str,
    aggs: Mapping[str, Column],
    keys: Sequence[str] = ("station_id",),
    time_col: str = "time",
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Generic dense roll-up of readings to local day, week or month buckets."""
    keys = list(keys)
    grouped = (
        df.withColumn("_bucket", bucket(F.col(time_col), grain))
        .groupBy(*keys, "_bucket")
        .agg(*[v.alias(k) for k, v in aggs.items()])
        .withColumnRenamed("_bucket", time_col)
    )
    return densify(grouped, grain, keys, time_col, defaults)


def daily_weather_aggs() -> dict[str, Column]:
    # Both quantiles come from one aggregate, which collects a day's temperatures once.
    quantiles = F.percentile("temp", [0.5, 0.95])
    return {
        "temperature_mean": F.avg("temp"),
        "temperature_p50": quantiles[0],
        "temperature_p95": quantiles[1],
        "precipitation_sum": F.coalesce(F.sum("prcp"), F.lit(0.0)),
        "wind_speed_mean": F.avg("wspd"),
        "wind_direction_mean": circular_mean_deg(F.col("wdir")),
        "air_pressure": F.avg("pres"),
        "qa_flags": merge_flags(F.col("qa_flags")),
    }


def daily_air_aggs() -> dict[str, Column]:
    return {
        "pm10_mean": F.avg("pm10"),
        "pm10_p95": F.percentile("pm10", 0.95),
        "pm2_5_mean": F.avg("pm2_5"),
        "pm2_5_p95": F.percentile("pm2_5", 0.95),
        "uv_index_max": F.max("uv_index"),
        "ozone_mean": F.avg("ozone"),
        "carbon_monoxide_mean": F.avg("carbon_monoxide"),
        "qa_flags": merge_flags(F.col("qa_flags")),
    }


def daily_weather(clean: DataFrame) -> DataFrame:
    """Dense local days of cleaned weather: exact quantiles, vector-mean direction, merged flags."""
    out = resample_calendar(
        clean,
        "day",
        daily_weather_aggs(),
        defaults={"precipitation_sum": F.lit(0.0), "qa_flags": empty_flags()},
    )
    return out.select("station_id", "time", *[c for c in out.columns if c not in ("station_id", "time")])


def daily_air(clean: DataFrame) -> DataFrame:
    """Dense local days of cleaned air quality: means, exact p95, UV maximum, merged flags."""
    out = resample_calendar(clean, "day", daily_air_aggs(), defaults={"qa_flags": empty_flags()})
    return out.select("station_id", "time", *[c for c in out.columns if c not in ("station_id", "time")])


def _rounded9(c: str) -> Column:
    return F.round(F.col(c), 9)


def weekly_pressure(daily: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Monday-to-Sunday weeks labelled by their Sunday; partial weeks kept."""
    out = (
        daily.groupBy("station_id", week_ending_sunday(F.col("time")).alias("time"))
        .agg(
            F.avg("air_pressure").alias("pressure_mean"),
            F.coalesce(F.stddev_samp("air_pressure"), F.lit(0.0)).alias("pressure_std"),
            format_flags(merge_flags(F.col("qa_flags"))).alias("qa_flags"),
        )
    )
    return round_measures(out, cfg.round_scale)


def weekly_air(daily: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Mean and largest daily PM2.5 of the weeks of ``weekly_pressure``, weeks without air readings included."""
    weeks = daily.groupBy("station_id", week_ending_sunday(F.col("time")).alias("time"))
    means = weeks.agg(F.avg("pm2_5_mean").alias("pm2_5_mean"), F.max("pm2_5_mean").alias("pm2_5_max"))
    return round_measures(means, cfg.round_scale)


def monthly_summary(daily: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Monthly weather and PM2.5 summary with rainy and polluted day counts and a PM2.5 index.

    The index divides each month's PM2.5 mean by the unweighted mean of the
    station's monthly means in that calendar year, times 100.
    """
    from pyspark.sql import Window

    monthly = daily.groupBy("station_id", F.trunc("time", "month").alias("time")).agg(
        F.avg("temperature_mean").alias("temperature_mean"),
        F.median("temperature_p50").alias("temperature_p50"),
        F.percentile("temperature_p95", 0.95).alias("temperature_p95"),
        F.coalesce(F.sum("precipitation_sum"), F.lit(0.0)).alias("precipitation_total"),
        F.count_if(_rounded9("precipitation_sum") >= cfg.rainy_day_mm).alias("rainy_days_count"),
        F.avg("wind_speed_mean").alias("wind_speed_mean"),
        F.avg("pm2_5_mean").alias("pm2_5_mean"),
        F.count_if(_rounded9("pm2_5_mean") > cfg.polluted_day_pm25).alias("polluted_days_count"),
        format_flags(merge_flags(F.col("qa_flags"))).alias("qa_flags"),
    )
    year = Window.partitionBy("station_id", F.year("time"))
    indexed = monthly.withColumn(
        "AQI_index_100", F.try_divide(F.col("pm2_5_mean"), F.avg("pm2_5_mean").over(year)) * 100.0
    )
    return round_measures(indexed, cfg.round_scale)
