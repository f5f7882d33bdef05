"""Approximate statistics for fast scans of the whole history.

Spark's ``percentile_approx`` keeps a bounded quantile summary per group and
``approx_count_distinct`` a HyperLogLog++ sketch; both merge map-side, so their
memory does not grow with the readings of a hot station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile summary accuracy: rank error about 1 / ACCURACY of the group's size.
ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def daily_percentiles_approx(clean: DataFrame) -> DataFrame:
    """Per station and local day with temperatures: count, approximate median and 95th percentile."""
    q = F.percentile_approx("temp", [0.5, 0.95], ACCURACY)
    return (
        clean.where(F.col("temp").isNotNull())
        .groupBy("station_id", F.to_date("time").alias("time"))
        .agg(F.count("temp").alias("n"), q.alias("_q"))
        .select("station_id", "time", "n", F.col("_q")[0].alias("temperature_p50"), F.col("_q")[1].alias("temperature_p95"))
    )


def distinct_hours_approx(parsed: DataFrame, source: str, years=(2023, 2024)) -> DataFrame:
    """Per station and local year: exact rows and an approximate count of distinct hours."""
    year = F.year("time")
    return (
        parsed.where(year.isin(*years))
        .groupBy("station_id", year.alias("year"))
        .agg(F.count("*").alias("rows"), F.approx_count_distinct("time", DISTINCT_RSD).alias("distinct_hours_approx"))
        .select(F.lit(source).alias("source"), "station_id", F.col("year").cast("int").alias("year"), "rows", "distinct_hours_approx")
    )


def monthly_pm25_p95_approx(clean: DataFrame) -> DataFrame:
    """Per station and local month with PM2.5: count and approximate 95th percentile."""
    return (
        clean.where(F.col("pm2_5").isNotNull())
        .groupBy("station_id", F.trunc(F.to_date("time"), "month").alias("month"))
        .agg(F.count("pm2_5").alias("n"), F.percentile_approx("pm2_5", 0.95, ACCURACY).alias("pm2_5_p95"))
    )
