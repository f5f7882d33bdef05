"""Daily gap filling: rain to zero, then linear interpolation by day with edge carry-over.

Each column looks back and ahead for its nearest non-null day with two running
frames (ascending and descending), both partitioned by station. A frame that ends
at ``unboundedFollowing`` would be recomputed per row; the descending running
frame keeps the look-ahead linear. Daily series are at most a few thousand rows
per station whatever the hourly volume, so a station partition stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monsoon.schemas import DAILY_AIR_MEASURES, DAILY_WEATHER_MEASURES


def fill_precipitation_zero(daily: DataFrame, col: str = "precipitation_sum") -> DataFrame:
    """Missing daily rain becomes 0."""
    return daily.withColumn(col, F.coalesce(F.col(col), F.lit(0.0)))


def interpolate_linear(
    daily: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = ("station_id",),
    time_col: str = "time",
) -> DataFrame:
    """Fill nulls of each column from its nearest non-null days.

    Inner gaps take ``prev + (next - prev) * (d - d_prev) / (d_next - d_prev)`` with
    no gap limit; leading gaps take the first value and trailing gaps the last. A
    column without values stays null and non-null values never change.
    """
    keys = list(keys)
    back = Window.partitionBy(*keys).orderBy(F.col(time_col).asc()).rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy(*keys).orderBy(F.col(time_col).desc()).rowsBetween(Window.unboundedPreceding, 0)
    t = F.col(time_col)

    def point(c: str):
        return F.when(F.col(c).isNotNull(), F.struct(t.alias("t"), F.col(c).alias("v")))

    # All look-backs share one window and all look-aheads another: two sorts in total.
    looked = daily.select(
        "*",
        *[F.last(point(c), ignorenulls=True).over(back).alias(f"_prev_{c}") for c in cols],
        *[F.last(point(c), ignorenulls=True).over(ahead).alias(f"_next_{c}") for c in cols],
    )
    filled = {}
    for c in cols:
        p, n = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        span = F.datediff(n["t"], p["t"])
        inner = p["v"] + (n["v"] - p["v"]) * F.datediff(t, p["t"]) / span
        filled[c] = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(p.isNotNull() & n.isNotNull(), inner)
            .otherwise(F.coalesce(p["v"], n["v"]))
        )
    return looked.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in daily.columns])


def fill_daily_weather(daily: DataFrame) -> DataFrame:
    """Rain to 0, then interpolate the other six weather measures."""
    zeroed = fill_precipitation_zero(daily)
    others = [c for c in DAILY_WEATHER_MEASURES if c != "precipitation_sum"]
    return interpolate_linear(zeroed, others)


def fill_daily_air(daily: DataFrame) -> DataFrame:
    """Interpolate the seven daily air measures."""
    return interpolate_linear(daily, list(DAILY_AIR_MEASURES))
