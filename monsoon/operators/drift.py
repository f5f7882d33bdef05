"""Sensors that drift away from their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monsoon.operators.model import TARGET

EARTH_RADIUS_M = 6_371_000
# Cubes of the finest level are about 50 m wide.
FINEST_LEVEL = 18
CELL = ("level", "cx", "cy", "cz")


def nearest_stations(stations: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` nearest other stations of each: ``station_id``, ``neighbour`` and ``metres``.

    Distances along the globe are compared in whole metres; the smaller id wins ties. Space is cut into cubes,
    halved from level to level. A station looks around its finest cube that holds more than ``k`` stations:
    its neighbours lie at most that cube's diagonal away, which two cubes in each direction cover.
    Stations are thus never all paired with each other, and the date line and the poles need no care.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"cx": F.cos(lat) * F.cos(lon), "cy": F.cos(lat) * F.sin(lon), "cz": F.sin(lat)}
    cells = stations.select(
        "station_id", lat.alias("lat"), lon.alias("lon"), F.explode(F.sequence(F.lit(0), F.lit(FINEST_LEVEL))).alias("level"),
        *[((at + 1) / 2).alias(axis) for axis, at in axes.items()],
    ).withColumns({axis: F.floor(F.col(axis) * F.pow(F.lit(2.0), "level")) for axis in axes})
    crowded = cells.groupBy(*CELL).count().where(F.col("count") > k).select(*CELL)
    finest = cells.join(crowded, list(CELL), "left_semi").groupBy("station_id").agg(F.max("level").alias("finest"))
    around = cells.join(finest, "station_id", "left").where(F.col("level") == F.coalesce("finest", F.lit(0))).drop("finest")
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 2, F.col(axis) + 2)))
    others = cells.select(*CELL, F.col("station_id").alias("neighbour"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    half = lambda a, b: F.pow(F.sin((F.col(a) - F.col(b)) / 2), 2)
    chord = half("lat2", "lat") + F.cos("lat") * F.cos("lat2") * half("lon2", "lon")
    metres = F.round(2 * EARTH_RADIUS_M * F.asin(F.least(F.sqrt(chord), F.lit(1.0)))).cast("long")
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy("metres", "neighbour"))
    return (
        around.join(others, list(CELL))
        .where("station_id != neighbour")
        .select("station_id", "neighbour", metres.alias("metres"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .drop("rank")
    )


def station_drift(daily_air: DataFrame, stations: DataFrame, k: int = 3) -> DataFrame:
    """Monthly deviation of each station's PM2.5 from the median of its neighbours, and from its own usual deviation.

    Only stations that have a daily value take part. Days without any neighbour's value are left out.
    """
    days = daily_air.where(F.col(TARGET).isNotNull()).select(F.col("station_id").alias("neighbour"), "time", TARGET)
    active = stations.join(days.select(F.col("neighbour").alias("station_id")), "station_id", "left_semi")
    # Each station also counts as shown to itself, so that one grouping brings both sides together.
    shown = nearest_stations(active, k).select("station_id", "neighbour").unionByName(
        active.select("station_id", F.col("station_id").alias("neighbour"))
    )
    own = F.col("station_id") == F.col("neighbour")
    deviations = (
        days.join(shown, "neighbour")
        .groupBy("station_id", "time")
        .agg(F.max(F.when(own, F.col(TARGET))).alias("value"), F.median(F.when(~own, F.col(TARGET))).alias("around"))
        .where("value is not null and around is not null")
    )
    months = deviations.groupBy("station_id", F.trunc("time", "month").alias("month")).agg(
        F.count("*").alias("days"), F.avg(F.col("value") - F.col("around")).alias("deviation")
    )
    usual = F.median("deviation").over(Window.partitionBy("station_id"))
    return months.withColumn("drift", F.col("deviation") - usual)
