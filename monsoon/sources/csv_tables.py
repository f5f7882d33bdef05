"""Headed CSV export of daily, weekly and monthly tables, and reading an export back.

Times are written as local wall clock with the network offset, such as
``2024-01-07 00:00:00+07:00``. Each station and year goes to its own folder
named ``{grain}_weather_aqi_{lat}_{lon}_{year}``, holding one part file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from monsoon.config import DEFAULT_CONFIG, Config


def offset_text(c, cfg: Config = DEFAULT_CONFIG):
    """A local date or time as text with the network offset."""
    return F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit(cfg.local_offset))


def coordinate_text(c):
    """Coordinates as Python prints a float: shortest round-trip digits."""
    return F.regexp_replace(F.regexp_replace(F.format_string("%.10f", c), "0+$", ""), r"\.$", ".0")


def export_name(grain: str):
    return F.concat_ws(
        "_",
        F.lit(grain),
        F.lit("weather_aqi"),
        coordinate_text(F.col("latitude")),
        coordinate_text(F.col("longitude")),
        F.year("time").cast("string"),
    )


def write_table_csv(df: DataFrame, stations: DataFrame, out_dir: str, grain: str, cfg: Config = DEFAULT_CONFIG) -> str:
    """Write a station table as headed CSV, one folder per station and year; returns ``out_dir``.

    Empty strings stay empty (not quoted) and nulls are empty cells.
    """
    named = df.join(stations.select("station_id", "latitude", "longitude"), "station_id").withColumn(
        "file", export_name(grain)
    )
    cols = [c for c in df.columns]
    out = named.select("file", *[offset_text(F.col(c), cfg).alias(c) if c == "time" else F.col(c) for c in cols])
    (
        out.repartition("file")
        .write.partitionBy("file")
        .option("header", True)
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .csv(out_dir)
    )
    return out_dir


DAILY_CSV_SCHEMA = StructType(
    [
        StructField("station_id", LongType()),
        StructField("time", StringType()),
        *[
            StructField(c, DoubleType())
            for c in (
                "temperature_mean", "temperature_p50", "temperature_p95", "precipitation_sum",
                "wind_speed_mean", "wind_direction_mean", "air_pressure", "pm10_mean", "pm10_p95",
                "pm2_5_mean", "pm2_5_p95", "uv_index_max", "ozone_mean", "carbon_monoxide_mean",
            )
        ],
        StructField("qa_flags", StringType()),
        StructField("file", StringType()),
    ]
)


def read_processed_daily(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported daily CSV back: the offset is dropped and the local wall clock kept.

    ``time`` becomes the local date; ``qa_flags`` is split back into a list.
    """
    raw = spark.read.schema(DAILY_CSV_SCHEMA).option("header", True).csv(path)
    wall = F.substring(F.col("time"), 1, 19).try_cast("timestamp_ntz")
    flags = F.when(F.coalesce(F.col("qa_flags"), F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(F.col("qa_flags"), "; ")
    )
    return raw.select(
        "station_id",
        F.to_date(wall).alias("time"),
        *[c for c in raw.columns if c not in ("station_id", "time", "qa_flags", "file")],
        flags.alias("qa_flags"),
    )


__all__ = ["read_processed_daily", "write_table_csv"]
