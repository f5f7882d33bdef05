"""Explicit schemas of the landed tables and the measure lists of each source."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

WEATHER_MEASURES = ("temp", "prcp", "wspd", "wdir", "pres")
AIR_MEASURES = ("pm10", "pm2_5", "uv_index", "ozone", "carbon_monoxide")

DAILY_WEATHER_MEASURES = (
    "temperature_mean",
    "temperature_p50",
    "temperature_p95",
    "precipitation_sum",
    "wind_speed_mean",
    "wind_direction_mean",
    "air_pressure",
)
DAILY_AIR_MEASURES = (
    "pm10_mean",
    "pm10_p95",
    "pm2_5_mean",
    "pm2_5_p95",
    "uv_index_max",
    "ozone_mean",
    "carbon_monoxide_mean",
)
DAILY_MEASURES = DAILY_WEATHER_MEASURES + DAILY_AIR_MEASURES

STATIONS = StructType(
    [
        StructField("station_id", LongType(), False),
        StructField("station_code", StringType()),
        StructField("name", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("elevation_m", DoubleType()),
        StructField("tz_name", StringType()),
        StructField("country_code", StringType()),
        StructField("network", StringType()),
        StructField("opened_on", DateType()),
    ]
)

WEATHER_OBS = StructType(
    [
        StructField("src_seq", LongType(), False),
        StructField("station_id", LongType()),
        StructField("time_text", StringType()),
        *[StructField(m, StringType()) for m in WEATHER_MEASURES],
        StructField("source_file", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)

AIR_OBS = StructType(
    [
        StructField("src_seq", LongType(), False),
        StructField("station_id", LongType()),
        StructField("time_text", StringType()),
        *[StructField(m, DoubleType()) for m in AIR_MEASURES],
        StructField("source_file", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)

AIR_RESPONSES = StructType(
    [
        StructField("response_id", LongType(), False),
        StructField("station_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("timezone", StringType()),
        StructField("utc_offset_seconds", IntegerType()),
        StructField("start_s", LongType()),
        StructField("end_s", LongType()),
        StructField("interval_s", IntegerType()),
        *[StructField(m, ArrayType(DoubleType())) for m in AIR_MEASURES],
    ]
)

HOLIDAYS = StructType(
    [
        StructField("holiday_id", LongType(), False),
        StructField("name", StringType()),
        StructField("country_code", StringType()),
        StructField("holiday_start", DateType()),
        StructField("holiday_end", DateType()),
        StructField("window_start", DateType()),
        StructField("window_end", DateType()),
    ]
)

REPORT_FILES = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("content", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)

LANDED = {
    "stations": STATIONS,
    "weather_obs": WEATHER_OBS,
    "air_obs": AIR_OBS,
    "air_responses": AIR_RESPONSES,
    "holidays": HOLIDAYS,
    "report_files": REPORT_FILES,
}
