"""Typed ingest of the landed hourly tables.

Landed weather rows carry their measures as CSV text and their hour as text in
some offset; air rows carry stored doubles where NaN means missing. Ingest turns
both into typed readings on the local wall clock. Rows whose time cannot be read
are not dropped silently: they form the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.config import DEFAULT_CONFIG, Config
from monsoon.functions.parsing import (
    trim_space,
    is_missing_text,
    is_non_numeric_text,
    nan_to_null,
    parse_local_time,
    parse_number,
)
from monsoon.schemas import AIR_MEASURES, LANDED, WEATHER_MEASURES


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed parquet table, as it is split in storage, with its explicit schema (no inference)."""
    return spark.read.schema(LANDED[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def parse_weather(raw: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Landed weather rows with the parsed local ``time`` and typed measures.

    Besides the typed measures, each row keeps two boolean arrays in measure
    order: which texts are missing and which are present but not numbers. The
    quality rules and audits read them; Catalyst prunes them when unused. Texts
    are trimmed once, in their own projection.
    """
    trimmed = raw.select(
        "*",
        trim_space(F.col("time_text")).alias("_t_time"),
        *[trim_space(F.col(m)).alias(f"_t_{m}") for m in WEATHER_MEASURES],
    )
    return trimmed.select(
        "src_seq",
        "station_id",
        parse_local_time(F.col("time_text"), cfg.local_offset_seconds, F.col("_t_time")).alias("time"),
        "time_text",
        *[parse_number(F.col(m), F.col(f"_t_{m}")).alias(m) for m in WEATHER_MEASURES],
        F.array(*[is_missing_text(F.col(m), F.col(f"_t_{m}")) for m in WEATHER_MEASURES]).alias("_missing"),
        F.array(*[is_non_numeric_text(F.col(m), F.col(f"_t_{m}")) for m in WEATHER_MEASURES]).alias("_non_numeric"),
        "source_file",
        "ingested_at",
    )


def parse_air(raw: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Landed air rows with the parsed local ``time`` and NaN turned into null."""
    return raw.select(
        "src_seq",
        "station_id",
        parse_local_time(F.col("time_text"), cfg.local_offset_seconds).alias("time"),
        "time_text",
        *[nan_to_null(F.col(m)).alias(m) for m in AIR_MEASURES],
        F.array(*[F.col(m).isNull() | F.isnan(F.col(m)) for m in AIR_MEASURES]).alias("_missing"),
        F.array(*[F.lit(False) for _ in AIR_MEASURES]).alias("_non_numeric"),
        "source_file",
        "ingested_at",
    )


def readable(parsed: DataFrame) -> DataFrame:
    """The rows whose time could be read.

    A plain filter on ``time`` would be moved in front of the parsing and read every text a second time. Exploding
    a time into no row or one keeps the order: parse, then drop.
    """
    found = F.explode(F.when(F.col("time").isNotNull(), F.array("time"))).alias("time")
    return parsed.select(*[found if c == "time" else F.col(c) for c in parsed.columns])


def parsed_weather(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Parsed weather rows whose time could be read."""
    return readable(parse_weather(read_landed(spark, data_dir, "weather_obs"), cfg))


def parsed_air(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Parsed air rows whose time could be read."""
    return readable(parse_air(read_landed(spark, data_dir, "air_obs"), cfg))


def typed_weather(parsed: DataFrame) -> DataFrame:
    """The typed weather reading as users see it."""
    return parsed.select("src_seq", "station_id", "time", "time_text", *WEATHER_MEASURES)


def typed_air(parsed: DataFrame) -> DataFrame:
    """The typed air-quality reading as users see it."""
    return parsed.select("src_seq", "station_id", "time", "time_text", *AIR_MEASURES)


def bad_time_rows(parsed: DataFrame, source: str) -> DataFrame:
    """Rows whose time text cannot be read, with the text as it arrived."""
    return parsed.where(F.col("time").isNull()).select(
        F.lit(source).alias("source"), "src_seq", "station_id", "time_text", "ingested_at"
    )


def ingest_weather_obs(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Typed hourly weather on the local clock, one row per landed row whose time parses."""
    return typed_weather(parsed_weather(spark, data_dir, cfg))


def ingest_air_obs(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Typed hourly air quality on the local clock, NaN as null."""
    return typed_air(parsed_air(spark, data_dir, cfg))


def quarantine_bad_times(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Both sources' rows with unreadable times, kept aside instead of dropped."""
    w = bad_time_rows(parse_weather(read_landed(spark, data_dir, "weather_obs"), cfg), "weather")
    a = bad_time_rows(parse_air(read_landed(spark, data_dir, "air_obs"), cfg), "air")
    return w.unionByName(a)
