"""The processing job: flag, clean, roll up, fill and join both hourly sources.

Stages are lazy DataFrames; ``run_processing`` writes the outputs (quarantine,
rule-summary and impact reports, the daily table, weekly and monthly tables) and
reads the unrounded daily table back from storage so weekly and monthly roll-ups
reuse it instead of recomputing the hourly stages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.config import DEFAULT_CONFIG, Config
from monsoon.functions.flags import format_flags
from monsoon.functions.numeric import round_measures
from monsoon.operators import audit, cleaning, fill, join, quality, resample
from monsoon.sources import landed


@dataclass(frozen=True)
class Stages:
    """Lazy stages of the processing job for one pair of hourly sources."""

    weather_parsed: DataFrame
    air_parsed: DataFrame
    weather_clean: DataFrame
    air_clean: DataFrame
    daily_weather: DataFrame
    daily_air: DataFrame
    filled_weather: DataFrame
    filled_air: DataFrame
    joined: DataFrame


def stages_from(
    weather_parsed: DataFrame,
    air_parsed: DataFrame,
    cfg: Config = DEFAULT_CONFIG,
    weather_clean: DataFrame | None = None,
    air_clean: DataFrame | None = None,
) -> Stages:
    """Build every stage from parsed hourly readings whose time was read.

    Already materialised clean tables can be passed in so that later stages read
    them instead of recomputing deduplication.
    """
    wc = weather_clean if weather_clean is not None else cleaning.weather_clean(weather_parsed, cfg)
    ac = air_clean if air_clean is not None else cleaning.air_clean(air_parsed, cfg)
    dw = resample.daily_weather(wc)
    da = resample.daily_air(ac)
    fw = fill.fill_daily_weather(dw)
    fa = fill.fill_daily_air(da)
    return Stages(weather_parsed, air_parsed, wc, ac, dw, da, fw, fa, join.join_daily(fw, fa))


def stages(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> Stages:
    return stages_from(landed.parsed_weather(spark, data_dir, cfg), landed.parsed_air(spark, data_dir, cfg), cfg)


def materialized_stages(
    spark: SparkSession, data_dir: str, out_dir: str, cfg: Config = DEFAULT_CONFIG, daily: bool = True
) -> Stages:
    """Stages whose clean hourly and daily tables are written under ``out_dir`` and read back.

    Audits and reports take many counters from one run. Built on lazy stages,
    each counter would re-read and re-clean the hourly sources; here the texts of each
    source are read once, and every later
    stage reads the written table before it, which also cuts the lineage a lost
    executor would have to replay. With ``daily=False`` only the clean hourly
    tables are written and the daily stages stay lazy over them, for jobs that
    count hourly rows alone.
    """

    def saved(df: DataFrame, name: str) -> DataFrame:
        path = f"{out_dir}/{name}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    wp = saved(landed.parsed_weather(spark, data_dir, cfg), "weather_parsed")
    ap = saved(landed.parsed_air(spark, data_dir, cfg), "air_parsed")
    wc = saved(cleaning.weather_clean(wp, cfg), "weather_clean")
    ac = saved(cleaning.air_clean(ap, cfg), "air_clean")
    if not daily:
        return stages_from(wp, ap, cfg, wc, ac)
    dw = saved(resample.daily_weather(wc), "daily_weather")
    da = saved(resample.daily_air(ac), "daily_air")
    fw = saved(fill.fill_daily_weather(dw), "filled_weather")
    fa = saved(fill.fill_daily_air(da), "filled_air")
    return Stages(wp, ap, wc, ac, dw, da, fw, fa, saved(join.join_daily(fw, fa), "joined"))


def export_daily(joined: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The exported daily table: measures rounded half to even, flags as ``"A; B"``."""
    return round_measures(joined, cfg.round_scale).withColumn("qa_flags", format_flags(F.col("qa_flags")))


def counts(s: Stages, cfg: Config = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """Per-station counters of each source (see ``quality.source_counts``)."""
    return (
        quality.source_counts(s.weather_parsed, s.weather_clean, "weather", cfg),
        quality.source_counts(s.air_parsed, s.air_clean, "air", cfg),
    )


def rule_summary(s: Stages, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per station, rule set and rule: count and share of the source's rows."""
    return quality.rule_summary(*counts(s, cfg), cfg)


def cleaning_impact(s: Stages, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    w, a = counts(s, cfg)
    return audit.cleaning_impact(w, "weather").unionByName(audit.cleaning_impact(a, "air"))


def fill_impact(s: Stages) -> DataFrame:
    return audit.fill_impact(
        s.weather_clean, s.air_clean, s.daily_weather, s.daily_air, s.filled_weather, s.filled_air, s.joined
    )


def summary_files(summary: DataFrame, folder: str = "qa_reports") -> DataFrame:
    """``file_name, content``: ``{folder}/{station_id}/qa_summary_{rule_set}.json`` of each station and rule set."""
    return audit.rule_summary_json(summary).select(
        F.format_string(f"{folder}/%d/qa_summary_%s.json", "station_id", "rule_set").alias("file_name"), "content"
    )


def impact_files(cleaned: DataFrame, filled: DataFrame, folder: str = "qa_reports") -> DataFrame:
    """``file_name, content``: ``{folder}/{station_id}/qa_impact_report.json`` of each station."""
    return audit.impact_report_json(cleaned, filled).select(
        F.format_string(f"{folder}/%d/qa_impact_report.json", "station_id").alias("file_name"), "content"
    )


def report_files(
    s: Stages,
    cfg: Config = DEFAULT_CONFIG,
    folder: str = "qa_reports",
    counted: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """The job's JSON reports as rows shaped like landed report files.

    Per station: ``qa_summary_{rule_set}.json`` for each rule set and
    ``qa_impact_report.json``, under ``{folder}/{station_id}/``. ``counted`` may pass the written result of
    ``counts``, which every report reads.
    """
    w_counts, a_counts = counted or counts(s, cfg)
    summary = quality.rule_summary(w_counts, a_counts, cfg)
    cleaned = audit.cleaning_impact(w_counts, "weather").unionByName(audit.cleaning_impact(a_counts, "air"))
    reports = summary_files(summary, folder).unionByName(impact_files(cleaned, fill_impact(s), folder))
    return reports.withColumn("landed_at", F.current_timestamp())


def run_processing(spark: SparkSession, data_dir: str, out_dir: str, cfg: Config = DEFAULT_CONFIG) -> dict[str, str]:
    """Run the processing job and write its tables under ``out_dir``; returns the table paths.

    The texts of each source are parsed once into a typed table, from which the quarantine, the clean
    hourly tables and the station counters are made. Written tables are read back, which cuts the lineage before
    the daily and report stages.
    """
    from pyspark import StorageLevel

    names = (
        "weather_parsed", "air_parsed", "quarantine", "weather_clean", "air_clean", "weather_counts", "air_counts",
        "report_files", "daily_unrounded", "daily", "weekly", "monthly",
    )
    paths = {name: f"{out_dir}/{name}" for name in names}

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(paths[name])
        return spark.read.parquet(paths[name])

    wp = saved(landed.parse_weather(landed.read_landed(spark, data_dir, "weather_obs"), cfg), "weather_parsed")
    ap = saved(landed.parse_air(landed.read_landed(spark, data_dir, "air_obs"), cfg), "air_parsed")
    kept = []
    try:
        saved(landed.bad_time_rows(wp, "weather").unionByName(landed.bad_time_rows(ap, "air")), "quarantine")
        good_w = wp.where(F.col("time").isNotNull())
        good_a = ap.where(F.col("time").isNotNull())
        clean_w = saved(cleaning.weather_clean(good_w, cfg), "weather_clean")
        s = stages_from(good_w, good_a, cfg, clean_w, saved(cleaning.air_clean(good_a, cfg), "air_clean"))
        # Daily stages are small (one row per station day) and feed the joined
        # table and every fill counter; keep them rather than recompute them.
        s = Stages(
            s.weather_parsed,
            s.air_parsed,
            s.weather_clean,
            s.air_clean,
            *[d.persist(StorageLevel.MEMORY_AND_DISK) for d in (s.daily_weather, s.daily_air, s.filled_weather, s.filled_air, s.joined)],
        )
        kept.extend([s.daily_weather, s.daily_air, s.filled_weather, s.filled_air, s.joined])
        s.joined.write.parquet(paths["daily_unrounded"])
        counted = tuple(saved(c, name) for c, name in zip(counts(s, cfg), ("weather_counts", "air_counts")))
        report_files(s, cfg, counted=counted).write.parquet(paths["report_files"])
    finally:
        for df in kept:
            df.unpersist()
    daily = spark.read.parquet(paths["daily_unrounded"])
    by_station_year = ["station_id", "year"]
    (
        export_daily(daily, cfg)
        .withColumn("year", F.year("time"))
        .repartition(*by_station_year)
        .write.partitionBy(*by_station_year)
        .parquet(paths["daily"])
    )
    resample.weekly_pressure(daily, cfg).write.parquet(paths["weekly"])
    resample.monthly_summary(daily, cfg).write.parquet(paths["monthly"])
    return paths


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    """Read the written daily table back in its column order (partition column ``year`` dropped)."""
    from monsoon.schemas import DAILY_MEASURES

    # Without a schema, the type of a partition column would depend on its values.
    measures = ", ".join(f"{name} double" for name in DAILY_MEASURES)
    rows = spark.read.schema(f"time date, {measures}, qa_flags string, station_id long, year int").parquet(path)
    return rows.select("station_id", "time", *DAILY_MEASURES, "qa_flags")
