"""Ready-to-run jobs over a folder of landed tables: each takes ``(spark, data_dir)``.

``data_dir`` holds one parquet table per landed source (``weather_obs``,
``air_obs``, ``air_responses``, ``stations``, ``holidays``, ``report_files``).
Each function returns a DataFrame; jobs that must persist something write it
under the session's shared folder (``spark.checkpoint.dir``) and return what
they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.config import DEFAULT_CONFIG
from monsoon.functions.flags import labels_where
from monsoon.operators import cleaning, combine, drift, fill, forecast, pollution, quality, resample
from monsoon.plans import processing, reporting
from monsoon.schemas import AIR_MEASURES, WEATHER_MEASURES
from monsoon.session import new_run_dir
from monsoon.sources import landed, responses

CFG = DEFAULT_CONFIG


def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.parsed_weather(spark, data_dir, CFG)


def _air(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.parsed_air(spark, data_dir, CFG)


def _saved_stages(spark: SparkSession, data_dir: str, daily: bool = True) -> processing.Stages:
    return processing.materialized_stages(spark, data_dir, new_run_dir(spark, "stages"), CFG, daily)


def _written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = f"{new_run_dir(spark, label)}/table"
    df.write.parquet(path)
    return spark.read.parquet(path)


# Ingest ---------------------------------------------------------------------------


def ingest_weather_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.ingest_weather_obs(spark, data_dir, CFG)


def ingest_air_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.ingest_air_obs(spark, data_dir, CFG)


def quarantine_bad_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, landed.quarantine_bad_times(spark, data_dir, CFG), "quarantine")


# Flags and single rules -----------------------------------------------------------


def weather_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.weather_flagged(_weather(spark, data_dir), CFG)


def air_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.air_flagged(_air(spark, data_dir), CFG)


def qa_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_values(_weather(spark, data_dir), _air(spark, data_dir), CFG)


def qa_non_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.non_numeric(_weather(spark, data_dir))


def qa_duplicate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_timestamps(_weather(spark, data_dir), _air(spark, data_dir))


def qa_invalid_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_timezone(_weather(spark, data_dir), _air(spark, data_dir), CFG)


def qa_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    def one(parsed: DataFrame, source: str) -> DataFrame:
        gaps = quality.missing_hours(parsed, CFG)
        return gaps.select(F.lit(source).alias("source"), "station_id", "time")

    return one(_weather(spark, data_dir), "weather").unionByName(one(_air(spark, data_dir), "air"))


def _single(spark, data_dir, source, rule_id, cols):
    parsed = _weather(spark, data_dir) if source == "weather" else _air(spark, data_dir)
    return quality.rule_rows(parsed, source, rule_id, CFG).select("src_seq", "station_id", "time", *cols)


def qa_weather_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "weather", "W-NEG-1", ["prcp", "wspd"])


def qa_temp_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "weather", "W-BOUND-1", ["temp"])


def qa_wind_direction_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "weather", "W-BOUND-2", ["wdir"])


def qa_pressure_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "weather", "W-BOUND-3", ["pres"])


def qa_calm_wind_logic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "weather", "W-LOGIC-1", ["wspd", "wdir"])


def qa_air_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    names = labels_where([(F.col(m) < 0, m) for m in AIR_MEASURES])
    return quality.rule_rows(_air(spark, data_dir), "air", "AQ-NEG-1", CFG).select(
        "src_seq", "station_id", "time", names.alias("negative_columns")
    )


def qa_pm_logic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "air", "AQ-LOGIC-1", ["pm10", "pm2_5"])


def qa_night_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "air", "AQ-LOGIC-2", ["uv_index"])


def _saved_counts(spark: SparkSession, s: processing.Stages) -> tuple[DataFrame, DataFrame]:
    """Per-station counters of both sources, written once: every rule set and impact row reads them."""
    w, a = processing.counts(s, CFG)
    return _written(spark, w, "weather_counts"), _written(spark, a, "air_counts")


def qa_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of every rule, also written as one JSON report per station and rule set."""
    w, a = _saved_counts(spark, _saved_stages(spark, data_dir, daily=False))
    summary = quality.rule_summary(w, a, CFG)
    reporting.write_report_json(processing.summary_files(summary), new_run_dir(spark, "rule_summary_json"))
    return summary.drop("ord")


def qa_flag_rates_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    w = quality.flag_rows(_weather(spark, data_dir), "weather", CFG)
    a = quality.flag_rows(_air(spark, data_dir), "air", CFG)
    return quality.flag_rates_monthly(w, "weather").unionByName(quality.flag_rates_monthly(a, "air"))


# Cleaning -------------------------------------------------------------------------


def weather_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.weather_clean(_weather(spark, data_dir), CFG).drop("copies")


def air_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.air_clean(_air(spark, data_dir), CFG).drop("copies")


def dedup_first_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedup_first_arrival(_weather(spark, data_dir), _air(spark, data_dir))


# Daily, weekly, monthly -------------------------------------------------------------


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return resample.daily_weather(cleaning.weather_clean(_weather(spark, data_dir), CFG))


def daily_air(spark: SparkSession, data_dir: str) -> DataFrame:
    return resample.daily_air(cleaning.air_clean(_air(spark, data_dir), CFG))


def fill_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill.fill_daily_weather(daily_weather(spark, data_dir))


def fill_daily_air(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill.fill_daily_air(daily_air(spark, data_dir))


def join_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return processing.stages(spark, data_dir, CFG).joined


def daily_weather_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processing job: writes every output and returns the exported daily table."""
    paths = processing.run_processing(spark, data_dir, new_run_dir(spark, "processing"), CFG)
    return processing.read_daily(spark, paths["daily"])


def weekly_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = _written(spark, processing.stages(spark, data_dir, CFG).joined, "daily")
    return _written(spark, resample.weekly_pressure(daily, CFG), "weekly")


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = _written(spark, processing.stages(spark, data_dir, CFG).joined, "daily")
    return _written(spark, resample.monthly_summary(daily, CFG), "monthly")


def weekly_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly PM2.5 beside the weekly pressure table."""
    return resample.weekly_air(processing.stages(spark, data_dir, CFG).joined, CFG)


def resample_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense local weeks of cleaned weather and air readings with caller-chosen aggregates."""
    w = cleaning.weather_clean(_weather(spark, data_dir), CFG)
    a = cleaning.air_clean(_air(spark, data_dir), CFG)
    weekly_w = resample.resample_calendar(
        w,
        "week",
        {"readings": F.count("*"), "temp_max": F.max("temp"), "rain_total": F.coalesce(F.sum("prcp"), F.lit(0.0))},
        defaults={"readings": F.lit(0).cast("long"), "rain_total": F.lit(0.0)},
    )
    weekly_a = resample.resample_calendar(
        a, "week", {"air_readings": F.count("*"), "pm2_5_max": F.max("pm2_5")},
        defaults={"air_readings": F.lit(0).cast("long")},
    )
    return weekly_w.join(weekly_a, ["station_id", "time"], "full")


# Audit -----------------------------------------------------------------------------


def null_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.operators import audit

    s = _saved_stages(spark, data_dir)
    return audit.null_cell_profile(
        {
            "weather_flagged": s.weather_parsed,
            "air_flagged": s.air_parsed,
            "weather_clean": s.weather_clean.select("station_id", *WEATHER_MEASURES),
            "air_clean": s.air_clean.select("station_id", *AIR_MEASURES),
            "daily_weather": s.daily_weather,
            "daily_air": s.daily_air,
            "fill_daily_weather": s.filled_weather,
            "fill_daily_air": s.filled_air,
            "join_daily": s.joined,
        }
    )


def _cleaning_impact(w: DataFrame, a: DataFrame) -> DataFrame:
    from monsoon.operators import audit

    return audit.cleaning_impact(w, "weather").unionByName(audit.cleaning_impact(a, "air"))


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaning_impact(*_saved_counts(spark, _saved_stages(spark, data_dir, daily=False)))


def fill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill counters per station, also written within one JSON impact report per station."""
    s = _saved_stages(spark, data_dir)
    filled = _written(spark, processing.fill_impact(s), "fill_impact")
    reports = processing.impact_files(_cleaning_impact(*_saved_counts(spark, s)), filled)
    reporting.write_report_json(reports, new_run_dir(spark, "impact_json"))
    return filled


def run_qa_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report of the current run, written as one sorted table."""
    from monsoon.operators import audit

    s = _saved_stages(spark, data_dir)
    w, a = _saved_counts(spark, s)
    filling = _written(spark, processing.fill_impact(s), "fill_impact")
    report = audit.qa_report(quality.rule_summary(w, a, CFG).drop("ord"), _cleaning_impact(w, a), filling)
    return _written(spark, report.orderBy("station_id", "source", "id"), "qa_report")


# Landed report files ----------------------------------------------------------------


def _report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_landed(spark, data_dir, "report_files")


def classify_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.sources import report_files

    return report_files.classify_report_files(_report_files(spark, data_dir))


def flatten_rule_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.sources import report_files

    return report_files.flatten_rule_summaries(_report_files(spark, data_dir))


def flatten_impact_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.sources import report_files

    return report_files.flatten_impact_reports(_report_files(spark, data_dir))


def consolidated_qa_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report-merging job: writes the merged table and the list of skipped files."""
    paths = reporting.run_report_merge(spark, _report_files(spark, data_dir), new_run_dir(spark, "report_merge"))
    return spark.read.parquet(paths["report"]).orderBy("id", "file_name")


def qa_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.sources import report_files

    files = _report_files(spark, data_dir)
    return report_files.report_preview(report_files.consolidated_report(files))


def write_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes each station's rule summaries and impact report as JSON files; returns what was written."""
    s = _saved_stages(spark, data_dir)
    out = new_run_dir(spark, "report_json")
    reporting.write_report_json(processing.report_files(s, CFG, counted=_saved_counts(spark, s)), out)
    return reporting.read_report_json(spark, out)


# Chart tables -----------------------------------------------------------------------


def _daily_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return processing.export_daily(processing.stages(spark, data_dir, CFG).joined, CFG)


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return resample.monthly_summary(processing.stages(spark, data_dir, CFG).joined, CFG)


def monthly_pm25_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.operators import charts

    return charts.monthly_pm25_trend(_monthly(spark, data_dir))


def rainy_vs_polluted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.operators import charts

    return charts.rainy_vs_polluted_days(_monthly(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.operators import charts

    return charts.wind_rose(_daily_export(spark, data_dir), CFG)


def rain_pm25_points(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.operators import charts

    return charts.rain_pm25_points(_daily_export(spark, data_dir))


def rain_pm25_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.operators import charts

    return charts.rain_pm25_trend(_daily_export(spark, data_dir))


def month_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.operators import charts

    return charts.month_weekday_heatmap(_daily_export(spark, data_dir))


# Holiday analysis -------------------------------------------------------------------


def _split(spark: SparkSession, data_dir: str):
    from monsoon.operators import model

    daily = _written(spark, _daily_export(spark, data_dir), "daily")
    stations = landed.read_landed(spark, data_dir, "stations")
    holidays = landed.read_landed(spark, data_dir, "holidays")
    return model.holiday_split(daily, stations, holidays), daily


def holiday_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir)[0]


def fit_weather_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.operators import model

    split, daily = _split(spark, data_dir)
    return model.fit_weather_model(split, daily)


def pooled_weather_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.operators import model

    split, daily = _split(spark, data_dir)
    return model.pooled_weather_model(split, daily)


def counterfactual_series(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.operators import model

    split, daily = _split(spark, data_dir)
    return model.counterfactual_series(split, daily, model.fit_weather_model(split, daily))


def model_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.operators import model

    split, daily = _split(spark, data_dir)
    return model.model_mae(model.counterfactual_series(split, daily, model.fit_weather_model(split, daily)))


def _holiday_analysis(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, str]]:
    """The written daily table, and the folders of the holiday analysis over it."""
    from monsoon.plans import analysis

    daily = _written(spark, _daily_export(spark, data_dir), "daily")
    stations = landed.read_landed(spark, data_dir, "stations")
    holidays = landed.read_landed(spark, data_dir, "holidays")
    return daily, analysis.run_holiday_analysis(spark, daily, stations, holidays, new_run_dir(spark, "holiday_analysis"))


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holiday analysis job: writes the counterfactual chart table and returns the effects."""
    return spark.read.parquet(_holiday_analysis(spark, data_dir)[1]["effect"])


def holiday_placebo_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Could a holiday's effect be chance? Compares it with ordinary stretches of the same year."""
    from monsoon.operators import model

    daily, paths = _holiday_analysis(spark, data_dir)
    holidays = landed.read_landed(spark, data_dir, "holidays")
    split = model.holiday_split(daily, landed.read_landed(spark, data_dir, "stations"), holidays)
    effects, models = (spark.read.parquet(paths[name]) for name in ("effect", "models"))
    return model.holiday_placebo_test(effects, split, daily, models, holidays)


# Profiles and other views ---------------------------------------------------------------


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.operators import profiles

    return profiles.conflicting_duplicates(_weather(spark, data_dir))


def late_row_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.operators import profiles

    return profiles.late_row_profile(_weather(spark, data_dir), "weather", CFG).unionByName(
        profiles.late_row_profile(_air(spark, data_dir), "air", CFG)
    )


def station_year_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.operators import profiles

    w = quality.first_arrivals(_weather(spark, data_dir))
    a = quality.first_arrivals(_air(spark, data_dir))
    return profiles.station_year_completeness(w, "weather", CFG).unionByName(
        profiles.station_year_completeness(a, "air", CFG)
    )


def hourly_calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.operators import profiles

    return profiles.hourly_calendar_labels(_weather(spark, data_dir))


def select_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.operators import profiles

    stations = landed.read_landed(spark, data_dir, "stations")
    return profiles.select_observations(_weather(spark, data_dir), stations)


def unpack_air_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpacks landed responses and writes them as an hourly air table."""
    return _written(spark, _steps(spark, data_dir), "unpacked_air")


# PM2.5 and weather ------------------------------------------------------------------------


def _steps(spark: SparkSession, data_dir: str, *carry: str) -> DataFrame:
    raw = landed.read_landed(spark, data_dir, "air_responses")
    return responses.unpack_responses(responses.distinct_responses(raw), CFG, carry)


def rain_event_washout(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 just before and just after each rain event."""
    weather = cleaning.weather_clean(_weather(spark, data_dir), CFG)
    return pollution.rain_event_washout(weather, cleaning.air_clean(_air(spark, data_dir), CFG))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of polluted days."""
    return pollution.pollution_episodes(processing.stages(spark, data_dir, CFG).joined, CFG)


def rolling_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM2.5 of the last 24 hours at every reading."""
    return pollution.rolling_pm25(cleaning.air_clean(_air(spark, data_dir), CFG), CFG)


def pollution_by_wind_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly PM2.5 by wind direction."""
    weather = cleaning.weather_clean(_weather(spark, data_dir), CFG)
    return pollution.pollution_by_wind_sector(weather, cleaning.air_clean(_air(spark, data_dir), CFG), cfg=CFG)


def weather_adjusted_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly PM2.5 without the influence of weather."""
    return pollution.weather_adjusted_pm25(_written(spark, _daily_export(spark, data_dir), "daily"))


def forecast_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day PM2.5 forecasts beside what was measured."""
    tables = {"weather": daily_weather(spark, data_dir), "air": daily_air(spark, data_dir)}
    return forecast.forecast_pm25(**{name: _written(spark, days, f"daily_{name}") for name, days in tables.items()})


def station_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly deviation of each PM2.5 sensor from its nearest neighbours."""
    days = _written(spark, daily_air(spark, data_dir).select("station_id", "time", "pm2_5_mean"), "daily_air")
    return drift.station_drift(days, landed.read_landed(spark, data_dir, "stations"))


def backfill_air_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly air series, completed from API responses."""
    return combine.backfill_air_hours(
        cleaning.air_clean(_air(spark, data_dir), CFG), _steps(spark, data_dir, "requested_at"), CFG
    )


def air_steps_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every step of the API responses with the nearest weather reading."""
    return combine.nearest_weather(_steps(spark, data_dir), cleaning.weather_clean(_weather(spark, data_dir), CFG))


def restated_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published daily weather figures that late readings changed."""
    clean = cleaning.weather_clean(_weather(spark, data_dir), CFG)
    return combine.restated_daily_weather(stream_daily_weather(spark, data_dir), clean, CFG)


# Approximate scans --------------------------------------------------------------------


def daily_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.operators import approx

    return approx.daily_percentiles_approx(cleaning.weather_clean(_weather(spark, data_dir), CFG))


def distinct_hours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.operators import approx

    return approx.distinct_hours_approx(_weather(spark, data_dir), "weather", CFG.years).unionByName(
        approx.distinct_hours_approx(_air(spark, data_dir), "air", CFG.years)
    )


def monthly_pm25_p95_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.operators import approx

    return approx.monthly_pm25_p95_approx(cleaning.air_clean(_air(spark, data_dir), CFG))


# Files --------------------------------------------------------------------------------


def read_hourly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports both hourly sources as headed CSV files and reads them back as typed readings.

    Records whose time can't be read go to a quarantine table.
    """
    from monsoon.sources import hourly_csv

    out, parts = new_run_dir(spark, "hourly_csv"), []
    for source, measures, header in (("weather", WEATHER_MEASURES, "time"), ("air", AIR_MEASURES, "date")):
        raw = landed.read_landed(spark, data_dir, f"{source}_obs")
        hourly_csv.write_hourly_csv(raw, f"{out}/{source}", measures, header)
        parsed = hourly_csv.read_hourly_csv(spark, f"{out}/{source}", source, CFG)
        landed.bad_time_rows(parsed, source).write.mode("append").parquet(f"{out}/quarantine")
        good = parsed.where(F.col("time").isNotNull())
        parts.append(good.select(F.lit(source).alias("source"), "src_seq", "station_id", "time", *measures))
    both = parts[0].unionByName(parts[1], allowMissingColumns=True)
    return both.select("source", "src_seq", "station_id", "time", *WEATHER_MEASURES, *AIR_MEASURES)


def export_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports daily, weekly and monthly tables as CSV; returns the list of written folders and rows."""
    from monsoon.sources import csv_tables

    stations = landed.read_landed(spark, data_dir, "stations")
    joined = _written(spark, processing.stages(spark, data_dir, CFG).joined, "daily")
    out = new_run_dir(spark, "csv_export")
    tables = {
        "daily": processing.export_daily(joined, CFG),
        "weekly": resample.weekly_pressure(joined, CFG),
        "monthly": resample.monthly_summary(joined, CFG),
    }
    for grain, df in tables.items():
        csv_tables.write_table_csv(df, stations, f"{out}/{grain}", grain, CFG)
    listing = None
    for grain in tables:
        part = spark.read.option("header", True).csv(f"{out}/{grain}").groupBy("file").agg(F.count("*").alias("rows"))
        part = part.select(F.lit(grain).alias("grain"), "file", "rows")
        listing = part if listing is None else listing.unionByName(part)
    return listing


def read_processed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the daily table as CSV and reads it back as a typed daily table."""
    from monsoon.sources import csv_tables

    stations = landed.read_landed(spark, data_dir, "stations")
    out = new_run_dir(spark, "csv_daily")
    csv_tables.write_table_csv(_daily_export(spark, data_dir), stations, out, "daily", CFG)
    return csv_tables.read_processed_daily(spark, out)


def apply_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags weather readings with two example user rules on top of the built-in ones."""
    from monsoon.operators.rules import Rule, apply_repairs, apply_rules

    flagged = quality.flag_rows(_weather(spark, data_dir), "weather", CFG)
    custom = [
        Rule("USR-HOT-1", "temperature above 40 °C", lambda: F.col("temp") > 40.0),
        Rule(
            "USR-RAIN-1",
            "rain above 100 mm in an hour, blanked as implausible",
            lambda: F.col("prcp") > 100.0,
            (("prcp", lambda: F.lit(None).cast("double")),),
        ),
    ]
    out = apply_repairs(apply_rules(flagged, custom), custom)
    return out.select("src_seq", "station_id", "time", *WEATHER_MEASURES, "qa_flags")


# Streams and incremental upkeep -----------------------------------------------------


def _weather_feed(spark: SparkSession, data_dir: str):
    from monsoon.streaming import weather

    stream = weather.landed_stream(spark, data_dir, "weather_obs")
    return weather.run_weather_feed(spark, stream, new_run_dir(spark, "weather_feed"), CFG)


def stream_weather_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weather_feed(spark, data_dir).flagged.read()


def stream_dedup_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weather_feed(spark, data_dir).first_arrivals.read()


def stream_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weather_feed(spark, data_dir).rule_counts()


def _daily_feed(spark: SparkSession, data_dir: str):
    from monsoon.streaming import daily, weather

    stream = weather.landed_stream(spark, data_dir, "weather_obs")
    return daily.run_daily_feed(spark, stream, new_run_dir(spark, "daily_feed"), CFG)


def stream_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather from the on-time readings of the live feed: emitted days, and those still open at its end."""
    return _daily_feed(spark, data_dir).current(CFG)


def stream_late_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily_feed(spark, data_dir).late.read()


def stream_air_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags of every reading of the live air-quality feed."""
    from monsoon.schemas import AIR_OBS
    from monsoon.streaming import air, weather

    stream = weather.landed_stream(spark, data_dir, "air_obs", AIR_OBS)
    return air.run_air_feed(spark, stream, new_run_dir(spark, "air_feed"), CFG).flags(CFG)


def stream_unpack_air_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.schemas import AIR_RESPONSES
    from monsoon.streaming import responses, weather

    stream = weather.landed_stream(spark, data_dir, "air_responses", AIR_RESPONSES)
    return responses.run_response_feed(spark, stream, new_run_dir(spark, "response_feed"), CFG).hourly.read()


def incremental_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    from monsoon.plans import incremental

    raw = landed.read_landed(spark, data_dir, "weather_obs")
    table = incremental.run_incremental(spark, raw, new_run_dir(spark, "daily_upsert"), CFG)
    return table.current()


def run_all_entry_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing, report merging, chart tables and holiday analysis in order, through written tables."""
    from monsoon.plans import run_all

    return run_all.run_all(spark, data_dir, new_run_dir(spark, "run_all"), CFG)
