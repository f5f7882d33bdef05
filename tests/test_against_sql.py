"""Each query compared with an independent DuckDB statement over the same tables.

The statements live in ``monsoon.plans.duckdb_sql``; they restate what each job
returns in plain SQL, so any difference points at one side or the other. Every
query runs on the small tables and on the odd copy (nulls, repeated rows,
repeated keys).
"""

from __future__ import annotations

import pytest

import compare
from monsoon.plans import duckdb_sql as sql
from monsoon.plans import jobs

# query name -> (job, statement, columns that identify a row)
CASES = {
    "ingest_weather_obs": (jobs.ingest_weather_obs, sql.INGEST_WEATHER_OBS_SQL, ["src_seq"]),
    "ingest_air_obs": (jobs.ingest_air_obs, sql.INGEST_AIR_OBS_SQL, ["src_seq"]),
    "quarantine_bad_times": (jobs.quarantine_bad_times, sql.QUARANTINE_BAD_TIMES_SQL, ["source", "src_seq"]),
    "weather_flagged": (jobs.weather_flagged, sql.WEATHER_FLAGGED_SQL, ["src_seq"]),
    "air_flagged": (jobs.air_flagged, sql.AIR_FLAGGED_SQL, ["src_seq"]),
    "qa_missing_values": (jobs.qa_missing_values, sql.QA_MISSING_VALUES_SQL, ["source", "src_seq"]),
    "qa_non_numeric": (jobs.qa_non_numeric, sql.QA_NON_NUMERIC_SQL, ["src_seq"]),
    "qa_duplicate_timestamps": (jobs.qa_duplicate_timestamps, sql.QA_DUPLICATE_TIMESTAMPS_SQL, ["source", "src_seq"]),
    "qa_invalid_timezone": (jobs.qa_invalid_timezone, sql.QA_INVALID_TIMEZONE_SQL, ["source", "src_seq"]),
    "qa_missing_hours": (jobs.qa_missing_hours, sql.QA_MISSING_HOURS_SQL, ["source", "station_id", "time"]),
    "qa_weather_negative": (jobs.qa_weather_negative, sql.QA_WEATHER_NEGATIVE_SQL, ["src_seq"]),
    "qa_temp_bounds": (jobs.qa_temp_bounds, sql.QA_TEMP_BOUNDS_SQL, ["src_seq"]),
    "qa_wind_direction_bounds": (jobs.qa_wind_direction_bounds, sql.QA_WIND_DIRECTION_BOUNDS_SQL, ["src_seq"]),
    "qa_pressure_bounds": (jobs.qa_pressure_bounds, sql.QA_PRESSURE_BOUNDS_SQL, ["src_seq"]),
    "qa_calm_wind_logic": (jobs.qa_calm_wind_logic, sql.QA_CALM_WIND_LOGIC_SQL, ["src_seq"]),
    "qa_air_negative": (jobs.qa_air_negative, sql.QA_AIR_NEGATIVE_SQL, ["src_seq"]),
    "qa_pm_logic": (jobs.qa_pm_logic, sql.QA_PM_LOGIC_SQL, ["src_seq"]),
    "qa_night_uv": (jobs.qa_night_uv, sql.QA_NIGHT_UV_SQL, ["src_seq"]),
    "qa_rule_summary": (jobs.qa_rule_summary, sql.QA_RULE_SUMMARY_SQL, ["station_id", "rule_set", "id"]),
    "qa_flag_rates_monthly": (
        jobs.qa_flag_rates_monthly,
        sql.QA_FLAG_RATES_MONTHLY_SQL,
        ["source", "station_id", "month", "id"],
    ),
    "weather_clean": (jobs.weather_clean, sql.WEATHER_CLEAN_SQL, ["station_id", "time"]),
    "air_clean": (jobs.air_clean, sql.AIR_CLEAN_SQL, ["station_id", "time"]),
    "dedup_first_arrival": (jobs.dedup_first_arrival, sql.DEDUP_FIRST_ARRIVAL_SQL, ["source", "station_id", "time"]),
    "daily_weather": (jobs.daily_weather, sql.DAILY_WEATHER_SQL, ["station_id", "time"]),
    "daily_air": (jobs.daily_air, sql.DAILY_AIR_SQL, ["station_id", "time"]),
    "fill_daily_weather": (jobs.fill_daily_weather, sql.FILL_DAILY_WEATHER_SQL, ["station_id", "time"]),
    "fill_daily_air": (jobs.fill_daily_air, sql.FILL_DAILY_AIR_SQL, ["station_id", "time"]),
    "join_daily": (jobs.join_daily, sql.JOIN_DAILY_SQL, ["station_id", "time"]),
    "daily_weather_air": (jobs.daily_weather_air, sql.DAILY_WEATHER_AIR_SQL, ["station_id", "time"]),
    "weekly_pressure": (jobs.weekly_pressure, sql.WEEKLY_PRESSURE_SQL, ["station_id", "time"]),
    "monthly_summary": (jobs.monthly_summary, sql.MONTHLY_SUMMARY_SQL, ["station_id", "time"]),
    "null_cell_profile": (jobs.null_cell_profile, sql.NULL_CELL_PROFILE_SQL, ["stage", "station_id"]),
    "cleaning_impact": (jobs.cleaning_impact, sql.CLEANING_IMPACT_SQL, ["source", "station_id"]),
    "fill_impact": (jobs.fill_impact, sql.FILL_IMPACT_SQL, ["station_id"]),
    "classify_report_files": (jobs.classify_report_files, sql.CLASSIFY_REPORT_FILES_SQL, ["file_name"]),
    "flatten_rule_summaries": (jobs.flatten_rule_summaries, sql.FLATTEN_RULE_SUMMARIES_SQL, ["file_name", "id"]),
    "flatten_impact_reports": (jobs.flatten_impact_reports, sql.FLATTEN_IMPACT_REPORTS_SQL, ["file_name", "id"]),
    "consolidated_qa_report": (jobs.consolidated_qa_report, sql.CONSOLIDATED_QA_REPORT_SQL, ["file_name", "id"]),
    "qa_report_preview": (jobs.qa_report_preview, sql.QA_REPORT_PREVIEW_SQL, ["folder", "rank"]),
    "monthly_pm25_trend": (jobs.monthly_pm25_trend, sql.MONTHLY_PM25_TREND_SQL, ["station_id", "month_label"]),
    "rainy_vs_polluted_days": (
        jobs.rainy_vs_polluted_days,
        sql.RAINY_VS_POLLUTED_DAYS_SQL,
        ["station_id", "month_label"],
    ),
    "wind_rose": (jobs.wind_rose, sql.WIND_ROSE_SQL, ["station_id", "sector", "speed_class"]),
    "rain_pm25_points": (jobs.rain_pm25_points, sql.RAIN_PM25_POINTS_SQL, ["station_id", "time"]),
    "rain_pm25_trend": (jobs.rain_pm25_trend, sql.RAIN_PM25_TREND_SQL, ["station_id", "time"]),
    "holiday_split": (jobs.holiday_split, sql.HOLIDAY_SPLIT_SQL, ["station_id", "holiday_id", "time"]),
    "conflicting_duplicates": (jobs.conflicting_duplicates, sql.CONFLICTING_DUPLICATES_SQL, ["station_id", "time"]),
    "late_row_profile": (jobs.late_row_profile, sql.LATE_ROW_PROFILE_SQL, ["source", "station_id", "day"]),
    "station_year_completeness": (
        jobs.station_year_completeness,
        sql.STATION_YEAR_COMPLETENESS_SQL,
        ["source", "station_id", "year"],
    ),
    "hourly_calendar_labels": (jobs.hourly_calendar_labels, sql.HOURLY_CALENDAR_LABELS_SQL, ["src_seq"]),
    "select_observations": (jobs.select_observations, sql.SELECT_OBSERVATIONS_SQL, ["src_seq"]),
    "unpack_air_responses": (jobs.unpack_air_responses, sql.UNPACK_AIR_RESPONSES_SQL, ["response_id", "step"]),
    "weekly_air": (jobs.weekly_air, sql.WEEKLY_AIR_SQL, ["station_id", "time"]),
    "rain_event_washout": (jobs.rain_event_washout, sql.RAIN_EVENT_WASHOUT_SQL, ["station_id", "event_start"]),
    "pollution_episodes": (jobs.pollution_episodes, sql.POLLUTION_EPISODES_SQL, ["station_id", "start_day"]),
    "rolling_pm25": (jobs.rolling_pm25, sql.ROLLING_PM25_SQL, ["station_id", "time"]),
    "pollution_by_wind_sector": (
        jobs.pollution_by_wind_sector,
        sql.POLLUTION_BY_WIND_SECTOR_SQL,
        ["station_id", "sector"],
    ),
    "station_drift": (jobs.station_drift, sql.STATION_DRIFT_SQL, ["station_id", "month"]),
    "backfill_air_hours": (jobs.backfill_air_hours, sql.BACKFILL_AIR_HOURS_SQL, ["station_id", "time"]),
    "air_steps_with_weather": (
        jobs.air_steps_with_weather,
        sql.AIR_STEPS_WITH_WEATHER_SQL,
        ["response_id", "step"],
    ),
    "restated_daily_weather": (
        jobs.restated_daily_weather,
        sql.RESTATED_DAILY_WEATHER_SQL,
        ["station_id", "time", "measure"],
    ),
    "read_hourly_csv": (jobs.read_hourly_csv, sql.READ_HOURLY_CSV_SQL, ["source", "src_seq"]),
    # Streams and incremental upkeep end in the same tables as their batch jobs.
    "stream_weather_flags": (jobs.stream_weather_flags, sql.STREAM_WEATHER_FLAGS_SQL, ["src_seq"]),
    "stream_air_flags": (jobs.stream_air_flags, sql.STREAM_AIR_FLAGS_SQL, ["src_seq"]),
    "stream_dedup_hours": (jobs.stream_dedup_hours, sql.STREAM_DEDUP_HOURS_SQL, ["station_id", "time"]),
    "stream_rule_counts": (jobs.stream_rule_counts, sql.STREAM_RULE_COUNTS_SQL, ["station_id", "id"]),
    "stream_daily_weather": (jobs.stream_daily_weather, sql.STREAM_DAILY_WEATHER_SQL, ["station_id", "time"]),
    "stream_late_quarantine": (jobs.stream_late_quarantine, sql.STREAM_LATE_QUARANTINE_SQL, ["src_seq"]),
    "stream_unpack_air_responses": (
        jobs.stream_unpack_air_responses,
        sql.UNPACK_AIR_RESPONSES_SQL,
        ["response_id", "step"],
    ),
    "incremental_daily_upsert": (jobs.incremental_daily_upsert, sql.DAILY_WEATHER_SQL, ["station_id", "time"]),
}


def _check(spark, data_dir, name, rel=1e-9, abs_=1e-9):
    job, statement, key = CASES[name]
    con = compare.duckdb_over(data_dir)
    expected = compare.rows_of(con.execute(statement).df())
    got = compare.rows_of(job(spark, data_dir).toPandas())
    problems = compare.differences(got, expected, key, rel=rel, abs_=abs_)
    assert not problems, problems[:10]
    assert len(got) == len(expected)


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    _check(spark, odd_dir, name)
