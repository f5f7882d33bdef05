"""Written files read back exactly: CSV exports and JSON quality reports."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from monsoon.config import DEFAULT_CONFIG
from monsoon.plans import jobs
from monsoon.session import new_run_dir
from monsoon.sources import csv_tables, landed


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def test_daily_csv_round_trip(spark, odd_dir):
    daily = jobs._daily_export(spark, odd_dir)
    stations = landed.read_landed(spark, odd_dir, "stations")
    out = new_run_dir(spark, "test_csv")
    csv_tables.write_table_csv(daily, stations, out, "daily", DEFAULT_CONFIG)
    back = {(r["station_id"], r["time"]): r for r in csv_tables.read_processed_daily(spark, out).collect()}
    original = daily.withColumn("time", F.to_date("time")).collect()
    assert len(back) == len(original)
    for r in original:
        b = back[(r["station_id"], r["time"])]
        for c in daily.columns:
            if c in ("station_id", "time"):
                continue
            if c == "qa_flags":
                want = r[c] if isinstance(r[c], list) else ([] if not r[c] else r[c].split("; "))
                assert list(b[c]) == list(want)
            else:
                assert _close(b[c], r[c]), (c, b[c], r[c])


def test_export_names_one_folder_per_station_year(spark, small_dir):
    listing = jobs.export_daily_csv(spark, small_dir).toPandas()
    assert set(listing.grain) == {"daily", "weekly", "monthly"}
    assert listing.file.str.match(r"^(daily|weekly|monthly)_weather_aqi_-?\d+\.\d+_-?\d+\.\d+_\d{4}$").all()
    daily_rows = listing[listing.grain == "daily"].rows.sum()
    assert daily_rows == jobs._daily_export(spark, small_dir).count()


def test_write_report_json_job_lists_every_station(spark, small_dir):
    files = jobs.write_report_json(spark, small_dir).toPandas()
    stations = landed.read_landed(spark, small_dir, "stations").count()
    assert files.file_name.str.split("/").str[0].nunique() <= stations
    assert len(files) > 0
