"""Generic calendar roll-up checked against a pandas brute force, and the run-all job."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from monsoon.operators import resample
from monsoon.plans import jobs


def _week_end(ts: pd.Series) -> pd.Series:
    day = ts.dt.normalize()
    return day + pd.to_timedelta((6 - day.dt.weekday) % 7, unit="D")


def _dense_weeks(pdf, value_fn):
    out = {}
    for st, g in pdf.groupby("station_id"):
        weeks = _week_end(g.time)
        g = g.assign(week=weeks)
        per = {w: value_fn(part) for w, part in g.groupby("week")}
        w = weeks.min()
        while w <= weeks.max():
            out[(st, w)] = per.get(w)
            w += pd.Timedelta(days=7)
    return out


def test_resample_custom_matches_pandas(spark, odd_dir):
    got = jobs.resample_custom(spark, odd_dir).toPandas()
    got["time"] = pd.to_datetime(got.time)
    w = jobs.weather_clean(spark, odd_dir).toPandas()
    a = jobs.air_clean(spark, odd_dir).toPandas()
    weekly_w = _dense_weeks(w, lambda p: (len(p), p.temp.max(), p.prcp.sum(min_count=1)))
    weekly_a = _dense_weeks(a, lambda p: (len(p), p.pm2_5.max()))
    keys = set(weekly_w) | set(weekly_a)
    assert len(got) == len(keys)
    for _, r in got.iterrows():
        k = (r.station_id, r.time)
        if k in weekly_w:
            n, tmax, rain = weekly_w[k] or (0, None, None)
            assert r.readings == n
            assert (pd.isna(r.temp_max) and pd.isna(tmax)) or math.isclose(r.temp_max, tmax)
            assert math.isclose(r.rain_total, 0.0 if pd.isna(rain) else rain, abs_tol=1e-9)
        if k in weekly_a:
            n, pmax = weekly_a[k] or (0, None)
            assert r.air_readings == n
            assert (pd.isna(r.pm2_5_max) and pd.isna(pmax)) or math.isclose(r.pm2_5_max, pmax)


def test_month_buckets_are_dense(spark):
    rows = [(1, "2024-01-15 10:00:00", 1.0), (1, "2024-04-02 00:00:00", 2.0), (2, "2024-02-29 23:00:00", 3.0)]
    df = spark.createDataFrame(rows, ["station_id", "t", "v"]).select(
        "station_id", F.col("t").cast("timestamp_ntz").alias("time"), "v"
    )
    out = resample.resample_calendar(df, "month", {"n": F.count("*"), "v": F.sum("v")}, defaults={"n": F.lit(0)})
    got = sorted((r["station_id"], str(r["time"]), r["n"], r["v"]) for r in out.collect())
    assert got == [
        (1, "2024-01-01", 1, 1.0),
        (1, "2024-02-01", 0, None),
        (1, "2024-03-01", 0, None),
        (1, "2024-04-01", 1, 2.0),
        (2, "2024-02-01", 1, 3.0),
    ]


def test_run_all_entry_points_writes_each_stage(spark, small_dir):
    out = jobs.run_all_entry_points(spark, small_dir).toPandas().set_index("table")
    assert {"processing/daily", "charts/wind_rose", "holiday_analysis/effect"} <= set(out.index)
    assert out.loc["processing/daily", "rows"] == jobs.daily_weather_air(spark, small_dir).count()
    assert out.loc["charts/wind_rose", "rows"] == jobs.wind_rose(spark, small_dir).count()
    # The merged report holds the landed archive and this run's fresh reports.
    assert out.loc["report_merge/report", "rows"] > jobs.consolidated_qa_report(spark, small_dir).count()


def test_daily_quantiles_share_one_aggregate(spark):
    rows = spark.sql("""select 1L as station_id, timestamp_ntz'2023-01-01 00:00:00' + make_interval(0, 0, 0, 0, id) as time,
        cast(id as double) as temp, 0d as prcp, 1d as wspd, 10d as wdir, 1000d as pres,
        if(id = 3, array('B', 'A'), cast(array() as array<string>)) as qa_flags from range(21)""")
    days = resample.daily_weather(rows)
    assert days._jdf.queryExecution().sparkPlan().toString().count("partial_percentile(") == 1
    row = days.first()
    assert (row["temperature_p50"], row["temperature_p95"], row["qa_flags"]) == (10.0, 19.0, ["A", "B"])
