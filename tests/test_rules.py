"""Quality rules on small built rows, including awkward texts and missing values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from monsoon.config import DEFAULT_CONFIG, Config
from monsoon.operators import quality
from monsoon.operators.rules import Rule, apply_repairs, apply_rules
from monsoon.plans import jobs
from monsoon.schemas import WEATHER_OBS
from monsoon.sources.landed import parse_weather

LANDED_AT = dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)


def _weather(spark, rows):
    full = [(seq, st, t, *m, "made-up-file.csv", LANDED_AT) for seq, st, t, m in rows]
    return parse_weather(spark.createDataFrame(full, WEATHER_OBS), DEFAULT_CONFIG)


def test_flags_on_awkward_rows(spark):
    # Made-up readings for the test: each row trips a known rule or none.
    rows = [
        (1, 10, "2024-01-01 00:00:00+07:00", ("25.0", "0.0", "2.0", "90", "1010")),  # clean
        (2, 10, "2024-01-01 01:00:00+07:00", ("-3.0", "0.0", "2.0", "90", "1010")),  # temp below bound
        (3, 10, "2024-01-01 02:00:00+07:00", ("25.0", "-1.0", "2.0", "90", "1010")),  # negative rain
        (4, 10, "2024-01-01 03:00:00+07:00", ("25.0", "0.0", "0.0", "45", "1010")),  # calm wind, direction set
        (5, 10, "2024-01-01 04:00:00+07:00", ("25.0", "0.0", "2.0", "400", "1010")),  # direction above 360
        (6, 10, "2024-01-01 05:00:00+07:00", ("25.0", "0.0", "2.0", "90", "900")),  # pressure below bound
        (7, 10, "2024-01-01 06:00:00+07:00", ("abc", "0.0", "2.0", "90", "1010")),  # text that is no number
        (8, 10, "2024-01-01 07:00:00+07:00", (None, "NA", "2.0", "90", "1010")),  # missing cells
        (9, 10, "2024-01-01 07:00:00+07:00", ("26.0", "0.0", "2.0", "90", "1010")),  # repeated hour
        (10, 10, "2024-01-01 08:00:00+05:00", ("25.0", "0.0", "2.0", "90", "1010")),  # foreign offset
        (11, 10, "2024-01-01 09:00:00+07:00", ("45.0", "0.0", "2.0", "360", "1050")),  # bounds themselves are valid
    ]
    flagged = {r["src_seq"]: set(r["qa_flags"]) for r in quality.weather_flagged(_weather(spark, rows)).collect()}
    assert flagged[1] == set()
    assert "W-BOUND-1" in flagged[2]
    assert "W-NEG-1" in flagged[3]
    assert "W-LOGIC-1" in flagged[4]
    assert "W-BOUND-2" in flagged[5]
    assert "W-BOUND-3" in flagged[6]
    assert "DTYPE-1" in flagged[7]
    assert "MISSING-1" in flagged[8]
    assert "GEN-DUP-1" in flagged[9] and "GEN-DUP-1" not in flagged[8]
    assert "GEN-TZ-1" in flagged[10]
    assert not flagged[11] & {"W-BOUND-1", "W-BOUND-2", "W-BOUND-3"}


def test_unreadable_times_are_kept_aside(spark):
    # Made-up readings for the test with timestamps that cannot be read.
    rows = [
        (1, 10, "2024-01-01 00:00:00+07:00", ("25.0", "0.0", "2.0", "90", "1010")),
        (2, 10, "not a time", ("25.0", "0.0", "2.0", "90", "1010")),
        (3, 10, None, ("25.0", "0.0", "2.0", "90", "1010")),
    ]
    parsed = _weather(spark, rows)
    assert parsed.where(F.col("time").isNull()).count() == 2
    assert parsed.where(F.col("time").isNotNull()).count() == 1


def test_custom_rules_flag_and_repair(spark):
    # Made-up readings for the test.
    rows = [
        (1, 10, "2024-01-01 00:00:00+07:00", ("41.0", "0.0", "2.0", "90", "1010")),
        (2, 10, "2024-01-01 01:00:00+07:00", ("25.0", "150.0", "2.0", "90", "1010")),
        (3, 10, "2024-01-01 02:00:00+07:00", ("25.0", None, "2.0", "90", "1010")),
    ]
    hot = Rule("USR-HOT-1", "hot", lambda: F.col("temp") > 40.0)
    rain = Rule("USR-RAIN-1", "rain", lambda: F.col("prcp") > 100.0, (("prcp", lambda: F.lit(None).cast("double")),))
    out = apply_repairs(apply_rules(_weather(spark, rows), [hot, rain]), [hot, rain])
    got = {r["src_seq"]: r for r in out.collect()}
    assert got[1]["qa_flags"] == ["USR-HOT-1"]
    assert got[2]["qa_flags"] == ["USR-RAIN-1"] and got[2]["prcp"] is None
    assert got[3]["qa_flags"] == []


def test_custom_rules_job_keeps_every_row(spark, odd_dir):
    out = jobs.apply_custom_rules(spark, odd_dir)
    base = jobs.weather_flagged(spark, odd_dir)
    assert out.count() == base.count()
    hot = out.where(F.array_contains("qa_flags", "USR-HOT-1")).count()
    assert hot == base.where(F.col("temp") > 40.0).count()
    assert out.where(F.array_contains("qa_flags", "USR-RAIN-1") & F.col("prcp").isNotNull()).count() == 0


def test_a_reading_at_half_past_fills_no_hour(spark):
    cfg = Config(period_start="2024-01-01 00:00:00", period_end="2024-01-01 03:00:00")
    times = [(1, "2024-01-01 00:00:00"), (1, "2024-01-01 01:30:00"), (1, "2024-01-01 03:00:00")]
    hours = spark.createDataFrame(times, "station_id long, time string").withColumn("time", F.col("time").cast("timestamp_ntz"))
    assert [r["time"].hour for r in quality.missing_hours(hours, cfg).orderBy("time").collect()] == [1, 2]
    assert quality.missing_hour_counts(hours, cfg).first()["gap_hours"] == 2


def _scans(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD")


def test_gap_hours_before_between_and_after_readings(spark):
    """Whole days without readings are gaps too, and the readings are read once."""
    cfg = Config(period_start="2024-01-02 00:00:00", period_end="2024-01-05 22:00:00")
    times = [(1, "2024-01-03 05:00:00"), (1, "2024-01-03 05:00:00"), (1, "2024-01-05 22:00:00"), (2, "2023-05-01 00:00:00")]
    readings = spark.createDataFrame(times, "station_id long, time string").withColumn("time", F.col("time").cast("timestamp_ntz"))
    gaps = quality.missing_hours(readings, cfg)
    found = [(r.station_id, r.time) for r in gaps.collect()]
    period = [dt.datetime(2024, 1, 2) + dt.timedelta(hours=h) for h in range(95)]
    seen = {dt.datetime(2024, 1, 3, 5), dt.datetime(2024, 1, 5, 22)}
    assert sorted(found) == [(1, t) for t in period if t not in seen] + [(2, t) for t in period]
    assert dict(gaps.dtypes)["time"] == "timestamp_ntz"
    assert _scans(gaps) == 1


def test_monthly_rates_read_the_flagged_rows_once(spark):
    rows = [(1, "2024-01-03", ["A", "B", "A"]), (1, "2024-01-09", ["A"]), (1, "2024-01-10", []), (1, "2024-02-01", [])]
    flagged = spark.createDataFrame(rows, "station_id long, time string, qa_flags array<string>")
    rates = quality.flag_rates_monthly(flagged.withColumn("time", F.col("time").cast("timestamp_ntz")), "weather")
    assert sorted((str(r.month), r.id, r.flagged, r.rows) for r in rates.collect()) == [("2024-01-01", "A", 2, 3), ("2024-01-01", "B", 1, 3)]
    assert _scans(rates) == 1


def test_time_texts_with_awkward_dates_and_offsets(spark):
    """Made-up texts: the wall clock at +07:00, or null where no such date, time or layout exists."""
    from monsoon.functions.parsing import parse_local_time

    cases = {
        "2024-02-29 23:30:00": "2024-03-01 06:30:00",
        "2024-02-29T23:30:00+07:00": "2024-02-29 23:30:00",
        " 2024-01-01 00:00:00-03:30\t": "2024-01-01 10:30:00",
        "2023-02-29 10:00:00": None,
        "2024-13-01 10:00:00+07:00": None,
        "2024-01-01 24:00:00": None,
        "2024-01-01 10:00": None,
        "2024-1-01 10:00:00": None,
        "0000-00-00 00:00:00": None,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "text string")
    found = rows.select("text", parse_local_time(F.col("text"), 7 * 3600).cast("string").alias("time")).collect()
    assert {r.text: r.time for r in found} == cases
