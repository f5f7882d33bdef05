"""Streams fed in several micro-batches end in the same tables as one batch, also after a restart."""

from __future__ import annotations

import datetime as dt
import os
import random
import time
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import compare
from monsoon.operators import quality
from monsoon.plans import duckdb_sql as sql
from monsoon.plans import jobs
from monsoon.schemas import AIR_OBS, AIR_RESPONSES, WEATHER_OBS
from monsoon.session import new_run_dir
from monsoon.sources import landed
from monsoon.streaming import air, daily, responses, weather

PARTS = 5


def _land(source_dir, out, name, parts, order):
    """Land the given parts of a table's arrival order as files, one after another."""
    table = pq.read_table(f"{source_dir}/{name}.parquet").sort_by([("ingested_at", "ascending"), ("src_seq", "ascending")])
    step = -(-table.num_rows // parts)
    os.makedirs(f"{out}/{name}.parquet", exist_ok=True)
    now = time.time() - 1000
    for i in order:
        path = f"{out}/{name}.parquet/part-{i:02d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        # The file source takes files in the order in which they were modified.
        os.utime(path, (now + 10 * i, now + 10 * i))


@pytest.fixture(scope="module")
def split_dir(odd_dir, tmp_path_factory):
    """The odd weather rows in arrival order, landed as five files one after another."""
    out = tmp_path_factory.mktemp("landed")
    _land(odd_dir, out, "weather_obs", PARTS, range(PARTS))
    return str(out)


def _same(result, data_dir, statement, key):
    expected = compare.rows_of(compare.duckdb_over(data_dir).execute(statement).df())
    got = compare.rows_of(result.toPandas())
    problems = compare.differences(got, expected, key)
    assert not problems, problems[:10]
    assert len(got) == len(expected) > 0


@pytest.mark.parametrize(
    "name,job,statement,key",
    [
        ("stream_daily_weather", jobs.stream_daily_weather, sql.STREAM_DAILY_WEATHER_SQL, ["station_id", "time"]),
        ("stream_late_quarantine", jobs.stream_late_quarantine, sql.STREAM_LATE_QUARANTINE_SQL, ["src_seq"]),
        ("stream_dedup_hours", jobs.stream_dedup_hours, sql.STREAM_DEDUP_HOURS_SQL, ["station_id", "time"]),
        ("stream_rule_counts", jobs.stream_rule_counts, sql.STREAM_RULE_COUNTS_SQL, ["station_id", "id"]),
    ],
)
def test_several_batches(spark, odd_dir, split_dir, monkeypatch, name, job, statement, key):
    monkeypatch.setattr(weather, "landed_stream", partial(weather.landed_stream, files_per_batch=1))
    _same(job(spark, split_dir), odd_dir, statement, key)


@pytest.mark.parametrize(
    "run,name,schema,table",
    [
        (air.run_air_feed, "air_obs", AIR_OBS, "flagged"),
        (daily.run_daily_feed, "weather_obs", WEATHER_OBS, "daily"),
        (weather.run_weather_feed, "weather_obs", WEATHER_OBS, "flagged"),
        (responses.run_response_feed, "air_responses", AIR_RESPONSES, "hourly"),
        (weather.run_weather_feed, "weather_obs", WEATHER_OBS, "first_arrivals"),
        (weather.run_weather_feed, "weather_obs", WEATHER_OBS, "counts"),
        (daily.run_daily_feed, "weather_obs", WEATHER_OBS, "late"),
        (daily.run_daily_feed, "weather_obs", WEATHER_OBS, "on_time"),
    ],
)
def test_waiting_files_make_one_batch(spark, odd_dir, tmp_path, run, name, schema, table):
    """However many files wait, the feed goes through its jobs once."""
    rows = pq.read_table(f"{odd_dir}/{name}.parquet")
    os.makedirs(f"{tmp_path}/{name}.parquet")
    for i in range(3):
        pq.write_table(rows.slice(i * 20, 20 if i < 2 else None), f"{tmp_path}/{name}.parquet/part-{i}.parquet")
    feed = run(spark, weather.landed_stream(spark, str(tmp_path), name, schema), new_run_dir(spark, "test_backlog"))
    assert getattr(feed, table).last_committed() == 0


def test_daily_feed_goes_on_after_a_stop(spark, odd_dir, tmp_path):
    """Three files, a look at the result, then the other two: no day is lost or closed too early."""
    out = new_run_dir(spark, "test_daily_feed")
    for order in (range(3), range(3, PARTS)):
        _land(odd_dir, tmp_path, "weather_obs", PARTS, order)
        feed = daily.run_daily_feed(spark, weather.landed_stream(spark, str(tmp_path), "weather_obs"), out)
        assert feed.current().count() > 0
    _same(feed.current(), odd_dir, sql.STREAM_DAILY_WEATHER_SQL, ["station_id", "time"])


@pytest.mark.parametrize("shuffled", [False, True])
def test_air_flags_do_not_depend_on_files_or_stops(spark, odd_dir, tmp_path, shuffled):
    out, table = new_run_dir(spark, "test_air_feed"), pq.read_table(f"{odd_dir}/air_obs.parquet").sort_by("src_seq")
    if shuffled:
        order = random.Random(1).sample(range(table.num_rows), table.num_rows)
        table = table.take(order)
    step = -(-table.num_rows // PARTS)
    os.makedirs(f"{tmp_path}/air_obs.parquet")
    for run in (range(2), range(2, PARTS)):
        for i in run:
            pq.write_table(table.slice(i * step, step), f"{tmp_path}/air_obs.parquet/part-{i}.parquet")
        feed = air.run_air_feed(spark, weather.landed_stream(spark, str(tmp_path), "air_obs", AIR_OBS), out)
    assert (feed.revised.read().count() > 0) == shuffled
    _same(feed.flags(), odd_dir, sql.STREAM_AIR_FLAGS_SQL, ["src_seq"])


@pytest.fixture
def landed_readings(spark, tmp_path):
    """A folder with the weather readings of one station: a repeated hour, a missing value, a text and another offset."""
    hours = [("00:00:00+07:00", "20.5"), ("00:00:00+07:00", "21.5"), ("01:00:00+07:00", ""), ("19:00:00", "x"), ("03:00:00+07:00", "50")]
    landed_at = dt.datetime(2023, 1, 3, tzinfo=dt.timezone.utc)
    rows = [
        (i, 1, f"2023-01-02 {hour}", temp, "0.0", "0.0", "10", "1000", "a.csv", landed_at) for i, (hour, temp) in enumerate(hours)
    ]
    spark.createDataFrame(rows, WEATHER_OBS).write.parquet(f"{tmp_path}/weather_obs.parquet")
    return str(tmp_path)


def test_flagging_a_batch_joins_no_texts(spark, landed_readings):
    good = landed.parsed_weather(spark, landed_readings)
    hours = good.groupBy(*weather.KEYS).agg(F.min("src_seq").alias("first_src_seq"), F.lit(True).alias("_new"))
    flagged = weather.flag_batch(good, hours)
    assert {kind for _, kind in flagged.dtypes} == {"bigint", "timestamp_ntz", "double", "boolean", "array<string>"}
    flags = {r["src_seq"]: r["qa_flags"] for r in flagged.collect()}
    assert flags == {
        0: ["W-LOGIC-1"],
        1: ["W-LOGIC-1", "GEN-DUP-1"],
        2: ["W-LOGIC-1", "MISSING-1"],
        3: ["W-LOGIC-1", "DTYPE-1", "GEN-TZ-1"],
        4: ["W-BOUND-1", "W-LOGIC-1"],
    }


def test_flagging_a_batch_sorts_no_readings(spark, landed_readings):
    good = landed.parsed_weather(spark, landed_readings)
    hours = good.groupBy(*weather.KEYS).agg(F.min("src_seq").alias("first_src_seq"), F.lit(True).alias("_new"))
    plan = weather.flag_batch(good, hours)._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_times_are_read_once(spark, landed_readings):
    """Dropping unreadable times doesn't parse the texts again."""
    raw = landed.read_landed(spark, landed_readings, "weather_obs")
    bad = raw.withColumn("time_text", F.lit("2023-02-30 00:00:00")).withColumn("src_seq", F.col("src_seq") + 100)
    rows = landed.readable(landed.parse_weather(raw.unionByName(bad)))
    assert sorted(r["src_seq"] for r in rows.select("src_seq").collect()) == [0, 1, 2, 3, 4]
    plan = landed.parsed_weather(spark, landed_readings)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[0-9]{4}-[0-9]{2}-[0-9]{2}") == 1


def test_open_days_are_rolled_up_from_one_read(spark, landed_readings):
    """The readings kept by the feed are scanned once, not joined with their own list of days."""
    stream = weather.landed_stream(spark, landed_readings, "weather_obs")
    feed = daily.run_daily_feed(spark, stream, new_run_dir(spark, "test_one_read"))
    current = feed.current()
    plan = current._jdf.queryExecution().optimizedPlan().toString()
    assert len([line for line in plan.splitlines() if "Relation [" in line and "time_text#" in line]) == 1
    assert current.count() == 2
