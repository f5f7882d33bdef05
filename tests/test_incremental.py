"""The daily table kept current batch by batch: restarts, replays and one record for each landing date."""

from __future__ import annotations

from pyspark.sql import functions as F

from monsoon.operators.cleaning import weather_clean
from monsoon.operators.resample import daily_weather
from monsoon.plans import incremental
from monsoon.sources import landed


def _rows(df):
    """Rows by key, with numbers rounded, as sums depend on the order of rows."""
    plain = lambda v: round(v, 6) if isinstance(v, float) else v
    names = sorted(df.columns)
    return {(r["station_id"], r["time"]): [plain(r[n]) for n in names] for r in df.collect()}


def test_restart_and_replay_end_in_the_batch_result(spark, small_dir, tmp_path):
    raw = landed.read_landed(spark, small_dir, "weather_obs").where("ingested_at < '2023-02-01'").cache()
    days = [r["d"] for r in raw.select(incremental.landing_date().alias("d")).distinct().orderBy("d").collect()]
    path = str(tmp_path / "daily")
    incremental.apply_batches(spark, raw, path, days[: len(days) // 2])
    # The run that follows a stop finds the first half applied.
    table = incremental.run_incremental(spark, raw, path)
    assert table.applied_batches() == {incremental.batch_number(d) for d in days}
    after = _rows(table.current())
    assert _rows(incremental.apply_batches(spark, raw, path, days[:3]).current()) == after
    parsed = landed.parse_weather(raw).where("time is not null")
    assert after == _rows(daily_weather(weather_clean(parsed)))


def test_hashed_station_ids(spark, small_dir, tmp_path):
    """Ids may fill all 64 bits."""
    raw = landed.read_landed(spark, small_dir, "weather_obs").where("ingested_at < '2023-01-05'")
    hashed = raw.withColumn("station_id", F.xxhash64("station_id"))
    table = incremental.run_incremental(spark, hashed, str(tmp_path / "daily")).current()
    assert _rows(table) == _rows(daily_weather(weather_clean(landed.parse_weather(hashed).where("time is not null"))))
