"""Keeping the daily weather table current as landing batches arrive.

Landed rows arrive in batches, one per UTC date of ``ingested_at``. Applying a
batch recomputes every station day it touches from all rows landed so far and
upserts those days by (station, day); days that become part of a station's
dense span for the first time are inserted empty. Upserts are merge-on-read:
each applied batch writes its recomputed days as a delta, and the current table
is the latest delta of every station day. Committed batches are recorded in
the delta ledger, so a restart resumes at the first uncommitted batch and
replaying a committed one changes nothing.

All pending batches are computed in one job: each touched day is recomputed for
each landing date that touches it, from the rows landed until then, and written
under that date. Every date is a batch of its own, with its own record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monsoon.config import DEFAULT_CONFIG, Config
from monsoon.functions.flags import empty_flags
from monsoon.operators.cleaning import weather_clean
from monsoon.operators.resample import daily_weather_aggs, densify
from monsoon.sources.landed import parse_weather, readable
from monsoon.streaming.daily import DAILY
from monsoon.streaming.ledger import BatchTable

EPOCH = dt.date(1970, 1, 1)


def batch_number(day: dt.date) -> int:
    """Batch id of a landing date: days since 1970-01-01."""
    return (day - EPOCH).days


def landing_date(ts_col: str = "ingested_at"):
    """UTC date of a landing instant."""
    epoch = F.lit("1970-01-01").cast("date")
    return F.date_add(epoch, F.floor(F.unix_micros(F.col(ts_col)) / 86_400_000_000).cast("int"))


class DailyTable:
    """The merge-on-read daily weather table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.deltas = BatchTable(spark, f"{path.rstrip('/')}/deltas", DAILY)

    def current(self, before: int | None = None) -> DataFrame:
        """The table as of the committed deltas (below ``before``): latest version of each station day."""
        rows = self.deltas.read(before=before, with_batch=True)
        latest = Window.partitionBy("station_id", "time").orderBy(F.col("batch_id").desc())
        return rows.withColumn("_r", F.row_number().over(latest)).where("_r = 1").drop("_r", "batch_id")

    def applied_batches(self) -> set[int]:
        """Landing dates already applied, as batch numbers: one for each day of landing."""
        return {r["batch_id"] for r in self.deltas.committed_batches().collect()}


def _recompute(parsed: DataFrame, pending: list[int], cfg: Config) -> DataFrame:
    """Every station day that a pending batch touches, as of that batch, with its ``batch_id``."""
    rows = parsed.withColumn("landed", F.datediff(landing_date(), F.lit("1970-01-01").cast("date")))
    rows = rows.withColumn("_day", F.to_date("time"))
    touched = rows.where(F.col("landed").isin(pending)).select(
        "station_id", "_day", F.col("landed").cast("long").alias("batch_id")
    ).distinct()
    known = rows.join(touched, ["station_id", "_day"]).where("landed <= batch_id")
    # A station and a landing date make one series, so that cleaning and roll-ups keep the dates apart.
    series = known.withColumn("station_id", F.struct("station_id", "batch_id"))
    days = weather_clean(series.select(*parsed.columns), cfg).groupBy("station_id", F.to_date("time").alias("time")).agg(
        *[v.alias(k) for k, v in daily_weather_aggs().items()]
    )
    return days.select("station_id.*", *[c for c in days.columns if c != "station_id"])


def _newly_spanned(fresh: DataFrame, current: DataFrame) -> DataFrame:
    """Empty days that come to lie between a station's days, with the batch that first encloses them."""
    stored = current.select("station_id", "time", F.lit(-1).cast("long").alias("first"))
    days = fresh.select("station_id", "time", F.col("batch_id").alias("first")).unionByName(stored)
    dense = densify(days.groupBy("station_id", "time").agg(F.min("first").alias("first")), "day")
    order = Window.partitionBy("station_id").orderBy("time")
    earlier = F.min("first").over(order.rowsBetween(Window.unboundedPreceding, 0))
    later = F.min("first").over(order.rowsBetween(0, Window.unboundedFollowing))
    enclosed = dense.withColumn("batch_id", F.greatest(earlier, later)).where("first is null or batch_id < first")
    names = [f.name for f in DAILY.fields if f.name not in ("station_id", "time", "precipitation_sum", "qa_flags")]
    return enclosed.select(
        "station_id",
        "time",
        *[F.lit(None).cast("double").alias(name) for name in names],
        F.lit(0.0).alias("precipitation_sum"),
        empty_flags().alias("qa_flags"),
        "batch_id",
    )


def apply_batches(
    spark: SparkSession,
    weather_obs: DataFrame,
    table_path: str,
    landing_days: list[dt.date],
    cfg: Config = DEFAULT_CONFIG,
) -> DailyTable:
    """Apply the given landing dates, skipping those already applied; the others must be later than these."""
    table = DailyTable(spark, table_path)
    applied = table.applied_batches()
    pending = sorted({batch_number(d) for d in landing_days} - applied)
    if not pending:
        return table
    parsed = readable(parse_weather(weather_obs, cfg))
    fresh = _recompute(parsed, pending, cfg)
    empty = _newly_spanned(fresh, table.current())
    table.deltas.append_batches(fresh.unionByName(empty), pending)
    return table


def run_incremental(
    spark: SparkSession, weather_obs: DataFrame, table_path: str, cfg: Config = DEFAULT_CONFIG
) -> DailyTable:
    """Apply every landing date of ``weather_obs`` that has not been applied yet."""
    days = [r["d"] for r in weather_obs.select(landing_date().alias("d")).distinct().collect() if r["d"] is not None]
    return apply_batches(spark, weather_obs, table_path, days, cfg)
