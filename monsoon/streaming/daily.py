"""Live daily weather roll-up with a fixed lateness policy.

A reading is on time when it lands no later than local midnight starting the
third day after its date (its day closes 48 hours after it ends). Late readings
go to a quarantine table. On-time readings are kept in a batch-committed table;
once the feed has moved past a day's close (the latest ``ingested_at`` seen is
beyond it), the day is computed from every on-time reading of that station day
(flags, duplicates and cleaning judged among them) and emitted exactly once.
The feed lands in arrival order, so no on-time reading of a closed day can come
later. Days that are still open are never stored: ``DailyFeed.current`` computes them
when it is read, so a feed that stops can go on later as if it had never stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from monsoon.config import DEFAULT_CONFIG, Config
from monsoon.functions.parsing import local_epoch_micros
from monsoon.operators.cleaning import weather_clean
from monsoon.operators.resample import daily_weather_aggs
from monsoon.schemas import DAILY_WEATHER_MEASURES, WEATHER_MEASURES
from monsoon.sources.landed import bad_time_rows, parse_weather
from monsoon.streaming.ledger import BatchTable
from monsoon.streaming.weather import QUARANTINE

ON_TIME = StructType(
    [
        StructField("src_seq", LongType()),
        StructField("station_id", LongType()),
        StructField("time", TimestampNTZType()),
        StructField("time_text", StringType()),
        *[StructField(m, DoubleType()) for m in WEATHER_MEASURES],
        StructField("_missing", ArrayType(BooleanType())),
        StructField("_non_numeric", ArrayType(BooleanType())),
        StructField("ingested_at", TimestampType()),
    ]
)
LATE = StructType(
    [
        StructField("src_seq", LongType()),
        StructField("station_id", LongType()),
        StructField("time", TimestampNTZType()),
        StructField("ingested_at", TimestampType()),
        StructField("hours_late", DoubleType()),
    ]
)
DAILY = StructType(
    [
        StructField("station_id", LongType()),
        StructField("time", DateType()),
        *[StructField(m, DoubleType()) for m in DAILY_WEATHER_MEASURES],
        StructField("qa_flags", ArrayType(StringType())),
    ]
)


def close_micros(day, cfg: Config = DEFAULT_CONFIG):
    """Epoch microseconds at which a local day closes."""
    hours = cfg.close_after_hours + 24
    return local_epoch_micros(day.cast("timestamp_ntz"), cfg.local_offset_seconds) + F.lit(hours * 3_600_000_000)


MARKS = StructType([StructField("max_ingested_micros", LongType())])


def first_open_day(watermark_micros: int, cfg: Config = DEFAULT_CONFIG):
    """A local date on or before the first day still open at ``watermark_micros``.

    Days before it closed at an earlier watermark and were emitted then, so a
    batch need not read their readings again. The bound is conservative by a
    day; the anti-join with emitted days keeps the result exact.
    """
    import datetime as dt

    local = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=watermark_micros, seconds=cfg.local_offset_seconds)
    days_to_close = -(-(cfg.close_after_hours + 24) // 24)
    return local.date() - dt.timedelta(days=days_to_close + 1)


class DailyFeed:
    """Tables of the live daily roll-up."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.on_time = BatchTable(spark, f"{self.out_dir}/on_time", ON_TIME)
        self.late = BatchTable(spark, f"{self.out_dir}/late", LATE)
        self.daily = BatchTable(spark, f"{self.out_dir}/daily", DAILY)
        self.quarantine = BatchTable(spark, f"{self.out_dir}/quarantine", QUARANTINE)
        # One row per batch: the latest landing instant seen so far.
        self.marks = BatchTable(spark, f"{self.out_dir}/watermarks", MARKS)

    def watermark(self, before: int | None = None) -> int | None:
        """The latest landing instant of all batches, or of those below ``before``, from the one-row-per-batch marks."""
        row = self.marks.read(before=before).agg(F.max("max_ingested_micros").alias("m")).first()
        return None if row is None or row["m"] is None else int(row["m"])

    def current(self, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
        """Emitted days, and the open ones as their readings stand."""
        still_open = _not_emitted(self, None, self.watermark(), None, cfg)
        return self.daily.read().unionByName(still_open.select(*[F.col(f.name).cast(f.dataType) for f in DAILY]))


def _not_emitted(
    feed: DailyFeed, before: int | None, since_micros: int | None, until_micros: int | None, cfg: Config
) -> DataFrame:
    """Daily weather of the on-time readings of every station day that has not been emitted yet.

    With ``since_micros``, the watermark at which days were last emitted, only readings and emitted days from
    ``first_open_day`` on are read: the filter on ``time`` reaches the parquet scans, so earlier files are
    skipped by their statistics. ``until_micros`` leaves out the days that close later. Emitted days are
    left out after the roll-up, when a station day is one row: those read again are few.
    """
    rows = feed.on_time.read(before=None if before is None else before + 1)
    done = feed.daily.read(before=before).select("station_id", "time")
    if since_micros is not None:
        start = first_open_day(since_micros, cfg)
        rows = rows.where(F.col("time") >= F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz"))
        done = done.where(F.col("time") >= F.lit(start.isoformat()).cast("date"))
    rows = rows.where(F.col("station_id").isNotNull())
    if until_micros is not None:
        rows = rows.where(close_micros(F.to_date("time"), cfg) < F.lit(until_micros))
    days = (
        weather_clean(rows, cfg)
        .groupBy("station_id", F.to_date("time").alias("time"))
        .agg(*[v.alias(k) for k, v in daily_weather_aggs().items()])
    )
    return days.join(done, ["station_id", "time"], "left_anti")


def process_batch(feed: DailyFeed, batch: DataFrame, batch_id: int, cfg: Config = DEFAULT_CONFIG) -> None:
    from pyspark import StorageLevel

    parsed = parse_weather(batch, cfg).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        feed.quarantine.append(bad_time_rows(parsed, "weather"), batch_id)
        good = parsed.where(F.col("time").isNotNull())
        deadline = close_micros(F.to_date("time"), cfg)
        lateness = F.unix_micros("ingested_at") - deadline
        feed.late.append(
            good.where(lateness > 0).select(
                "src_seq", "station_id", "time", "ingested_at", (lateness / 3.6e9).alias("hours_late")
            ),
            batch_id,
        )
        feed.on_time.append(good.where(lateness <= 0), batch_id)
        row = batch.agg(F.max(F.unix_micros("ingested_at")).alias("m")).first()
    finally:
        parsed.unpersist()
    previous = feed.watermark(before=batch_id)
    candidates = [v for v in (row["m"] if row else None, previous) if v is not None]
    if candidates:
        feed.marks.append(feed.spark.createDataFrame([(max(candidates),)], MARKS), batch_id)
        feed.daily.append(_not_emitted(feed, batch_id, previous, max(candidates), cfg), batch_id)


def run_daily_feed(spark: SparkSession, stream: DataFrame, out_dir: str, cfg: Config = DEFAULT_CONFIG) -> DailyFeed:
    """Drain the available input through the roll-up, going on where an earlier run over ``out_dir`` stopped."""
    feed = DailyFeed(spark, out_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(feed, df, bid, cfg))
        .option("checkpointLocation", f"{feed.out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return feed
