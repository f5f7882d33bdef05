"""Live weather feed: flags, first arrivals and running rule counts.

One streaming query serves all three outputs. Per micro-batch it parses the
landed rows, quarantines unreadable times, and detects repeated hours against
a state table of hours already seen (station, time, first src_seq) plus the
batch itself. The feed arrives in ``src_seq`` order, so an hour first seen in an
earlier batch always has the smaller ``src_seq``.

Tables written under ``out_dir``:
``flagged`` (every readable row with its flags), ``first_arrivals`` (one row per
station hour, its first arrival), ``rule_count_deltas`` (per batch, station and
rule), ``seen_hours`` (state) and ``quarantine`` (unreadable times).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from monsoon.config import DEFAULT_CONFIG, Config
from monsoon.functions.flags import labels_where
from monsoon.operators.cleaning import hit_mask, masked_rules
from monsoon.operators.rules import DUPLICATE, GAP, source_rules
from monsoon.schemas import WEATHER_MEASURES, WEATHER_OBS
from monsoon.sources.landed import bad_time_rows, parse_weather
from monsoon.streaming.ledger import BatchTable

KEYS = ["station_id", "time"]

FLAGGED = StructType(
    [
        StructField("src_seq", LongType()),
        StructField("station_id", LongType()),
        StructField("time", TimestampNTZType()),
        StructField("qa_flags", ArrayType(StringType())),
    ]
)
FIRST = StructType(
    [
        StructField("station_id", LongType()),
        StructField("time", TimestampNTZType()),
        StructField("src_seq", LongType()),
        *[StructField(m, DoubleType()) for m in WEATHER_MEASURES],
    ]
)
SEEN = StructType(
    [
        StructField("station_id", LongType()),
        StructField("time", TimestampNTZType()),
        StructField("first_src_seq", LongType()),
    ]
)
COUNTS = StructType(
    [StructField("station_id", LongType()), StructField("id", StringType()), StructField("count", LongType())]
)
QUARANTINE = StructType(
    [
        StructField("source", StringType()),
        StructField("src_seq", LongType()),
        StructField("station_id", LongType()),
        StructField("time_text", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)


def landed_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: StructType = WEATHER_OBS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream one landed table in ``data_dir``, ``{table}.parquet``, be it a file or a folder of them.

    All files that wait make one micro-batch, so a backlog of many files costs no more jobs than a single one;
    ``files_per_batch`` cuts it into smaller batches.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{data_dir.rstrip('/')}/{table}.parquet*")


def within_batch_span(state: DataFrame, batch: DataFrame) -> DataFrame:
    """State rows whose hour lies within the batch's span of hours.

    Only these can match a batch hour, and the bounds reach the parquet scan as
    filters, so files of hours long past are skipped by their statistics
    instead of the whole history being read for every micro-batch.
    """
    bounds = batch.agg(F.min("time").alias("lo"), F.max("time").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return state.limit(0)
    lo, hi = (F.lit(bounds[k].isoformat(sep=" ")).cast("timestamp_ntz") for k in ("lo", "hi"))
    return state.where(F.col("time").between(lo, hi))


class WeatherFeed:
    """Tables of the live weather feed job."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.out_dir = out_dir.rstrip("/")
        self.flagged = BatchTable(spark, f"{self.out_dir}/flagged", FLAGGED)
        self.first_arrivals = BatchTable(spark, f"{self.out_dir}/first_arrivals", FIRST)
        self.counts = BatchTable(spark, f"{self.out_dir}/rule_count_deltas", COUNTS)
        self.seen = BatchTable(spark, f"{self.out_dir}/seen_hours", SEEN)
        self.quarantine = BatchTable(spark, f"{self.out_dir}/quarantine", QUARANTINE)

    def rule_counts(self) -> DataFrame:
        """Running count of flagged rows per station and rule."""
        return self.counts.read().groupBy("station_id", "id").agg(F.sum("count").alias("count"))


def flag_batch(good: DataFrame, hours: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The batch's readings with their flags and what ``hours`` knows of each station hour.

    The rules are judged before the join, so that it shuffles numbers alone, no texts. ``hours`` has one short row for
    each hour, evenly dealt, so each task looks its part up in a hash table and sorts nothing.
    """
    rules = [r for r in source_rules("weather", cfg) if r.predicate is not None]
    local = [r for r in rules if r.id != DUPLICATE]
    judged = good.select("src_seq", *KEYS, *WEATHER_MEASURES, hit_mask(local).alias("_hits"))
    hits = {rule_id: hit for hit, rule_id in masked_rules(F.col("_hits"), local)}
    hits[DUPLICATE] = F.col("src_seq") > F.col("first_src_seq")
    flags = labels_where([(hits[r.id], r.id) for r in rules])
    return judged.join(hours.hint("shuffle_hash"), KEYS).select(
        "src_seq", *KEYS, *WEATHER_MEASURES, "first_src_seq", "_new", flags.alias("qa_flags")
    )


def process_batch(feed: WeatherFeed, batch: DataFrame, batch_id: int, cfg: Config = DEFAULT_CONFIG) -> None:
    """Apply one micro-batch of landed weather rows to every output table, once."""
    from pyspark import StorageLevel

    parsed = parse_weather(batch, cfg).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        feed.quarantine.append(bad_time_rows(parsed, "weather"), batch_id)
        good = parsed.where(F.col("time").isNotNull())
        prior = within_batch_span(feed.seen.read(before=batch_id), good)
        batch_first = good.groupBy(*KEYS).agg(F.min("src_seq").alias("_batch_first"))
        hours = batch_first.join(prior, KEYS, "left").select(
            *KEYS,
            F.least(F.col("first_src_seq"), F.col("_batch_first")).alias("first_src_seq"),
            F.col("first_src_seq").isNull().alias("_new"),
        )
        flagged = flag_batch(good, hours, cfg).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            feed.flagged.append(flagged.select("src_seq", *KEYS, "qa_flags"), batch_id)
            firsts = flagged.where(F.col("_new") & (F.col("src_seq") == F.col("first_src_seq")))
            feed.first_arrivals.append(firsts.select(*KEYS, "src_seq", *WEATHER_MEASURES), batch_id)
            counts = (
                flagged.select("station_id", F.explode("qa_flags").alias("id"))
                .where(F.col("id") != GAP)
                .groupBy("station_id", "id")
                .agg(F.count("*").alias("count"))
            )
            feed.counts.append(counts, batch_id)
            feed.seen.append(hours.where("_new").select(*KEYS, "first_src_seq"), batch_id)
        finally:
            flagged.unpersist()
    finally:
        parsed.unpersist()


def run_weather_feed(
    spark: SparkSession, stream: DataFrame, out_dir: str, cfg: Config = DEFAULT_CONFIG, available_now: bool = True
) -> WeatherFeed:
    """Start (or resume, from ``out_dir``'s checkpoint) the feed job; with ``available_now`` wait for it to drain."""
    feed = WeatherFeed(spark, out_dir)
    writer = stream.writeStream.foreachBatch(lambda df, bid: process_batch(feed, df, bid, cfg)).option(
        "checkpointLocation", f"{feed.out_dir}/_checkpoint"
    )
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return feed
