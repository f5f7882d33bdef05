"""Live unpacking of packed air-quality responses into the hourly air table.

A response landed twice is applied once, even when its copies land in
different micro-batches: response ids already unpacked are kept in a state
table and anti-joined with each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType, TimestampNTZType

from monsoon.config import DEFAULT_CONFIG, Config
from monsoon.schemas import AIR_MEASURES
from monsoon.sources.responses import distinct_responses, unpack_responses
from monsoon.streaming.ledger import BatchTable

HOURLY_AIR = StructType(
    [
        StructField("response_id", LongType()),
        StructField("station_id", LongType()),
        StructField("step", IntegerType()),
        StructField("time", TimestampNTZType()),
        *[StructField(m, DoubleType()) for m in AIR_MEASURES],
    ]
)
SEEN = StructType([StructField("response_id", LongType())])


class ResponseFeed:
    def __init__(self, spark: SparkSession, out_dir: str):
        self.out_dir = out_dir.rstrip("/")
        self.hourly = BatchTable(spark, f"{self.out_dir}/hourly_air", HOURLY_AIR)
        self.seen = BatchTable(spark, f"{self.out_dir}/seen_responses", SEEN)


def process_batch(feed: ResponseFeed, batch: DataFrame, batch_id: int, cfg: Config = DEFAULT_CONFIG) -> None:
    fresh = distinct_responses(batch).join(feed.seen.read(before=batch_id), "response_id", "left_anti")
    from pyspark import StorageLevel

    fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        feed.hourly.append(unpack_responses(fresh, cfg), batch_id)
        feed.seen.append(fresh.select("response_id"), batch_id)
    finally:
        fresh.unpersist()


def run_response_feed(spark: SparkSession, stream: DataFrame, out_dir: str, cfg: Config = DEFAULT_CONFIG) -> ResponseFeed:
    feed = ResponseFeed(spark, out_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(feed, df, bid, cfg))
        .option("checkpointLocation", f"{feed.out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return feed


__all__ = ["ResponseFeed", "run_response_feed"]
