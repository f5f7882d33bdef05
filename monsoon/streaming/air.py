"""Live air-quality feed: every reading with its flags, whatever order the readings land in.

A repeated hour is judged against a state table of the smallest ``src_seq`` seen of each station hour. A reading
that lands late may have come first; then the one that was taken for the first is a repeat after all, and is listed in a
table of revisions, which ``AirFeed.flags`` applies when the flags are read. So the flags don't depend on how the
stream is cut into files or batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from monsoon.config import DEFAULT_CONFIG, Config
from monsoon.functions.flags import labels_where
from monsoon.operators.rules import DUPLICATE, apply_rules, source_rules
from monsoon.sources.landed import bad_time_rows, parse_air
from monsoon.streaming.ledger import BatchTable
from monsoon.streaming.weather import FLAGGED, KEYS, QUARANTINE, SEEN, within_batch_span

REVISED = StructType([StructField("src_seq", LongType())])


class AirFeed:
    """Tables of the live air-quality feed under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.out_dir = out_dir.rstrip("/")
        self.flagged = BatchTable(spark, f"{self.out_dir}/flagged", FLAGGED)
        self.revised = BatchTable(spark, f"{self.out_dir}/revised", REVISED)
        self.seen = BatchTable(spark, f"{self.out_dir}/seen_hours", SEEN)
        self.quarantine = BatchTable(spark, f"{self.out_dir}/quarantine", QUARANTINE)

    def flags(self, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
        """Every reading with its flags as of now, in rule order."""
        revised = self.revised.read().withColumn("_revised", F.lit(True))
        rows = self.flagged.read().join(revised, "src_seq", "left")
        has = lambda r: F.array_contains("qa_flags", r.id) | ((F.lit(r.id) == DUPLICATE) & F.col("_revised").isNotNull())
        ordered = labels_where([(has(r), r.id) for r in source_rules("air", cfg) if r.predicate is not None])
        return rows.select("src_seq", *KEYS, ordered.alias("qa_flags"))


def process_batch(feed: AirFeed, batch: DataFrame, batch_id: int, cfg: Config = DEFAULT_CONFIG) -> None:
    """Flag one micro-batch of landed air rows, once."""
    from pyspark import StorageLevel

    parsed = parse_air(batch, cfg).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        feed.quarantine.append(bad_time_rows(parsed, "air"), batch_id)
        good = parsed.where(F.col("time").isNotNull())
        known = within_batch_span(feed.seen.read(before=batch_id), good).groupBy(*KEYS).agg(
            F.min("first_src_seq").alias("_known")
        )
        hours = (
            good.groupBy(*KEYS)
            .agg(F.min("src_seq").alias("_landed"))
            .join(known, KEYS, "left")
            .withColumn("first_src_seq", F.least("_known", "_landed"))
        )
        flagged = apply_rules(good.join(hours, KEYS), source_rules("air", cfg))
        feed.flagged.append(flagged, batch_id)
        feed.revised.append(hours.where("_landed < _known").select(F.col("_known").alias("src_seq")), batch_id)
        feed.seen.append(hours.where("_known is null or _landed < _known"), batch_id)
    finally:
        parsed.unpersist()


def run_air_feed(spark: SparkSession, stream: DataFrame, out_dir: str, cfg: Config = DEFAULT_CONFIG) -> AirFeed:
    """Drain the available input through the feed, going on where an earlier run over ``out_dir`` stopped."""
    feed = AirFeed(spark, out_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(feed, df, bid, cfg))
        .option("checkpointLocation", f"{feed.out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return feed
