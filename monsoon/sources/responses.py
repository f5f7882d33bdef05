"""Unpacking packed air-quality API responses into hourly rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.config import DEFAULT_CONFIG, Config
from monsoon.functions.parsing import local_time_from_epoch_seconds, nan_to_null
from monsoon.schemas import AIR_MEASURES


def distinct_responses(responses: DataFrame) -> DataFrame:
    """A response landed more than once is kept once (its copies are identical)."""
    return responses.dropDuplicates(["response_id"])


def unpack_responses(responses: DataFrame, cfg: Config = DEFAULT_CONFIG, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per response and time step; element i is at ``start_s + i * interval_s``.

    Steps run while i is below the longest measure array and the instant is
    before ``end_s``; a short array, null or NaN element gives null. Columns in ``carry`` are
    repeated on each row.
    """
    zipped = F.arrays_zip(*[F.col(m) for m in AIR_MEASURES])
    exploded = responses.select(
        "response_id", "station_id", "start_s", "end_s", "interval_s", *carry, F.posexplode(zipped).alias("step", "v")
    )
    instant = F.col("start_s") + F.col("step").cast("long") * F.col("interval_s")
    return exploded.where(instant < F.col("end_s")).select(
        "response_id",
        "station_id",
        F.col("step").cast("int").alias("step"),
        local_time_from_epoch_seconds(instant, cfg.local_offset_seconds).alias("time"),
        *[nan_to_null(F.col(f"v.{m}")).alias(m) for m in AIR_MEASURES],
        *carry,
    )
