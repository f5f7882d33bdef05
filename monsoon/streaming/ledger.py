"""Tables appended once per batch id, safe to replay after a failure.

A batch writes its rows under ``{path}/data/batch_id={id}/attempt={uuid}`` and
then a one-row marker under ``{path}/commits``. Readers see only committed
attempts (the first committed attempt per batch). A replayed batch that already
committed is skipped; a crashed, uncommitted attempt is ignored and superseded.
Nothing is deleted, so replays never race with readers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class BatchTable:
    """A table of rows appended by numbered batches, each applied exactly once."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    @property
    def _commits(self) -> str:
        return f"{self.path}/commits"

    def committed_batches(self) -> DataFrame:
        """(batch_id, attempt) of each committed batch, first committed attempt only."""
        if not path_exists(self.spark, self._commits):
            return self.spark.createDataFrame([], "batch_id long, attempt string")
        marks = self.spark.read.parquet(self._commits)
        return marks.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))

    def is_committed(self, batch_id: int) -> bool:
        return self.committed_batches().where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def last_committed(self) -> int | None:
        row = self.committed_batches().agg(F.max("batch_id").alias("m")).first()
        return None if row is None or row["m"] is None else int(row["m"])

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Write one batch's rows and commit them; returns False if the batch had already committed."""
        if self.is_committed(batch_id):
            return False
        attempt = uuid.uuid4().hex
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.parquet(
            f"{self.path}/data/batch_id={batch_id}/attempt={attempt}"
        )
        self._commit([batch_id], attempt)
        return True

    def append_batches(self, df: DataFrame, batch_ids: list[int]) -> None:
        """Write the rows of several new batches, told apart by ``batch_id``, in one job and commit each.

        A batch with many rows is split over several tasks. The commits appear together, in one file; until then no reader sees any of the rows.
        """
        attempt = uuid.uuid4().hex
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields], "batch_id")
        rows.withColumn("attempt", F.lit(attempt)).hint("rebalance", F.col("batch_id")).write.mode("append").partitionBy(
            "batch_id", "attempt"
        ).parquet(f"{self.path}/data")
        self._commit(batch_ids, attempt)

    def _commit(self, batch_ids: list[int], attempt: str) -> None:
        marks = self.spark.createDataFrame([(b, attempt) for b in batch_ids], "batch_id long, attempt string")
        marks.coalesce(1).write.mode("append").parquet(self._commits)

    def read(self, before: int | None = None, with_batch: bool = False) -> DataFrame:
        """Committed rows, optionally only those of batches below ``before``."""
        data = f"{self.path}/data"
        if not path_exists(self.spark, data) or not path_exists(self.spark, self._commits):
            empty = self.spark.createDataFrame([], self.schema)
            return empty.withColumn("batch_id", F.lit(None).cast("long")) if with_batch else empty
        committed = self.committed_batches()
        if before is not None:
            committed = committed.where(F.col("batch_id") < before)
        rows = self.spark.read.option("basePath", data).parquet(data)
        if before is not None:
            # batch_id is a partition column: later batches' folders are not listed or read.
            rows = rows.where(F.col("batch_id") < before)
        # The commit list has one row per batch, so it is broadcast to the scan.
        rows = rows.join(F.broadcast(committed), ["batch_id", "attempt"], "left_semi")
        cols = [f.name for f in self.schema.fields] + (["batch_id"] if with_batch else [])
        return rows.select(*cols)
