"""The report-merging job and the JSON layout of written reports.

Reports are written one JSON document per file under
``{out}/station={station_id}/report={name}.json/``; ``read_report_json`` reads
that layout back as (file_name, content) rows, the same shape as landed report
files, so merged reports can mix archived and fresh files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.sources import report_files


def run_report_merge(spark: SparkSession, files: DataFrame, out_dir: str) -> dict[str, str]:
    """Merge landed summary and impact files into one table; list the skipped files separately."""
    paths = {"report": f"{out_dir}/report", "skipped": f"{out_dir}/skipped"}
    classified = report_files.classify_report_files(files)
    classified.where(F.col("kind").isin("corrupt", "unrecognised")).write.parquet(paths["skipped"])
    report_files.consolidated_report(files).write.parquet(paths["report"])
    return paths


def write_report_json(reports: DataFrame, out_dir: str) -> str:
    """Write (file_name, content) rows as one UTF-8 JSON document per file.

    ``file_name`` must look like ``{folder}/{station_id}/{name}``; the station
    and name become the partition folders of the written text.
    """
    parts = F.split(F.col("file_name"), "/")
    laid_out = reports.select(
        F.element_at(parts, -2).alias("station"),
        F.element_at(parts, -1).alias("report"),
        F.col("content").alias("value"),
    )
    laid_out.repartition("station", "report").write.partitionBy("station", "report").option(
        "encoding", "UTF-8"
    ).text(out_dir)
    return out_dir


def read_report_json(spark: SparkSession, path: str) -> DataFrame:
    """Read written reports back as (file_name, content, landed_at) rows, one per file."""
    raw = spark.read.option("wholetext", True).text(path)
    return raw.select(
        F.concat_ws("/", F.col("station").cast("string"), F.col("report")).alias("file_name"),
        F.regexp_replace(F.col("value"), "\n$", "").alias("content"),
        F.current_timestamp().alias("landed_at"),
    )
