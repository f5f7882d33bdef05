"""Hourly readings as headed CSV files, each with its own columns and column order."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from monsoon.config import DEFAULT_CONFIG, Config
from monsoon.functions.parsing import parse_number
from monsoon.schemas import AIR_MEASURES, WEATHER_MEASURES
from monsoon.sources.landed import parse_air, parse_weather

# Headers under which the time may stand; the first one that a file has counts.
TIME_HEADERS = ("time", "date")

# A quote within a cell is doubled, and blanks around a cell's text belong to it.
DIALECT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8"}


def write_hourly_csv(readings: DataFrame, path: str, measures: tuple[str, ...], time_header: str) -> None:
    """Write landed readings as headed CSV files with their time text under ``time_header``."""
    columns = ["src_seq", "station_id", F.col("time_text").alias(time_header), *measures]
    readings.select(*columns).write.option("header", True).options(**DIALECT).csv(path)


def read_headed_csv(spark: SparkSession, path: str, columns: dict[str, tuple[str, ...]], most_columns: int = 64) -> DataFrame:
    """Read CSV files of different layouts: texts of the wanted ``columns``, found by header in each file.

    ``columns`` maps each wanted name to the headers it may have, the best first; a column that a file lacks is null.
    Cells may hold commas, quotes and line breaks. Spark's own reader takes all files to have the first one's layout, so
    it reads the headers as rows here. They come first in their file, and each file is read by one task in order.
    """
    cells = StructType([StructField(f"c{i}", StringType()) for i in range(most_columns)])
    rows = spark.read.schema(cells).option("multiLine", True).options(**DIALECT).csv(path)
    struct = StructType([StructField(name, StringType()) for name in columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, file, places = to_arrow_schema(struct), None, []
        for batch in batches:
            files = batch.column(most_columns).dictionary_encode()
            codes, start = files.indices.to_numpy(), 0
            while start < batch.num_rows:
                changes = (codes[start:] != codes[start]).nonzero()[0]
                end = start + int(changes[0]) if len(changes) else batch.num_rows
                part = batch.slice(start, end - start)
                name = files.dictionary[int(codes[start])].as_py()
                if name != file:
                    file = name
                    header = [(part.column(i)[0].as_py() or "").strip("﻿ \t\r\n") for i in range(most_columns)]
                    places = [next((header.index(h) for h in known if h in header), None) for known in columns.values()]
                    part = part.slice(1)
                none = pa.nulls(part.num_rows, pa.string())
                found = [none if i is None else part.column(i) for i in places]
                yield pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(found, out)], schema=out)
                start = end

    return rows.select("*", F.col("_metadata.file_path").alias("file")).mapInArrow(run, struct)


def read_hourly_csv(spark: SparkSession, path: str, source: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Parsed readings from CSV files of one source, ``weather`` or ``air``, as from its landed table.

    ``time`` is null where the text under the time header can't be read; see ``bad_time_rows``.
    """
    measures = WEATHER_MEASURES if source == "weather" else AIR_MEASURES
    names = ("src_seq", "station_id", *measures)
    texts = read_headed_csv(spark, path, {"time_text": TIME_HEADERS} | {name: (name,) for name in names})
    values = measures if source == "weather" else [parse_number(F.col(m)).alias(m) for m in measures]
    raw = texts.select(
        F.expr("try_cast(src_seq as bigint)").alias("src_seq"),
        F.expr("try_cast(station_id as bigint)").alias("station_id"),
        "time_text",
        *values,
        F.lit(path).alias("source_file"),
        F.lit(None).cast("timestamp").alias("ingested_at"),
    )
    return (parse_weather if source == "weather" else parse_air)(raw, cfg)
