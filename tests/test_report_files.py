"""Report files with white space, several objects or decimal counts, and tables landed as folders."""

from __future__ import annotations
from monsoon.streaming.weather import landed_stream


def test_streams_read_files_and_folders(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/weather_obs.parquet")
    table.repartition(3).write.parquet(str(tmp_path / "weather_obs.parquet"))
    for folder, name in ((small_dir, "file"), (str(tmp_path), "folder")):
        query = landed_stream(spark, folder, "weather_obs").writeStream.format("memory").queryName(name)
        query.trigger(availableNow=True).start().awaitTermination(60)
        assert spark.table(name).count() == table.count()
