"""The holiday analysis job: split days, fit weather models, predict the window,
write the counterfactual chart table per station and holiday, report the effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monsoon.operators import model


def run_holiday_analysis(
    spark: SparkSession, daily: DataFrame, stations: DataFrame, holidays: DataFrame, out_dir: str
) -> dict[str, str]:
    """Write model coefficients, the counterfactual series, errors and effects under ``out_dir``."""
    paths = {name: f"{out_dir}/{name}" for name in ("models", "series", "mae", "effect")}
    split = model.holiday_split(daily, stations, holidays)
    model.fit_weather_model(split, daily).write.parquet(paths["models"])
    models = spark.read.parquet(paths["models"])
    series = model.counterfactual_series(split, daily, models)
    series.repartition("station_id", "holiday_id").write.partitionBy("station_id", "holiday_id").parquet(paths["series"])
    # The schema keeps the types of the partition columns, and holds for a series without rows.
    written = spark.read.schema(series.schema).parquet(paths["series"])
    model.model_mae(written).write.parquet(paths["mae"])
    model.holiday_effect(written, models).write.parquet(paths["effect"])
    return paths
