"""Readings of one source matched with those of another."""

from __future__ import annotations

import datetime as dt

from monsoon.operators import combine
from monsoon.schemas import AIR_MEASURES, WEATHER_MEASURES

HOUR = dt.datetime(2024, 1, 1, 10)


def _doubles(names):
    return ", ".join(f"{n} double" for n in names)


def test_steps_are_not_gathered_to_find_their_weather(spark):
    """Half past ten takes the reading at ten; no side of the joins passes through the driver."""
    half = HOUR + dt.timedelta(minutes=30)
    steps = [(1, 7, 0, HOUR, *[1.0] * 5), (1, 7, 1, half, *[1.0] * 5), (2, 8, 0, HOUR, *[1.0] * 5)]
    weather = [(7, HOUR, *[20.0] * 5), (7, HOUR + dt.timedelta(hours=1), *[21.0] * 5)]
    found = combine.nearest_weather(
        spark.createDataFrame(steps, f"response_id long, station_id long, step int, time timestamp_ntz, {_doubles(AIR_MEASURES)}"),
        spark.createDataFrame(weather, f"station_id long, time timestamp_ntz, {_doubles(WEATHER_MEASURES)}"),
    )
    rows = {(r.response_id, r.step): (r.offset_s, r.temp) for r in found.collect()}
    assert rows == {(1, 0): (0, 20.0), (1, 1): (-1800, 20.0), (2, 0): (None, None)}
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
