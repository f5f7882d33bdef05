"""Forecasts, neighbours and holiday placebos against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from monsoon.operators import drift

WEATHER = "station_id long, time date, precipitation_sum double, wind_speed_mean double, temperature_mean double, air_pressure double"
START = dt.date(2024, 1, 1)


def _day(i: int) -> dt.date:
    return START + dt.timedelta(days=i)


def _station(random, station: int, count: int) -> tuple[list, list]:
    """Daily weather, and PM2.5 that follows it with noise."""
    weather = random.normal(size=(count, 4)) * [5, 1, 3, 4] + [6, 3, 28, 1009]
    pm = 20 + weather @ [0.5, -2, 0.3, 0.1] + random.normal(size=count)
    return [(station, _day(i), *map(float, w)) for i, w in enumerate(weather)], [
        (station, _day(i), float(v)) for i, v in enumerate(pm)
    ]


def test_nearest_stations_match_all_pairs(spark):
    """A dense town, a station at each end of the date line, both poles, lone ones, and several at one place."""
    random = np.random.default_rng(5)
    places = [*random.normal([21, 105.8], 0.05, (60, 2)), *random.uniform([-80, -180], [80, 180], (40, 2)), *[[10.0, 100.0]] * 6]
    places += [[0.0, 179.99], [0.0, -179.99], [90.0, 0.0], [-90.0, 0.0]]
    rows = [(i + 1, float(lat), float(lon)) for i, (lat, lon) in enumerate(places)]
    schema = "station_id long, latitude double, longitude double"
    found: dict[int, list] = {}
    for r in drift.nearest_stations(spark.createDataFrame(rows, schema)).collect():
        found.setdefault(r["station_id"], []).append((r["metres"], r["neighbour"]))

    lat, lon = np.radians(np.array(places).T)
    half = lambda x: np.sin((x[:, None] - x[None, :]) / 2) ** 2
    chord = half(lat) + np.cos(lat)[:, None] * np.cos(lat)[None, :] * half(lon)
    metres = np.round(2 * 6_371_000 * np.arcsin(np.minimum(1, np.sqrt(chord)))).astype(int)
    for i in range(len(rows)):
        nearest = sorted((int(metres[i, j]), j + 1) for j in range(len(rows)) if j != i)[:3]
        assert sorted(found[i + 1]) == nearest
    assert drift.nearest_stations(spark.createDataFrame(rows[:3], schema), 5).count() == 6


def test_a_constant_offset_is_no_drift(spark):
    stations = spark.createDataFrame([(i, 21.0 + i / 100, 105.0) for i in range(5)], "station_id long, latitude double, longitude double")

    def own_drift(offset):
        values = np.random.default_rng(7).normal(30, 5, (5, 120))
        rows = [(s, _day(i), float(values[s, i] + (offset if s == 2 else 0))) for s in range(5) for i in range(120)]
        days = spark.createDataFrame([*rows, (99, START, 1.0)], "station_id long, time date, pm2_5_mean double")
        found = drift.station_drift(days, stations).collect()
        assert {r["station_id"] for r in found} == set(range(5))
        return {r["month"]: r["drift"] for r in found if r["station_id"] == 2}

    assert own_drift(0) == pytest.approx(own_drift(12.5))
