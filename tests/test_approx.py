"""Approximate scans held to their stated error against exact answers."""

from __future__ import annotations

import numpy as np

from monsoon.plans import jobs


def _rank_ok(values, v, p, tol=0.01):
    values = np.sort(np.asarray(values, float))
    n = len(values)
    below = int((values < v).sum())
    at_most = int((values <= v).sum())
    if n <= 24:
        exact_idx = max(int(np.ceil(p * n)) - 1, 0)
        lo, hi = values[max(exact_idx - 1, 0)], values[min(exact_idx + 1, n - 1)]
        return lo <= v <= hi
    return v in values and below <= p * n + tol * n and at_most >= p * n - tol * n


def test_daily_percentiles_within_rank_error(spark, small_dir):
    got = jobs.daily_percentiles_approx(spark, small_dir).toPandas()
    clean = jobs.weather_clean(spark, small_dir).toPandas()
    clean = clean[clean.temp.notna()]
    clean["day"] = clean.time.dt.normalize()
    groups = {k: g.temp.to_numpy() for k, g in clean.groupby(["station_id", "day"])}
    assert len(got) == len(groups)
    for _, r in got.iterrows():
        vals = groups[(r.station_id, np.datetime64(r.time))]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.temperature_p50, 0.5)
        assert _rank_ok(vals, r.temperature_p95, 0.95)


def test_monthly_p95_within_rank_error(spark, small_dir):
    got = jobs.monthly_pm25_p95_approx(spark, small_dir).toPandas()
    clean = jobs.air_clean(spark, small_dir).toPandas()
    clean = clean[clean.pm2_5.notna()]
    clean["month"] = clean.time.dt.to_period("M").dt.to_timestamp()
    groups = {k: g.pm2_5.to_numpy() for k, g in clean.groupby(["station_id", "month"])}
    assert len(got) == len(groups)
    for _, r in got.iterrows():
        vals = groups[(r.station_id, np.datetime64(r.month))]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.pm2_5_p95, 0.95)


def test_distinct_hours_within_five_percent(spark, odd_dir):
    got = jobs.distinct_hours_approx(spark, odd_dir).toPandas().set_index(["source", "station_id", "year"])
    exact = jobs.station_year_completeness(spark, odd_dir).toPandas().set_index(["source", "station_id", "year"])
    assert sorted(got.index) == sorted(exact.index)
    for k, r in got.iterrows():
        assert r.rows == exact.loc[k, "rows"]
        assert abs(r.distinct_hours_approx - exact.loc[k, "distinct_hours"]) <= 0.05 * exact.loc[k, "distinct_hours"]
