"""Laws of the weather-adjusted months, and CSV files of several layouts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from monsoon.sources import hourly_csv

DAILY = "station_id long, time date, pm2_5_mean double, precipitation_sum double, wind_speed_mean double, temperature_mean double, air_pressure double"


def test_csv_files_of_several_layouts(spark, tmp_path):
    """Each file has its own header; the odd texts are made up for the test."""
    (tmp_path / "a.csv").write_text(
        'src_seq,station_id,time,temp,prcp,wspd,wdir,pres,note\n'
        '1,7,2024-01-01 00:00:00+07:00,28.123456789012345,"1,5","a ""b""\nc", 90,1.0105e3,"x,\ny"\n'
        "2,7,n/a,1,2,3,4,5,\n"
    )
    (tmp_path / "b.csv").write_text(
        '﻿pres,"date",time,src_seq,wspd,station_id,temp\n1000,ignored,2024-01-01T01:00:00+07:00,3,2.5,9007199254740993,NaN\n'
    )
    (tmp_path / "c.csv").write_text("date,src_seq,station_id,temp\n2023-12-31 19:00:00,4,8,5\n")
    (tmp_path / "empty.csv").write_text("date,src_seq,station_id,temp\n")
    rows = {r["src_seq"]: r for r in hourly_csv.read_hourly_csv(spark, str(tmp_path), "weather").collect()}
    hour = lambda h: dt.datetime(2024, 1, 1, h)
    values = {i: (r["station_id"], r["time"], *(r[m] for m in ("temp", "prcp", "wspd", "wdir", "pres"))) for i, r in rows.items()}
    assert values == {
        1: (7, hour(0), 28.123456789012345, None, None, 90.0, 1010.5),
        2: (7, None, 1.0, 2.0, 3.0, 4.0, 5.0),
        3: (9007199254740993, hour(1), None, None, 2.5, None, 1000.0),
        4: (8, hour(2), 5.0, None, None, None, None),
    }
    assert rows[1]["_non_numeric"] == [False, True, True, False, False]
