"""Baseline forecast, series statistics and model choice on small made-up series."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from threatlake.operators import series as sr

START = dt.datetime(2024, 1, 1)


def hourly(spark, values):
    rows = [(START + dt.timedelta(hours=i), int(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "hour timestamp, attack_volume bigint")


def as_of_last(values):
    return (START + dt.timedelta(hours=max(len(values) - 1, 0), minutes=30)).strftime("%Y-%m-%d %H:%M:%S")


def test_ewma_matches_pandas(spark):
    rng = np.random.default_rng(3)
    for n in (1, 2, 5, 13, 40):
        values = rng.integers(0, 50, n)
        filled = sr.fill_hours(hourly(spark, values), as_of_last(values))
        got = sr.ewma(filled).first().ewma
        span = min(12, max(3, n))
        expected = pd.Series(values, dtype=float).ewm(span=span, adjust=False).mean().iloc[-1]
        assert abs(got - expected) < 1e-9


def test_fill_hours_zero_fills_to_now(spark):
    h = spark.createDataFrame([(START, 3), (START + dt.timedelta(hours=2), 4)],
                              "hour timestamp, attack_volume bigint")
    rows = sr.fill_hours(h, "2024-01-01 04:10:00").orderBy("hour").collect()
    assert [r.attack_volume for r in rows] == [3, 0, 4, 0, 0]
    assert [r.i for r in rows] == [0, 1, 2, 3, 4]


def test_lag_windows(spark):
    values = list(range(30))
    filled = sr.fill_hours(hourly(spark, values), as_of_last(values))
    rows = sr.lag_windows(filled, 24).orderBy("target_hour").collect()
    assert len(rows) == 6
    assert rows[0].inputs == list(range(24)) and rows[0].target == 24


def auth_for(spark, n_hours):
    rows = [(f"s{i}", START + dt.timedelta(hours=i, minutes=5)) for i in range(n_hours)]
    return spark.createDataFrame(rows, "session_id string, timestamp timestamp")
