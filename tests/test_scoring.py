"""Risk scores, clipping, scaling, clustering and silhouette on made-up attackers."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from threatlake.operators import features as ft
from threatlake.operators.ranking import global_rank
from threatlake.schemas import FEATURE_COLUMNS


def features(spark, rows):
    data = [(f"203.0.113.{i}", s, r, 0, c, 0.0, 0.0) for i, (s, c, r) in enumerate(rows)]
    return spark.createDataFrame(data, "src_ip string, total_sessions bigint, success_rate double, "
                                       "total_duration bigint, total_commands bigint, "
                                       "attack_frequency double, night_activity_ratio double")


def test_risk_range(spark):
    df = features(spark, [(1, 0, 0.0), (3, 3, 0.5), (7, 15, 1.0)])
    got = sorted(r.risk_score for r in ft.risk_score(df).collect())
    assert got == [0.0, 50.0, 100.0]


def test_risk_constant_columns(spark):
    df = features(spark, [(2, 0, 0.5), (2, 0, 1.0)])
    assert sorted(r.risk_score for r in ft.risk_score(df).collect()) == [15.0, 30.0]


def test_clip_cap(spark):
    df = features(spark, [(1, 0, 0.0), (2, 0, 0.0), (3, 0, 0.0), (100, 0, 0.0)])
    caps = ft.exact_quantiles(df, ["total_sessions"], 0.99)
    assert abs(caps["total_sessions"] - 97.09) < 1e-9
    clipped = ft.clip_outliers(df)
    assert max(r.total_sessions for r in clipped.collect()) == pytest.approx(97.09)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(11)
    values = rng.normal(size=997)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    for q in (0.0, 0.5, 0.99, 1.0):
        assert ft.exact_quantiles(df, ["x"], q)["x"] == pytest.approx(np.quantile(values, q))


def test_standardize(spark):
    df = features(spark, [(1, 0, 0.0), (2, 0, 0.0), (3, 0, 0.0)])
    z = sorted(r.total_sessions for r in ft.standardize(ft.clip_with(df, {})).collect())
    assert z == pytest.approx([-1.2247448714, 0.0, 1.2247448714])
    zero = ft.standardize(ft.clip_with(df, {})).agg(F.max("success_rate")).first()[0]
    assert zero == 0.0


def planted(spark, n_per=20, seed=1):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0, 0, 0, 0, 0], [10, 10, 0, 0, 0, 0], [0, 0, 10, 10, 10, 10]], float)
    rows = []
    for g, c in enumerate(centres):
        for i in range(n_per):
            rows.append((f"g{g}-{i}", g, *map(float, c + rng.normal(0, 0.1, 6))))
    schema = "src_ip string, truth int, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
    return spark.createDataFrame(rows, schema)


def brute_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def test_global_rank_matches_row_number(spark):
    rng = np.random.default_rng(2)
    rows = [(int(v), f"k{i}") for i, v in enumerate(rng.integers(0, 20, 300))]
    df = spark.createDataFrame(rows, "v int, k string")
    ranked = global_rank(df, ["v", "k"], name="r", partitions=7).collect()
    expected = {k: i + 1 for i, (v, k) in enumerate(sorted(rows))}
    assert {r.k: r.r for r in ranked} == expected
