"""Hard negatives against scores of all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from threatlake.llm import negatives


def plain(rows, asks):
    """Expected result over usable rows of (id, vector, label)."""
    at = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows}
    label = {i: own for i, _, own in rows}
    out = []
    for a in filter(asks, at):
        scored = sorted((-sum(x * y for x, y in zip(at[a], at[i])), i) for i in at if i != a and len(at[i]) == len(at[a]))
        for high, positive in [s for s in scored if label[s[1]] == label[a]][:5]:
            near = [s for s in scored if label[s[1]] != label[a] and 80 * -high <= 100 * -s[0] <= 100 * -high][:5]
            out += [(a, positive, rank, i, -high, -score) for rank, (score, i) in enumerate(near, 1)]
    return sorted(out)


def mined(spark, rows, **sizes):
    frame = spark.createDataFrame([(i, v, own, 1) for i, v, own in rows],
                                  "vec_id bigint, embedding array<double>, label int, node int")
    return sorted(tuple(r) for r in negatives.mine(frame, F.col("vec_id") % 10 == 0, **sizes).collect())


def test_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "TASK_ANCHORS", 7)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 8)) * 0.2
    at = centres[draw.integers(12, size=400)] + draw.normal(size=(400, 8)).round(1) * 0.1
    at[50:90] = at[50]  # ties
    rows = [(i, v.tolist(), int(draw.integers(3))) for i, v in enumerate(at)]
    rows += [(1000 + i, [0.5, -0.25, i / 10], i % 2) for i in range(20)]
    expected = plain(rows, lambda i: i % 10 == 0)
    assert len(expected) > 500
    assert mined(spark, rows, shards=3) == expected


def test_unusable_rows_take_no_part(spark):
    good = [(0, [1.0, 0.0], 1), (1, [0.9, 0.1], 1), (2, [0.85, 0.0], 2), (3, [-1.0, 0.0], 2)]
    nan = float("nan")
    bad = [(10, None, 1), (20, [], 1), (30, [1.0, None], 1), (40, [1.0, nan], 2), (50, [1.0, 0.0], None), (None, [1.0, 0.0], 2)]
    expected = [(0, 1, 1, 2, 256 * 230, 256 * 217)]
    assert mined(spark, good + bad) == expected == plain(good, lambda i: i % 10 == 0)
    assert mined(spark, good + good[:2] + bad) == expected
    assert mined(spark, bad) == [] == mined(spark, [])


def test_very_large_numbers_are_exact():
    at = np.array([[10 ** 12, 1], [10 ** 12, 2], [10 ** 12, 3]])
    lists = negatives.SortedLists(np.array([1, 2, 3]), np.array([0, 0, 0]), at)
    assert lists.first(1, 0, at[0], [(True, float("-inf"), float("inf"))], 2) == [(0, 3, 10 ** 24 + 3), (0, 2, 10 ** 24 + 2)]
