"""Hourly login series and their summary statistics.

A series is a long frame ``(keys..., hour, attack_volume)``; ``keys=()`` is
the single global series, and any key columns (country, sensor) give many
series computed in parallel. After zero-filling, a series is dense, so a
point's position is plain arithmetic on its hour (``i``) and its length
``n`` is known from the bounds: every statistic below is one grouped
aggregate, with no window over the series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlake.functions.timefmt import ts_literal


def _keys(keys) -> list:
    return list(keys or ())


def hourly_volume(auth: DataFrame, keys=()) -> DataFrame:
    """Login attempts, failed and successful, per UTC hour; empty hours absent."""
    k = _keys(keys)
    return auth.groupBy(*k, F.date_trunc("hour", F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("attack_volume"))


def series_bounds(hourly: DataFrame, as_of, keys=()) -> DataFrame:
    """First hour and last hour (the later of the last logged hour and as_of's hour)."""
    k = _keys(keys)
    now_hour = F.date_trunc("hour", ts_literal(as_of))
    return hourly.groupBy(*k).agg(F.min("hour").alias("lo"), F.max("hour").alias("_last")).select(
        *k, "lo", F.greatest(F.col("_last"), now_hour).alias("hi"))


def _hours_between(a: Column, b: Column) -> Column:
    return ((F.unix_seconds(b) - F.unix_seconds(a)) / 3600).cast("bigint")


def fill_hours(hourly: DataFrame, as_of, keys=()) -> DataFrame:
    """Dense series from its first hour to the later of its last hour and as_of's hour.

    Adds ``i`` (0-based position) and ``n`` (series length). The unfinished
    current hour counts as a full point; an empty input stays empty.
    """
    k = _keys(keys)
    bounds = series_bounds(hourly, as_of, k).filter(F.col("lo").isNotNull())
    grid = bounds.select(
        *k, "lo", (_hours_between(F.col("lo"), F.col("hi")) + 1).alias("n"),
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    filled = grid.join(hourly, [*k, "hour"], "left").select(
        *k, "hour", F.coalesce("attack_volume", F.lit(0)).cast("bigint").alias("attack_volume"),
        _hours_between(F.col("lo"), F.col("hour")).alias("i"), "n")
    return filled


def login_series(auth: DataFrame, as_of, keys=()) -> DataFrame:
    return fill_hours(hourly_volume(auth, keys), as_of, keys)


def series_levels(filled: DataFrame, keys=()) -> DataFrame:
    """n; recent = mean of the last min(6, n) points; previous = mean of the six
    before them (recent when n <= 6); trend; overall mean."""
    k = _keys(keys)
    x = F.col("attack_volume").cast("double")
    i, n = F.col("i"), F.col("n")
    recent = F.avg(F.when(i >= n - F.least(F.lit(6), n), x))
    previous = F.avg(F.when((i >= F.greatest(F.lit(0), n - 12)) & (i < F.greatest(F.lit(0), n - 6)), x))
    levels = filled.groupBy(*k).agg(F.max("n").alias("n"), recent.alias("recent"),
                                    previous.alias("_previous"), F.avg(x).alias("overall"))
    return levels.select(
        *k, F.col("n").cast("bigint").alias("n"), "recent",
        F.when(F.col("n") <= 6, F.col("recent")).otherwise(F.col("_previous")).alias("previous"),
        (F.col("recent") - F.when(F.col("n") <= 6, F.col("recent")).otherwise(F.col("_previous")))
        .alias("trend"),
        "overall")


def ewma_alpha(n: Column) -> Column:
    return F.lit(2.0) / (F.least(F.lit(12), F.greatest(F.lit(3), n)) + 1)


def ewma(filled: DataFrame, keys=()) -> DataFrame:
    """Final value of the recursive EWMA (no bias adjustment), in closed form.

    y = (1-a)^(n-1) x0 + sum_{i>=1} a (1-a)^(n-1-i) x_i, a = 2 / (min(12, max(3, n)) + 1).
    """
    k = _keys(keys)
    a = ewma_alpha(F.col("n"))
    decay = F.pow(F.lit(1.0) - a, (F.col("n") - 1 - F.col("i")).cast("double"))
    weight = F.when(F.col("i") == 0, decay).otherwise(a * decay)
    return filled.groupBy(*k).agg(
        F.max("n").cast("bigint").alias("n"),
        F.sum(weight * F.col("attack_volume")).alias("ewma"))


def seasonal_profile(filled: DataFrame, keys=()) -> DataFrame:
    """Mean volume per UTC hour of day, zero-filled hours included."""
    k = _keys(keys)
    return filled.groupBy(*k, F.hour("hour").alias("hour_of_day")).agg(
        F.avg(F.col("attack_volume").cast("double")).alias("mean_volume"))


def recent_error(filled: DataFrame, keys=()) -> DataFrame:
    """max(1, sample deviation of the last 24 points, sqrt(max(their mean, 1)))."""
    k = _keys(keys)
    last = filled.filter(F.col("i") >= F.col("n") - F.least(F.lit(24), F.col("n")))
    x = F.col("attack_volume").cast("double")
    stats = last.groupBy(*k).agg(F.stddev_samp(x).alias("_sd"), F.avg(x).alias("_mean"))
    return stats.select(*k, F.greatest(F.lit(1.0), F.col("_sd"),
                                       F.sqrt(F.greatest(F.col("_mean"), F.lit(1.0)))).alias("error"))


def lag_windows(filled: DataFrame, length: int = 24, keys=()) -> DataFrame:
    """(previous ``length`` values, next value) pairs; none when n <= length.

    The window is bounded by the series length in hours, not by data volume.
    """
    k = _keys(keys)
    w = Window.partitionBy(*k).orderBy("hour").rowsBetween(-length, -1)
    return filled.select(*k, "hour", "attack_volume", "i",
                         F.collect_list("attack_volume").over(w).alias("inputs")).filter(
        F.col("i") >= length).select(*k, F.col("hour").alias("target_hour"), "inputs",
                                     F.col("attack_volume").alias("target"))


def scale_series(filled: DataFrame, keys=()) -> DataFrame:
    """Min-max scale per series to [0, 1] (0 for a constant series), with min and max kept."""
    k = _keys(keys)
    # Per-series window: a series holds one row per hour, not per event.
    per_series = Window.partitionBy(*k)
    joined = filled.withColumns({
        "min_volume": F.min("attack_volume").over(per_series),
        "max_volume": F.max("attack_volume").over(per_series),
    })
    width = (F.col("max_volume") - F.col("min_volume")).cast("double")
    return joined.select(
        *k, "hour", "attack_volume",
        F.when(width > 0, (F.col("attack_volume") - F.col("min_volume")) / width)
        .otherwise(F.lit(0.0)).alias("scaled"),
        "min_volume", "max_volume")


def target_hours(hourly: DataFrame, as_of, hours: int = 24, keys=()) -> DataFrame:
    """Horizons 1..H after the later of the last logged hour and as_of's hour.

    With ``keys=()`` an empty history still gives H targets after as_of's hour.
    """
    if hours < 1:
        raise ValueError("hours must be at least 1")
    k = _keys(keys)
    now_hour = F.date_trunc("hour", ts_literal(as_of))
    last = hourly.groupBy(*k).agg(F.greatest(F.max("hour"), now_hour).alias("last"))
    return last.select(*k, "last", F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("horizon_hours")
                       ).select(*k, F.col("horizon_hours").cast("int").alias("horizon_hours"),
                                F.timestamp_add("HOUR", F.col("horizon_hours"), F.col("last"))
                                .alias("hour_target"))
