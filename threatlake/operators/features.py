"""Behaviour features per attacker, risk scores, clipping and scaling.

Logins and commands are first counted per session (one aggregate each),
then joined 1:1 to sessions, so no join multiplies rows. The stored
behaviour of a three-way left join (where a session's logins and commands
multiply) is reproduced with weights instead of by building the product.

Population statistics (min/max, mean/deviation, percentiles) are small
fitted values: they are computed by distributed aggregates and returned
to the driver as numbers, then applied as column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.functions.rounding import round_half_even
from threatlake.operators.ranking import running_total
from threatlake.schemas import FEATURE_COLUMNS

NIGHT_HOURS = (0, 6)  # UTC hours 0 to 6 inclusive count as night


def attacker_activity(attackers: DataFrame, sessions: DataFrame, auth: DataFrame,
                      commands: DataFrame) -> DataFrame:
    """Per session of a known attacker: logins, successful logins and commands (0 if none)."""
    logins = auth.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("logins"),
        F.count_if(F.col("is_success")).alias("successes"))
    cmds = commands.groupBy("session_id").agg(F.count(F.lit(1)).alias("commands"))
    known = sessions.join(attackers.select("src_ip"), "src_ip", "left_semi")
    return known.join(logins, "session_id", "left").join(cmds, "session_id", "left").select(
        "session_id", "src_ip", "start_time", "duration_seconds",
        F.coalesce("logins", F.lit(0)).cast("bigint").alias("logins"),
        F.coalesce("successes", F.lit(0)).cast("bigint").alias("successes"),
        F.coalesce("commands", F.lit(0)).cast("bigint").alias("commands"),
    )


def attacker_features(activity: DataFrame, weighting: str = "joined") -> DataFrame:
    """Six behaviour features per attacker with at least one session.

    ``weighting="joined"`` weights each session by the rows a left join of
    its logins (A = max(a, 1)) and commands (C = max(c, 1)) would produce;
    ``"exact"`` gives true totals.
    """
    if weighting not in ("joined", "exact"):
        raise ValueError("weighting must be 'joined' or 'exact'")
    a, s, c = F.col("logins"), F.col("successes"), F.col("commands")
    d = F.coalesce(F.col("duration_seconds").cast("bigint"), F.lit(0))
    big_a, big_c = F.greatest(a, F.lit(1)), F.greatest(c, F.lit(1))
    hour = F.hour("start_time")
    night = F.when((hour >= NIGHT_HOURS[0]) & (hour <= NIGHT_HOURS[1]), 1).otherwise(0)
    if weighting == "joined":
        sums = [F.sum(s * big_c).alias("_s"), F.sum(a * big_c).alias("_a"),
                F.sum(d * big_a * big_c).alias("_d"), F.sum(c * big_a).alias("_c"),
                F.sum(night * big_a * big_c).alias("_night"), F.sum(big_a * big_c).alias("_rows")]
    else:
        sums = [F.sum(s).alias("_s"), F.sum(a).alias("_a"), F.sum(d).alias("_d"),
                F.sum(c).alias("_c"), F.sum(night).alias("_night"),
                F.count(F.lit(1)).alias("_rows")]
    agg = activity.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.min("start_time").alias("_first"), F.max("start_time").alias("_last"), *sums)
    hours = F.timestamp_diff("HOUR", F.col("_first"), F.col("_last")) + 1
    frequency = F.round(F.col("total_sessions").cast("decimal(38,10)") / hours.cast("decimal(38,0)"), 4)
    return agg.select(
        "src_ip",
        F.col("total_sessions").cast("bigint").alias("total_sessions"),
        F.when(F.col("_a") > 0, F.col("_s") / F.col("_a")).otherwise(F.lit(0.0)).alias("success_rate"),
        F.col("_d").cast("bigint").alias("total_duration"),
        F.col("_c").cast("bigint").alias("total_commands"),
        frequency.cast("double").alias("attack_frequency"),
        (F.col("_night") / F.col("_rows")).cast("double").alias("night_activity_ratio"),
    )


def features_from_tables(attackers, sessions, auth, commands, weighting="joined") -> DataFrame:
    return attacker_features(attacker_activity(attackers, sessions, auth, commands), weighting)


def _scalars(df: DataFrame, exprs) -> dict:
    row = df.agg(*exprs).first()
    return row.asDict() if row is not None else {}


def minmax_stats(features: DataFrame, cols) -> dict:
    exprs = []
    for c in cols:
        exprs += [F.min(F.log1p(c)).alias(f"{c}_min"), F.max(F.log1p(c)).alias(f"{c}_max")]
    return _scalars(features, exprs)


def _minmax(c: str, stats: dict):
    lo, hi = stats.get(f"{c}_min"), stats.get(f"{c}_max")
    if lo is None or hi is None or hi == lo:
        return F.lit(0.0)
    return (F.log1p(c) - F.lit(lo)) / F.lit(hi - lo)


def log_minmax(features: DataFrame) -> DataFrame:
    """ln(1 + x) of sessions and commands, min-max scaled over the population (0 if constant)."""
    stats = minmax_stats(features, ["total_sessions", "total_commands"])
    return features.select("src_ip", _minmax("total_sessions", stats).alias("sessions_scaled"),
                           _minmax("total_commands", stats).alias("commands_scaled"))


def risk_of(sessions_scaled, commands_scaled, success_rate):
    """100 * (0.4 scaled sessions + 0.3 scaled commands + 0.3 clip(success_rate, 0, 1)), 2 decimals half to even."""
    rate = F.least(F.greatest(success_rate, F.lit(0.0)), F.lit(1.0))
    return round_half_even((sessions_scaled * 0.4 + commands_scaled * 0.3 + rate * 0.3) * 100, 2)


def risk_score(features: DataFrame) -> DataFrame:
    """Weighted 0-100 risk, relative to the current population: sessions and commands are scaled as ln(1 + x)."""
    stats = minmax_stats(features, ["total_sessions", "total_commands"])
    return features.select("src_ip", risk_of(_minmax("total_sessions", stats), _minmax("total_commands", stats),
                                             F.col("success_rate")).alias("risk_score"))


def exact_quantiles(df: DataFrame, cols, q: float) -> dict:
    """Linearly interpolated quantile q of each column (position q * (n - 1)).

    Rows are first counted per distinct value, so a value that most rows share is one
    row from then on. Running totals of the counts give each value's last rank, and
    only the values at the two ranks around the position are read.
    """
    stack = "stack(%d, %s) as (feature, value)" % (
        len(cols), ", ".join(f"'{c}', cast(`{c}` as double)" for c in cols))
    long = (df.selectExpr(stack).filter(F.col("value").isNotNull())
            .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")))
    ranked = running_total(long, ["feature", "value"], "n", name="last", group_cols=["feature"])
    counts = {r["feature"]: r["n"] for r in ranked.groupBy("feature").agg(
        F.max("last").alias("n")).collect()}
    wanted = {}
    for c in cols:
        n = counts.get(c, 0)
        if n == 0:
            continue
        pos = q * (n - 1)
        lo = int(math.floor(pos))
        wanted[c] = (lo + 1, min(lo + 2, n), pos - lo)
    if not wanted:
        return {}
    cond = F.lit(False)
    for c, ranks in wanted.items():
        for r in ranks[:2]:
            cond = cond | ((F.col("feature") == c) & F.lit(r).between(F.col("last") - F.col("n") + 1, F.col("last")))
    picked = {(row["feature"], r): row["value"] for row in ranked.filter(cond).collect()
              for r in wanted[row["feature"]][:2] if row["last"] - row["n"] < r <= row["last"]}
    out = {}
    for c, (r1, r2, frac) in wanted.items():
        v1, v2 = picked[(c, r1)], picked[(c, r2)]
        out[c] = v1 + (v2 - v1) * frac
    return out


def approx_quantiles(df: DataFrame, cols, q: float, accuracy: int = 100000) -> dict:
    """Approximate quantile q of each column (rank error about n / accuracy)."""
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), q, accuracy).alias(c)
                   for c in cols]).first()
    return {c: row[c] for c in cols if row is not None and row[c] is not None}


def clip_with(features: DataFrame, caps: dict, cols=FEATURE_COLUMNS) -> DataFrame:
    out = [F.col("src_ip")]
    for c in cols:
        v = F.col(c).cast("double")
        out.append((F.least(v, F.lit(float(caps[c]))) if c in caps else v).alias(c))
    return features.select(*out)


def clip_outliers(features: DataFrame, q: float = 0.99, exact: bool = True) -> DataFrame:
    """Cap each feature at its q-quantile over the population (upper side only)."""
    caps = (exact_quantiles if exact else approx_quantiles)(features, list(FEATURE_COLUMNS), q)
    return clip_with(features, caps)


def feature_caps(features: DataFrame, q: float = 0.99, exact: bool = True) -> DataFrame:
    caps = (exact_quantiles if exact else approx_quantiles)(features, list(FEATURE_COLUMNS), q)
    spark = features.sparkSession
    return spark.createDataFrame([(c, float(caps[c])) for c in FEATURE_COLUMNS if c in caps],
                                 "feature string, cap double")


def scaler_stats(clipped: DataFrame, cols=FEATURE_COLUMNS) -> dict:
    """Mean and population deviation per column; a zero deviation is taken as 1."""
    exprs = []
    for c in cols:
        exprs += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_sd")]
    raw = _scalars(clipped, exprs)
    stats = {}
    for c in cols:
        sd = raw.get(f"{c}_sd")
        stats[c] = (raw.get(f"{c}_mean") or 0.0, sd if sd not in (None, 0.0) else 1.0)
    return stats


def standardize(clipped: DataFrame, stats: dict | None = None, cols=FEATURE_COLUMNS) -> DataFrame:
    """Z-scores with the population deviation; reuses saved ``stats`` when given."""
    stats = stats or scaler_stats(clipped, cols)
    return clipped.select("src_ip", *[((F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(c)
                                      for c in cols])
