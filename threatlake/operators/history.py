"""Risk scores as they stood at the end of every past day.

Scoring overwrites an attacker's risk, so its course is rebuilt from the events. Each session
changes its attacker's totals only on days with events of its own. These changes are summed per
attacker and day, and running totals of them give all days in one pass over the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlake.operators.features import risk_of
from threatlake.schemas import RISK

TOTALS = ("opened", "tries", "successes", "typed")


def daily_changes(attackers: DataFrame, sessions: DataFrame, auth: DataFrame, commands: DataFrame) -> DataFrame:
    """By how much each attacker's weighted totals change on each day that they change on.

    A session weighs its logins by its commands so far and its commands by its logins, at
    least one of each, as the behaviour features do. Events before a session's start count
    from the day it starts.
    """
    day = F.to_date("timestamp").alias("day")
    none = F.lit(0).cast("bigint")
    logins = auth.groupBy("session_id", day).agg(
        F.count(F.lit(1)).alias("a"), F.count_if("is_success").alias("s"), none.alias("c"))
    typed = commands.groupBy("session_id", day).agg(none.alias("a"), none.alias("s"), F.count(F.lit(1)).alias("c"))
    known = sessions.join(attackers.select("src_ip"), "src_ip", "left_semi").select(
        "session_id", "src_ip", F.to_date("start_time").alias("start"))
    opened = known.select("session_id", "src_ip", F.col("start").alias("day"), *[none.alias(c) for c in "asc"])
    events = logins.unionByName(typed).join(known, "session_id").select(
        "session_id", "src_ip", F.greatest("day", "start").alias("day"), "a", "s", "c")
    days = events.unionByName(opened).groupBy("session_id", "src_ip", "day").agg(*[F.sum(c).alias(c) for c in "asc"])

    order = Window.partitionBy("session_id", "src_ip").orderBy("day")  # a session has one row per day it is active on
    a, s, c = (F.sum(name).over(order) for name in "asc")
    weighted = days.select("session_id", "src_ip", "day", F.lit(1).alias("opened"), (a * F.greatest(c, F.lit(1))).alias("tries"),
                           (s * F.greatest(c, F.lit(1))).alias("successes"), (c * F.greatest(a, F.lit(1))).alias("typed"))
    return weighted.select("src_ip", "day", *[(F.col(t) - F.lag(t, 1, 0).over(order)).alias(t) for t in TOTALS]).groupBy(
        "src_ip", "day").agg(*[F.sum(t).alias(t) for t in TOTALS])


def risk_history(attackers: DataFrame, sessions: DataFrame, auth: DataFrame, commands: DataFrame) -> DataFrame:
    """Risk and its change for each attacker on each day from that of its first session to the last session's.

    A day's scores compare the attackers known by then, so a score may fall while others grow.
    """
    last = sessions.agg(F.to_date(F.max("start_time")).alias("last"))
    order = Window.partitionBy("src_ip").orderBy("day")  # one row per day
    known = daily_changes(attackers, sessions, auth, commands).select(
        "src_ip", "day", *[F.sum(t).over(order).alias(t) for t in TOTALS], F.lead("day").over(order).alias("next"))
    until = F.coalesce(F.date_sub("next", 1), "last")
    daily = known.crossJoin(F.broadcast(last)).where(F.col("day") <= F.col("last")).select(  # one row
        "src_ip", F.explode(F.sequence("day", F.least(until, "last"))).alias("day"), *TOTALS)
    logs = {"opened": F.log1p("opened"), "typed": F.log1p("typed")}
    bounds = daily.groupBy("day").agg(*[f(v).alias(f"{n}_{t}") for t, v in logs.items() for n, f in (("lo", F.min), ("hi", F.max))])

    def scaled(t):
        lo, hi = F.col(f"lo_{t}"), F.col(f"hi_{t}")
        return F.when(hi > lo, (logs[t] - lo) / (hi - lo)).otherwise(0.0)

    rate = F.when(F.col("tries") > 0, F.col("successes") / F.col("tries")).otherwise(0.0)
    scores = daily.join(F.broadcast(bounds), "day").select(  # one row per day
        "day", "src_ip", risk_of(scaled("opened"), scaled("typed"), rate).cast(RISK).alias("risk_score"))
    return scores.withColumn("change", (F.col("risk_score") - F.lag("risk_score").over(order)).cast(RISK))
