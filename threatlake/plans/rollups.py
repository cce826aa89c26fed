"""Hourly summaries of attacks per country, which answer any time range without the sessions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake import settings
from threatlake.functions.timefmt import ts_literal
from threatlake.operators.reports import country_or_unknown
from threatlake.sources.storage import new_run_dir, read_days, store_days
from threatlake.sources.tables import read_table

#: Binary logarithm of a sketch's size; estimates are then about 0.8 percent off.
SKETCH_BITS = 14
RANGES = {"1 hour": 1, "6 hours": 6, "24 hours": 24, "7 days": 7 * 24, "30 days": 30 * 24}


def store_rollups(sessions: DataFrame, attackers: DataFrame, path: str) -> None:
    """Summarise sessions by UTC hour and country and store the summaries by day.

    A summary has the exact number of sessions and a sketch of their addresses, which can be
    merged with others. Days that ``sessions`` has no rows of keep their summaries; a day that it
    has rows of must be there in full.
    """
    located = sessions.select("src_ip", "start_time").join(attackers.select("src_ip", "country"), "src_ip")
    hourly = located.groupBy(F.date_trunc("hour", "start_time").alias("hour"), country_or_unknown().alias("country")).agg(
        F.count(F.lit(1)).alias("attack_sessions"), F.hll_sketch_agg("src_ip", SKETCH_BITS).alias("addresses"))
    store_days(hourly, path, "hour")


def attacks_between(spark: SparkSession, path: str, start: datetime, end: datetime) -> DataFrame:
    """Sessions and distinct addresses per country from ``start`` up to ``end``, both whole UTC hours.

    Opens only the summaries of the days in between.
    """
    days = read_days(spark, path, f"{start:%Y-%m-%d}", f"{end:%Y-%m-%d}")
    return days.where((F.col("hour") >= ts_literal(start)) & (F.col("hour") < ts_literal(end))).groupBy("country").agg(
        F.sum("attack_sessions").alias("attack_sessions"),
        F.hll_sketch_estimate(F.hll_union_agg("addresses")).alias("attacker_ips"))


def range_rollups(spark: SparkSession, root: str, as_of: str = settings.REPORT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Attacks per country for the dashboard's usual ranges before ``as_of``, from stored summaries alone."""
    path = f"{new_run_dir(spark, 'rollups', out_dir)}/attacks.parquet"
    store_rollups(read_table(spark, root, "sessions"), read_table(spark, root, "attackers"), path)
    end = datetime.fromisoformat(as_of)
    answers = [attacks_between(spark, path, end - timedelta(hours=hours), end).select(F.lit(name).alias("time_range"), "*")
               for name, hours in RANGES.items()]
    result = answers[0]
    for answer in answers[1:]:
        result = result.unionByName(answer)
    return result
