"""Geolocation jobs: public-address checks, country ranges, lookup results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake import settings
from threatlake.operators import geo
from threatlake.sources.storage import new_run_dir, write_table
from threatlake.sources.tables import read_table

#: Usernames that a sketch of the most frequent ones follows.
SKETCHED = 100_000


def public_ips(spark: SparkSession, root: str) -> DataFrame:
    return geo.public_ips(read_table(spark, root, "attackers"))


def geo_candidates(spark: SparkSession, root: str) -> DataFrame:
    return geo.geo_candidates(read_table(spark, root, "attackers"))


def normalize_geo(spark: SparkSession, root: str) -> DataFrame:
    return geo.normalize_geo(read_table(spark, root, "geo_lookups"))


def lookup_country(spark: SparkSession, root: str) -> DataFrame:
    return geo.lookup_country(read_table(spark, root, "attackers"),
                              read_table(spark, root, "country_ranges"))


def upsert_geolocation(spark: SparkSession, root: str, as_of=settings.REPORT_AS_OF) -> DataFrame:
    return geo.upsert_geolocation(read_table(spark, root, "attacker_geolocation"),
                                  geo.normalize_geo(read_table(spark, root, "geo_lookups")), as_of)


def apply_geolocation(spark: SparkSession, root: str) -> DataFrame:
    return geo.apply_geolocation(read_table(spark, root, "attackers"),
                                 geo.normalize_geo(read_table(spark, root, "geo_lookups")))


def geolocate(attackers: DataFrame, stored_geo: DataFrame, lookups: DataFrame, as_of):
    """Resolve candidates through lookup results; returns (attackers, geolocation).

    Only public addresses without a country are resolved; failed or absent
    lookups leave them candidates for the next run.
    """
    resolved = geo.resolved_candidates(attackers, geo.normalize_geo(lookups))
    return (geo.apply_geolocation(attackers, resolved),
            geo.upsert_geolocation(stored_geo, resolved, as_of))


def geolocate_attackers(spark: SparkSession, root: str, as_of=settings.REPORT_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """Resolve, store detail rows and updated attackers; returns the updated attackers."""
    attackers, detail = geolocate(read_table(spark, root, "attackers"),
                                  read_table(spark, root, "attacker_geolocation"),
                                  read_table(spark, root, "geo_lookups"), as_of)
    run = new_run_dir(spark, "geolocation", out_dir)
    write_table(detail, run, "attacker_geolocation")
    path = write_table(attackers, run, "attackers")
    return spark.read.parquet(path).select(
        "src_ip", "country", "isp", "cluster_group", "risk_score", "first_seen", "last_seen")


def merge_geolocation_runs(spark: SparkSession, root: str, as_of=settings.LOOKUPS_AS_OF,
                           out_dir: str | None = None) -> DataFrame:
    """Fold all lookup runs into the stored geolocation in one job; returns the merged table.

    The newest successful response wins for each address, also over what is stored. The
    attackers with the winners' country and ISP are written beside it. Both come into a
    fresh run folder, and merging the same runs into them again changes nothing.
    """
    newest = geo.normalize_geo(geo.newest_lookups(read_table(spark, root, "geo_lookup_runs")))
    run = new_run_dir(spark, "geolocation", out_dir)
    write_table(geo.apply_geolocation(read_table(spark, root, "attackers"), newest), run, "attackers")
    merged = geo.upsert_geolocation(read_table(spark, root, "attacker_geolocation"), newest, as_of)
    return spark.read.parquet(write_table(merged, run, "attacker_geolocation"))


def approx_distinct_attackers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct attacking addresses per UTC day of session starts."""
    sessions = read_table(spark, root, "sessions", ["src_ip", "start_time"])
    return sessions.groupBy(F.to_date("start_time").alias("day")).agg(
        F.approx_count_distinct("src_ip", 0.01).cast("bigint").alias("attackers")).orderBy("day")


def approx_top_usernames(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Heavy-hitter usernames over all login attempts.

    Each task keeps a sketch of ``SKETCHED`` usernames and only sketches are shuffled.
    Counts are exact while there are fewer usernames than that, and otherwise off by a
    few attempts in ``SKETCHED``. More candidates than asked for are taken, so that
    equal counts go by name.
    """
    auth = read_table(spark, root, "auth_attempts", ["username"])
    top = auth.agg(F.expr(f"approx_top_k(username, {10 * n}, {SKETCHED})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("username"), F.col("count").alias("attempts")) \
        .orderBy(F.col("attempts").desc(), F.col("username").asc()).limit(n)
