"""Dashboard and API reports as jobs over a folder of stored tables.

Each function reads ``<root>/<table>.parquet`` and returns the report
frame. Clocks and ranges default to the snapshot settings and can be
passed explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatlake import settings
from threatlake.operators import predictions as pr
from threatlake.operators import reports as rp
from threatlake.sources.storage import export_json, new_run_dir
from threatlake.sources.tables import read_table

START, END = settings.REPORT_RANGE


def _t(spark, root, name, columns=None):
    return read_table(spark, root, name, columns)


def attack_logs(spark: SparkSession, root: str) -> DataFrame:
    return rp.attack_logs(_t(spark, root, "auth_attempts"), _t(spark, root, "sessions"),
                          _t(spark, root, "attackers"))


def active_threats(spark: SparkSession, root: str, as_of=settings.REPORT_AS_OF,
                   minutes: int = settings.ACTIVE_WINDOW_MINUTES) -> DataFrame:
    return rp.active_threats(_t(spark, root, "attackers"), _t(spark, root, "sessions"),
                             _t(spark, root, "commands"), as_of, minutes)


def attacks_over_time(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    return rp.attacks_over_time(_t(spark, root, "sessions"), start, end)


def successful_logins(spark: SparkSession, root: str, as_of=settings.REPORT_AS_OF,
                      minutes: int = settings.SUCCESS_WINDOW_MINUTES) -> DataFrame:
    return rp.successful_logins(_t(spark, root, "auth_attempts"), as_of, minutes)


def top_countries(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    return rp.top_countries(_t(spark, root, "sessions"), _t(spark, root, "attackers"), start, end)


def cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    return rp.cluster_summary(_t(spark, root, "attackers"))


def risk_clusters(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    return rp.risk_clusters(_t(spark, root, "attackers"), _t(spark, root, "sessions"), start, end)


def cluster_shares(spark: SparkSession, root: str) -> DataFrame:
    return rp.cluster_shares(_t(spark, root, "attackers"))


def ip_geolocation(spark: SparkSession, root: str) -> DataFrame:
    return rp.ip_geolocation(_t(spark, root, "attackers"), _t(spark, root, "sessions"))


def dashboard_kpis(spark: SparkSession, root: str, as_of=settings.REPORT_AS_OF) -> DataFrame:
    return rp.dashboard_kpis(_t(spark, root, "attackers"), _t(spark, root, "sessions"),
                             _t(spark, root, "commands"), _t(spark, root, "predictions"), as_of)


def list_attackers(spark: SparkSession, root: str, limit: int = settings.ATTACKER_PAGE,
                   offset: int = 0) -> DataFrame:
    return rp.list_attackers(_t(spark, root, "attackers"), limit, offset)


def top_risk_ips(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    return rp.top_risk_ips(_t(spark, root, "attackers"), _t(spark, root, "sessions"), start, end)


def highest_risk(spark: SparkSession, root: str) -> DataFrame:
    return rp.highest_risk(_t(spark, root, "attackers"))


def top_usernames(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    return rp.top_usernames(_t(spark, root, "auth_attempts"), start, end)


def top_credentials(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """The ten most tried username/password pairs in the report range."""
    return rp.top_credentials(_t(spark, root, "auth_attempts"), _t(spark, root, "sessions"),
                              start, end)


def daily_activity(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Sessions, addresses, logins and commands per UTC day of the report range."""
    return rp.daily_activity(_t(spark, root, "sessions"), _t(spark, root, "auth_attempts"),
                             _t(spark, root, "commands"), start, end)


def latest_logins(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    return rp.latest_logins(_t(spark, root, "auth_attempts"), _t(spark, root, "sessions"),
                            _t(spark, root, "attackers"), start, end)


def latest_commands(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    return rp.latest_commands(_t(spark, root, "commands"), _t(spark, root, "sessions"),
                              _t(spark, root, "attackers"), start, end)


def latest_run(spark: SparkSession, root: str) -> DataFrame:
    return pr.latest_run(_t(spark, root, "predictions"))


def latest_predictions(spark: SparkSession, root: str,
                       limit: int = settings.PREDICTION_PAGE) -> DataFrame:
    return pr.latest_predictions(_t(spark, root, "predictions"), limit)


def legacy_predictions(spark: SparkSession, root: str,
                       limit: int = settings.PREDICTION_PAGE) -> DataFrame:
    legacy = _t(spark, root, "predictions",
                ["prediction_id", "hour_target", "predicted_volume", "created_at"])
    return pr.legacy_predictions(legacy, limit)


def next_hour_prediction(spark: SparkSession, root: str, as_of=settings.REPORT_AS_OF) -> DataFrame:
    return pr.next_hour_prediction(_t(spark, root, "predictions"), as_of)


def future_predictions(spark: SparkSession, root: str, as_of=settings.REPORT_AS_OF) -> DataFrame:
    return pr.future_predictions(_t(spark, root, "predictions"), as_of)


def export_report_json(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write all attackers as JSON records and return (src_ip, json) read back from the files."""
    from pyspark.sql import functions as F

    attackers = _t(spark, root, "attackers")
    path = new_run_dir(spark, "export", out_dir) + "/attackers.json"
    export_json(attackers, path)
    text = spark.read.text(path)
    return text.select(F.get_json_object("value", "$.src_ip").alias("src_ip"),
                       F.col("value").alias("json"))
