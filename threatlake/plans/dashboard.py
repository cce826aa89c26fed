"""The dashboard's panels for the last hour, from tables stored by day."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatlake import settings
from threatlake.operators import predictions as pr
from threatlake.operators import reports as rp
from threatlake.plans import ingest
from threatlake.session import ensure_checkpoint_dir
from threatlake.sources.storage import new_run_dir, read_days, stored_days, write_table
from threatlake.sources.tables import read_table


def find_sessions(spark: SparkSession, path: str, wanted: DataFrame, day: str) -> DataFrame:
    """Stored sessions with an id in ``wanted``, looked for from ``day`` backwards, then after it.

    Events mostly belong to sessions of their own day or the one before. Each step opens twice as
    many days as the last, and the search ends once every id is found. An id without a stored
    session leaves no day unopened.
    """
    ensure_checkpoint_dir(spark)
    days = stored_days(spark, path)
    missing = wanted.select("session_id").distinct().checkpoint()
    found = read_days(spark, path).where(F.lit(False))
    for side in ([d for d in reversed(days) if d <= day], [d for d in days if d > day]):
        opened, step = 0, 2
        while opened < len(side) and not missing.isEmpty():
            part = side[opened:opened + step]
            hits = read_days(spark, path, min(part), max(part)).join(missing, "session_id", "left_semi").checkpoint()
            found, missing = found.unionByName(hits), missing.join(hits, "session_id", "left_anti").checkpoint()
            opened, step = opened + step, 2 * step
    return found


def panels(spark: SparkSession, days_dir: str, attackers: DataFrame, predictions: DataFrame,
           start: datetime, end: datetime) -> dict[str, DataFrame]:
    """The ten panels for the time from ``start`` to ``end``, both inclusive, by name."""
    first, last = f"{start:%Y-%m-%d}", f"{end:%Y-%m-%d}"
    sessions, auth, commands = (read_days(spark, f"{days_dir}/{name}.parquet", first, last) for name in ingest.EVENT_TIMES)
    # Successful logins have a range of their own, which is open at its end.
    minutes = settings.SUCCESS_WINDOW_MINUTES
    recent = read_days(spark, f"{days_dir}/auth_attempts.parquet", f"{end - timedelta(minutes=minutes):%Y-%m-%d}")
    events = [df.where(rp.in_range(F.col("timestamp"), start, end)).select("session_id") for df in (auth, commands)]
    named = find_sessions(spark, f"{days_dir}/sessions.parquet", events[0].unionByName(events[1]), last)
    return {
        "attacks_over_time": rp.attacks_over_time(sessions, start, end),
        "top_risk_ips": rp.top_risk_ips(attackers, sessions, start, end),
        "top_usernames": rp.top_usernames(auth, start, end),
        "successful_logins": rp.successful_logins(recent, end, minutes),
        "top_countries": rp.top_countries(sessions, attackers, start, end),
        "latest_logins": rp.latest_logins(auth, named, attackers, start, end),
        "latest_commands": rp.latest_commands(commands, named, attackers, start, end),
        "risk_clusters": rp.risk_clusters(attackers, sessions, start, end),
        "next_hour_prediction": pr.next_hour_prediction(predictions, end),
        "future_predictions": pr.future_predictions(predictions, end),
    }


def json_records(panel: DataFrame, name: str) -> DataFrame:
    """The rows of an ordered panel, which are few, as JSON text with their position from 1."""
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss"}
    rows = panel.select(F.monotonically_increasing_id().alias("at"), F.to_json(F.struct(*panel.columns), options).alias("record"))
    return rows.select(F.lit(name).alias("panel"),
                       F.row_number().over(Window.partitionBy(F.lit(name)).orderBy("at")).alias("position"), "record")


def refresh_dashboard(spark: SparkSession, root: str, as_of: str = settings.REPORT_AS_OF, hours: int = 1,
                      days_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write all panels for the last ``hours`` as JSON lines, a folder for each, and return the records.

    ``days_dir`` holds sessions, logins and commands stored by day; without it they are stored
    so first, in the run's folder. Of these tables, only days that the range needs are opened.
    """
    run = new_run_dir(spark, "dashboard", out_dir)
    if days_dir is None:
        days_dir = f"{run}/days"
        ingest.store_by_day(spark, root, days_dir)
    end = datetime.fromisoformat(as_of)
    found = panels(spark, days_dir, read_table(spark, root, "attackers"), read_table(spark, root, "predictions"),
                   end - timedelta(hours=hours), end)
    records = None
    for name, panel in found.items():
        rows = json_records(panel, name)
        records = rows if records is None else records.unionByName(rows)
    written = spark.read.parquet(write_table(records, run, "records"))
    (written.repartition("panel").sortWithinPartitions("panel", "position").select("panel", "record")
     .write.partitionBy("panel").text(f"{run}/panels"))
    return written
