"""Broken keys are set aside, and hourly summaries answer ranges as the sessions would."""

from datetime import datetime

from tests.conftest import data_dir
from threatlake.plans import integrity, rollups
from threatlake.sources.tables import read_table


def test_broken_keys_are_set_aside_once(spark, scratch):
    root, stored = data_dir("sf0.001"), f"{scratch}/stored"
    tables = {n: read_table(spark, root, n) for n in ("attackers", "sessions", "attacker_geolocation", "auth_attempts", "commands")}
    lost = tables["sessions"].groupBy("src_ip").count().orderBy("count", "src_ip").first().src_ip
    again = tables["commands"].orderBy("cmd_id").limit(3).selectExpr("cmd_id + 1000000 AS cmd_id", "session_id", "timestamp", "input")
    for name, table in (tables | {"attackers": tables["attackers"].where(f"src_ip != '{lost}'"),
                                  "commands": tables["commands"].unionByName(again)}).items():
        table.write.parquet(f"{stored}/{name}.parquet")
    found = {r.table_name: r for r in integrity.enforce_keys(spark, stored, scratch).collect()}
    assert found["sessions"].orphans == tables["sessions"].where(f"src_ip = '{lost}'").count() > 0
    assert found["commands"].repeats + found["commands"].orphans >= 3
    assert all(r.total_rows == r.orphans + r.repeats + r.kept_rows for r in found.values())
    run = spark.read.parquet(f"{scratch}/keys/*/sessions.parquet").inputFiles()[0].rsplit("/", 2)[0]
    reasons = spark.read.parquet(f"{run}/quarantine/commands.parquet").groupBy("reason").count().collect()
    assert sum(r["count"] for r in reasons) == found["commands"].repeats + found["commands"].orphans
    second = integrity.enforce_keys(spark, run, scratch).collect()
    assert all(r.orphans == r.repeats == 0 and r.kept_rows == found[r.table_name].kept_rows for r in second)


def test_summaries_answer_any_range_of_hours(spark, scratch):
    root, path = data_dir("sf0.01"), f"{scratch}/attacks.parquet"
    sessions, attackers = read_table(spark, root, "sessions"), read_table(spark, root, "attackers")
    rollups.store_rollups(sessions, attackers, path)
    rows = sessions.toPandas().merge(attackers.toPandas()[["src_ip", "country"]], on="src_ip").fillna({"country": "Unknown"})
    for start, end in ((datetime(2026, 10, 3, 5), datetime(2026, 10, 3, 6)), (datetime(2026, 10, 2), datetime(2026, 10, 19, 23))):
        own = rows[(rows.start_time >= start) & (rows.start_time < end)].groupby("country").src_ip
        found = {r.country: r for r in rollups.attacks_between(spark, path, start, end).collect()}
        assert {c: r.attack_sessions for c, r in found.items()} == own.size().to_dict()
        assert all(abs(found[c].attacker_ips - n) <= max(1, 0.05 * n) for c, n in own.nunique().items())
    rollups.store_rollups(sessions.where("date(start_time) = '2026-10-05'").limit(1), attackers, path)
    days = {r.day.day: r.n for r in rollups.read_days(spark, path).groupBy("day").agg(
        rollups.F.sum("attack_sessions").alias("n")).collect()}
    expected = rows.groupby(rows.start_time.dt.day).size().to_dict()
    assert days == expected | {5: 1}
