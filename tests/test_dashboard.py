"""The dashboard's panels equal the single reports, whatever lies in days that they don't need."""

import glob
import json
from datetime import datetime

from tests.conftest import data_dir
from threatlake.plans import dashboard, ingest, reporting
from threatlake.sources.tables import read_table

START, END = "2026-10-20 23:00:00", "2026-10-21 00:00:00"


def plain(value):
    if isinstance(value, datetime):
        return value.isoformat()
    return value if value is None or isinstance(value, (int, str)) else float(value)


def test_panels_equal_the_reports_of_their_range(spark, scratch):
    root = data_dir("sf0.01")
    records = dashboard.refresh_dashboard(spark, root, out_dir=scratch).collect()
    for name in ("attacks_over_time", "top_risk_ips", "top_usernames", "top_countries", "latest_logins", "latest_commands",
                 "risk_clusters", "successful_logins", "next_hour_prediction", "future_predictions"):
        report = getattr(reporting, name)
        ranged = "start" in report.__code__.co_varnames
        expected = [{c: plain(v) for c, v in r.asDict().items()}
                    for r in (report(spark, root, start=START, end=END) if ranged else report(spark, root)).collect()]
        found = sorted((r.position, r.record) for r in records if r.panel == name)
        assert [p for p, _ in found] == list(range(1, len(expected) + 1))
        assert [json.loads(text) for _, text in found] == expected, name
        files = glob.glob(f"{scratch}/dashboard/*/panels/panel={name}/*.txt")
        assert [line for f in files for line in open(f, encoding="utf-8").read().splitlines()] == [t for _, t in found]


def test_days_outside_the_range_stay_closed(spark, scratch):
    root, days = data_dir("sf0.01"), f"{scratch}/days"
    ingest.store_by_day(spark, root, days)
    expected = dashboard.refresh_dashboard(spark, root, days_dir=days, out_dir=scratch).collect()
    for name in ("auth_attempts", "commands"):
        for file in glob.glob(f"{days}/{name}.parquet/day=2026-10-1*/*/*.parquet"):
            with open(file, "wb") as broken:  # made up for the test: reading this file would fail
                broken.write(b"not a table")
            with open(file.replace("/part-", "/.part-") + ".crc", "wb") as checksum:
                checksum.write(b"")
    again = dashboard.refresh_dashboard(spark, root, days_dir=days, out_dir=scratch).collect()
    assert sorted(again) == sorted(expected)


def test_sessions_are_found_on_any_day(spark, scratch):
    root, days = data_dir("sf0.001"), f"{scratch}/days"
    ingest.store_by_day(spark, root, days)
    sessions = read_table(spark, root, "sessions")
    wanted = sessions.orderBy("start_time").limit(3).unionByName(sessions.orderBy(sessions.start_time.desc()).limit(3))
    unknown = spark.createDataFrame([("no such session",)], "session_id string")
    ids = wanted.select("session_id").unionByName(unknown)
    found = dashboard.find_sessions(spark, f"{days}/sessions.parquet", ids, "2026-10-10")
    assert {r.session_id for r in found.collect()} == {r.session_id for r in wanted.collect()}
    assert found.count() == 6
