"""Jobs that write, against what a second run or plain code expects."""

import json
import re

import numpy as np
import pytest

from tests.conftest import data_dir
from threatlake.operators import events as ev
from threatlake.operators import features as ft
from threatlake.operators import predictions as pr
from threatlake.plans import forecasting, geolocation, ingest, investigation, refresh, reporting
from threatlake.schemas import LINES
from threatlake.sources.storage import read_days, store_days
from threatlake.sources.tables import read_table
from threatlake.streaming import ingest as st


def test_two_forecast_runs_share_one_table(spark, scratch):
    root = data_dir("sf0.001")
    stored = {r.prediction_id for r in read_table(spark, root, "predictions").collect()}
    first = forecasting.append_forecast_run(spark, root, out_dir=scratch).collect()
    second = forecasting.forecast_hourly(spark, root, out_dir=scratch).collect()
    ids = [r.prediction_id for r in [*first, *second]]
    assert sorted(ids) == list(range(max(stored) + 1, max(stored) + 49))
    assert min(r.prediction_id for r in second) > max(r.prediction_id for r in first)
    assert spark.read.parquet(f"{scratch}/predictions.parquet").count() == len(stored) + 48


def test_line_must_hold_one_object_and_nothing_else(spark):
    good = ['{"eventid":"x"}', ' {"eventid":"x"} ']
    # Deliberately broken lines, made up for the test.
    bad = ['{"eventid":"x"}{"eventid":"y"}', '{"eventid":"x"} junk}', '{"eventid":"x"},{}', "[]", "null", "42", "", '{"a":']
    frame = spark.createDataFrame([("f", i, x) for i, x in enumerate(good + bad)], "file_name string, line_no bigint, line string")
    assert {r.line_no for r in ev.parse_events(frame).collect()} == {0, 1}


def test_quantiles_of_a_column_that_is_mostly_one_value(spark):
    values = [5.0] * 900 + [float(x) for x in range(100)]
    frame = spark.createDataFrame([(v,) for v in values], "x double")
    for q in (0.05, 0.5, 0.99):
        assert ft.exact_quantiles(frame, ["x"], q)["x"] == pytest.approx(np.quantile(values, q))


def test_stream_that_runs_out_of_time_is_an_error(spark, scratch):
    read_table(spark, data_dir("sf0.001"), "honeypot_lines").repartition(8).write.parquet(f"{scratch}/in")
    with pytest.raises(TimeoutError):
        st.run_until_caught_up(spark, f"{scratch}/in", f"{scratch}/state",
                               max_files_per_trigger=1, timeout_s=1)


def test_top_usernames_are_the_most_tried(spark):
    root = data_dir("sf0.001")
    counts = read_table(spark, root, "auth_attempts").toPandas().groupby("username").size()
    expected = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:10]
    assert [tuple(r) for r in geolocation.approx_top_usernames(spark, root).collect()] == expected


def test_break_ins_match_plain_code(spark):
    root = data_dir("sf0.001")
    tries, sessions, commands = (read_table(spark, root, t).toPandas() for t in ("auth_attempts", "sessions", "commands"))
    tries, commands = (t.merge(sessions[["session_id", "src_ip"]], on="session_id") for t in (tries, commands))
    found = {r.src_ip: r for r in investigation.break_ins(spark, root).collect()}
    assert set(found) == set(tries[tries.is_success].src_ip)
    for address, own in tries.groupby("src_ip"):
        if address in found:
            row, entered = found[address], own[own.is_success].timestamp.min()
            assert row.break_in == entered and row.first_attempt == own.timestamp.min()
            assert row.failed_before == (~own.is_success & (own.timestamp < entered)).sum()
            assert row.usernames_tried == own[own.timestamp <= entered].username.nunique()
            assert row.commands_after == ((commands.src_ip == address) & (commands.timestamp >= entered)).sum()


def test_malware_sources_match_plain_code(spark):
    root = data_dir("sf0.001")
    hosts = {}
    for r in read_table(spark, root, "honeypot_lines").collect():
        if "file_download" in r.line and r.line.endswith("}"):
            event = json.loads(r.line)
            url, time = event.get("url") or "", (event.get("timestamp") or "").split(".")[0].replace("Z", "")
            if event.get("src_ip") and event.get("session") and re.fullmatch(r"[0-9-]{10}T[0-9:]{8}", time) \
                    and url.lower().startswith(("http://", "https://")):
                own = hosts.setdefault(url.split("/")[2].split(":")[0].lower(), set())
                own.add((event["session"], event["src_ip"], time, url, event.get("shasum")))
    found = {r.host: (r.downloads, r.addresses, r.urls) for r in investigation.malware_sources(spark, root).collect()}
    assert found == {h: (len(own), len({d[1] for d in own}), len({d[3] for d in own})) for h, own in hosts.items()}


def test_download_events_count_however_their_name_is_written(spark, scratch):
    event = {"eventid": "cowrie.session.file_download", "session": "s", "src_ip": "1.2.3.4",
             "timestamp": "2026-10-20T00:00:00Z", "url": "http://files.example/x", "shasum": "ab"}
    line = json.dumps(event).replace("file_download", "file\\u005fdownload")
    spark.createDataFrame([("a/cowrie.json", 1, line)], LINES).write.parquet(f"{scratch}/honeypot_lines.parquet")
    assert [r.host for r in investigation.malware_sources(spark, scratch).collect()] == ["files.example"]


def test_second_merge_adds_nothing(spark, scratch):
    root = data_dir("sf0.001")
    stored, lines = ingest.stored_entities(spark, root), read_table(spark, root, "honeypot_lines")
    first = ingest.merge_logs(spark, lines, stored, f"{scratch}/1")
    merged = ingest.merged_tables(spark, stored, first)
    assert spark.read.parquet(first["new_auth_attempts"]).count() > 0
    second = ingest.merge_logs(spark, lines, merged, f"{scratch}/2")
    assert all(spark.read.parquet(second[f"new_{t}"]).isEmpty() for t in ("auth_attempts", "commands"))
    for name in ("attackers", "sessions"):
        again = spark.read.parquet(second[name])
        assert again.exceptAll(merged[name]).isEmpty() and merged[name].exceptAll(again).isEmpty()
    for name, key in (("auth_attempts", "attempt_id"), ("commands", "cmd_id")):
        assert merged[name].select(key).distinct().count() == merged[name].count()


def test_lines_are_counted_while_they_are_staged(spark, scratch):
    lines = read_table(spark, data_dir("sf0.001"), "honeypot_lines")
    paths = ingest.backfill(spark, lines, None, scratch)
    assert set(spark.read.parquet(paths["ingest_counts"]).collect()) == set(ev.ingest_counts(lines).collect())


def test_storing_a_day_again_replaces_that_day_only(spark, scratch):
    def rows(*values):
        return spark.createDataFrame(list(values), "at string, x int").selectExpr("cast(at as timestamp) at", "x")

    path = f"{scratch}/t.parquet"
    store_days(rows(("2026-10-01 01:00:00", 1), ("2026-10-01 23:59:59", 1), ("2026-10-02 00:00:00", 2), (None, 9)), path, "at")
    store_days(rows(("2026-10-02 05:00:00", 3), ("2026-10-02 05:00:00", 3)), path, "at")
    assert sorted(r.x for r in read_days(spark, path).collect()) == [1, 1, 3, 3, 9]
    part = read_days(spark, path, "2026-10-02", "2026-10-05")
    assert [r.x for r in part.collect()] == [3, 3]
    assert all("day=2026-10-02/version=2" in f for f in part.inputFiles())
    assert read_days(spark, path, "2027-01-01").isEmpty()


def test_one_reader_serves_both_prediction_layouts(spark):
    table = read_table(spark, data_dir("sf0.001"), "predictions")
    served = pr.read_predictions(table, 30).collect()
    assert [r.position for r in served] == list(range(1, 25)) == [r.horizon_hours for r in served]
    assert len({r.forecast_run_id for r in served}) == 1
    legacy = pr.read_predictions(table.select("prediction_id", "hour_target", "predicted_volume", "created_at"), 5)
    expected = sorted(((r.hour_target, r.prediction_id) for r in table.collect()), reverse=True)[:5]
    assert [(r.target_time, r.prediction_id) for r in legacy.orderBy("position").collect()] == expected
    assert legacy.columns == list(served[0].asDict()) and legacy.where("note is not null").isEmpty()


def test_daily_refresh_agrees_with_its_parts(spark, scratch):
    root = data_dir("sf0.001")
    found = {r.src_ip: r for r in refresh.daily_refresh(spark, root, out_dir=scratch).collect()}
    seen = {r.src_ip: (r.first_seen, r.last_seen) for r in ingest.attacker_last_seen(spark, root).collect()}
    assert {k: (r.first_seen, r.last_seen) for k, r in found.items()} == seen
    stored = {r.src_ip: r for r in geolocation.geolocate_attackers(spark, root).collect()}
    assert all((found[k].country, found[k].isp) == (r.country, r.isp) for k, r in stored.items())
    groups = {r.cluster_group for r in stored.values()} - {None, -1}
    assert {r.cluster_group for r in found.values()} - {None, -1} <= groups
    run = spark.read.parquet(f"{scratch}/refresh/*/predictions.parquet").where("created_at = timestamp'2026-10-31'")
    assert run.count() == 24


def test_no_timestamp_stops_a_merge(spark, scratch):
    years = ["0000", "+10000", "-0001", "0001", "9999", "10000", "2026"]
    lines = [json.dumps({"eventid": "cowrie.login.failed", "session": f"s{k}", "src_ip": "1.2.3.4",
                         "timestamp": f"{year}-01-01T00:00:00Z"}) for k, year in enumerate(years)]
    frame = spark.createDataFrame([("a/cowrie.json", k, x) for k, x in enumerate(lines)], LINES)
    merged = ingest.merge_logs(spark, frame, ingest.stored_entities(spark, data_dir("sf0.001")), scratch)
    new = spark.read.parquet(merged["new_auth_attempts"])
    assert {r.session_id for r in new.select("session_id").collect()} == {"s3", "s4", "s6"}
    for batch in range(2):
        frame.write.mode("append").parquet(f"{scratch}/in")
        st.run_until_caught_up(spark, f"{scratch}/in", f"{scratch}/state")
    assert st.current_logins(spark, f"{scratch}/state").count() == 3


def test_a_line_is_parsed_once(spark):
    frame = spark.createDataFrame([], LINES)
    plan = ev.decode_lines(frame)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1 and "json_array_length" not in plan


def test_recent_activity_reads_recent_commands(spark):
    for report in (reporting.active_threats, reporting.dashboard_kpis):
        plan = report(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.splitlines() if "FileScan" in line and "commands.parquet" in line]
        assert scans and all("Than" in line.split("PushedFilters")[1] for line in scans)


def test_first_model_is_fitted_and_then_kept(spark, scratch):
    root = data_dir("sf0.001")
    names = ("sessions", "auth_attempts", "commands", "attacker_geolocation", "geo_lookups", "predictions")
    next_day = f"{scratch}/next"
    for folder in (scratch, next_day):
        for name in names:
            read_table(spark, root, name).write.parquet(f"{folder}/{name}.parquet")
        spark.createDataFrame([], LINES).write.parquet(f"{folder}/honeypot_lines.parquet")
    read_table(spark, root, "attackers").selectExpr(
        "src_ip", "country", "isp", "-1 AS cluster_group", "risk_score", "first_seen", "last_seen"
    ).write.parquet(f"{scratch}/attackers.parquet")
    first = refresh.daily_refresh(spark, scratch).where("cluster_group >= 0")
    groups = {r.src_ip: r.cluster_group for r in first.collect()}
    assert len(groups) > 70 and len(set(groups.values())) in (3, 4, 5)
    first.write.parquet(f"{next_day}/attackers.parquet")
    again = {r.src_ip: r.cluster_group for r in refresh.daily_refresh(spark, next_day).collect()}
    assert sum(again[k] == g for k, g in groups.items()) > 0.95 * len(groups)


def test_first_refresh_needs_only_log_lines_and_repeats_itself(spark, scratch):
    root = data_dir("sf0.001")
    model = f"{scratch}/model"
    first = refresh.first_refresh(spark, root, out_dir=scratch, model_dir=model)
    second = refresh.first_refresh(spark, root, out_dir=scratch, model_dir=model)
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()
    assert first.where("cluster_group >= 0").select("cluster_group").distinct().count() in (3, 4, 5)
    assert first.drop("risk_score", "cluster_group").exceptAll(
        ingest.build_attackers(spark, root).drop("risk_score", "cluster_group")).isEmpty()
    assert spark.read.parquet(f"{scratch}/first/*/predictions.parquet").count() == 48
