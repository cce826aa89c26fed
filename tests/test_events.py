"""Ingest of the edge log: parsing, validation, routing and entity tables."""

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.edge_log import edge_frame
from threatlake.operators import entities as en
from threatlake.operators import events as ev
from threatlake.operators import features as ft


def tables(spark):
    lines = edge_frame(spark)
    valid = ev.events_from_lines(lines)
    sessions = en.build_sessions(valid)
    attackers = en.build_attackers(valid)
    logins = en.dedupe_auth(ev.login_events(valid)).withColumn("attempt_id", F.lit(1).cast("bigint"))
    commands = en.dedupe_commands(ev.command_events(valid)).withColumn("cmd_id", F.lit(1).cast("bigint"))
    return lines, valid, sessions, attackers, logins, commands


def test_counts(spark):
    lines, valid, sessions, attackers, logins, commands = tables(spark)
    assert lines.count() == 14
    assert valid.count() == 10
    assert valid.filter("route <> 'other'").count() == 9
    assert attackers.count() == 2
    assert sessions.count() == 2
    assert logins.count() == 3
    assert commands.count() == 3
    counts = {r.category: r.n for r in ev.ingest_counts(lines).collect()}
    assert counts == {"lines": 14, "skipped": 2, "invalid": 2, "connect": 1, "login": 4,
                      "command": 3, "close": 1, "other": 1}


def test_sessions(spark):
    _, _, sessions, _, logins, _ = tables(spark)
    s = {r.session_id: r for r in sessions.collect()}
    assert s["s1"].start_time == dt.datetime(2024, 1, 1, 6, 59, 58)
    assert s["s1"].end_time == dt.datetime(2024, 1, 1, 7, 0, 9)
    assert s["s1"].duration_seconds == 11
    assert s["s2"].start_time == dt.datetime(2024, 1, 1, 9, 30)
    assert s["s2"].end_time is None and s["s2"].duration_seconds is None
    s2_login = logins.filter("session_id = 's2'").collect()
    assert [(r.username, r.password) for r in s2_login] == [("", "")]


def test_unrouted_address_has_no_session_or_features(spark):
    _, _, sessions, attackers, logins, commands = tables(spark)
    assert "203.0.113.9" in {r.src_ip for r in attackers.collect()}
    assert sessions.filter("src_ip = '203.0.113.9'").count() == 0
    feats = ft.features_from_tables(attackers, sessions, logins, commands)
    assert feats.filter("src_ip = '203.0.113.9'").count() == 0


def test_features_both_weightings(spark):
    _, _, sessions, attackers, logins, commands = tables(spark)
    joined = ft.features_from_tables(attackers, sessions, logins, commands, "joined").filter(
        "src_ip = '198.51.100.7'").first()
    assert joined.total_sessions == 2
    assert abs(joined.success_rate - 3 / 7) < 1e-12
    assert joined.total_duration == 66
    assert joined.total_commands == 6
    assert joined.attack_frequency == 0.6667
    assert abs(joined.night_activity_ratio - 6 / 7) < 1e-12
    exact = ft.features_from_tables(attackers, sessions, logins, commands, "exact").filter(
        "src_ip = '198.51.100.7'").first()
    assert (exact.total_sessions, exact.total_duration, exact.total_commands) == (2, 11, 3)
    assert abs(exact.success_rate - 1 / 3) < 1e-12
    assert exact.attack_frequency == 0.6667
    assert exact.night_activity_ratio == 0.5


def line_frame(spark, lines, file_name="trap-01/cowrie.json"):
    rows = [(file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_durations_and_timestamps(spark):
    base = '"eventid":"cowrie.session.closed","src_ip":"203.0.113.5","timestamp":"2024-01-02T00:00:00.5Z"'
    lines = [
        '{"session":"a",' + base + ',"duration":"12.5"}',
        '{"session":"b",' + base + ',"duration":null}',
        '{"session":"c",' + base + '}',
        '{"session":"d",' + base + ',"duration":"soon"}',
        '{"session":"e",' + base + ',"duration":0.5}',
        '{"session":"f",' + base + ',"duration":-2.5}',
        '{"session":"g","eventid":"cowrie.session.closed","src_ip":"203.0.113.5","timestamp":"2024-01-02T00:00:07.999+00:00"}',
        '{"session":"h","eventid":"cowrie.session.closed","src_ip":"203.0.113.5","timestamp":"2024-01-02T00:00:07+00:00"}',
        '{"session":"i","eventid":"cowrie.session.closed","src_ip":"203.0.113.5","timestamp":"2024-01-02T00:00:07"}',
    ]
    closes = {r.session_id: r for r in ev.close_events(ev.events_from_lines(line_frame(spark, lines))).collect()}
    assert closes["a"].duration_seconds == 13
    assert closes["b"].duration_seconds is None
    assert closes["c"].duration_seconds == 0
    assert closes["d"].duration_seconds is None
    assert closes["e"].duration_seconds == 1
    assert closes["f"].duration_seconds == -3
    assert closes["a"].end_time == dt.datetime(2024, 1, 2)
    assert closes["g"].end_time == dt.datetime(2024, 1, 2, 0, 0, 7)
    assert "h" not in closes
    assert closes["i"].end_time == dt.datetime(2024, 1, 2, 0, 0, 7)


def test_late_connect_and_two_closes(spark):
    ip = '"src_ip":"203.0.113.5"'
    lines = [
        '{"eventid":"cowrie.login.failed","session":"x",' + ip + ',"timestamp":"2024-01-02T00:00:05Z","username":"root","password":"a"}',
        '{"eventid":"cowrie.session.closed","session":"x",' + ip + ',"timestamp":"2024-01-02T00:00:20Z","duration":3}',
        '{"eventid":"cowrie.session.connect","session":"x","src_ip":"203.0.113.6","timestamp":"2024-01-02T00:00:01Z"}',
        '{"eventid":"cowrie.session.closed","session":"x",' + ip + ',"timestamp":"2024-01-02T00:00:30Z","duration":9}',
    ]
    s = en.build_sessions(ev.events_from_lines(line_frame(spark, lines))).first()
    assert s.start_time == dt.datetime(2024, 1, 2, 0, 0, 1)
    assert s.src_ip == "203.0.113.6"
    assert (s.end_time, s.duration_seconds) == (dt.datetime(2024, 1, 2, 0, 0, 30), 9)


def test_credentials_are_cut_and_compared_as_text(spark):
    ip = '"src_ip":"203.0.113.5","session":"y","timestamp":"2024-01-02T00:00:05Z"'
    long_name = "u" * 101
    lines = [
        '{"eventid":"cowrie.login.failed",' + ip + ',"username":"root","password":"p"}',
        '{"eventid":"cowrie.login.failed",' + ip + ',"username":"Root","password":"p"}',
        '{"eventid":"cowrie.login.failed",' + ip + ',"username":"root ","password":"p"}',
        '{"eventid":"cowrie.login.failed",' + ip + ',"username":"root","password":"p"}',
        '{"eventid":"cowrie.login.failed",' + ip + ',"username":"' + long_name + '","password":"\\u043f\\u0430\\u0440\\u043e\\u043b\\u044c"}',
    ]
    logins = en.dedupe_auth(ev.login_events(ev.events_from_lines(line_frame(spark, lines)))).collect()
    names = sorted(r.username for r in logins)
    assert names == sorted(["root", "Root", "root ", "u" * 100])
    assert {r.password for r in logins} == {"p", "пароль"}


def test_command_first_full_text_wins(spark):
    prefix = "x" * 255
    ip = '"src_ip":"203.0.113.5","session":"z","timestamp":"2024-01-02T00:00:05Z"'
    lines = [
        '{"eventid":"cowrie.command.input",' + ip + ',"input":"' + prefix + 'FIRST"}',
        '{"eventid":"cowrie.command.input",' + ip + ',"input":"' + prefix + 'SECOND"}',
    ]
    cmds = en.dedupe_commands(ev.command_events(ev.events_from_lines(line_frame(spark, lines)))).collect()
    assert len(cmds) == 1 and cmds[0].input.endswith("FIRST")


def test_rotated_file_order(spark):
    from threatlake.sources.logs import log_line_order

    rows = [("s/cowrie.json", 1, "{}"), ("s/cowrie.json.2", 1, "{}"), ("s/cowrie.json.10", 1, "{}"),
            ("s/cowrie.json.10", 2, ""), ("r/cowrie.json", 1, "{}")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    order = [(r.file_name, r.line_no) for r in log_line_order(lines).orderBy("seq").collect()]
    assert order == [("r/cowrie.json", 1), ("s/cowrie.json.10", 1), ("s/cowrie.json.10", 2),
                     ("s/cowrie.json.2", 1), ("s/cowrie.json", 1)]


def test_read_logs_numbers_lines(spark, scratch):
    import os

    from threatlake.sources.logs import read_logs

    os.makedirs(f"{scratch}/trap-09")
    with open(f"{scratch}/trap-09/cowrie.json.1", "w") as f:
        f.write("\n".join(f'{{"n":{i}}}' for i in range(1, 501)) + "\n")
    lines = read_logs(spark, f"{scratch}/*/cowrie.json*")
    got = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    assert len(got) == 500
    assert got[("trap-09/cowrie.json.1", 123)] == '{"n":123}'
    assert read_logs(spark, f"{scratch}/nothing/*").count() == 0


def test_line_numbers_hold_across_splits_and_join_paths(spark, scratch, monkeypatch):
    import os

    from threatlake.sources import logs

    for sensor, count in (("trap-01", 3000), ("trap-02", 1700)):
        os.makedirs(f"{scratch}/{sensor}")
        with open(f"{scratch}/{sensor}/cowrie.json", "w") as f:
            f.write("\n".join(f'{{"n":{i}}}' for i in range(1, count + 1)) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # many splits per file
    try:
        for limit in (logs.MAX_BROADCAST_SPLITS, 0):  # broadcast, then shuffle join
            monkeypatch.setattr(logs, "MAX_BROADCAST_SPLITS", limit)
            rows = logs.read_logs(spark, f"{scratch}/*/cowrie.json").collect()
            assert len(rows) == 4700
            assert all(r.line == f'{{"n":{r.line_no}}}' for r in rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_counting_lines_parses_each_time_once(spark, capsys):
    counted = ev.events_from_lines(edge_frame(spark), Observation("lines"))
    counted.explain()
    assert capsys.readouterr().out.count("gettimestamp(") == 1
    plain = ev.events_from_lines(edge_frame(spark))
    assert counted.schema == plain.schema
    assert sorted(counted.collect(), key=str) == sorted(plain.collect(), key=str)


def test_position_and_duration_key_take_no_second_parse_or_pattern(spark, capsys):
    close = '"eventid":"cowrie.session.closed","session":"s","src_ip":"1.2.3.4","timestamp":"2024-01-02T00:00:00Z"'
    made_up = [("cowrie.json", '{%s}', 0), ("a/b/cowrie.json", ' {%s,"duration":null}', None),
               ("a/cowrie.json.1", '{%s,"dur\\u0061tion":null}', None), ("a/late", '{%s,"note":"duration"}', 0)]
    rows = [(name, i, line % close) for i, (name, line, _) in enumerate(made_up)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    closes = {r.line_no: r.duration_seconds for r in ev.close_events(ev.events_from_lines(lines)).collect()}
    assert closes == {i: seconds for i, (_, _, seconds) in enumerate(made_up)}
    positions = ev.with_position(lines)
    assert [r.sensor for r in positions.orderBy("line_no").collect()] == ["", "a/b", "a", "a"]
    positions.explain()
    assert "regexp" not in capsys.readouterr().out
