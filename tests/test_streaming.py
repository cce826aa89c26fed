"""The streaming ingest equals the batch builders for any batch split and restart."""

import datetime as dt
import os
import time

import pytest

from tests.edge_log import EDGE_LINES
from threatlake.operators import entities as en
from threatlake.operators import events as ev
from threatlake.plans.ingest import backfill
from threatlake.streaming import ingest as st

EXTRA = [
    # Made-up late lines for a second delivery: a connect that moves s2's start
    # earlier and a close for s2, plus a replay of a login already delivered.
    '{"eventid":"cowrie.session.connect","session":"s2","src_ip":"198.51.100.7","timestamp":"2024-01-01T09:00:00Z"}',
    '{"eventid":"cowrie.session.closed","session":"s2","src_ip":"198.51.100.7","timestamp":"2024-01-01T09:40:00Z","duration":"600"}',
    EDGE_LINES[3],
]


def write_part(spark, folder, name, file_name, lines, start=1):
    rows = [(file_name, start + i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").coalesce(1) \
        .write.parquet(os.path.join(folder, name))


def batch_result(spark, parts):
    rows = [(f, start + i, line) for f, start, lines in parts for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    valid = ev.events_from_lines(lines)
    return valid, en.build_sessions(valid), en.dedupe_auth(ev.login_events(valid))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_with_restart(spark, scratch):
    src, state = f"{scratch}/in", f"{scratch}/state"
    os.makedirs(src)
    first = [("trap-01/cowrie.json.1", 1, EDGE_LINES[:7]), ("trap-01/cowrie.json", 1, EDGE_LINES[7:])]
    for i, (f, start, lines) in enumerate(first):
        write_part(spark, src, f"part{i}", f, lines, start)
    st.run_until_caught_up(spark, src, state, max_files_per_trigger=1)
    _, sessions1, _ = batch_result(spark, first)
    assert rows(st.current_sessions(spark, state)) == rows(sessions1)

    # New files arrive; the restarted stream resumes from its checkpoint.
    write_part(spark, src, "part2", "trap-02/cowrie.json", EXTRA)
    st.run_until_caught_up(spark, src, state, max_files_per_trigger=1)
    all_parts = first + [("trap-02/cowrie.json", 1, EXTRA)]
    valid, sessions, logins = batch_result(spark, all_parts)
    assert rows(st.current_sessions(spark, state)) == rows(sessions)
    assert rows(st.current_logins(spark, state)) == rows(logins)
    s2 = [r for r in st.current_sessions(spark, state).collect() if r.session_id == "s2"][0]
    assert s2.duration_seconds == 600 and s2.start_time.hour == 9 and s2.start_time.minute == 0
    counts = {r.category: r.n for r in st.current_counts(spark, state).collect()}
    assert counts["skipped"] == 2 and counts["lines"] == len(EDGE_LINES) + len(EXTRA)

    # The published tables are those that a backfill of the same lines writes.
    ranges = spark.createDataFrame([("198.51.100.0/24", "Norway")], "network string, country string")
    lines = spark.createDataFrame([(f, start + i, line) for f, start, part in all_parts
                                   for i, line in enumerate(part)],
                                  "file_name string, line_no bigint, line string")
    published = st.publish_tables(spark, state, f"{scratch}/published", ranges)
    expected = backfill(spark, lines, ranges, f"{scratch}/backfill")
    assert sorted(published) == ["attackers", "auth_attempts", "commands", "sessions"]
    for name, path in published.items():
        found, built = spark.read.parquet(path), spark.read.parquet(expected[name])
        assert found.schema == built.schema
        assert sorted(found.collect(), key=str) == sorted(built.collect(), key=str)


def test_a_batch_that_runs_again_changes_nothing(spark, scratch):
    src, state = f"{scratch}/in", f"{scratch}/state"
    write_part(spark, src, "a", "trap-01/cowrie.json.1", EDGE_LINES[:7])
    write_part(spark, src, "b", "trap-01/cowrie.json", EDGE_LINES[7:])
    st.run_until_caught_up(spark, src, state, max_files_per_trigger=1)
    tables = (st.current_sessions, st.current_logins, st.current_commands, st.current_counts)
    once = [rows(table(spark, state)) for table in tables]
    for name in ("1", ".1.crc"):  # as if the stream had failed before its last batch was noted as done
        os.remove(f"{state}/commits/{name}")
    st.run_until_caught_up(spark, src, state, max_files_per_trigger=1)
    assert [rows(table(spark, state)) for table in tables] == once
    assert once[0] == rows(batch_result(spark, [("trap-01/cowrie.json.1", 1, EDGE_LINES[:7]),
                                                ("trap-01/cowrie.json", 1, EDGE_LINES[7:])])[1])


def test_state_grows_with_entities_not_with_batches(spark, scratch):
    src, state = f"{scratch}/in", f"{scratch}/state"
    assert st.current_sessions(spark, state).count() == 0
    sizes = []
    for k in range(3):
        write_part(spark, src, f"part{k}", "trap-01/cowrie.json", EDGE_LINES)
        st.run_until_caught_up(spark, src, state)
        sizes.append(spark.read.format("statestore").load(state).count())
    assert len(set(sizes)) == 1


def test_state_is_kept_on_disk_and_counts_every_line_once(spark, scratch):
    src, state = f"{scratch}/in", f"{scratch}/state"
    write_part(spark, src, "part", "trap-01/cowrie.json", EDGE_LINES)
    st.run_until_caught_up(spark, src, state)
    with open(f"{state}/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    # A line is a row for each entity it tells of; only lines that no entity stands for add a count.
    lines = spark.createDataFrame([("trap-01/cowrie.json", i, x) for i, x in enumerate(EDGE_LINES, 1)],
                                  "file_name string, line_no bigint, line string")
    expected = {r.category: r.n for r in ev.ingest_counts(lines).collect()}
    assert {r.category: r.n for r in st.current_counts(spark, state).collect()} == expected
    rows = {r.kind: r["count"] for r in st.facts(lines).groupBy("kind").count().collect()}
    assert rows["count"] == expected["skipped"] + expected["invalid"] + expected["close"]


def test_parts_of_the_state_follow_the_cores_not_the_shuffle_partitions(spark, scratch):
    src, state, name = f"{scratch}/in", f"{scratch}/state", "spark.sql.shuffle.partitions"
    write_part(spark, src, "part", "trap-01/cowrie.json", EDGE_LINES)
    was = spark.conf.get(name)
    spark.conf.set(name, 60)
    try:
        st.run_until_caught_up(spark, src, state)
        assert spark.conf.get(name) == "60"
    finally:
        spark.conf.set(name, was)
    parts = [part for part in os.listdir(f"{state}/state/0") if part.isdigit()]
    assert len(parts) == max(st.STATE_PARTS, 2 * spark.sparkContext.defaultParallelism)
    assert rows(st.current_sessions(spark, state)) == rows(batch_result(spark, [("trap-01/cowrie.json", 1, EDGE_LINES)])[1])


def test_late_closes_reach_stored_sessions(spark, scratch):
    src, state = f"{scratch}/in", f"{scratch}/state"
    schema = "session_id string, src_ip string, start_time timestamp, end_time timestamp, duration_seconds int"
    start = dt.datetime(2024, 1, 1, 8)
    stored = spark.createDataFrame([("s2", "9.9.9.9", start, None, None), ("old", "9.9.9.9", start, start, 5)], schema)

    def close(second, duration):  # made up for the test
        return ('{"eventid":"cowrie.session.closed","session":"s2","src_ip":"198.51.100.7",'
                f'"timestamp":"2024-01-01T09:40:{second:02}Z","duration":{duration}}}')

    parts = [("trap-02/cowrie.json", 1, [close(9, 60)]), ("trap-01/late.json.1", 1, [close(9, 70), close(3, 80)]),
             ("trap-01/late.json.2", 1, ["{", close(0, 90)])]
    for k, (name, first, lines) in enumerate(parts):
        write_part(spark, src, f"part{k}", name, lines, first)
        st.run_until_caught_up(spark, src, state)
    found = st.current_sessions(spark, state, stored)
    closed = {r.session_id: (r.src_ip, r.start_time, r.duration_seconds) for r in found.collect()}
    assert closed == {"s2": ("9.9.9.9", start, 70), "old": ("9.9.9.9", start, 5)}
    lines = spark.createDataFrame([(n, first + i, x) for n, first, own in parts for i, x in enumerate(own)],
                                  "file_name string, line_no bigint, line string")
    st.check_sessions(found, stored, lines)
    with pytest.raises(ValueError, match="2 session rows differ"):
        st.check_sessions(found, stored, lines.where("file_name not like '%late%'"))


def test_raw_log_files_become_numbered_lines(spark, scratch):
    os.makedirs(f"{scratch}/logs/trap-01")
    with open(f"{scratch}/logs/trap-01/cowrie.json", "w") as out:
        out.write("\n".join(EDGE_LINES))
    st.number_log_files(spark, f"{scratch}/logs", f"{scratch}/lines", f"{scratch}/numbered")
    st.run_until_caught_up(spark, f"{scratch}/lines", f"{scratch}/state")
    expected = batch_result(spark, [("trap-01/cowrie.json", 1, EDGE_LINES)])[1]
    assert rows(st.current_sessions(spark, f"{scratch}/state")) == rows(expected)


def test_since_skips_files_written_before_it(spark, scratch):
    src, state = f"{scratch}/in", f"{scratch}/state"
    os.makedirs(src)
    write_part(spark, src, "old", "trap-01/cowrie.json.1", EDGE_LINES[:7])
    write_part(spark, src, "new", "trap-01/cowrie.json", EDGE_LINES[7:])
    # Age every file of the older part by a day; the cut is an hour ago.
    day_ago = time.time() - 86400
    for root, _, files in os.walk(os.path.join(src, "old")):
        for f in files:
            os.utime(os.path.join(root, f), (day_ago, day_ago))
    cut = dt.datetime.fromtimestamp(time.time() - 3600, dt.timezone.utc)
    st.run_until_caught_up(spark, src, state, since=cut.strftime("%Y-%m-%d %H:%M:%S"))
    _, sessions, _ = batch_result(spark, [("trap-01/cowrie.json", 1, EDGE_LINES[7:])])
    _, everything, _ = batch_result(spark, [("trap-01/cowrie.json.1", 1, EDGE_LINES[:7]),
                                            ("trap-01/cowrie.json", 1, EDGE_LINES[7:])])
    assert rows(sessions) != rows(everything)
    assert rows(st.current_sessions(spark, state)) == rows(sessions)
