"""Ingest jobs over stored log lines: each reads ``<root>/<table>.parquet``.

The backfill builds every entity table from scratch; the merge folds the
on-disk log files into stored tables. Both write into a fresh run folder
and never rewrite what they read, so a rerun adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from threatlake.functions import ipaddr
from threatlake.operators import entities as en
from threatlake.operators import events as ev
from threatlake.sources.logs import log_line_order as _line_order
from threatlake.sources.storage import new_run_dir, read_days, store_days, write_table
from threatlake.sources.tables import read_table, table_path


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "honeypot_lines")


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return ev.events_from_lines(_lines(spark, root))


def parse_events(spark: SparkSession, root: str) -> DataFrame:
    """Decoded JSON-object lines with their fields as text."""
    return ev.parse_events(_lines(spark, root)).drop("has_duration")


def valid_events(spark: SparkSession, root: str) -> DataFrame:
    """Events with all required fields and a parsable timestamp."""
    return _valid(spark, root).select("file_name", "line_no", "eventid", "session", "src_ip", "ts")


def event_time(spark: SparkSession, root: str) -> DataFrame:
    """Raw timestamp text and parsed whole-second time of every decoded event."""
    return ev.event_times(_lines(spark, root))


def route_events(spark: SparkSession, root: str) -> DataFrame:
    return ev.route_events(_valid(spark, root))


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    return ev.ingest_counts(_lines(spark, root))


def login_events(spark: SparkSession, root: str) -> DataFrame:
    return ev.login_events(_valid(spark, root))


def command_events(spark: SparkSession, root: str) -> DataFrame:
    return ev.command_events(_valid(spark, root))


def close_events(spark: SparkSession, root: str) -> DataFrame:
    return ev.close_events(_valid(spark, root))


def build_sessions(spark: SparkSession, root: str) -> DataFrame:
    return en.build_sessions(_valid(spark, root))


def build_attackers(spark: SparkSession, root: str) -> DataFrame:
    return en.build_attackers(_valid(spark, root), read_table(spark, root, "country_ranges"))


def dedupe_auth(spark: SparkSession, root: str) -> DataFrame:
    return en.dedupe_auth(ev.login_events(_valid(spark, root)))


def dedupe_commands(spark: SparkSession, root: str) -> DataFrame:
    return en.dedupe_commands(ev.command_events(_valid(spark, root)))


def log_line_order(spark: SparkSession, root: str) -> DataFrame:
    return _line_order(_lines(spark, root))


def unseen_sessions(spark: SparkSession, root: str) -> DataFrame:
    return en.unseen_sessions(_valid(spark, root), read_table(spark, root, "sessions"))


def attacker_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Stored attackers widened by the addresses and times in the log files."""
    return en.upsert_attackers(read_table(spark, root, "attackers"), _valid(spark, root))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    attackers = read_table(spark, root, "attackers").select("src_ip", "first_seen")
    return en.assign_ids(attackers).select("ip_id", "src_ip", "first_seen")


def _time_clustered(sessions: DataFrame) -> DataFrame:
    """Sessions sorted by start inside each output file (a local sort, no shuffle).

    Parquet row groups then cover narrow time ranges, so the time-range
    filters of the reports skip most of them.
    """
    return sessions.sortWithinPartitions("start_time", "session_id")


def _staged_events(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse and validate the lines once, written to the run folder and read back.

    Every entity table is built from this typed copy, so the JSON is decoded
    a single time, and a lost executor re-reads Parquet instead of replaying
    the parse. Lines are counted on the way (``ingest_counts`` table).
    """
    spark, counted = lines.sparkSession, Observation("lines")
    path = write_table(ev.events_from_lines(lines, counted), out_dir, "valid_events")
    write_table(spark.createDataFrame(list(counted.get.items()), "category string, n bigint"), out_dir, "ingest_counts")
    return spark.read.parquet(path)


def backfill(spark: SparkSession, lines: DataFrame, country_ranges: DataFrame | None,
             out_dir: str) -> dict:
    """Build and write all four entity tables from log lines; return their paths.

    Broken and non-object lines are counted (``ingest_counts`` table) and
    skipped. Logins and commands are deduplicated and numbered in time
    order. The same lines always give the same tables.
    """
    valid = _staged_events(lines, out_dir)
    return {"ingest_counts": table_path(out_dir, "ingest_counts")} | write_entities(
        en.build_attackers(valid, country_ranges), en.build_sessions(valid),
        en.dedupe_auth(ev.login_events(valid)), en.dedupe_commands(ev.command_events(valid)), out_dir)


def write_entities(attackers: DataFrame, sessions: DataFrame, logins: DataFrame, cmds: DataFrame,
                   out_dir: str) -> dict:
    """Write the four entity tables with their stored columns; return their paths.

    Logins and commands come deduplicated and are numbered in time order.
    """
    return {
        "attackers": write_table(attackers, out_dir, "attackers"),
        "sessions": write_table(_time_clustered(sessions), out_dir, "sessions"),
        "auth_attempts": write_table(en.numbered_logins(logins), out_dir, "auth_attempts"),
        "commands": write_table(en.numbered_commands(cmds), out_dir, "commands"),
    }


def backfill_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the entity tables from every log line; returns the written sessions."""
    run = new_run_dir(spark, "backfill", out_dir)
    paths = backfill(spark, _lines(spark, root), read_table(spark, root, "country_ranges"), run)
    return spark.read.parquet(paths["sessions"])


def _on_days_of(stored: DataFrame, valid: DataFrame) -> DataFrame:
    """Stored rows of the UTC days that have events; no other row can equal an event."""
    days = sorted(r.day for r in valid.select(F.unix_date(F.to_date("ts")).alias("day")).distinct().collect())
    if not days:
        return stored.where(F.lit(False))
    first, after = (F.timestamp_seconds(F.lit(day * 86400)) for day in (days[0], days[-1] + 1))
    return stored.where((F.col("timestamp") >= first) & (F.col("timestamp") < after)
                        & F.unix_date(F.to_date("timestamp")).isin(days))


def merge_logs(spark: SparkSession, lines: DataFrame, stored: dict, out_dir: str) -> dict:
    """Fold log lines into stored tables; returns the paths of what it writes.

    Attackers widen their first/last seen; sessions keep stored address and
    start and take ends from closes in the files. Both are written whole. Stored
    logins and commands are not written again: ``new_auth_attempts`` and
    ``new_commands`` hold the unseen ones, numbered after the stored maximum ids.
    Merging the same lines again changes nothing.
    """
    valid = _staged_events(lines, out_dir)
    auth, cmds = stored["auth_attempts"], stored["commands"]
    new_logins = en.continue_ids(
        en.unseen_logins(_on_days_of(auth, valid), ev.login_events(valid)), auth, "attempt_id",
        ["timestamp", "session_id", "username", "password", "is_success"])
    new_cmds = en.continue_ids(
        en.unseen_commands(_on_days_of(cmds, valid), ev.command_events(valid)), cmds, "cmd_id",
        ["timestamp", "session_id", "prefix"])
    return {
        "attackers": write_table(en.upsert_attackers(stored["attackers"], valid), out_dir, "attackers"),
        "sessions": write_table(_time_clustered(en.merge_sessions(stored["sessions"], valid)), out_dir, "sessions"),
        "new_auth_attempts": write_table(new_logins.select(*auth.columns), out_dir, "new_auth_attempts"),
        "new_commands": write_table(new_cmds.select(*cmds.columns), out_dir, "new_commands"),
    }


def merged_tables(spark: SparkSession, stored: dict, paths: dict) -> dict:
    """The four tables after a merge: stored logins and commands together with the new ones."""
    return {name: spark.read.parquet(paths[name]) for name in ("attackers", "sessions")} | {
        name: stored[name].unionByName(spark.read.parquet(paths[f"new_{name}"])) for name in ("auth_attempts", "commands")}


def stored_entities(spark: SparkSession, root: str) -> dict:
    return {name: read_table(spark, root, name) for name in ("attackers", "sessions", "auth_attempts", "commands")}


def log_batch_merge(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge the on-disk logs into the stored tables; returns the merged sessions."""
    run = new_run_dir(spark, "merge", out_dir)
    paths = merge_logs(spark, _lines(spark, root), stored_entities(spark, root), run)
    return spark.read.parquet(paths["sessions"])


def audit_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Logins and commands of the log files against the stored ones, counted by kind and UTC day.

    Each event counts once by the columns that tell it from others. Events that only the
    files have are written as ``lost_logins`` and ``lost_commands``, ready to be stored.
    """
    run = new_run_dir(spark, "audit", out_dir)
    valid = _staged_events(_lines(spark, root), run)
    stored_commands = read_table(spark, root, "commands").select(
        "session_id", "timestamp", en.command_key(F.col("input")).alias("prefix"), F.lit(None).cast("string").alias("input"))
    keys = ["session_id", "timestamp", "username", "password", "is_success"]
    kinds = [("login", en.dedupe_auth(ev.login_events(valid)), read_table(spark, root, "auth_attempts").select(*keys), keys),
             ("command", en.dedupe_commands(ev.command_events(valid)), stored_commands, ["session_id", "timestamp", "prefix"])]
    counts = []
    for kind, logged, stored, key in kinds:
        both = logged.withColumn("in_files", F.lit(True)).unionByName(stored.withColumn("in_files", F.lit(False)))
        texts = [F.max(c).alias(c) for c in logged.columns if c not in key]
        sides = both.groupBy(*key).agg(F.bool_or("in_files").alias("in_files"),
                                       F.bool_or(~F.col("in_files")).alias("in_store"), *texts)
        sides = spark.read.parquet(write_table(sides, run, f"compared_{kind}s"))
        write_table(sides.where("in_files and not in_store").select(*logged.columns), run, f"lost_{kind}s")
        counts.append(sides.groupBy(F.lit(kind).alias("kind"), F.to_date("timestamp").alias("day")).agg(
            F.count_if(F.expr("in_files and in_store")).alias("in_both"),
            F.count_if(F.expr("in_files and not in_store")).alias("only_in_files"),
            F.count_if(F.expr("in_store and not in_files")).alias("only_in_store")))
    return counts[0].unionByName(counts[1])


#: The time by which each table is stored.
EVENT_TIMES = {"sessions": "start_time", "auth_attempts": "timestamp", "commands": "timestamp"}


def store_by_day(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store sessions, logins and commands by UTC day; returns the rows stored for each day."""
    run = out_dir or new_run_dir(spark, "days")
    counts = []
    for name, time in EVENT_TIMES.items():
        path = f"{run.rstrip('/')}/{name}.parquet"
        store_days(read_table(spark, root, name), path, time)
        counts.append(read_days(spark, path).groupBy(F.lit(name).alias("table_name"), "day")
                      .agg(F.count(F.lit(1)).alias("stored_rows")))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


PURGED_NETWORKS = ("10.0.0.0/8", "192.168.0.0/16")


def private_ipv4(col: str = "src_ip", networks=PURGED_NETWORKS):
    """Predicate: dotted IPv4 text inside one of ``networks``."""
    bits = ipaddr.ipv4_bits(F.col(col))
    cond = F.lit(False)
    for net in networks:
        cond = cond | bits.startswith(ipaddr.network_bits(net))
    return F.coalesce(cond, F.lit(False))


def purge_attackers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Delete private-address attackers with their sessions, logins, commands, geolocation.

    Writes the five purged tables to a fresh folder and reports row counts
    before and after for each.
    """
    names = ("attackers", "sessions", "auth_attempts", "commands", "attacker_geolocation")
    before = {n: read_table(spark, root, n) for n in names}
    after = en.purge_attackers(before["attackers"], before["sessions"], before["auth_attempts"],
                               before["commands"], before["attacker_geolocation"], private_ipv4())
    run = new_run_dir(spark, "purge", out_dir)
    rows = []
    for n in names:
        path = write_table(after[n], run, n)
        rows.append((n, before[n].count(), spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")
