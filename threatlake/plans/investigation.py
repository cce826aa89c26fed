"""Investigations of what attackers did: break-ins, campaigns and the hosts they fetched files from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.operators import events as ev
from threatlake.operators.graph import connected_components
from threatlake.session import ensure_checkpoint_dir
from threatlake.sources.tables import read_table

DOWNLOAD = "cowrie.session.file_download"
#: Looks back at the scheme, so that a host right after another one's scheme counts too.
HOST_IN_COMMAND = r"(?i)(?<=http://|https://)([a-z0-9.-]+)"


def break_ins(spark: SparkSession, root: str) -> DataFrame:
    """Per address that logged in: how long and how many attempts it took, and what came after.

    Attempts and commands count for the address of their session. Attempts are reduced to one
    row per address, username, second and result before the break-in times are joined to them,
    and commands to one row per address and second.
    """
    sessions = read_table(spark, root, "sessions", ["session_id", "src_ip"])
    tries = (read_table(spark, root, "auth_attempts", ["session_id", "timestamp", "username", "is_success"])
             .join(sessions, "session_id").groupBy("src_ip", "timestamp", "username", "is_success")
             .agg(F.count(F.lit(1)).alias("n")))
    entered = tries.groupBy("src_ip").agg(
        F.min("timestamp").alias("first_attempt"),
        F.min(F.when(F.col("is_success"), F.col("timestamp"))).alias("break_in")).where("break_in is not null")
    before = (tries.join(entered, "src_ip").where("timestamp <= break_in").groupBy("src_ip").agg(
        F.sum(F.when(~F.col("is_success") & (F.col("timestamp") < F.col("break_in")), F.col("n")).otherwise(0))
        .alias("failed_before"),
        F.count_distinct("username").alias("usernames_tried")))
    after = (read_table(spark, root, "commands", ["session_id", "timestamp"]).join(sessions, "session_id")
             .groupBy("src_ip", "timestamp").agg(F.count(F.lit(1)).alias("n"))
             .join(entered.select("src_ip", "break_in"), "src_ip").where("timestamp >= break_in")
             .groupBy("src_ip").agg(F.sum("n").alias("commands_after"), F.min("timestamp").alias("first_command")))
    return entered.join(before, "src_ip").join(after, "src_ip", "left").select(
        "src_ip", "first_attempt", "break_in",
        (F.unix_timestamp("break_in") - F.unix_timestamp("first_attempt")).alias("seconds_to_break_in"),
        "failed_before", "usernames_tried", F.coalesce("commands_after", F.lit(0)).alias("commands_after"),
        "first_command")


def malware_sources(spark: SparkSession, root: str) -> DataFrame:
    """Hosts from which attackers fetched files, from download events in the raw log lines.

    A download is one session, address, second, url and checksum, however often its line
    was replayed. Urls without an http or https host are left out.
    """
    valid = ev.events_from_lines(read_table(spark, root, "honeypot_lines"), extra=("url", "shasum"))
    downloads = (valid.where(F.col("eventid") == DOWNLOAD)
                 .select("session", "src_ip", "ts", "url", "shasum").distinct()
                 .withColumn("host", F.lower(F.regexp_extract("url", "^(?i:https?://)([A-Za-z0-9.-]+)", 1)))
                 .where(F.col("host") != ""))
    return downloads.groupBy("host").agg(
        F.count(F.lit(1)).alias("downloads"), F.count_distinct("url").alias("urls"),
        F.count_distinct(F.nullif("shasum", F.lit(""))).alias("samples"),
        F.count_distinct("src_ip").alias("addresses"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))


def attack_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Addresses whose commands name the same download hosts, directly or through other addresses.

    Addresses and hosts are the two kinds of nodes of one graph, so a host that very many
    addresses use costs one link for each of them, not one for each pair. A campaign has
    the name of its least address.
    """
    ensure_checkpoint_dir(spark)
    hosts = read_table(spark, root, "commands", ["session_id", "input"]).select(
        "session_id", F.explode(F.expr(f"regexp_extract_all(input, r'{HOST_IN_COMMAND}', 1)")).alias("host"))
    uses = (hosts.select("session_id", F.lower("host").alias("host")).distinct()
            .join(read_table(spark, root, "sessions", ["session_id", "src_ip"]), "session_id")
            .where("src_ip is not null").select("src_ip", "host").distinct().checkpoint())
    address, host = F.concat(F.lit("a"), "src_ip"), F.concat(F.lit("h"), "host")  # addresses sort first
    nodes = connected_components(uses.select(address.alias("a"), host.alias("b")))
    sizes = nodes.groupBy("component").agg(
        F.count_if(F.col("node").startswith("a")).alias("campaign_addresses"),
        F.count_if(F.col("node").startswith("h")).alias("campaign_hosts"))
    return (uses.groupBy("src_ip").agg(F.count(F.lit(1)).alias("hosts_used"))
            .join(nodes.withColumn("src_ip", F.expr("substring(node, 2)")).where(F.col("node").startswith("a")), "src_ip")
            .join(sizes, "component")
            .select("src_ip", F.expr("substring(component, 2)").alias("campaign"), "hosts_used",
                    "campaign_addresses", "campaign_hosts"))


def attack_playbooks(spark: SparkSession, root: str) -> DataFrame:
    """Sessions grouped by the script of commands that they ran, to tell a bot across its addresses.

    Bots number their files and hosts, so a run of digits counts as a single ``0``. A script is
    all commands of one session, so a session's commands come together in one row. Sessions are
    counted per script and address first: a script that most sessions share stays cheap.
    """
    typed = F.array_sort(F.collect_list(F.struct("timestamp", "cmd_id", "input")))
    scripts = (read_table(spark, root, "commands").groupBy("session_id").agg(typed.alias("typed")).select(
        "session_id", F.regexp_replace(F.array_join(F.col("typed.input"), "\n"), "[0-9]+", "0").alias("script")))
    per_address = (scripts.join(read_table(spark, root, "sessions", ["session_id", "src_ip", "start_time"]), "session_id")
                   .groupBy("script", "src_ip").agg(F.count(F.lit(1)).alias("n"), F.min("start_time").alias("first_seen"),
                                                    F.max("start_time").alias("last_seen")))
    return per_address.groupBy("script").agg(
        F.sum("n").alias("sessions"), F.count("src_ip").alias("addresses"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
