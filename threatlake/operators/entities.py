"""Entity tables from events: attackers, sessions, login attempts, commands.

Every builder is one hash aggregate keyed by the entity id. First/last
choices are ``min``/``max`` over a struct whose leading fields are the event
order, which Spark combines map-side: a session or address holding a third
of all events still leaves each task with one partial row per key, so hot
keys cost nothing extra in the shuffle. Merging stored tables with new
events uses the same combinable state, so batches merge in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.operators import events as ev
from threatlake.operators.ranking import global_rank
from threatlake.schemas import RISK

UNKNOWN = "Unknown"
UNCLUSTERED = -1


def _first_struct() -> F.Column:
    """Order keys of an event followed by the fields its session takes from it."""
    return F.struct(F.col("ts").alias("o_ts"), F.col("sensor").alias("o_sensor"),
                    F.col("is_active").alias("o_active"), F.col("base_name").alias("o_base"),
                    F.col("line_no").alias("o_line"), F.col("src_ip").alias("src_ip"))


def _close_struct() -> F.Column:
    return F.when(
        F.col("route") == "close",
        F.struct(F.col("ts").alias("o_ts"), F.col("sensor").alias("o_sensor"),
                 F.col("is_active").alias("o_active"), F.col("base_name").alias("o_base"),
                 F.col("line_no").alias("o_line"), F.col("ts").alias("end_time"),
                 ev.reported_duration().alias("duration_seconds")))


def session_state(valid: DataFrame) -> DataFrame:
    """Mergeable per-session state: the first routed event and the last close.

    ``first`` and ``last_close`` keep their order keys so that states built
    from different batches combine with another ``min``/``max``.
    """
    routed = valid.filter(F.col("route") != "other")
    return routed.groupBy(F.col("session").alias("session_id")).agg(
        F.min(_first_struct()).alias("first"),
        F.max(_close_struct()).alias("last_close"),
    )


def sessions_from_state(state: DataFrame) -> DataFrame:
    return state.select(
        "session_id",
        F.col("first.src_ip").alias("src_ip"),
        F.col("first.o_ts").alias("start_time"),
        F.col("last_close.end_time").alias("end_time"),
        F.col("last_close.duration_seconds").alias("duration_seconds"),
    )


def build_sessions(valid: DataFrame) -> DataFrame:
    """One row per session id with a routed event.

    The first routed event in event order sets the address and start; the
    last close sets end time and reported duration. Unrouted event types
    never open a session; sessions never closed keep NULL end and duration.
    """
    return sessions_from_state(session_state(valid))


def address_state(valid: DataFrame) -> DataFrame:
    """Mergeable per-address state: earliest and latest event time."""
    return valid.groupBy("src_ip").agg(F.min("ts").alias("first_seen"),
                                       F.max("ts").alias("last_seen"))


def new_attackers(seen: DataFrame, country: DataFrame | None = None) -> DataFrame:
    """Attacker rows with defaults for addresses seen in the logs."""
    df = seen
    if country is not None:
        df = df.join(country, "src_ip", "left")
    elif "country" not in df.columns:
        df = df.withColumn("country", F.lit(None).cast("string"))
    return df.select(
        "src_ip",
        F.coalesce(F.col("country"), F.lit(UNKNOWN)).alias("country"),
        F.lit(None).cast("string").alias("isp"),
        F.lit(UNCLUSTERED).cast("int").alias("cluster_group"),
        F.lit(0).cast(RISK).alias("risk_score"),
        "first_seen", "last_seen",
    )


def build_attackers(valid: DataFrame, country_ranges: DataFrame | None = None) -> DataFrame:
    """One row per distinct source address text over all valid events.

    Unrouted event types count too. Country comes from the narrowest
    containing address range when ranges are given ('Unknown' otherwise);
    cluster -1 and risk 0.00 until scored.
    """
    return located_attackers(address_state(valid), country_ranges)


def located_attackers(seen: DataFrame, country_ranges: DataFrame | None = None) -> DataFrame:
    """Attacker rows for addresses seen in the logs, located by ``country_ranges`` if given."""
    from threatlake.operators.geo import with_country

    return new_attackers(seen if country_ranges is None else with_country(seen, country_ranges))


def dedupe_auth(logins: DataFrame) -> DataFrame:
    """Each login attempt once, compared as exact text at one-second precision.

    The shuffle hashes all five columns, so one hot session or address
    spreads over every partition.
    """
    cols = ["session_id", "timestamp", "username", "password", "is_success"]
    return logins.select(*cols).dropDuplicates(cols)


def command_key(c: F.Column) -> F.Column:
    return F.substring(c, 1, ev.COMMAND_KEY_WIDTH)


def dedupe_commands(cmds: DataFrame) -> DataFrame:
    """Each command once per session, second and first 255 characters.

    The full text of the first such event in event order is kept.
    """
    keyed = ev.with_order(cmds) if "sensor" not in cmds.columns else cmds
    first = F.struct(F.col("sensor").alias("o_sensor"), F.col("is_active").alias("o_active"),
                     F.col("base_name").alias("o_base"), F.col("line_no").alias("o_line"),
                     F.col("input").alias("input"))
    return keyed.groupBy("session_id", "timestamp", command_key(F.col("input")).alias("prefix")).agg(
        F.min(first).alias("_first")
    ).select("session_id", "timestamp", "prefix", F.col("_first.input").alias("input"))


def assign_ids(attackers: DataFrame) -> DataFrame:
    """Insertion-order ids: 1.. by first_seen, then address as binary text."""
    ranked = global_rank(attackers, ["first_seen", "src_ip"], name="ip_id")
    return ranked


def routed_session_ids(valid: DataFrame) -> DataFrame:
    return valid.filter(F.col("route") != "other").select(
        F.col("session").alias("session_id")).distinct()


def unseen_sessions(valid: DataFrame, sessions: DataFrame) -> DataFrame:
    """Logged session ids with a routed event that the stored table lacks."""
    return routed_session_ids(valid).join(sessions.select("session_id"), "session_id", "left_anti")


def upsert_attackers(attackers: DataFrame, valid: DataFrame,
                     country: DataFrame | None = None) -> DataFrame:
    """Stored attackers widened by the log: first_seen only moves back, last_seen forward.

    Addresses new to the table get default rows. One full outer join on the
    address against the log's per-address aggregate.
    """
    seen = address_state(valid).select(
        "src_ip", F.col("first_seen").alias("_lf"), F.col("last_seen").alias("_ll"))
    joined = attackers.join(seen, "src_ip", "full_outer")
    stored = F.col("risk_score").isNotNull() | F.col("first_seen").isNotNull()
    fresh = new_attackers(
        joined.filter(~stored).select("src_ip", F.col("_lf").alias("first_seen"),
                                      F.col("_ll").alias("last_seen")), country)
    kept = joined.filter(stored).select(
        "src_ip", "country", "isp", "cluster_group", "risk_score",
        F.least("first_seen", "_lf").alias("first_seen"),
        F.greatest("last_seen", "_ll").alias("last_seen"),
    )
    return kept.unionByName(fresh)


def merge_sessions(sessions: DataFrame, valid: DataFrame) -> DataFrame:
    """Stored sessions merged with the log files.

    Stored address and start never change; new session ids open from their
    first routed event; a close in the files (the last one in event order)
    sets end time and duration, otherwise the stored values stay.
    """
    return merge_session_state(sessions, session_state(valid))


def merge_session_state(sessions: DataFrame, logged: DataFrame) -> DataFrame:
    """``merge_sessions`` with the log files reduced to ``session_state`` rows."""
    joined = sessions.join(logged, "session_id", "full_outer")
    is_stored = F.col("start_time").isNotNull() | F.col("src_ip").isNotNull()
    has_close = F.col("last_close").isNotNull()
    return joined.select(
        "session_id",
        F.when(is_stored, F.col("src_ip")).otherwise(F.col("first.src_ip")).alias("src_ip"),
        F.when(is_stored, F.col("start_time")).otherwise(F.col("first.o_ts")).alias("start_time"),
        F.when(has_close, F.col("last_close.end_time")).otherwise(F.col("end_time")).alias("end_time"),
        F.when(has_close, F.col("last_close.duration_seconds"))
        .otherwise(F.col("duration_seconds")).alias("duration_seconds"),
    )


def unseen_logins(auth_attempts: DataFrame, logins: DataFrame) -> DataFrame:
    """Deduplicated log logins that no stored attempt matches on the five columns."""
    keys = ["session_id", "timestamp", "username", "password", "is_success"]
    return dedupe_auth(logins).join(auth_attempts.select(*keys), keys, "left_anti")


def unseen_commands(commands: DataFrame, cmds: DataFrame) -> DataFrame:
    """Deduplicated log commands not stored yet (session, second, first 255 characters)."""
    stored = commands.select("session_id", "timestamp",
                             command_key(F.col("input")).alias("prefix"))
    return dedupe_commands(cmds).join(stored, ["session_id", "timestamp", "prefix"], "left_anti")


def continue_ids(new_rows: DataFrame, stored: DataFrame, id_col: str, order_cols) -> DataFrame:
    """Number appended rows after the stored maximum id, in ``order_cols`` order."""
    base = stored.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    ranked = global_rank(new_rows, order_cols, name="_r")
    return ranked.withColumn(id_col, (F.lit(int(base)) + F.col("_r")).cast("bigint")).drop("_r")


def numbered_logins(logins: DataFrame) -> DataFrame:
    """Distinct login attempts as the stored table holds them, numbered in time order."""
    return global_rank(logins, ["timestamp", "session_id", "username", "password", "is_success"],
                       name="attempt_id").select(
        "attempt_id", "session_id", "timestamp", "username", "password", "is_success")


def numbered_commands(cmds: DataFrame) -> DataFrame:
    """Distinct commands as the stored table holds them, numbered in time order."""
    return global_rank(cmds, ["timestamp", "session_id", "prefix"], name="cmd_id").select(
        "cmd_id", "session_id", "timestamp", "input")


def purge_attackers(attackers, sessions, auth_attempts, commands, geolocation, is_purged):
    """Remove attackers matching ``is_purged`` and cascade to their rows.

    Returns the five filtered frames. Children are removed by anti-joins
    against the purged keys, so rows whose parent is missing anyway stay.
    """
    purged_ips = attackers.filter(is_purged).select("src_ip").distinct()
    removed_sessions = sessions.join(purged_ips, "src_ip", "left_semi").select("session_id")
    return {
        "attackers": attackers.join(purged_ips, "src_ip", "left_anti"),
        "sessions": sessions.join(purged_ips, "src_ip", "left_anti"),
        "auth_attempts": auth_attempts.join(removed_sessions, "session_id", "left_anti"),
        "commands": commands.join(removed_sessions, "session_id", "left_anti"),
        "attacker_geolocation": geolocation.join(purged_ips, "src_ip", "left_anti"),
    }
