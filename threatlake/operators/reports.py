"""Dashboard and API reports over the stored tables.

Times are explicit arguments (``as_of``, ``start``, ``end``), never the
wall clock. Child tables are aggregated to one row per join key before
they meet a parent, so joins never multiply rows. Top-k reports end in an
ordered limit, which Spark plans as a per-partition top-k and a small
final merge. Ties are broken by the remaining output columns so results
are total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlake.functions.rounding import round_half_even, round_half_up
from threatlake.functions.timefmt import minutes_before, ts_literal
from threatlake.operators.ranking import global_rank

UNKNOWN = "Unknown"


def _check_range(name: str, value: int, low: int, high: int | None = None) -> None:
    if value < low or (high is not None and value > high):
        bound = f"{low}..{high}" if high is not None else f">= {low}"
        raise ValueError(f"{name} must be {bound}, got {value}")


def in_range(c: Column, start, end) -> Column:
    """Both ends inclusive."""
    return c.between(ts_literal(start), ts_literal(end))


def since(c: Column, as_of, minutes: int) -> Column:
    """``c >= as_of - minutes``, with no upper bound."""
    return c >= minutes_before(ts_literal(as_of), minutes)


def country_or_unknown(c: Column = None) -> Column:
    return F.coalesce(F.col("country") if c is None else c, F.lit(UNKNOWN))


def _exact_mean(total: Column, n: Column) -> Column:
    return total.cast("decimal(38,10)") / n.cast("decimal(38,0)")


def attack_logs(auth: DataFrame, sessions: DataFrame, attackers: DataFrame) -> DataFrame:
    """Login attempts with the address of their session (legacy view)."""
    known = sessions.select("session_id", "src_ip").join(
        attackers.select("src_ip"), "src_ip", "left_semi")
    return auth.join(known, "session_id").select("timestamp", "src_ip", "username", "password")


def active_sessions(sessions: DataFrame, commands: DataFrame, as_of, minutes: int) -> DataFrame:
    """Sessions started recently or with a recent command, with their latest recent command time.

    Only recent commands are read, whatever the table's history.
    """
    recent = (commands.where(since(F.col("timestamp"), as_of, minutes))
              .groupBy("session_id").agg(F.max("timestamp").alias("last_command_time")))
    return sessions.select("session_id", "src_ip", "start_time").join(recent, "session_id", "left").where(
        since(F.col("start_time"), as_of, minutes) | F.col("last_command_time").isNotNull()).distinct()


def active_threats(attackers: DataFrame, sessions: DataFrame, commands: DataFrame, as_of,
                   minutes: int = 60) -> DataFrame:
    """Attackers active in the last ``minutes`` by session start or command.

    The latest session and command times are taken over the kept pairs
    only, so a recent command in an old session reports the old start.
    Older commands are looked up only for recent sessions without a recent one.
    """
    _check_range("minutes", minutes, 1, 1440)
    active = active_sessions(sessions, commands, as_of, minutes)
    quiet = active.where("last_command_time is null").select("session_id")
    older = (commands.where(~since(F.col("timestamp"), as_of, minutes)).join(quiet, "session_id", "left_semi")
             .groupBy("session_id").agg(F.max("timestamp").alias("older_command_time")))
    per_ip = active.join(older, "session_id", "left").groupBy("src_ip").agg(
        F.max("start_time").alias("last_session_time"),
        F.max(F.coalesce("last_command_time", "older_command_time")).alias("last_command_time"))
    return attackers.join(per_ip, "src_ip").select(
        F.col("src_ip").alias("ip_address"), "country", "risk_score", "cluster_group",
        "last_session_time", "last_command_time",
    ).orderBy(F.col("risk_score").desc_nulls_last(), F.col("ip_address").asc())


def five_minute_bucket(c: Column) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / 300) * 300)


def attacks_over_time(sessions: DataFrame, start, end) -> DataFrame:
    """Session starts per epoch-aligned five-minute bucket, empty buckets omitted."""
    return (sessions.filter(in_range(F.col("start_time"), start, end))
            .groupBy(five_minute_bucket(F.col("start_time")).alias("time"))
            .agg(F.count(F.lit(1)).alias("attacks"))
            .orderBy("time"))


def successful_logins(auth: DataFrame, as_of, minutes: int = 5) -> DataFrame:
    """Successful logins since ``as_of - minutes``; always one row."""
    recent = auth.filter(since(F.col("timestamp"), as_of, minutes) & F.col("is_success"))
    return recent.agg(F.count(F.lit(1)).cast("bigint").alias(f"successful_logins_last_{minutes}m"))


def _sessions_per_ip(sessions: DataFrame, start=None, end=None) -> DataFrame:
    df = sessions
    if start is not None:
        df = df.filter(in_range(F.col("start_time"), start, end))
    return df.groupBy("src_ip").agg(F.count(F.lit(1)).alias("n_sessions"))


def top_countries(sessions: DataFrame, attackers: DataFrame, start, end, n: int = 10) -> DataFrame:
    """Countries by in-range sessions, with distinct addresses and session-weighted risk.

    Sessions are first counted per address, so the country aggregate needs
    no distinct count.
    """
    per_ip = _sessions_per_ip(sessions, start, end).join(
        attackers.select("src_ip", "country", "risk_score"), "src_ip")
    per_country = per_ip.groupBy(country_or_unknown().alias("country")).agg(
        F.count(F.lit(1)).alias("attacker_ips"),
        F.sum("n_sessions").alias("attack_sessions"),
        F.sum(F.col("risk_score") * F.col("n_sessions")).alias("_risk_sum"),
    )
    return per_country.select(
        "country", "attacker_ips", "attack_sessions",
        round_half_up(_exact_mean(F.col("_risk_sum"), F.col("attack_sessions")), 2).alias("avg_risk"),
    ).orderBy(F.col("attack_sessions").desc(), F.col("attacker_ips").desc(),
              F.col("country").asc()).limit(n)


def cluster_summary(attackers: DataFrame) -> DataFrame:
    """Attackers and unrounded mean risk per cluster, -1 included."""
    return (attackers.filter(F.col("cluster_group").isNotNull())
            .groupBy("cluster_group")
            .agg(F.count(F.lit(1)).alias("attacker_count"),
                 F.avg(F.col("risk_score").cast("double")).alias("avg_risk"))
            .orderBy("cluster_group"))


def cluster_label(c: Column) -> Column:
    return F.when(c == -1, F.lit("New / not clustered")).otherwise(
        F.concat(F.lit("Cluster "), c.cast("string")))


def cluster_level(c: Column, mean_risk: Column) -> Column:
    return (F.when(c == -1, "Unprocessed")
            .when(mean_risk >= 50, "High")
            .when(mean_risk >= 20, "Medium")
            .when(mean_risk > 0, "Low")
            .otherwise("Unprocessed"))


def risk_clusters(attackers: DataFrame, sessions: DataFrame, start, end, n: int = 10) -> DataFrame:
    """Per cluster: label, level, addresses, in-range sessions, mean and max risk."""
    per_ip = _sessions_per_ip(sessions, start, end)
    clustered = attackers.filter(F.col("cluster_group").isNotNull()).select(
        "src_ip", "cluster_group", "risk_score")
    joined = clustered.join(per_ip, "src_ip", "left")
    agg = joined.groupBy("cluster_group").agg(
        F.countDistinct("src_ip").alias("attacker_ips"),
        F.coalesce(F.sum("n_sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.sum("risk_score").alias("_risk_sum"),
        F.count("risk_score").alias("_risk_n"),
        F.max("risk_score").alias("max_risk"),
    )
    mean = _exact_mean(F.col("_risk_sum"), F.col("_risk_n"))
    return agg.select(
        cluster_label(F.col("cluster_group")).alias("cluster"),
        cluster_level(F.col("cluster_group"), mean).alias("risk_level"),
        "attacker_ips", "sessions",
        round_half_up(mean, 2).alias("avg_risk"),
        round_half_up(F.col("max_risk"), 2, precision=5).alias("max_risk"),
    ).orderBy(F.col("avg_risk").desc_nulls_last(), F.col("attacker_ips").desc(),
              F.col("cluster").asc()).limit(n)


def cluster_shares(attackers: DataFrame) -> DataFrame:
    """Each cluster's share of all attackers with a cluster value."""
    counts = attackers.filter(F.col("cluster_group").isNotNull()).groupBy("cluster_group").agg(
        F.count(F.lit(1)).alias("attacker_count"))
    # The window runs over one row per cluster, a handful of rows.
    total = F.sum("attacker_count").over(Window.partitionBy())
    return counts.select("cluster_group", "attacker_count",
                         (F.col("attacker_count") / total).alias("share"))


def ip_geolocation(attackers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Map view: sessions per address with its country and empty coordinates."""
    per_ip = _sessions_per_ip(sessions)
    return attackers.join(per_ip, "src_ip").select(
        "country",
        F.lit(None).cast("decimal(10,6)").alias("latitude"),
        F.lit(None).cast("decimal(10,6)").alias("longitude"),
        F.col("n_sessions").alias("attack_count"),
        F.col("src_ip").alias("ip"),
    )


def list_attackers(attackers: DataFrame, limit: int = 50, offset: int = 0) -> DataFrame:
    """A page of attackers by risk, with insertion-order ids."""
    _check_range("limit", limit, 1, 1000)
    _check_range("offset", offset, 0)
    ranked = global_rank(attackers, ["first_seen", "src_ip"], name="ip_id")
    return ranked.select(
        "ip_id", F.col("src_ip").alias("ip_address"), "first_seen", "last_seen", "country",
        "cluster_group", "risk_score",
    ).orderBy(F.col("risk_score").desc_nulls_last(), F.col("ip_address").asc()
              ).offset(offset).limit(limit)


def top_risk_ips(attackers: DataFrame, sessions: DataFrame, start, end, n: int = 10) -> DataFrame:
    """Riskiest addresses with a session in range, with their in-range session counts."""
    per_ip = _sessions_per_ip(sessions, start, end)
    return attackers.join(per_ip, "src_ip").select(
        "src_ip", F.col("risk_score").alias("ml_risk_score"),
        F.col("n_sessions").alias("attack_count"), "cluster_group",
        country_or_unknown().alias("country"),
    ).orderBy(F.col("ml_risk_score").desc_nulls_last(), F.col("attack_count").desc(),
              F.col("src_ip").asc()).limit(n)


def highest_risk(attackers: DataFrame, n: int = 10) -> DataFrame:
    return attackers.select("src_ip", "risk_score", "country", "cluster_group").orderBy(
        F.col("risk_score").desc_nulls_last(), F.col("src_ip").asc()).limit(n)


def top_usernames(auth: DataFrame, start, end, n: int = 10) -> DataFrame:
    """Most tried usernames in range, compared as exact text."""
    return (auth.filter(in_range(F.col("timestamp"), start, end))
            .groupBy("username").agg(F.count(F.lit(1)).alias("attempts"))
            .orderBy(F.col("attempts").desc(), F.col("username").asc()).limit(n))


def top_credentials(auth: DataFrame, sessions: DataFrame, start, end, n: int = 10) -> DataFrame:
    """Most tried (username, password) pairs in range, with successes and distinct addresses.

    Attempts whose session is not stored still count; they add no address.
    One left join of the attempts to their session's address, then one
    aggregation per pair, partially aggregated before the shuffle so that a
    pair tried by most attackers stays cheap.
    """
    rows = auth.filter(in_range(F.col("timestamp"), start, end)).select(
        "session_id", "username", "password", "is_success").join(
        sessions.select("session_id", "src_ip"), "session_id", "left")
    return (rows.groupBy("username", "password").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("is_success")).alias("successes"),
        F.countDistinct("src_ip").alias("attacker_ips"))
        .orderBy(F.col("attempts").desc(), F.col("username").asc(), F.col("password").asc())
        .limit(n))


def daily_activity(sessions: DataFrame, auth: DataFrame, commands: DataFrame,
                   start, end) -> DataFrame:
    """Per UTC day in range: sessions started, their distinct addresses, logins, commands.

    Each table is reduced to one row per day before the three are joined, so
    the joins are over days, not events. Days without any activity are left out.
    """
    def day(col):
        return F.to_date(F.col(col)).alias("day")

    opened = sessions.filter(in_range(F.col("start_time"), start, end)).groupBy(
        day("start_time")).agg(F.count(F.lit(1)).alias("sessions"),
                               F.countDistinct("src_ip").alias("attacker_ips"))
    logins = auth.filter(in_range(F.col("timestamp"), start, end)).groupBy(
        day("timestamp")).agg(F.count(F.lit(1)).alias("login_attempts"),
                              F.count_if(F.col("is_success")).alias("successful_logins"))
    typed = commands.filter(in_range(F.col("timestamp"), start, end)).groupBy(
        day("timestamp")).agg(F.count(F.lit(1)).alias("commands"))
    joined = opened.join(logins, "day", "full_outer").join(typed, "day", "full_outer")
    counts = ["sessions", "attacker_ips", "login_attempts", "successful_logins", "commands"]
    return joined.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                  for c in counts]).orderBy("day")


def _session_place(sessions: DataFrame, attackers: DataFrame) -> DataFrame:
    return sessions.select("session_id", "src_ip").join(
        attackers.select("src_ip", "country"), "src_ip")


def latest_logins(auth: DataFrame, sessions: DataFrame, attackers: DataFrame, start, end,
                  n: int = 20) -> DataFrame:
    """Newest login attempts in range with address, country and result."""
    rows = auth.filter(in_range(F.col("timestamp"), start, end)).join(
        _session_place(sessions, attackers), "session_id")
    return rows.select(
        "timestamp", "src_ip", country_or_unknown().alias("country"), "username", "password",
        F.when(F.col("is_success"), "success").otherwise("failed").alias("result"),
    ).orderBy(F.col("timestamp").desc(), "src_ip", "username", "password", "result").limit(n)


def latest_commands(commands: DataFrame, sessions: DataFrame, attackers: DataFrame, start, end,
                    n: int = 30) -> DataFrame:
    """Newest captured commands in range with address and country."""
    rows = commands.filter(in_range(F.col("timestamp"), start, end)).join(
        _session_place(sessions, attackers), "session_id")
    return rows.select(
        "timestamp", "src_ip", country_or_unknown().alias("country"),
        F.col("input").alias("command"),
    ).orderBy(F.col("timestamp").desc(), "src_ip", "command").limit(n)


def dashboard_kpis(attackers: DataFrame, sessions: DataFrame, commands: DataFrame,
                   predictions: DataFrame, as_of, minutes: int = 60) -> DataFrame:
    """Four headline numbers in one row, each 0 on empty input.

    Each number is a one-row aggregate; they are stacked as (name, value)
    rows and folded into one row by a final global aggregate.
    """
    from threatlake.operators.predictions import latest_run

    active = active_sessions(sessions, commands, as_of, minutes).select("src_ip").distinct().join(
        attackers.select("src_ip"), "src_ip", "left_semi")
    parts = [
        active.agg(F.count(F.lit(1)).cast("double").alias("v")).withColumn("k", F.lit("active")),
        attackers.select("risk_score").orderBy(F.col("risk_score").desc_nulls_last()).limit(100)
        .agg(F.avg(F.col("risk_score").cast("double")).alias("v")).withColumn("k", F.lit("top")),
        attackers.filter(F.col("cluster_group").isNotNull()).agg(
            F.countDistinct("cluster_group").cast("double").alias("v")).withColumn("k", F.lit("clusters")),
        latest_run(predictions).filter(F.col("hour_target").isNotNull()).agg(
            F.min(F.struct("hour_target", "prediction_id", "predicted_volume")).alias("s")
        ).select(F.col("s.predicted_volume").cast("double").alias("v")).withColumn("k", F.lit("next")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)

    def pick(k):
        return F.coalesce(F.max(F.when(F.col("k") == k, F.col("v"))), F.lit(0.0))

    return stacked.agg(
        pick("active").cast("bigint").alias("active_threats"),
        round_half_even(pick("top"), 1).alias("avg_risk_top100"),
        pick("clusters").cast("bigint").alias("clusters"),
        pick("next").cast("bigint").alias("next_prediction"),
    )
