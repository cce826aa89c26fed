"""Structured Streaming ingest of honeypot log lines.

The stream reads finished log files from a directory and keeps everything that the entity
tables need in Spark's keyed state: one row for each session, address, distinct login attempt,
distinct command and count. Each line is parsed once and gives a few facts, and a single
streaming aggregation keeps the first and last fact of every key. So the state grows with the
entities, not with the number of micro-batches or repeated lines, and only keys that a batch
touches are written again.

First and last go by the order of events, not of arrival. No watermark drops anything, so any
split into micro-batches, any delay and any restart give the tables of a batch job.

The current tables are read from the state of the last finished batch. Bad lines are counted
and skipped; they never stop the stream.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from threatlake.operators import entities as en
from threatlake.operators import events as ev
from threatlake.operators.reports import five_minute_bucket
from threatlake.plans.ingest import write_entities
from threatlake.schemas import LINES
from threatlake.session import ensure_utc
from threatlake.sources.logs import with_line_numbers
from threatlake.sources.storage import write_table

LOGIN_KEYS = ["session_id", "timestamp", "username", "password", "is_success"]
#: What tells the rows of the state apart; columns that a kind has no use for are NULL.
#: The column with the most values comes first, since rows are sorted by these.
KEYS = "id string, kind string, timestamp timestamp, username string, password string, is_success boolean, prefix string"


def stream_lines(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                 since=None) -> DataFrame:
    """A streaming frame of log lines from finished Parquet files of (file_name, line_no, line).

    By default every file is read, history included; with ``since`` (a timestamp or its
    text) only files modified at or after it are.
    """
    ensure_utc(spark)
    df = _files(spark, max_files_per_trigger).schema(LINES).parquet(source_dir).select(*LINES.fieldNames(), "_metadata")
    return _modified(df, since).drop("_metadata")


def _files(spark: SparkSession, max_files_per_trigger: int | None):
    reader = spark.readStream.option("recursiveFileLookup", "true")
    return reader.option("maxFilesPerTrigger", int(max_files_per_trigger)) if max_files_per_trigger else reader


def _modified(df: DataFrame, since) -> DataFrame:
    if since is None:
        return df
    return df.filter(F.col("_metadata.file_modification_time") >= F.lit(since).cast("timestamp"))


def number_log_files(spark: SparkSession, source_dir: str, lines_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None, since=None) -> None:
    """Turn finished raw log files into numbered lines, which ``stream_lines`` can read.

    Every file present now that no earlier call has read is written once, whole. A batch
    that is run again after a failure replaces what it wrote.
    """
    ensure_utc(spark)
    raw = _modified(_files(spark, max_files_per_trigger).text(source_dir).select("value", "_metadata"), since)
    query = raw.writeStream.foreachBatch(
        lambda batch, number: with_line_numbers(batch).write.mode("overwrite").parquet(f"{lines_dir}/batch={number}")
    ).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def facts(lines: DataFrame) -> DataFrame:
    """What each line says about its session, address, login or command, and how it counts.

    ``first`` and ``last`` start with the order of the event, so that the least and greatest
    of them are the first and last event of a key. Kinds that are only counted have neither.
    """
    decoded = ev.with_order(ev.with_duration(ev.decode_lines(lines)))
    timed = decoded.withColumns({"ts": ev.event_time(F.col("timestamp")), "route": ev.route_of(F.col("eventid"))})
    rows = timed.withColumn("valid", F.coalesce(F.col("is_object") & ev.is_valid(F.col("ts")), F.lit(False)))
    kind, route, valid = F.col("kind"), F.col("route"), F.col("valid")

    def kinds(*names: str):
        return F.array(*map(F.lit, names))

    # Only names are exploded; a row's columns are computed for its own kind. Lines that other
    # rows don't tell apart are counted by a row of their own.
    rows = rows.withColumn("kind", F.explode(
        F.when(~valid, kinds("count"))
        .when(route == "other", kinds("address"))
        .when(route == "connect", kinds("address", "session"))
        .when(route == "close", kinds("address", "session", "count"))
        .otherwise(F.array(F.lit("address"), F.lit("session"), route))))

    def text(name: str, width: int):
        return F.when(kind == "login", F.substring(F.coalesce(name, F.lit("")), 1, width))

    command = F.when(kind == "command", F.coalesce("input", F.lit("")))
    counted = F.when(~F.col("is_object"), "skipped").when(~valid, "invalid").otherwise(route)
    order = [F.col("ts").alias("o_ts"), F.col("sensor").alias("o_sensor"), F.col("is_active").alias("o_active"),
             F.col("base_name").alias("o_base"), F.col("line_no").alias("o_line")]
    columns = {
        "id": F.when(kind == "count", counted).when(kind == "address", F.col("src_ip")).otherwise(F.col("session")),
        "kind": kind,
        "timestamp": F.when(kind.isin("login", "command"), F.col("ts")),
        "username": text("username", ev.USERNAME_WIDTH),
        "password": text("password", ev.PASSWORD_WIDTH),
        "is_success": F.when(kind == "login", F.col("eventid") == ev.LOGIN_SUCCESS),
        "prefix": en.command_key(command),
        "first": F.when(kind.isin("address", "session", "command"),
                        F.struct(*order, "src_ip", command.alias("input"))),
        "last": F.when((kind == "address") | ((kind == "session") & (route == "close")),
                       F.struct(*order, F.col("ts").alias("end_time"), ev.reported_duration().alias("duration_seconds")))}
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def entity_state(lines: DataFrame) -> DataFrame:
    """The state as a table: for each key its first and last fact and their number."""
    keys = [field.split()[0] for field in KEYS.split(", ")]
    return facts(lines).groupBy(*keys).agg(F.min("first"), F.max("last"), F.count(F.lit(1)))


#: The state lives on the executors' disks, within bounded memory, instead of in their heaps.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _use_state_store(spark: SparkSession) -> None:
    """Set ``STATE_STORE`` but for what the session sets itself."""
    for name, value in STATE_STORE.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


#: The state has no more parts than this, or than two for each core if there are more.
STATE_PARTS = 24


@contextmanager
def _bounded_parts(spark: SparkSession):
    """Streams started inside keep their state in a number of parts that suits the cores.

    Every micro-batch opens and commits each part, however few rows it has. Shuffle partitions
    are set by the size of whole tables, so with one part for each of them this would take
    longer than the rows do.
    """
    name = "spark.sql.shuffle.partitions"
    was = spark.conf.get(name)
    spark.conf.set(name, min(int(was), max(STATE_PARTS, 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, was)


def start_ingest(lines: DataFrame, state_dir: str, available_now: bool = True, processing_time: str | None = None):
    """Start the ingest stream; ``state_dir`` keeps its progress and its state."""
    spark = lines.sparkSession
    _use_state_store(spark)
    writer = (entity_state(lines).writeStream.outputMode("update").format("noop")
              .option("checkpointLocation", state_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with _bounded_parts(spark):
        return writer.start()


def run_until_caught_up(spark: SparkSession, source_dir: str, state_dir: str, max_files_per_trigger: int | None = None,
                        timeout_s: float | None = None, since=None) -> None:
    """Process every file present now, then stop (a restart resumes where the last run ended).

    Waits until all of them are done. With ``timeout_s`` a run that takes longer is
    stopped and raises ``TimeoutError``, since its tables lack the files not yet read.
    """
    q = start_ingest(stream_lines(spark, source_dir, max_files_per_trigger, since), state_dir)
    done = True if q.awaitTermination(timeout_s) is None else not q.isActive
    if not done:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    if not done:
        raise TimeoutError(f"the stream had files left to read after {timeout_s} seconds")


# ---------------------------------------------------------------- current tables


def current_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The rows of the state after the last finished batch; none before the first."""
    ensure_utc(spark)
    names = ["first", "last", "n"]
    try:
        stored = spark.read.format("statestore").load(state_dir)
        state = stored.select("key.*", *(F.col(f"value.{was}").alias(name) for was, name in zip(("min", "max", "count"), names)))
    except PySparkException as error:
        if not (error.getCondition() or "").startswith("STDS_"):
            raise
        empty = entity_state(spark.createDataFrame([], LINES))
        state = empty.toDF(*empty.columns[:-3], *names)
    return state


def _session_state(state: DataFrame) -> DataFrame:
    return state.where("kind = 'session'").select(F.col("id").alias("session_id"), "first", F.col("last").alias("last_close"))


def _addresses(state: DataFrame) -> DataFrame:
    return state.where("kind = 'address'").select(
        F.col("id").alias("src_ip"), F.col("first.o_ts").alias("first_seen"), F.col("last.o_ts").alias("last_seen"))


def _logins(state: DataFrame) -> DataFrame:
    return state.where("kind = 'login'").withColumnRenamed("id", "session_id").select(*LOGIN_KEYS)


def _commands(state: DataFrame) -> DataFrame:
    return state.where("kind = 'command'").select(
        F.col("id").alias("session_id"), "timestamp", "prefix", F.col("first.input").alias("input"))


def current_session_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """First event and last close of each session seen by the stream."""
    return _session_state(current_state(spark, state_dir))


def current_sessions(spark: SparkSession, state_dir: str, stored: DataFrame | None = None) -> DataFrame:
    """Sessions as of now; with ``stored`` ones, those too, closed by what the stream has seen."""
    state = current_session_state(spark, state_dir)
    return en.sessions_from_state(state) if stored is None else en.merge_session_state(stored, state)


def current_addresses(spark: SparkSession, state_dir: str) -> DataFrame:
    return _addresses(current_state(spark, state_dir))


def current_attackers(spark: SparkSession, state_dir: str, country_ranges: DataFrame | None = None) -> DataFrame:
    return en.located_attackers(current_addresses(spark, state_dir), country_ranges)


def current_entities(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per address: first and last seen and the sessions it opened, from one pass over the state."""
    address, session = F.col("kind") == "address", F.col("kind") == "session"
    return current_state(spark, state_dir).where(address | session).groupBy(
        F.when(address, F.col("id")).otherwise(F.col("first.src_ip")).alias("src_ip")).agg(
        F.min(F.when(address, F.col("first.o_ts"))).alias("first_seen"),
        F.max(F.when(address, F.col("last.o_ts"))).alias("last_seen"),
        F.count_if(session).alias("n_sessions"))


def current_logins(spark: SparkSession, state_dir: str) -> DataFrame:
    return _logins(current_state(spark, state_dir))


def current_commands(spark: SparkSession, state_dir: str) -> DataFrame:
    return _commands(current_state(spark, state_dir))


def publish_tables(spark: SparkSession, state_dir: str, out_dir: str,
                   country_ranges: DataFrame | None = None) -> dict:
    """Write attackers, sessions, auth_attempts and commands as of now; return their paths.

    The tables equal those that a backfill of the same lines writes. ``out_dir`` must not
    hold them yet, so readers of an earlier version are not disturbed. The state is read
    once, into a copy by kind from which every table is built.
    """
    state = spark.read.parquet(write_table(current_state(spark, state_dir), out_dir, "state", partition_by=["kind"]))
    return write_entities(en.located_attackers(_addresses(state), country_ranges),
                          en.sessions_from_state(_session_state(state)), _logins(state), _commands(state), out_dir)


def check_sessions(found: DataFrame, stored: DataFrame, lines: DataFrame) -> None:
    """Raise ``ValueError`` unless ``found`` equals a batch merge of ``lines`` into ``stored`` sessions."""
    # Counting the lines on the way keeps Spark from parsing each one again to filter it.
    events = ev.events_from_lines(lines, Observation("checked lines"))
    expected = en.merge_sessions(stored, events).select(*found.columns)
    sides = (found.withColumn("side", F.lit(1)).unionByName(expected.withColumn("side", F.lit(-1)))
             .groupBy(*found.columns).agg(F.sum("side").alias("more")).where("more != 0"))
    wrong = sides.count()
    if wrong:
        raise ValueError(f"{wrong} session rows differ between the stream and the batch merge")


def current_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Lines read, and how many of them were skipped, invalid or of each route; none are left out.

    Every valid line counts for its address and every routed one for its session, so connects
    and unrouted lines are what the other kinds leave of them.
    """
    state = current_state(spark, state_dir)

    def n(kind: str, of: str | None = None):
        counted = F.col("kind") == kind if of is None else (F.col("kind") == kind) & (F.col("id") == of)
        return F.coalesce(F.sum(F.when(counted, F.col("n"))), F.lit(0))

    skipped, invalid, close = (n("count", of) for of in ("skipped", "invalid", "close"))
    counts = state.agg(
        (skipped + invalid + n("address")).alias("lines"), skipped.alias("skipped"), invalid.alias("invalid"),
        (n("session") - n("login") - n("command") - close).alias("connect"), n("login").alias("login"),
        n("command").alias("command"), close.alias("close"), (n("address") - n("session")).alias("other"))
    return counts.unpivot([], counts.columns, "category", "n")


def current_attack_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Five-minute session-start counts from the current session starts."""
    sessions = current_sessions(spark, state_dir)
    return sessions.groupBy(five_minute_bucket(F.col("start_time")).alias("time")).agg(
        F.count(F.lit(1)).alias("attacks"))


def current_hourly_volume(spark: SparkSession, state_dir: str) -> DataFrame:
    """Stored login attempts per UTC hour, each counted once."""
    logins = current_logins(spark, state_dir)
    return logins.groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("attack_volume"))
