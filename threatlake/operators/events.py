"""From raw log lines to typed, validated and routed events.

Every transform here is a narrow, per-row projection or filter: no shuffle,
all inside whole-stage code generation. JSON is decoded once per line with
``from_json`` over an all-text schema; a corrupt-record column tells lines
that are not JSON objects from objects with missing keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from threatlake.functions.rounding import to_int_half_away
from threatlake.functions.timefmt import event_time
from threatlake.schemas import EVENT_FIELDS

CONNECT = "cowrie.session.connect"
LOGIN_FAILED = "cowrie.login.failed"
LOGIN_SUCCESS = "cowrie.login.success"
COMMAND = "cowrie.command.input"
CLOSED = "cowrie.session.closed"
ROUTES = ("connect", "login", "command", "close")
ACTIVE_LOG = "cowrie.json"

USERNAME_WIDTH = 100
PASSWORD_WIDTH = 255
COMMAND_KEY_WIDTH = 255

_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false",
                 "mode": "PERMISSIVE"}


def decode_lines(lines: DataFrame, fields=EVENT_FIELDS) -> DataFrame:
    """All lines with ``is_object`` and their ``fields`` as text (NULL when absent).

    A line is parsed once, as one value of a larger object. Spark's parser stops after the
    first complete object, so the mark behind the line is seen only if nothing but one value
    stands before it.
    """
    schema = f"event struct<{', '.join(f'`{name}`: string' for name in fields)}>, end int, _corrupt string"
    whole = F.concat(F.lit('{"event":'), "line", F.lit(',"end":1}'))
    df = lines.select("file_name", "line_no", "line", F.from_json(whole, schema, _JSON_OPTIONS).alias("_j"))
    is_object = (F.col("_j._corrupt").isNull() & (F.col("_j.end") == 1) & F.col("_j.event").isNotNull()
                 & F.ltrim("line", F.lit(" \t\r\n")).startswith("{"))
    return df.select(
        "file_name", "line_no", "line",
        F.coalesce(is_object, F.lit(False)).alias("is_object"),
        *[F.col(f"_j.event.{name}").alias(name) for name in fields],
    )


def parse_events(lines: DataFrame, counted: Observation | None = None, extra=()) -> DataFrame:
    """One row per line that is a JSON object, fields as text.

    Strings are decoded (escapes resolved), numbers keep their JSON text,
    absent keys and JSON null are NULL. ``has_duration`` says whether a
    ``duration`` key was present, which decides between 0 and NULL later;
    the second look at the line is made only for closes without a value.
    ``counted`` takes the counts of ``ingest_counts``, skipped lines among them,
    while an action reads the lines. ``extra`` names further fields to decode.
    """
    fields = (*EVENT_FIELDS, *extra)
    decoded = decode_lines(lines, fields)
    if counted is not None:
        decoded = decoded.observe(counted, *_line_counts())
    return with_duration(decoded.filter("is_object")).select("file_name", "line_no", *fields, "has_duration")


def with_duration(decoded: DataFrame) -> DataFrame:
    """Decoded lines with ``has_duration``, whether a ``duration`` key is there.

    A line is parsed for its keys only if it may hold this one, spelled out or with escapes.
    """
    maybe = F.contains("line", F.lit('"duration"')) | F.contains("line", F.lit("\\"))
    has_duration = F.when(
        F.col("duration").isNotNull(), F.lit(True)
    ).when(
        F.col("eventid") == CLOSED,
        maybe & F.coalesce(F.array_contains(F.json_object_keys("line"), "duration"), F.lit(False)),
    ).otherwise(F.lit(False))
    return decoded.withColumn("has_duration", has_duration)


def _filled(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def is_valid(ts: Column | None = None) -> Column:
    """Whether the required fields are there and the time parses; ``ts`` is that time if known."""
    ts = event_time(F.col("timestamp")) if ts is None else ts
    return (_filled("eventid") & _filled("session") & _filled("src_ip") & _filled("timestamp")
            & ts.isNotNull())


def with_position(df: DataFrame) -> DataFrame:
    """Sensor directory, base name and the active-file flag of each line."""
    base_name = F.substring_index("file_name", "/", -1)
    return df.withColumns({
        "sensor": F.left("file_name", F.length("file_name") - F.length(base_name) - 1),
        "base_name": base_name,
    }).withColumn("is_active", F.col("base_name") == ACTIVE_LOG)


def with_order(df: DataFrame) -> DataFrame:
    """``with_position``, but lines of a later delivery come after those of all log files.

    Deliveries are files of any other name. Among them, lines go by file name and number.
    """
    late = ~F.col("base_name").startswith(ACTIVE_LOG)
    return with_position(df).withColumns({
        "sensor": F.when(late, F.concat(F.lit("\U0010ffff"), "file_name")).otherwise(F.col("sensor")),
        "base_name": F.when(late, "").otherwise(F.col("base_name"))})


def route_of(eventid: Column) -> Column:
    return (F.when(eventid == CONNECT, "connect")
            .when(eventid.isin(LOGIN_FAILED, LOGIN_SUCCESS), "login")
            .when(eventid == COMMAND, "command")
            .when(eventid == CLOSED, "close")
            .otherwise("other"))


def valid_events(events: DataFrame) -> DataFrame:
    """Parsed events with all required fields and a parsable timestamp.

    Adds ``ts`` (whole seconds, UTC), the line's position (sensor, base name,
    active flag) and its ``route``. Repeated lines stay repeated.
    """
    ts = event_time(F.col("timestamp"))
    return with_order(
        events.filter(_filled("eventid") & _filled("session") & _filled("src_ip")
                      & _filled("timestamp"))
        .withColumn("ts", ts)
        .filter(F.col("ts").isNotNull())
    ).withColumn("route", route_of(F.col("eventid")))


def events_from_lines(lines: DataFrame, counted: Observation | None = None, extra=()) -> DataFrame:
    """``valid_events`` of log lines; ``counted`` takes the counts of ``ingest_counts`` on the way."""
    if counted is None:
        return valid_events(parse_events(lines, extra=extra))
    # The time and route that the counts need are kept for the events.
    ts, route = F.col("ts"), F.col("route")
    decoded = decode_lines(lines, (*EVENT_FIELDS, *extra)).withColumns(
        {"ts": event_time(F.col("timestamp")), "route": route_of(F.col("eventid"))})
    decoded = decoded.withColumn("valid", F.coalesce(F.col("is_object") & is_valid(ts), F.lit(False)))
    valid = decoded.observe(counted, *_line_counts(F.col("valid"), route)).filter("valid")
    return with_order(with_duration(valid)).select(
        "file_name", "line_no", *EVENT_FIELDS, *extra, "has_duration", "ts", "sensor", "base_name", "is_active", "route")


def login_events(valid: DataFrame) -> DataFrame:
    """Login attempts with credentials defaulted to '' and cut to the stored widths."""
    return valid.filter(F.col("route") == "login").select(
        "file_name", "line_no",
        F.col("session").alias("session_id"),
        F.col("ts").alias("timestamp"),
        F.substring(F.coalesce("username", F.lit("")), 1, USERNAME_WIDTH).alias("username"),
        F.substring(F.coalesce("password", F.lit("")), 1, PASSWORD_WIDTH).alias("password"),
        (F.col("eventid") == LOGIN_SUCCESS).alias("is_success"),
    )


def command_events(valid: DataFrame) -> DataFrame:
    """Command lines with the full input text ('' when absent)."""
    return valid.filter(F.col("route") == "command").select(
        "file_name", "line_no",
        F.col("session").alias("session_id"),
        F.col("ts").alias("timestamp"),
        F.coalesce("input", F.lit("")).alias("input"),
    )


def reported_duration() -> Column:
    """Reported duration in whole seconds: missing 0, null or junk NULL, half away from zero."""
    return F.when(F.col("has_duration"), to_int_half_away(F.col("duration"))).otherwise(F.lit(0))


def close_events(valid: DataFrame) -> DataFrame:
    """Session closes with end time and the reported (not computed) duration."""
    return valid.filter(F.col("route") == "close").select(
        "file_name", "line_no",
        F.col("session").alias("session_id"),
        F.col("ts").alias("end_time"),
        reported_duration().alias("duration_seconds"),
    )


def route_events(valid: DataFrame) -> DataFrame:
    return valid.select("file_name", "line_no", "eventid", "route")


def event_times(lines: DataFrame) -> DataFrame:
    """Every decoded event with its raw timestamp text and parsed time."""
    return parse_events(lines).select(
        "file_name", "line_no", F.col("timestamp").alias("raw"),
        event_time(F.col("timestamp")).alias("ts"))


def _line_counts(valid: Column | None = None, route: Column | None = None) -> list[Column]:
    """Counts over decoded lines: all, skipped, invalid, and valid ones per route.

    ``valid`` and ``route`` are columns that hold these already.
    """
    object_ = F.col("is_object")
    valid = is_valid() if valid is None else valid
    route = route_of(F.col("eventid")) if route is None else route
    return [F.count(F.lit(1)).alias("lines"), F.count_if(~object_).alias("skipped"),
            F.count_if(object_ & ~valid).alias("invalid"),
            *[F.count_if(object_ & valid & (route == r)).alias(r) for r in (*ROUTES, "other")]]


def ingest_counts(lines: DataFrame) -> DataFrame:
    """Lines read, skipped, invalid, and valid events per route, in one pass.

    A single global aggregate of conditional counts (partial per task, one
    tiny final merge), then unpivoted so every category is present.
    """
    counts = decode_lines(lines).agg(*_line_counts())
    return counts.unpivot([], counts.columns, "category", "n")
