"""Explicit schemas for every stored table and intermediate frame.

Nothing is inferred: readers apply these, so a missing file or an extra
column never changes a job's output types.
"""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RISK = DecimalType(5, 2)
COORD = DecimalType(10, 6)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# A raw log line and its position: sensor directory / base name, 1-based line number.
LINES = _struct(("file_name", StringType()), ("line_no", LongType()), ("line", StringType()))

# Decoded event fields, every value kept as text.
EVENT_FIELDS = ("eventid", "session", "src_ip", "timestamp", "username",
                "password", "input", "duration")

ATTACKERS = _struct(
    ("src_ip", StringType()), ("country", StringType()), ("isp", StringType()),
    ("cluster_group", IntegerType()), ("risk_score", RISK),
    ("first_seen", TimestampType()), ("last_seen", TimestampType()),
)

SESSIONS = _struct(
    ("session_id", StringType()), ("src_ip", StringType()),
    ("start_time", TimestampType()), ("end_time", TimestampType()),
    ("duration_seconds", IntegerType()),
)

AUTH_ATTEMPTS = _struct(
    ("attempt_id", LongType()), ("session_id", StringType()), ("timestamp", TimestampType()),
    ("username", StringType()), ("password", StringType()), ("is_success", BooleanType()),
)

COMMANDS = _struct(
    ("cmd_id", LongType()), ("session_id", StringType()), ("timestamp", TimestampType()),
    ("input", StringType()),
)

ATTACKER_GEOLOCATION = _struct(
    ("src_ip", StringType()), ("country", StringType()), ("country_code", StringType()),
    ("city", StringType()), ("latitude", COORD), ("longitude", COORD),
    ("isp", StringType()), ("organization", StringType()), ("asn", StringType()),
    ("updated_at", TimestampType()),
)

GEO_LOOKUPS = _struct(
    ("query", StringType()), ("status", StringType()), ("message", StringType()),
    ("country", StringType()), ("countryCode", StringType()), ("city", StringType()),
    ("lat", DoubleType()), ("lon", DoubleType()), ("isp", StringType()),
    ("org", StringType()), ("as", StringType()),
)

# Responses of several lookup runs, with the time of each answer.
GEO_LOOKUP_RUNS = StructType([GEO_LOOKUPS["query"], StructField("fetched_at", TimestampType(), True),
                              *GEO_LOOKUPS.fields[1:]])

COUNTRY_RANGES = _struct(("network", StringType()), ("country", StringType()))

PREDICTIONS = _struct(
    ("prediction_id", LongType()), ("forecast_run_id", StringType()),
    ("horizon_hours", IntegerType()), ("hour_target", TimestampType()),
    ("predicted_volume", IntegerType()), ("model_name", StringType()),
    ("confidence_lower", IntegerType()), ("confidence_upper", IntegerType()),
    ("risk_level", StringType()), ("note", StringType()), ("created_at", TimestampType()),
)

FEATURE_COLUMNS = ("total_sessions", "success_rate", "total_duration", "total_commands",
                   "attack_frequency", "night_activity_ratio")

FEATURES = _struct(
    ("src_ip", StringType()), ("total_sessions", LongType()), ("success_rate", DoubleType()),
    ("total_duration", LongType()), ("total_commands", LongType()),
    ("attack_frequency", DoubleType()), ("night_activity_ratio", DoubleType()),
)

TABLE_SCHEMAS = {
    "honeypot_lines": LINES,
    "attackers": ATTACKERS,
    "sessions": SESSIONS,
    "auth_attempts": AUTH_ATTEMPTS,
    "commands": COMMANDS,
    "attacker_geolocation": ATTACKER_GEOLOCATION,
    "geo_lookups": GEO_LOOKUPS,
    "geo_lookup_runs": GEO_LOOKUP_RUNS,
    "country_ranges": COUNTRY_RANGES,
    "predictions": PREDICTIONS,
}
