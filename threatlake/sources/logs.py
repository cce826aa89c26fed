"""Honeypot log files as a DataFrame of lines with their positions.

Sensors write one JSON event per line to ``<sensor>/cowrie.json`` and rotate
it either by date (``cowrie.json.2026_10_23``) or by number
(``cowrie.json.1`` newest). A line is identified by ``file_name`` (sensor
directory and base name) and its 1-based ``line_no``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatlake.operators.events import with_position
from threatlake.operators.ranking import global_rank
from threatlake.schemas import LINES
from threatlake.session import ensure_checkpoint_dir


def empty_lines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LINES)


# Broadcast the split offsets only up to this many rows (about 100 bytes
# each); beyond it the offsets are joined by a shuffle on (file, split).
MAX_BROADCAST_SPLITS = 500_000


def _sized(splits: DataFrame) -> DataFrame:
    """The split-offset table, materialised once and broadcast if its row count allows.

    One row per file split, so it grows with the bytes read; a reliable
    checkpoint fixes it (and the line ids it was computed from) before it
    is counted and used.
    """
    if splits.isStreaming:
        return F.broadcast(splits)
    ensure_checkpoint_dir(splits.sparkSession)
    fixed = splits.checkpoint(eager=True)
    return F.broadcast(fixed) if fixed.count() <= MAX_BROADCAST_SPLITS else fixed


def with_line_numbers(raw: DataFrame) -> DataFrame:
    """Number lines within each file from a text scan with file metadata.

    The text reader keeps line order inside each file split, and one split's
    lines are contiguous in its partition, so a line's number is its
    position in the split plus the lines of earlier splits of the file. Only
    one small row per split is aggregated; no line moves.
    """
    tagged = raw.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    splits = tagged.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = tagged.join(_sized(splits), ["_path", "_block"])
    return numbered.select(
        F.regexp_extract("_path", r"([^/]+/[^/]+)$", 1).alias("file_name"),
        (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def read_logs(spark: SparkSession, pattern: str) -> DataFrame:
    """Every rotated and active log file matching ``pattern``, read to the end.

    A pattern that matches nothing gives an empty frame, not an error.
    """
    try:
        raw = spark.read.option("lineSep", "\n").text(pattern)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_lines(spark)
    return with_line_numbers(raw)


def log_line_order(lines: DataFrame) -> DataFrame:
    """Reading position of every line, blank and broken ones included.

    Within a sensor, rotated files sort by base name as text (so
    ``cowrie.json.10`` precedes ``cowrie.json.2``) and the active file comes
    last; ``seq`` numbers all lines from 1 in (sensor, file, line) order.
    """
    positioned = with_position(lines.select("file_name", "line_no"))
    ranked = global_rank(positioned, ["sensor", "is_active", "base_name", "line_no"], name="seq")
    return ranked.select("file_name", "line_no", "sensor", "base_name", "seq")
