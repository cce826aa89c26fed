"""Writing tables: run folders, appends and JSON exports.

Parquet has no MERGE, so jobs never rewrite a path they read. A job writes
its tables into a fresh run folder (under the session's shared checkpoint
folder unless told otherwise) and readers switch to it; appends go into new
part files of an existing table.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.session import shared_dir
from threatlake.sources.tables import read_existing


#: The folder name of rows without a day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def new_run_dir(spark: SparkSession, kind: str, out_dir: str | None = None) -> str:
    """A folder no earlier run has used: ``<base>/<kind>/<uuid>``."""
    base = (out_dir or shared_dir(spark)).rstrip("/")
    return f"{base}/{kind}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, folder: str, name: str, mode: str = "errorifexists",
                partition_by=None) -> str:
    """Write ``df`` as ``<folder>/<name>.parquet`` and return the path."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def store_days(df: DataFrame, path: str, time_column: str) -> None:
    """Store rows under the UTC day of ``time_column``; a day stored before is replaced.

    Each call adds a new version of the days that ``df`` has rows of and leaves all other
    days alone. Files are never rewritten: ``read_days`` reads a day's newest version.
    """
    stored = _stored_days(df.sparkSession, path)
    version = 1 + max((v for _, v in stored), default=0)
    (df.withColumns({"day": F.to_date(time_column), "version": F.lit(version)})
     .hint("rebalance", "day")  # a busy day is spread over several files
     .write.mode("append").partitionBy("day", "version").parquet(path))


def read_days(spark: SparkSession, path: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Rows stored by day, with their ``day``; only files of the days from ``first`` to ``last`` are opened."""
    newest: dict = {}
    for day, version in _stored_days(spark, path, first, last):
        newest[day] = max(version, newest.get(day, 0))
    folders = [f"{path}/day={day}/version={v}" for day, v in newest.items()]
    if not folders:
        return spark.read.parquet(path).where(F.lit(False)).drop("version")
    return spark.read.option("basePath", path).parquet(*folders).drop("version")


def stored_days(spark: SparkSession, path: str) -> list[str]:
    """The days that rows are stored for at ``path``, in order; no table file is opened for it."""
    return sorted({day for day, _ in _stored_days(spark, path) if day != NO_DAY})


def _stored_days(spark: SparkSession, path: str, first: str | None = None, last: str | None = None) -> list:
    """Days and versions there are at ``path``, read from folder names."""
    rows = read_existing(spark, path)
    folders = {file.rsplit("/", 1)[0] for file in rows.inputFiles()} if rows is not None else ()
    found = [re.search(r"day=([^/]+)/version=(\d+)$", folder).groups() for folder in folders]
    whole = first is None and last is None
    return [(day, int(version)) for day, version in found
            if whole or (day != NO_DAY and (first or day) <= day <= (last or day))]


def append_table(df: DataFrame, path: str) -> None:
    """Add rows as new part files; stored part files are never rewritten."""
    df.write.mode("append").parquet(path)


def export_json(df: DataFrame, path: str) -> None:
    """Write report rows as JSON lines with ISO-8601 times and explicit nulls."""
    (df.write.mode("errorifexists")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss")
     .option("ignoreNullFields", "false")
     .json(path))
