"""Foreign and unique keys of the stored tables, which plain files don't enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.operators.entities import command_key
from threatlake.sources.storage import new_run_dir, write_table
from threatlake.sources.tables import read_table


def marked(rows: DataFrame, parents: DataFrame, foreign: str, number: str | None = None, unique: tuple = ()) -> DataFrame:
    """``rows`` with ``reason``: orphan, repeat, or NULL for those that break no key.

    Orphans have no row in ``parents`` with their ``foreign`` key. Repeats have the ``unique``
    columns of a row with a smaller ``number``.
    """
    known = parents.select(foreign, F.lit(True).alias("known")).distinct()
    found = rows.join(known, foreign, "left").withColumn("known", F.col("known").isNotNull())
    repeated = F.lit(False)
    if number:
        keys = {f"key{k}": column for k, column in enumerate(unique)}
        found = found.withColumns(keys)
        found = found.join(found.groupBy(*keys).agg(F.min(number).alias("first")), [*keys], "left")
        repeated = F.coalesce(F.col(number) > F.col("first"), F.lit(False))
    return found.select(*rows.columns, F.when(~F.col("known"), "orphan").when(repeated, "repeat").alias("reason"))


def enforce_keys(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Check four stored tables against their keys; returns what was found in each.

    Writes the rows that break no key as tables of the same names, and all others with the
    reason to the folder ``quarantine`` beside them. Checking the written tables finds nothing.
    """
    run = new_run_dir(spark, "keys", out_dir)
    attackers = read_table(spark, root, "attackers")
    write_table(attackers, run, "attackers")
    logins = ("session_id", ("attempt_id", tuple(F.col(c) for c in ("session_id", "timestamp", "username", "password", "is_success"))))
    commands = ("session_id", ("cmd_id", (F.col("session_id"), F.col("timestamp"), command_key(F.col("input")))))
    checks = {"sessions": ("src_ip", ()), "attacker_geolocation": ("src_ip", ()), "auth_attempts": logins, "commands": commands}
    counts = []
    for name, (foreign, unique) in checks.items():
        parents = attackers if foreign == "src_ip" else spark.read.parquet(f"{run}/sessions.parquet")
        found = spark.read.parquet(write_table(marked(read_table(spark, root, name), parents, foreign, *unique), f"{run}/checked", name))
        write_table(found.where("reason is null").drop("reason"), run, name)
        write_table(found.where("reason is not null"), f"{run}/quarantine", name)
        counts.append(found.agg(
            F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("reason") == "orphan").alias("orphans"),
            F.count_if(F.col("reason") == "repeat").alias("repeats"), F.count_if(F.col("reason").isNull()).alias("kept_rows"),
        ).select(F.lit(name).alias("table_name"), "*"))
    result = counts[0]
    for count in counts[1:]:
        result = result.unionByName(count)
    return result
