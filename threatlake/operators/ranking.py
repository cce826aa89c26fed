"""Exact global ranks without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one
task. Here rows are range-partitioned and sorted in parallel, each
partition's row count is taken (one small row per partition), and a
partition's rank offset is the sum of the counts before it. The ranked
frame is checkpointed first so ids cannot change if a task is re-run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlake.session import ensure_checkpoint_dir


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_rank(df: DataFrame, order_cols, name: str = "rank", group_cols=(),
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order_cols`` order.

    With ``group_cols`` the rank restarts for each group; the group columns
    must lead ``order_cols``. The order should be total (break ties with a
    unique column) so that ranks are reproducible.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    n = _partitions(df, partitions)
    tagged = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    keys = ["_pid", *group_cols]
    stats = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per (partition, group): bounded by partitions x groups, so broadcast.
    ranked = tagged.join(F.broadcast(stats.select(*keys, "_off", "_m0")), keys)
    return ranked.withColumn(
        name, (F.col("_off") + F.col("_mid") - F.col("_m0") + F.lit(1)).cast("bigint")
    ).drop("_pid", "_mid", "_off", "_m0")


def running_total(df: DataFrame, order_cols, amount: str, name: str, group_cols=(),
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``amount`` up to and including each row in ``order_cols`` order.

    With ``group_cols``, which lead ``order_cols``, sums restart for each group. Rows are
    range-partitioned, summed within each partition, and moved on by what the partitions
    before hold. The order must be total.
    """
    ensure_checkpoint_dir(df.sparkSession)
    group_cols, order_cols = list(group_cols), list(order_cols)
    keys = ["_pid", *group_cols]
    tagged = (df.repartitionByRange(_partitions(df, partitions), *order_cols)
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sums = (tagged.groupBy(*keys).agg(F.sum(amount).alias("_sum"))
            .withColumn("_off", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum"))
    inside = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    return (tagged.withColumn("_in", F.sum(amount).over(inside)).join(sums, keys)
            .withColumn(name, F.col("_off") + F.col("_in")).drop("_pid", "_in", "_off"))
