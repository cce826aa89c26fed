"""Exact duplicates, found through a persistent index of text digests.

The index is a table bucketed and sorted by digest, with one row for each text ever seen:
its SHA-256 and the id of the document that stays. A delivery of documents is first reduced
to one row for each text, then a sort-merge anti-join with the index tells which texts are
new, and those are appended. Only the delivery's digests move, never the index or a text.

All of it is DataFrame functions. An append that broke off is completed by running the
same delivery again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.sources.storage import new_run_dir, write_table
from threatlake.sources.tables import read_existing

#: Sorts before any id, so that a document without one stays only if no other has its text.
NO_ID = -(1 << 63)


@contextmanager
def digest_index(spark: SparkSession, path: str, buckets: int | None = None) -> Iterator[tuple[str, int]]:
    """Name of the index at ``path`` as a table of this session, and its number of buckets.

    A new index gets ``buckets`` buckets, by default as many as shuffles have partitions, and
    keeps that number. The name is given up again at the end; the files stay.
    """
    about = read_existing(spark, f"{path}/about")
    if about is None:
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.createDataFrame([(buckets,)], "buckets int").write.parquet(f"{path}/about")
    else:
        buckets = about.first().buckets
    name = f"digests_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} (digest BINARY, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}/digests'")
    try:
        yield name, buckets
    finally:
        spark.sql(f"DROP TABLE {name}")


def deduplicate(documents: DataFrame, index: str, row_id: str = "doc_id", text: str = "text",
                buckets: int | None = None) -> DataFrame:
    """``(row_id, keep_id, group_size, kept, digest)`` for every document of a delivery.

    ``index`` is the folder of the index, made if there is none. Documents are equal if their
    texts are, byte by byte; null counts as empty. Of equal documents in one delivery the one
    with the largest id stays, and none if an earlier delivery had the text: ``keep_id`` then
    names that delivery's document. ``group_size`` counts the delivery's documents with the
    text. Exactly one row of a new text is ``kept``, also where rows repeat or ids are null.
    The same delivery again gives the same answer and adds nothing. One delivery at a time may
    be added. Ids are whole numbers.
    """
    spark = documents.sparkSession
    run = new_run_dir(spark, "exact")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_table(rows, run, name))

    rows = stored(documents.select(
        F.col(row_id).cast("bigint").alias("id"), F.monotonically_increasing_id().alias("number"),
        F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest")), "rows")
    texts = stored(rows.groupBy("digest").agg(
        F.max("id").alias("largest"), F.count(F.lit(1)).alias("group_size"),
        F.max_by("number", F.coalesce("id", F.lit(NO_ID))).alias("chosen")), "texts")
    with digest_index(spark, index, buckets) as (known, parts):
        new = texts.join(spark.table(known).hint("merge"), "digest", "left_anti")
        new.select("digest", F.col("largest").alias("keep_id")).repartition(parts, "digest").write.insertInto(known)
        spark.catalog.refreshTable(known)
        # Written, so that both sides of the last join are shuffled and a text with very many copies can be split.
        decided = stored(texts.join(spark.table(known).hint("merge"), "digest"), "decided")
    return rows.join(decided.hint("merge"), "digest").select(
        F.col("id").alias(row_id), "keep_id", "group_size",
        ((F.col("number") == F.col("chosen")) & F.col("keep_id").eqNullSafe(F.col("largest"))).alias("kept"), "digest")
