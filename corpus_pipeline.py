"""Cleans a corpus for language-model training and packs it into sequences.

Each stage takes (spark, docs, root), where ``docs`` has the columns of ``documents`` and
``root`` is the folder of the stored tables. Its result is written as Parquet, and the
next stage reads that.

Stages work on rows, not on ids: rows without an id or with a repeated one are judged by their
own text. Null texts count as empty. Input columns keep their values, also those that have the
name of a column a stage works with, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.llm import bpe, packing, pii, quality, simhash, toxicity
from threatlake.llm.queries import table
from threatlake.sources.storage import new_run_dir, write_table

#: What the stages look at; all other columns are only passed on.
READ = ("doc_id", "text")


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with numbered names for the columns that are only passed on, so that none clashes."""
    return docs.toDF(*(name if name in READ else f"column {k}" for k, name in enumerate(docs.columns)))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    own = set_aside(docs)
    scored = quality.score_quality(own, table(spark, root, "labels"))
    return scored.where("predicted = 1").select(*own.columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    own = set_aside(docs)
    scored = toxicity.score_toxicity(own, table(spark, root, "labels"))
    return scored.where("predicted = 0").select(*own.columns).toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates, the one stored first.

    Rows are numbered and written with their numbers, as ids may be missing or repeated.
    """
    numbered = set_aside(docs).withColumn("row", F.monotonically_increasing_id())
    rows = spark.read.parquet(write_table(numbered, new_run_dir(spark, "corpus"), "numbered"))
    first = simhash.near_duplicates(rows, "row").where("row = component_id").select("row")
    return rows.join(first, "row", "left_semi").select(*numbered.columns[:-1]).toDF(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    cleaned = pii.redact_documents(docs, pii.fit(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of all documents in training sequences, with their token ids."""
    return packing.pack(docs, bpe.vocabulary())


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in turn over the stored documents; returns the packed pieces."""
    folder = new_run_dir(spark, "corpus")
    docs = table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = spark.read.parquet(write_table(stage(spark, docs, root), folder, f"stage{number}"))
    return docs
