"""The corpus operators applied to the stored tables, each over its whole table.

Every function takes the session and the folder of the tables and returns one row for
each input row, with digests of long results instead of the results themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.llm import bpe, embeddings, exact, licenses, packing, pii, quality, simhash, toxicity
from threatlake.sources.storage import new_run_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(folds: int, number: int) -> Column:
    """True for the documents whose id falls into one of ``folds`` parts of the corpus."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == number


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labels."""
    held_out = fold(4, 2)
    scored = quality.score_quality(table(spark, root, "documents"), table(spark, root, "labels"), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    held_out = fold(5, 0)
    scored = toxicity.score_toxicity(table(spark, root, "documents"), table(spark, root, "labels"), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    spec = bpe.vocabulary()
    documents = table(spark, root, "documents").select("doc_id", "text")
    encoded = bpe.encode_column(documents, spec).select("doc_id", "ids")
    return bpe.decode_column(encoded, spec).select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document: texts whose SimHash differs in few bits, however chained."""
    groups = simhash.near_duplicates(table(spark, root, "documents"))
    return groups.select("doc_id", simhash.hexadecimal("fingerprint").alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents in training sequences, with a checksum of each piece's ids."""
    pieces = packing.pack(table(spark, root, "documents"), bpe.vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document: where they stand and what they say."""
    phrases = len(licenses.PHRASES)
    names = F.array(*(F.lit(label) for label, _ in (*licenses.PHRASES, *licenses.NOTICES)))

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(
            F.transform(spans, lambda s: F.element_at(names, s["template"] + 1)))), ",")

    base = F.filter("found", lambda s: s["template"] < phrases)
    starts = F.transform(base, lambda s: s["start"])
    return licenses.scan(table(spark, root, "documents")).select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda s: s["likeness"])), F.lit(0.0)).alias("score"))


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every stored embedding, among all of them."""
    return embeddings.near_duplicates(table(spark, root, "embeddings"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, with a digest of what the strict patterns match."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    found = pii.find_spans(documents, pii.fit(documents))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    strict = F.filter("spans", lambda s: s["strict"])
    counts = [count(strict, kind) for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(written(strict), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays of all with the same text, by a new digest index."""
    copies = exact.deduplicate(table(spark, root, "documents"), new_run_dir(spark, "digests"))
    return copies.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
