"""SimHash near-duplicates: every pair of fingerprints within a few bits is found.

A document's fingerprint has a bit set where most hashes of its word shingles have it
set. Fingerprints within ``RADIUS`` bits of each other are linked, and linked documents
form groups.

Links are found by covering hashing. Each bit position gets a non-zero vector of
``RADIUS + 1`` bits, and each non-zero vector v of that length a mask: the positions
whose vector has an odd number of bits in common with v. For any ``RADIUS`` positions
some v has an even number in common with each of their vectors, so its mask leaves out
all the places where a linked pair differs: the pair is equal under that mask. Nothing
is left to chance.

A mask keeps about half of the bits. Groups that stay large under it (a text copied
with small edits) are divided by further masks over the bits left free; with three
quarters of the bits fixed a group has at most 65,536 fingerprints.
Inside a group each fingerprint is compared with those not yet reached only, and leaves
one link: enough to connect what belongs together, without listing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.llm.arrow import runs, with_columns
from threatlake.operators.graph import connected_components
from threatlake.session import ensure_checkpoint_dir

RADIUS = 4
SHINGLE_WORDS = 4
#: Groups above this size are divided by further masks.
GROUP_LIMIT = 2_000
BIT_PLACES = (np.arange(256, dtype=np.uint8)[:, None] >> np.arange(8)) & 1
BYTE_PLACES = np.arange(8) * 256


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a whole text, as a signed number; a text without words has 0.

    Words are what stands between spaces and line breaks, with A-Z in lower case. A text
    shorter than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:max(0, len(words) - shingle_words)].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, stops, strict=True)], "<u8")
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + BYTE_PLACES).ravel(), minlength=2048)
    set_bits = counts.reshape(8, 256) @ BIT_PLACES * 2 > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view("<i8")[0])


def fingerprints(df: DataFrame, text: str = "text", to: str = "fingerprint",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``df`` with the bigint column ``to``, the SimHash of each whole text (null: 0)."""
    return with_columns(
        df, f"{to} bigint",
        lambda part: [pa.array([fingerprint(t, shingle_words) for t in part[text].to_pylist()], pa.int64())],
        text)


def covering_masks(places: Iterable[int], radius: int = RADIUS) -> list[int]:
    """Masks over the given bit places; any ``radius`` places are outside one of them."""
    vectors = (1 << (radius + 1)) - 1
    masks = [0] * vectors
    for k, place in enumerate(places):
        for v in range(1, vectors + 1):
            if (v & (k % vectors + 1)).bit_count() % 2:
                masks[v - 1] |= 1 << place
    return masks


def signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def further_masks(mask: int, radius: int) -> list[int]:
    """``mask`` widened by covering masks over the places that it leaves free."""
    free = [place for place in range(64) if not mask >> place & 1]
    return [mask | more for more in covering_masks(free, radius)]


def connect(fingerprint: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Pairs of places that connect all fingerprints within ``radius`` bits of each other."""
    links, left = [], np.arange(1, len(fingerprint))
    waiting = [0]
    while len(left):
        if not waiting:
            waiting, left = [int(left[0])], left[1:]
            continue
        at = waiting.pop()
        near = np.bitwise_count(fingerprint[left] ^ fingerprint[at]) <= radius
        if near.any():
            reached = left[near].tolist()
            links += [(at, other) for other in reached]
            waiting += reached
            left = left[~near]
    return links


def near_links(classes: DataFrame, radius: int = RADIUS, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links ``(a, b)`` between the ``node`` values of distinct ``fingerprint`` values.

    Two nodes are connected by links, directly or through others, exactly if a chain of
    fingerprints within ``radius`` bits of each other joins them.
    """
    spark = classes.sparkSession
    ensure_checkpoint_dir(spark)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in runs(batches, ["mask", "kept"]):
            node, print_ = table["node"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
            pairs = []
            for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                if end - start > 1:
                    pairs += [(start + a, start + b) for a, b in connect(print_[start:end], radius)]
            a, b = np.array(pairs, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    def search(rows: DataFrame) -> DataFrame:
        return (rows.repartition("mask", "kept").sortWithinPartitions("mask", "kept")
                .mapInArrow(compare, "a bigint, b bigint"))

    def masked(rows: DataFrame, steps: list[tuple[int, int]]) -> DataFrame:
        table = spark.createDataFrame([(signed(m), signed(w)) for m, w in steps], "mask bigint, wider bigint")
        return (rows.join(F.broadcast(table), "mask")
                .select("node", "fingerprint", F.col("wider").alias("mask"),
                        F.col("fingerprint").bitwiseAND(F.col("wider")).alias("kept")))

    first = further_masks(0, radius)
    rows = (classes.select("node", "fingerprint",
                           F.explode(F.array(*(F.lit(signed(m)).cast("bigint") for m in first))).alias("mask"))
            .withColumn("kept", F.col("fingerprint").bitwiseAND(F.col("mask"))))
    crowded = (rows.groupBy("mask", "kept").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > group_limit).drop("n").checkpoint())
    if crowded.isEmpty():
        return search(rows)
    divided = masked(rows.join(crowded, ["mask", "kept"], "left_semi").drop("kept"),
                     [(m, w) for m in first for w in further_masks(m, radius)])
    return search(rows.join(crowded, ["mask", "kept"], "left_anti")).unionByName(search(divided))


def near_duplicates(documents: DataFrame, row_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``(row_id, fingerprint, component_id)`` for every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest id reachable by links, the document's own included.
    Equal fingerprints count once in the search, so copies cost nothing. Null and empty
    texts have fingerprint 0 and are linked like any other. Ids are whole numbers.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    marked = fingerprints(documents.select(F.col(row_id).cast("bigint").alias("id"), F.col(text).alias("text")),
                          to="fingerprint", shingle_words=shingle_words).drop("text").checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min("id").alias("node"))
    groups = connected_components(near_links(classes, radius))
    roots = classes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(roots, "fingerprint").select(F.col("id").alias(row_id), "fingerprint", "component_id")


def hexadecimal(fingerprint: str) -> Column:
    """A fingerprint column as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
