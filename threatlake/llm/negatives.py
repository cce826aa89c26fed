"""Hard negatives: rows of another label that score nearly as high as a row of the same one.

Components are rounded to whole numbers, so scores are exact inner products. Rows are dealt to
shards. A shard has a list of its rows for each dimension, sorted by that component. An anchor
walks all lists at once, from the end that its own component's sign prefers, and scores every
row it meets in full. No row further down can score more than the sum of what the lists show
at the present depth. Once that falls strictly below the last score wanted, the answer is
complete, ties included.

A first search finds each anchor's positives. A second one looks, for each positive, through
the window of scores just below it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlake.llm.embeddings import deal, numbers
from threatlake.session import ensure_checkpoint_dir

#: Components are multiplied by this before they are rounded down.
SCALE = 256
POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this percentage of the positive.
LEAST_PERCENT = 80
#: Fewest shards for the vectors of one length.
SHARDS = 6
#: Anchors that one task looks up in one shard.
TASK_ANCHORS = 10_000
#: Rows read from each list at first; each further step reads four times as many.
FIRST_DEPTH = 16
LONG = 1 << 63


class SortedLists:
    """The rows of a shard, and for each dimension their order by that component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, at: np.ndarray):
        size = float(np.abs(at.astype(float)).max(initial=0)) ** 2 * at.shape[1]
        # Doubles hold these scores exactly, or else Python's whole numbers do.
        self.kind = np.float64 if size < 2 ** 52 else object
        self.ids, self.labels, self.at = ids, labels, at.astype(self.kind)
        self.order = np.argsort(at, axis=0, kind="stable")
        self.values = np.take_along_axis(self.at, self.order, 0)

    def first(self, anchor: int, label: int, at: np.ndarray, windows: list[tuple], count: int) -> list[tuple]:
        """(window number, id, score) of the first ``count`` rows in each window.

        A window is (same label?, least score, most score). Higher scores come first, then
        smaller ids. The anchor's own id is left out.
        """
        total, at = len(self.ids), at.astype(self.kind)
        up, down = np.flatnonzero(at > 0), np.flatnonzero(at < 0)
        scores, seen = np.zeros(total, self.kind), np.zeros(total, bool)
        same, other = (self.labels == label) & (self.ids != anchor), self.labels != label
        done, depth, answers = 0, min(FIRST_DEPTH, total), {}
        while len(answers) < len(windows):
            met = np.zeros(total, bool)
            met[self.order[total - depth:total - done][:, up]] = True
            met[self.order[done:depth][:, down]] = True
            # Beyond half of the rows, the rest costs less than telling them apart.
            met = ~seen if depth == total or np.count_nonzero(met | seen) > total / 2 else met & ~seen
            scores[met] = self.at[met] @ at
            seen |= met
            bound = self.values[total - depth, up] @ at[up] + self.values[depth - 1, down] @ at[down]
            complete = seen.all()
            for number, (alike, least, most) in enumerate(windows):
                if number in answers:
                    continue
                fits = np.flatnonzero(seen & (same if alike else other) & (scores >= least) & (scores <= most))
                chosen = fits[np.lexsort((self.ids[fits], -scores[fits]))[:count]]
                last = scores[chosen[-1]] if len(chosen) == count else least
                if complete or bound < last or bound < least:
                    answers[number] = chosen
            done, depth = depth, min(4 * depth, total)
        return [(number, int(self.ids[k]), int(scores[k])) for number, chosen in answers.items() for k in chosen]


def first_rows(rows: DataFrame, asked: DataFrame, count: int, blocks: int) -> DataFrame:
    """``(anchor, window, other, score)``: the first ``count`` rows in each window of each anchor.

    ``rows`` are dealt to shards. ``asked`` has the anchors with their ``windows``, each a struct
    of alike, least and most. Every block of anchors meets every shard.
    """
    def search(shard: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if shard.num_rows and anchors.num_rows:
            lists = SortedLists(shard["node"].to_numpy(), shard["label"].to_numpy(), numbers(shard["at"]))
            for node, label, at, windows in zip(anchors["node"].to_pylist(), anchors["label"].to_pylist(),
                                                numbers(anchors["at"]), anchors["windows"].to_pylist(), strict=True):
                wanted = [(w["alike"], w["least"], w["most"]) for w in windows]
                found += [(node, *row) for row in lists.first(node, label, at, wanted, count)]
        columns = zip(*found, strict=True) if found else ((),) * 4
        node, window, other, score = (list(c) for c in columns)
        score = [max(-LONG, min(LONG - 1, s)) for s in score]
        return pa.table({"anchor": pa.array(node, pa.int64()), "window": pa.array(window, pa.int32()),
                         "other": pa.array(other, pa.int64()), "score": pa.array(score, pa.int64())})

    keys = ["width", "shard", "block"]
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    shards = rows.select("width", "shard", "node", "label", "at", every.alias("block"))
    anchors = (asked.withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), F.lit(blocks)).cast("int"))
               .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
               .select(*(F.col(c).alias(c) for c in (*keys, "node", "label", "at", "windows"))))  # apart from the shards' own
    found = shards.groupBy(*keys).cogroup(anchors.groupBy(*keys)).applyInArrow(
        search, "anchor bigint, window int, other bigint, score bigint")
    best = Window.partitionBy("anchor", "window").orderBy(F.col("score").desc(), "other")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def mine(vectors: DataFrame, anchors: Column, row_id: str = "vec_id", embedding: str = "embedding",
         label: str = "label", shards: int = SHARDS) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Anchors are the rows for which ``anchors`` is true. An anchor's positives are the first five
    other rows of its label, and each of them gets the first five rows of another label that
    score between 80 and 100 percent of it. There are fewer where no more exist, and none for a
    positive with a negative score.

    Rows take no part if their id, label or vector is null, or if a component is null or not
    finite. Vectors are compared with those of their own length. Of rows with the same id
    the one with the least vector, then label counts. Ids and labels are whole numbers. Scores
    are exact; those beyond a long are given as its limit.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    own = vectors.select(F.col(row_id).cast("bigint").alias("node"), F.col(label).cast("bigint").alias("label"),
                         F.col(embedding).cast("array<double>").alias("at"), F.coalesce(anchors, F.lit(False)).alias("asks"))
    usable = F.forall("at", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rounded = F.transform("at", lambda x: F.floor(x * SCALE))
    rows = (own.where(F.col("node").isNotNull() & F.col("label").isNotNull() & (F.size("at") > 0) & usable)
            .select("node", F.struct(rounded.alias("at"), "label", "asks").alias("row"))
            .groupBy("node").agg(F.min("row").alias("row")).select("node", "row.*")
            .withColumn("width", F.size("at")).checkpoint())
    dealt = deal(rows, shards)
    asked = dealt.where("asks")
    blocks = 1 + rows.where("asks").count() // TASK_ANCHORS

    def window(alike: bool, least: Column, most: Column) -> Column:
        return F.struct(F.lit(alike).alias("alike"), least.alias("least"), most.alias("most"))

    anything = F.array(window(True, F.lit(float("-inf")), F.lit(float("inf"))))
    positives = (first_rows(dealt, asked.withColumn("windows", anything), POSITIVES, blocks)
                 .select("anchor", F.col("other").alias("positive_id"), F.col("score").alias("positive_score"),
                         (F.col("rank") - 1).alias("window")).checkpoint())
    score = F.col("positive_score")
    least = F.ceil(score.cast("decimal(38,0)") * LEAST_PERCENT / 100).cast("bigint")
    windows = positives.groupBy(F.col("anchor").alias("node")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("window", window(False, least, score).alias("own")))),
                    lambda w: w["own"]).alias("windows"))
    negatives = first_rows(dealt, asked.join(windows, "node"), NEGATIVES, blocks)
    return negatives.join(positives, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
