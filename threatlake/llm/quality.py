"""Quality classifier: tells well-formed documents from junk.

A logistic regression on hashed word n-grams, trained on labelled documents with
follow-the-regularised-leader updates and scored as sparse dot products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.llm import ngrams

#: A document is kept from this score on.
KEEP_FROM = 0.7


def score_quality(documents: DataFrame, labels: DataFrame, held_out: Column | None = None) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1: keep).

    Learns ``labels.quality`` by ``doc_id``, from at most a bounded sample of the rows for
    which ``held_out``, a condition on ``doc_id``, is false. Only the text decides a score.
    Null and empty texts get the same score as each other.
    """
    model = ngrams.fit(documents, labels, label="quality", held_out=held_out)
    return ngrams.score(documents, model).withColumn(
        "predicted", (F.col("score") >= KEEP_FROM).cast("int"))
