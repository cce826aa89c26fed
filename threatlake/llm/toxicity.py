"""Toxicity classifier that does not hold a group's name against a text.

Words that name groups of people turn up often in abuse, so a plain classifier learns
to distrust them. Here each labelled text that names a group is paired with a copy in
which another group of the same sort stands, and training penalises any difference
between the two scores.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.llm import ngrams

#: A document is toxic from this score on.
TOXIC_FROM = 0.5
#: Weight of the squared score difference between a text and its swapped copy.
FAIRNESS = 1.0
#: Identity terms; each may be exchanged for the next one in its row.
IDENTITIES = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("women", "men"), ("woman", "man"), ("female", "male"), ("girls", "boys"),
    ("immigrant", "citizen"), ("immigrants", "citizens"), ("refugees", "residents"),
    ("old", "young"), ("disabled", "healthy"), ("transgender", "cisgender"),
)
NEXT = {a: b for row in IDENTITIES for a, b in zip(row, row[1:] + row[:1], strict=True)}
TERM = re.compile(r"\b(" + "|".join(NEXT) + r")\b", re.IGNORECASE)


def swap_identities(text: str) -> str:
    """The text with every identity term exchanged for another of its sort."""
    return TERM.sub(lambda found: NEXT[found[0].lower()], text)


def score_toxicity(documents: DataFrame, labels: DataFrame, held_out: Column | None = None) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1: toxic).

    Learns ``labels.toxic`` by ``doc_id``, from at most a bounded sample of the rows for
    which ``held_out``, a condition on ``doc_id``, is false. Only the text decides a score.
    Null and empty texts get the same score as each other.
    """
    model = ngrams.fit(
        documents, labels, label="toxic", held_out=held_out, fairness=FAIRNESS,
        swap=lambda texts: pa.array([swap_identities(t) for t in texts.to_pylist()], pa.string()))
    return ngrams.score(documents, model).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
