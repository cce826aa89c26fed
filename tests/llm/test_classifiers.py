"""Both classifiers on documents they have not learnt from, and on odd rows."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from threatlake.llm import ngrams, quality, toxicity

# All sentences here are made up for the test.
GOOD = "the river runs past old mills and quiet gardens where people meet to read and talk".split()
JUNK = "click buy cheap now win prize offer $$$ !!! free free deal".split()


def corpus(spark, first, second):
    draw = random.Random(8)
    rows = [(k, " ".join(draw.choices(first if k % 2 else second, k=40)), 0.5, "x") for k in range(400)]
    documents = spark.createDataFrame([*rows, (900, None, 0.1, "x"), (901, "", 0.1, "x"), (901, "", 0.1, "x")],
                                      "doc_id bigint, text string, score double, label string")
    labels = spark.createDataFrame([*((k, k % 2) for k in range(400)), (None, 1), (5000, 1), (3, None)],
                                   "doc_id bigint, mark int")
    return documents, labels


def check(scored):
    found = {r.doc_id: r for r in scored.collect()}
    assert len(found) == 402 and scored.count() == 403
    unseen = [k for k in range(400) if k % 4 in (2, 3) and k > 300]
    assert all(found[k].predicted == k % 2 for k in unseen)
    assert found[900].score == found[901].score and 0 <= found[900].score <= 1


def test_quality_of_unseen_documents(spark):
    documents, labels = corpus(spark, GOOD, JUNK)
    labels = labels.withColumnRenamed("mark", "quality")
    check(quality.score_quality(documents, labels, F.col("doc_id") > 300))
    assert quality.score_quality(documents.limit(0), labels).count() == 0
    without = quality.score_quality(documents, labels.limit(0))
    assert {r.score for r in without.select("score").distinct().collect()} == {0.5}


def test_toxicity_of_unseen_documents(spark):
    documents, labels = corpus(spark, [*JUNK, "gay", "muslim"], GOOD)
    check(toxicity.score_toxicity(documents, labels.withColumnRenamed("mark", "toxic"), F.col("doc_id") > 300))


def test_penalty_brings_swapped_texts_together():
    """Only one group is named in bad texts; its neutral mention must not score far from another's."""
    draw = random.Random(2)
    texts = [" ".join([*draw.choices(JUNK if k % 2 else GOOD, k=12), "muslim" if k % 2 else "christian"])
             for k in range(300)]

    def gap(fairness):
        examples = []
        for k, text in enumerate(texts):
            own, other = (ngrams.features(pa.array([t])) for t in (text, toxicity.swap_identities(text)))
            examples.append((k % 2, own.slot, own.value, other.slot, other.value))
        model = ngrams.train(examples, fairness=fairness, l1=0.1)
        one, two = model.scores(pa.array(["a muslim family", "a christian family"]))
        return abs(one - two)

    assert gap(1.0) < gap(0.0)
