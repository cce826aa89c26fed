"""Runs of words against a search of all places and periods."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from threatlake.llm import periodic


def plain_runs(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(shortest, 2 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


@st.composite
def repetitive(draw):
    """A few kinds of words, part of them repeated once more or several times."""
    words = draw(st.lists(st.integers(0, 3), max_size=60))
    for _ in range(draw(st.integers(0, 3))):
        start = draw(st.integers(0, len(words)))
        piece = words[start:start + draw(st.integers(0, 30))]
        words = words[:start] + piece * draw(st.integers(1, 4)) + words[start:]
    return words


@settings(max_examples=300, deadline=None)
@given(repetitive(), st.sampled_from([2, 3, 5, 12, 20]), st.lists(st.integers(0, 400), max_size=5))
def test_runs_match_plain_search_however_words_arrive(words, shortest, cuts):
    catchers = periodic.Catchers(shortest)
    edges = sorted({0, len(words), *(c for c in cuts if c < len(words))})
    for start, end in zip(edges, edges[1:]):
        catchers.append(np.array(words[start:end], np.uint64))
    assert catchers.runs() == plain_runs(words, shortest)


def test_documents_keep_their_columns_and_lose_repetitions(spark):
    chorus = "we sing this line again "
    texts = [None, "", " \t\n", "once only", chorus * 3 + "end", "X x " * 6, "no " * 50_000, chorus * 2]
    frame = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id int, text string, RUNS string")
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic.find_runs(frame).collect()}
    assert found == {
        0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], "once only"), 4: ([(0, 15, 5)], chorus + "end"),
        5: ([(0, 12, 2)], "X x"), 6: ([(0, 50_000, 1)], "no"), 7: ([], (chorus * 2).strip())}
    assert periodic.find_runs(frame.limit(0)).columns == ["doc_id", "text", "runs", "collapsed"]
    assert periodic.find_runs(frame.limit(0)).count() == 0
