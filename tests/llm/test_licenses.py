"""License scans against a plain search for the phrases, and notices with changed words."""

import re

from threatlake.llm import licenses


def plain_places(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    places = []
    for number, (_, phrase) in enumerate(licenses.PHRASES):
        known = phrase.encode().split()
        places += [(number, at) for at in range(len(words)) if words[at:at + len(known)] == known]
    return len(words), sorted(places)


def test_phrases_and_notices(spark):
    notice = licenses.NOTICES[1][1].split()
    changed = " ".join([*notice[:9], "own", "very", *notice[9:20], *notice[21:]])
    texts = [None, "", "under the MIT license", "x Under-the mit. License under the mit license", "CC BY NC by nc cc by nc",
             "apache license version 2 " * 300, "apache license, version 3", "é under the mit licensé", f"start {changed} end",
             "permission is hereby granted to read this", "under the mit license"]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)],
                                  "doc_id bigint, text string, run int, found string")
    rows = {r.doc_id: r for r in licenses.scan(frame).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        base = sorted((s.template, s.start) for s in rows[i].found if s.template < len(licenses.PHRASES))
        assert (rows[i].n_words, base) == plain_places(text)
    notices = [i for i in rows if any(s.template >= len(licenses.PHRASES) for s in rows[i].found)]
    assert notices == [8] and licenses.scan(frame.limit(0)).count() == 0


def test_documents_without_an_id(spark):
    texts = ["under the MIT license", "nothing here", None, f"start {licenses.NOTICES[1][1]} end"]
    frame = spark.createDataFrame([(None, t) for t in texts] + [(k, t) for k, t in enumerate(texts)],
                                  "doc_id bigint, text string")
    rows = licenses.scan(frame).collect()
    without, with_id = (sorted(str((r.n_words, r.found)) for r in rows if (r.doc_id is None) == k) for k in (True, False))
    assert without == with_id and sum("template" in r for r in without) == 2
