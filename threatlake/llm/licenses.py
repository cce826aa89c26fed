"""License scans by diagonal voting.

Every run of three words in every document is hashed and joined with the runs of known
license phrases and notices. A hit votes for a diagonal: the document's place minus the
template's. A copy of a template gathers its votes on one diagonal, and a copy with
words put in or left out on neighbouring ones, which are merged. What they span is then
compared with the template, word by word.
"""

from __future__ import annotations

import difflib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.llm.arrow import find_words, parts, rolling, with_columns

RUN_WORDS = 3
#: Diagonals this close belong to one copy.
NEAR_DIAGONALS = 5
#: Share of a notice's words that must stand in order in a document.
LIKE_FROM = 0.8
#: A phrase marks its license wherever its words stand in a row.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
#: Notices may differ in some words.
NOTICES = (
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
            "and associated documentation files the software to deal in the software without restriction"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of "
                 "the license at"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
)
TEMPLATES = [words.split() for _, words in (*PHRASES, *NOTICES)]
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LETTERS = np.zeros(256, np.uint8)
LETTERS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = 1
FOUND = "array<struct<template int, start bigint, end bigint, likeness double>>"


RUNS = [(tuple(words[k:k + RUN_WORDS]), number, k) for number, words in enumerate(TEMPLATES)
        for k in range(len(words) - RUN_WORDS + 1)]


def own_votes(words: list[str]) -> list[tuple[int, int]]:
    """(template, diagonal) votes of one document's words."""
    places: dict[tuple, list] = {}
    for run, template, place in RUNS:
        places.setdefault(run, []).append((template, place))
    return sorted({(template, at - place) for at in range(len(words) - RUN_WORDS + 1)
                   for template, place in places.get(tuple(words[at:at + RUN_WORDS]), ())})


def verified(words: list[str], votes: list[tuple[int, int]]) -> list[dict]:
    """Spans of a document's words that match the templates for which (template, diagonal) votes were cast."""
    spans, held = [], None
    for template, diagonal in sorted(votes):
        known = TEMPLATES[template]
        if template < len(PHRASES):
            if diagonal >= 0 and words[diagonal:diagonal + len(known)] == known:
                spans.append((template, diagonal, diagonal + len(known), 1.0))
        elif held and held[0] == template and diagonal - held[2] <= NEAR_DIAGONALS:
            held[2] = diagonal
        else:
            held = [template, diagonal, diagonal]
            spans.append(held)
    out = []
    for span in spans:
        if isinstance(span, list):
            template, first, last = span
            known, start, end = TEMPLATES[template], max(first, 0), last + len(TEMPLATES[template])
            blocks = difflib.SequenceMatcher(None, known, words[start:end], autojunk=False).get_matching_blocks()
            share = sum(b.size for b in blocks) / len(known)
            if share < LIKE_FROM:
                continue
            own = [b for b in blocks if b.size]
            span = (template, start + own[0].b, start + own[-1].b + own[-1].size, share)
        out.append(dict(zip(("template", "start", "end", "likeness"), span, strict=True)))
    return out


def scan(documents: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(row_id, n_words, found)`` for each document: all license spans in its whole text.

    ``found`` lists template number, first word, end and likeness. Words are runs of
    digits, letters and non-ASCII signs with A-Z in lower case. Null and empty texts have
    no words. Ids are whole numbers that occur once, or null; votes can't
    be joined to documents without an id, so these are counted where the text is.
    """
    rows = documents.select(F.col(row_id).cast("bigint").alias("id"), F.col(text).alias("text"))

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                words = find_words(part["text"], LETTERS)
                run, first = rolling(words, RUN_WORDS)
                begins = np.searchsorted(words.row, np.arange(words.rows))
                row = words.row[first]
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(row)), pa.array(first - begins[row]), pa.array(run.view(np.int64))],
                    ["id", "at", "run"])

    known = find_words(pa.array([" ".join(t) for t in TEMPLATES]), LETTERS)
    run, first = rolling(known, RUN_WORDS)
    begins = np.searchsorted(known.row, np.arange(known.rows))
    places = documents.sparkSession.createDataFrame(
        list(zip(run.view(np.int64).tolist(), known.row[first].tolist(),
                 (first - begins[known.row[first]]).tolist(), strict=True)),
        "run bigint, template int, place bigint")
    votes = (rows.where("id IS NOT NULL").mapInArrow(hashed, "id bigint, at bigint, run bigint")
             .join(F.broadcast(places), "run")  # some 100 rows, fixed by the templates above
             .groupBy("id", "template", (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.count(F.lit(1)).alias("votes"))
             .groupBy("id").agg(F.collect_list(F.struct("template", "diagonal")).alias("votes")))

    def verify(part: pa.RecordBatch) -> list[pa.Array]:
        counts = np.bincount(find_words(part["text"], LETTERS).row, minlength=part.num_rows)
        found = []
        for at, cast in enumerate(part["votes"].to_pylist()):
            alone = not part["id"][at].is_valid
            text = part["text"][at].as_py() if cast or alone else None
            words = [w.decode() for w in WORD.findall((text or "").encode().lower())]
            found.append(verified(words, own_votes(words) if alone else [(v["template"], v["diagonal"]) for v in cast or ()]))
        kind = pa.struct([("template", pa.int32()), ("start", pa.int64()), ("end", pa.int64()),
                          ("likeness", pa.float64())])
        return [pa.array(counts), pa.array(found, pa.list_(kind))]

    return (with_columns(rows.join(votes, "id", "left"), f"n_words bigint, found {FOUND}", verify, "text")
            .select(F.col("id").alias(row_id), "n_words", "found"))
