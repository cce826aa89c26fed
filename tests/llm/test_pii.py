"""Personal data: strict patterns against plain regular expressions, and what the field adds."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from threatlake.llm import pii

# All addresses and numbers here are made up for the test.
PIECES = st.lists(st.sampled_from(
    ["a", "b.c", "@", ".", "-", "_", "+", "1", "25", "256", "4111111111111111", " ", "(", ")", "é", "x@y.zz", "1.2.3.4"]
)).map("".join)


def plain_spans(text):
    def digits(s):
        return re.sub("[^0-9]", "", s)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and sum(
            sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits(s)))) % 10 == 0),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return [(kind, *m.span()) for kind, rule, ok in rules for m in re.finditer(rule, text) if ok(m[0])]


@settings(max_examples=400)
@given(PIECES)
def test_strict_spans_match_plain_expressions(text):
    assert pii.strict_spans(text) == plain_spans(text)


def rows():
    draw = random.Random(4)
    for k in range(240):
        phone = f"+1 ({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"
        address = ".".join(str(draw.randrange(1, 255)) for _ in range(4))
        yield (k, f"words before {draw.choice([phone, address, f'ab.{k}@mail.example.com'])} and after, version 3.{k % 9} of 200{k % 9}")


def test_field_adds_looser_forms_and_spares_plain_numbers(spark):
    frame = spark.createDataFrame([*rows(), (900, None), (901, "")], "doc_id bigint, text string")
    weights = pii.fit(frame)
    assert [s[:3] for s in pii.find("please call (212) 555-0187 now", weights)] == [("phone", 12, 26)]
    assert pii.find("in 2019 some 4500 people, version 2.0 of 12 parts", weights) == []
    clean = {r.doc_id: r.text for r in pii.redact_documents(frame, weights).collect()}
    assert clean[900] is None and clean[901] == ""
    assert all("555-" not in t and "@" not in t for t in clean.values() if t)
    assert pii.find_spans(frame.limit(0), np.zeros_like(weights)).count() == 0


def test_every_place_in_a_long_list_is_looked_at(spark):
    weights = pii.fit(spark.createDataFrame([*rows()], "doc_id bigint, text string"))
    numbers = [f"(212) 555-{k:04}" for k in range(1000, 1600)]  # made up for the test
    text = " or ".join(numbers)
    assert [text[a:b] for _, a, b, _ in pii.find(text, weights)] == numbers


def test_numbers_in_pairs_are_found(spark):
    texts = [(k, text + " more" * (k % 60)) for k, text in rows()]  # the length decides how a number is rewritten
    weights = pii.fit(spark.createDataFrame(texts, "doc_id bigint, text string"))
    for number in ("06 12 34 56 78", "55-12-34-56"):  # made up for the test
        assert pii.find(f"please call {number} now", weights) == [("phone", 12, 12 + len(number), False)]
    assert pii.find("between 10 and 12 of 34 parts, 5 or 6 at a time", weights) == []


#: Dates, times, years, ranges, amounts, lists and identifiers, none of them personal data.
PLAIN = ["2024-01-15 12:30:45", "1999-2003-2007", "2001 2002 2003", "123-45-6789", "10-12-14-16-18", "15.01.2024 08:15",
         "2024-01-15T12:30:45.123456Z", "1914-1918", "12.345.678", "1 234 567 890", "3.14159265", "978-3-16-148410-0",
         "1 2 3 4 5 6 7 8 9", "10000-20000", "2024/01/15", "12/31/1999", "20240115123045", "versions 10.2.300.4000"]


def test_numbers_that_are_no_personal_data_stay(spark):
    texts = [(k, text + " more" * (k % 60)) for k, text in rows()]
    weights = pii.fit(spark.createDataFrame(texts, "doc_id bigint, text string"))
    for number in PLAIN:
        for text in (number, f"on {number} there", f"from {number}, and then {number}."):
            assert pii.redact(text, [dict(zip(("kind", "start", "end"), s)) for s in pii.find(text, weights)]) == text


def every_division(text, weights):
    """Best total score over all ways to choose candidates that don't overlap."""
    tokens = [t.span() for t in pii.TOKEN.finditer(text)]
    spans = pii.candidates(text, tokens, 0, len(tokens))
    if not spans:
        return 0.0
    _, scores = pii.scored(text, [(tokens[i][0], tokens[j - 1][1]) for i, j in spans], weights)
    options = [(i, j, top) for (i, j), top in zip(spans, scores.max(axis=1)) if top > 0]

    def most(at, left):
        return max([0.0, *(top + most(j, left) for i, j, top in left if i >= at)])

    return most(0, options)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from(["212", "555", "-", " ", "0187", "(", ")", "x@y.zz", "1.2.3.4", ".", "+1", "06 12"]), max_size=9),
       st.integers(0, 5))
def test_chosen_spans_have_the_best_total(pieces, seed):
    text = "".join(pieces)
    weights = np.random.default_rng(seed).normal(size=(len(pii.describe("0", 0, 1)), len(pii.KINDS)))
    found = pii.best(text, weights)
    assert all(a[2] <= b[1] for a, b in zip(found, found[1:]))
    total = 0.0
    if found:
        _, scores = pii.scored(text, [(a, b) for _, a, b in found], weights)
        total = sum(row[pii.KINDS.index(kind)] for row, (kind, _, _) in zip(scores, found))
    assert abs(total - every_division(text, weights)) < 1e-9
