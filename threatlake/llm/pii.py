"""Personal data found by a semi-Markov conditional random field.

Text around digits and @ signs is cut into tokens. Every stretch of a few tokens is a
candidate for every kind of personal data, scored on features of the whole stretch:
digits, separators, check digits, what stands beside it. Dynamic programming over the
tokens then chooses boundaries and kinds together, so that candidates don't overlap.

The field is trained on spans that strict patterns find in a bounded sample of documents,
some of them rewritten in looser forms, and others as dates, times, years and lists. A stretch
that can't be of a kind is never given it: an address has four parts up to 255, a card number
has its check digit, and a phone number is no date, amount or list. Whatever the strict
patterns match counts in any case; the field adds what is written otherwise.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.llm.arrow import parts, with_columns

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind string, start bigint, end bigint, strict boolean>>"
#: Tokens that one span may have.
LONGEST = 14
#: Characters that one span may have; an email address has up to 320.
WIDEST = 2000
#: Tokens whose candidates are scored together.
SCORED = 500
#: Characters looked at on either side of a digit group or an @ sign.
AROUND = 24
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A phone number in groups of two digits.
PAIRS = re.compile(r"[0-9]{2}(?:(?: [0-9]{2}){4}|(?:-[0-9]{2}){3,4})")
#: Three digits in a row, parts of an address, or short groups that hold seven digits or more.
SIGNAL = re.compile(r"[0-9]{3,}|[0-9](?:[ ()./-]{0,3}[0-9]){6,}|[0-9]\.[0-9]|@")
TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|\s+|[^\sA-Za-z0-9]")
#: An address written with spaces or brackets around its dots.
LOOSE_ADDRESS = re.compile(r"[0-9]{1,3}(?: ?[\[(]?\.[\])]? ?[0-9]{1,3}){3}")
#: Day, month and year in any order, with one separator.
DATE = re.compile(r"(?<![0-9])(?:[12][0-9]{3}([-/. ])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([-/. ])[0-3]?[0-9]\2[12][0-9]{3})(?![0-9])")
#: Amounts with a separator before each three digits, decimal fractions, and identifiers in groups of 3, 2 and 4.
AMOUNT = re.compile(r"[1-9][0-9]{0,2}([ .])[0-9]{3}(?:\1[0-9]{3})+|[0-9]+\.[0-9]+|[0-9]{3}-[0-9]{2}-[0-9]{4}")
#: Numbers that are no personal data, to be filled with digits.
PLAIN_NUMBERS = ("20{0}-0{1}-1{2} 1{1}:{3}:{4}", "1{2}.0{1}.19{0}", "19{0}-20{3}", "20{0} 20{3} 20{4}", "{0}{3}{4}{0}",
                 "1{1}-2{1}-3{1}-4{1}-5{1}", "{0}{1}-{3}-{4}{0}", "1{1}:{3}:{4}.{0}{3}{4}")
#: Looser ways to write a phone number that the strict pattern leaves out.
LOOSE_PHONES = ("({0}) {1}-{2}", "{0}-{1}-{2}", "{0}.{1}.{2}", "({0}){1} {2}",
                "{3} {4} {5} {6} {7}", "{3}-{4}-{5}-{6}-{7}", "{4}-{5}-{6}-{7}")


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in digits]
    return sum(values[-1::-2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in values[-2::-2]) % 10


def only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all matches of the strict patterns, in the order of ``KINDS``."""
    found, after, at = [], 0, text.find("@")
    while at >= 0:
        start, domain = at, DOMAIN.match(text, at)
        while domain and start > after and text[start - 1] in LOCAL:
            start -= 1
        if domain and start < at:
            found.append(("email", start, domain.end()))
            after = domain.end()
        at = text.find("@", max(at + 1, after))
    found += [("ip", *m.span()) for m in ADDRESS.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text)
              if 13 <= len(d := only_digits(m[0])) <= 19 and passes_luhn(d)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(only_digits(m[0])) <= 15]
    return found


def is_phone(span: str, before: str, after: str) -> bool:
    """Whether a stretch between two pieces of text can be a phone number."""
    groups = re.findall("[0-9]+", span)
    count, first = sum(map(len, groups)), groups[0] if groups else ""
    if not 7 <= count <= (15 if span[0] == "+" else 12) or re.search("[^0-9 ()./+-]", span):
        return False
    if re.search("[0-9]:$", before) or re.match(":[0-9]", after) or DATE.search(span) or AMOUNT.fullmatch(span):
        return False
    if span[0] != "+" and (len(groups) == 1 or min(map(len, groups[1:])) == 1):
        return False
    years = all(len(g) == 4 and "1000" <= g < "2100" for g in groups)
    rising = len({*map(len, groups)}) == 1 and first[0] != "0" and groups == sorted(set(groups))
    return not (years or rising)


def possible(text: str, start: int, end: int) -> list[bool]:
    """For each kind, whether a stretch of the text can be of it."""
    span = text[start:end]
    digits = only_digits(span)
    return ["@" in span and not re.search(r"\s", span) and bool(DOMAIN.search(span)),
            bool(LOOSE_ADDRESS.fullmatch(span)) and all(int(p) < 256 for p in re.findall("[0-9]+", span)),
            13 <= len(digits) < 20 and not re.search("[^0-9 ./-]", span) and passes_luhn(digits),
            is_phone(span, text[max(0, start - 2):start], text[end:end + 2])]


def scored(text: str, spans: list[tuple[int, int]], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of stretches of the text, and their scores for each kind; impossible kinds have minus infinity."""
    features = np.array([describe(text, a, b) for a, b in spans], float).reshape(len(spans), -1)
    return features, np.where([possible(text, a, b) for a, b in spans], features @ weights, -np.inf)


def describe(text: str, start: int, end: int) -> list[bool]:
    """Features of one candidate."""
    span, before, after = text[start:end], text[start - 1:start], text[end:end + 2]
    digits, pieces = only_digits(span), span.split(".")
    letters, groups = any(c.isalpha() for c in span), len(re.findall("[0-9]+", span))
    return [
        True, "@" in span, "@" in span and bool(DOMAIN.search(span)) and " " not in span,
        span[0] == "+", span[0] == "(", letters and "@" not in span,
        before.isalnum() or before in tuple("._%+-@/=#"), after[:1].isalnum() or after[:1] == "@",
        after[:1] in tuple(".-") and after[1:2].isalnum(),
        len(digits) < 7, 7 <= len(digits) < 9, len(digits) in (9, 12), len(digits) == 10, len(digits) == 11,
        13 <= len(digits) < 20, 13 <= len(digits) < 20 and passes_luhn(digits),
        len(pieces) == 4 and all(p.isdecimal() and len(p) < 4 and int(p) < 256 for p in pieces),
        groups == 1, groups in (3, 4), groups > 4, bool(re.search(r"[^A-Za-z0-9@ ().+_%-]|\s\s|\n", span)),
        bool(PAIRS.fullmatch(span)) and not re.match("[ -]?[0-9]", after)
        and not re.search("[0-9][ -]?$", text[max(0, start - 2):start]),
    ]


def candidates(text: str, tokens: list[tuple[int, int]], first: int, last: int) -> list[tuple[int, int]]:
    """(first token, token after the last) of all candidates whose last token is in a range."""
    found = []
    for j in range(first, min(last, len(tokens))):
        end = tokens[j][1]
        if not text[end - 1].isalnum():
            continue
        marked, own = False, []
        for i in range(j, max(-1, j - LONGEST), -1):
            start = tokens[i][0]
            if end - start > WIDEST:
                break
            marked = marked or any(c.isdecimal() or c == "@" for c in text[start:tokens[i][1]])
            if marked and (text[start].isalnum() or text[start] in "+("):
                own.append((i, j + 1))
        found += own[::-1]
    return found


def best(text: str, weights: np.ndarray) -> list[tuple[str, int, int]]:
    """The highest-scoring spans that don't overlap, with their kinds.

    Candidates are scored some tokens at a time, to bound memory; the choice is made over
    the whole text, so no place in it is a border.
    """
    tokens = [t.span() for t in TOKEN.finditer(text)]
    value, last = [0.0] * (len(tokens) + 1), [(-1, 0)] * (len(tokens) + 1)
    done = 0
    for first in range(0, len(tokens), SCORED):
        spans = candidates(text, tokens, first, first + SCORED)
        if spans:
            _, scores = scored(text, [(tokens[i][0], tokens[j - 1][1]) for i, j in spans], weights)
            kind, top = scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()
        for number, (i, j) in enumerate(spans):
            while done < j:
                done += 1
                value[done] = value[done - 1]
            if (total := value[i] + top[number]) > value[j]:
                value[j], last[j] = total, (i, kind[number])
        while done < min(first + SCORED, len(tokens)):
            done += 1
            value[done] = value[done - 1]
    found, j = [], len(tokens)
    while j > 0:
        i, kind_number = last[j]
        if i < 0:
            j -= 1
            continue
        found.append((KINDS[kind_number], tokens[i][0], tokens[j - 1][1]))
        j = i
    return found[::-1]


class Lattice:
    """The tokens of a window of text and all candidates between them."""

    def __init__(self, text: str):
        tokens = [t.span() for t in TOKEN.finditer(text)]
        self.edges = [0, *(end for _, end in tokens)]
        self.spans = candidates(text, tokens, 0, len(tokens))
        places = [(self.edges[i], self.edges[j]) for i, j in self.spans]
        self.features = np.array([describe(text, a, b) for a, b in places], float)
        self.possible = np.array([possible(text, a, b) for a, b in places], bool)
        self.ending: list[list[int]] = [[] for _ in self.edges]
        for number, (_, j) in enumerate(self.spans):
            self.ending[j].append(number)

    def gradient(self, weights: np.ndarray, truth: list[tuple[str, int, int]]) -> np.ndarray:
        """Of the log-likelihood of the true spans, over all ways to divide the tokens."""
        scores, size = np.where(self.possible, self.features @ weights, -np.inf), len(self.edges)
        total = np.logaddexp.reduce(scores, axis=1)
        ahead, behind = np.zeros(size), np.zeros(size)
        starting: list[list[int]] = [[] for _ in self.edges]
        for number, (i, _) in enumerate(self.spans):
            starting[i].append(number)
        for j in range(1, size):
            ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[self.spans[n][0]] + total[n] for n in self.ending[j])])
        for i in range(size - 2, -1, -1):
            behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[self.spans[n][1]] + total[n] for n in starting[i])])
        i, j = np.array(self.spans).T
        likely = -np.exp(ahead[i][:, None] + scores + behind[j][:, None] - ahead[-1])
        places = {(self.edges[a], self.edges[b]): n for n, (a, b) in enumerate(self.spans)}
        for kind, start, end in truth:
            place = places.get((start, end)), KINDS.index(kind)
            if place[0] is not None and self.possible[place]:
                likely[place] += 1
        return self.features.T @ likely


def windows(text: str) -> Iterator[tuple[int, int]]:
    """Parts of a text that may hold personal data."""
    start = end = -1
    for signal in SIGNAL.finditer(text):
        if end < 0 or signal.start() - AROUND > end:
            if end >= 0:
                yield start, min(end, len(text))
            start = max(0, signal.start() - AROUND)
        end = signal.end() + AROUND
    if end >= 0:
        yield start, min(end, len(text))


def examples(text: str, draw: random.Random, longest: int) -> Iterator[tuple[str, list]]:
    """Windows with their strict spans, and again with phone numbers in looser forms and as other numbers.

    Windows of more than ``longest`` characters are left out.
    """
    for start, end in windows(text):
        window = text[start:end]
        if len(window) > longest:
            continue
        truth = strict_spans(window)
        if len({(a, b) for _, a, b in truth}) < len(truth):
            continue
        yield window, truth
        phones = [t for t in truth if t[0] == "phone" and len(only_digits(window[t[1]:t[2]])) >= 10]
        if len(truth) == len(phones) == 1:
            _, a, b = phones[0]
            digits = only_digits(window[a:b])[-10:]
            pairs = [digits[k:k + 2] for k in range(0, 10, 2)]
            loose = draw.choice(LOOSE_PHONES).format(digits[:3], digits[3:6], digits[6:], *pairs)
            yield window[:a] + loose + window[b:], loose_phones(window[:a] + loose + window[b:])
            plain = draw.choice(PLAIN_NUMBERS).format(pairs[0], digits[2], digits[3], *pairs[2:4])
            yield window[:a] + plain + window[b:], []


def train(sample: list[tuple[str, list]], rounds: int = 6, rate: float = 0.3) -> np.ndarray:
    """Weights of each feature for each kind, by stochastic ascent with per-weight rates."""
    weights = np.zeros((len(describe("0", 0, 1)), len(KINDS)))
    weights[0] = -3.0
    seen = np.full_like(weights, 1e-6)
    lattices = [(Lattice(text), truth) for text, truth in sample]
    for turn in range(rounds):
        random.Random(turn).shuffle(lattices)
        for lattice, truth in lattices:
            if lattice.spans:
                slope = lattice.gradient(weights, truth) - 0.001 * weights
                seen += slope * slope
                weights += rate * slope / np.sqrt(seen)
    return weights


def fit(documents: DataFrame, text: str = "text", sample: int = 6_000, most: int = 400,
        longest: int = 400) -> np.ndarray:
    """Weights learnt from the windows of about ``sample`` documents, at most ``most`` of them.

    Windows of more than ``longest`` characters, such as those of long tables, are no examples.
    These bounds hold for a corpus of any size; one task trains. Without examples only the
    strict patterns count.
    """
    share = min(1.0, sample / max(1, documents.count()))
    chosen = documents.select(F.col(text).alias("text")).where(F.col("text").isNotNull()) \
        .where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))

    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                found = [window for t in part["text"].to_pylist() for window, _ in examples(t, random.Random(len(t)), longest)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["text"])

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = sorted({t for batch in batches for t in batch["text"].to_pylist()})
        random.Random(0).shuffle(texts)
        pairs = [(t, strict_spans(t) or loose_phones(t)) for t in texts[:most]]
        yield pa.RecordBatch.from_arrays([pa.array([train(pairs).ravel().tolist()])], ["weights"])

    row = (chosen.mapInArrow(look, "text string").repartition(1).mapInArrow(learn, "weights array<double>").first())
    return np.array(row.weights).reshape(-1, len(KINDS)) if row else train([])


def loose_phones(text: str) -> list[tuple[str, int, int]]:
    """The phone numbers that ``examples`` has rewritten in looser forms."""
    return [("phone", *m.span()) for m in re.finditer(
        r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[-.])[0-9]{3}[-. ][0-9]{4}(?![0-9])"
        r"|(?<![0-9+.-])(?<![0-9] )" + PAIRS.pattern + "(?![ -]?[0-9])", text)
        if is_phone(m[0], text[max(0, m.start() - 2):m.start()], text[m.end():m.end() + 2])]


def find(text: str, weights: np.ndarray) -> list[tuple[str, int, int, bool]]:
    """All spans of a whole text by kind and start; true for those of the strict patterns."""
    spans = [(*span, True) for span in strict_spans(text)]
    taken, near = sorted((start, end) for _, start, end, _ in spans), 0
    for start, end in windows(text):
        for kind, a, b in best(text[start:end], weights):
            while near < len(taken) and taken[near][1] <= start + a:
                near += 1
            if near == len(taken) or taken[near][0] >= start + b:
                spans.append((kind, start + a, start + b, False))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_spans(documents: DataFrame, weights: np.ndarray, text: str = "text", to: str = "spans") -> DataFrame:
    """``documents`` with the column ``to``: kind, start, end and strictness of all spans.

    Places are code points of the whole text, the end excluded. Null and empty texts have
    no spans. A column that already has the name ``to`` is replaced.
    """
    names = ("kind", "start", "end", "strict")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())]))

    def look(part: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([[dict(zip(names, span, strict=True)) for span in find(t or "", weights)]
                          for t in part[text].to_pylist()], kind)]

    return with_columns(documents, f"{to} {SPANS}", look, text)


def redact(text: str, spans: list[dict]) -> str:
    """The text with ``[KIND]`` in place of each span; overlapping spans become one."""
    out, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            out += [text[at:span["start"]], f"[{span['kind'].upper()}]"]
        at = max(at, span["end"])
    return "".join([*out, text[at:]])


def redact_documents(documents: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``documents`` with all personal data in ``text`` replaced by its kind; null stays null."""
    def clean(part: pa.RecordBatch) -> list[pa.Array]:
        names = ("kind", "start", "end")
        return [pa.array([None if t is None else redact(t, [dict(zip(names, s)) for s in find(t, weights)])
                          for t in part[text].to_pylist()], pa.string())]

    order = documents.columns
    return with_columns(documents, f"`{text}` string", clean, text).select(*order)
