"""I-Match fingerprints: texts are alike if they share terms that are neither common nor rare.

The lexicon holds the terms whose document frequency lies in a band. A document's
distinct lexicon terms are sorted and hashed once for each of several randomised
lexicons. Each of those is a chain of ever smaller random subsets, and a document uses
the smallest subset that it still has a term of, so a fingerprint keeps most of its
hashes when a part of the text changes, whatever the text's length.

All of it is DataFrame functions. Frequencies are counted term by term over all documents.
The lexicon has a bounded size for any corpus: as each of its terms is in one of 100,000
documents or more, it holds at most 100,000 times as many terms as a document does.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.session import ensure_checkpoint_dir

#: Lexicon terms that share a row of the lexicon's table, on average.
ROW_TERMS = 64
#: Bytes of a row; what it has no room for stands in the next one.
ROW_BYTES = 4 * 72
LEXICONS = 16
#: Shares of all documents between which a lexicon term's frequency lies, at least two documents.
BAND = (0.00001, 0.05)
WORD_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text: str | Column) -> Column:
    """Hashes of the distinct words of a text, sorted; a null text has none."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_BREAK), lambda w: w != "")
    return F.array_sort(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))))


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


class Lexicon(NamedTuple):
    """Terms in a table of equally wide rows.

    A term's remainder names its row, and four of its bytes stand there or in the next row. A term outside
    the band has all of them in common with one that stands there once in millions of times.
    """

    table: bytes
    rows: int

    def holds(self, term: Column) -> Column:
        at = F.pmod(term, F.lit(self.rows)).cast("int") * ROW_BYTES + 1
        return F.contains(F.substring(F.lit(self.table), at, F.lit(2 * ROW_BYTES)), F.unhex(tag(term)))


def tag(term: Column) -> Column:
    """The first four bytes of a term in hexadecimal; the first bit is always set, which keeps leading zeros."""
    return F.substring(F.hex(term.bitwiseOR(F.lit(-(1 << 63)))), 1, 8)


def laid_out(own: dict[int, bytes], rows: int) -> bytes | None:
    """The table of ``rows`` rows and one more; None if something would stand too far from its row."""
    table, over = [], b""
    for row in range(rows + 1):
        if len(over) > ROW_BYTES:
            return None
        held = over + own.get(row, b"")
        table.append(held[:ROW_BYTES].ljust(ROW_BYTES, b"\0"))
        over = held[ROW_BYTES:]
    return None if over else b"".join(table)


def lexicon(documents: DataFrame, text: str = "text", band: tuple[float, float] = BAND) -> Lexicon:
    """The terms whose frequency over all documents is in the band."""
    ensure_checkpoint_dir(documents.sparkSession)
    total = documents.count()
    counted = (documents.select(F.explode(terms(F.col(text))).alias("term"))
               .groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    known = counted.where(F.col("n").between(max(2, band[0] * total), max(2, band[1] * total))).select("term").checkpoint()
    rows, table = 1 + known.count() // ROW_TERMS, None
    while table is None:
        tags = known.groupBy(F.pmod("term", F.lit(rows)).alias("row")).agg(F.collect_list(tag(F.col("term"))).alias("tags"))
        own = {r.row: bytes(r.tags) for r in tags.select("row", F.unhex(F.array_join("tags", "")).alias("tags")).collect()}
        table = laid_out(own, rows)
        rows += 0 if table else 1 + rows // 8
    return Lexicon(table, rows)


def fingerprint(text: str | Column, known: Lexicon) -> Column:
    """``LEXICONS`` hashes of a text's lexicon terms, as hexadecimal numbers joined by ``-``.

    A text without lexicon terms uses all its terms, and one without words has a
    fingerprint that all such texts share.
    """
    def choice(own: Column, lexicon_number: int) -> Column:
        """Hash of the terms in the smallest subset of one chain that has any."""
        draws = F.transform(own, lambda term: F.shiftrightunsigned(F.xxhash64(term, F.lit(lexicon_number)), 20))

        def smallest(drawn: Column) -> Column:
            bound = F.pow(F.lit(2.0), F.floor(F.log2(F.array_min(drawn) + 0.5)) + 1)
            return named(bound, lambda b: F.substring(F.hex(F.xxhash64(F.filter(drawn, lambda d: d < b))), -8, 8))

        return named(draws, smallest)

    def hashes(all_: Column) -> Column:
        chosen = named(F.filter(all_, known.holds), lambda band: F.when(F.size(band) > 0, band).otherwise(all_))
        return named(chosen, lambda own: F.concat_ws("-", *(choice(own, k) for k in range(LEXICONS))))

    return named(terms(text), hashes)


def likeness(one: str | Column, other: str | Column) -> Column:
    """Share of the hashes in which two fingerprints agree, from 0 to 1."""
    same = F.zip_with(F.split(one, "-"), F.split(other, "-"), lambda a, b: (a == b).cast("int"))
    return F.aggregate(same, F.lit(0), lambda total, x: total + x) / F.lit(float(LEXICONS))


def fingerprints(documents: DataFrame, known: Lexicon, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """``documents`` with the string column ``to``, the fingerprint of each whole text.

    Equal texts have equal fingerprints; null and empty texts are equal. A column that
    already has the name ``to`` is replaced.
    """
    return documents.withColumn(to, fingerprint(F.col(text), known))
