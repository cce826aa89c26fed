"""Packing documents into training sequences along a space-filling curve.

A document's hashed words are projected to four dimensions, and the point's place on a
Hilbert curve is its key. Sorted by that key, similar documents are neighbours, and
sequences are filled along the curve, so a sequence holds related texts. Documents are
cut where a sequence is full. Each partition fills its own sequences; what remains at
its end goes into sequences whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threatlake.llm.arrow import find_words, parts, with_columns
from threatlake.llm.bpe import BytePairCodec
from threatlake.llm.ngrams import KINDS

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
DIMENSIONS = 4
CELL_BITS = 10


class LibraryIds(BytePairCodec):
    """Ids from the tokenizers library's own model, which is asked once for each new word."""

    def __init__(self, spec: str):
        super().__init__(spec)
        self.model = Tokenizer.from_str(spec).model

    def word_ids(self, word: str) -> list[int]:
        if not (word.isascii() and word.isprintable()):  # letters, digits and signs stand for themselves
            word = "".join([self.letters[b] for b in word.encode()])
        return [token.id for token in self.model.tokenize(word)]

    def documents(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts, each followed by the end-of-document id."""
        end = np.array([END_OF_DOCUMENT], np.uint32).tobytes()
        return [np.frombuffer(self.encode(text) + end, np.uint32) for text in texts]


@functools.lru_cache(maxsize=2)
def library_ids(spec: str) -> LibraryIds:
    """One table for each Python worker, which keeps its words from task to task."""
    return LibraryIds(spec)


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points with whole coordinates under ``2**bits``.

    The coordinates' bits are turned from the highest down into the curve's Gray code,
    then interleaved.
    """
    x = points.astype(np.int64).T.copy()
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for axis in range(len(x)):
            set_ = (x[axis] & level) != 0
            swap = np.where(set_, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(set_, low, swap)
            x[axis] ^= swap
        level >>= 1
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn, level = np.zeros_like(x[0]), 1 << (bits - 1)
    while level > 1:
        turn ^= np.where(x[-1] & level, level - 1, 0)
        level >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit, axis in itertools.product(range(bits - 1, -1, -1), range(len(x))):
        key = (key << 1) | ((x[axis] >> bit) & 1)
    return key


def curve_keys(texts: pa.Array) -> np.ndarray:
    """Curve place of each text: its words' hashed signs, averaged in each dimension."""
    words = find_words(texts, KINDS)
    count = np.maximum(np.bincount(words.row, minlength=words.rows), 1)
    points = np.empty((words.rows, DIMENSIONS))
    for axis in range(DIMENSIONS):
        signs = ((words.hash >> np.uint64(axis)) & np.uint64(1)).astype(float) * 2 - 1
        points[:, axis] = np.bincount(words.row, signs, minlength=words.rows) / count
    cells = (1 << CELL_BITS) - 1
    return hilbert_keys(np.rint((points + 1) / 2 * cells), CELL_BITS)


def cut(held: list[tuple], ends: np.ndarray) -> tuple[dict[str, list], list[tuple]]:
    """Pieces of the held (id, start, tokens, ids) up to the last of the sequence ``ends``, and the rest."""
    stops = np.cumsum([len(h[3]) for h in held])
    edges = np.unique(np.concatenate([[0], stops, ends]))
    first, after = edges[:-1], edges[1:]
    owner = np.searchsorted(stops, first, "right")
    number = np.searchsorted(ends, first, "right")
    begins = np.concatenate([[0], ends])
    out: dict[str, list] = {name: [] for name in ("id", "start", "ids", "tokens", "sequence", "offset")}
    rest = []
    for a, b, k, n in zip(first.tolist(), after.tolist(), owner.tolist(), number.tolist(), strict=True):
        row_id, start, tokens, ids = held[k]
        at = a - (int(stops[k]) - len(ids))
        piece = ids[at:at + b - a]
        if n == len(ends):
            rest.append((row_id, start + at, tokens, piece))
        else:
            for name, value in zip(out, (row_id, start + at, piece.tobytes(), tokens, n, a - int(begins[n])),
                                   strict=True):
                out[name].append(value)
    return out, rest


def pack(documents: DataFrame, spec: str, row_id: str = "doc_id", text: str = "text",
         size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents in sequences of at most ``size`` tokens (a power of two).

    Returns ``row_id``, ``start`` (tokens of the document before the piece), ``length``,
    ``ids`` (binary, four bytes each), ``doc_tokens``, ``sequence_id`` and ``offset``, the
    piece's place in its sequence. A document's tokens are those of its whole text by the
    tokenizer file ``spec`` and one end-of-document id, which is all that a null or empty
    text has. Copies of a text have equal keys and are dealt by id.
    """
    shared = documents.sparkSession.sparkContext.broadcast(spec)
    rows = documents.select(F.col(row_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    keyed = with_columns(rows, "place bigint", lambda part: [pa.array(curve_keys(part["text"]))], "text")

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held = library_ids(shared.value), []
        sequence = TaskContext.get().partitionId() << 40

        def pieces(ends: np.ndarray) -> pa.RecordBatch:
            nonlocal held, sequence
            out, held = cut(held, ends)
            ids = pa.array(out["ids"], pa.binary())
            columns = [pa.array(out["id"], pa.int64()), pa.array(out["start"], pa.int64()),
                       pa.array([len(i) // 4 for i in out["ids"]], pa.int64()), ids,
                       pa.array(out["tokens"], pa.int64()),
                       pa.array([sequence + n for n in out["sequence"]], pa.int64()),
                       pa.array(out["offset"], pa.int64())]
            sequence += len(ends)
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for part in parts(batch, "text"):
                encoded = known.documents(part["text"].to_pylist())
                held += [(i, 0, len(ids), ids) for i, ids in zip(part["id"].to_pylist(), encoded, strict=True)]
                full = sum(len(h[3]) for h in held) // size
                if full:
                    yield pieces(np.arange(1, full + 1) * size)
        left = sum(len(h[3]) for h in held)
        if left:
            lengths = [1 << bit for bit in range(left.bit_length() - 1, -1, -1) if left >> bit & 1]
            yield pieces(np.cumsum(lengths))

    names = [row_id, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = ["bigint", "bigint", "bigint", "binary", "bigint", "bigint", "bigint"]
    return (keyed.repartitionByRange("place", "id").sortWithinPartitions("place", "id")
            .mapInArrow(fill, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds, strict=True))))
