"""Arrow batches inside tasks: columns added to a DataFrame, and hashed words of texts.

Texts are handled as the bytes that Arrow already holds end to end, so words are
found and hashed for a whole batch at once instead of one by one.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text handled at a time, to bound a worker's memory; one text is never cut.
PART_BYTES = 1_000_000


def parts(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``PART_BYTES`` of ``column``, or one row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + PART_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def with_columns(df: DataFrame, added: str, compute: Callable[[pa.RecordBatch], list],
                 column: str) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, computed batch by batch.

    ``compute`` takes a record batch and returns one array for each added column.
    Batches are cut by the size of ``column``. An input column that has the name of
    an added one, in any case, is replaced.
    """
    new = T.StructType.fromDDL(added)
    kept = [f for f in df.schema if f.name.lower() not in {n.name.lower() for n in new}]
    names = [f.name for f in kept]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, column):
                yield pa.RecordBatch.from_arrays([*(part[n] for n in names), *compute(part)],
                                                 [*names, *new.names])

    return df.mapInArrow(run, T.StructType([*kept, *new]))


class Words(NamedTuple):
    """Words of a batch of texts: the row and kind of each, its 64-bit hash, and where it lies."""

    row: np.ndarray
    kind: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    rows: int


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 2**64)


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64."""
    out = []
    for base in (BASE, UNBASE):
        row = np.full(length, base, dtype=np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


@functools.lru_cache(maxsize=1)
def part_powers() -> tuple[np.ndarray, np.ndarray]:
    """The powers that a usual part needs; those for a longer text are not kept."""
    return powers(PART_BYTES)


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes spread over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end with A-Z in lower case, and each text's offset."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    return LOWER[raw], at - at[0]


def find_words(texts: pa.Array, kinds: np.ndarray) -> Words:
    """Words of whole texts: longest runs of bytes of one kind other than 0.

    ``kinds`` gives each of the 256 byte values a kind. A-Z count as a-z. Null texts
    have no words. Equal words have equal hashes.
    """
    data, at = text_bytes(texts)
    if not len(data):
        nothing = np.zeros(0, np.int64)
        return Words(nothing, nothing, nothing.astype(np.uint64), nothing, nothing, len(texts))
    kind = kinds[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[at] = True
    cuts = np.flatnonzero(edge)
    inside = kind[cuts[:-1]] != 0
    start, end = cuts[:-1][inside], cuts[1:][inside]
    up, down = part_powers() if len(data) <= PART_BYTES else powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUES[data] * up[:len(data)], out=total[1:])
    hashes = mixed((total[end] - total[start]) * down[start])
    row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, at)))
    return Words(row, kind[start], hashes, start, end, len(texts))


def rolling(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words in a row, and each run's first word."""
    n = len(words.row) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(words.row[:n] == words.row[length - 1:])
    total = np.zeros(len(first), np.uint64)
    for k in range(length):
        total = mixed(total * np.uint64(BASE) + words.hash[first + k])
    return total, first


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``keys`` as tables of whole groups, with each table's group boundaries.

    A group that goes over several batches is put together first; null keys are not allowed.
    """
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cuts = boundaries([batch[k] for k in keys])
        if rest and any(rest[-1][k][-1].as_py() != batch[k][0].as_py() for k in keys):
            table = pa.Table.from_batches(rest)
            yield table, boundaries([table[k].combine_chunks() for k in keys])
            rest = []
        if len(cuts) > 2:
            table = pa.Table.from_batches([*rest, batch.slice(0, cuts[-2])])
            yield table, boundaries([table[k].combine_chunks() for k in keys])
            rest = []
        rest.append(batch.slice(cuts[-2] if len(cuts) > 2 else 0))
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, boundaries([table[k].combine_chunks() for k in keys])


def boundaries(keys: list[pa.Array]) -> np.ndarray:
    """Where groups of equal keys begin, and the end."""
    edge = np.zeros(len(keys[0]) - 1, bool)
    for key in keys:
        values = key.to_numpy(zero_copy_only=False)
        edge |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(edge) + 1, [len(keys[0])]])
