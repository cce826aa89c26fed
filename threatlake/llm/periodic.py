"""Runs of repeated words, caught while words are appended.

A run is a longest stretch of words with a period: words one period apart are equal, and the
stretch holds two periods or more. Its first period alone says all that it says.

Words arrive at the end of a growing sequence. Every completed block whose length is a power
of two has a catcher: it waits for words that equal its own to end the sequence, at distances
of about two to four times its length. Each word that is appended moves these comparisons on
by one. A run's first period is long enough to hold a whole block, so a catcher meets each run
at the latest when its second period is complete. What it catches is followed to both sides,
merges with what other blocks caught of the same run, and grows with further words.

Windows of twice the length are hashed from two windows of the length before, and comparisons
are made for many appended words at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from threatlake.llm.arrow import BASE, mixed, with_columns

#: Words that a run must have at least.
SHORTEST = 12
#: Words compared at first when a repetition is followed; each further step doubles.
FIRST_STEP = 32
RUNS = "array<struct<start bigint, length bigint, period bigint>>"


class Catchers:
    """Runs of a sequence of whole numbers that grows at its end."""

    def __init__(self, shortest: int = SHORTEST):
        self.words = np.zeros(0, np.uint64)
        self.shortest = shortest
        # The longest blocks that a run of the shortest length holds, whatever its period.
        self.least_block = 1 << ((-(-shortest // 2) + 1) // 2).bit_length() - 1
        self.windows: dict[int, np.ndarray] = {}
        self.ends: dict[tuple[int, int], int] = {}  # of repetitions, by start and period

    def append(self, words: np.ndarray) -> None:
        """Take in further words; those that belong together must have equal numbers."""
        before, self.words = len(self.words), np.concatenate([self.words, words])
        total = len(self.words)
        for (start, period), end in self.ends.items():
            if end == before:
                self.ends[start, period] = self._end(before, period)
        length, new = 1, words
        while len(new):
            windows = np.concatenate([self.windows.get(length, new[:0]), new])
            first = total - length + 1 - len(windows)
            if length >= self.least_block:
                self._catch(length, windows, first, before)
            self.windows[length] = windows[-5 * length:]
            start = max(0, before - 2 * length + 1) - first
            ahead = windows[start + length:]
            new = mixed(windows[start:start + len(ahead)] * np.uint64(BASE) + ahead)
            length *= 2

    def _catch(self, length: int, windows: np.ndarray, first: int, before: int) -> None:
        """Compare blocks of one length with the windows that end in the new words."""
        nearest = 1 if length == self.least_block else 2 * length - 1
        farthest = 4 * length - 2
        block = -(-max(first, before - length + 1 - farthest) // length) * length - first
        ahead = np.concatenate([windows[block + nearest:], np.zeros(farthest, np.uint64)])
        ahead = sliding_window_view(ahead, farthest - nearest + 1)[::length]
        blocks = windows[block::length][:len(ahead)]
        caught = np.flatnonzero(blocks[:, None] == ahead[:len(blocks)])
        number, step = np.divmod(caught, farthest - nearest + 1)
        at, period = first + block + number * length, nearest + step
        new = (at + period > before - length) & (at + period + length <= len(self.words))
        at, period = at[new], period[new]
        if not len(at):
            return
        inside = self._known(length, at, at + period + length)
        at, period = at[~inside], period[~inside]
        order = np.lexsort((at, period))
        last, end = 0, 0
        for a, p in zip(at[order].tolist(), period[order].tolist(), strict=True):
            if p != last or a + p + length > end:
                last, end = p, self._end(a + p + length, p)
                self.ends[self._start(a, p), p] = end

    def _known(self, length: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Which stretches lie within a repetition of a period no longer than a block.

        They have that repetition's period too, so there is nothing new about them.
        """
        known = np.array([(s, e) for (s, p), e in self.ends.items() if p <= length], np.int64).reshape(-1, 2)
        known = known[np.argsort(known[:, 0], kind="stable")]
        reach = np.maximum.accumulate(np.append(0, known[:, 1]))
        return reach[np.searchsorted(known[:, 0], start, "right")] >= end

    def _end(self, at: int, period: int) -> int:
        """The first place from ``at`` on whose word is not that of one period before."""
        step, total = FIRST_STEP, len(self.words)
        while at < total:
            new = self.words[at:at + step]
            other = new != self.words[at - period:at - period + len(new)]
            place = int(other.argmax())
            if other[place]:
                return at + place
            at, step = at + len(new), 2 * step
        return total

    def _start(self, at: int, period: int) -> int:
        """The first place of the stretch before ``at`` whose words come again one period later."""
        step = FIRST_STEP
        while at > 0:
            step = min(step, at)
            other = (self.words[at - step:at] != self.words[at - step + period:at + period])[::-1]
            place = int(other.argmax())
            if other[place]:
                return at - place
            at, step = at - step, 2 * step
        return 0

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, smallest period) of all runs so far, by start, then period."""
        found: dict[tuple[int, int], int] = {}
        for (start, period), end in self.ends.items():
            if end - start >= max(self.shortest, 2 * period):
                found[start, end] = min(period, found.get((start, end), period))
        return sorted((start, end - start, period) for (start, end), period in found.items())


class Numbers(dict):
    """A number for each word, given when it is first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def runs_of(texts: list[list[bytes]], shortest: int = SHORTEST) -> list[list[tuple[int, int, int]]]:
    """Runs of each text, given as its words. A word that occurs nowhere else ends each text."""
    numbers = Numbers()
    stream = []
    for row, words in enumerate(texts):
        stream += map(numbers.__getitem__, words)
        stream.append((1 << 40) + row)
    catchers = Catchers(shortest)
    catchers.append(np.array(stream, np.uint64))
    offsets = np.cumsum([0, *(len(words) + 1 for words in texts)])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in catchers.runs():
        row = int(np.searchsorted(offsets, start, "right")) - 1
        found[row].append((start - int(offsets[row]), length, period))
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, each run cut down to its first period."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join([words[k] for k in np.flatnonzero(kept)])


def find_runs(documents: DataFrame, text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """``documents`` with ``runs`` and ``collapsed``, the text with each run cut to one period.

    Words are what stands between spaces, tabs and line breaks, numbered from 0, and are equal
    if all their bytes are. A run has ``shortest`` words or more, and at least two periods.
    Null and empty texts have no runs and an empty ``collapsed``. Input columns named ``runs``
    or ``collapsed`` are replaced.
    """
    fields = ("start", "length", "period")
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in fields]))

    def look(part: pa.RecordBatch) -> list[pa.Array]:
        texts = [(t or "").encode().split() for t in part[text].to_pylist()]
        runs = runs_of(texts, shortest)
        found = [[dict(zip(fields, run, strict=True)) for run in own] for own in runs]
        collapsed = [collapse(words, own).decode() for words, own in zip(texts, runs, strict=True)]
        return [pa.array(found, kind), pa.array(collapsed, pa.string())]

    return with_columns(documents, f"runs {RUNS}, collapsed string", look, text)
