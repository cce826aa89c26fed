"""Sparse logistic regression on hashed word n-grams.

A text's words are its runs of letters and digits and its runs of other signs, with
A-Z in lower case. Its features are all single words and all pairs in a row, hashed
to a fixed number of slots; a word said twice running is one more feature, whichever
word it is. A feature's value grows with the logarithm of its count. Features that few
examples share are left out. Training follows the regularised leader, which leaves most weights at zero, so
a score is a dot product over the few slots that matter.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.llm.arrow import find_words, mixed, parts, with_columns

KINDS = np.full(256, 2, np.uint8)
KINDS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = 1
KINDS[[*range(0, 33)]] = 0
SLOT_BITS = 22
TWICE = np.uint64(0x5851F42D4C957F2D)


@dataclass(frozen=True)
class Features:
    """Sparse rows: the row, slot and value of each non-zero entry, ordered by row."""

    row: np.ndarray
    slot: np.ndarray
    value: np.ndarray
    rows: int


def features(texts: pa.Array, wanted: np.ndarray | None = None) -> Features:
    """Features of whole texts; ``wanted`` (a flag for each slot) leaves the others out."""
    words = find_words(texts, KINDS)
    same = words.row[1:] == words.row[:-1]
    left, right = words.hash[:-1][same], words.hash[1:][same]
    letters = words.kind == 1
    said, by = words.hash[letters], words.row[letters]
    again = by[1:][(said[1:] == said[:-1]) & (by[1:] == by[:-1])]
    slot = (np.concatenate([words.hash, mixed(left * np.uint64(3) + right),
                            np.full(len(again), TWICE)]) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    row = np.concatenate([words.row, words.row[1:][same], again])
    if wanted is not None:
        keep = wanted[slot]
        slot, row = slot[keep], row[keep]
    key, count = np.unique((row << SLOT_BITS) | slot, return_counts=True)
    return Features(key >> SLOT_BITS, key & ((1 << SLOT_BITS) - 1),
                    np.log2(1.0 + count), words.rows)


class Leader:
    """Weights trained example by example with per-slot rates and L1 and L2 penalties."""

    def __init__(self, rate: float = 1.0, steady: float = 1.0, l1: float = 4.0, l2: float = 0.0):
        self.rate, self.steady, self.l1, self.l2 = rate, steady, l1, l2
        self.pull = np.zeros((1 << SLOT_BITS) + 1)
        self.seen = np.zeros((1 << SLOT_BITS) + 1)

    def weights(self, slot: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[slot]
        size = np.maximum(np.abs(pull) - self.l1, 0)
        return -np.sign(pull) * size / ((self.steady + np.sqrt(self.seen[slot])) / self.rate + self.l2)

    def step(self, slot: np.ndarray, gradient: np.ndarray) -> None:
        seen, square = self.seen[slot], gradient * gradient
        change = (np.sqrt(seen + square) - np.sqrt(seen)) / self.rate
        self.pull[slot] += gradient - change * self.weights(slot)
        self.seen[slot] = seen + square


@dataclass(frozen=True)
class Model:
    """Non-zero weights by slot, and the intercept."""

    slot: np.ndarray
    weight: np.ndarray
    bias: float

    @functools.cached_property
    def dense(self) -> tuple[np.ndarray, np.ndarray]:
        """The weight of every slot, and whether it has one."""
        weights = np.zeros(1 << SLOT_BITS)
        weights[self.slot] = self.weight
        return weights, weights != 0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each whole text; a text without words gets the intercept's."""
        weights, wanted = self.dense
        found = features(texts, wanted)
        total = np.bincount(found.row, found.value * weights[found.slot], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def train(examples: Iterable[tuple], rounds: int = 4, shared: int = 4, fairness: float = 0.0,
          **penalties) -> Model:
    """A model of (label, slots, values, other slots, other values) examples.

    The last two describe the same text with identity terms swapped, or are None.
    ``fairness`` weighs the squared difference between the two raw scores. Slots that
    fewer than ``shared`` examples fill are left out.
    """
    examples = list(examples)
    if examples:
        filled = np.zeros(1 << SLOT_BITS, np.int32)
        for example in examples:
            filled[example[1]] += 1
        common = filled >= shared

        def keep(slot: np.ndarray | None, value: np.ndarray | None) -> tuple:
            return (None, None) if slot is None else (slot[common[slot]], value[common[slot]])

        examples = [(label, *keep(slot, value), *keep(other, swapped))
                    for label, slot, value, other, swapped in examples]
    leader, bias = Leader(**penalties), 1 << SLOT_BITS
    for turn in range(rounds):
        for k in np.random.default_rng(turn).permutation(len(examples)):
            label, slot, value, other, swapped = examples[k]
            slot, value = np.append(slot, bias), np.append(value, 1.0)
            raw = leader.weights(slot) @ value
            gradient = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label) * value
            if other is not None and fairness:
                apart = raw - leader.weights(np.append(other, bias)) @ np.append(swapped, 1.0)
                slot, at = np.unique(np.concatenate([slot, other]), return_inverse=True)
                difference = np.bincount(at, np.concatenate([value, -swapped]))
                difference[-1] -= 1.0  # both texts have the same intercept
                gradient = np.bincount(at[:len(gradient)], gradient, minlength=len(slot)) \
                    + 2 * fairness * apart * difference
            leader.step(slot, gradient)
    weight = leader.weights()
    slot = np.flatnonzero(weight[:-1])
    return Model(slot, weight[slot], float(weight[-1]))


def sampled(labels: DataFrame, row_id: str, label: str, sample: int, held_out: Column | None) -> DataFrame:
    """Labelled ids for training: about ``sample`` of them, evenly by a hash of the id.

    Rows without an id or a label, and those for which ``held_out`` is true, are never used.
    """
    usable = labels.where(F.col(row_id).isNotNull() & F.col(label).isNotNull())
    if held_out is not None:
        usable = usable.where(~held_out)
    usable = usable.select(F.col(row_id).alias("id"), F.col(label).cast("int").alias("label")).distinct()
    share = min(1.0, sample / max(1, usable.count()))
    return usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))


def fit(documents: DataFrame, labels: DataFrame, *, label: str, row_id: str = "doc_id",
        text: str = "text", held_out: Column | None = None, sample: int = 12_000,
        swap: Callable[[pa.Array], pa.Array] | None = None, fairness: float = 0.0) -> Model:
    """A model of ``label`` (0 or 1) trained on about ``sample`` labelled documents.

    The sample bounds training, whatever the size of the corpus: its ids are broadcast,
    its features are taken where the documents lie, and one task trains on them. ``swap``
    rewrites texts for the counterfactual penalty; texts it leaves alone have none.
    Without labelled documents every score is 0.5.
    """
    chosen = sampled(labels, row_id, label, sample, held_out)
    labelled = documents.select(F.col(row_id).alias("id"), F.col(text).alias("text")) \
        .join(F.broadcast(chosen), "id")

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                texts = part["text"].fill_null("")
                columns = [part["id"].cast(pa.int64()), part["label"], *entries(features(texts))]
                if swap is None:
                    columns += [pa.nulls(len(texts), columns[2].type), pa.nulls(len(texts), columns[3].type)]
                else:
                    other = swap(texts)
                    same = np.array(other.equals(texts)) | (
                        np.array(other.to_pylist(), object) == np.array(texts.to_pylist(), object))
                    columns += entries(features(other), np.broadcast_to(same, len(texts)))
                yield pa.RecordBatch.from_arrays(
                    columns, ["id", "label", "slot", "value", "other", "swapped"])

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            lists = [arrays(batch[c]) for c in ("slot", "value", "other", "swapped")]
            rows += zip(batch["id"].to_pylist(), batch["label"].to_pylist(), *lists, strict=True)
        rows.sort(key=lambda row: row[:2])
        model = train([row[1:] for row in rows], fairness=fairness)
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.slot.tolist()]), pa.array([model.weight.tolist()]), pa.array([model.bias])],
            ["slot", "weight", "bias"])

    entry = "slot array<int>, value array<float>, other array<int>, swapped array<float>"
    row = (labelled.mapInArrow(describe, f"id bigint, label int, {entry}").repartition(1)
           .mapInArrow(learn, "slot array<bigint>, weight array<double>, bias double").first())
    return Model(np.array(row.slot, np.int64), np.array(row.weight), row.bias) if row else \
        Model(np.zeros(0, np.int64), np.zeros(0), 0.0)


def entries(found: Features, absent: np.ndarray | None = None) -> list[pa.Array]:
    """Slots and values as one list for each row; null where ``absent``."""
    ends = np.searchsorted(found.row, np.arange(found.rows + 1)).astype(np.int32)
    mask = None if absent is None else pa.array(absent)
    return [pa.ListArray.from_arrays(pa.array(ends), pa.array(x), mask=mask)
            for x in (found.slot.astype(np.int32), found.value.astype(np.float32))]


def arrays(lists: pa.Array) -> list[np.ndarray | None]:
    """The lists of an Arrow column as arrays, None for null."""
    flat = lists.values.to_numpy(zero_copy_only=False)
    ends = lists.offsets.to_numpy()
    return [flat[a:b] if ok else None
            for a, b, ok in zip(ends, ends[1:], lists.is_valid().to_pylist(), strict=False)]


def score(df: DataFrame, model: Model, text: str = "text", to: str = "score") -> DataFrame:
    """``df`` with the column ``to``: the probability of label 1 for each whole text.

    Null and empty texts get the probability of a text without words.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    return with_columns(df, f"{to} double",
                        lambda part: [pa.array(shared.value.scores(part[text]))], text)
