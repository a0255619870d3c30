"""A toxicity classifier that keeps calm when a neutral text names a group of people.

The model is a logistic regression on the distinct words of a text and on
their stems.  While it is fitted, every labelled text that names a group is
also looked at with the names swapped for those of other groups, and a
change of its score is penalised.  So a group's name gains no weight
merely because toxic texts mention it often.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.arrow_text import mixed, slices, text_bytes, word_bounds, word_hashes

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
EDGE = np.zeros(256, bool)  # what is cut off both ends of a word
EDGE[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = True

#: Names of groups, one kind to a line; a swap stays within its line.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "buddhist", "hindu", "catholic", "atheist"),
    ("muslims", "christians", "jews", "buddhists", "hindus", "catholics", "atheists"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("woman", "man"), ("women", "men"), ("female", "male"),
    ("blind", "deaf", "disabled"), ("old", "young"), ("immigrant", "refugee", "foreigner", "native"),
)
STEMS = (4, 5, 6, 8)  # bytes
BUCKETS = 1 << 22


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The slice's distinct words (bytes, starts, ends), and each text's distinct words as (text, word) pairs."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, before = word_bounds(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    for _ in range(3):
        starts = starts + (EDGE[data[starts]] & (starts < ends - 1)) if len(starts) else starts
        ends = ends - (EDGE[data[ends - 1]] & (starts < ends - 1)) if len(ends) else ends
    size = ends - starts
    at = np.concatenate([[0], np.cumsum(size)])
    joined = data[np.arange(at[-1]) + np.repeat(starts - at[:-1], size)]
    coded = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(at), pa.py_buffer(joined)]).dictionary_encode()
    words = coded.dictionary
    edges = np.frombuffer(words.buffers()[1], np.int64)[:len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8) if len(words) else np.zeros(0, np.uint8)
    pairs = np.unique(text * np.int64(max(1, len(words))) + coded.indices.to_numpy())
    return data, edges, *np.divmod(pairs, max(1, len(words)))


def _features(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For each word the buckets of the word itself and of its stems (a short word's stems are the word)."""
    starts, ends = edges[:-1], edges[1:]
    out = [word_hashes(data, starts, ends)]
    for i, n in enumerate(STEMS):
        out.append(mixed(word_hashes(data, starts, np.minimum(starts + n, ends)) + np.uint64(i + 1)))
    return (np.stack(out, axis=1) % np.uint64(BUCKETS)).astype(np.int32)


def swapped(text: str, terms=IDENTITY_TERMS) -> str:
    """The text with each group's name replaced by the next one of its kind."""
    import re

    after = {a: b for line in terms for a, b in zip(line, (*line[1:], line[0]))}
    return re.sub(r"(?i)\b(" + "|".join(sorted(after, key=len, reverse=True)) + r")\b", lambda m: after[m[0].lower()], text)


@dataclass
class Model:
    """Weights of the buckets that matter; all others weigh nothing."""

    bias: float = 0.0
    buckets: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is toxic (null: as an empty text)."""
        data, edges, text, word = _words(column)
        weights = np.zeros(BUCKETS + 1, np.float32) if len(self.buckets) == 0 else self._table()
        each = weights[_features(data, edges)].sum(axis=1, dtype=np.float64)
        total = self.bias + np.bincount(text, each[word], len(column))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    def _table(self) -> np.ndarray:
        table = np.zeros(BUCKETS, np.float32)
        table[self.buckets] = self.weights
        return table


def fit(labels: np.ndarray, texts: list[np.ndarray], twins: dict[int, np.ndarray], swap_penalty: float = 1.0,
        least_count: int = 3, least_z: float = 3.0, steps: int = 400, shrink: float = 0.002) -> Model:
    """Fit the weights by gradient descent.

    ``texts`` holds each text's buckets, ``twins`` those of the texts with swapped names, by position.
    Buckets whose share among toxic texts is within ``least_z`` standard errors of
    that among the others get no weight, so that long texts gather no noise.
    """
    y = labels.astype(float)
    if not len(y) or y.min() == y.max():
        rate = (y.sum() + 1) / (len(y) + 2)
        return Model(float(np.log(rate / (1 - rate))))
    # Counted text by text: all texts' buckets in one array would take many times their memory.
    every, toxic = np.zeros(BUCKETS, np.int32), np.zeros(BUCKETS, np.int32)
    for text, label in zip(texts, y):
        found = np.unique(text)
        every[found] += 1
        if label:
            toxic[found] += 1
    rate, often = y.mean(), np.flatnonzero(every >= least_count)
    expected = every[often] * rate
    chosen = often[np.abs(toxic[often] - expected) >= least_z * np.sqrt(expected * (1 - rate))]
    if not len(chosen):
        return Model(float(np.log(rate / (1 - rate))))
    position = np.full(BUCKETS, -1, np.int32)
    position[chosen] = np.arange(len(chosen))

    def matrix(lists):
        kept = [k[k >= 0] for k in (position[x] for x in lists)]
        return np.repeat(np.arange(len(kept)), [len(x) for x in kept]), np.concatenate([np.zeros(0, np.int32), *kept])

    row, column = matrix(texts)
    pairs = sorted(twins)
    row_a, column_a = matrix([texts[i] for i in pairs])
    row_b, column_b = matrix([twins[i] for i in pairs])
    weights, bias, n, k = np.zeros(len(chosen)), np.log(rate / (1 - rate)), len(y), len(chosen)
    mean, square = np.zeros(k + 1), np.zeros(k + 1)
    for step in range(1, steps + 1):
        total = bias + np.bincount(row, weights[column], n)
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - y) / n
        slope = np.bincount(column, error[row], k) + shrink * weights / np.sqrt(1 + every[chosen])
        if pairs:
            change = np.bincount(row_a, weights[column_a], len(pairs)) - np.bincount(row_b, weights[column_b], len(pairs))
            change *= 2 * swap_penalty / len(pairs)
            slope += np.bincount(column_a, change[row_a], k) - np.bincount(column_b, change[row_b], k)
        slope = np.append(slope, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Model(float(bias), chosen.astype(np.int32), weights)


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most: int = 10_000, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic", swap_penalty: float = 1.0) -> Model:
    """Fit a model on the labelled documents, or on about ``most`` of them if there are more.

    ``usable`` is a condition on the ``labels`` rows that may be learnt from.  Only
    the sample's ids, at most about ``most``, are broadcast to find its texts, and
    only their hashed words come back.  Null labels and texts without a label take no part.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known if usable is None else known.where(usable)
    share = min(1.0, most / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < F.lit(int(share * 1_000_000))).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), "id")

    def task(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                found = [_text_buckets(part.column("text"))]
                texts = part.column("text").to_pylist()
                other = [swapped(t or "") for t in texts]
                same = [a == b for a, b in zip(other, (t or "" for t in texts))]
                found.append(_text_buckets(pa.array([None if s else o for s, o in zip(same, other)], pa.string())))
                twins = [None if s else t.tobytes() for s, t in zip(same, found[1])]
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.array([t.tobytes() for t in found[0]], pa.binary()),
                                                  pa.array(twins, pa.binary())], ["label", "buckets", "twin"])

    rows = sample.mapInArrow(task, "label int, buckets binary, twin binary").toArrow()
    buckets = [np.frombuffer(x, np.int32) for x in rows.column("buckets").to_pylist()]
    twins = {i: np.frombuffer(x, np.int32) for i, x in enumerate(rows.column("twin").to_pylist()) if x is not None}
    return fit(rows.column("label").to_numpy(), buckets, twins, swap_penalty)


def _text_buckets(column: pa.Array) -> list[np.ndarray]:
    data, edges, text, word = _words(column)
    buckets = _features(data, edges)
    cut = np.searchsorted(text, np.arange(len(column) + 1))
    return [buckets[word[a:b]].ravel() for a, b in zip(cut[:-1], cut[1:])]


def scored(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the toxicity ``score`` (0 to 1) of every row's whole text; null counts as empty."""
    def task(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(model.scores(part.column("text")))], [id_col, "score"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        task, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""
    def task(batches):
        for batch in batches:
            for part in slices(batch, text_col):
                yield part.filter(pa.array(model.scores(part.column(text_col)) < threshold))

    return docs.mapInArrow(task, docs.schema)
