"""Removing passages that repeat earlier text, across all documents.

A window is ``window`` consecutive words of one document.  Comparing every
window with every other would move a hash for each word of the corpus, so
shorter runs of words, the anchors, are compared first, and only where the word's
position modulo a period lies in a difference cover.  Two positions always
have a common shift, below the period, that takes both into the cover.  So
whenever two windows are equal, both hold the same anchor at the same distance.
Only windows around anchors that occur twice are then extended to their full
length and compared.

Documents are cut into parts by ranges of their id.  Tasks exchange sorted hashes
of whole parts: at most one for each distinct run and part, however often
it occurs, so that a passage found in a third of all documents weighs
no more than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from deskmetrics.llm.arrow_text import run_hashes, text_bytes, word_bounds, word_hashes
from deskmetrics.llm.ranges import edges, part_of

#: Period: positions such that every difference modulo the period occurs between two of them.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
#: Text that one task holds, in bytes.
PART_BYTES = 12 << 20

HASHES = "bucket int, part int, hashes binary, at binary"
PLACES = "part int, at binary"


class Part:
    """The words of one part's documents, in ascending order of id, then text."""

    def __init__(self, table: pa.Table, id_col: str, text_col: str, window: int):
        self.table = table.take(pc.sort_indices(table, sort_keys=[(id_col, "ascending"), (text_col, "ascending")]))
        self.data, self.offsets = text_bytes(self.table.column(text_col))
        self.starts, self.ends, self.before = word_bounds(self.data, self.offsets)
        self.window = window
        # Whether a window starts at each word.
        stop = np.repeat(self.before[1:], np.diff(self.before))
        self.whole = np.arange(len(self.starts)) + window <= stop

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the anchors."""
        self.words = word_hashes(self.data, self.starts, self.ends)
        period = max(p for p in COVERS if p <= max(3, self.window * 2 // 3))
        self.reach, length = period, self.window - period + 1
        cover = np.zeros(period, bool)
        cover[list(COVERS[period])] = True
        # An anchor lies in some window if the first window that could hold it, or a later one, is whole.
        held = np.convolve(self.whole, np.ones(period, np.int8))[:len(self.whole)] > 0 if len(self.whole) else self.whole
        at = np.flatnonzero(held & cover[np.arange(len(self.whole)) % period])
        return at, run_hashes(self.words, length, at)


def _dealt(part: int, buckets: int, which: np.ndarray, hashes: np.ndarray, at: np.ndarray) -> pa.Table:
    """One row for each bucket, with its hashes and their positions."""
    bucket = (which % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    cuts = [*first.tolist(), len(order)]
    hashes, at = hashes[order], at[order].astype(np.uint32)
    cut = list(zip(cuts[:-1], cuts[1:]))
    return pa.table({"bucket": pa.array(found, pa.int32()), "part": pa.array([part] * len(found), pa.int32()),
                     "hashes": pa.array([hashes[a:b].tobytes() for a, b in cut], pa.binary()),
                     "at": pa.array([at[a:b].tobytes() for a, b in cut], pa.binary())})


def _compared(only_later: bool):
    """Of a bucket's hashes, the positions of those found in another part, or only in an earlier part."""
    def task(table: pa.Table) -> pa.Table:
        parts, at = table.column("part").to_pylist(), table.column("at").to_pylist()
        hashes = [np.frombuffer(x or b"", np.uint64) for x in table.column("hashes").to_pylist()]
        every = np.concatenate(hashes)
        owner = np.repeat(np.array(parts), [len(x) for x in hashes])
        order = np.lexsort((owner, every))
        same = np.concatenate([[False], every[order][1:] == every[order][:-1]])
        hit = np.zeros(len(every), bool)
        hit[order] = same if only_later else same | np.concatenate([same[1:], [False]])[:len(same)]
        out, i = [], 0
        for x, places in zip(hashes, at):
            out.append(np.frombuffer(places, np.uint32)[hit[i:i + len(x)]].tobytes() if len(x) else places)
            i += len(x)
        return pa.table({"part": pa.array(parts, pa.int32()), "at": pa.array(out, pa.binary())})

    return task


def _places(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("at").to_pylist()), np.uint32).astype(np.int64)


def drop_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words of passages that also occur earlier, with ``n_words`` and ``n_removed``.

    Words are runs without white space, compared as they are.  A word goes if a window of
    ``window`` words covers it whose word sequence also starts earlier: in a
    document of smaller id, or earlier in its own.  Windows are judged on the
    input, not on what is left.  A document that loses words keeps the others joined
    by single spaces; others keep their text as it is (null too).  Rows
    with equal ids rank by their text, rows without id come last.  Columns of the
    input named ``n_words`` or ``n_removed`` are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_removed")
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = -(-size // PART_BYTES)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names, key = docs.columns, "_part"
    while key in names:
        key += "_"
    texts = docs.withColumn(key, part_of(F.col(id_col), edges(docs, id_col, parts)))

    def first_pass(table: pa.Table) -> pa.Table:
        at, hashes = Part(table, id_col, text_col, window).anchors()
        hashes, first = np.unique(hashes, return_index=True)
        return _dealt(table.column(key)[0].as_py(), buckets, hashes >> np.uint64(32), hashes, at[first])

    def second_pass(table: pa.Table, twice: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _dealt(0, buckets, *[np.zeros(0, np.uint64)] * 3)
        part = Part(table, id_col, text_col, window)
        number = table.column(key)[0].as_py()
        at, hashes = part.anchors()
        _, which, count = np.unique(hashes, return_inverse=True, return_counts=True)
        again = count > 1
        again[which[np.searchsorted(at, _places(twice))]] = True
        at = at[again[which]]
        # A window starting less than a period before such an anchor holds it.
        change = np.zeros(len(part.starts) + 1, np.int64)
        np.add.at(change, np.maximum(at - part.reach + 1, 0), 1)
        np.add.at(change, at + 1, -1)
        at = np.flatnonzero((np.cumsum(change)[:-1] > 0) & part.whole)
        hashes, other = run_hashes(part.words, window, at), run_hashes(part.words, window, at, kind=1)
        order = np.argsort(hashes, kind="stable")
        fresh = np.ones(len(order), bool)
        fresh[1:] = hashes[order][1:] != hashes[order][:-1]
        first, later = order[fresh], np.sort(order[~fresh])
        # The second hash deals them out, so that windows meet only if both hashes agree.
        sent = _dealt(number, buckets, other[first], hashes[first], at[first])
        own = pa.table({"bucket": pa.array([number % buckets], pa.int32()), "part": pa.array([number], pa.int32()),
                        "hashes": pa.array([None], pa.binary()), "at": pa.array([at[later].astype(np.uint32).tobytes()], pa.binary())})
        return pa.concat_tables([sent, own])

    def last_pass(table: pa.Table, repeated: pa.Table) -> pa.Table:
        if not table.num_rows:
            return schema.empty_table()
        part = Part(table, id_col, text_col, window)
        change = np.zeros(len(part.starts) + window + 1, np.int64)
        at = _places(repeated)
        np.add.at(change, at, 1)
        np.add.at(change, at + window, -1)
        gone = np.cumsum(change)[:len(part.starts)] > 0
        n_words = np.diff(part.before)
        total = np.concatenate([[0], np.cumsum(gone)])
        removed = total[part.before[1:]] - total[part.before[:-1]]
        texts_ = part.table.column(text_col).to_pylist()
        for i in np.flatnonzero(removed).tolist():
            a, b = part.before[i], part.before[i + 1]
            keep = np.flatnonzero(~gone[a:b]) + a
            texts_[i] = b" ".join([part.data[s:e].tobytes() for s, e in zip(
                part.starts[keep].tolist(), part.ends[keep].tolist())]).decode()
        out = part.table.select(names)
        where = names.index(text_col)
        out = out.set_column(where, text_col, pa.array(texts_, out.schema.field(text_col).type))
        return out.append_column("n_words", pa.array(n_words)).append_column("n_removed", pa.array(removed))

    result = docs.schema.add("n_words", "long").add("n_removed", "long")
    schema = to_arrow_schema(result)

    def by_part(places: DataFrame, task, out) -> DataFrame:
        return texts.groupBy(key).cogroup(places.groupBy("part")).applyInArrow(task, out)

    anchors = texts.groupBy(key).applyInArrow(first_pass, HASHES)
    twice = anchors.groupBy("bucket").applyInArrow(_compared(only_later=False), PLACES)
    windows = by_part(twice, second_pass, HASHES)
    repeated = windows.groupBy("bucket").applyInArrow(_compared(only_later=True), PLACES)
    return by_part(repeated, last_pass, result)
