"""Packing tokenized documents into training sequences of fixed length.

Documents are placed by the sum-of-squares rule: of all open sequences with
room, take the one after which the squared counts of open sequences
per residual gap add up to the least.  That keeps the gaps varied, so that
later documents find one that they fill exactly.  A new sequence is opened only where none has room.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.arrow_text import slices
from deskmetrics.llm.storage import use_shared_checkpoints
from deskmetrics.llm.tokens import Encoder

#: Pieces that one task packs (about 15 seconds); each such group wastes a sequence or two at most.
GROUP = 200_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Each document's ids and ``end_id``, cut every ``capacity`` ids: one row for each piece.

    Columns: ``id_col``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """
    def task(batches):
        encoder = Encoder.of(tokenizer, ids=True)
        for batch in batches:
            for part in slices(batch, "text"):
                n, ids = encoder.encode(part.column("text"))
                stop = np.cumsum(n + 1)
                ids = np.insert(ids, np.cumsum(n), end_id).astype("<u4")
                pieces = -(-(n + 1) // capacity)
                row = np.repeat(np.arange(len(n)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = (stop - n - 1)[row] + piece * capacity
                end = np.minimum(begin + capacity, stop[row])
                data = memoryview(ids).cast("B")
                crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(begin.tolist(), end.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity),
                     pa.array(end - begin), pa.array(crc, pa.int64())], [id_col, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        task, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each length, by the sum-of-squares rule, longest first (equal sums: the smallest gap)."""
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)  # open sequences per gap
    gaps: dict[int, list[int]] = defaultdict(list)
    never, sequences = np.int64(1) << 60, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # What placing it into a gap of size, size + 1, ... adds to the sum of squares.
        open_, left = count[size:], count[:capacity - size + 1]
        added = 2 * (left - open_) + 2
        added[0] = 1 - 2 * open_[0]  # a full sequence is no longer open
        added[open_ == 0] = never
        gap = size + int(added.argmin())
        if count[gap]:
            at = gaps[gap].pop()
            count[gap] -= 1
        else:
            gap, at, sequences = capacity, sequences, sequences + 1
        where[i], offset[i] = at, capacity - gap
        if gap > size:
            gaps[gap - size].append(at)
            count[gap - size] += 1
    return where, offset


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (with a ``length`` of 1 to ``capacity``) and their ``sequence_id`` and ``offset``.

    Tasks pack about ``GROUP`` pieces each, dealt out at random, on their own.
    """
    use_shared_checkpoints(pieces.sparkSession)
    pieces = pieces.checkpoint()
    groups = -(-max(1, pieces.count()) // GROUP)
    names = [c for c in pieces.columns]

    def task(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        where, offset = place(lengths, capacity)
        return table.select(names).append_column(
            "sequence_id", pa.array(where + (table.column("_group")[0].as_py() << 32))).append_column(
            "offset", pa.array(offset))

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*names), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(task, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Where each document's tokens go when all are packed into sequences of ``capacity`` tokens.

    One row per piece, as ``token_pieces`` gives them, with ``sequence_id`` and
    ``offset``.  Only documents longer than a sequence are cut.  A null or
    empty text is its end id alone; repeated rows are packed each.
    """
    return pack(token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col), capacity)
