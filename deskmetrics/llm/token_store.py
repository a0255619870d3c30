"""Token ids on disk, each in the fewest bits that the vocabulary needs.

A store is a folder of Parquet files whose rows are blocks of documents, all in
ascending id order.  A block holds its documents' ids packed to
``width`` bits each, without gaps, each document's number of ids, and the first and last document id.  Bit
positions follow from the counts, so any document can be found and unpacked on its own.
Spark's writers commit the files, wherever the folder is, and a task that
is run again replaces its own.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.llm.arrow_text import slices
from deskmetrics.llm.tokens import Encoder

#: Ids in a block, about, unless one document has more: a token is about 4 bytes of text.
BLOCK_IDS = 1 << 19
BLOCKS = ("part int, block int, width int, first_doc long, last_doc long, docs array<long>, counts array<long>, n_ids long, packed binary")


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Each id's lowest ``width`` bits, one after the other, lowest bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    out = []
    for i in range(0, len(ids), 1 << 16):  # a multiple of 8 ids fills whole bytes
        bits = np.unpackbits(ids[i:i + (1 << 16)].astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
        out.append(np.packbits(bits[:, :width], bitorder="little").tobytes())
    return b"".join(out)


def unpack_bits(data: bytes, width: int, start: int, n: int) -> np.ndarray:
    """``n`` ids from the ``start``-th of a packed run."""
    if width in (8, 16, 32):
        return np.frombuffer(data, f"<u{width // 8}", n, start * width // 8).astype("<u4")
    out = [np.zeros(0, "<u4")]
    for i in range(start, start + n, 1 << 16):
        m = min(1 << 16, start + n - i)
        first, last = i * width, (i + m) * width
        bits = np.unpackbits(np.frombuffer(data, np.uint8)[first // 8:-(-last // 8)], bitorder="little")
        bits = bits[first % 8:first % 8 + m * width].reshape(m, width)
        wide = np.zeros((m, 32), np.uint8)
        wide[:, :width] = bits
        out.append(np.packbits(wide, axis=1, bitorder="little").view("<u4")[:, 0])
    return np.concatenate(out)


def write_token_store(docs: DataFrame, tokenizer: str, path: str, end_id: int | None = None, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every row's whole text, append ``end_id``, and write the store into the new folder ``path``.

    Documents are dealt to files by ranges of their integer id, as many as the
    session has shuffle partitions, and sorted there before they are encoded.  Null texts have no ids but the end id; null document ids come first.
    Rows with equal ids are ordered by a hash of their text, and equal rows are stored each.
    """
    def blocks(batches):
        encoder = Encoder.of(tokenizer, ids=True)
        width = max(encoder.tokenizer.get_vocab_size(with_added_tokens=True) - 1, end_id or 0, 1).bit_length()
        part, block = TaskContext.get().partitionId(), 0
        for batch in batches:
            for docs_ in slices(batch, "text", 4 * BLOCK_IDS):
                n, ids = encoder.encode(docs_.column("text"))
                if end_id is not None:
                    ids, n = np.insert(ids, np.cumsum(n), end_id), n + 1
                names = docs_.column("id").to_pylist()
                first, last = (-(2**63) if i is None else i for i in (names[0], names[-1]))
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "block": block, "width": width, "first_doc": first, "last_doc": last, "docs": names,
                    "counts": n.tolist(), "n_ids": len(ids), "packed": pack_bits(ids, width)}], schema)
                block += 1

    longs = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("width", pa.int32()), ("first_doc", pa.int64()), ("last_doc", pa.int64()),
                        ("docs", longs), ("counts", longs), ("n_ids", pa.int64()), ("packed", pa.binary())])
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["id", "order"]
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("order"))
     .repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(blocks, BLOCKS)
     .write.option("compression", "zstd").parquet(path))


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The token ids of the documents with this id.

    Parquet's statistics of ``first_doc`` and ``last_doc`` lead to the blocks that may hold it, and only its own bits are unpacked.
    """
    found = spark.read.parquet(path).where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id))

    def task(batches):
        for batch in batches:
            for row in batch.to_pylist():
                start = np.concatenate([[0], np.cumsum(row["counts"])]).tolist()
                for i, name in enumerate(row["docs"]):
                    if name == doc_id:
                        ids = unpack_bits(row["packed"], row["width"], start[i], row["counts"][i])
                        yield pa.RecordBatch.from_pydict({"part": [row["part"]], "place": [row["block"] << 32 | i], "ids": [ids.tobytes()]}, schema)

    schema = pa.schema([("part", pa.int32()), ("place", pa.int64()), ("ids", pa.binary())])
    rows = found.mapInArrow(task, "part int, place long, ids binary").orderBy("part", "place").collect()
    return [np.frombuffer(r.ids, "<u4") for r in rows]


def read_token_store(spark: SparkSession, path: str, with_ids: bool = True, id_col: str = "doc_id") -> DataFrame:
    """The documents of a store: ``id_col``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and, if wanted, ``ids`` (in that form).
    """
    stored = spark.read.parquet(path)
    in_part = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    starts = stored.select("part", "block", F.coalesce(F.sum("n_ids").over(in_part), F.lit(0)).alias("block_start")).join(
        parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("base"))

    def task(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                part, block, width, docs, counts, data = (batch.column(c)[i].as_py() for c in (
                    "part", "block", "width", "docs", "counts", "packed"))
                ids = memoryview(unpack_bits(data, width, 0, sum(counts))).cast("B")
                at = np.concatenate([[0], np.cumsum(counts)]).tolist()
                each = [ids[4 * a:4 * b] for a, b in zip(at[:-1], at[1:])]
                n = len(docs)
                columns = [pa.array([part] * n, pa.int32()), pa.array([block] * n, pa.int32()), pa.array(docs, pa.int64()),
                           pa.array(at[:-1], pa.int64()), pa.array(counts, pa.int64()), pa.array(map(zlib.crc32, each), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(map(bytes, each), pa.binary())] * with_ids, names)

    names = ["part", "block", id_col, "at", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    found = stored.mapInArrow(task, f"part int, block int, `{id_col}` long, at long, n_tokens long, ids_crc32 long"
                              + ", ids binary" * with_ids)
    return found.join(starts, ["part", "block"]).select(
        id_col, (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
