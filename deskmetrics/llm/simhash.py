"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds 64 bits; documents link when few bits differ.  Which
fingerprints to compare follows from the pigeonring principle.  Cut the 64
bits into a ring of ``d + 1`` segments.  If at most ``d`` bits differ in
all, some segment starts a chain in which the first ``l`` segments never
hold more than ``l * d / (d + 1)`` differences, for every ``l``: none in the first, at most one
in the first two, and so on.  Fingerprints are joined on the head of such a chain; the one bit that
may differ there is tried out on one side.  Pairs whose chain breaks further on are dropped
before their bits are counted in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.arrow_text import slices, text_bytes, word_bounds
from deskmetrics.llm.components import connected_components
from deskmetrics.llm.storage import use_shared_checkpoints

SEED = 42
#: Documents from which a chain's first three segments make the key rather than two.
MANY = 20_000_000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def text_fingerprints(column: pa.Array, shingle: int) -> np.ndarray:
    """The SimHash of each text over its runs of ``shingle`` lower-cased words (no word: 0)."""
    data, offsets = text_bytes(column)
    starts, ends, before = word_bounds(data, offsets)
    n_words = np.diff(before)
    # All words again, each followed by one space, so that a shingle is one slice.
    at = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    source = np.arange(at[-1]) + np.repeat(starts - at[:-1], ends - starts + 1)
    joined = LOWER[data[np.minimum(source, len(data) - 1)]] if len(source) else np.zeros(0, np.uint8)
    joined[at[1:] - 1] = 0x20
    joined = joined.tobytes()
    n = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    head = np.cumsum(n) - n
    first = np.arange(n.sum()) + np.repeat(before[:-1] - head, n)
    last = np.minimum(first + shingle, np.repeat(before[1:], n))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(at[first].tolist(), (at[last] - 1).tolist())),
                         np.uint64, len(first))
    out, some = np.zeros(len(n), np.uint64), np.flatnonzero(n)
    if len(some):
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit) & np.uint64(1)).astype(np.uint32), head[some])
            out[some] |= (2 * ones.astype(np.int64) > n[some]).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the signed 64-bit ``fingerprint`` of every row's whole text, and ``text_hash``, which tells texts of one id apart."""
    def task(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                bits = text_fingerprints(part.column("text"), shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(bits), part.column("text_hash")],
                                                 [id_col, "fingerprint", "text_hash"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash")).mapInArrow(
        task, f"`{id_col}` long, fingerprint long, text_hash long")


def ring_masks(segments: int) -> list[int]:
    """The bits of each segment of the ring, as signed 64-bit masks."""
    edges = [64 * i // segments for i in range(segments + 1)]
    return [_signed((1 << b) - (1 << a)) for a, b in zip(edges[:-1], edges[1:])]


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def _flips(mask: int) -> list[int]:
    """Each single bit of a mask."""
    return [_signed(1 << b) for b in range(64) if mask >> b & 1]


def chain_pairs(prints: DataFrame, max_bits: int, head: int = 2) -> DataFrame:
    """Pairs of different fingerprints with a chain's first ``head`` segments (2 or 3) within their budgets, and the ``part`` where it starts.

    A third segment costs about three times as many keys, and makes chance pairs some hundred times rarer.
    """
    masks = ring_masks(max_bits + 1)
    head = min(head, len(masks))
    one, other = [], []
    for part in range(len(masks)):
        second, third = masks[(part + 1) % len(masks)], masks[(part + 2) % len(masks)] if head == 3 else 0
        key = F.col("fingerprint").bitwiseAND(F.lit(masks[part] | second | third))
        # Between them, the two sides reach every difference that the head allows: one bit in the second segment, two by the end of the third.
        for side, flips in ((one, _flips(second | third) if head == 3 else []), (other, _flips(third if head == 3 else second))):
            side.append(F.struct(F.lit(part).alias("part"), F.array(*(key.bitwiseXOR(F.lit(f)) for f in (0, *flips))).alias("keys")))

    def spread(parts: list[Column]) -> DataFrame:
        return prints.select("first", "fingerprint", F.inline(F.array(*parts))).select("first", "fingerprint", "part", F.explode("keys").alias("key"))

    # Spark takes the keys for as small as the fingerprints that they come from, and would send them all to every machine.
    a, b = spread(one).alias("a"), spread(other).hint("merge").alias("b")
    return a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.fingerprint") < F.col("b.fingerprint"))).select(
        F.col("a.first").alias("one"), F.col("b.first").alias("other"), "a.part", F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")).alias("difference"))


def unbroken(max_bits: int, from_length: int = 3) -> Column:
    """Whether a pair's chain keeps to its budgets from ``from_length`` segments up to one less than all."""
    masks = ring_masks(max_bits + 1)
    kept = F.lit(True)
    for length in range(from_length, len(masks)):
        spans = [_signed(sum(masks[(part + i) % len(masks)] % 2**64 for i in range(length))) for part in range(len(masks))]
        inside = F.col("difference").bitwiseAND(F.get(F.lit(spans).cast("array<long>"), F.col("part")))
        kept = kept & (F.bit_count(inside) <= length * max_bits // len(masks))
    return kept


def linked_fingerprints(prints: DataFrame, max_bits: int, head: int = 2) -> DataFrame:
    """Pairs of different fingerprints that differ in at most ``max_bits`` bits (some pairs more than once).

    ``prints`` holds distinct fingerprints with a representative id ``first``.
    """
    return chain_pairs(prints, max_bits, head).where(unbroken(max_bits)).where(F.bit_count("difference") <= max_bits).select("one", "other")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (hex) and ``component_id``.

    Words are lower-cased (A-Z) runs without white space.  Fingerprints link at ``max_bits`` or fewer
    differing bits, and ``component_id`` is the smallest id that links reach.
    Texts without words (null, empty, white space) have fingerprint zero and
    link like any other.  Copies share a fingerprint and are compared once.
    Repeated rows stay; an empty table gives an empty result.
    """
    return _grouped(docs, shingle, max_bits, id_col, text_col).select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _grouped(docs: DataFrame, shingle: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``fingerprints`` with their ``component_id``."""
    use_shared_checkpoints(docs.sparkSession)
    prints = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    roots = connected_components(linked_fingerprints(distinct, max_bits, 3 if prints.count() > MANY else 2))
    groups = distinct.join(roots, F.col("first") == F.col("node"), "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("root", "first").alias("component_id"))
    return prints.join(groups, F.col("fingerprint") == F.col("of")).drop("of")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with only the document of smallest id from each group of near duplicates.

    Rows without an id can't be told apart and stay, as do rows that repeat the id kept.
    Where an id has several texts, each is judged by its own group.
    """
    groups = _grouped(docs, shingle, max_bits, id_col, text_col)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_dropped"), F.col("text_hash").alias("_text"))
    return docs.join(dropped, (docs[id_col] == dropped["_dropped"]) & (F.xxhash64(docs[text_col]) == dropped["_text"]), "left_anti")
