"""Document fingerprints from closed syncmers.

A run of ``LENGTH`` characters is a closed syncmer if, of all its runs of
``INNER`` characters, the one with the smallest hash stands first or last.  The
choice depends on the run alone, so an edit changes only the
anchors that it touches.  A fingerprint keeps the ``KEPT`` anchors of smallest hash with
their positions; two fingerprints match where hashes agree in
the same order, wherever text was put in or taken out between them.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.arrow_text import mixed, run_hashes
from deskmetrics.llm.ranges import edges, part_of

LENGTH, INNER, KEPT = 12, 4, 64
PART_BYTES = 12 << 20
ANCHOR = np.dtype([("hash", ">u4"), ("at", ">u4")])


def anchors(text: str) -> np.ndarray:
    """The anchors kept of one text, by ascending hash (shorter than ``LENGTH``: the whole text; empty: none)."""
    codes = mixed(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1))
    if len(codes) < LENGTH:
        at = np.zeros(min(1, len(codes)), np.int64)
        hashes = run_hashes(codes, len(codes), at)
    else:
        inner = run_hashes(codes, INNER)
        width = LENGTH - INNER + 1
        least, size = inner, 1
        while 2 * size <= width:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        n = len(inner) - width + 1
        least = np.minimum(least[:n], least[width - size:width - size + n])
        at = np.flatnonzero((inner[:n] == least) | (inner[width - 1:] == least))
        hashes = run_hashes(codes, LENGTH, at)
    hashes = hashes >> np.uint64(32)
    if len(hashes) > 8 * KEPT:  # only the smallest count; repeats can need more than the first try
        few = np.partition(hashes, 4 * KEPT)[4 * KEPT]
        if len(np.unique(hashes[hashes <= few])) >= KEPT:
            at, hashes = at[hashes <= few], hashes[hashes <= few]
    hashes, first = np.unique(hashes, return_index=True)
    out = np.zeros(min(KEPT, len(hashes)), ANCHOR)
    out["hash"], out["at"] = hashes[:KEPT], at[first[:KEPT]]
    return out


def in_order(places: np.ndarray) -> int:
    """The length of the longest ascending selection."""
    ends: list[int] = []
    for at in places.tolist():
        i = bisect_left(ends, at)
        ends[i:i + 1] = [at]
    return len(ends)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of anchors that two texts have in common in the same order (both empty: 1)."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.unique(np.concatenate([a["hash"], b["hash"]]))[:max(len(a), len(b))]
    shared, i, j = np.intersect1d(a["hash"], b["hash"], assume_unique=True, return_indices=True)
    seen = shared <= both[-1]
    n = in_order(b["at"][j][seen][np.argsort(a["at"][i][seen], kind="stable")])
    return 2 * n / (len(both) + n)


def edited_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text and an edited form of it, to show how well fingerprints tell them apart.

    The edited text has its last third (rounded down, in code points) replaced by
    the first as many of the next document in descending id order; after the last comes the first.
    Columns: ``id_col``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` (hex), ``near_edited`` and ``near_next`` (likeness to the edited and to the next text).
    Null texts count as empty, null ids as the smallest; rows with equal ids rank by text.

    Documents are cut into parts by ranges of their id, and the first document
    of each part also goes to the part that ends before it.
    """
    smallest = -(2**63)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(smallest)).alias("rank"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cuts = edges(rows, "rank", -(-size // PART_BYTES))
    dealt = rows.withColumn("part", part_of(F.col("rank"), cuts))
    # One number for each part: the id that its neighbour above needs.
    tops = sorted((r["part"], r["top"]) for r in rows.select("rank").withColumn("part", part_of(F.col("rank"), cuts)).groupBy(
        "part").agg(F.max("rank").alias("top")).collect())
    above = {part: tops[(i + 1) % len(tops)][0] for i, (part, _) in enumerate(tops)}
    top, host = [None] * (len(cuts) + 1), [None] * (len(cuts) + 1)
    for part, rank in tops:
        top[part], host[part] = rank, above[part]
    guest = F.get(F.lit(top).cast("array<long>"), F.col("part")) == F.col("rank")
    own = F.struct(F.col("part").alias("to"), F.lit(False).alias("guest"))
    other = F.struct(F.get(F.lit(host).cast("array<int>"), F.col("part")).alias("to"), F.lit(True).alias("guest"))
    dealt = dealt.select("id", "text", "rank", F.explode(F.when(guest, F.array(own, other)).otherwise(F.array(own))).alias("d"))

    def task(table: pa.Table) -> pa.Table:
        table = table.sort_by([("guest", "ascending"), ("rank", "descending"), ("text", "descending")])
        n = table.num_rows - sum(table.column("guest").to_pylist())
        texts = table.column("text").slice(0, n + 1)
        out, text = [], texts[0].as_py()
        own = anchors(text)
        for i in range(n):
            following = texts[i + 1].as_py()
            cut = len(text) // 3
            edited = text[:len(text) - cut] + following[:cut]
            a, b = anchors(edited), anchors(following)
            out.append((len(text), hashlib.sha256(edited.encode()).hexdigest(), own.tobytes().hex(), a.tobytes().hex(),
                        likeness(own, a), likeness(own, b)))
            text, own = following, b
        columns = [pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types]
        return pa.Table.from_arrays([table.column("id").slice(0, n), *columns], names)

    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = [id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return dealt.select("id", "text", "rank", "d.to", "d.guest").groupBy("to").applyInArrow(
        task, f"`{id_col}` long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
