"""Clustering vectors around centroids, with whole blocks of vectors ruled out at once.

Vectors are put in the order of a Hilbert curve, so that neighbours in the order are neighbours in space, and cut into
blocks.  Each block's zone map holds the least and the greatest value of every component: a box around its
vectors.  A centroid whose distance to the nearest point of the box exceeds another's to the farthest point is nobody's nearest
in that block.  Only the others are compared with the vectors; where one alone is left, the block's stored sum will do.

Components are whole numbers and all arithmetic is exact.
"""

from __future__ import annotations

import hashlib
import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.storage import use_shared_checkpoints

#: Vectors of a block, and bits of each component that the curve looks at.
BLOCK, BITS = 128, 2
BLOCKS = "ids binary, vectors binary, low array<long>, high array<long>, total array<long>"


def whole_vectors(batch: pa.RecordBatch, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and components ``floor(scale * x)`` of the usable vectors: ``size`` components, none null or non-finite, with an id."""
    vectors = batch.column("vector")
    usable = pc.and_(pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False), batch.column("id").is_valid())
    batch = batch.filter(usable)
    x = batch.column("vector").flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(x).all(axis=1)
    return batch.column("id").to_numpy()[finite], np.floor(x[finite] * scale).astype(np.int64)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve of each row of ``cells`` (numbers of ``bits`` bits), as rows of bytes in ascending order."""
    x = cells.T.astype(np.uint8)
    for high in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in x:  # turn and mirror the cube that the point lies in back to the first one's position
            swap = np.where(axis & high, 0, (x[0] ^ axis) & (high - 1)).astype(np.uint8)
            x[0] ^= np.where(axis & high, high - 1, swap).astype(np.uint8)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    last = x[-1].copy()
    for high in (1 << b for b in range(bits - 1, 0, -1)):
        x ^= np.where(last & high, high - 1, 0).astype(np.uint8)
    return np.packbits(np.concatenate([x >> b & 1 for b in range(bits - 1, -1, -1)]).T, axis=1)


def candidates(centroids: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The centroids that may be the nearest of some point between ``low`` and ``high``."""
    nearest = np.maximum(0, np.maximum(low - centroids, centroids - high))
    farthest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((nearest**2).sum(axis=1) <= (farthest**2).sum(axis=1).min())


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all vectors to all centroids, exact as long as they fit in 64 bits."""
    most = max(int(np.abs(vectors).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    # Whole numbers below 2**53 are exact in floating point too, which multiplies matrices faster.
    kind = np.float64 if 4 * vectors.shape[1] * most**2 < 1 << 53 else np.int64
    v, c = vectors.astype(kind), centroids.astype(kind)
    return ((v**2).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c**2).sum(axis=1)).astype(np.int64)


def _block(ids: np.ndarray, vectors: np.ndarray) -> dict:
    kind = next(k for k in (np.int16, np.int32, np.int64) if np.abs(vectors).max() <= np.iinfo(k).max)
    return {"ids": ids.tobytes(), "vectors": vectors.astype(kind).tobytes(), "low": vectors.min(axis=0).tolist(),
            "high": vectors.max(axis=0).tolist(), "total": vectors.sum(axis=0).tolist()}


def _members(row: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], np.int64)
    width = len(row["vectors"]) // (len(ids) * len(row["low"]))
    return ids, np.frombuffer(row["vectors"], f"<i{width}").reshape(len(ids), -1).astype(np.int64)


def zone_blocks(vectors: DataFrame, size: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """The usable vectors in blocks along the curve, each with its zone map; see ``BLOCKS`` for the columns."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))

    def extent(batches):
        low, high = np.full(size, np.iinfo(np.int64).max), np.full(size, np.iinfo(np.int64).min)
        for batch in batches:
            _, x = whole_vectors(batch, size, scale)
            low, high = np.minimum(low, x.min(axis=0, initial=low.max())), np.maximum(high, x.max(axis=0, initial=high.min()))
        yield pa.RecordBatch.from_arrays([pa.array(range(size)), pa.array(low), pa.array(high)], ["axis", "low", "high"])

    span = rows.mapInArrow(extent, "axis long, low long, high long").groupBy("axis").agg(
        F.min("low").alias("low"), F.max("high").alias("high")).orderBy("axis").collect()
    low, high = (np.array([r[c] for r in span] or [0] * size, np.float64) for c in ("low", "high"))

    def place(batches):
        for batch in batches:
            ids, x = whole_vectors(batch, size, scale)
            cells = np.clip((x - low) / np.maximum(1, high - low) * (1 << BITS), 0, (1 << BITS) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array([k.tobytes() for k in hilbert_keys(cells, BITS)], pa.binary()),
                 pa.array([v.tobytes() for v in x], pa.binary())], ["id", "key", "vector"])

    def cut(batches):
        ids, held = np.zeros(0, np.int64), np.zeros((0, size), np.int64)
        for batch in batches:
            ids = np.concatenate([ids, batch.column("id").to_numpy()])
            held = np.concatenate([held, np.frombuffer(b"".join(batch.column("vector").to_pylist()), np.int64).reshape(-1, size)])
            full = len(ids) - len(ids) % BLOCK
            if full:
                yield pa.RecordBatch.from_pylist([_block(ids[i:i + BLOCK], held[i:i + BLOCK]) for i in range(0, full, BLOCK)], schema)
                ids, held = ids[full:], held[full:]
        if len(ids):
            yield pa.RecordBatch.from_pylist([_block(ids, held)], schema)

    longs = pa.list_(pa.int64())
    schema = pa.schema([("ids", pa.binary()), ("vectors", pa.binary()), ("low", longs), ("high", longs), ("total", longs)])
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The id is part of the order, so that many equal vectors don't end up in one task.
    return rows.mapInArrow(place, "id long, key binary, vector binary").repartitionByRange(parts, "key", "id").sortWithinPartitions(
        "key", "id").mapInArrow(cut, BLOCKS)


def first_centroids(blocks: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest SHA-256 of ``<seed>:<id>``, in that order (equal ids: by vector)."""
    def task(batches):
        best: list[tuple[str, bytes]] = []
        for batch in batches:
            for row in batch.to_pylist():
                ids, vectors = _members(row)
                named = [(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in zip(ids.tolist(), vectors.tolist())]
                best = heapq.nsmallest(k, best + named)
        yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in best], pa.string()), pa.array([v for _, v in best], pa.list_(pa.int64()))],
                                         ["hash", "vector"])

    found = blocks.select("ids", "vectors", "low").mapInArrow(task, "hash string, vector array<long>")
    return np.array([r.vector for r in found.orderBy("hash", "vector").limit(k).collect()], np.int64)


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's vectors' mean, rounded down; centroids without vectors stay."""
    def task(batches):
        total, n = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                near = candidates(centroids, np.array(row["low"]), np.array(row["high"]))
                if len(near) == 1:
                    total[near[0]] += row["total"]
                    n[near[0]] += len(row["ids"]) // 8
                    continue
                _, vectors = _members(row)
                own = near[distances(vectors, centroids[near]).argmin(axis=1)]
                np.add.at(total, own, vectors)
                n += np.bincount(own, minlength=len(centroids))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(n))), pa.array(n), pa.array(total.tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "n", "total"])

    sums = blocks.mapInArrow(task, "cluster long, n long, total array<long>").select("cluster", "n", F.posexplode("total")).groupBy(
        "cluster", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total")).where("n > 0")
    out = centroids.copy()
    for r in sums.collect():
        out[r.cluster, r.pos] = r.total // r.n
    return out


def centroid_clusters(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1,
                      id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Assign each vector to the nearest of ``k`` centroids, after moving these ``rounds`` times to their vectors' mean.

    Components are ``floor(scale * x)`` and distances squared; ties go to the centroid of smaller number.  Columns: ``id_col``,
    ``cluster``, ``distance``, ``cluster_inertia`` and ``inertia`` (the sum of distances over the cluster and over all),
    ``centroid_sha256`` (of the centroid's components, joined by commas) and ``n_compared`` (centroids that the
    vector's block left to compare).

    Vectors that are null, hold null or non-finite components or don't have ``size`` of them are left out, as are rows without
    id.  Repeated rows each count.  With fewer than ``k`` vectors there are fewer centroids, with none no rows.  Distances must fit in 64 bits.
    """
    use_shared_checkpoints(vectors.sparkSession)
    blocks = zone_blocks(vectors, size, scale, id_col, vector_col).checkpoint()
    centroids = first_centroids(blocks, k, seed).reshape(-1, size)
    for _ in range(rounds):
        centroids = moved(blocks, centroids)

    def assign(batches):
        for batch in batches:
            for row in batch.to_pylist():
                near = candidates(centroids, np.array(row["low"]), np.array(row["high"]))
                ids, vectors = _members(row)
                distance = distances(vectors, centroids[near])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(near[distance.argmin(axis=1)].astype(np.int32)), pa.array(distance.min(axis=1)),
                     pa.array(np.full(len(ids), len(near), np.int32))], ["id", "cluster", "distance", "n_compared"])

    assigned = blocks.mapInArrow(assign, "id long, cluster int, distance long, n_compared int").checkpoint()
    inertia = [0] * len(centroids)
    for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("n")).collect():
        inertia[r.cluster] = r.n
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return assigned.select(
        F.col("id").alias(id_col), "cluster", "distance", F.get(F.lit(inertia).cast("array<long>"), F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(inertia)).cast("long").alias("inertia"), F.get(F.lit(names).cast("array<string>"), F.col("cluster")).alias("centroid_sha256"), "n_compared")
