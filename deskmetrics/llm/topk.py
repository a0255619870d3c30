"""Exact search for the vectors with the largest inner products.

Vectors are dealt to cells by the nearest of some centres, and large cells to several shards.  In its shard a task builds a ball tree: nested
groups of vectors with a centre and a radius.  No inner product in a ball exceeds
``query . centre + |query| * radius``.  Each query visits balls by that
bound, largest first, and stops where it falls below its ``k``-th best score so far.
A first pass searches one shard for each query.  Its ``k``-th score goes along to all others, and
cells are balls too: those whose bound it exceeds are not visited at all.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.llm.arrow_text import mixed
from deskmetrics.llm.storage import use_shared_checkpoints

#: Vectors that one task searches, queries that it answers, and vectors in a ball that is not divided further.
SHARD, QUERIES, LEAF = 16_384, 4_096, 128
#: Cells at most, and vectors from which their centres are learned.
CELLS, SAMPLE = 1_024, 20_000


class BallTree:
    """Integer vectors in nested balls; node ``i`` holds rows ``low[i]`` to ``high[i]`` of ``vectors``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int | None = None):
        leaf = leaf or LEAF
        order = np.argsort(ids, kind="stable")
        self.low, self.high, self.children, centres, radii = [0], [len(ids)], [()], [], []
        i = 0
        while i < len(self.low):
            rows = order[self.low[i]:self.high[i]]
            points = vectors[rows]
            centre = points.mean(axis=0)
            distance = np.sqrt(((points - centre) ** 2).sum(axis=1))
            centres.append(centre)
            radii.append(distance.max())
            if len(rows) > leaf:
                far = points[distance.argmax()]
                other = points[((points - far) ** 2).sum(axis=1).argmax()]
                side = np.argsort(points @ (other - far), kind="stable")
                order[self.low[i]:self.high[i]] = rows[side]
                middle = self.low[i] + len(rows) // 2
                self.children[i] = (len(self.low), len(self.low) + 1)
                self.low += [self.low[i], middle]
                self.high += [middle, self.high[i]]
                self.children += [(), ()]
            i += 1
        self.ids, self.vectors = ids[order], vectors[order]
        self.centres, self.radii = np.array(centres), np.array(radii)

    def search(self, query: np.ndarray, own: int, k: int, floor: float) -> list[tuple[int, int]]:
        """The best ``(score, -id)`` of others than ``own``, up to ``k`` that reach ``floor``, best first."""
        length = np.sqrt(query @ query)
        bound = self.centres @ query + length * self.radii
        bound += 1e-9 * (1 + np.abs(bound) + length * (np.abs(self.centres).max(initial=0) + self.radii))  # rounding
        best: list[tuple[int, int]] = []
        queue = [(-bound[0], 0)]
        while queue:
            most, node = heapq.heappop(queue)
            if -most < floor:
                break
            if self.children[node]:
                for child in self.children[node]:
                    if bound[child] >= floor:
                        heapq.heappush(queue, (-bound[child], child))
                continue
            a, b = self.low[node], self.high[node]
            scores = self.vectors[a:b] @ query
            for j in np.flatnonzero(scores >= floor).tolist():
                if self.ids[a + j] != own:
                    heapq.heappush(best, (int(scores[j]), -int(self.ids[a + j])))
                    if len(best) > k:
                        heapq.heappop(best)
            if len(best) == k:
                floor = max(floor, best[0][0])  # an equal score may have a smaller id
        return sorted(best, reverse=True)


def _matrix(column: pa.ChunkedArray, n: int) -> np.ndarray:
    # Sums of products below 2**53 are exact in floating point, whatever their order.
    return np.frombuffer(b"".join(column.to_pylist()), ">i8").reshape(n, -1).astype(np.float64)


def _search(k: int):
    def task(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if vectors.num_rows and queries.num_rows:
            tree = BallTree(vectors.column("id").to_numpy(), _matrix(vectors.column("vector"), vectors.num_rows))
            floors = queries.column("floor").fill_null(float("-inf")).to_pylist()
            points = _matrix(queries.column("vector"), queries.num_rows)
            for own, point, floor in zip(queries.column("id").to_pylist(), points, floors):
                out += [(own, -i, s) for s, i in tree.search(point, own, k, floor)]
        columns = list(zip(*out)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "id", "score"])

    return task


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id``, ``size`` and the whole numbers ``floor(scale * x)`` of each usable vector, as 8 bytes each.

    Vectors that are null or hold null or non-finite components are left out, as are rows without id.
    """
    x = F.col(vector_col)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    whole = F.transform(x, lambda v: F.lpad(F.hex(F.floor(v.cast("double") * scale).cast("long")), 16, "0"))
    return vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & ~bad).select(
        F.col(id_col).cast("long").alias("id"), F.size(x).alias("size"), F.unhex(F.concat_ws("", whole)).alias("vector"))


class Cells:
    """Cells for vectors of one length: their centres, and once vectors are dealt to them, radii and numbers of shards."""

    def __init__(self, sample: np.ndarray, cells: int):
        tree = BallTree(np.arange(len(sample)), sample, max(1, -(-len(sample) // cells)))
        self.centres = tree.centres[[not c for c in tree.children]]
        self.radii, self.shards = np.zeros(len(self.centres)), np.zeros(len(self.centres), np.int64)

    def reaching(self, points: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """For each point, whether each cell may hold an inner product of its floor or more."""
        length = np.sqrt((points**2).sum(axis=1))[:, None]
        bound = points @ self.centres.T + length * self.radii
        slack = 1e-9 * (1 + np.abs(bound) + length * (np.abs(self.centres).max(initial=0) + self.radii))  # rounding
        return (bound + slack >= floors[:, None]) & (self.shards > 0)


def _by_size(batch: pa.RecordBatch):
    """The rows of each length of vectors, with their matrix."""
    sizes = batch.column("size").to_numpy()
    for size in np.unique(sizes).tolist():
        part = batch.filter(pa.array(sizes == size))
        yield size, part, _matrix(part.column("vector"), part.num_rows)


def _spread(ids: pa.Array, over: np.ndarray) -> np.ndarray:
    """A number below ``over`` for each id, the same every time."""
    return (mixed(ids.to_numpy().view(np.uint64)) % over.astype(np.uint64)).astype(np.int64)


def dealt(rows: DataFrame, cells: dict[int, Cells]) -> DataFrame:
    """``rows`` with the ``cell`` of the nearest centre, the ``distance`` from it and one of the cell's shards."""
    def task(batches):
        for batch in batches:
            for size, part, points in _by_size(batch):
                own = cells[size]
                cell = (points @ own.centres.T - (own.centres**2).sum(axis=1) / 2).argmax(axis=1)
                distance = np.sqrt(((points - own.centres[cell]) ** 2).sum(axis=1))
                shard = _spread(part.column("id"), np.maximum(1, own.shards[cell]))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("id", "size", "vector")), pa.array(cell), pa.array(shard), pa.array(distance)],
                                                 ["id", "size", "vector", "cell", "shard", "distance"])

    return rows.mapInArrow(task, "id long, size int, vector binary, cell long, shard long, distance double")


def learned_cells(rows: DataFrame) -> dict[int, Cells]:
    """Cells for each length of vectors: centres from a sample, radii and numbers of shards from all rows."""
    cells = {}
    for r in rows.groupBy("size").count().collect():
        sample = rows.where(F.col("size") == r["size"]).orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
        cells[r["size"]] = Cells(_matrix(sample.column("vector"), sample.num_rows), min(CELLS, -(-r["count"] // SHARD)))
    for r in dealt(rows, cells).groupBy("size", "cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect():
        cells[r["size"]].radii[r.cell], cells[r["size"]].shards[r.cell] = r.radius, -(-r.n // SHARD)
    return cells


def visits(asked: DataFrame, cells: dict[int, Cells]) -> DataFrame:
    """A row for each query and each shard that may still hold one of its best, without the shard that it has searched.

    Queries of the same or the next cells share a ``block``, so that a shard is wanted by few blocks.
    """
    start, blocks, before = {}, {}, 0
    for r in asked.groupBy("size", "cell").count().orderBy("size", "cell").collect():
        start[r["size"], r.cell], blocks[r["size"], r.cell] = before // QUERIES, -(-r["count"] // QUERIES)
        before += r["count"]

    def task(batches):
        for batch in batches:
            for size, part, points in _by_size(batch):
                own, home = cells[size], part.column("cell").to_pylist()
                block = np.array([start[size, c] for c in home]) + _spread(part.column("id"), np.array([blocks[size, c] for c in home]))
                which, cell = np.nonzero(own.reaching(points, part.column("floor").fill_null(float("-inf")).to_numpy()))
                shards = own.shards[cell]
                shard = np.arange(shards.sum()) - np.repeat(np.cumsum(shards) - shards, shards)
                which, cell = np.repeat(which, shards), np.repeat(cell, shards)
                fresh = (cell != np.array(home)[which]) | (shard != part.column("shard").to_numpy()[which])
                part = part.take(pa.array(which[fresh]))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("id", "size", "vector", "floor")), *(pa.array(x[fresh]) for x in (cell, shard, block[which]))],
                    ["id", "size", "vector", "floor", "cell", "shard", "block"])

    return asked.mapInArrow(task, "id long, size int, vector binary, floor double, cell long, shard long, block long")


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` largest inner products with other rows, over whole-number components.

    Columns: ``query_id``, ``rank`` (from 1), ``id_col``, ``score``; ties go to the smaller id, and queries
    with fewer than ``k`` candidates have fewer rows.  ``is_query`` picks the queries among the rows.  Only
    vectors of equal length meet.  Components are ``floor(scale * x)``; see ``quantised`` for rows left out.
    A row never matches its own id, and of repeated rows each is a candidate.  An empty table gives no rows.
    """
    use_shared_checkpoints(vectors.sparkSession)
    rows = quantised(vectors, id_col, vector_col, scale)
    cells = learned_cells(rows)
    rows = dealt(rows, cells)
    asked = dealt(quantised(vectors.where(is_query), id_col, vector_col, scale), cells).checkpoint()

    def found(vectors: DataFrame, queries: DataFrame, *block: str) -> DataFrame:
        return vectors.groupBy(*shard, *block[:1]).cogroup(queries.groupBy(*shard, *block[1:])).applyInArrow(
            _search(k), "query_id long, id long, score long")

    shard = ["size", "cell", "shard"]
    first = found(rows, asked.withColumn("floor", F.lit(None).cast("double"))).checkpoint()
    floor = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).cast("double").alias("floor"))
    others = visits(asked.join(floor, F.col("id") == F.col("query_id"), "left").drop("query_id"), cells)
    wanted = others.select(*shard, "block").distinct().withColumnRenamed("block", "wanted_by")
    result = first.union(found(rows.join(wanted, shard), others, "wanted_by", "block"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
