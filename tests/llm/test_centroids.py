"""Centroid clustering against a plain version, on small made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np

from deskmetrics.llm import centroids


def plain_clusters(ids, vectors, k, rounds):
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest(), vectors[i].tolist()))
    centre = vectors[order[:k]].copy()
    for _ in range(rounds):
        own = ((vectors[:, None] - centre) ** 2).sum(-1).argmin(1)
        for j in set(own.tolist()):
            centre[j] = vectors[own == j].sum(0) // (own == j).sum()
    distance = ((vectors[:, None] - centre) ** 2).sum(-1)
    own, least = distance.argmin(1), distance.min(1)
    return sorted((i, int(c), int(d), int(least[own == c].sum()), int(least.sum()),
                   hashlib.sha256(",".join(map(str, centre[c].tolist())).encode()).hexdigest()) for i, c, d in zip(ids, own, least))


def test_centroid_clusters(spark, monkeypatch):
    monkeypatch.setattr(centroids, "BLOCK", 8)
    rng = np.random.default_rng(6)
    middles = rng.integers(-9, 9, (5, 4)) * 2.0
    points = middles[rng.integers(0, 5, 300)] + rng.integers(-8, 9, (300, 4)) / 32
    points[200:260] = points[200]  # a group of copies
    rows = [(i, p.tolist(), "clash") for i, p in enumerate(points)] + [(0, points[0].tolist(), "again")]
    odd = [(900, None, ""), (901, [1.0, None, 1.0, 1.0], ""), (902, [float("nan")] * 4, ""), (903, [1.0] * 5, ""), (None, [1.0] * 4, ""),
           (904, [float("-inf")] * 4, ""), (905, [], "")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster string").repartition(5)
    got = centroids.centroid_clusters(df, k=5, size=4).collect()
    whole = np.floor(np.array([r[1] for r in rows]) * 64).astype(np.int64)
    assert sorted(tuple(r)[:6] for r in got) == plain_clusters([r[0] for r in rows], whole, 5, 3)
    assert min(r.n_compared for r in got) == 1  # boxes rule out centroids
    few = centroids.centroid_clusters(df.where("vec_id in (3, 4)"), k=5, size=4)
    assert sorted(r.distance for r in few.collect()) == [0, 0]
    assert centroids.centroid_clusters(df.limit(0), size=4).count() == 0


def test_the_curve_takes_single_steps():
    for axes, bits in ((2, 4), (3, 3), (4, 2), (5, 1)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
        keys = centroids.hilbert_keys(cells, bits)
        path = cells[np.lexsort(keys.T[::-1])]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_large_components_stay_exact():
    vectors = np.array([[2**29 + 1, -5], [7, 2**29]])
    want = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in vectors.tolist()] for v in vectors.tolist()]
    assert centroids.distances(vectors, vectors).tolist() == want
