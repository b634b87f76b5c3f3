"""Exact k-means over integer vectors, with most vectors left where they are.

Every vector keeps a lower bound on its distance to all centroids but its own.  When the
centroids move, a cluster's bounds are loosened by what the moves can take from any point
inside the sphere that holds the cluster.  Only vectors that are not clearly nearer to their
own centroid afterwards are compared with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from vellum.sources.intermediate import saved

SCALE = 256
# Scaled components up to this size have squared distances that a double holds exactly.
_EXACT = 1 << 22
_LIMIT = 1 << 27
_ROWS = "vec_id long, vector binary, cluster int, distance long, lower double, n long, radius double, sums array<long>"


def whole_numbers(vectors: DataFrame, size: int, column: str = "embedding") -> DataFrame:
    """``(vec_id, vector)``: the components as ``floor(256 * x)``, packed as 32-bit numbers.

    Vectors that are null, of another size, or hold null or non-finite components are left out.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.compute.equal(pa.compute.list_value_length(batch.column(1)), size))
            values = pa.compute.fill_null(batch.column(1).flatten().cast(pa.float64()), float("nan"))
            points = np.floor(values.to_numpy(zero_copy_only=False).reshape(-1, size) * SCALE)
            whole = np.isfinite(points).all(axis=1)
            if (np.abs(points[whole]) >= _LIMIT).any():
                raise ValueError(f"components of {_LIMIT // SCALE} or more are too large for exact distances")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(whole)).cast(pa.int64()), packed(points[whole].astype("<i4"))], ["vec_id", "vector"])

    return vectors.select("vec_id", column).mapInArrow(pack, "vec_id long, vector binary")


def packed(points: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    width = points.shape[1] * points.itemsize
    ends = pa.array(np.arange(len(points) + 1, dtype=np.int64) * width)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(points), [None, ends.buffers()[1], pa.py_buffer(points.tobytes())]).cast(pa.binary())


def unpacked(column: pa.Array) -> np.ndarray:
    """The matrix behind :func:`packed` values."""
    if not len(column):
        return np.zeros((0, 1), np.int64)
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(len(column), -1).astype(np.int64)


def squared(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points to all centroids."""
    if max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0)) < _EXACT:
        p, c = points.astype(float), centroids.astype(float)
        return ((p * p).sum(axis=1)[:, None] - 2 * (p @ c.T) + (c * c).sum(axis=1)).astype(np.int64)
    return np.array([((points - c) ** 2).sum(axis=1) for c in centroids]).T


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer the other centroids may have come to any point of its sphere.

    Seen from the middle of a centroid's move, a point at angle ``a`` to the move gets nearer by
    at most ``cos(a)`` times its length.  In the plane of the move and the sphere's centre, the
    sphere covers the angles within ``asin(radius / distance)`` of its centre's.
    """
    old, new = old.astype(float), new.astype(float)
    move, middle = new - old, (new + old) / 2
    length = np.sqrt((move ** 2).sum(axis=1))
    away = old[:, None, :] - middle
    distance = np.sqrt((away ** 2).sum(axis=2))
    with np.errstate(divide="ignore", invalid="ignore"):
        centre = np.arccos(np.clip((away * move).sum(axis=2) / (distance * length), -1, 1))
        edge = np.arcsin(np.clip(radius[:, None] / distance, 0, 1))
    nearer = length * np.clip(np.cos(np.maximum(centre - edge, 0)), 0, 1)
    nearer = np.where(radius[:, None] >= distance, length, nearer)
    nearer = np.where(length == 0, 0, nearer)
    np.fill_diagonal(nearer, 0)
    return nearer.max(axis=1, initial=0) * (1 + 1e-9) + 1e-6


def assign(rows: DataFrame, centroids: np.ndarray, loosened: np.ndarray | None) -> DataFrame:
    """Every vector with its nearest centroid (the smaller number on ties), and per task and cluster a row of sums.

    Rows of sums have ``n``; the others do not.  ``loosened`` is None in the first round, which has no bounds yet.
    """
    k = len(centroids)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, radius, sums = np.zeros(k, np.int64), np.zeros(k), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            points = unpacked(batch.column("vector"))
            cluster, distance, lower = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64), np.zeros(len(points))
            unsure = np.arange(len(points))
            if loosened is not None and len(points):
                cluster = batch.column("cluster").to_numpy().astype(np.int64)
                lower = batch.column("lower").to_numpy() - loosened[cluster]
                distance = ((points - centroids[cluster]) ** 2).sum(axis=1)
                unsure = np.flatnonzero(np.sqrt(distance) >= lower)
            if len(unsure):
                table = squared(points[unsure], centroids)
                cluster[unsure] = table.argmin(axis=1)
                distance[unsure] = table.min(axis=1)
                lower[unsure] = np.sqrt(np.partition(table, 1, axis=1)[:, 1]) * (1 - 1e-12) if k > 1 else np.inf
            for c in np.unique(cluster):
                own = cluster == c
                n[c] += own.sum()
                sums[c] += points[own].sum(axis=0)
                radius[c] = max(radius[c], float(np.sqrt(distance[own].max())))
            yield _batch(len(points), batch.column("vec_id"), batch.column("vector"), pa.array(cluster, pa.int32()), pa.array(distance), pa.array(lower))
        own = np.flatnonzero(n)
        yield _batch(len(own), None, None, pa.array(own, pa.int32()), None, None, pa.array(n[own]), pa.array(radius[own]),
                     pa.array(list(sums[own]), pa.list_(pa.int64())))

    return rows.mapInArrow(nearest, _ROWS)


def _batch(rows: int, *columns: pa.Array | None) -> pa.RecordBatch:
    types = (pa.int64(), pa.binary(), pa.int32(), pa.int64(), pa.float64(), pa.int64(), pa.float64(), pa.list_(pa.int64()))
    columns = [*columns, *[None] * (len(types) - len(columns))]
    return pa.RecordBatch.from_arrays([pa.nulls(rows, t) if c is None else c for c, t in zip(columns, types)],
                                      [field.split()[0] for field in _ROWS.split(", ")])


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` of every vector after ``rounds`` moves, and the final centroids.

    The first centroids are the ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``; fewer
    vectors make fewer clusters.  Each round moves every centroid to the floor of the mean of its
    vectors; empty clusters stay.  Distances are squared.  Repeated rows count as often as they
    occur.  One number for each component and cluster reaches the driver, whatever the input.
    """
    rows = saved(whole_numbers(vectors, size), "vectors")
    named = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = rows.orderBy(named.asc_nulls_last(), "vector").limit(k).select("vector").toArrow()["vector"].combine_chunks()
    if not len(chosen):
        return rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, size), np.int64)
    centroids, loosened = unpacked(chosen), None
    for left in range(rounds, -1, -1):
        rows = saved(assign(rows, centroids, loosened), "clusters")
        if left:
            sums = (rows.where("n is not null").select("cluster", "n", "radius", F.posexplode("sums").alias("i", "x"))
                    .groupBy("cluster", "i").agg(F.sum("n").alias("n"), F.max("radius").alias("radius"), F.sum("x").alias("x")).collect())
            moved, radius = centroids.copy(), np.zeros(len(centroids))
            for row in sums:
                moved[row["cluster"], row["i"]] = row["x"] // row["n"]
                radius[row["cluster"]] = row["radius"]
            loosened, centroids = loosening(centroids, moved, radius), moved
        rows = rows.where("n is null")
    return rows.select("vec_id", "cluster", "distance"), centroids
