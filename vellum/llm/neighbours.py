"""Approximate nearest neighbours through low-dimensional random projections and kd-trees.

Vectors are placed on a sphere on which a larger inner product is a smaller distance, and projected
to a few dimensions with normally distributed weights.  A projected squared distance is then the true
one times a chi-square variable.  A query verifies vectors in order of projected distance, and stops
once a vector as near as its worst find would, with a set probability, have been met by now.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from vellum.sources.intermediate import saved

DIMENSIONS = 8  # an even number, for which the chi-square distribution has a short form
LEAF_ROWS = 256
_FOUND = pa.schema([("query_id", pa.int64()), ("score", pa.float64()), ("vec_id", pa.int64())])


def chi_square(x: float, dimensions: int = DIMENSIONS) -> float:
    """The distribution function for an even number of dimensions."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))


def stopping_ratio(certainty: float, dimensions: int = DIMENSIONS) -> float:
    """The multiple of its true squared distance that a vector's projected one stays within with probability ``certainty``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, dimensions) < certainty else (low, middle)
    return high


class Tree:
    """A balanced kd-tree; its leaves are boxes, numbered from left to right, that cover all of space."""

    def __init__(self, points: np.ndarray, depth: int):
        inner = (1 << depth) - 1
        self.depth, self.axis, self.cut = depth, np.zeros(inner, np.int64), np.zeros(inner)
        low, high = np.full((2 * inner + 1, points.shape[1]), -np.inf), np.full((2 * inner + 1, points.shape[1]), np.inf)
        members = {0: points}
        for node in range(inner):
            own, left, right = members.pop(node), 2 * node + 1, 2 * node + 2
            if len(own):
                self.axis[node] = np.ptp(own, axis=0).argmax()
                self.cut[node] = np.median(own[:, self.axis[node]])
            axis, cut = self.axis[node], self.cut[node]
            low[[left, right]], high[[left, right]] = low[node], high[node]
            high[left, axis] = low[right, axis] = cut
            beyond = own[:, axis] > cut
            members[left], members[right] = own[~beyond], own[beyond]
        self.low, self.high = low[inner:], high[inner:]

    def leaf(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point lies in."""
        node, rows = np.zeros(len(points), np.int64), np.arange(len(points))
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[rows, self.axis[node]] > self.cut[node])
        return node - len(self.axis)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distances of points to all leaves, 0 inside."""
        out = np.zeros((len(points), len(self.low)))
        for axis in range(points.shape[1]):
            x = points[:, axis, None]
            out += np.maximum(np.maximum(self.low[:, axis] - x, x - self.high[:, axis]), 0) ** 2
        return out


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of one size as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(float).reshape(len(column), -1)


def verify(points: np.ndarray, low: np.ndarray, queries: np.ndarray, low_queries: np.ndarray, floor: np.ndarray,
           k: int, ratio: float, span: float) -> tuple[np.ndarray, np.ndarray]:
    """Each query's ``k`` largest inner products above its ``floor``, and whose they are (-1: none).

    ``low`` and ``low_queries`` are the projections, ``span`` the length of the longest vector.
    Queries take the leaves of a kd-tree from the nearest outwards, all at once.
    """
    tree = Tree(low, max(0, math.ceil(math.log2(max(len(low), 1) / LEAF_ROWS))))
    leaf = tree.leaf(low)
    order = np.argsort(leaf, kind="stable")
    starts = np.searchsorted(leaf[order], np.arange(len(tree.low) + 1))
    away = tree.distances(low_queries)
    path = np.argsort(away, axis=1)
    reach = span * np.sqrt((queries ** 2).sum(axis=1))
    best, found = np.repeat(floor[:, None], k, axis=1), np.full((len(queries), k), -1)
    alive = np.arange(len(queries))
    for step in range(path.shape[1]):
        at = path[alive, step]
        unmet = away[alive, at] <= ratio * (2 - 2 * best[alive, -1] / reach[alive])
        alive, at = alive[unmet], at[unmet]
        for number in np.unique(at):
            rows, own = alive[at == number], order[starts[number]:starts[number + 1]]
            scores = np.concatenate((best[rows], queries[rows] @ points[own].T), axis=1)
            names = np.concatenate((found[rows], np.broadcast_to(own, (len(rows), len(own)))), axis=1)
            top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            best[rows], found[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
    return best, found


def search_block(vectors: pa.Table, queries: pa.Table, k: int, ratio: float, span: float) -> pa.Table:
    """The ``k`` nearest vectors of a block for each query that visits it, with exact inner products.

    One more distinct vector is looked for, because a query's own may have no other id.
    """
    if not len(vectors) or not len(queries):
        return _FOUND.empty_table()
    points, asked, ids = matrix(vectors["embedding"]), matrix(queries["embedding"]), queries["query_id"].to_numpy()
    _, found = verify(points, matrix(vectors["low"]), asked, matrix(queries["low"]), queries["floor"].to_numpy(), k + 1, ratio, span)
    query, place = np.nonzero(found >= 0)
    own = found[query, place]
    score = np.concatenate([np.zeros(0), *((points[own[i:i + 65_536]] * asked[query[i:i + 65_536]]).sum(axis=1) for i in range(0, len(own), 65_536))])
    named = vectors["ids"].combine_chunks()
    sizes, members = pa.compute.list_value_length(named).to_numpy(), named.flatten().to_numpy()
    begins, n = (np.cumsum(sizes) - sizes)[own], sizes[own]
    row = np.repeat(np.arange(len(own)), n)
    vec_id = members[begins[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)]
    query, score = query[row], score[row]
    order = np.lexsort((vec_id, -score, query))
    order = order[vec_id[order] != ids[query[order]]]
    rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    order = order[rank < k]
    return pa.table([ids[query[order]], score[order], vec_id[order]], schema=_FOUND)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, certainty: float = 0.95, block_rows: int = 8_192,
            task_queries: int = 20_000, sample: int = 50_000) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query, the ``k`` vectors with the largest inner products.

    ``vectors`` has ``vec_id`` and ``embedding``.  Vectors that are null, zero, of another size than most,
    or hold null or non-finite components take no part.  Ties go to the smaller ``vec_id``; a query never
    finds its own id.  ``certainty`` is the probability with which a true neighbour is met before the
    search stops.

    A kd-tree over the projections of at most ``sample`` vectors cuts space into cells, and cells into
    blocks of about ``block_rows``.  Queries search their own cell first and then only cells within the
    reach of what they found.  Equal vectors are one entry with its ``k + 1`` smallest ids, which are all
    that a query can need, so groups of copies of any size fit.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").where(sound)
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max(length).alias("most"))
    shape = sizes.orderBy(F.desc("n"), "size").first()
    if shape is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    rows, span, ratio = rows.where(F.size("embedding") == shape["size"]), math.sqrt(shape["most"]), stopping_ratio(certainty)
    weights = np.random.default_rng(13).normal(size=(shape["size"] + 1, DIMENSIONS))

    @F.arrow_udf("array<double>")
    def project(column: pa.Array, query: pa.Array) -> pa.Array:
        points = matrix(column)
        lengths = np.sqrt((points ** 2).sum(axis=1))
        asked = query.to_numpy(zero_copy_only=False)
        points /= np.where(asked, lengths, span)[:, None]
        rest = np.where(asked, 0, np.sqrt(np.maximum(1 - (lengths / span) ** 2, 0)))
        return pa.array(list(np.column_stack([points, rest]) @ weights), pa.list_(pa.float64()))

    copy = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = (rows.withColumn("copy", copy).where(F.col("copy") <= k + 1)
                .groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")))
    distinct = saved(distinct.withColumn("low", project("embedding", F.lit(False))), "vectors")
    queries = rows.where(is_query).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("embedding").alias("embedding"))
    queries = saved(queries.withColumn("low", project("embedding", F.lit(True))), "queries")

    depth = min(12, max(0, math.ceil(math.log2(max(distinct.count(), 1) / block_rows))))
    drawn = distinct.orderBy(F.xxhash64("embedding")).limit(sample).select("low").toArrow()["low"]
    cells = Tree(matrix(drawn), depth)

    @F.arrow_udf("int")
    def cell_of(low: pa.Array) -> pa.Array:
        return pa.array(cells.leaf(matrix(low)), pa.int32())

    blocks = np.ones(1 << depth, np.int64)
    for row in distinct.groupBy(cell_of("low").alias("cell")).count().collect():
        blocks[row["cell"]] = -(-row["count"] // (2 * block_rows))
    first = np.cumsum(blocks) - blocks

    @F.arrow_udf("long")
    def block_of(low: pa.Array, draw: pa.Array) -> pa.Array:
        cell = cells.leaf(matrix(low))
        return pa.array(first[cell] + draw.to_numpy() % blocks[cell])

    @F.arrow_udf("array<long>")
    def to_visit(low: pa.Array, length: pa.Array, floor: pa.Array, at_home: pa.Array) -> pa.Array:
        points, out = matrix(low), []
        home, own = cells.leaf(points), at_home.to_numpy(zero_copy_only=False)
        reach = ratio * (2 - 2 * floor.to_numpy() / (span * length.to_numpy()))
        for i in range(0, len(points), 512):
            rows = slice(i, i + 512)
            for j, near in enumerate(cells.distances(points[rows]) <= reach[rows, None], i):
                near = np.array([home[j]]) if own[j] else np.setdiff1d(np.flatnonzero(near), home[j])
                out.append(np.concatenate([np.arange(first[c], first[c] + blocks[c]) for c in near] or [np.zeros(0, np.int64)]))
        return pa.array(out, pa.list_(pa.int64()))

    shares = 1 + queries.count() // task_queries
    stored = (distinct.withColumn("block", block_of("low", F.pmod(F.xxhash64("embedding"), F.lit(1 << 40))))
              .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))))

    def visit(asking: DataFrame, at_home: bool) -> DataFrame:
        visits = (asking.withColumn("block", F.explode(to_visit("low", F.sqrt(length), "floor", F.lit(at_home))))
                  .withColumn("share", F.pmod(F.xxhash64("query_id"), F.lit(shares)).cast("int")))
        return stored.groupBy("block", "share").cogroup(visits.groupBy("block", "share")).applyInArrow(
            lambda own, others: search_block(own, others, k, ratio, span), "query_id long, score double, vec_id long")

    def best(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    near = saved(best(visit(queries.withColumn("floor", F.lit(float("-inf"))), True)).drop("rank"), "near")
    worst = near.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score") - 1e-12 * (1 + F.abs(F.min("score")))).alias("worst"))
    asking = queries.join(worst, "query_id", "left").withColumn("floor", F.coalesce("worst", F.lit(float("-inf")))).drop("worst")
    return best(near.unionByName(visit(asking, False))).select("query_id", "rank", "vec_id", "score")
