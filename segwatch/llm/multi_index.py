"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut into two halves, and each half is quantised by its own
centroids.  A cell holds the vectors with one pair of centroids.  A query
visits cells in order of the summed distance to both centroids, taken from a
heap, until they hold a given share of all vectors, and the entries of those
cells are ranked by the exact measure.

The centroids come from a bounded sample; every vector is indexed.  Queries
meet vectors in blocks of bounded size, so a cell may grow without limit.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segwatch.llm.stage import store

CENTROIDS = 16
SAMPLE = 20_000
SHARE = 0.7
BLOCK = 16_384


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)


def centroids(points: np.ndarray, count: int, rounds: int = 15, seed: int = 1) -> np.ndarray:
    """Centres of at most ``count`` groups, by k-means."""
    distinct = np.unique(points, axis=0)
    centres = np.random.default_rng(seed).permutation(distinct)[:count].copy()
    for _ in range(rounds):
        own = _distances(points, centres).argmin(1)
        for k in np.unique(own):
            centres[k] = points[own == k].mean(0)
    return centres


def visit(first: np.ndarray, second: np.ndarray, filled: np.ndarray, least: float) -> np.ndarray:
    """Cells in order of summed distance until they hold ``least`` entries, as a mask of the cell table."""
    one, two = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    near, far, held = first[one].tolist(), second[two].tolist(), filled[np.ix_(one, two)].tolist()
    heap, taken, total = [(near[0] + far[0], 0, 0)], [], 0
    while heap and total < least:
        _, a, b = heapq.heappop(heap)
        taken.append((a, b))
        total += held[a][b]
        if b + 1 < len(far):
            heapq.heappush(heap, (near[a] + far[b + 1], a, b + 1))
        if b == 0 and a + 1 < len(near):
            heapq.heappush(heap, (near[a + 1] + far[0], a + 1, 0))
    mask = np.zeros(filled.shape, bool)
    rows, columns = np.array(taken, np.int64).reshape(-1, 2).T
    mask[one[rows], two[columns]] = True
    return mask


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``(id, vector)`` as doubles, of rows that can be compared.

    Null and zero vectors, null or non-finite components, null keys and lengths
    other than the most frequent one take no part.
    """
    slim = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    sound = slim.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    length = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.where(F.size("vector") == (length["n"] if length else 0))


def nearest(
    vectors: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", neighbours: int = 20,
    share: float = SHARE, count: int = CENTROIDS, sample: int = SAMPLE,
) -> DataFrame:
    """The ``neighbours`` vectors found with the largest inner product for each row where ``queries`` holds.

    ``queries`` is a condition on the column ``id``.  Returns ``query_id``,
    ``rank`` (from 1), ``id`` and ``score``; equal scores are ranked by id, and
    a query never finds its own id.  ``share`` is the part of all vectors whose
    cells are visited: more finds more.  ``sample`` bounds the vectors that the
    centroids are fitted to.  Tables without usable vectors give no rows.
    """
    spark, sound = vectors.sparkSession, store(usable(vectors, key, vector), "vectors")
    fitted = sound.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()
    out = "query_id long, id long, score double"
    if not fitted.num_rows:
        return spark.createDataFrame([], out).select("query_id", F.lit(1).alias("rank"), "id", "score")
    points = _matrix(fitted.column("vector"))
    half = points.shape[1] // 2
    centres = centroids(points[:, :half], count), centroids(points[:, half:], count)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column("vector"))
                one, two = (_distances(h, c).argmin(1) for h, c in zip((rows[:, :half], rows[:, half:]), centres))
                yield pa.record_batch([*batch.columns, pa.array(one, pa.int32()), pa.array(two, pa.int32())],
                                      ["id", "vector", "one", "two"])

    indexed = store(sound.mapInArrow(place, "id long, vector array<double>, one int, two int"), "multi_index")
    filled = np.zeros((len(centres[0]), len(centres[1])), np.int64)
    for row in indexed.groupBy("one", "two").count().collect():  # at most one row per cell
        filled[row["one"], row["two"]] = row["count"]
    least = max(share * filled.sum(), 2 * neighbours)
    asked = indexed.where(queries)
    chunks = max(1, math.ceil(asked.count() / BLOCK))
    blocks = F.array(*[F.lit(max(1, math.ceil(n / BLOCK))) for n in filled.sum(1)])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column("vector"))
            firsts, seconds = _distances(rows[:, :half], centres[0]), _distances(rows[:, half:], centres[1])
            masks = np.array([visit(a, b, filled, least) for a, b in zip(firsts, seconds)])
            query, one = np.nonzero(masks.any(2))
            taken = batch.take(pa.array(query))
            chosen = pa.FixedSizeListArray.from_arrays(pa.array(masks[query, one].ravel()), filled.shape[1])
            yield pa.record_batch(
                [taken.column("id"), taken.column("vector"), pa.array(one, pa.int32()), chosen.cast(pa.list_(pa.bool_()))],
                ["id", "vector", "one", "cells"],
            )

    routed = asked.select("id", "vector").mapInArrow(route, "id long, vector array<double>, one int, cells array<boolean>")
    chunk = F.pmod(F.xxhash64("id"), F.lit(chunks))
    left = routed.withColumn("chunk", chunk).withColumn("block", F.explode(F.sequence(F.lit(0), F.get(blocks, "one") - 1)))
    right = indexed.withColumn("block", F.pmod(F.xxhash64("id"), F.get(blocks, "one")).cast("int")).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long")))
    )

    def rank(asked: pa.Table, entries: pa.Table) -> pa.Table:
        return _best(asked, entries, neighbours)

    keys = ["one", "block", "chunk"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(rank, out)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "id", "score")


def _best(asked: pa.Table, entries: pa.Table, neighbours: int) -> pa.Table:
    """The best entries of a block for each query, among the cells that the query visits."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if asked.num_rows and entries.num_rows:
        points, ids = _matrix(entries.column("vector")), entries.column("id").to_numpy()
        queries, names = _matrix(asked.column("vector")), asked.column("id").to_numpy()
        open_cells, cell = _matrix(asked.column("cells")).astype(bool), entries.column("two").to_numpy()
        for first in range(0, len(queries), 256):
            near = queries[first : first + 256] @ points.T
            near[~open_cells[first : first + 256][:, cell] | (names[first : first + 256, None] == ids)] = -np.inf
            edge = -np.partition(-near, min(neighbours, len(ids)) - 1, axis=1)[:, min(neighbours, len(ids)) - 1]
            for own, scores, least in zip(range(first, first + 256), near, edge):
                at = np.flatnonzero((scores >= least - 1e-9 * (1 + abs(least))) & (scores > -np.inf)) if least > -np.inf else (
                    np.flatnonzero(scores > -np.inf))
                exact = (points[at] * queries[own]).sum(1)  # the same sum for equal vectors, whatever the block
                best = at[np.lexsort((ids[at], -exact))[:neighbours]]
                found.append((np.full(len(best), names[own]), ids[best], (points[best] * queries[own]).sum(1)))
    columns = [np.concatenate(c) if found else [] for c in (zip(*found) if found else ((), (), ()))]
    types = (pa.int64(), pa.int64(), pa.float64())
    return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "id", "score"), columns, types)})
