"""Clustering of vectors around centroids, with a vector-approximation file.

Beside each vector lies its approximation: for every dimension the number of the
cell that its component falls in, one byte instead of four or eight. In a round,
lookup tables give the least and greatest distance that each cell allows to each
centroid, so their sums bound a vector's distance to every centroid. Where one
centroid's interval lies below all others, the vector belongs to it. Full vectors
are fetched from the row only where intervals overlap, and measured only against
the centroids that are left.

A vector's own squared length is part of its distance to every centroid, so the
intervals leave it out. What remains is linear in the components, and its
intervals are much narrower.

All arithmetic is on whole numbers: results do not depend on how rows are dealt.
A round reads every row once, moves none, and sends out sums of one row per task
and cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuerank.session import ensure_checkpoint_dir

#: Vector components are scaled by this and rounded down.
SCALE = 256
#: Cells of a dimension, numbered by one byte.
CELLS = 256
#: Scaled components stay below this in size, so that squared distances fit in 64 bits.
LARGEST = 1 << 27
#: Rows whose distances are bounded at once.
BLOCK_ROWS = 4096


def whole_vectors(rows: DataFrame, dimensions: int) -> DataFrame:
    """(vec_id, vector) of rows with exactly ``dimensions`` finite components, as whole numbers."""
    x = lambda c: c.cast("double")
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(x(c)) & (F.abs(x(c)) < float("inf")))
    too_large = F.raise_error(F.lit(f"A component times {SCALE} is {LARGEST} or more in size")).cast("int")
    scaled = lambda c: F.when(F.abs(x(c) * SCALE) < LARGEST, F.floor(x(c) * SCALE).cast("int")).otherwise(too_large)
    return (rows.where((F.size("embedding") == dimensions) & usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", scaled).alias("vector")))


def cell_bounds(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Smallest value of each cell by dimension, and one more than the largest of all: about equally many vectors a cell."""
    shares = F.array(*[F.lit(i / CELLS) for i in range(CELLS)])
    found = (vectors.select(F.posexplode("vector").alias("dimension", "value")).groupBy("dimension")
             .agg(F.min("value").alias("low"), F.max("value").alias("high"),
                  F.percentile_approx("value", shares, 10 * CELLS).alias("cuts"))).collect()
    bounds = np.zeros((dimensions, CELLS + 1), np.int64)
    for r in found:
        bounds[r.dimension] = np.clip(sorted([r.low, *r.cuts[1:], r.high + 1]), r.low, r.high + 1)
    return bounds


def _unpack(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _approximations(vectors: DataFrame, bounds: np.ndarray) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _unpack(batch.column(1), len(bounds))
            cells = np.stack([np.searchsorted(edges[1:-1], column, "right") for edges, column in zip(bounds, values.T)], 1)
            packed = pa.array([row.tobytes() for row in cells.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, packed], ["vec_id", "vector", "cells"])

    return vectors.mapInArrow(pack, "vec_id long, vector array<int>, cells binary")


def lookup_tables(bounds: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest share of a dimension's cell in the distance to each centroid, without the vector's own square."""
    low, high = bounds[:, :-1, None], np.maximum(bounds[:, 1:, None] - 1, bounds[:, :-1, None])
    by_centroid = centroids.T[:, None, :]
    ends = by_centroid ** 2 - 2 * by_centroid * low, by_centroid ** 2 - 2 * by_centroid * high
    return np.minimum(*ends), np.maximum(*ends)


def nearest(vectors: np.ndarray, cells: np.ndarray, centroids: np.ndarray,
            tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The nearest centroid of each vector, the smaller number on a tie; reads only those ``vectors`` that cells leave open."""
    least = sum(table[cells[:, d]] for d, table in enumerate(tables[0]))
    greatest = sum(table[cells[:, d]] for d, table in enumerate(tables[1]))
    possible = least <= greatest.min(axis=1, keepdims=True)
    found = possible.argmax(axis=1)
    open_rows = np.flatnonzero(possible.sum(axis=1) > 1)
    row, cluster = np.nonzero(possible[open_rows])
    exact = np.full((len(open_rows), len(centroids)), np.iinfo(np.int64).max)
    exact[row, cluster] = ((vectors[open_rows[row]] - centroids[cluster]) ** 2).sum(axis=1)
    found[open_rows] = exact.argmin(axis=1)
    return found


def _assigned(batches: Iterator[pa.RecordBatch], bounds: np.ndarray,
              centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(ids, vectors, clusters) of blocks of rows."""
    tables = lookup_tables(bounds, centroids)
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(at, BLOCK_ROWS)
            vectors = _unpack(rows.column(1), len(bounds))
            cells = np.frombuffer(b"".join(rows.column(2).to_pylist()), np.uint8).reshape(-1, len(bounds))
            yield rows.column(0), vectors, nearest(vectors, cells, centroids, tables)


def _moved(rows: DataFrame, bounds: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the mean of each cluster, rounded down; an empty one stays."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), len(bounds) + 1), np.int64)
        for _, vectors, clusters in _assigned(batches, bounds, centroids):
            for cluster in np.unique(clusters):
                members = vectors[clusters == cluster]
                sums[cluster] += [*members.sum(axis=0, dtype=np.int64), len(members)]
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(sums[used].tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "sums"])

    totals = np.zeros((len(centroids), len(bounds) + 1), np.int64)
    for r in (rows.mapInArrow(add, "cluster int, sums array<long>").select("cluster", F.posexplode("sums"))
              .groupBy("cluster", "pos").agg(F.sum("col").alias("total")).collect()):
        totals[r.cluster, r.pos] = r.total
    count = totals[:, -1:]
    return np.where(count > 0, totals[:, :-1] // np.maximum(count, 1), centroids)


def cluster_vectors(rows: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for every usable row.

    ``rows`` has a ``vec_id`` and an ``embedding``, an array of numbers; other
    columns are ignored. Only vectors of exactly ``dimensions`` components, none
    null or non-finite, take part. A component ``x`` becomes ``floor(256 * x)``;
    one of 2**19 or more in size stops the job, as distances would pass 64 bits.
    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``, all vectors where there are fewer than ``clusters``.
    Rows with equal ids each count. ``distance`` is squared and Euclidean, a tie
    goes to the smaller cluster, and inertia is the sum of distances.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    schema = "vec_id long, cluster int, distance long"
    vectors = whole_vectors(rows, dimensions).checkpoint()
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order, "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return spark.createDataFrame([], schema + ", cluster_inertia long, inertia long, centroid_sha256 string")
    bounds = cell_bounds(vectors, dimensions)
    approximated = _approximations(vectors, bounds).checkpoint()
    for _ in range(rounds):
        centroids = _moved(approximated, bounds, centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, members, found in _assigned(batches, bounds, centroids):
            distance = ((members - centroids[found]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([ids, pa.array(found.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    placed = approximated.mapInArrow(place, schema).checkpoint()
    inertia = {r.cluster: r.total for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    known = spark.createDataFrame([(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(known), "cluster").select(placed.columns + known.columns[1:])


def cluster_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of ``embeddings`` around 40 centroids after five rounds."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
