"""Cluster vectors around centroids in whole numbers, with a table of distances to fixed pivots.

Every vector's distances to the pivots (the first centroids) are computed once and stored beside
it. In each round the distances between pivots and centroids give, by the triangle inequality, a
lower bound for the distance of every vector to every centroid. Only centroids whose bound doesn't
exceed the best distance found so far are compared exactly. All distances are squared and whole,
so results don't depend on how the rows are partitioned. Tasks send one sum per cluster; no vector
but the first centroids reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.storage import stored

#: Whole components beyond this could overflow a 64-bit distance at up to 64 components.
LARGEST = 1 << 27


def _squared(vectors: np.ndarray, to: np.ndarray) -> np.ndarray:
    difference = vectors - to
    return np.einsum("ij,ij->i", difference, difference)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the smaller number on ties, and the squared distance to it.

    ``to_pivots`` holds the vectors' squared distances to the pivots.
    """
    known = np.sqrt(to_pivots.astype(np.float64))
    bounds = np.zeros((len(vectors), len(centroids)))
    for i, pivot in enumerate(pivots):
        between = np.sqrt(_squared(centroids, pivot).astype(np.float64))
        np.maximum(bounds, np.abs(known[:, i, None] - between), out=bounds)
    cluster = bounds.argmin(1)
    best = _squared(vectors, centroids[cluster])
    for j, centroid in enumerate(centroids):
        # A little room for the rounding of square roots: equal distances must be compared.
        rows = np.flatnonzero((bounds[:, j] <= np.sqrt(best.astype(np.float64)) * (1 + 1e-9) + 1e-6) & (cluster != j))
        distance = _squared(vectors[rows], centroid)
        better = (distance < best[rows]) | (distance == best[rows]) & (j < cluster[rows])
        cluster[rows[better]], best[rows[better]] = j, distance[better]
    return cluster, best


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal lengths as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.int64)


def whole_vectors(vectors: DataFrame, components: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` with each component ``x`` as ``floor(scale * x)``.

    Left out are vectors that are null, have another number of components, or have a component
    that is null, not finite, or too large for exact distances.
    """
    scaled = F.transform(F.col(vector_col), lambda x: x.cast("double") * scale)
    usable = vectors.select(F.col(id_col).alias("id"), scaled.alias("scaled")).where(
        (F.size("scaled") == components) & F.forall("scaled", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    )
    return usable.select("id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("vector"))


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, components: int = 64, scale: int = 64, seed: int = 1,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, list[list[int]]]:
    """``(id_col, cluster, distance)`` for each usable vector, and the final centroids.

    The first centroids are the vectors with the smallest SHA-256 of ``<seed>:<id>``. In each round
    every vector goes to the nearest centroid, and each centroid moves to the rounded-down mean of
    its vectors; one without vectors stays. ``distance`` is squared. Which vectors are usable, and
    how their components become whole numbers, is told in ``whole_vectors``. With fewer vectors
    than ``clusters`` there are as many clusters as vectors, and without any the result is empty.
    Repeated rows count as often as they occur. Other columns are ignored.
    """
    usable = whole_vectors(vectors, components, scale, id_col, vector_col)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = usable.select(order.alias("order"), "vector").orderBy("order", "vector").limit(clusters).collect()
    id_type = usable.schema["id"].dataType.simpleString()
    if not first:
        return usable.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    pivots = np.array([r["vector"] for r in first], np.int64)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1))
            distances = np.stack([_squared(rows, p) for p in pivots], axis=1)
            ends = pa.array(np.arange(0, distances.size + 1, len(pivots), dtype=np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, distances.reshape(-1))], names=["id", "vector", "to_pivots"])

    table = stored(usable.mapInArrow(measure, f"id {id_type}, vector array<int>, to_pivots array<long>"), "pivot-table")

    def sums(centroids: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
            for batch in batches:
                rows = _matrix(batch.column(1))
                cluster, _ = nearest(rows, _matrix(batch.column(2)), pivots, centroids)
                counts += np.bincount(cluster, minlength=len(centroids))
                for j in np.unique(cluster):
                    totals[j] += rows[cluster == j].sum(0)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int32()), "n": pa.array(counts[used]), "sums": pa.array(list(totals[used]), pa.list_(pa.int64()))})

        return run

    centroids = pivots
    for _ in range(rounds):
        parts = table.mapInArrow(sums(centroids), "cluster int, n long, sums array<long>").select("cluster", "n", F.posexplode("sums").alias("place", "sum"))
        # One row a cluster and component.
        means = parts.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")).collect()
        centroids = centroids.copy()
        for r in means:
            centroids[r["cluster"], r["place"]] = int(r["sum"]) // r["n"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_matrix(batch.column(1)), _matrix(batch.column(2)), pivots, centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"])

    assigned = table.mapInArrow(assign, f"id {id_type}, cluster int, distance long")
    return assigned.withColumnRenamed("id", id_col), centroids.tolist()
