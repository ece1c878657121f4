"""Exact k-means on integer vectors whose dot products with the centroids are kept and updated."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.text import RewrittenTable

# Distances of 64 components below this size fit in 64 bits with room to add.
LARGEST = 1 << 26
NAMES = ["vec_id", "x", "norm", "dots", "cluster", "distance"]
RESULT = {"cluster": "int", "distance": "long", "cluster_inertia": "long", "inertia": "long", "centroid": "array<long>"}


def integer_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64, scale: int = 1024) -> DataFrame:
    """vec_id and x, the vector as integers floor(scale * component).

    Vectors of another size, and those with a null, infinite or undefined
    component, are left out. A component of 2**26 or more after scaling
    stops the job, because its distances would not fit in 64 bits.
    """
    v = F.col(vector_col).cast("array<double>")
    usable = (F.size(v) == size) & F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))

    def whole(c: Column) -> Column:
        scaled = F.floor(c * F.lit(float(scale)))
        fits = F.abs(c * F.lit(float(scale))) < F.lit(float(LARGEST))
        return F.when(fits, scaled).otherwise(F.raise_error(F.lit("a vector component is too large for exact distances"))).cast("int")

    return vectors.filter(F.coalesce(usable, F.lit(False))).select(F.col(id_col).alias("vec_id"), F.transform(v, whole).alias("x"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest SHA-256 of `seed:vec_id`, in that order; fewer if there are fewer."""
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = vectors.select(name.alias("name"), "x").orderBy("name", "x").limit(clusters).collect()
    return np.array([r["x"] for r in chosen], np.int64)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * width, pa.int32()), pa.array(values.ravel(), kind))


def with_updated_products(table: DataFrame, centroids: np.ndarray, before: np.ndarray) -> DataFrame:
    """vec_id, x, norm and dots after the centroids moved from `before`, and cluster and distance of the nearest.

    Only components in which a centroid moved are multiplied.
    """
    moves = centroids - before
    norms = (centroids * centroids).sum(axis=1)
    k, width = centroids.shape

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x, dots = _matrix(b.column("x"), width), _matrix(b.column("dots"), k)
            for j, move in enumerate(moves):
                moved = np.flatnonzero(move)
                dots[:, j] += x[:, moved] @ move[moved]
            distances = b.column("norm").to_numpy()[:, None] - 2 * dots + norms
            nearest = np.argmin(distances, axis=1)
            columns = [_lists(dots, pa.int64()), pa.array(nearest, pa.int32()), pa.array(distances[np.arange(len(x)), nearest])]
            yield pa.RecordBatch.from_arrays([b.column("vec_id"), b.column("x"), b.column("norm"), *columns], names=NAMES)

    kind = table.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, x array<int>, norm bigint, dots array<bigint>, cluster int, distance bigint"
    return table.select("vec_id", "x", "norm", "dots").mapInArrow(update, schema)


def means(table: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Exact floor(sum / count) of each cluster's vectors; a cluster without vectors keeps its centroid.

    Every task adds up its own vectors and sends one row for each cluster.
    """
    k, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, width + 1), np.int64)
        for b in batches:
            x, cluster = _matrix(b.column("x"), width), b.column("cluster").to_numpy()
            for j in range(k):
                own = x[cluster == j]
                sums[j] += [*own.sum(axis=0), len(own)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), _lists(sums, pa.int64())], names=["cluster", "sums"])

    parts = table.select("x", "cluster").mapInArrow(add, "cluster bigint, sums array<bigint>")
    totals = np.zeros((k, width + 1), np.int64)
    for r in parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col").alias("total")).collect():
        totals[r["cluster"], r["pos"]] = r["total"]
    held = totals[:, -1:]
    return np.where(held > 0, totals[:, :-1] // np.maximum(held, 1), centroids)


def cluster_vectors(vectors: DataFrame, *, clusters: int = 8, rounds: int = 10, seed: int = 3, **options) -> DataFrame:
    """Exact k-means: one row per usable vector (see integer_vectors for which those are, and for `options`).

    Columns: vec_id, cluster (from 0), distance (squared Euclidean),
    cluster_inertia and inertia (distances summed over the cluster and over
    all), and centroid, the final centroid's components. All are integers.

    Each round assigns every vector to the nearest centroid, ties to the
    smaller number, and moves each centroid to its vectors' mean, rounded down.
    Afterwards the vectors are assigned once more. There are fewer clusters if
    there are fewer vectors. Repeated rows count as often as they occur.

    The dot product of every vector with every centroid is stored beside the
    vector in the shared folder. A round only adds what the moved components
    of the centroids change, so it gets cheaper as centroids settle. It ends
    early once none moves.
    """
    whole = integer_vectors(vectors, **options)
    centroids = first_centroids(whole, clusters, seed)
    if not len(centroids):
        return whole.select("vec_id", *[F.lit(None).cast(t).alias(n) for n, t in RESULT.items()]).limit(0)
    norm = F.aggregate("x", F.lit(0).cast("long"), lambda total, c: total + c.cast("long") * c)
    table = RewrittenTable(whole.select("vec_id", "x", norm.alias("norm"), F.array_repeat(F.lit(0).cast("long"), len(centroids)).alias("dots")), "cluster-products")
    before = np.zeros_like(centroids)
    for _ in range(rounds):
        table.rewrite(with_updated_products(table.frame, centroids, before))
        before, centroids = centroids, means(table.frame, centroids)
        if (before == centroids).all():
            break
    else:
        table.rewrite(with_updated_products(table.frame, centroids, before))

    sums = {r["cluster"]: r["total"] for r in table.frame.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    found = [(j, sums[j], sum(sums.values()), centroids[j].tolist()) for j in sums]
    ends = vectors.sparkSession.createDataFrame(found, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return table.frame.select("vec_id", "cluster", "distance").join(F.broadcast(ends), "cluster").select("vec_id", *RESULT)
