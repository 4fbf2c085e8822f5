"""Cluster vectors around centroids, with every distance kept up to date instead of computed anew.

Vectors and centroids are whole numbers.  Each vector carries its inner products with all centroids.  When
centroids move, only the components that changed are looked at: product + change x component.  Squared
distances follow from the products and the lengths, and the nearest centroid from the distances.  All
numbers are exact, so rounds and reruns agree whatever the order in which rows are added up.

Only the centroids and their sums, a few numbers per cluster, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.topk_search import usable
from kestrel.session import stage

CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
DIMENSIONS = 64
SEED = 3
# Whole numbers below this size keep squared distances of up to 2**10 components within a long.
LIMIT = 1 << 25
# The products are written out after so many rounds, so that a lost executor repeats no more than these.
WRITE_EVERY = 5


def first_centroids(seed: int, vec_id: Column) -> Column:
    """Sort key of the vectors that become the first centroids: a hash of seed and id."""
    return F.sha2(F.concat(F.lit(f"{seed}:"), vec_id.cast("string")), 256)


def whole(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """vec_id and x (components as floor(scale * component)) of the vectors that can be clustered."""
    numbers = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale))
    kept = vectors.where(usable(F.col("embedding")) & (F.size("embedding") == dimensions)).select("vec_id", numbers.alias("x"))
    fits = F.forall("x", lambda c: F.abs(c) < LIMIT)
    return kept.select("vec_id", F.when(fits, F.col("x")).otherwise(F.raise_error(
        F.lit(f"a scaled component is {LIMIT} or more; use a smaller scale"))).cast("array<int>").alias("x"))


def moved(state: DataFrame, change: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """The vectors with their products and nearest centroids after the centroids have changed by `change`."""
    lengths = (centroids ** 2).sum(axis=1)
    touched = np.flatnonzero(change.any(axis=0))
    # floating-point products are exact, and faster, while all sums stay below 2**53
    kind = np.float64 if int(np.abs(change).max(initial=0)) * LIMIT * max(1, len(touched)) < 1 << 53 else np.int64
    step = change[:, touched].T.astype(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
            products = batch.column("products").flatten().to_numpy().reshape(batch.num_rows, -1)
            products = products + (x[:, touched].astype(kind) @ step).astype(np.int64)
            away = lengths - 2 * products  # the vector's own length is the same for all centroids
            nearest = away.argmin(axis=1)
            own = (x.astype(np.int64) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("x"),
                 pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * products.shape[1], products.ravel()),
                 pa.array(nearest.astype(np.int32)), pa.array(own + away[np.arange(len(x)), nearest])],
                names=["vec_id", "x", "products", "cluster", "distance"])
    kind_of_id = state.schema["vec_id"].dataType.simpleString()
    return state.mapInArrow(run, f"vec_id {kind_of_id}, x array<int>, products array<long>, cluster int, distance long")


def means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each cluster's vectors; a cluster without vectors keeps its centroid."""
    sums = [F.sum(F.get("x", F.lit(i)).cast("long")).alias(f"s{i}") for i in range(centroids.shape[1])]
    out = centroids.copy()
    for row in state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():  # one row per cluster
        out[row["cluster"]] = [s // row["n"] for s in row[2:]]
    return out


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
            scale: int = SCALE, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """Cluster the column embedding: (vec_id, cluster and distance of every vector, final centroids).

    Components count as floor(scale * component), distances are squared.  The first centroids are the
    vectors with the smallest hash of seed and vec_id (equal ids: the smaller vector).  Each round assigns
    every vector to its nearest centroid, the smaller number on a tie, and moves each centroid to the mean of
    its vectors; at the end vectors are assigned once more.  Rounds that would change nothing are skipped.

    Vectors that are NULL, hold a NULL, NaN or infinite component or have another number of components take
    no part.  Rows with equal ids are vectors of their own.  With fewer vectors than `clusters` each starts a
    cluster; without any the result is empty."""
    kept = stage(whole(vectors, dimensions, scale), "whole_vectors")
    first = kept.orderBy(first_centroids(seed, F.col("vec_id")).asc_nulls_last(), "x").limit(clusters).collect()
    centroids = np.array([r["x"] for r in first], np.int64).reshape(len(first), dimensions)
    zeros = F.array_repeat(F.lit(0).cast("long"), len(first))
    state, held = kept.withColumn("products", zeros), None
    change = centroids
    for turn in range(rounds + 1 if len(first) else 0):
        state = moved(state, change, centroids)
        if turn % WRITE_EVERY == WRITE_EVERY - 1:
            state, now = stage(state, "products"), None
        else:
            now = state.persist(StorageLevel.MEMORY_AND_DISK)
        new = means(state, centroids) if turn < rounds else centroids
        if held is not None and turn < rounds:
            held.unpersist()
        change, centroids, held = new - centroids, new, now
        if not change.any():
            break
    if not len(first):
        state = state.withColumns({"cluster": F.lit(0), "distance": F.lit(0).cast("long")})
    return state.select("vec_id", "cluster", "distance"), centroids


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, distance, tightness of the cluster and of all, and a checksum of the centroid for every vector."""
    found, centroids = cluster(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    inertia = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    sums = [(i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
            for i, c in enumerate(centroids)]
    about = spark.createDataFrame(sums, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
