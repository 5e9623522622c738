"""Clustering vectors around centroids, exactly, in integers.

Every vector carries its dot products with all centroids from round to round. When a
centroid moves, only the components that changed are multiplied again; the nearest centroid
then follows from the dot products and the centroids' own lengths. No vector is shuffled:
tasks send the sums of their clusters only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.files import new_folder

#: Scaled components stay below this, so that distances in up to 64 dimensions fit 64 bits.
LARGEST = 1 << 27


def cluster(
    df: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    scale: int = 64,
    key: str = "vec_id",
    vector: str = "embedding",
    seed: str = "1:",
) -> DataFrame:
    """One row per vector: ``key``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and ``centroid``.

    A component x counts as floor(scale * x). Vectors with another number of components, or
    with one that is NULL, not finite or scaled beyond ``LARGEST``, are left out. The first
    centroids are the vectors whose keys, behind ``seed``, have the smallest SHA-256 (a NULL
    key counts as empty); with fewer vectors there are fewer centroids. Each round moves
    every centroid to the floor of its vectors' mean; one without vectors stays. Of equally
    near centroids the first wins. A sum beyond 64 bits is NULL.
    """
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double") * scale) < LARGEST))
    kept = df.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where((F.size(vector) == dimensions) & fits)
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector")
    kept = kept.select("key", whole)
    digest = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(digest, "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in first], "i8").reshape(-1, dimensions)

    folder, change = new_folder(df.sparkSession, "clusters"), centroids
    rows = kept.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(centroids)))
    for i in range(rounds + 1):
        assign(rows, centroids, change).write.parquet(f"{folder}/{i}")
        rows = df.sparkSession.read.parquet(f"{folder}/{i}")
        moved = means(rows, centroids) if i < rounds else centroids
        change, centroids = moved - centroids, moved
        if not change.any():
            break
    return _with_sums(rows, centroids).withColumnRenamed("key", key)


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Lists of ``width`` numbers as rows of 64-bit integers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype("i8").reshape(len(column), width)


def assign(rows: DataFrame, centroids: np.ndarray, change: np.ndarray) -> DataFrame:
    """Bring ``dots`` up to date with the centroids' ``change`` and find the nearest one."""
    lengths = (centroids * centroids).sum(axis=1)
    changed = [(i, at, row[at]) for i, row in enumerate(change) if len(at := np.flatnonzero(row))]

    def nearest(batches):
        for batch in batches:
            vectors = matrix(batch.column("vector"), centroids.shape[1])
            dots = matrix(batch.column("dots"), len(centroids)).copy()
            for i, at, by in changed:
                dots[:, i] += vectors[:, at] @ by
            far = lengths - 2 * dots
            found = far.argmin(axis=1)
            distance = far[np.arange(len(found)), found] + (vectors * vectors).sum(axis=1)
            lists = pa.ListArray.from_arrays(np.arange(len(dots) + 1, dtype="i4") * dots.shape[1], dots.ravel())
            yield pa.record_batch(
                {
                    "key": batch.column("key"),
                    "vector": batch.column("vector"),
                    "dots": lists,
                    "cluster": found.astype("i4"),
                    "distance": distance,
                }
            )

    kind = rows.schema["key"].dataType.simpleString()
    columns = rows.select("key", "vector", "dots")
    return columns.mapInArrow(nearest, f"key {kind}, vector array<int>, dots array<long>, cluster int, distance long")


def means(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean. Each task sends one row for each cluster, and the
    driver gets as many numbers as the centroids have."""
    count, width = centroids.shape

    def add(batches):
        sums = np.zeros((count, width + 1), "i8")
        for batch in batches:
            found = batch.column("cluster").to_numpy()
            order = np.argsort(found, kind="stable")
            used, starts = np.unique(found[order], return_index=True)
            ones = np.ones((len(found), 1), "i8")
            vectors = np.hstack([matrix(batch.column("vector"), width), ones])
            if len(used):
                sums[used] += np.add.reduceat(vectors[order], starts)
        used = np.flatnonzero(sums[:, -1])
        yield pa.record_batch({"cluster": used.astype("i4"), "sums": pa.array(sums[used].tolist(), pa.list_(pa.int64()))})

    parts = rows.select("cluster", "vector").mapInArrow(add, "cluster int, sums array<long>")
    parts = parts.select("cluster", F.posexplode("sums").alias("at", "value"))
    sums = np.zeros((count, width + 1), object)
    for row in parts.groupBy("cluster", "at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect():
        sums[row.cluster, row.at] = int(row.value)
    moved = [total[:-1] // total[-1] if total[-1] else old for total, old in zip(sums, centroids, strict=True)]
    return np.array(moved, "i8").reshape(-1, width)


def _with_sums(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add what is known of each cluster, one row for each centroid."""
    total = F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")
    sums = {row.cluster: int(row.total) for row in rows.groupBy("cluster").agg(total).collect()}
    inertia = sum(sums.values())
    known = [
        (i, *(n if n < 1 << 63 else None for n in (sums.get(i, 0), inertia)), centroid)
        for i, centroid in enumerate(centroids.tolist())
    ]
    kind = "cluster int, cluster_inertia long, inertia long, centroid array<long>"
    of_cluster = rows.sparkSession.createDataFrame(known, kind)
    return rows.select("key", "cluster", "distance").join(F.broadcast(of_cluster), "cluster").select(
        "key", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )

