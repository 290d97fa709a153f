"""Exact k-means over embeddings in whole numbers, skipping distances that bounds already settle.

Every vector keeps its distances to all centroids as they were when it was last measured. The
centroids of every round are kept too, so a stored distance is loosened by how far
its centroid lies from where it was then: the norm of the whole displacement, which is never more than
the drifts of the rounds added up and stays small when a centroid wanders to and fro. A vector whose own
centroid must still be nearest is left alone; all others are measured again, exactly.

Components are scaled and floored to whole numbers, and so are the centroids, so the result doesn't depend on
the order in which Spark adds. Ties go to the centroid with the smaller number, and a centroid that
loses all its vectors stays where it is.

Vectors travel in blocks with their bounds. A round is one narrow step from the blocks of the
round before, which are kept by the executors: what a lost one held is computed again for its blocks
alone. Only the sums of k clusters reach the driver.

Null vectors, those of another length and those with a null or non-finite component take no part.
Repeated rows each get their row; rows with a null id take part but start no cluster
while others can. With fewer vectors than k there are fewer clusters, and an empty table gives an empty
result. Other input columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.session import run_folder

#: More than the rounding error of a distance and a displacement together.
SLACK = 1e-3
BLOCK = "ids array<long>, points binary, cluster binary, measured binary, distances binary, moved array<long>"


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Components times ``scale``, floored, in the smallest type that holds them all."""
    scaled = np.floor(vectors.astype(np.float64) * scale)
    most = int(np.abs(scaled).max(initial=1))
    if vectors.shape[1] * (2 * most) ** 2 >= 1 << 53:
        raise ValueError(f"components of up to {most / scale:g} are too large for exact distances at scale {scale}")
    return scaled.astype(np.min_scalar_type(-most - 1))


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Of every point to every centroid; exact, since all values are whole numbers below 2 ** 53."""
    return (points**2).sum(1)[:, None] - 2 * (points @ centroids.T) + (centroids**2).sum(1)


def unsettled(distances: np.ndarray, cluster: np.ndarray, measured: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Whether another centroid may have come nearer than a vector's own since it was measured."""
    displaced = np.linalg.norm(history[-1] - history, axis=2)[measured]
    own = np.arange(len(cluster)), cluster
    farthest = distances[own] + displaced[own]
    nearest = distances - displaced
    nearest[own] = np.inf
    return farthest + SLACK >= nearest.min(1)


def assign(blocks: DataFrame, history: np.ndarray) -> DataFrame:
    """The blocks with every vector given to its nearest centroid of the last round in ``history``.

    ``moved`` is what the changes add to the sum and the number of vectors of every cluster.
    """
    now, (k, d) = len(history) - 1, history.shape[1:]

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = [batch.column(c)[row].as_buffer() for c in range(1, 5)]
                n = len(batch.column(0)[row])
                points = np.frombuffer(data[0], f"i{len(data[0]) // (n * d)}").reshape(n, d)
                if now:
                    cluster, measured = np.frombuffer(data[1], "i4").copy(), np.frombuffer(data[2], "i4").copy()
                    distances = np.frombuffer(data[3], "f8").reshape(n, k).copy()
                    again = np.flatnonzero(unsettled(distances, cluster, measured, history))
                else:
                    cluster, measured, distances, again = np.full(n, -1, "i4"), np.zeros(n, "i4"), np.zeros((n, k)), np.arange(n)
                some = points[again].astype(np.float64)
                squares = squared_distances(some, history[-1])
                new = squares.argmin(1)
                change = (np.arange(k) == new[:, None]).astype(float) - (np.arange(k) == cluster[again][:, None])
                moved = change.T @ np.column_stack([some, np.ones(len(some))])
                cluster[again], measured[again], distances[again] = new, now, np.sqrt(squares)
                state = [pa.array([part.tobytes()], pa.binary()) for part in (cluster, measured, distances)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, 1), batch.column(1).slice(row, 1), *state, pa.array([moved.ravel().astype(np.int64)], pa.list_(pa.int64()))],
                    ["ids", "points", "cluster", "measured", "distances", "moved"],
                )

    return blocks.mapInArrow(assigned, BLOCK)


def in_blocks(vectors: DataFrame, scale: int, dimensions: int) -> DataFrame:
    """Vectors (id, vector) as one row per block, not yet assigned."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = whole_numbers(batch.column(1).flatten().to_numpy().reshape(-1, dimensions), scale)
                ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
                empty = pa.array([b""], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([points.tobytes()], pa.binary()), empty, empty, empty, pa.array([[]], pa.list_(pa.int64()))],
                    ["ids", "points", "cluster", "measured", "distances", "moved"],
                )

    return vectors.mapInArrow(packed, BLOCK)


def members(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """id, cluster and squared distance to its centroid of every vector."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, points, cluster in zip(*(batch.column(c) for c in range(3))):
                cluster = np.frombuffer(cluster.as_buffer(), "i4")
                points = np.frombuffer(points.as_buffer(), f"i{len(points.as_buffer()) // (len(cluster) * centroids.shape[1])}").reshape(len(cluster), -1)
                distance = ((points - centroids[cluster]) ** 2).sum(1).astype(np.int64)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(cluster), pa.array(distance)], ["id", "cluster", "distance"])

    return blocks.select("ids", "points", "cluster").mapInArrow(listed, "id long, cluster int, distance long")


def cluster_vectors(
    embeddings: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64, scale: int = 1024,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Nearest of ``k`` centroids for every vector, after ``rounds`` rounds at most.

    The first centroids are the vectors with the smallest SHA-256 of ``seed:id``. Returns vec_id, cluster,
    distance (squared), cluster_inertia, inertia and centroid_sha256 (of its comma-separated components).
    """
    spark = embeddings.sparkSession
    usable = (F.size("vector") == dimensions) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(usable)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = [row.vector for row in vectors.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()]
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], result)

    history = whole_numbers(np.array(first), scale).astype(np.float64)[None]
    sums = np.zeros((len(first), dimensions + 1), np.int64)
    blocks = assign(in_blocks(vectors, scale, dimensions), history).persist()
    for _ in range(rounds):
        for row in blocks.select(F.posexplode("moved").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).collect():
            sums.flat[row["at"]] += row["value"]
        full = sums[:, -1:] > 0
        centroids = np.where(full, sums[:, :-1] // np.maximum(sums[:, -1:], 1), history[-1])
        if (centroids == history[-1]).all():
            break  # from here on every round is the same
        history = np.concatenate([history, centroids[None]])
        before, blocks = blocks, assign(blocks, history).persist()
        blocks.select(F.count("moved")).collect()  # while the round before is still at hand
        before.unpersist()

    folder = run_folder(spark, "clustering")
    members(blocks, history[-1]).write.parquet(folder)
    blocks.unpersist()
    found = spark.read.parquet(folder)
    inertia = {row["cluster"]: row["total"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = lambda c: hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest()
    clusters = [(i, inertia.get(i, 0), sum(inertia.values()), digest(c)) for i, c in enumerate(history[-1])]
    about = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.withColumnRenamed("id", "vec_id").join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_clustering(spark: SparkSession, tables: str) -> DataFrame:
    """Eight clusters of all embeddings."""
    return cluster_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
