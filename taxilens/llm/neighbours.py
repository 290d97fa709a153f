"""Nearest neighbours by inner product, found through cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times) turns a vector's direction, and
the signed axis that it then lies nearest to is its bucket. Every vector is in one bucket of each of a few
tables. A query looks into the buckets whose axes it lies nearest to, in all tables together, and
everything found there is ranked by its exact inner product.

How many buckets to open is measured, not guessed: for a fixed number of sampled queries the true neighbours are searched in
all vectors, and each query then opens as many buckets as bring back the wanted share of those. A query that
still finds too few rows is answered from all vectors. Large tables take two axes for a bucket.

Equal vectors are searched once. Of their ids only the smallest can be in a result, as ties go to the smaller
id, so a vector that very many rows share costs no more than another. A bucket with many vectors or
queries is dealt out as a grid of bounded blocks.

Null vectors, those with a null or non-finite component and those of zeros take no part. A shorter vector counts as
filled up with zeros. No id is its own neighbour. Repeated rows count once; an id that has several
vectors gets a result for each. Other input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.session import run_folder

TABLES = 4
#: Queries whose true neighbours are looked up to choose the number of buckets.
SAMPLE = 200
#: Vectors from which on a bucket takes two axes.
LARGE = 1 << 21
#: Vectors and queries of a bucket that one task compares, and queries that it takes at once.
BLOCK, AT_ONCE = 10_000, 500


def hadamard(x: np.ndarray) -> np.ndarray:
    """The normalized Walsh-Hadamard transform of each row; the number of columns is a power of two."""
    n, width, half = *x.shape, 1
    while half < width:
        x = x.reshape(n, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2).reshape(n, width)
        half *= 2
    return x / np.sqrt(width)


class AxisHash:
    """Buckets of vectors with ``width`` components (a power of two), by ``axes`` signed axes in each table."""

    def __init__(self, width: int, axes: int):
        self.signs = np.random.default_rng(13).choice([-1.0, 1.0], (TABLES, axes, 3, width))
        self.buckets = (2 * width) ** axes

    def losses(self, vectors: np.ndarray) -> Iterator[list[np.ndarray]]:
        """For each table and axis of a bucket: how much farther than the nearest every signed axis is."""
        x = vectors / np.abs(vectors).max(1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        for table in self.signs:
            turned = [reduce(lambda y, signs: hadamard(y * signs), rotation, x) for rotation in table]
            both = [np.concatenate([y, -y], 1) for y in turned]
            yield [(y.max(1, keepdims=True) - y) ** 2 for y in both]

    def own(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        code = lambda losses: reduce(lambda high, loss: high * loss.shape[1] + loss.argmin(1), losses, 0)
        return np.stack([table * self.buckets + code(losses) for table, losses in enumerate(self.losses(vectors))], 1)

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """All buckets of all tables, those first whose axes lie nearest to the vector."""
        every = [reduce(lambda a, b: (a[:, :, None] + b[:, None]).reshape(len(a), -1), losses) for losses in self.losses(vectors)]
        return np.concatenate(every, 1).argsort(1, kind="stable")


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), "f8" if len(vectors) and len(vectors[0].as_buffer()) == 8 * width else "f4").reshape(-1, width).astype(float)


def with_buckets(nodes: DataFrame, width: int, choose) -> DataFrame:
    """``nodes`` (node, low, vector) once for every bucket that ``choose`` gives for it."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, AT_ONCE) for b in batches for at in range(0, b.num_rows, AT_ONCE)):
            buckets = pa.array(list(choose(matrix(batch.column("vector"), width))), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, buckets], ["node", "low", "vector", "buckets"])

    return nodes.select("node", "low", "vector").mapInArrow(hashed, "node long, low long, vector binary, buckets array<long>")


def nearest_nodes(stored: DataFrame, asked: DataFrame, n: int, width: int) -> DataFrame:
    """The ``n`` best of the nodes that share a bucket with a query: query, node and score.

    Both inputs have node, low (its smallest id), vector and buckets.
    """

    def compared(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        query = table.column("query").to_numpy()
        names, lows, vectors = (table.column(c).to_numpy() for c in ("node", "low", "vector"))
        join = lambda which: matrix(pa.array(vectors[which], pa.binary()), width)
        there, names, lows, asking = join(~query), names[~query], lows[~query], names[query]
        queries = join(query)
        rows, found = [np.array([], int)], [np.array([], int)]
        for at in range(0, len(queries), AT_ONCE) if len(there) else ():
            scores = queries[at : at + AT_ONCE] @ there.T
            best = np.argpartition(-scores, min(n, len(there)) - 1, 1)[:, :n]
            # All with the last one's score stay in, so that ties are settled by id.
            row, hit = np.nonzero(scores >= np.take_along_axis(scores, best, 1).min(1, keepdims=True))
            rows.append(row + at)
            found.append(hit)
        row, hit = np.concatenate(rows), np.concatenate(found)
        score = (queries[row] * there[hit]).sum(1)  # the same wherever two vectors meet
        return pa.table({"query": asking[row], "node": names[hit], "low": lows[hit], "score": score})

    spread = lambda nodes: nodes.select("node", "low", "vector", F.explode("buckets").alias("bucket"))
    blocks = lambda nodes, name: nodes.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    # One row per bucket, of which there are a fixed number.
    grid = F.broadcast(blocks(stored, "down").join(blocks(asked, "across"), "bucket"))
    own = lambda size: F.pmod(F.xxhash64("node"), F.col(size)).cast("int")
    every = lambda size: F.explode(F.sequence(F.lit(0), F.col(size) - 1))
    index = spread(stored).join(grid, "bucket").select("bucket", own("down").alias("i"), every("across").alias("j"), "node", "low", "vector", F.lit(False).alias("query"))
    search = spread(asked).join(grid, "bucket").select("bucket", every("down").alias("i"), own("across").alias("j"), "node", "low", "vector", F.lit(True).alias("query"))
    hits = index.unionAll(search).groupBy("bucket", "i", "j").applyInArrow(compared, "query long, node long, low long, score double")
    # Two nodes that meet in several buckets have equal rows, and equal rows one place.
    place = F.dense_rank().over(Window.partitionBy("query").orderBy(F.desc("score"), "low", "node"))
    return hits.withColumn("place", place).where(F.col("place") <= n).dropDuplicates(["query", "node"]).select("query", "node", "score")


def buckets_to_open(hashing: AxisHash, pairs: DataFrame, recall: float, width: int) -> int:
    """Least number of buckets per query that bring back the share ``recall`` of true neighbours (asked, vector)."""
    ranks = []
    for row in pairs.groupBy("asked").agg(F.collect_list("vector").alias("vectors")).toLocalIterator():
        order = hashing.nearest(matrix(pa.array([row.asked]), width))[0]
        rank = np.empty(len(order), int)
        rank[order] = np.arange(len(order))
        ranks.append(rank[hashing.own(matrix(pa.array(row.vectors), width))].min(1))
    return int(np.quantile(np.concatenate(ranks), recall, method="higher")) + 1 if ranks else 1


def find_neighbours(embeddings: DataFrame, asks: Column, n: int = 20, recall: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``n`` nearest other rows of every row for which ``asks`` holds: query_id, rank (from 1), vec_id and score.

    ``recall`` is the share of true neighbours to bring back, as measured on the sampled queries.
    """
    spark = embeddings.sparkSession
    folder = run_folder(spark, "neighbours")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    vectors = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks")).where(usable)
    vectors = vectors.where("id is not null").withColumn("node", F.xxhash64("vector"))
    longest = vectors.agg(F.max(F.size("vector"))).first()[0]
    if longest is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, kind = 1 << (longest - 1).bit_length(), "f8" if "double" in vectors.schema["vector"].dataType.simpleString() else "f4"

    def padded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [np.pad(np.asarray(v, kind), (0, width - len(v))).tobytes() for v in batch.column(2).to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(data, pa.binary()), batch.column(3)], ["node", "id", "vector", "place"])

    place = F.dense_rank().over(Window.partitionBy("node").orderBy("id"))
    few = vectors.select("node", "id", "vector", place.alias("place")).where(F.col("place") <= n + 1).dropDuplicates(["node", "id"])
    members = written(few.mapInArrow(padded, "node long, id long, vector binary, place int"), "members")
    nodes = members.where("place = 1").select("node", F.col("id").alias("low"), "vector")
    queries = written(vectors.where("asks").select("node", "id").distinct(), "queries")
    asked = written(nodes.join(queries.select("node").distinct(), "node"), "asked")
    whole = lambda some: some.withColumn("buckets", F.array(F.lit(0).cast("long")))

    sample = written(asked.orderBy(F.xxhash64("node")).limit(SAMPLE), "sample")
    true = written(nearest_nodes(whole(nodes), whole(sample), n + 1, width).where("query <> node"), "true")
    pairs = true.join(sample.select(F.col("node").alias("query"), F.col("vector").alias("asked")), "query").join(nodes, "node").select("asked", "vector")
    hashing = AxisHash(width, 1 if nodes.count() < LARGE else 2)
    opened = buckets_to_open(hashing, pairs, recall, width)
    stored = written(with_buckets(nodes, width, hashing.own), "stored")
    probing = written(with_buckets(asked, width, lambda some: hashing.nearest(some)[:, :opened]), "probing")

    def listed(hits: DataFrame) -> DataFrame:
        """Each query's best n + 1 rows, the query's own among them."""
        rows = hits.join(members.select("node", "id"), "node")
        best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
        return rows.withColumn("place", best).where(F.col("place") <= n + 1).groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("found"))

    found = written(listed(nearest_nodes(stored, probing, n + 1, width)), "found")
    enough = F.size("found") >= min(n + 1, members.count())
    rest = written(asked.join(found.where(enough), asked["node"] == found["query"], "left_anti"), "rest")
    results = found.where(enough)
    if not rest.isEmpty():
        results = results.unionAll(listed(nearest_nodes(whole(nodes), whole(rest), n + 1, width)))
    others = F.slice(F.filter("found", lambda hit: hit["id"] != F.col("query_id")), 1, n)
    return (
        queries.select(F.col("id").alias("query_id"), F.col("node").alias("query")).join(results, "query")
        .select("query_id", F.posexplode(others).alias("at", "hit"))
        .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias("vec_id"), F.col("hit.score").alias("score"))
    )


def run_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest rows of every embedding whose id is divisible by 20."""
    return find_neighbours(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
