"""Nearest neighbours by inner product, with one-bit codes.

Every vector is rotated at random, and only the signs of the result are kept:
one bit per dimension.  Together with the vector's length and a correction
factor the bits give an estimate of its inner product with any query, and a
bound on the estimate's error.  Exact products are then computed only for
vectors that may still belong to a query's nearest within that bound.

Queries and vectors are dealt to blocks of bounded size, each pair of blocks is
one unit of work, and only each query's best vectors leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VECTOR_BLOCK = 16384
QUERY_BLOCK = 4096
# Number of standard deviations of the estimate's error that the bound allows for.
ERROR_WIDTH = 1.9


def rotation(dimensions: int) -> np.ndarray:
    """A random orthogonal matrix, the same one for the same number of dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def encode(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """(id, size, vector, bits, length, fit): the index entry of each usable vector.

    ``fit`` is the inner product of the unit vector with the unit vector that its bits stand for.
    """
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).select("id", F.size("vector").alias("size"), "vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                x = part.column("vector").flatten().to_numpy().reshape(-1, size)
                # Scaled first, so that squares of very large or very small components stay in range.
                top = np.abs(x).max(axis=1, keepdims=True)
                norm = np.linalg.norm(x / top, axis=1, keepdims=True)
                turned = (x / top / norm) @ rotation(size)
                fit = np.abs(turned).sum(axis=1) / np.sqrt(size)
                bits = [b.tobytes() for b in np.packbits(turned > 0, axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(bits, pa.binary()), pa.array((top * norm)[:, 0]), pa.array(fit)],
                    ["id", "size", "vector", "bits", "length", "fit"])

    return rows.mapInArrow(run, "id long, size int, vector array<double>, bits binary, length double, fit double")


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return column.flatten().to_numpy().reshape(len(table), -1)


def search_block(queries: pa.Table, vectors: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, inner product) of each query's ``k`` best vectors in one block."""
    q, x, ids, asked = _matrix(queries), _matrix(vectors), vectors.column("id").to_numpy(), queries.column("id").to_numpy()
    size, fit = x.shape[1], vectors.column("fit").to_numpy()
    packed = np.frombuffer(b"".join(vectors.column("bits").to_pylist()), np.uint8).reshape(len(x), -1)
    signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
    scale = (vectors.column("length").to_numpy() / fit / np.sqrt(size)).astype(np.float32)
    spread = ERROR_WIDTH * np.sqrt(np.maximum(1 - fit**2, 0)) / fit / np.sqrt(max(1, size - 1))
    error = (spread * vectors.column("length").to_numpy()).astype(np.float32)
    found = []
    for a in range(0, len(q), 256):
        part = q[a:a + 256]
        estimate = (part @ rotation(size)).astype(np.float32) @ signs.T * scale
        estimate[asked[a:a + 256, None] == ids] = -np.inf
        # The exact products of the most promising vectors give the score that others must be able to reach.
        n = min(2 * k, len(x))
        first = np.argpartition(-estimate, n - 1, axis=1)[:, :n]
        exact = (part[:, None, :] * x[first]).sum(axis=2)
        exact[np.isneginf(np.take_along_axis(estimate, first, axis=1))] = -np.inf
        least = -np.partition(-exact, min(k, n) - 1, axis=1)[:, min(k, n) - 1]
        lengths = np.linalg.norm(part, axis=1, keepdims=True).astype(np.float32)
        may = (estimate + lengths * error >= least[:, None].astype(np.float32)) & ~np.isneginf(estimate)
        np.put_along_axis(may, first, ~np.isneginf(exact), axis=1)
        row, column = np.nonzero(may)
        score = np.concatenate([(part[row[i:i + 65536]] * x[column[i:i + 65536]]).sum(axis=1)
                                for i in range(0, len(row), 65536)] or [np.zeros(0)])
        order = np.lexsort((ids[column], -score, row))
        rank = np.arange(len(order)) - np.searchsorted(row[order], row[order])
        best = order[rank < k]
        found.append((asked[a + row[best]], ids[column[best]], score[best]))
    return tuple(np.concatenate(c) for c in zip(*found))


def nearest(queries: DataFrame, vectors: DataFrame, k: int, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): for each query the ``k`` vectors with the largest inner product.

    A query's own id isn't among its results.  Equal scores are ranked by id.
    With fewer candidates than ``k`` all are returned.

    Vectors that are null or zero, or hold a null or a number that isn't finite,
    take no part, nor do null ids; vectors of another length than the query's
    aren't compared with it.  A repeated row is a candidate of its own, but a query
    is asked once; of several vectors with its id the smallest counts.  Other
    columns are ignored.
    """
    lanes = 1 + vectors.count() // VECTOR_BLOCK
    turns = 1 + queries.count() // QUERY_BLOCK
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    copies = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = encode(vectors, id, vector).withColumn("lane", deal(lanes)).withColumn("turn", copies(turns))
    asked = (queries.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
             .where(F.col("id").isNotNull() & usable(F.col("vector"))).groupBy("id").agg(F.min("vector").alias("vector"))
             .withColumn("size", F.size("vector")).withColumn("turn", deal(turns)).withColumn("lane", copies(lanes)))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = search_block(left, right, k) if len(left) and len(right) else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table({"query_id": found[0], "id": found[1], "score": found[2]})

    keys = ("lane", "turn", "size")
    best = asked.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id), "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding (those whose id is divisible by 20)."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors, 20)
