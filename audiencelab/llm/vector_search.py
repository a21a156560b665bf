"""Exact search for the vectors with the greatest inner products.

Queries are taken in blocks that fit every executor. Each task multiplies a block
with its vectors tile by tile and keeps the best of each query; the lists of the
tasks are merged in two levels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audiencelab.sources.tables import read_table

BLOCK = 4096
TILE = 2048
BRANCHES = 32


def _by_dimension(ids: np.ndarray, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(ids, matrix)`` for each vector length present."""
    sizes, flat = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy()
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        yield ids[own], flat[starts[own, None] + np.arange(size)].reshape(len(own), size)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point where no sum can lose a digit."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2**53 else a @ b.T


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``k`` rows of each query by falling score and rising id."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], ids[kept], scores[kept]


def _search(batches: Iterator[pa.RecordBatch], block: dict[int, tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[pa.RecordBatch]:
    top = {size: (np.zeros(0, np.int64),) * 3 for size in block}
    for batch in batches:
        for ids, matrix in _by_dimension(batch.column("vec_id").to_numpy(), batch.column("vector")):
            query_ids, queries = block.get(matrix.shape[1], (None, None))
            for at in range(0, len(ids) if query_ids is not None else 0, TILE):
                tile = ids[at : at + TILE]
                scores = _products(queries, matrix[at : at + TILE])
                other = query_ids[:, None] != tile
                scores[~other] = np.iinfo(np.int64).min
                least = np.partition(scores, len(tile) - min(k, len(tile)), axis=1)[:, len(tile) - min(k, len(tile))]
                query, place = np.nonzero((scores >= least[:, None]) & other)
                found = (query, tile[place], scores[query, place])
                top[matrix.shape[1]] = _best(*map(np.concatenate, zip(top[matrix.shape[1]], found)), k)
    for size, (query, ids, scores) in top.items():
        yield pa.RecordBatch.from_arrays([pa.array(block[size][0][query]), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` vectors of greatest inner product.

    Both tables have ``vec_id`` and ``vector`` (whole numbers, no nulls). Ties
    go to the smaller id. A query is never its own result; a query id given
    twice counts once, with its smaller vector. Repeated rows of ``vectors``
    are results of their own. Vectors of other lengths than the query's don't
    take part, nor do rows without an id. Without queries or vectors the result
    is empty.
    """
    vectors, queries = (rows.where(F.col("vec_id").isNotNull()) for rows in (vectors, queries))
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks, found = max(1, math.ceil(queries.count() / BLOCK)), None
    for b in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toArrow().combine_chunks()
        parts = [_by_dimension(c["vec_id"].to_numpy(), c["vector"]) for c in rows.to_batches()]
        block = {m.shape[1]: (i, m) for part in parts for i, m in part}
        shared = vectors.sparkSession.sparkContext.broadcast(block)
        lists = vectors.select("vec_id", "vector").mapInArrow(lambda batches, shared=shared: _search(batches, shared.value, k), "query_id bigint, vec_id bigint, score bigint")
        found = lists if found is None else found.union(lists)

    def merged(lists: DataFrame, *keys: Column | str) -> DataFrame:
        best = Window.partitionBy("query_id", *keys).orderBy(F.desc("score"), "vec_id")
        return lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    branch = merged(found.withColumn("branch", F.spark_partition_id() % BRANCHES), "branch").drop("rank", "branch")
    return merged(branch).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five embeddings with the greatest inner product for every fiftieth one, components in 256ths."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = read_table(spark, tables, "embeddings").where(usable).select("vec_id", whole.alias("vector"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"), 5)
