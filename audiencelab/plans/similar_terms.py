"""The nearest words of a vocabulary by cosine, found through an index of word groups.

Words are put into groups around centres fitted on a bounded sample. Each word is
compared with the words of the groups nearest to it. How many groups that takes is
measured: for some words the true neighbours are searched among all words, and the
groups that hold them are looked up. Words and groups meet in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.operators.topk import top_n
from audiencelab.session import materialize
from audiencelab.sources import tables as T

SAMPLE_WORDS = 50_000
GROUP_WORDS = 50
BLOCK_WORDS = 2_048
MEASURED_WORDS = 256
RECALL = 0.97


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``(word, size, unit)`` for words whose vector is finite and not all zeros, scaled to length 1."""
    x = F.col("vector").cast("array<double>")
    usable = vectors.where(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0))
    most = usable.select("word", x.alias("x"), F.array_max(F.transform(x, F.abs)).alias("most"))
    scaled = most.select("word", F.transform("x", lambda v: v / F.col("most")).alias("x"))  # so that no square overflows or vanishes
    norm = scaled.withColumn("norm", F.sqrt(F.aggregate("x", F.lit(0.0), lambda acc, v: acc + v * v)))
    return norm.select("word", F.size("x").alias("size"), F.transform("x", lambda v: v / F.col("norm")).alias("unit"))


def _matrix(units: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    return pc.list_flatten(units).to_numpy().reshape(-1, size)


def _fit_centres(sample: pa.Table) -> pa.Table:
    """Spherical k-means over the sampled words of one vector length."""
    size = sample["size"][0].as_py()
    x = _matrix(sample["unit"], size)[np.argsort(sample["draw"].to_numpy())]
    centres = x[: max(1, len(x) // GROUP_WORDS)].copy()
    for _ in range(10):
        nearest = np.concatenate([(x[at : at + 4096] @ centres.T).argmax(1) for at in range(0, len(x), 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        norms = np.linalg.norm(sums, axis=1)
        centres[norms > 0] = sums[norms > 0] / norms[norms > 0, None]
    return pa.table({"size": pa.array([size] * len(centres), pa.int32()), "centre": pa.array(list(centres), pa.list_(pa.float64()))})


def _visits(batches: Iterator[pa.RecordBatch], centres: dict[int, np.ndarray], probes: int | None) -> Iterator[pa.RecordBatch]:
    """Each word with its nearest groups, the nearest first."""
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes):
            own = batch.filter(pa.array(sizes == size))
            for at in range(0, len(own), 1024):
                part = own.slice(at, 1024)
                order = np.argsort(-(_matrix(part.column("unit"), size) @ centres[size].T), axis=1, kind="stable")[:, :probes]
                rows = pa.array(np.repeat(np.arange(len(part)), order.shape[1]))
                place = np.tile(np.arange(order.shape[1], dtype=np.int32), len(part))
                yield pa.RecordBatch.from_arrays([*part.select(["word", "size", "unit"]).take(rows).columns, pa.array(order.ravel().astype(np.int32)), pa.array(place)],
                                                 ["word", "size", "unit", "group", "place"])


def _compare(queries: pa.Table, words: pa.Table, n: int) -> pa.Table:
    """The ``n`` nearest other words of each query within a block."""
    found = pa.schema([("word", pa.string()), ("similar", pa.string()), ("similarity", pa.float64())])
    if not len(queries) or not len(words):
        return found.empty_table()
    words, size = words.sort_by("word"), queries["size"][0].as_py()
    # Rounded, so that equal vectors tie whatever block they are in.
    scores = np.round(_matrix(queries["unit"], size) @ _matrix(words["unit"], size).T, 12)
    kept = min(n + 1, len(words))
    least = np.partition(scores, len(words) - kept, axis=1)[:, len(words) - kept]
    query, place = np.nonzero(scores >= least[:, None])
    pairs = pa.table([queries["word"].take(pa.array(query)), words["word"].take(pa.array(place)), pa.array(scores[query, place])], schema=found)
    other = np.array([a != b for a, b in zip(pairs["word"].to_pylist(), pairs["similar"].to_pylist())], bool)
    query, place, pairs = query[other], place[other], pairs.filter(pa.array(other))
    order = np.lexsort((place, -pairs["similarity"].to_numpy(), query))
    first = np.arange(len(order)) - np.searchsorted(query[order], query[order]) < n
    return pairs.take(pa.array(order[first]))


def nearest_in_groups(queries: DataFrame, words: DataFrame, n: int) -> DataFrame:
    """``(word, similar, similarity, rank)``: each query's ``n`` nearest among the words of its groups.

    Both tables hold ``(word, size, unit, group)``. Large groups are cut into
    blocks on both sides, so a task compares at most a few thousand words.
    """
    key = ["size", "group"]

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / BLOCK_WORDS).cast("int").alias(name))

    counts = materialize(blocks(queries, "asking").join(blocks(words, "asked"), key))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        rows = rows.select("word", "size", "unit", "group").join(counts, key)
        rows = rows.withColumn(own, F.pmod(F.xxhash64("word"), own).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        return rows.toDF(*rows.columns)  # both sides may come from one table, so their columns are named anew

    block = [*key, "asking", "asked"]
    pairs = dealt(queries, "asking", "asked").groupBy(*block).cogroup(dealt(words, "asked", "asking").groupBy(*block))
    found = pairs.applyInArrow(lambda a, b: _compare(a, b, n), "word string, similar string, similarity double")
    return top_n(found, ["word"], [F.desc("similarity"), F.asc("similar")], n)


def nearest_words(vectors: DataFrame, n: int = 10, recall: float = RECALL, exact: bool = False) -> DataFrame:
    """``(word, rank, similar, similarity)``: the ``n`` words nearest to each word, by falling cosine and rising word.

    ``vectors`` holds ``(word, vector)``, each word once. Only vectors of equal
    length are compared. The index finds about the share ``recall`` of the true
    neighbours; ``exact`` compares every word with every other. The centres are
    fitted on at most ``SAMPLE_WORDS`` words of each vector length.
    """
    units = materialize(unit_vectors(vectors))
    everywhere = units.withColumn("group", F.lit(0))
    columns = ["word", "rank", "similar", "similarity"]
    if exact:
        return nearest_in_groups(everywhere, everywhere, n).select(*columns)

    draw = units.withColumn("draw", F.xxhash64("word"))
    fitted = top_n(draw, ["size"], [F.col("draw"), F.col("word")], SAMPLE_WORDS).select("size", "unit", "draw").groupBy("size").applyInArrow(_fit_centres, "size int, centre array<double>")
    centres: dict[int, list[list[float]]] = {}
    for row in fitted.toLocalIterator():  # at most a thousand centres for each vector length
        centres.setdefault(row["size"], []).append(row["centre"])
    shared = units.sparkSession.sparkContext.broadcast({size: np.array(rows) for size, rows in centres.items()})

    def visits(rows: DataFrame, probes: int | None) -> DataFrame:
        return rows.mapInArrow(lambda batches: _visits(batches, shared.value, probes), "word string, size int, unit array<double>, group int, place int")

    homes = materialize(visits(units, 1))
    measured = top_n(draw, ["size"], [F.col("draw"), F.col("word")], MEASURED_WORDS).select("word", "size", "unit")
    true = nearest_in_groups(measured.withColumn("group", F.lit(0)), everywhere, n)
    held = true.join(homes.select(F.col("word").alias("similar"), "group"), "similar")
    needed = held.join(visits(measured, None).select("word", "group", "place"), ["word", "group"]).agg(F.percentile("place", F.lit(recall))).first()[0]
    probes = 1 + int(np.ceil(needed or 0))
    return nearest_in_groups(visits(units, probes), homes, n).select(*columns)


def similar_terms(spark: SparkSession, tables: str) -> DataFrame:
    """For every word of the vector vocabulary, the ten words nearest to it in meaning."""
    return nearest_words(T.read_table(spark, tables, T.WORD_VECTORS).select("word", "vector"))
