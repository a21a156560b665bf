"""Deal documents into shards of exact sizes by a uniform shuffle.

Rows fall into random cells. A matrix says how many rows of each cell go to
each shard; it is drawn from the hypergeometric law, so the outcome is the same
as that of one shuffle of the whole table. Rows are permuted within their cell,
dealt to shards by the matrix, and permuted again inside stretches of the shard.
No task holds more than a cell or a stretch.
"""

from __future__ import annotations

import json
import math
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audiencelab.llm.common import packed, stored, unpacked
from audiencelab.sources.tables import read_table

SHARDS = 24


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken from ``good + bad`` are good, for populations of any size.

    Inverts the distribution over all values within 12 standard deviations.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    share = good / (good + bad)
    mean, width = draws * share, 12 * math.sqrt(draws * share * (1 - share)) + 12
    k = np.arange(max(low, int(mean - width)), min(high, int(mean + width) + 1) + 1, dtype=float)
    step = np.log((good - k[:-1]) * (draws - k[:-1])) - np.log((k[:-1] + 1) * (bad - draws + k[:-1] + 1))
    weight = np.concatenate([[0.0], np.cumsum(step)])
    total = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(total, rng.random() * total[-1], side="right")])


def communication_matrix(rows: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows of each cell that go to each shard, with exactly these row and column sums."""
    rng, left, matrix = np.random.default_rng(seed), list(shards), []
    for n in rows:
        line, open_ = [], sum(left)
        for room in left:
            open_ -= room
            take = hypergeometric(rng, room, open_, n)
            line.append(take)
            n -= take
        left = [a - b for a, b in zip(left, line)]
        matrix.append(line)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 11, cell_rows: int = 50_000) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (its place there, gapless from 0).

    Shard sizes differ by one row at most. Any columns may be null, texts
    empty and rows repeated: each row gets a slot of its own, drawn
    independently of its copies. Columns named
    ``shard`` or ``slot`` are replaced. With fewer rows than shards, the last
    shards stay empty.
    """
    spark, total = docs.sparkSession, docs.count()
    cells = max(256, math.ceil(total / cell_rows))
    dealt = packed(docs).withColumn("cell", F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(cells)).cast("int"))
    counts = {r["cell"]: r["n"] for r in dealt.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix([counts[c] for c in sorted(counts)], sizes, seed)
    starts, lines = [0] * shards, []
    for cell, line in zip(sorted(counts), matrix):
        lines.append({"cell": cell, "upto": list(accumulate(line)), "start": starts})
        starts = [a + b for a, b in zip(starts, line)]
    routes = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(lines)), "array<struct<cell int, upto array<bigint>, start array<bigint>>>")))

    # Repeated rows are numbered, so that each of them is drawn for itself and they don't stay side by side.
    kind = dealt.withColumn("kind", F.xxhash64(F.lit(seed + 1), "row")).repartition("cell")
    again = F.row_number().over(Window.partitionBy("cell", "kind").orderBy("kind"))
    drawn = kind.withColumn("draw", F.xxhash64("kind", again))
    place = F.row_number().over(Window.partitionBy("cell").orderBy("draw"))
    routed = drawn.withColumn("place", place).join(F.broadcast(routes), "cell")
    routed = routed.withColumn("shard", F.size(F.filter("upto", lambda x: x < F.col("place"))))
    before = F.when(F.col("shard") > 0, F.element_at("upto", F.greatest(F.col("shard"), F.lit(1)))).otherwise(F.lit(0))
    arrival = F.element_at("start", F.col("shard") + 1) + F.col("place") - before - 1
    routed = routed.withColumn("stretch", F.floor(arrival / cell_rows)).select("row", "draw", "shard", "stretch")
    last = F.row_number().over(Window.partitionBy("shard", "stretch").orderBy(F.xxhash64(F.lit(seed + 2), "draw")))
    return unpacked(routed.withColumn("slot", F.col("stretch") * cell_rows + last - 1), "shard", "slot")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's shard among 24 of equal row counts, with its size and a checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(stored(docs, "shard-sizes")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
