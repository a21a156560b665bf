"""Find benchmark passages in documents with suffix arrays, and drop the documents that hold them.

Documents are cut into shards. A shard's suffix array lists, in order, the word
sequences that start at each place of its texts; every suffix of the benchmark
is looked up there by binary search. Places next to a word that the benchmark
lacks can't start a match and are left out of the array. Matches that continue
each other are joined, which gives the longest verbatim passages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.llm.common import delete_stored
from audiencelab.session import run_folder
from audiencelab.sources.tables import read_table

WINDOW = 13
BLOCK_WORDS = 2_000_000
SHARD_BYTES = 8 << 20
MATCH = pa.struct([("item_id", pa.int64()), ("item_start", pa.int32()), ("start", pa.int32()), ("n_words", pa.int32())])
_SPLIT = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words of ASCII letters, digits and all characters beyond ASCII; none for null."""
    return (text or "").encode().translate(_SPLIT).split()


class BenchmarkSuffixes:
    """The suffixes of a block of benchmark items, cut to a window, with the places they come from."""

    def __init__(self, items: list[tuple[int | None, list[bytes]]], window: int):
        self.ids = [i for i, _ in items]
        self.words: dict[bytes, int] = {}
        places: dict[int, dict[bytes, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for k, (_, words) in enumerate(items):
            codes = np.array([self.words.setdefault(w, len(self.words) + 1) for w in words], ">u4").tobytes()
            n = min(window, len(words))
            for p in range(len(words) - n + 1 if n else 0):
                places[n][codes[4 * p : 4 * (p + n)]].append((k, p))
        self.by_length = {n: (np.array(sorted(at), f"S{4 * n}"), [at[s] for s in sorted(at)]) for n, at in places.items()}

    def matches(self, codes: np.ndarray) -> list[tuple[int, int, int, int]]:
        """``(item, item start, start, words)`` of each longest match in a shard of word codes (0: unknown word)."""
        # known[p]: how many known words follow from p on
        at = np.arange(len(codes))
        stop = np.minimum.accumulate(np.where(codes == 0, at, len(codes))[::-1])[::-1]
        known, found = stop - at, []
        for n, (suffixes, places) in self.by_length.items():
            starts = np.flatnonzero(known >= n)
            first = np.zeros(len(self.words) + 1, bool)
            first[suffixes.view(">u4").reshape(-1, n)[:, 0]] = True
            starts = starts[first[codes[starts]]]
            if not len(starts):
                continue
            keys = np.ascontiguousarray(codes[starts[:, None] + np.arange(n)].astype(">u4")).view(f"S{4 * n}").ravel()
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            low, high = np.searchsorted(keys, suffixes, "left"), np.searchsorted(keys, suffixes, "right")
            for s in np.flatnonzero(high > low):
                found += [(k, int(x) - p, int(x), n) for x in starts[order[low[s] : high[s]]] for k, p in places[s]]
        joined: list[tuple[int, int, int, int]] = []
        for k, shift, start, n in sorted(found):
            if joined and joined[-1][:2] == (k, shift) and start <= joined[-1][2] + joined[-1][3]:
                joined[-1] = (k, shift, joined[-1][2], start + n - joined[-1][2])
            else:
                joined.append((k, shift, start, n))
        return [(k, start - shift, start, n) for k, shift, start, n in joined]


def _search(batches: Iterator[pa.RecordBatch], suffixes: BenchmarkSuffixes) -> Iterator[pa.RecordBatch]:
    code = suffixes.words.get
    for batch in batches:
        texts, earlier = batch.column("text"), batch.column("matches").to_pylist()
        n_words, n_hit, matches = [], [], []
        first = 0
        while first < len(batch):
            codes, ends, size, last = [], [0], 0, first
            while last < len(batch) and size < SHARD_BYTES:
                words = words_of(texts[last].as_py())
                size += sum(map(len, words)) + len(words)
                codes += [code(w, 0) for w in words]
                codes.append(0)
                ends.append(len(codes))
                last += 1
            own: dict[int, list] = defaultdict(list)
            for k, item_start, start, n in suffixes.matches(np.array(codes, np.int64)):
                doc = int(np.searchsorted(ends, start, "right")) - 1
                own[doc].append({"item_id": suffixes.ids[k], "item_start": item_start, "start": start - ends[doc], "n_words": n})
            for doc in range(last - first):
                every = earlier[first + doc] + own[doc]
                n_words.append(ends[doc + 1] - ends[doc] - 1)
                hit = np.zeros(n_words[-1] if every else 0, bool)
                for m in every:
                    hit[m["start"] : m["start"] + m["n_words"]] = True
                n_hit.append(int(hit.sum()))
                matches.append(every)
            first = last
        kept = [c for c in batch.schema.names if c not in ("n_words", "n_hit", "matches")]
        yield pa.RecordBatch.from_arrays(
            [*map(batch.column, kept), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(matches, pa.list_(MATCH))],
            [*kept, "n_words", "n_hit", "matches"])


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and ``matches``, the benchmark passages found in each text.

    A match is at least ``window`` words that follow each other both in the text
    and in an item (``item_id, item_start, start, n_words``); an item of fewer
    words matches as a whole. ``n_hit`` counts the text's words inside matches.
    Null and empty texts have no words, items without words match nothing, and
    repeated rows are searched one by one. Columns with the new names are replaced.

    The benchmark is taken in blocks of about ``block_words`` words. Each block is
    one more pass, whose result is stored before the next block is read, so what
    the driver and the executors hold of the benchmark has a fixed bound.
    """
    found = docs.select(
        *[c for c in docs.columns if c not in ("n_words", "n_hit", "matches")],
        F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
        F.array().cast("array<struct<item_id:bigint,item_start:int,start:int,n_words:int>>").alias("matches"))
    schema, spark = found.schema, docs.sparkSession

    def search(found: DataFrame, block: list) -> DataFrame:
        suffixes = BenchmarkSuffixes(block, window)
        return found.mapInArrow(lambda batches: _search(batches, suffixes), schema)

    block, n, path = [], 0, None
    for item in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        block.append((item[0], words_of(item[1])))
        n += len(block[-1][1])
        if n >= block_words:
            earlier, path = path, run_folder(spark, "searched-documents")
            search(found, block).write.parquet(path)
            if earlier:
                delete_stored(spark, earlier)
            found, block, n = spark.read.schema(schema).parquet(path), [], 0
    return search(found, block)


def is_contaminated() -> Column:
    """At least a twentieth of the text's words lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document stands in the benchmark word for word, and in which items."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return find_passages(docs, read_table(spark, tables, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"), "matches")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold benchmark passages."""
    return find_passages(docs, benchmark).where(~is_contaminated()).select(*docs.columns)
