"""Token totals for every context limit, from an exact histogram of document lengths."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audiencelab.llm.common import stored
from audiencelab.sources.tables import read_table

#: How the byte-pair vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space that the pattern above treats alike, in runs so long that matching them would exhaust the stack.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{1000,}")


class Vocabulary:
    """Byte-pair ranks that travel to the executors; each task builds its encoder once."""

    def __init__(self, path: str, pattern: str = PATTERN):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.pattern, self._encoders = pattern, None

    def count(self, text: str | None) -> int:
        if self._encoders is None:
            self._encoders = [tiktoken.Encoding("corpus", pat_str=p, mergeable_ranks=self.ranks, special_tokens={}) for p in (self.pattern, r"\s+")]
        words, spaces = self._encoders
        text, n, start = text or "", 0, 0
        for run in LONG_SPACE.finditer(text):
            # Its last character goes with the word that follows; all before it are one piece.
            end = run.end() - (run.end() < len(text))
            n += len(words.encode_ordinary(text[start : run.start()])) + len(spaces.encode_ordinary(text[run.start() : end]))
            start = end
        return n + len(words.encode_ordinary(text[start:]))


def length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(n_tokens, n_docs)``: how many texts have each encoded length; null and empty texts have 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([vocabulary.count(t.as_py()) for t in batch.column(0)], pa.int64())], ["n_tokens"])

    return docs.select("text").mapInArrow(run, "n_tokens bigint").groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))


def context_limits(histogram: DataFrame, stretch: int = 1024) -> DataFrame:
    """What each context limit keeps and cuts, one row per length that occurs.

    ``longer_docs`` and ``longer_tokens`` are sums over all greater lengths;
    they give ``whole_tokens`` (in documents that fit), ``truncated_tokens``
    (every document cut to the limit) and ``quantile`` (share of documents that
    fit). A limit between two rows has the sums of the row below. Sums are made
    within stretches of lengths and then over the stretches, so no task orders
    the whole histogram. An empty table has no rows.
    """
    rows = histogram.withColumn("stretch", F.floor(F.col("n_tokens") / stretch)).withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    later = Window.orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    totals = rows.groupBy("stretch").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t")).select(
        "stretch", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("docs_after"), F.coalesce(F.sum("t").over(later), F.lit(0)).alias("tokens_after"),
        F.sum("d").over(every).alias("all_docs"), F.sum("t").over(every).alias("all_tokens"))
    inside = Window.partitionBy("stretch").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.join(totals, "stretch").select(
        F.col("n_tokens").alias("context_limit"), "n_docs", "all_docs", "all_tokens",
        (F.col("docs_after") + F.coalesce(F.sum("n_docs").over(inside), F.lit(0))).alias("longer_docs"),
        (F.col("tokens_after") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))).alias("longer_tokens"))
    whole = F.col("all_tokens") - F.col("longer_tokens")
    return summed.select(
        "context_limit", "n_docs", "longer_docs", "longer_tokens", whole.alias("whole_tokens"),
        (whole + F.col("context_limit") * F.col("longer_docs")).alias("truncated_tokens"),
        ((F.col("all_docs") - F.col("longer_docs")) / F.col("all_docs")).alias("quantile"))


def document_token_counts(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Token totals of the documents for every context limit.

    ``vocabulary`` is a file of byte-pair ranks; by default ``byte_bpe_50k.tiktoken``
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return context_limits(stored(length_histogram(read_table(spark, tables, "documents"), Vocabulary(path)), "token-lengths"))
