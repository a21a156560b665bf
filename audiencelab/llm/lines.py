"""Drop lines that many documents share, with an index that documents can join and leave.

The index has two tables. ``counts`` holds for every line in how many documents
it stands. ``filters`` holds, shard by shard, cuckoo filters of the lines that
stand in enough documents to be dropped. Documents can be added and removed in
any order; one that is taken out again leaves no trace. When documents are
cleaned, the filters let nearly all lines pass that stay, and only the others
are looked up in the exact counts.
"""

from __future__ import annotations

import hashlib
import struct
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.llm.common import packed, stored, unpacked
from audiencelab.sources.tables import read_table

SHARDS = 64
BUCKET = 4
SPREAD = 0x4F1BBCDD


class LineIndex(NamedTuple):
    """``counts (hi, lo, docs)`` by line digest, ``filters (shard, slots)``, and which lines are to be dropped."""

    counts: DataFrame
    filters: DataFrame
    min_docs: int
    min_chars: int


class CuckooFilter:
    """A set of 32-bit fingerprints in buckets of four; equal fingerprints are held once each.

    Both buckets of a fingerprint follow from itself, so a filter that gets too
    full moves to twice as many buckets without the lines behind it.
    """

    def __init__(self, slots: list[int] | None = None):
        slots = [0] * BUCKET if slots is None else slots
        self.buckets = [[v for v in slots[i : i + BUCKET] if v] for i in range(0, len(slots), BUCKET)]

    def _homes(self, value: int) -> tuple[int, int]:
        last, whole = len(self.buckets) - 1, value & 0xFFFFFFFF
        return whole & last, (whole * SPREAD >> 16) & last

    def add(self, value: int) -> None:
        for step in range(64 + len(self.buckets).bit_length()):
            for home in self._homes(value):
                if len(self.buckets[home]) < BUCKET:
                    self.buckets[home].append(value)
                    return
            crowded = self.buckets[self._homes(value)[step % 2]]
            crowded.append(value)
            value = crowded.pop(step // 2 % BUCKET)
        held = [v for bucket in self.buckets for v in bucket]
        self.buckets = [[] for _ in range(2 * len(self.buckets))]
        for v in [*held, value]:
            self.add(v)

    def remove(self, value: int) -> None:
        for home in self._homes(value):
            if value in self.buckets[home]:
                self.buckets[home].remove(value)
                return

    def slots(self) -> list[int]:
        return [v for bucket in self.buckets for v in bucket + [0] * (BUCKET - len(bucket))]


def may_hold(slots: Column, value: Column) -> Column:
    """Whether a filter's ``slots`` hold the fingerprint ``value``: always true for lines added, rarely for others."""
    last, whole = F.size(slots) / BUCKET - 1, value.cast("long").bitwiseAND(0xFFFFFFFF)
    homes = whole, F.shiftright(whole * SPREAD, 16)
    found = [F.array_contains(F.slice(slots, (home.bitwiseAND(last.cast("long")) * BUCKET + 1).cast("int"), BUCKET), value) for home in homes]
    return found[0] | found[1]


def _fingerprint() -> Column:
    value = F.shiftright("lo", 32).cast("int")
    return F.when(value == 0, F.lit(1)).otherwise(value)


def _shard() -> Column:
    return F.pmod("hi", F.lit(SHARDS)).cast("int")


def line_digest(line: bytes, min_chars: int) -> tuple[int, int] | None:
    """128 bits of the line without outer ASCII white space and with A-Z in lower case; None if it has too few characters."""
    key = line.strip().lower()
    if len(key) < min_chars or sum(b & 0xC0 != 0x80 for b in key[: 4 * min_chars]) < min_chars:
        return None
    return struct.unpack("<qq", hashlib.blake2b(key, digest_size=16).digest())


def _digests(text: Column, min_chars: int) -> Column:
    """The distinct digests of a text's lines."""
    kind = pa.list_(pa.struct([("hi", pa.int64()), ("lo", pa.int64())]))

    @F.arrow_udf("array<struct<hi: bigint, lo: bigint>>")
    def digests(texts: pa.Array) -> pa.Array:
        lines = (set((t.as_py() or b"").split(b"\n")) for t in texts)
        return pa.array([[{"hi": d[0], "lo": d[1]} for d in {line_digest(x, min_chars) for x in found} if d] for found in lines], kind)

    return digests(text.cast("binary"))


def change_index(index: LineIndex | None, docs: DataFrame, add: bool = True, min_docs: int = 10, min_chars: int = 1) -> LineIndex:
    """The index after adding ``docs`` (or removing them), as new tables; the old ones stay as they are.

    Every row counts as a document, whatever its id. Documents may be removed
    before they are added. Without an index a new one starts, which drops lines
    of ``min_chars`` characters or more that stand in ``min_docs`` documents.
    """
    min_docs, min_chars = (index.min_docs, index.min_chars) if index else (min_docs, min_chars)
    found = docs.select(F.inline(_digests(F.col("text"), min_chars))).select("hi", "lo", F.lit(1 if add else -1).alias("more"), F.lit(0).alias("docs"))
    if index:
        found = found.unionByName(index.counts.select("hi", "lo", F.lit(0).alias("more"), "docs"))
    merged = found.groupBy("hi", "lo").agg(F.sum("docs").alias("before"), F.sum("more").alias("more"))
    counts = stored(merged.select("hi", "lo", (F.col("before") + F.col("more")).alias("docs"), "before").where("docs != 0 or before != 0"), "line-counts")

    now, then = F.col("docs") >= min_docs, F.col("before") >= min_docs
    crossed = counts.where(now != then).select(_shard().alias("shard"), _fingerprint().alias("value"), now.alias("added"))
    old = index.filters if index else docs.sparkSession.createDataFrame([], "shard int, slots array<int>")

    def update(held: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        shard = int((held if len(held) else changes)["shard"].iloc[0])
        cuckoo = CuckooFilter([int(v) for v in held["slots"].iloc[0]] if len(held) else None)
        for value in changes.loc[~changes["added"], "value"].tolist():
            cuckoo.remove(value)
        for value in changes.loc[changes["added"], "value"].tolist():
            cuckoo.add(value)
        return pd.DataFrame({"shard": [shard], "slots": [np.array(cuckoo.slots(), np.int32)]})

    filters = old.groupBy("shard").cogroup(crossed.groupBy("shard")).applyInPandas(update, "shard int, slots array<int>")
    return LineIndex(counts.where("docs != 0").select("hi", "lo", "docs"), stored(filters, "line-filters"), min_docs, min_chars)


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, and with ``n_lines`` (before) and ``n_dropped``.

    A null or empty text has one empty line and becomes an empty text. A line
    of a very long document is treated like any other; repeated rows each keep
    their place, an empty table stays empty, and columns named like the new
    ones are replaced. The documents need not be those of the index.
    """
    rows = packed(docs).select("row", F.xxhash64("row").alias("id"))
    lines = rows.select("id", F.inline(_digests(F.col("row.text"), index.min_chars))).distinct()
    likely = lines.join(index.filters.withColumnRenamed("shard", "_shard"), _shard() == F.col("_shard")).where(may_hold(F.col("slots"), _fingerprint()))
    shared = index.counts.where(F.col("docs") >= index.min_docs).select("hi", "lo")
    dropped = likely.select("id", "hi", "lo").join(shared, ["hi", "lo"], "left_semi").groupBy("id").agg(F.collect_list(F.struct("hi", "lo")).alias("shared"))
    min_chars = index.min_chars

    @F.arrow_udf("struct<text: string, n_lines: bigint, n_dropped: bigint>")
    def clean(texts: pa.Array, shared: pa.Array) -> pa.Array:
        out = []
        for text, keys in zip(texts, shared):
            lines, gone = (text.as_py() or b"").split(b"\n"), {(k["hi"], k["lo"]) for k in keys.as_py() or ()}
            kept = [x for x in lines if line_digest(x, min_chars) not in gone] if gone else lines
            out.append({"text": b"\n".join(kept).decode("utf-8", "replace"), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
        return pa.array(out, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))

    cleaned = rows.join(dropped, "id", "left").select("row", clean(F.col("row.text").cast("binary"), F.col("shared")).alias("new"))
    return unpacked(cleaned.select("row", "new.*"), "text", "n_lines", "n_dropped").select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")


DOCUMENT_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), shared AS (
  SELECT key FROM keyed WHERE key != '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(shared.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE shared.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN shared ON keyed.key = shared.key GROUP BY doc_id
"""


def document_shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines each document loses that stand in ten documents or more, and a digest of what is left."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    cleaned = drop_repeated_lines(docs, change_index(None, docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
