"""Remove passages that repeat earlier text, found with suffix arrays.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier in
the corpus. Each such string picks one anchor inside itself, by its content alone,
so equal strings pick equal anchors. Strings whose anchor occurs once can't repeat.
For the others, the stretches of text around equal anchors meet in one shard, where
a suffix array puts equal strings side by side. An anchor with very many different
stretches around it is split: its stretches are cut into shorter ones, which meet by
the longer text that all of their strings share. Where very many different ones still
meet, around a common line for instance, they are cut into single strings. Those meet
only their equals and need no array.

The arrays are built by grouping: suffixes with the same Lyndon prefix form a group,
groups are ordered by that prefix, and each suffix finds its place in its group when
the smaller suffix that follows the prefix is emitted. No suffix is renamed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.llm.common import briefly_stored, stored
from audiencelab.operators.ranking import with_global_rank
from audiencelab.sources.tables import read_table

LENGTH = 100
SHARD_STRETCHES = 5_000
RANGE = 8
_PIECE = 1 << 22
_BASE = np.uint64(0x9E3779B97F4A7C15)


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes in rising order."""
    n = len(text)
    size = [1] * n  # of the longest Lyndon word at each place; the next smaller suffix follows it
    waiting, link = [-1] * (n + 1), [-1] * n  # chains of the suffixes whose next smaller suffix starts here
    groups: dict[bytes, list[int]] = {}
    group: list[list[int]] = [[]] * n
    for i in range(n - 1, -1, -1):
        c, j = text[i], i + 1
        while j < n and c <= (d := text[j]) and (c < d or text[i:j] < text[j : j + size[j]]):
            j += size[j]
        size[i] = j - i
        link[i], waiting[j] = waiting[j], i
        word = text[i:j]
        own = groups.get(word)
        if own is None:
            own = groups[word] = [0]
        own[0] += 1
        group[i] = own
    at = 0
    for word in sorted(groups):  # from here on a group holds its next free place
        own = groups[word]
        own[0], at = at, at + own[0]
    order = [0] * n
    for k in range(-1, n):
        i = waiting[order[k] if k >= 0 else n]
        while i >= 0:
            own = group[i]
            order[own[0]] = i
            own[0] += 1
            i = link[i]
    return order


def anchors(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(keys, places, first, last)``: each anchor's hash, its place, and the first and last start of the strings that pick it.

    A string picks the leftmost of its shorter strings (a third as long) with the least hash.
    """
    k = max(1, length // 3)
    w = length - k + 1
    for at in range(0, max(0, len(text) - length + 1), _PIECE):
        data = np.frombuffer(text, np.uint8, min(len(text) - at, _PIECE + length - 1), at).astype(np.uint64) + np.uint64(1)
        hashes, power, reach = data, _BASE, 1
        total, done = np.zeros(len(data) - k + 1, np.uint64), 0
        while reach <= k:  # hash of k bytes from hashes of 1, 2, 4, ... bytes
            if k & reach:
                total = total * power + hashes[done : done + len(total)]
                done += reach
            hashes = hashes[: len(hashes) - reach] * power + hashes[reach:] if len(hashes) > reach else hashes
            power, reach = np.uint64(int(power) ** 2 % (1 << 64)), reach * 2
        total ^= total >> np.uint64(29)
        total *= np.uint64(0xBF58476D1CE4E5B9)
        total ^= total >> np.uint64(32)
        least, span = total & np.uint64((1 << 64) - (1 << 24)) | np.arange(len(total), dtype=np.uint64), 1
        while span < w:
            step = min(span, w - span)
            least = np.minimum(least[: len(least) - step], least[step:])
            span += step
        picked = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], picked[1:] != picked[:-1]]))
        last = np.concatenate([first[1:], [len(picked)]]) - 1
        yield total[picked[first]].view(np.int64), picked[first] + at, first + at, last + at


def _anchor_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """One row for each anchor: where the stretch around it lies, and a hash that tells stretches apart."""
    digest = xxhash.xxh3_64_intdigest
    for batch in batches:
        parts = [np.zeros((5, 0), np.int64)]
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            text = (text.as_py() or "").encode()
            for keys, _, first, last in anchors(text, length):
                end = last + length
                same = np.array([digest(text[a:b]) for a, b in zip(first.tolist(), end.tolist())], np.uint64)
                parts.append(np.stack([keys, same.view(np.int64), np.full(len(keys), doc, np.int64), first, end]))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(parts, axis=1)], ["key", "same", "doc_id", "start", "end"])


def split_stretch(text: bytes, length: int, reach: int) -> Iterator[tuple[int, int, int]]:
    """``(key, start, end)``: parts of a stretch around one anchor, each with the strings of ``reach`` neighbouring starts.

    The key is a hash of the bytes that all strings of such a range share.
    Ranges are counted from the anchor, so equal strings get equal keys.
    """
    for _, places, firsts, lasts in anchors(text, length):
        for place, first, last in zip(places.tolist(), firsts.tolist(), lasts.tolist()):
            for k in range((place - last) // reach, (place - first) // reach + 1):
                low, high = place - (k + 1) * reach + 1, place - k * reach
                yield xxhash.xxh3_64_intdigest(text[high : low + length], k), max(first, low), min(last, high) + length


def _part_rows(batches: Iterator[pa.RecordBatch], length: int, reach: int) -> Iterator[pa.RecordBatch]:
    """Rows like those of ``_anchor_rows`` for the parts of the wanted stretches."""
    for batch in batches:
        rows = []
        for doc, text, wanted in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("wanted").to_pylist()):
            text = text.as_py().encode()
            for w in wanted:
                for key, a, b in split_stretch(text[w["start"] : w["end"]], length, reach):
                    a, b = a + w["start"], b + w["start"]
                    rows.append((key, xxhash.xxh3_64_intdigest(text[a:b]), doc, a, b))
        columns = np.array([r[:2] for r in rows], np.uint64).reshape(-1, 2).view(np.int64), np.array([r[2:] for r in rows], np.int64).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(columns, axis=1).T], ["key", "same", "doc_id", "start", "end"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("stretch", pa.binary())])
    for batch in batches:
        for doc, text, wanted in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("wanted")):
            if not wanted.is_valid:
                continue
            text = text.as_py().encode()
            keys, starts, ends = (wanted.values.field(c) for c in ("key", "start", "end"))
            cut = [text[a:b] for a, b in zip(starts.to_pylist(), ends.to_pylist())]
            yield pa.RecordBatch.from_arrays([keys, pa.array([doc] * len(cut), pa.int64()), starts, pa.array(cut, pa.binary())], schema=schema)


def repeated_in_shard(stretches: list[tuple[int, int, bytes]], length: int) -> list[tuple[int, int, int]]:
    """``(doc_id, from, to)`` of strings that start earlier in another of the ``(doc_id, start, stretch)``."""
    text = b"".join(s for _, _, s in stretches)
    origin: list[tuple[int, int] | None] = []
    for doc, start, s in stretches:
        origin += [(doc, start + i) for i in range(len(s) - length + 1)]
        origin += [None] * (length - 1)
    found, equal, last = [], [], None
    for i in [*(i for i in suffix_array(text) if origin[i]), None]:
        string = None if i is None else text[i : i + length]
        if string != last:
            if len(equal) > 1:
                found += sorted(set(equal))[1:]
            equal, last = [], string
        if i is not None:
            equal.append(origin[i])
    return [(doc, start, start + length) for doc, start in found]


def _search(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    key, held, found = None, [], []
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])

    def merged(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        spans: list[list[int]] = []
        for doc, a, b in sorted(found):
            if spans and spans[-1][0] == doc and a <= spans[-1][2]:
                spans[-1][2] = b
            else:
                spans.append([doc, a, b])
        return pa.RecordBatch.from_arrays([pa.array([s[c] for s in spans], pa.int64()) for c in range(3)], schema=schema)

    for batch in batches:
        for k, doc, start, stretch in zip(*(batch.column(c).to_pylist() for c in ("key", "doc_id", "start", "stretch"))):
            if k != key:
                found += repeated_in_shard(held, length)
                key, held = k, []
            held.append((doc, start, stretch))
        yield merged(found)
        found = []
    yield merged(repeated_in_shard(held, length))


def _told_apart(found: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(first, copies, sizes)``: the first of equal stretches, all others, and how many different ones each repeated key has.

    Only different stretches need a suffix array; a copy repeats as a whole.
    """
    first = found.groupBy("key", "same").agg(F.min(F.struct("doc_id", "start", "end")).alias("first"))
    first = stored(first.select("key", "first.*"), "first-stretches")
    copies = stored(found.join(first, ["doc_id", "start", "key"], "left_anti").select("doc_id", "start", "end"), "copied-stretches")
    return first, copies, first.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def _by_document(stretches: DataFrame) -> DataFrame:
    return stretches.groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "end")).alias("wanted"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, shard_stretches: int = SHARD_STRETCHES) -> DataFrame:
    """``(doc_id, start, end)``: byte spans of strings of ``length`` bytes that start earlier in ``docs``.

    Anchors with more than ``shard_stretches`` different stretches are split, so
    no suffix array holds more than that many.
    """
    places = "key bigint, same bigint, doc_id bigint, start bigint, end bigint"
    with briefly_stored(docs.mapInArrow(lambda b: _anchor_rows(b, length), places), "anchors") as every:
        common = every.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
        found = every.join(common, "key", "left_semi")
        with briefly_stored(found, "repeated-anchors") as found:
            first, copies, sizes = _told_apart(found)
    shared = first.join(sizes.where(F.col("n") <= shard_stretches), "key", "left_semi")
    for reach in (RANGE, 1):
        large = stored(first.join(sizes.where(F.col("n") > shard_stretches), "key", "left_semi"), "large-shards")
        if large.isEmpty():
            break
        parts = docs.join(_by_document(large), "doc_id").select("doc_id", "text", "wanted").mapInArrow(lambda b: _part_rows(b, length, reach), places)
        with briefly_stored(parts, "split-stretches") as parts:
            first, more, sizes = _told_apart(parts)
        copies, shared = copies.union(more), shared.union(first.join(sizes.where(F.col("n") <= shard_stretches), "key", "left_semi"))
    # A left join, as in the last step of drop_repeats, so that Spark shuffles the texts once for both.
    shards = docs.join(_by_document(shared), "doc_id", "left").select("doc_id", "text", "wanted").mapInArrow(
        _stretches, "key bigint, doc_id bigint, start bigint, stretch binary").repartition("key").sortWithinPartitions("key")
    return copies.union(shards.mapInArrow(lambda b: _search(b, length), "doc_id bigint, start bigint, end bigint"))


def _numbered(docs: DataFrame) -> DataFrame:
    """``(doc_id, own_id, text)``: ``own_id`` as given, and ``doc_id`` as a number for each different document.

    That is the id itself, unless ids are missing or stand for several texts.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("own_id"), "text")
    kind = F.xxhash64("text")
    kinds = stored(docs.select(F.col("own_id").alias("of"), kind.alias("kind")).distinct(), "text-kinds")
    if kinds.groupBy("of").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or of is null").isEmpty():
        return docs.withColumn("doc_id", F.col("own_id"))
    ranked = with_global_rank(kinds, F.col("of").asc_nulls_last(), F.col("kind"), name="doc_id")
    return stored(docs.join(ranked, F.col("own_id").eqNullSafe(F.col("of")) & (kind == F.col("kind"))).select("own_id", "text", "doc_id"), "numbered-texts")


def drop_repeats(docs: DataFrame, length: int = LENGTH, shard_stretches: int = SHARD_STRETCHES) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``: each text without the passages that repeat earlier ones.

    Earlier means a smaller ``doc_id`` or an earlier start in the same text;
    texts are judged as given, not as left by other removals. Null and short
    texts lose nothing. Repeated rows, with equal id and text, count as one
    document and keep the same. Different texts under one id are documents of
    their own, in a fixed order; rows without an id come last. ``kept`` is
    binary, since a cut may fall inside a character.
    """
    docs = _numbered(docs)
    spans = repeated_spans(docs, length, shard_stretches).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, kept = [], [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                text, at, parts, n = (text.as_py() or "").encode(), 0, [], 0
                end = -1
                for s in spans.as_py() or ():
                    if s["start"] > end:
                        n += 1
                        parts.append(text[at : s["start"]])
                    at = end = max(end, s["end"])
                parts.append(text[at:])
                sizes.append(len(text))
                kept.append(b"".join(parts))
                removed.append(len(text) - len(kept[-1]))
                runs.append(n)
            yield pa.RecordBatch.from_arrays([batch.column("own_id"), *(pa.array(c, pa.int64()) for c in (sizes, removed, runs)), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(spans, "doc_id", "left").mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats 100 bytes or more of earlier text, and a digest of the rest."""
    kept = drop_repeats(read_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
