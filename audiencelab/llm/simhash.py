"""Near-duplicate documents by SimHash fingerprints and Burkhard-Keller trees.

Two 64-bit fingerprints that differ in at most ``radius`` bits agree on at least
two of ``radius + 2`` blocks of their bits. Fingerprints are therefore sent to
one shard for each pair of blocks, named by the bits in it. A shard's fingerprints
form a tree whose children are keyed by their distance to the parent; a search
follows only the edges within the radius of its own distance. Shards with many
fingerprints are cut, and each pair of pieces is searched in a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.llm.common import packed, stored, unpacked
from audiencelab.llm.components import connected_components
from audiencelab.sources.tables import read_table

SHINGLE = 4
RADIUS = 4
PIECE = 1_000
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of the text's word shingles: a bit is set if more than half of their XXH64 hashes (seed 42) set it.

    Words stand between ASCII white space, A-Z lower-cased. A text of fewer
    words is one shingle; null and wordless texts have fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    line, digest, counts, n = b" ".join(words), xxhash.xxh64_intdigest, np.zeros(64, np.int64), len(words) - shingle + 1
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends[shingle - 1 :].tolist())], np.uint64)
    for at in range(0, n, _CHUNK):
        counts += np.unpackbits(hashes[at : at + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed 64-bit number. Ids can have any type."""
    docs = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column("text")), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(made.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.mapInArrow(run, docs.select("doc_id").schema.add("fingerprint", "long"))


class TreeForest:
    """One Burkhard-Keller tree for each run of equal ``shard`` values, grown and searched level by level.

    The first fingerprint of a run is its root. Those at distance d from a node
    form its subtree d, whose first fingerprint is the node's child d.
    """

    def __init__(self, shard: np.ndarray, prints: np.ndarray):
        n = len(prints)
        self.prints, node = prints, np.arange(n)
        is_first = np.concatenate([[True], shard[1:] != shard[:-1]]) if n else np.zeros(0, bool)
        self.root = np.maximum.accumulate(np.where(is_first, node, 0))
        parents, edges, children = [], [], []
        rest = node[~is_first]
        parent = self.root[rest]
        while len(rest):
            edge = np.bitwise_count(prints[rest] ^ prints[parent]).astype(np.int64)
            order = np.lexsort((rest, edge, parent))
            rest, parent, edge = rest[order], parent[order], edge[order]
            new = np.concatenate([[True], (parent[1:] != parent[:-1]) | (edge[1:] != edge[:-1])])
            parents.append(parent[new]), edges.append(edge[new]), children.append(rest[new])
            parent = rest[new][np.cumsum(new) - 1]
            rest, parent = rest[~new], parent[~new]
        key = np.concatenate([p * 65 + e for p, e in zip(parents, edges)]) if parents else np.zeros(0, np.int64)
        order = np.argsort(key)
        self.edge_key, self.child = key[order], np.concatenate([*children, np.zeros(0, np.int64)]).astype(np.int64)[order]

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs ``(later, earlier)`` of places whose fingerprints differ in 1 to ``radius`` bits."""
        for at in range(0, len(self.prints), 4096):
            query = np.arange(at, min(at + 4096, len(self.prints)))
            node = self.root[query]
            while len(query):
                keep = node < query
                query, node = query[keep], node[keep]
                distance = np.bitwise_count(self.prints[query] ^ self.prints[node]).astype(np.int64)
                near = distance <= radius
                yield query[near], node[near]
                low = np.searchsorted(self.edge_key, node * 65 + np.maximum(distance - radius, 0), "left")
                n = np.searchsorted(self.edge_key, node * 65 + np.minimum(distance + radius, 64), "right") - low
                offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                query, node = np.repeat(query, n), self.child[np.repeat(low, n) + offset]


def _spanning(later: np.ndarray, earlier: np.ndarray, top: np.ndarray) -> None:
    """Merge linked places in ``top``, where every place ends up pointing to the first one of its group."""
    while len(later):
        a, b = top[later], top[earlier]
        open_ = a != b
        later, earlier, a, b = later[open_], earlier[open_], a[open_], b[open_]
        np.minimum.at(top, np.maximum(a, b), np.minimum(a, b))
        while (top != (up := top[top])).any():
            top[:] = up


def _search(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each group of equal ``shard`` and ``pieces``; rows arrive sorted by both."""
    held: list[np.ndarray] = []

    def linked(shard: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        forest, top = TreeForest(shard, prints.view(np.uint64)), np.arange(len(prints))
        for later, earlier in forest.links(radius):
            _spanning(later, earlier, top)
        found = np.flatnonzero(top != np.arange(len(top)))
        return pa.RecordBatch.from_arrays([pa.array(prints[found]), pa.array(prints[top[found]])], ["a", "b"])

    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy() for c in ("shard", "fingerprint")])
        held = [np.concatenate([*held, rows], axis=1)]
        done = np.searchsorted(held[0][0], held[0][0][-1]) if len(batch) else 0
        if done:
            yield linked(held[0][0][:done], held[0][1][:done])
            held = [held[0][:, done:]]
    if held and held[0].shape[1]:
        yield linked(*held[0])


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, piece: int = PIECE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``radius`` bits of each other.

    Each shard returns at most one link per fingerprint, enough to hold its groups together.
    """
    bounds = [round(64 * k / (radius + 2)) for k in range(radius + 3)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(bounds, bounds[1:])]
    pairs = [(a | b) - (1 << 64) * ((a | b) >> 63) for a, b in combinations(masks, 2)]
    shard = [F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(pairs)]
    sent = prints.select("fingerprint", F.explode(F.array(*shard)).alias("shard"))
    sizes = sent.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    cut = F.ceil(F.col("n") / piece)
    own = F.pmod(F.xxhash64(F.lit(3), "fingerprint"), cut)
    other = F.explode(F.sequence(F.lit(0).cast("long"), cut - 1))
    grouped = sent.join(sizes, "shard").select("fingerprint", "shard", own.alias("own"), other.alias("other"))
    grouped = grouped.select("fingerprint", F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")).alias("shard"))
    return (
        grouped.repartition("shard").sortWithinPartitions("shard", "fingerprint")
        .mapInArrow(lambda batches: _search(batches, radius), "a bigint, b bigint").distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest document id reachable over links. Null,
    empty and wordless texts share fingerprint 0, repeated rows each get a row,
    and other columns are not read.
    """
    return _grouped(docs.select(F.col("doc_id").cast("long"), "text"), shingle, radius)


def _grouped(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """As ``near_duplicates``, for ids of any type that has an order."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = stored(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_groups(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One document of each near-duplicate group: the row with the smallest id.

    Rows with equal id and text are one document. Different texts under one id
    are documents of their own, in a fixed order; rows without an id come last.
    """
    own = F.col("row.doc_id").cast("long")
    place = F.array(own.isNull().cast("long"), F.coalesce(own, F.lit(0)), F.xxhash64("row.text"))
    known = packed(docs).select("row", place.alias("doc_id"), F.col("row.text").alias("text"))
    first = _grouped(known, shingle, radius).where("doc_id = component_id").select("doc_id").distinct()
    return unpacked(known.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's fingerprint (16 hexadecimal digits) and near-duplicate group."""
    groups = near_duplicates(read_table(spark, tables, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
