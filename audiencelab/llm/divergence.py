"""How the wording of each source differs from the other sources of its language.

Terms are counted block by block, each block holding whole documents. So the numbers
of documents that hold a term in each block add up, and only counts are shuffled:
one row for each term of each source in a block.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audiencelab.llm.common import stored
from audiencelab.operators.topk import top_n
from audiencelab.sources.tables import read_table

MIN_DOCS = 3
SCALE = 1_000_000_000
BLOCK_BYTES = 16 << 20
#: Each byte of a text as part of a term: ASCII letters in lower case, and all that is beyond ASCII; any other ends a term.
TERM_BYTES = bytes(b if b > 0x7F or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def _terms(texts: pa.Array) -> pa.Array:
    """The terms of each text, in order."""
    _, offsets, data = texts.buffers()
    if data is None:
        return pc.ascii_split_whitespace(texts)
    lowered = pa.py_buffer(data.to_pybytes().translate(TERM_BYTES))
    return pc.ascii_split_whitespace(pa.Array.from_buffers(texts.type, len(texts), [None, offsets, lowered], offset=texts.offset))


def _count_block(docs: pa.Table) -> Iterator[pa.RecordBatch]:
    """How often each source of each language has each term in a block of documents, and in how many of them."""
    docs = docs.combine_chunks()
    terms = _terms(docs["text"].chunk(0))
    words = terms.flatten().dictionary_encode()
    if not len(words):
        return
    lang = docs["lang"].chunk(0).dictionary_encode()
    places = int(pc.max(docs["place"]).as_py()) + 1
    owner = lang.indices.to_numpy().astype(np.int64) * places + docs["place"].to_numpy()
    # Sorted by source, term and document, equal uses stand together.
    row = pc.list_parent_indices(terms).to_numpy()
    uses = (owner[row] * len(words.dictionary) + words.indices.to_numpy()) * len(docs) + row
    uses.sort()
    new_doc = np.diff(uses, prepend=-1) != 0
    uses //= len(docs)
    start = np.flatnonzero(np.diff(uses, prepend=-1))
    owner, term = np.divmod(uses[start], len(words.dictionary))
    n, in_docs = np.diff(start, append=len(uses)), np.add.reduceat(new_doc, start, dtype=np.int64)
    # A text that begins or ends between terms has an empty one there.
    named = term != pc.index(words.dictionary, "").as_py()
    owner, term, n, in_docs = (x[named] for x in (owner, term, n, in_docs))
    for at in range(0, len(term), 50_000):
        part = slice(at, at + 50_000)
        yield pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(owner[part] // places)), words.dictionary.take(pa.array(term[part])), pa.array((owner[part] % places).astype(np.int32)),
             pa.array(n[part]), pa.array(in_docs[part])], ["lang", "term", "place", "n", "docs"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Term counts of the documents, a block of texts at a time."""
    block: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy())
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_BYTES - size)))
            block.append(batch.slice(start, stop - start))
            size += ends[stop - 1] - before
            if stop < len(batch) or size >= BLOCK_BYTES:
                yield from _count_block(pa.Table.from_batches(block))
                block, size = [], 0
                pa.default_memory_pool().release_unused()
            start = stop
    if block:
        yield from _count_block(pa.Table.from_batches(block))


def common_terms(docs: DataFrame) -> DataFrame:
    """``(lang, term, count, uses)`` for terms in at least three documents of the language, with their counts per source.

    ``docs`` has ``text``, ``lang`` and its source's ``place`` among those of the language, none of them null.
    """
    counts = docs.select("text", "lang", "place").mapInArrow(_count_terms, "lang string, term string, place int, n bigint, docs bigint")
    # Dealt by term, the rows need no second shuffle to bring a term's sources together.
    per_source = counts.repartition("lang", "term").groupBy("lang", "term", "place").agg(F.sum("n").alias("count"), F.sum("docs").alias("docs"))
    terms = per_source.groupBy("lang", "term").agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs"), F.collect_list(F.struct("place", "count")).alias("uses"))
    return terms.where(F.col("docs") >= MIN_DOCS).drop("docs")


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _share(count, total, vocabulary, div: Callable = _div):
    """The smoothed share of a term in billionths, exact for up to 90 trillion terms: a long division in two steps.

    Takes columns, or whole numbers and arrays of them with their own ``div``.
    """
    part, whole = (count + 1) * 10_000, total + vocabulary
    return 1 + div(part, whole) * (SCALE // 10_000) + div(part % whole * (SCALE // 10_000), whole)


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the surplus of every source over every other one, over the terms of this partition."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch.column("lang").unique().to_pylist():
            rows = batch.filter(pc.equal(batch.column("lang"), lang))
            totals, uses = rows.column("totals")[0].values.to_numpy(), rows.column("uses")
            place, count = (uses.flatten().field(name).to_numpy() for name in ("place", "count"))
            counts = np.zeros((len(totals), len(rows)), np.int64)
            counts[place, pc.list_parent_indices(uses).to_numpy()] = count
            shares = _share(counts, totals[:, None], rows.column("vocabulary")[0].as_py(), operator.floordiv)
            total = sums.setdefault(lang, np.zeros((len(totals), len(totals)), np.int64))
            for a, share in enumerate(shares):
                gap = share - shares
                total[a] += (gap * gap // shares).sum(1)
    for lang, total in sums.items():
        for a, row in enumerate(total):
            places = [pa.array(np.full(len(row), a, np.int32)), pa.array(np.arange(len(row), dtype=np.int32))]
            yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(row)), *places, pa.array(row)], ["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, top: int = 200) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: where each source's wording departs from its language's.

    ``docs`` needs ``text``, ``lang`` and ``source``; other columns are ignored,
    nulls read as empty, and repeated rows count each time. Rows of part ``pair`` compare the source with each other
    source of the language, those of part ``term`` list up to ``top`` terms that
    it uses more than the language does. Only terms of three documents or more
    of the language count. Both values are chi-square-like surpluses of
    smoothed shares, in whole billionths. Sources without terms take part with
    shares of nothing but the smoothing; an empty table has no rows. A task
    holds one number per pair of sources of a language.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    sources = docs.select("lang", "source").distinct().groupBy("lang").agg(F.array_sort(F.collect_list("source")).alias("sources"))
    groups = stored(sources.select("lang", F.posexplode("sources").alias("place", "source")), "lang-sources")
    terms = stored(common_terms(docs.join(groups, ["lang", "source"])), "term-counts")

    counts = terms.select("lang", F.inline("uses")).groupBy("lang", "place").agg(F.sum("count").alias("total"))
    totals = groups.join(counts, ["lang", "place"], "left").fillna(0, ["total"])
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary"), F.sum("count").alias("lang_total"))
    totals = stored(totals.join(sizes, "lang"), "source-totals")

    per_lang = totals.groupBy("lang", "vocabulary").agg(F.array_sort(F.collect_list(F.struct("place", "total")))["total"].alias("totals"))
    sums = terms.select("lang", "uses").join(per_lang, "lang").mapInArrow(_pair_sums, "lang string, a int, b int, value bigint")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source", F.col("place").alias("a")).join(groups.select("lang", F.col("source").alias("item"), F.col("place").alias("b")), "lang").where("a != b")
    pairs = pairs.join(sums, ["lang", "a", "b"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    used = terms.select("lang", "term", F.col("count").alias("lang_count"), F.inline("uses")).join(totals, ["lang", "place"])
    p, q = (_share(F.col(count), F.col(total), F.col("vocabulary")) for count, total in (("count", "total"), ("lang_count", "lang_total")))
    used = used.select("lang", "source", "term", p.alias("p"), q.alias("q")).where("p > q")
    used = used.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _div((F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q")).alias("value"))
    order = [F.desc("value"), F.asc("item")]
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order))).unionByName(top_n(used, ["lang", "source"], order, top))
    return ranked.select("lang", "source", "part", "item", "value", "rank")


DOCUMENT_SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents
), words AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM docs
), kept AS (
  SELECT lang, term, count(*)::HUGEINT AS c FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 3
), groups AS (SELECT DISTINCT lang, source FROM docs
), grid AS (
  SELECT g.lang, g.source, k.term, k.c AS lang_c, coalesce(n.c, 0)::HUGEINT AS c
  FROM groups g JOIN kept k USING (lang)
  LEFT JOIN (SELECT lang, source, term, count(*) AS c FROM words GROUP BY ALL) n ON n.lang = g.lang AND n.source = g.source AND n.term = k.term
), shares AS (
  SELECT lang, source, term, c,
         1 + 1000000000 * (c + 1) // (sum(c) OVER g + count(*) OVER g)::HUGEINT AS p,
         1 + 1000000000 * (lang_c + 1) // (sum(lang_c) OVER g + count(*) OVER g)::HUGEINT AS q
  FROM grid WINDOW g AS (PARTITION BY lang, source)
), items AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(v.value, 0)::BIGINT AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source != b.source
  LEFT JOIN (SELECT a.lang, a.source AS a, b.source AS b, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
             FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term GROUP BY ALL) v
    ON v.lang = a.lang AND v.a = a.source AND v.b = b.source
  UNION ALL
  SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT FROM shares WHERE c > 0 AND p > q
)
SELECT lang, source, part, item, value, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200
"""


def document_source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """Where the wording of each source of the documents departs from the rest of its language."""
    return source_divergence(read_table(spark, tables, "documents").select("text", "lang", "source"))
