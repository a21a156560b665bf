"""Match channel names to categories by cosine similarity of word vectors.

Vectors are loaded, never trained. Each vector's norm is computed once, before
pairing; a pair's score is then one dot product in double precision. The
category list is a short lookup list, so scoring pairs every known term with
every known category (the report is that product by definition) and the best
category per term is a partial aggregate over those pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.plans import segments
from audiencelab.plans.run_days import SNAPSHOT_DAY
from audiencelab.session import run_folder
from audiencelab.sources import sinks
from audiencelab.sources import tables as T

# Category given to a term without a known vector ("none"), with score 0.
FALLBACK_CATEGORY = "无"

TERM_LIST = "channel_terms"
CATEGORY_LIST = "categories"
CHANNEL_FACET = "cs_fromid"

MATCH_SCHEMA = "ord int, channel string, category string, score double"


def known_vectors(vectors: DataFrame) -> DataFrame:
    """``(word, vec, norm)`` for words with a non-null, non-zero vector; ``vec`` in doubles."""
    vec = F.col("vector").cast("array<double>")
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + F.coalesce(x * x, F.lit(0.0))))
    return vectors.select("word", vec.alias("vec"), norm.alias("norm")).where(F.col("norm") > 0)


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))


def term_scores(terms: DataFrame, categories: DataFrame, vectors: DataFrame) -> DataFrame:
    """Cosine of every known term entry with every known category entry.

    ``terms`` and ``categories`` are ``(ord, term)`` lists.
    """
    known = known_vectors(vectors)
    t = terms.join(known, terms["term"] == known["word"]).select(
        F.col("ord").alias("term_ord"), F.col("term").alias("channel"), F.col("vec").alias("tv"), F.col("norm").alias("tn")
    )
    c = categories.join(known, categories["term"] == known["word"]).select(
        F.col("ord").alias("category_ord"), F.col("term").alias("category"), F.col("vec").alias("cv"), F.col("norm").alias("cn")
    )
    pairs = t.crossJoin(c)
    score = _dot(F.col("tv"), F.col("cv")) / (F.col("tn") * F.col("cn"))
    return pairs.select("term_ord", "channel", "category_ord", "category", score.alias("score"))


def _winners(scores: DataFrame) -> DataFrame:
    """``(term_ord, b)``: each term's category with the highest score, the lowest ord on ties."""
    return scores.groupBy("term_ord").agg(
        F.max_by(F.struct("category", "score"), F.struct(F.col("score"), -F.col("category_ord"))).alias("b")
    )


def best_category(terms: DataFrame, scores: DataFrame) -> DataFrame:
    """``(ord, channel, category, score)`` per term entry: the highest score, lowest ord on ties.

    A term with no known vector gets the fallback category and score 0.
    """
    best = _winners(scores)
    out = terms.join(best, terms["ord"] == best["term_ord"], "left")
    return out.select(
        F.col("ord").cast("int").alias("ord"),
        F.col("term").alias("channel"),
        F.coalesce(F.col("b.category"), F.lit(FALLBACK_CATEGORY)).alias("category"),
        F.coalesce(F.col("b.score"), F.lit(0.0)).alias("score"),
    )


def match_counts(matches: DataFrame) -> DataFrame:
    """Term entries won, lowest and highest score per category."""
    return matches.groupBy("category").agg(
        F.count(F.lit(1)).alias("terms"), F.min("score").alias("min_score"), F.max("score").alias("max_score")
    )


def channel_categories(channel_dict: DataFrame, categories: DataFrame, vectors: DataFrame) -> DataFrame:
    """``(from_id, category)`` of every channel id whose name has a nearest category.

    An id's name is the smallest of its dictionary names.
    """
    named = channel_dict.where(F.col("from_id").isNotNull()).groupBy("from_id").agg(F.min("channel_name").alias("name"))
    terms = named.select(F.col("name").alias("ord"), F.col("name").alias("term")).distinct()
    best = _winners(term_scores(terms, categories, vectors))
    return named.join(best, named["name"] == best["term_ord"]).select("from_id", F.col("b.category").alias("category"))


def category_profile(profile: DataFrame, categories: DataFrame) -> DataFrame:
    """Channel interests of a segment profile summed by the channel's category.

    Interests that are null, unknown to the dictionary or without a known word
    count towards the fallback category, so a segment's total stays the same.
    """
    joined = profile.join(categories, profile["interest"] == categories["from_id"], "left")
    category = F.coalesce("category", F.lit(FALLBACK_CATEGORY)).alias("category")
    sums = joined.groupBy("segment", category).agg(F.sum("pos").alias("pos"), F.max("count").alias("count"))
    return sums.select("segment", "category", F.try_divide("pos", "count").alias("mean"), "pos", "count")


def _inputs(spark: SparkSession, tables: str):
    terms = T.term_list(spark, tables, TERM_LIST)
    cats = T.term_list(spark, tables, CATEGORY_LIST)
    vectors = T.read_table(spark, tables, T.WORD_VECTORS)
    return terms, cats, vectors


def term_category_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Cosine similarity of every known channel term with every known category."""
    terms, cats, vectors = _inputs(spark, tables)
    return term_scores(terms, cats, vectors)


def channel_category_match(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Nearest category of each channel term, stored as TSV and read back."""
    terms, cats, vectors = _inputs(spark, tables)
    path = out or run_folder(spark, "channel_category_match")
    sinks.sink_tsv(best_category(terms, term_scores(terms, cats, vectors)), path)
    return sinks.scan_tsv(spark, path, MATCH_SCHEMA)


def category_match_counts(spark: SparkSession, tables: str) -> DataFrame:
    """How many channel terms each category wins, with the fallback counted."""
    terms, cats, vectors = _inputs(spark, tables)
    return match_counts(best_category(terms, term_scores(terms, cats, vectors)))


def segment_channel_categories(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """Each segment described by the categories of the channels its members follow."""
    _, cats, vectors = _inputs(spark, tables)
    categories = channel_categories(T.read_table(spark, tables, T.CHANNEL_DICT), cats, vectors)
    return category_profile(segments.profile_report(spark, tables, day, [CHANNEL_FACET]), categories)


# --------------------------------------------------------------------------
# SQL statements (DuckDB).

_SCORES_SQL = """
WITH v AS (
  SELECT word, CAST(vector AS DOUBLE[]) AS vec,
         sqrt(list_sum(list_transform(CAST(vector AS DOUBLE[]), lambda x: coalesce(x * x, 0)))) AS norm
  FROM word_vectors WHERE vector IS NOT NULL
), k AS (SELECT * FROM v WHERE norm > 0),
t AS (SELECT l.ord, l.term, k.vec, k.norm FROM term_lists l JOIN k ON k.word = l.term WHERE l.list_name = 'channel_terms'),
c AS (SELECT l.ord, l.term, k.vec, k.norm FROM term_lists l JOIN k ON k.word = l.term WHERE l.list_name = 'categories'),
s AS (
  SELECT t.ord AS term_ord, t.term AS channel, c.ord AS category_ord, c.term AS category,
         list_sum(list_transform(list_zip(t.vec, c.vec), lambda p: coalesce(p[1] * p[2], 0))) / (t.norm * c.norm) AS score
  FROM t CROSS JOIN c
), b AS (
  SELECT term_ord, arg_max(category, (score, -category_ord)) AS category, max(score) AS score FROM s GROUP BY term_ord
), m AS (
  SELECT l.ord, l.term AS channel, coalesce(b.category, '无') AS category, coalesce(b.score, 0.0) AS score
  FROM term_lists l LEFT JOIN b ON b.term_ord = l.ord WHERE l.list_name = 'channel_terms'
)
"""

TERM_CATEGORY_SCORES_SQL = _SCORES_SQL + "SELECT term_ord, channel, category_ord, category, score FROM s"

CHANNEL_CATEGORY_MATCH_SQL = _SCORES_SQL + "SELECT ord, channel, category, score FROM m"

CATEGORY_MATCH_COUNTS_SQL = _SCORES_SQL + """
SELECT category, count(*) AS terms, min(score) AS min_score, max(score) AS max_score FROM m GROUP BY category
"""

SEGMENT_CHANNEL_CATEGORIES_SQL = "WITH prof AS (" + segments.SEGMENT_INTEREST_PROFILE_SQL + """),
names AS (SELECT from_id, min(channel_name) AS name FROM channel_dict WHERE from_id IS NOT NULL GROUP BY from_id),
k AS (SELECT word, CAST(vector AS DOUBLE[]) AS vec FROM word_vectors WHERE vector IS NOT NULL),
u AS (SELECT word, vec, sqrt(list_sum(list_transform(vec, lambda x: coalesce(x * x, 0)))) AS norm FROM k),
s AS (
  SELECT n.from_id, l.term AS category, l.ord,
    list_sum(list_transform(list_zip(a.vec, b.vec), lambda p: coalesce(p[1] * p[2], 0))) / (a.norm * b.norm) AS score
  FROM names n JOIN u a ON a.word = n.name, term_lists l JOIN u b ON b.word = l.term
  WHERE l.list_name = 'categories' AND a.norm > 0 AND b.norm > 0
),
best AS (SELECT from_id, arg_max(category, (score, -ord)) AS category FROM s GROUP BY from_id)
SELECT p.segment, coalesce(b.category, '无') AS category, sum(p.pos) / max(p.count) AS mean, sum(p.pos) AS pos, max(p.count) AS count
FROM prof p LEFT JOIN best b ON b.from_id = p.interest WHERE p.facet = 'cs_fromid' GROUP BY ALL
"""
