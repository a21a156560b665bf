"""From raw documents to shuffled training shards: clean, deduplicate, decontaminate, mix, shard.

Each stage takes ``(spark, docs, tables)`` and returns the documents it keeps;
its result is stored as Parquet before the next stage reads it. Operators see
the columns they read and the whole document as one more, so a document's own
columns come out as they went in, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.llm.common import stored
from audiencelab.llm.decontamination import drop_contaminated
from audiencelab.llm.mixing import mix_sources, repeat_documents
from audiencelab.llm.sharding import shuffle_into_shards
from audiencelab.llm.simhash import keep_first_of_groups
from audiencelab.llm.toxicity import drop_toxic
from audiencelab.sources.tables import read_table


def _wrapped(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", "source", F.expr("struct(*)").alias("document"))


def toxicity(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that a tagger learned from the labels doesn't find toxic."""
    return drop_toxic(_wrapped(docs), read_table(spark, tables, "labels")).select("document.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_first_of_groups(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(_wrapped(docs), read_table(spark, tables, "benchmark")).select("document.*")


def mixing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document as often as its source's weight asks for."""
    return repeat_documents(mix_sources(_wrapped(docs))).select("document.*")


def sharding(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The mixed documents in shuffled shards of equal row counts; ``shard`` and ``slot`` say where they go."""
    return shuffle_into_shards(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The training shards made from the ``documents`` table."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"corpus-{name}")
    return docs
