"""Differences between sources: against SQL, and in small tables with odd rows."""

import os

import pyarrow as pa
import pytest

from audiencelab.llm.divergence import DOCUMENT_SOURCE_DIVERGENCE_SQL, _count_terms, document_source_divergence, source_divergence
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_divergence_equals_sql(spark, data_root, size):
    tables = os.path.join(data_root, size)
    assert_matches_sql(document_source_divergence(spark, tables), tables, DOCUMENT_SOURCE_DIVERGENCE_SQL)


def test_terms_from_different_chunks_of_the_same_documents(spark, tmp_path):
    rows = [
        # "dog" stands in three documents, each time in another chunk; "cat" in two, in four chunks.
        ("Dog. cat cat,", "xx", "a"), ("(dog) CAT cat!", "xx", "a"), ("dog-house", "xx", "b"),
        # The same in one source and with a third document between the first and the last.
        ("Hat", "xx", "a"), ("hat,", "xx", "a"), ("hat;", "xx", "a"),
        (None, None, None), ("", "xx", "c"), ("1 2 3", "xx", ""), ("é è É", "yy", "a"), ("é è", "yy", "a"), ("é è", "yy", "a"),
        ("word " * 50_000 + "w" * 100_000, "zz", "a"), ("word", "zz", "a"), ("word", "zz", "b"),
    ]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "text string, lang string, source string, rank string").repartition(5)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    files = tmp_path / "one"
    files.mkdir()
    docs.toPandas().to_parquet(files / "documents.parquet")
    result = source_divergence(docs)
    assert_matches_sql(result, str(files), DOCUMENT_SOURCE_DIVERGENCE_SQL)
    terms = {r.item for r in result.where("part = 'term'").collect()}
    assert {"dog", "hat"} <= terms and "cat" not in terms


def test_a_term_leaves_a_block_once_per_source_however_it_is_punctuated():
    texts = ["Dog. dog, (DOG)", "dog-dog", "", "1 dog", "É dog"]
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["xx"] * 5, "place": pa.array([0, 0, 0, 1, 1], pa.int32())})
    # Slices of a batch keep its buffers, so their texts don't start at the first byte.
    rows = [tuple(r.values()) for part in _count_terms(iter([batch.slice(0, 2), batch.slice(2)])) for r in part.to_pylist()]
    assert sorted(rows) == [("xx", "dog", 0, 5, 2), ("xx", "dog", 1, 2, 2), ("xx", "É", 1, 1, 1)]
    assert not list(_count_terms(iter([batch.slice(2, 1)])))


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
