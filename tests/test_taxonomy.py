import pytest

from audiencelab.plans import taxonomy as TX
from tests.oracle import assert_matches_sql

CASES = [
    (TX.term_category_scores, TX.TERM_CATEGORY_SCORES_SQL),
    (TX.channel_category_match, TX.CHANNEL_CATEGORY_MATCH_SQL),
    (TX.category_match_counts, TX.CATEGORY_MATCH_COUNTS_SQL),
    (TX.segment_channel_categories, TX.SEGMENT_CHANNEL_CATEGORIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_taxonomy_jobs_match_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, tables), tables, sql)


def test_category_match_hand_case(spark):
    vectors = spark.createDataFrame(
        [("sport", [1.0, 0.0]), ("tech", [0.0, 1.0]), ("a", [3.0, 4.0]), ("b", [1.0, 1.0]), ("c", [-3.0, -4.0]),
         ("zero", [0.0, 0.0]), ("gone", None)],
        "word string, vector array<float>",
    )
    cats = spark.createDataFrame([(0, "sport"), (1, "tech"), (2, "nosuch")], "ord int, term string")
    terms = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c"), (3, "zero"), (4, "gone"), (5, "a")], "ord int, term string")
    got = {r.ord: (r.channel, r.category, round(r.score, 6)) for r in TX.best_category(terms, TX.term_scores(terms, cats, vectors)).collect()}
    assert got == {
        0: ("a", "tech", 0.8), 1: ("b", "sport", 0.707107), 2: ("c", "sport", -0.6),
        3: ("zero", "无", 0.0), 4: ("gone", "无", 0.0), 5: ("a", "tech", 0.8),
    }
