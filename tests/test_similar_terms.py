"""Nearest words: against a comparison of all pairs, and in a small made-up vocabulary."""

import math

import numpy as np

from audiencelab.plans.similar_terms import nearest_words, similar_terms


def test_neighbours_of_the_vocabulary(spark, sf001):
    rows = [(r.word, np.array(r.vector, float)) for r in spark.read.parquet(f"{sf001}/word_vectors.parquet").where("vector is not null").collect() if any(r.vector)]
    names = [w for w, _ in rows]
    x = np.array([v / np.linalg.norm(v) for _, v in rows])
    cosines = x @ x.T
    np.fill_diagonal(cosines, -2)
    tenth = dict(zip(names, np.sort(cosines, axis=1)[:, -10]))
    place = {w: i for i, w in enumerate(names)}
    got = similar_terms(spark, sf001).collect()
    assert len(got) == 10 * len(names) == len({(r.word, r["rank"]) for r in got})
    assert all(abs(r.similarity - cosines[place[r.word], place[r.similar]]) < 1e-9 for r in got)
    assert sum(r.similarity >= tenth[r.word] - 1e-6 for r in got) >= 0.9 * len(got)
    exact = nearest_words(spark.read.parquet(f"{sf001}/word_vectors.parquet"), exact=True).collect()
    assert len(exact) == len(got) and all(r.similarity >= tenth[r.word] - 1e-9 for r in exact)


def test_odd_vectors(spark):
    rows = [("a", [1.0, 0.0]), ("A", [1e-200, 0.0]), ("b", [1e200, 1e200]), ("", [-3.0, 0.0]), ("c", [1.0, 0.0, 0.0]), ("alone", [2.0]),
            ("d", [0.0, 5.0, 0.0]), ("zero", [0.0, 0.0]), ("gone", None), ("none", []), ("hole", [1.0, None]), ("nan", [math.nan, 1.0]), ("inf", [math.inf, 1.0])]
    vectors = spark.createDataFrame(rows, "word string, vector array<double>")
    half = round(math.sqrt(0.5), 9)
    for exact in (False, True):
        got = {(r.word, r["rank"]): (r.similar, round(r.similarity, 9)) for r in nearest_words(vectors, n=2, recall=1.0, exact=exact).collect()}
        assert got == {("a", 1): ("A", 1.0), ("a", 2): ("b", half), ("A", 1): ("a", 1.0), ("A", 2): ("b", half), ("b", 1): ("A", half), ("b", 2): ("a", half),
                       ("", 1): ("b", -half), ("", 2): ("A", -1.0), ("c", 1): ("d", 0.0), ("d", 1): ("c", 0.0)}
    assert nearest_words(vectors.where("word = 'gone'")).count() == 0
