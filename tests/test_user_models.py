"""User models: cost against plain k-means runs, probabilities against a direct solve, and odd inputs."""

import os
import random

import numpy as np
import pytest

from audiencelab.plans import segments, user_models
from audiencelab.plans.user_models import cluster_users, infer_gender, interest_vectors, known_genders, user_gender_inference, user_interest_clusters
from audiencelab.sources import tables as T

DAY = "2026-03-07"
BAG = "user_id string, user_headfea_off array<struct<facet: string, interest: string, mean: double>>"


def vectors_of(spark, tables, facets):
    """Users' summed weights per interest, in plain Python."""
    users = {}
    for r in T.scan_snapshot(spark, tables, T.USER_PROFILES, DAY, "full").select("user_id", "user_headfea_off").collect():
        for e in r.user_headfea_off or ():
            if e.facet in facets and e.interest is not None and e.mean is not None:
                bag = users.setdefault(r.user_id, {})
                bag[e.facet, e.interest] = bag.get((e.facet, e.interest), 0.0) + e.mean
    names = sorted({n for bag in users.values() for n in bag})
    place = {n: i for i, n in enumerate(names)}
    x = np.zeros((len(users), len(names)))
    for row, bag in enumerate(users.values()):
        for n, w in bag.items():
            x[row, place[n]] = w
    return list(users), x


def cost(x, labels):
    return sum(((x[labels == c] - x[labels == c].mean(0)) ** 2).sum() for c in set(labels.tolist()))


def plain_kmeans(x, k, seed):
    centres = x[np.random.default_rng(seed).choice(len(x), k, replace=False)]
    for _ in range(100):
        labels = ((x**2).sum(1)[:, None] - 2 * x @ centres.T + (centres**2).sum(1)).argmin(1)
        new = np.array([x[labels == c].mean(0) if (labels == c).any() else centres[c] for c in range(k)])
        if np.allclose(new, centres):
            break
        centres = new
    return cost(x, labels)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_clusters_are_as_good_as_plain_kmeans(spark, data_root, size, tmp_path):
    tables = os.path.join(data_root, size)
    users, x = vectors_of(spark, tables, ["cs_ct"])
    length = np.sqrt((x**2).sum(1))
    users, x = [u for u, n in zip(users, length) if n > 0], x[length > 0] / length[length > 0, None]
    got = user_interest_clusters(spark, tables, out=str(tmp_path)).collect()
    assert sorted(r.userid for r in got) == sorted(users)
    assert len({r.segment for r in got}) == 20
    label = {r.userid: hash(r.segment) for r in got}
    assert cost(x, np.array([label[u] for u in users])) <= 1.25 * np.median([plain_kmeans(x, 20, seed) for seed in range(10)])
    # Segment reports read the stored table like any other.
    members = T.read_table(spark, str(tmp_path), T.SEGMENT_MEMBERS)
    bags = segments.trimmed_bags(T.scan_snapshot(spark, tables, T.USER_PROFILES, DAY, "full"))
    assert segments.interest_profile(members, bags).select("segment").distinct().count() == 20


def profiles(spark, rows):
    return spark.createDataFrame([(u, [("cs_ct", i, w) for i, w in bag]) for u, bag in rows], BAG)


def test_fewer_vectors_than_clusters(spark):
    rows = [("a", [("x", 1.0)]), ("b", [("x", 3.0)]), ("c", [("y", 1.0), (None, 9.0)]), ("d", [("y", 2.0), ("y", -1.0)]),
            ("e", [("x", 1.0), ("y", 1.0)]), ("f", [("x", 0.0)]), ("g", [("x", None)]), ("h", [])]
    got = {r.user_id: r.cluster for r in cluster_users(interest_vectors(profiles(spark, rows), ["cs_ct"], True), 20).collect()}
    assert sorted(got) == list("abcde")
    assert got["a"] == got["b"] and got["c"] == got["d"] and len(set(got.values())) == 3
    assert cluster_users(interest_vectors(profiles(spark, []), ["cs_ct"], True), 20).count() == 0


def solve(x, y):
    """The penalised logistic regression by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    return w


def test_gender_equals_a_direct_solve(spark, odd):
    facets = ["cs_ct", "cs_sct", "cs_fromid", "cs_keyword"]
    users, x = vectors_of(spark, odd, facets)
    said = {}
    for r in T.scan_snapshot(spark, odd, T.USER_DIMS, DAY).collect():
        if r.gender in ("m", "M", "f", "F"):
            said.setdefault(r.user_id, set()).add(r.gender.lower())
    known = np.array([len(said.get(u, ())) == 1 for u in users])
    w = solve(x[known], np.array([said[u] == {"m"} for u, k in zip(users, known) if k], float))
    want = dict(zip((u for u, k in zip(users, known) if not k), 1 / (1 + np.exp(-(x[~known] @ w[:-1] + w[-1])))))
    got = {r.user_id: r.p_male for r in user_gender_inference(spark, odd).collect()}
    assert got.keys() == want.keys() and len(got) > 50
    assert max(abs(got[u] - want[u]) for u in want) < 1e-5


def test_passes_do_not_grow_with_the_users(spark, monkeypatch):
    draw = np.random.default_rng(5)
    weights, passes = draw.normal(size=300), []
    loss = user_models.logistic_loss
    monkeypatch.setattr(user_models, "logistic_loss", lambda *args: passes.append(1) or loss(*args))
    rows = []
    for _ in range(20_000):  # interest 0 is held by nearly everybody, the last ones by a few users
        held = np.unique((300 * draw.random(6) ** 4).astype(int))
        x = draw.normal(0.6, 0.8, len(held))
        rows.append((held.tolist(), x.tolist(), 1.0 if draw.random() < 1 / (1 + np.exp(-x @ weights[held])) else -1.0))
    examples = spark.createDataFrame(rows, "indices array<int>, values array<double>, y double").coalesce(2).cache()
    w = user_models.fit_logistic(examples, 300)
    assert len(passes) <= 40
    x, y = np.zeros((len(rows), 300)), np.array([r[2] for r in rows])
    for i, (held, values, _) in enumerate(rows):
        x[i, held] = values
    assert np.abs(w - solve(x, (y + 1) / 2)).max() < 1e-5


def test_one_gender_or_none(spark):
    vectors = interest_vectors(profiles(spark, [(u, [("x", random.random())]) for u in "abc"]), ["cs_ct"])
    dims = lambda rows: known_genders(spark.createDataFrame(rows, "user_id string, gender string"))
    assert {tuple(r) for r in infer_gender(vectors, dims([("a", "F"), ("b", "m"), ("b", "f"), ("z", "m")])).collect()} == {("b", 0.0), ("c", 0.0)}
    assert {tuple(r) for r in infer_gender(vectors, dims([("a", "M"), ("a", None), ("b", "unknown")])).collect()} == {("b", 1.0), ("c", 1.0)}
    assert infer_gender(vectors, dims([("z", "m")])).count() == 0
