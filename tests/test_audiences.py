import pytest

from audiencelab.plans import audiences as A
from tests.oracle import assert_matches_sql

CASES = [
    (A.channel_id_lookup, A.CHANNEL_ID_LOOKUP_SQL),
    (A.keyword_audience, A.KEYWORD_AUDIENCE_SQL),
    (A.keyword_audience_sizes, A.KEYWORD_AUDIENCE_SIZES_SQL),
    (A.keyword_audience_overlap_report, A.KEYWORD_AUDIENCE_OVERLAP_REPORT_SQL),
    (A.audience_union_members, A.AUDIENCE_UNION_MEMBERS_SQL),
    (A.audience_intersection_members, A.AUDIENCE_INTERSECTION_MEMBERS_SQL),
    (A.audience_difference_members, A.AUDIENCE_DIFFERENCE_MEMBERS_SQL),
    (A.segment_keyword_overlap, A.SEGMENT_KEYWORD_OVERLAP_SQL),
    (A.interest_users_scored, A.INTEREST_USERS_SCORED_SQL),
    (A.interest_users, A.INTEREST_USERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audience_jobs_match_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, tables), tables, sql)


def _hand(spark):
    bag = "array<struct<facet:string,interest:string,mean:double>>"
    profiles = spark.createDataFrame(
        [
            ("u1", [("cs_ct", "sport", 0.5), ("cs_keyword", "nba", 1.0)]),
            ("u2", [("cs_fromid", "c1", 0.5), ("cs_keyword", "phone", 0.5)]),
            ("u3", [("cs_keyword", "NBA", 0.5), ("cs_fromid", "c2", 0.5)]),
        ],
        f"user_id string, user_headfea_off {bag}",
    )
    channel_dict = spark.createDataFrame([("nba", "c1"), ("nba", "c2"), ("nba", None)], "channel_name string, from_id string")
    return profiles, channel_dict


def test_keyword_audience_hand_case(spark):
    profiles, channel_dict = _hand(spark)
    kws = spark.createDataFrame([("nba",), ("phone",), ("golf",)], "keyword string")
    aud = A.audience_members(kws, channel_dict, profiles)
    assert sorted(map(tuple, aud.collect())) == [("nba", "u1"), ("nba", "u2"), ("phone", "u2")]
    sizes = dict(map(tuple, A.audience_sizes(kws, aud).collect()))
    assert sizes == {"nba": 2, "phone": 1, "golf": 0}


def test_overlap_hand_case(spark):
    profiles, channel_dict = _hand(spark)
    left = spark.createDataFrame([("nba",)], "keyword string")
    right = spark.createDataFrame([("phone",), ("golf",), ("nba",)], "keyword string")
    la = A.audience_members(left, channel_dict, profiles)
    ra = A.audience_members(right, channel_dict, profiles)
    rows = {(r.right_keyword): (r.union_size, r.intersection_size, r.difference_size) for r in A.overlap_sizes(la, ra, left, right).collect()}
    assert rows == {"phone": (2, 1, 1), "golf": (2, 0, 2), "nba": (2, 2, 0)}
    assert A.difference_members(la, ra, right).where("right_keyword = 'nba'").count() == 0
    jac = {r.right_keyword: r.jaccard for r in A.approx_overlap(la.unionByName(ra), left, right).collect()}
    assert jac == {"phone": 0.5, "golf": 0.0, "nba": 1.0}


def test_overlap_laws(spark, sf001):
    for r in A.keyword_audience_overlap_report(spark, sf001).collect():
        assert r.union_size + r.intersection_size == r.left_size + r.right_size
        assert r.difference_size == r.left_size - r.intersection_size


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_sizes_within_bound(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    exact = {(r.list_name, r.keyword): r.size for r in A.keyword_audience_sizes(spark, tables).collect()}
    approx = {(r.list_name, r.keyword): r.approx_size for r in A.approx_keyword_audience_sizes(spark, tables).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        assert (approx[k] == 0) == (e == 0)
        assert abs(approx[k] - e) <= max(1, 0.05 * e)


def test_approx_jaccard_close_to_exact(spark, sf001):
    exact = {}
    for r in A.keyword_audience_overlap_report(spark, sf001).collect():
        exact[(r.left_keyword, r.right_keyword)] = r.intersection_size / r.union_size if r.union_size else 0.0
    for r in A.approx_audience_overlap(spark, sf001).collect():
        assert abs(r.jaccard - exact[(r.left_keyword, r.right_keyword)]) <= 0.05


def test_segment_keyword_overlap_keeps_segments_without_user_ids(spark, tmp_path, sf001):
    folder = tmp_path / "tables"
    for name in ("channel_dict", "term_lists", "user_profiles"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(str(folder / f"{name}.parquet"))
    extra = spark.createDataFrame([("only_nulls", None), ("only_nulls", None)], "segment string, userid string")
    base = spark.read.parquet(f"{sf001}/segment_members.parquet")
    base.unionByName(extra).coalesce(1).write.parquet(str(folder / "segment_members.parquet"))
    rows = [r for r in A.segment_keyword_overlap(spark, str(folder)).collect() if r.segment == "only_nulls"]
    assert rows and all(r.members == 0 and r.overlap == 0 for r in rows)


def test_interest_allow_list_hand_case(spark):
    bag = "array<struct<facet:string,interest:string,mean:double>>"
    profiles = spark.createDataFrame(
        [("u1", [("cs_ct", "sport", 0.5), ("cs_ct", "tech", 0.25), ("cs_keyword", "nba", 1.0)]),
         ("u2", [("cs_ct", "sport", 0.25), ("cs_ct", None, 0.5)])],
        f"user_id string, user_headfea_off {bag}",
    )

    def run(*terms):
        allowed = A.interest_allow_list(spark.createDataFrame([(t,) for t in terms], "term string"))
        return sorted(map(tuple, A.interest_users_of(profiles, "cs_ct", allowed).collect()), key=repr)

    assert run("sport,") == [("sport", "u1", 0.5), ("sport", "u2", 0.25)]
    assert run("") == sorted([("sport", "u1", 0.5), ("tech", "u1", 0.25), ("sport", "u2", 0.25), (None, "u2", 0.5)], key=repr)
    assert run(" sport") == []
    assert run("tech", "sport,x") == sorted([("sport", "u1", 0.5), ("tech", "u1", 0.25), ("sport", "u2", 0.25)], key=repr)


def test_interest_allow_list_as_text(spark):
    bag = "array<struct<facet:string,interest:string,mean:double>>"
    profiles = spark.createDataFrame(
        [("u1", [("cs_ct", "sport", 0.5), ("cs_ct", "tech", 0.25)]), ("u2", [("cs_ct", None, 0.5)])],
        f"user_id string, user_headfea_off {bag}",
    )
    assert sorted(map(tuple, A.interest_users_of(profiles, "cs_ct", "sport,").collect())) == [("sport", "u1", 0.5)]
    assert len(A.interest_users_of(profiles, "cs_ct", "").collect()) == 3
    assert A.interest_users_of(profiles, "cs_ct", " sport").collect() == []


def test_related_keywords_match_sql(spark, sf001):
    assert_matches_sql(A.related_keywords(spark, sf001), sf001, A.RELATED_KEYWORDS_SQL)


def test_keyword_lifts_hand_case(spark):
    # Made-up profiles: 6 of 12 users hold both a and b; x has too few users.
    bag = "array<struct<facet:string,interest:string,mean:double>>"
    rows = [(f"u{i}", [("cs_keyword", k, None) for k in (["a", "b", "a"] if i < 6 else ["c"] if i < 11 else ["x", None])]) for i in range(12)]
    got = A.keyword_lifts(spark.createDataFrame(rows, f"user_id string, user_headfea_off {bag}"))
    assert sorted(map(tuple, got.collect())) == [("a", "b", 6, 2.0), ("b", "a", 6, 2.0)]


def test_segment_overlap_close_to_exact(spark, sf001):
    users = {}
    for r in spark.read.parquet(f"{sf001}/segment_members.parquet").where("segment is not null").collect():
        users.setdefault(r.segment, set()).update({r.userid} - {None})
    got = {(r.segment_a, r.segment_b): r.jaccard for r in A.approx_segment_overlap(spark, sf001).collect()}
    assert set(got) == {(a, b) for a in users for b in users if a < b}
    assert all(abs(j - len(users[a] & users[b]) / max(1, len(users[a] | users[b]))) <= 0.05 for (a, b), j in got.items())
