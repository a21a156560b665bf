import pytest
from pyspark.sql import functions as F

from audiencelab.plans import segments as S
from tests.oracle import assert_matches_sql

CASES = [
    (S.segment_interest_profile, S.SEGMENT_INTEREST_PROFILE_SQL),
    (S.segment_demographics, S.SEGMENT_DEMOGRAPHICS_SQL),
    (S.segment_device_tier, S.SEGMENT_DEVICE_TIER_SQL),
    (S.segment_sizes, S.SEGMENT_SIZES_SQL),
    (S.top_dimension_values, S.TOP_DIMENSION_VALUES_SQL),
    (S.top_segment_interests, S.TOP_SEGMENT_INTERESTS_SQL),
    (S.segment_lookalike_users, S.SEGMENT_LOOKALIKE_USERS_SQL),
    (S.user_dim_attribute_rows, S.USER_DIM_ATTRIBUTE_ROWS_SQL),
    (S.interest_popularity, S.INTEREST_POPULARITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segment_jobs_match_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, tables), tables, sql)


def _hand_tables(spark):
    segments = spark.createDataFrame(
        [("A", "u1"), ("A", "u2"), ("A", "u2"), ("A", "u3"), ("A", None), ("B", "u1"), ("B", "u4")],
        "segment string, userid string",
    )
    bag = "array<struct<facet:string,interest:string,mean:double>>"
    profiles = spark.createDataFrame(
        [
            ("u1", "2015-08-20", "full", [("cs_ct", "sport", 0.5), ("cs_ct", "tech", 0.25), ("cs_keyword", "nba", 1.0), ("other", "x", 9.0)],
             ["demo:dlevel_high", "demo:dlevel_high", "geo:north"]),
            ("u2", "2015-08-20", "full", [("cs_ct", "sport", 0.25), ("cs_fromid", "c1", 0.5), ("cs_keyword", "phone", 0.5)], ["demo:dlevel_low"]),
            ("u4", "2015-08-20", "full", [], None),
            ("u3", "2015-08-20", "incr", [("cs_ct", "sport", 8.0)], None),
            ("u1", "2015-08-19", "full", [("cs_ct", "sport", 8.0)], None),
        ],
        f"user_id string, p_day string, p_type string, user_headfea_off {bag}, dims array<string>",
    )
    day = profiles.where("p_day = '2015-08-20' AND p_type = 'full'")
    return segments, day


def test_interest_profile_hand_case(spark):
    segments, day = _hand_tables(spark)
    out = S.sort_profile(S.interest_profile(segments, S.trimmed_bags(day)))
    rows = [(r.segment, r.facet, r.interest, r.mean, r.pos, r["count"]) for r in out.collect()]
    assert rows == [
        ("A", "cs_ct", "sport", 0.25, 1.0, 4.0),
        ("A", "cs_ct", "tech", 0.0625, 0.25, 4.0),
        ("A", "cs_fromid", "c1", 0.25, 1.0, 4.0),
        ("A", "cs_keyword", "nba", 0.25, 1.0, 4.0),
        ("A", "cs_keyword", "phone", 0.25, 1.0, 4.0),
        ("B", "cs_ct", "sport", 0.25, 0.5, 2.0),
        ("B", "cs_ct", "tech", 0.125, 0.25, 2.0),
        ("B", "cs_keyword", "nba", 0.5, 1.0, 2.0),
    ]
    assert all(r.var == 0.0 for r in out.collect())


def test_segment_predicate_filters_after_sizing(spark):
    segments, day = _hand_tables(spark)
    out = S.interest_profile(segments, S.trimmed_bags(day), segment_pred=F.col("count") > 3)
    assert {r.segment for r in out.collect()} == {"A"}
    assert {r["count"] for r in out.collect()} == {4.0}


def test_demographics_counts_differing_rows_twice(spark):
    segments, _ = _hand_tables(spark)
    dims = spark.createDataFrame(
        [("u1", "X", "N", "m"), ("u2", "X", None, "f"), ("u2", "Y", None, "f"), ("u4", None, None, None)],
        "user_id string, city string, region string, gender string",
    )
    out = S.demographics(segments, dims, ["city", "region", "gender"])
    got = {(r.segment, r.type, r.detail, r.cnt) for r in out.collect()}
    assert got == {
        ("A", "city", "X", 2), ("A", "city", "Y", 1), ("A", "region", "N", 1), ("A", "gender", "m", 1), ("A", "gender", "f", 2),
        ("B", "city", "X", 1), ("B", "region", "N", 1), ("B", "gender", "m", 1),
    }


def test_device_tier_hand_case(spark):
    segments, day = _hand_tables(spark)
    got = {(r.segment, r.type, r.detail, r.cnt) for r in S.device_tier(segments, day).collect()}
    assert got == {("A", "dlevel", "demo:dlevel_high", 1), ("A", "dlevel", "demo:dlevel_low", 1), ("B", "dlevel", "demo:dlevel_high", 1)}


def test_profile_law_mean_times_count_is_pos(spark, sf001):
    for r in S.segment_interest_profile(spark, sf001).collect():
        if r.pos is not None:
            assert abs(r.mean * r["count"] - r.pos) < 1e-9


def test_profile_output_is_totally_ordered(spark, sf001):
    rows = S.segment_interest_profile(spark, sf001).collect()
    keys = [((r.segment is not None, r.segment or ""), r.facet or "", -(r.mean if r.mean is not None else float("-inf")), r.interest or "") for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_segment_users_within_bound(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    exact = {r.segment: r.distinct_users for r in S.segment_sizes(spark, tables).collect()}
    for r in S.approx_segment_distinct_users(spark, tables).collect():
        e = exact[r.segment]
        assert abs(r.approx_users - e) <= max(1, 0.05 * e)


def test_approx_interest_popularity_within_bound(spark, sf001):
    exact = {(r.facet, r.interest): r.users for r in S.interest_popularity(spark, sf001).collect()}
    approx = {(r.facet, r.interest): r.approx_users for r in S.approx_interest_popularity(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        assert abs(approx[k] - e) <= max(1, 0.05 * e)


def test_trimmed_table_round_trip(spark, sf001):
    stored = S.profile_trim_facets(spark, sf001)
    fresh = S.trimmed_bags(spark.read.parquet(f"{sf001}/user_profiles.parquet").where("p_day='2026-03-07' AND p_type='full'"))
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, fresh.collect()), key=repr)


def test_interest_lift_matches_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = f"{data_root}/{folder}"
        assert_matches_sql(S.segment_interest_lift(spark, tables), tables, S.SEGMENT_INTEREST_LIFT_SQL)


def test_sketches_merged_from_batches_equal_one_pass(spark, sf001):
    from audiencelab.operators.sketches import estimates, merge_sketch_tables, sketch_table

    m = spark.read.parquet(f"{sf001}/segment_members.parquet")
    one = {r.segment: r.approx for r in estimates(sketch_table(m, ["segment"], "userid"), ["segment"]).collect()}
    a, b = m.randomSplit([0.5, 0.5], seed=7)
    parts = [sketch_table(x, ["segment"], "userid") for x in (a, b)]
    merged = {r.segment: r.approx for r in estimates(merge_sketch_tables(parts, ["segment"]), ["segment"]).collect()}
    assert merged == one


def test_reports_read_the_stored_trimmed_table(spark, sf001, tmp_path):
    from audiencelab.plans import audiences as A

    path = str(tmp_path / "trimmed")
    S.profile_trim_facets(spark, sf001, out=path)
    a = S.segment_interest_profile(spark, sf001).collect()
    b = S.segment_interest_profile(spark, sf001, trimmed=path).collect()
    assert a == b
    c = A.keyword_audience_interest_profile(spark, sf001).collect()
    d = A.keyword_audience_interest_profile(spark, sf001, trimmed=path).collect()
    assert sorted(map(repr, c)) == sorted(map(repr, d))
