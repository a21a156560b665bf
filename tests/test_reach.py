"""Campaign reach: exact for small audiences, within its bound for sampled ones."""

from collections import defaultdict

import pytest

from audiencelab.plans import audiences
from audiencelab.plans.reach import approx_campaign_reach, audience_samples, campaign_reach, merge_samples


def exact_reach(audience, segments, left, right):
    return {(a, b, s): (len((audience[a] | audience[b]) - users), len((audience[a] & audience[b]) - users))
            for a in left for b in right for s, users in segments.items()}


def found(df):
    return {(r.left_keyword, r.right_keyword, r.segment): (r.reach_any, r.reach_both) for r in df.collect()}


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_small_audiences_are_counted_exactly(spark, data_root, size):
    tables = f"{data_root}/{size}"
    audience, lists = defaultdict(set), {}
    for name in (audiences.LEFT_LIST, audiences.RIGHT_LIST):
        lists[name] = {r.term for r in spark.read.parquet(f"{tables}/term_lists.parquet").where(f"list_name = '{name}'").collect()}
        for r in audiences.keyword_audience(spark, tables, list_name=name).collect():
            audience[r.keyword].add(r.user_id)
    segments = defaultdict(set)
    for r in spark.read.parquet(f"{tables}/segment_members.parquet").where("segment is not null").collect():
        segments[r.segment].add(r.userid)
    assert found(approx_campaign_reach(spark, tables)) == exact_reach(audience, segments, lists[audiences.LEFT_LIST], lists[audiences.RIGHT_LIST])


def test_sampled_audiences_stay_within_the_bound(spark, tmp_path):
    # Made-up users: "all" and "half" overlap, "few" is tiny, and the segment "most" leaves hardly anyone.
    audience = {"all": set(range(60_000)), "half": set(range(30_000, 90_000)), "few": set(range(59_990, 60_020)), "none": set()}
    segments = {"most": set(range(89_000)), "": set(range(0, 90_000, 2)), "nobody": set()}
    rows = spark.createDataFrame([(k, str(u)) for k, users in audience.items() for u in users], "keyword string, user_id string")
    members = spark.createDataFrame([(s, str(u)) for s, users in segments.items() for u in users] + [("nobody", None), (None, "1")], "segment string, userid string")
    left, right = (spark.createDataFrame([(k,) for k in names], "keyword string") for names in (["all", "few", "none"], ["half", "few", "none"]))
    exact = exact_reach(audience, segments, ["all", "few", "none"], ["half", "few", "none"])
    for b in range(3):
        audience_samples(rows.where(f"user_id % 3 = {b}"), 4_096).write.parquet(str(tmp_path / str(b)))
    batches = [spark.read.parquet(str(tmp_path / str(b))) for b in range(3)]
    for samples in (audience_samples(rows.union(rows), 4_096), merge_samples(batches, 4_096)):
        assert samples.where("keyword = 'all'").count() < 10_000
        got = found(campaign_reach(samples, members, left, right))
        assert got.keys() == exact.keys()
        for (a, b, s), (either, both) in got.items():
            bound = 0.05 * len(audience[a] | audience[b])
            assert 0 <= both <= either and abs(either - exact[a, b, s][0]) <= bound and abs(both - exact[a, b, s][1]) <= bound
