"""Physical plan properties the jobs rely on for scale."""

import re

import pytest

from audiencelab.plans import ads, audiences, logs, segments, sessions, taxonomy


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_scan_prunes_nested_fields_and_pushes_snapshot_filter(spark, sf001):
    plan = plan_text(segments.segment_interest_profile(spark, sf001))
    assert "EqualTo(p_day,2026-03-07)" in plan and "EqualTo(p_type,full)" in plan
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*)", plan)
    profile_schema = [s for s in schemas if "user_headfea_off" in s][0]
    assert "user_headfea_off:array<struct<facet:string,interest:string,mean:double>>" in profile_schema
    assert "variance" not in profile_schema and "demo" not in profile_schema


def test_ad_report_reads_one_day(spark, sf001):
    plan = plan_text(ads.creative_report(spark.read.parquet(f"{sf001}/ad_billing.parquet").where("p_day = '2026-03-06'")))
    assert "EqualTo(p_day,2026-03-06)" in plan


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF")

NATIVE_JOBS = [
    segments.segment_interest_profile, segments.segment_demographics, segments.segment_device_tier,
    segments.top_dimension_values, segments.interest_popularity, audiences.keyword_audience_sizes,
    audiences.audience_intersection_members, ads.creative_daily_summary, ads.ad_ten_minute_spend,
    logs.billing_log_hourly_volume, logs.feature_log_extract, logs.select_named_features,
    sessions.user_session_position, sessions.user_session_summary, taxonomy.term_category_scores,
]


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=[j.__name__ for j in NATIVE_JOBS])
def test_jobs_run_without_python_operators(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_sequences_rank_rows_only_within_a_range_partition(spark, sf001):
    plan = plan_text(sessions.user_session_position(spark, sf001))
    windows = re.findall(r"Window \[[^\n]*?\], \[([^\]]*)\], \[([^\]]*)\]", plan)
    row_windows = [(part, order) for part, order in windows if "event_id" in order]
    assert row_windows
    for part, _ in row_windows:
        assert "userid" in part and "_part" in part
