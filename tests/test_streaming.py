"""Streaming jobs against their batch versions, over several micro-batches and a restart."""

import os

import pytest
from pyspark.sql import functions as F

from audiencelab.plans import ads as A
from audiencelab.plans import logs as LG
from audiencelab.plans import sessions as PS
from audiencelab.streaming import ads as SA
from audiencelab.streaming import logs as SL
from audiencelab.streaming import runner
from audiencelab.streaming import sessions as SS
from tests.oracle import assert_matches_sql


def rows(df):
    return sorted(map(repr, df.collect()))


def split_table(spark, tables, name, folder, parts, order):
    """Write a table as ``parts`` files in ``folder`` (rows spread by ``order``), return the file names."""
    df = spark.read.parquet(f"{tables}/{name}.parquet")
    df = df.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts)))
    names = []
    for p in range(parts):
        target = f"{folder}/stage-{p}"
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(target)
        names.append(target)
    return names


def land(stage, landing, i):
    os.makedirs(landing, exist_ok=True)
    for f in os.listdir(stage):
        if f.endswith(".parquet"):
            os.link(os.path.join(stage, f), os.path.join(landing, f"{i}-{f}"))


@pytest.fixture()
def staged(spark, sf001, tmp_path):
    def make(name, order, parts=3):
        stages = split_table(spark, sf001, name, str(tmp_path / "stages" / name), parts, order)
        return stages, str(tmp_path / "landing" / name)
    return make


def run_in_two_goes(job, spark, sf001, stages, landing, out):
    land(stages[0], landing, 0)
    job(spark, sf001, out=out, files_per_trigger=1, source=landing)
    for i, st in enumerate(stages[1:], start=1):
        land(st, landing, i)
    return job(spark, sf001, out=out, files_per_trigger=1, source=landing)


def test_ten_minute_stream_resumes_without_loss_or_repeats(spark, sf001, staged, tmp_path):
    stages, landing = staged("billing_log_lines", "log_offset")
    got = run_in_two_goes(SL.stream_ten_minute_bucket, spark, sf001, stages, landing, str(tmp_path / "out"))
    assert rows(got) == rows(LG.billing_log_ten_minute(spark, sf001))


def test_bucket_counts_stream_over_batches(spark, sf001, staged, tmp_path):
    stages, landing = staged("billing_log_lines", "line")
    got = run_in_two_goes(SL.stream_billing_ten_minute_counts, spark, sf001, stages, landing, str(tmp_path / "out"))
    tagged = LG.tag_billing_log(spark.read.parquet(f"{sf001}/billing_log_lines.parquet")).where("ten_minute IS NOT NULL")
    want = tagged.groupBy("ten_minute").agg(F.count(F.lit(1)).alias("lines")).select(
        "ten_minute", (F.col("ten_minute") * 600000).alias("bucket_start_ms"), "lines")
    assert rows(got) == rows(want)


def test_feature_stream_matches_batch(spark, sf001, staged, tmp_path):
    stages, landing = staged("event_lines", "log_offset")
    got = run_in_two_goes(SL.stream_feature_log_extract, spark, sf001, stages, landing, str(tmp_path / "out"))
    assert rows(got) == rows(LG.feature_log_extract(spark, sf001))


def test_ad_report_stream_matches_batch_over_all_days(spark, sf001, staged, tmp_path):
    stages, landing = staged("ad_billing", "request_id")
    got = run_in_two_goes(SA.stream_ad_creative_report, spark, sf001, stages, landing, str(tmp_path / "out"))
    want = A.creative_report(spark.read.parquet(f"{sf001}/ad_billing.parquet"))
    assert rows(got) == rows(want)


def test_session_stream_with_out_of_order_batches(spark, sf001, staged, tmp_path):
    stages, landing = staged("training_events", "event_id")
    got = run_in_two_goes(SS.stream_user_sessions, spark, sf001, stages, landing, str(tmp_path / "out"))
    assert rows(got) == rows(PS.user_session_summary(spark, sf001))


def test_states_are_far_fewer_than_users(spark):
    users = spark.range(50_000).select(F.col("id").cast("string").alias("userid"))
    assert runner.by_user_group(users).count().count() <= 16_384


def test_users_who_share_a_state_keep_their_own_sessions(spark, sf001, staged, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "USER_GROUPS", 3)
    stages, landing = staged("training_events", "event_id")
    got = run_in_two_goes(SS.stream_user_sessions, spark, sf001, stages, landing, str(tmp_path / "out"))
    assert rows(got) == rows(PS.user_session_summary(spark, sf001))


def test_streams_equal_batch_on_odd_tables(spark, odd, tmp_path):
    assert rows(SL.stream_ten_minute_bucket(spark, odd, out=str(tmp_path / "a"))) == rows(LG.billing_log_ten_minute(spark, odd))
    assert rows(SL.stream_feature_log_extract(spark, odd, out=str(tmp_path / "b"))) == rows(LG.feature_log_extract(spark, odd))
    want = A.creative_report(spark.read.parquet(f"{odd}/ad_billing.parquet"))
    assert rows(SA.stream_ad_creative_report(spark, odd, out=str(tmp_path / "c"))) == rows(want)
    assert rows(SS.stream_user_sessions(spark, odd, out=str(tmp_path / "d"))) == rows(PS.user_session_summary(spark, odd))


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path):
    from audiencelab.streaming.logs import stream_billing_ten_minute_counts, stream_ten_minute_bucket

    lines = spark.read.parquet(f"{sf001}/billing_log_lines.parquet")
    lines.repartition(5).write.parquet(str(tmp_path / "billing_log_lines.parquet"))
    for job in (stream_ten_minute_bucket, stream_billing_ten_minute_counts):
        one, many = (sorted(map(repr, job(spark, t).collect())) for t in (sf001, str(tmp_path)))
        assert one and one == many


def test_running_counts_are_empty_before_anything_arrives(spark, sf001, tmp_path):
    from audiencelab.streaming.logs import stream_billing_ten_minute_counts

    (tmp_path / "landing").mkdir()
    assert stream_billing_ten_minute_counts(spark, sf001, source=str(tmp_path / "landing")).collect() == []


def test_account_spend_counts_copies_once_over_restarts(spark, sf001, staged, tmp_path):
    stages, landing = staged("ad_billing", "p_day")
    out = str(tmp_path / "out")
    assert_matches_sql(run_in_two_goes(SA.stream_account_spend, spark, sf001, stages, landing, out), sf001, A.STREAM_ACCOUNT_SPEND_SQL)
    for i, stage in enumerate(stages):  # the whole table arrives once more
        land(stage, landing, f"again-{i}")
    assert_matches_sql(SA.stream_account_spend(spark, sf001, out=out, source=landing), sf001, A.STREAM_ACCOUNT_SPEND_SQL)
