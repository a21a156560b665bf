from decimal import Decimal

import pytest

from audiencelab.plans import ads as A
from tests.oracle import assert_matches_sql

CASES = [
    (A.ad_creative_report, A.AD_CREATIVE_REPORT_SQL),
    (A.ad_creative_report_backfill, A.AD_CREATIVE_REPORT_BACKFILL_SQL),
    (A.ad_billing_flatten, A.AD_BILLING_FLATTEN_SQL),
    (A.ad_ten_minute_spend, A.AD_TEN_MINUTE_SPEND_SQL),
    (A.creative_daily_summary, A.CREATIVE_DAILY_SUMMARY_SQL),
    (A.ad_late_billing_rows, A.AD_LATE_BILLING_ROWS_SQL),
    (A.creative_composite_key, A.CREATIVE_COMPOSITE_KEY_SQL),
    (A.ad_billing_dedup, A.AD_BILLING_DEDUP_SQL),
]

SCHEMA = (
    "request_id string, request struct<platform:string,app_id:string,properties:map<string,string>>, "
    "properties map<string,string>, p_day string"
)


def _row(i, ts, product, platform, app, event, spam, charge, costs):
    req = {"account_id": "a", "plan_id": "p", "idea_id": "i", "material_id": "m", "template": "t", "tp": "1",
           "product_id": product, "event": event}
    if costs:
        req.update(dict(zip(["cost", "cost_b", "cost_r", "cost_i"], costs)))
    props = {"charge_timestamp": str(ts), "is_real_time": "1", "is_charge": charge}
    if spam is not None:
        props["is_spam"] = spam
    return (f"r{i}", (platform, app, req), props, "2015-08-20")


def billing_hand_case(spark):
    # Billing records made up for the test.
    rows = [
        _row(1, 1440032400000, "-1", "IOS", "wifi_key", "view", "0", "0", ["5", "5", "0", "0"]),
        _row(2, 1440032999999, "0", "IOS", "wifi_key", "click", "0", "1", ["10", "6", "3", "1"]),
        _row(3, 1440033000000, "7", "ios", "news", "video_start", "0", "1", None),
        _row(4, 1440033000000, "7", "Android", "news", "click", "1", "1", ["9", "9", "0", "0"]),
        _row(5, 1440033000000, "7", "Android", "news", "click", None, "1", ["9", "9", "0", "0"]),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ad_jobs_match_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, tables), tables, sql)


def test_creative_report_hand_case(spark):
    out = {r.productid: r for r in A.creative_report(billing_hand_case(spark)).collect()}
    assert set(out) == {"0", "7"}
    a, b = out["0"], out["7"]
    assert (a.date, a.hour, a.platform, a.app, a.view, a.click) == ("2015-08-20", "1", 0, "cf_dsp_wifi_key", 1, 1)
    assert (a.cost, a.cost_balance, a.cost_rebate, a.cost_invest) == (Decimal(10), Decimal(6), Decimal(3), Decimal(1))
    assert (b.platform, b.app, b.video_start, b.click) == (2, "news", 1, 0)
    assert (b.cost, b.cost_balance, b.cost_rebate, b.cost_invest) == (None, None, None, None)


def test_ten_minute_spend_hand_case(spark):
    rows = {(r.bucket): (r.clicks, r.cost) for r in A.ten_minute_spend(billing_hand_case(spark)).collect()}
    assert rows == {2400054: (1, Decimal(10)), 2400055: (0, None)}


def test_backfill_restart_skips_stored_days(spark, sf001, tmp_path):
    out = str(tmp_path / "backfill")
    first = A.ad_creative_report_backfill(spark, sf001, out=out)
    n = first.count()
    files_before = {p.name for p in (tmp_path / "backfill").iterdir()}
    again = A.ad_creative_report_backfill(spark, sf001, out=out)
    assert again.count() == n
    assert {p.name for p in (tmp_path / "backfill").iterdir()} == files_before


def test_backfill_rerun_takes_in_late_rows_of_named_days_only(spark, sf001, tmp_path):
    out, tables = str(tmp_path / "backfill"), str(tmp_path / "tables")
    billing = spark.read.parquet(f"{sf001}/ad_billing.parquet")
    billing.where("p_day != '2026-03-03' or hash(request_id) % 2 = 0").write.parquet(f"{tables}/ad_billing.parquet")
    A.ad_creative_report_backfill(spark, tables, out=out)
    billing.where("p_day = '2026-03-03' and hash(request_id) % 2 != 0").write.mode("append").parquet(f"{tables}/ad_billing.parquet")
    stale = sorted(map(repr, A.ad_creative_report_backfill(spark, tables, out=out).collect()))
    full = sorted(map(repr, A.ad_creative_report_backfill(spark, sf001).collect()))
    assert stale != full
    assert sorted(map(repr, A.ad_creative_report_backfill(spark, tables, out=out, rerun=["2026-03-03"]).collect())) == full


def test_report_without_a_day_takes_the_day_before_the_run(spark, sf001):
    asked = A.ad_creative_report(spark, sf001, day="2026-03-05").collect()
    assert asked and sorted(map(repr, A.ad_creative_report(spark, sf001, day=None, as_of="2026-03-06").collect())) == sorted(map(repr, asked))


def test_a_charge_time_beyond_all_dates_has_no_date(spark):
    row = [("r1", (None, None, {}), {"charge_timestamp": "999999999999999999", "is_charge": "1"}, "2026-03-06")]
    billing = spark.createDataFrame(row, "request_id string, request struct<platform:string,app_id:string,properties:map<string,string>>, properties map<string,string>, p_day string")
    for tz in ("UTC", "Asia/Shanghai"):
        assert [(r.charge_date, r["rows"]) for r in A.late_rows(billing, tz).collect()] == [(None, 1)]


def test_hourly_ctr_matches_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = f"{data_root}/{folder}"
        assert_matches_sql(A.creative_hourly_ctr(spark, tables), tables, A.CREATIVE_HOURLY_CTR_SQL)


def test_funnel_rates_match_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = f"{data_root}/{folder}"
        assert_matches_sql(A.creative_funnel_rates(spark, tables), tables, A.CREATIVE_FUNNEL_RATES_SQL)
