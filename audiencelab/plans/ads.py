"""Ad delivery and spend reports over billing records.

The creative report is one scan, a filter on the flags, a projection of the
recoded keys and measures, and one two-phase hash aggregate on the eleven
keys: partial sums are taken in each task before the shuffle, so a hot
account moves only one partial row per task and key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from audiencelab.functions import ads as AF
from audiencelab.functions.time import epoch_ms_date, lagged_day, ten_minute_bucket
from audiencelab.plans.run_days import BILLING_DAY
from audiencelab.session import run_folder
from audiencelab.sources import sinks
from audiencelab.sources import tables as T

REPORT_SCHEMA = (
    "accountid string, productid string, planid string, ideaid string, materialid string, date string, hour string, "
    "platform int, app string, templateid string, showtype string, view bigint, click bigint, download_start bigint, "
    "download_success bigint, video_start bigint, video_finish bigint, cost decimal(18,4), cost_balance decimal(18,4), "
    "cost_rebate decimal(18,4), cost_invest decimal(18,4)"
)
REPORT_COLUMNS = [f.split(" ")[0] for f in REPORT_SCHEMA.split(", ")]


# --------------------------------------------------------------------------
# operators


def creative_report(billing: DataFrame, tz: str = "UTC", extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Hourly counts and charged spend per creative over valid records."""
    costs = [AF.charged_cost(key).alias(key) for _, key in AF.COST_SUMS]
    flat = AF.valid_billing(billing).select(*extra_keys, *AF.recoded_keys(tz), AF.req("event").alias("event"), *costs)
    return flat.groupBy(*extra_keys, *AF.REPORT_KEYS).agg(*AF.report_measures()).select(*extra_keys, *REPORT_COLUMNS)


def ten_minute_spend(billing: DataFrame) -> DataFrame:
    """Clicks and charged cost per account, idea and ten-minute bucket of charge time."""
    rows = AF.valid_billing(billing).select(
        AF.req("account_id").alias("accountid"),
        AF.req("idea_id").alias("ideaid"),
        ten_minute_bucket(AF.charge_ms()).alias("bucket"),
        AF.req("event").alias("event"),
        AF.is_charged().alias("charged"),
        AF.req("cost").try_cast(AF.MONEY).alias("cost"),
    ).where(F.col("bucket").isNotNull())
    agg = rows.groupBy("accountid", "ideaid", "bucket").agg(
        F.count_if(F.col("event") == "click").alias("clicks"),
        F.count_if(F.col("charged")).alias("charged_rows"),
        F.sum(F.when(F.col("charged"), F.col("cost"))).alias("charged_cost"),
    )
    cost = F.when(F.col("charged_rows") == 0, F.lit(0).cast(AF.MONEY)).otherwise(F.col("charged_cost")).cast(AF.MONEY)
    return agg.select("accountid", "ideaid", "bucket", "clicks", cost.alias("cost"))


def daily_summary(billing: DataFrame, tz: str = "UTC") -> DataFrame:
    """Views, clicks and charged cost per account, idea and charge date.

    Equal to summing the hourly creative report over every other key (all
    three measures are sums), so it aggregates the records directly.
    """
    flat = AF.valid_billing(billing).select(*AF.recoded_keys(tz), AF.req("event").alias("event"), AF.charged_cost("cost").alias("cost"))
    return flat.groupBy("accountid", "ideaid", "date").agg(
        F.count_if(F.col("event") == "view").alias("view"),
        F.count_if(F.col("event") == "click").alias("click"),
        F.sum("cost").cast(AF.MONEY).alias("cost"),
    )


def hourly_ctr(billing: DataFrame, tz: str = "UTC") -> DataFrame:
    """Views, clicks and click-through rate per account, idea, charge date and hour.

    ``ctr`` is clicks per view, null for an hour without views.
    """
    flat = AF.valid_billing(billing).select(*AF.recoded_keys(tz), AF.req("event").alias("event"))
    agg = flat.groupBy("accountid", "ideaid", "date", "hour").agg(
        F.count_if(F.col("event") == "view").alias("views"),
        F.count_if(F.col("event") == "click").alias("clicks"),
    )
    return agg.withColumn("ctr", F.try_divide(F.col("clicks").cast("double"), F.col("views").cast("double")))


def funnel_rates(billing: DataFrame, tz: str = "UTC") -> DataFrame:
    """Download and video completion per account, idea and charge date over valid records.

    ``download_rate`` is download successes per download start and
    ``video_rate`` video finishes per video start, null without starts.
    """
    flat = AF.valid_billing(billing).select(*AF.recoded_keys(tz), AF.req("event").alias("event"))
    agg = flat.groupBy("accountid", "ideaid", "date").agg(
        F.count_if(F.col("event") == "app_start_download").alias("download_start"),
        F.count_if(F.col("event") == "app_download_success").alias("download_success"),
        F.count_if(F.col("event") == "video_start").alias("video_start"),
        F.count_if(F.col("event") == "video_finish").alias("video_finish"),
    )
    def rate(num: str, den: str):
        return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))

    return agg.select(
        "*", rate("download_success", "download_start").alias("download_rate"),
        rate("video_finish", "video_start").alias("video_rate"),
    )


def late_rows(billing: DataFrame, tz: str = "UTC") -> DataFrame:
    """Rows per (p_day, charge_date) where the charge date is missing or differs from the partition day."""
    rows = billing.select("p_day", epoch_ms_date(AF.charge_ms(), tz).alias("charge_date"), AF.is_charged().alias("charged"))
    late = rows.where(F.col("charge_date").isNull() | (F.col("charge_date") != F.col("p_day")))
    return late.groupBy("p_day", "charge_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("charged")).alias("charged_rows")
    )


def dedup_billing(billing: DataFrame) -> DataFrame:
    """One row per request id (copies are identical) with the number of replays.

    Copies share their day, so grouping by (p_day, request_id) is the same
    grouping and keeps the day next to each row for the partitioned write.
    Records are shuffled before the grouping, so their maps are sorted once and
    not again on the other side of the shuffle.
    """
    return billing.repartition("p_day", "request_id").groupBy("p_day", "request_id").agg(
        F.first("request").alias("request"),
        F.first("properties").alias("properties"),
        (F.count(F.lit(1)) - 1).alias("replays"),
    ).select("request_id", "request", "properties", "p_day", "replays")


# --------------------------------------------------------------------------
# jobs


def _billing(spark: SparkSession, tables: str) -> DataFrame:
    return T.read_table(spark, tables, T.AD_BILLING)


def ad_creative_report(spark: SparkSession, tables: str, day: str | None = BILLING_DAY, tz: str = "UTC",
                       out: str | None = None, as_of: str | None = None) -> DataFrame:
    """Hourly creative report of one billing day, stored as headerless TSV and read back.

    With ``day=None`` the day before the run date ``as_of`` (default: today) is reported.
    """
    day = day or lagged_day(as_of, 1)
    path = out or run_folder(spark, "ad_creative_report")
    billing = T.scan_snapshot(spark, tables, T.AD_BILLING, day)
    sinks.sink_tsv(creative_report(billing, tz), path)
    return sinks.scan_tsv(spark, path, REPORT_SCHEMA)


def ad_billing_flatten(spark: SparkSession, tables: str, day: str = BILLING_DAY, tz: str = "UTC") -> DataFrame:
    """Valid records of one billing day as flat typed rows."""
    billing = T.scan_snapshot(spark, tables, T.AD_BILLING, day)
    return AF.flatten_ad_properties(AF.valid_billing(billing), tz)


def ad_ten_minute_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks and charged cost per account, idea and ten-minute bucket, over all days."""
    return ten_minute_spend(_billing(spark, tables))


def creative_daily_summary(spark: SparkSession, tables: str, tz: str = "UTC") -> DataFrame:
    """Daily views, clicks and charged cost per account and idea, over all days."""
    return daily_summary(_billing(spark, tables), tz)


def creative_hourly_ctr(spark: SparkSession, tables: str, tz: str = "UTC") -> DataFrame:
    """Click-through rate per account, idea and charge hour over all billing days."""
    return hourly_ctr(_billing(spark, tables), tz).select("accountid", "ideaid", "date", "hour", "views", "clicks", "ctr")


def creative_funnel_rates(spark: SparkSession, tables: str, tz: str = "UTC") -> DataFrame:
    """Download and video completion rates per account, idea and charge date over all billing days."""
    return funnel_rates(_billing(spark, tables), tz)


def ad_late_billing_rows(spark: SparkSession, tables: str, tz: str = "UTC") -> DataFrame:
    """Audit of records whose charge date is missing or differs from their partition day."""
    return late_rows(_billing(spark, tables), tz)


def creative_composite_key(spark: SparkSession, tables: str) -> DataFrame:
    """One glued creative key per billing record."""
    return _billing(spark, tables).select("request_id", AF.creative_key().alias("creative_key"))


def ad_billing_dedup(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Billing records with replays removed, stored partitioned by p_day and read back."""
    billing = _billing(spark, tables)
    path = out or run_folder(spark, "ad_billing_dedup")
    dedup_billing(billing).hint("rebalance", "p_day").write.mode("overwrite").partitionBy("p_day").parquet(path)
    schema = StructType([billing.schema["request_id"], billing.schema["request"], billing.schema["properties"]])
    schema = schema.add("replays", LongType()).add("p_day", StringType())
    return spark.read.schema(schema).parquet(path).select("request_id", "request", "properties", "p_day", "replays")


def ad_creative_report_backfill(spark: SparkSession, tables: str, tz: str = "UTC", out: str | None = None,
                                rerun: Sequence[str] = ()) -> DataFrame:
    """Creative report for every billing day, stored one partition per p_day.

    Days already stored under ``out`` are skipped, so a rerun after a stop
    computes only the missing days. Days named in ``rerun`` are computed again,
    which takes in records that came late. The pending days are computed in one job
    and written with dynamic partition overwrite, which replaces exactly the
    partitions being written and leaves the others untouched.
    """
    path = out or run_folder(spark, "ad_creative_report_backfill")
    schema = "p_day string, " + REPORT_SCHEMA
    billing = _billing(spark, tables)
    days = billing.select("p_day").distinct()
    try:
        done = spark.read.schema(schema).parquet(path).where(~F.col("p_day").isin(*rerun)).select("p_day").distinct()
        pending = days.join(done, "p_day", "left_anti")
        billing = billing.join(pending, "p_day", "left_semi")
    except Exception as err:  # no stored day yet
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
    report = creative_report(billing, tz, extra_keys=("p_day",)).hint("rebalance", "p_day")
    report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("p_day").parquet(path)
    return spark.read.schema(schema).parquet(path).select("p_day", *REPORT_COLUMNS)


# --------------------------------------------------------------------------
# SQL statements (DuckDB) for the default parameters.

_FLAT_SQL = """
SELECT request_id, p_day,
  request.properties['account_id'] AS accountid,
  CASE WHEN request.properties['product_id'] IN ('0', '-1') THEN '0' ELSE request.properties['product_id'] END AS productid,
  request.properties['plan_id'] AS planid, request.properties['idea_id'] AS ideaid,
  request.properties['material_id'] AS materialid,
  CAST(CAST(to_timestamp(TRY_CAST(properties['charge_timestamp'] AS BIGINT) / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS VARCHAR) AS date,
  CAST(hour(to_timestamp(TRY_CAST(properties['charge_timestamp'] AS BIGINT) / 1000.0) AT TIME ZONE 'UTC') AS VARCHAR) AS hour,
  CASE WHEN request.platform = 'IOS' THEN 0 WHEN request.platform = 'Android' THEN 1 ELSE 2 END AS platform,
  CASE WHEN request.app_id = 'wifi_key' THEN 'cf_dsp_wifi_key' ELSE request.app_id END AS app,
  request.properties['template'] AS templateid, request.properties['tp'] AS showtype,
  TRY_CAST(properties['charge_timestamp'] AS BIGINT) AS charge_ms,
  request.properties['event'] AS event,
  coalesce(TRY_CAST(properties['is_charge'] AS DOUBLE) = 1, false) AS is_charge,
  CASE WHEN coalesce(TRY_CAST(properties['is_charge'] AS DOUBLE) = 1, false)
       THEN TRY_CAST(request.properties['cost'] AS DECIMAL(18,4)) ELSE 0 END AS cost,
  CASE WHEN coalesce(TRY_CAST(properties['is_charge'] AS DOUBLE) = 1, false)
       THEN TRY_CAST(request.properties['cost_b'] AS DECIMAL(18,4)) ELSE 0 END AS cost_b,
  CASE WHEN coalesce(TRY_CAST(properties['is_charge'] AS DOUBLE) = 1, false)
       THEN TRY_CAST(request.properties['cost_r'] AS DECIMAL(18,4)) ELSE 0 END AS cost_r,
  CASE WHEN coalesce(TRY_CAST(properties['is_charge'] AS DOUBLE) = 1, false)
       THEN TRY_CAST(request.properties['cost_i'] AS DECIMAL(18,4)) ELSE 0 END AS cost_i
FROM ad_billing
WHERE TRY_CAST(properties['is_spam'] AS DOUBLE) = 0 AND TRY_CAST(properties['is_real_time'] AS DOUBLE) = 1
"""

_REPORT_AGG = """
  count(*) FILTER (WHERE event = 'view') AS view,
  count(*) FILTER (WHERE event = 'click') AS click,
  count(*) FILTER (WHERE event = 'app_start_download') AS download_start,
  count(*) FILTER (WHERE event = 'app_download_success') AS download_success,
  count(*) FILTER (WHERE event = 'video_start') AS video_start,
  count(*) FILTER (WHERE event = 'video_finish') AS video_finish,
  CAST(sum(cost) AS DECIMAL(18,4)) AS cost, CAST(sum(cost_b) AS DECIMAL(18,4)) AS cost_balance,
  CAST(sum(cost_r) AS DECIMAL(18,4)) AS cost_rebate, CAST(sum(cost_i) AS DECIMAL(18,4)) AS cost_invest
"""

_KEYS = "accountid, productid, planid, ideaid, materialid, date, hour, platform, app, templateid, showtype"

AD_CREATIVE_REPORT_SQL = (
    f"SELECT {_KEYS}, {_REPORT_AGG} FROM ({_FLAT_SQL}) f WHERE p_day = '2026-03-06' GROUP BY {_KEYS}"
)

AD_CREATIVE_REPORT_BACKFILL_SQL = f"SELECT p_day, {_KEYS}, {_REPORT_AGG} FROM ({_FLAT_SQL}) f GROUP BY p_day, {_KEYS}"

AD_BILLING_FLATTEN_SQL = f"""
SELECT request_id, {_KEYS}, charge_ms, event, is_charge, cost, cost_b, cost_r, cost_i
FROM ({_FLAT_SQL}) f WHERE p_day = '2026-03-06'
"""

AD_TEN_MINUTE_SPEND_SQL = f"""
SELECT accountid, ideaid, CAST(floor(charge_ms / 600000) AS BIGINT) AS bucket,
  count(*) FILTER (WHERE event = 'click') AS clicks,
  CAST(CASE WHEN count(*) FILTER (WHERE is_charge) = 0 THEN 0
       ELSE sum(TRY_CAST(cost AS DECIMAL(18,4))) FILTER (WHERE is_charge) END AS DECIMAL(18,4)) AS cost
FROM ({_FLAT_SQL}) f WHERE charge_ms IS NOT NULL
GROUP BY ALL
"""

CREATIVE_DAILY_SUMMARY_SQL = f"""
SELECT accountid, ideaid, date,
  count(*) FILTER (WHERE event = 'view') AS view, count(*) FILTER (WHERE event = 'click') AS click,
  CAST(sum(cost) AS DECIMAL(18,4)) AS cost
FROM ({_FLAT_SQL}) f GROUP BY ALL
"""

CREATIVE_HOURLY_CTR_SQL = f"""
SELECT accountid, ideaid, date, hour,
  count(*) FILTER (WHERE event = 'view') AS views, count(*) FILTER (WHERE event = 'click') AS clicks,
  CASE WHEN count(*) FILTER (WHERE event = 'view') = 0 THEN NULL
       ELSE count(*) FILTER (WHERE event = 'click') / count(*) FILTER (WHERE event = 'view') END AS ctr
FROM ({_FLAT_SQL}) f GROUP BY ALL
"""

CREATIVE_FUNNEL_RATES_SQL = f"""
WITH a AS (
  SELECT accountid, ideaid, date,
    count(*) FILTER (WHERE event = 'app_start_download') AS download_start,
    count(*) FILTER (WHERE event = 'app_download_success') AS download_success,
    count(*) FILTER (WHERE event = 'video_start') AS video_start,
    count(*) FILTER (WHERE event = 'video_finish') AS video_finish
  FROM ({_FLAT_SQL}) f GROUP BY ALL
)
SELECT *, CASE WHEN download_start = 0 THEN NULL ELSE download_success / download_start END AS download_rate,
          CASE WHEN video_start = 0 THEN NULL ELSE video_finish / video_start END AS video_rate
FROM a
"""

AD_LATE_BILLING_ROWS_SQL = """
WITH r AS (
  SELECT p_day,
    CAST(CAST(to_timestamp(TRY_CAST(properties['charge_timestamp'] AS BIGINT) / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS VARCHAR) AS charge_date,
    coalesce(TRY_CAST(properties['is_charge'] AS DOUBLE) = 1, false) AS charged
  FROM ad_billing
)
SELECT p_day, charge_date, count(*) AS rows, count(*) FILTER (WHERE charged) AS charged_rows
FROM r WHERE charge_date IS NULL OR charge_date <> p_day GROUP BY ALL
"""

CREATIVE_COMPOSITE_KEY_SQL = """
SELECT request_id, request.properties['account_id'] || request.properties['plan_id']
       || request.properties['idea_id'] || request.properties['material_id'] AS creative_key
FROM ad_billing
"""

AD_BILLING_DEDUP_SQL = """
SELECT request_id, any_value(request) AS request, any_value(properties) AS properties, any_value(p_day) AS p_day,
       count(*) - 1 AS replays
FROM ad_billing GROUP BY request_id
"""

STREAM_AD_CREATIVE_REPORT_SQL = f"SELECT {_KEYS}, {_REPORT_AGG} FROM ({_FLAT_SQL}) f GROUP BY {_KEYS}"

STREAM_ACCOUNT_SPEND_SQL = f"""
SELECT accountid, date, count(*) AS records, count(*) FILTER (WHERE is_charge) AS charged,
  CAST(CASE WHEN count(*) FILTER (WHERE is_charge) = 0 THEN 0
       ELSE sum(TRY_CAST(cost AS DECIMAL(18,4))) FILTER (WHERE is_charge) END AS DECIMAL(18,4)) AS cost
FROM (SELECT DISTINCT ON (request_id) * FROM ({_FLAT_SQL}) f) GROUP BY ALL
"""
