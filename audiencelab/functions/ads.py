"""Column expressions over ad billing records.

A billing record has two property maps: ``request.properties`` holds the
creative ids, the event and the costs; the top-level ``properties`` holds the
charge time and the charge, spam and real-time flags. Flags and numbers
arrive as text in several spellings ('1', '1.0', 'true'), so every numeric
test goes through ``try_cast`` and a value that does not read as a number is
treated as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelab.functions.columns import concat_columns
from audiencelab.functions.time import epoch_ms_date, epoch_ms_hour, integer_text

MONEY = "decimal(18,4)"

# Events counted by the creative report: (output column, event value).
EVENT_COUNTS = (
    ("view", "view"),
    ("click", "click"),
    ("download_start", "app_start_download"),
    ("download_success", "app_download_success"),
    ("video_start", "video_start"),
    ("video_finish", "video_finish"),
)

# Costs summed by the creative report: (output column, request property).
COST_SUMS = (
    ("cost", "cost"),
    ("cost_balance", "cost_b"),
    ("cost_rebate", "cost_r"),
    ("cost_invest", "cost_i"),
)

REPORT_KEYS = [
    "accountid", "productid", "planid", "ideaid", "materialid",
    "date", "hour", "platform", "app", "templateid", "showtype",
]


def req(key: str) -> Column:
    """A value of ``request.properties``."""
    return F.col("request.properties").getItem(key)


def prop(key: str) -> Column:
    """A value of the top-level ``properties`` map."""
    return F.col("properties").getItem(key)


def flag_equals(key: str, value: int) -> Column:
    """True when the flag reads as the number ``value``; null when missing or not numeric."""
    return prop(key).try_cast("double") == F.lit(float(value))


def valid_billing(billing: DataFrame) -> DataFrame:
    """Real-time, non-spam records; a missing or non-numeric flag drops the row."""
    return billing.where(flag_equals("is_spam", 0) & flag_equals("is_real_time", 1))


def charge_ms() -> Column:
    """Charge time in epoch milliseconds, null when missing or not an integer."""
    return integer_text(prop("charge_timestamp"))


def is_charged() -> Column:
    return F.coalesce(flag_equals("is_charge", 1), F.lit(False))


def recoded_keys(tz: str = "UTC") -> list[Column]:
    """The eleven creative report keys, recoded."""
    ms = charge_ms()
    product = req("product_id")
    platform = F.col("request.platform")
    app = F.col("request.app_id")
    return [
        req("account_id").alias("accountid"),
        F.when(product.isin("0", "-1"), F.lit("0")).otherwise(product).alias("productid"),
        req("plan_id").alias("planid"),
        req("idea_id").alias("ideaid"),
        req("material_id").alias("materialid"),
        epoch_ms_date(ms, tz).alias("date"),
        epoch_ms_hour(ms, tz).alias("hour"),
        F.when(platform == "IOS", F.lit(0)).when(platform == "Android", F.lit(1)).otherwise(F.lit(2)).alias("platform"),
        F.when(app == "wifi_key", F.lit("cf_dsp_wifi_key")).otherwise(app).alias("app"),
        req("template").alias("templateid"),
        req("tp").alias("showtype"),
    ]


def charged_cost(key: str) -> Column:
    """A cost when the row is charged (null if missing or not numeric), else 0."""
    return F.when(is_charged(), req(key).try_cast(MONEY)).otherwise(F.lit(0).cast(MONEY))


def flatten_ad_properties(billing: DataFrame, tz: str = "UTC") -> DataFrame:
    """Flat typed rows: recoded keys, charge time, event, charge flag and charged costs."""
    return billing.select(
        "request_id",
        *recoded_keys(tz),
        charge_ms().alias("charge_ms"),
        req("event").alias("event"),
        is_charged().alias("is_charge"),
        *[charged_cost(k).alias(k) for k in ("cost", "cost_b", "cost_r", "cost_i")],
    )


def report_measures() -> list[Column]:
    """Aggregates of the creative report over flattened rows."""
    counts = [F.count_if(F.col("event") == F.lit(v)).alias(name) for name, v in EVENT_COUNTS]
    costs = [F.sum(F.col(key)).cast(MONEY).alias(name) for name, key in COST_SUMS]
    return counts + costs


def creative_key() -> Column:
    """Account, plan, idea and material ids glued with no separator; null if any is missing."""
    return concat_columns([req("account_id"), req("plan_id"), req("idea_id"), req("material_id")])
