"""Ad reports kept up to date while billing records stream in.

The hourly creative report keeps one state row per report key, the account
spend the id of every record it has counted. There is no watermark on purpose: a
late record must still count, and a late copy must not, however late it
arrives, so state is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.functions.ads import MONEY, REPORT_KEYS, charge_ms, is_charged, req, valid_billing
from audiencelab.functions.time import epoch_ms_date
from audiencelab.plans.ads import REPORT_SCHEMA, creative_report
from audiencelab.session import run_folder
from audiencelab.sources import tables as T
from audiencelab.streaming.runner import changelog_writer, latest_rows, read_changelog, run_until_caught_up, state_on_disk, table_stream


def stream_ad_creative_report(
    spark: SparkSession,
    tables: str,
    tz: str = "UTC",
    out: str | None = None,
    files_per_trigger: int | None = None,
    source: str | None = None,
) -> DataFrame:
    """Hourly creative report over every billing record received so far."""
    root = out or run_folder(spark, "stream_ad_creative_report")
    billing = table_stream(spark, tables, T.AD_BILLING, files_per_trigger, source)
    writer = (
        creative_report(billing, tz)
        .writeStream.outputMode("update")
        .foreachBatch(changelog_writer(f"{root}/changes"))
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    run_until_caught_up(writer)
    return latest_rows(read_changelog(spark, f"{root}/changes", REPORT_SCHEMA), REPORT_KEYS)


SPEND_CHANGES = "accountid string, date string, records bigint, charged bigint, cost decimal(18,4)"


def stream_account_spend(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    files_per_trigger: int | None = None,
    source: str | None = None,
) -> DataFrame:
    """Charged spend per account and day over every billing record received so far, copies counted once.

    Each batch adds only the sums of its new records; the spend of a day is the
    sum over batches.
    """
    root = out or run_folder(spark, "stream_account_spend")
    records = valid_billing(table_stream(spark, tables, T.AD_BILLING, files_per_trigger, source)).select(
        "request_id", req("account_id").alias("accountid"), epoch_ms_date(charge_ms()).alias("date"),
        is_charged().alias("is_charge"), req("cost").try_cast(MONEY).alias("cost"),
    )
    write = changelog_writer(f"{root}/changes")

    def add(batch: DataFrame, batch_id: int) -> None:
        paid = F.sum(F.when(F.col("is_charge"), F.col("cost"))).cast(MONEY)
        write(batch.groupBy("accountid", "date").agg(F.count(F.lit(1)).alias("records"), F.count_if("is_charge").alias("charged"), paid.alias("cost")), batch_id)

    with state_on_disk(spark):
        run_until_caught_up(records.dropDuplicates(["request_id"]).writeStream.foreachBatch(add).option("checkpointLocation", f"{root}/checkpoint"))
    sums = read_changelog(spark, f"{root}/changes", SPEND_CHANGES).groupBy("accountid", "date").agg(*[F.sum(c).alias(c) for c in ("records", "charged", "cost")])
    cost = F.when(F.col("charged") == 0, F.lit(0)).otherwise(F.col("cost")).cast(MONEY)
    return sums.select("accountid", "date", "records", "charged", cost.alias("cost"))
