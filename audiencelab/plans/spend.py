"""What accounts spend: phases of steady spend over time, and what a click costs them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.functions.ads import MONEY, charge_ms, is_charged, req, valid_billing
from audiencelab.functions.time import epoch_ms_date, ten_minute_bucket
from audiencelab.session import materialize
from audiencelab.sources import tables as T

PERCENTILES = (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))
SKETCH_SIZE = 2048  # keeps ranks within 0.2% of the number of clicks


# --------------------------------------------------------------------------
# operators


def cheapest_cuts(edges: np.ndarray, spend: np.ndarray, scale: float, price: float) -> list[int]:
    """Indexes of ``edges`` at which a series is cut into phases of even spend, both ends included.

    ``spend`` is what was spent up to each edge. A phase that spends S over L
    buckets costs ``-2 * S * ln(S / L) / scale``, and each cut costs ``price``;
    the cutting with the smallest sum is found exactly. A start that is already
    worse than the best way to some edge can't come first later on, since
    cutting a phase never makes it dearer, so few starts stay in the running.
    """
    best = np.full(len(edges), np.inf)
    came_from = np.zeros(len(edges), np.int64)
    best[0] = -price
    starts = np.array([0])
    for end in range(1, len(edges)):
        s = spend[end] - spend[starts]
        with np.errstate(divide="ignore", invalid="ignore"):
            costs = best[starts] + np.where(s > 0, -2 * s * np.log(s / (edges[end] - edges[starts])) / scale, 0.0)
        least = costs.argmin()
        best[end], came_from[end] = costs[least] + price, starts[least]
        starts = np.append(starts[costs <= best[end] + 1e-9 * abs(best[end])], end)
    cuts = [len(edges) - 1]
    while cuts[-1]:
        cuts.append(int(came_from[cuts[-1]]))
    return cuts[::-1]


def spend_phases(records: DataFrame) -> DataFrame:
    """``(accountid, first_bucket, last_bucket, spend, bucket_spend)``: where each account's level of spend changes.

    ``records`` has ``(accountid, bucket, cost)`` with positive costs; a null
    account is one of its own. Records are summed per bucket first, so a task
    holds the buckets in which one account spent something. Long pauses cost
    nothing: a cut is only ever best right before or after a bucket with spend.
    """
    buckets = records.groupBy("accountid", "bucket").agg(F.sum("cost").alias("cost"), F.sum(F.col("cost").cast("double") ** 2).alias("squares"))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("bucket")
        at, cents = rows["bucket"].to_numpy(), np.array([int(c.scaleb(4)) for c in rows["cost"]], dtype=object)
        edges = np.unique(np.concatenate([at, at + 1]))
        total = np.append(0, np.cumsum(cents))[np.searchsorted(at, edges)]  # exact, in ten-thousandths
        amount = total.astype(float) / 1e4
        cuts = cheapest_cuts(edges, amount, rows["squares"].sum() / amount[-1], 3 * np.log(edges[-1] - edges[0]))
        a, b = np.array(cuts[:-1]), np.array(cuts[1:])
        length = edges[b] - edges[a]
        return pd.DataFrame({"accountid": rows["accountid"].iloc[0], "first_bucket": edges[a], "last_bucket": edges[b] - 1,
                             "cents": [str(c) for c in total[b] - total[a]], "bucket_spend": (amount[b] - amount[a]) / length})

    phases = buckets.groupBy("accountid").applyInPandas(cut, "accountid string, first_bucket bigint, last_bucket bigint, cents string, bucket_spend double")
    spent = (F.col("cents").cast("decimal(22,0)") / 10_000).cast(MONEY).alias("spend")
    return phases.select("accountid", "first_bucket", "last_bucket", spent, "bucket_spend")


def price_percentiles(clicks: DataFrame) -> DataFrame:
    """``(accountid, date, clicks, p50, p90, p99)`` per day and, with date ``all``, over all days.

    ``clicks`` has ``(accountid, date, cost)``; nulls are groups of their own.
    Each account and day is reduced to a quantile sketch while reading; the
    sketches of the days are merged for the total, so nothing is read twice and
    no task sees all clicks of an account.
    """
    days = materialize(clicks.groupBy("accountid", "date").agg(F.count(F.lit(1)).alias("clicks"), F.kll_sketch_agg_double("cost", SKETCH_SIZE).alias("prices")))
    total = days.groupBy("accountid").agg(F.sum("clicks").alias("clicks"), F.kll_merge_agg_double("prices", SKETCH_SIZE).alias("prices"))
    rows = days.unionByName(total.withColumn("date", F.lit("all")))
    return rows.select("accountid", "date", "clicks", *[F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name) for name, q in PERCENTILES])


# --------------------------------------------------------------------------
# jobs


def account_spend_phases(spark: SparkSession, tables: str) -> DataFrame:
    """Phases of steady charged spend per account in ten-minute buckets, replayed records counted once."""
    once = valid_billing(T.read_table(spark, tables, T.AD_BILLING)).dropDuplicates(["request_id"])
    charged = once.where(is_charged()).select(req("account_id").alias("accountid"), ten_minute_bucket(charge_ms()).alias("bucket"), req("cost").try_cast(MONEY).alias("cost"))
    return spend_phases(charged.where("cost > 0 and bucket is not null"))


def click_price_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Median, 90th and 99th percentile of what a charged click costs each account."""
    billing = valid_billing(T.read_table(spark, tables, T.AD_BILLING)).where(is_charged() & (req("event") == "click"))
    clicks = billing.select(req("account_id").alias("accountid"), epoch_ms_date(charge_ms()).alias("date"), req("cost").try_cast(MONEY).cast("double").alias("cost"))
    return price_percentiles(clicks.where("cost is not null"))
