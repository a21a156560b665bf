"""Spend phases against every possible cutting, percentiles against sorted prices, on odd and made-up series."""

import itertools
import math
import os
import random
from decimal import Decimal

import pytest

from audiencelab.plans.spend import account_spend_phases, click_price_percentiles, price_percentiles, spend_phases
from tests.oracle import duck_rows

RECORDS = "accountid string, bucket long, cost decimal(18,4)"


def phases(spark, rows):
    got = {}
    for r in spend_phases(spark.createDataFrame(rows, RECORDS)).orderBy("first_bucket").collect():
        got.setdefault(r.accountid, []).append((r.first_bucket, r.last_bucket, r.spend, r.bucket_spend))
    return got


def weight(records, cuts):
    """The cost of cutting one account's records at ``cuts``, from the definition."""
    scale = sum(c * c for _, c in records) / sum(c for _, c in records)
    total = 3 * math.log(cuts[-1] - cuts[0]) * (len(cuts) - 2)
    for a, b in zip(cuts, cuts[1:]):
        spend = sum(c for at, c in records if a <= at < b)
        total -= 2 * spend * math.log(spend / (b - a)) / scale if spend else 0
    return total


def test_phases_are_the_cheapest_of_all(spark):
    random.seed(2)
    accounts = {f"a{k}": [(random.randint(0, 9), random.choice([1, 2, 8, 40])) for _ in range(random.randint(1, 25))] for k in range(40)}
    accounts[None] = [(0, 1), (0, 1), (1, 1), (9, 30), (9, 30), (9, 30), (8, 60)]
    got = phases(spark, [(a, b, Decimal(c)) for a, records in accounts.items() for b, c in records])
    assert got.keys() == accounts.keys()
    for account, records in accounts.items():
        first, last = min(b for b, _ in records), max(b for b, _ in records) + 1
        cuts = [p[0] for p in got[account]] + [got[account][-1][1] + 1]
        assert (cuts[0], cuts[-1]) == (first, last) and all(p[1] + 1 == q[0] for p, q in zip(got[account], got[account][1:]))
        inner = range(first + 1, last)
        best = min(weight(records, [first, *c, last]) for n in range(len(inner) + 1) for c in itertools.combinations(inner, n))
        assert weight(records, cuts) <= best + 1e-6
        assert [p[2] for p in got[account]] == [sum(c for b, c in records if x <= b < y) for x, y in zip(cuts, cuts[1:])]


def test_jumps_are_found_and_steady_spend_is_left_alone(spark):
    random.seed(4)
    jump = [("jump", b, Decimal(random.randint(8, 12) * (5 if 500 <= b < 700 else 1))) for b in range(1000)]
    steady = [("steady", b, Decimal(random.randint(8, 12))) for b in range(0, 1000)]
    pause = [("pause", b, Decimal(10)) for b in [*range(100), *range(10**12, 10**12 + 100)]]
    got = phases(spark, jump + steady + pause)
    assert [p[:2] for p in got["jump"]] == [(0, 499), (500, 699), (700, 999)]
    assert [p[:2] for p in got["steady"]] == [(0, 999)]
    assert [p[:2] for p in got["pause"]] == [(0, 99), (100, 10**12 - 1), (10**12, 10**12 + 99)]


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_phases_cover_the_spend_of_each_account(spark, data_root, size):
    tables = os.path.join(data_root, size)
    _, want = duck_rows(tables, """
        WITH once AS (SELECT request_id, any_value(request) AS request, any_value(properties) AS p FROM ad_billing GROUP BY request_id),
        r AS (SELECT request.properties['account_id'] AS account, try_cast(p['charge_timestamp'] AS BIGINT) // 600000 AS bucket,
                     try_cast(request.properties['cost'] AS DECIMAL(18,4)) AS cost
              FROM once WHERE try_cast(p['is_spam'] AS DOUBLE) = 0 AND try_cast(p['is_real_time'] AS DOUBLE) = 1 AND try_cast(p['is_charge'] AS DOUBLE) = 1)
        SELECT account, min(bucket), max(bucket), sum(cost)::DECIMAL(18,4) FROM r WHERE cost > 0 AND bucket IS NOT NULL GROUP BY account""")
    got = {}
    for r in account_spend_phases(spark, tables).collect():
        low, high, spend = got.get(r.accountid, (r.first_bucket, r.last_bucket, 0))
        got[r.accountid] = min(low, r.first_bucket), max(high, r.last_bucket), spend + r.spend
    assert got == {account: tuple(rest) for account, *rest in want}


def check_percentiles(rows, prices):
    assert {(r.accountid, r.date): r.clicks for r in rows} == {k: len(v) for k, v in prices.items()}
    for r in rows:
        costs = prices[r.accountid, r.date]
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(c <= value for c in costs) >= (q - 0.005) * len(costs)
            assert sum(c < value for c in costs) <= (q + 0.005) * len(costs)


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_percentiles_are_within_their_bound(spark, data_root, size):
    tables = os.path.join(data_root, size)
    _, clicks = duck_rows(tables, """
        SELECT request.properties['account_id'], strftime(epoch_ms(try_cast(properties['charge_timestamp'] AS BIGINT)), '%Y-%m-%d'),
               try_cast(request.properties['cost'] AS DOUBLE) AS cost
        FROM ad_billing WHERE try_cast(properties['is_spam'] AS DOUBLE) = 0 AND try_cast(properties['is_real_time'] AS DOUBLE) = 1
          AND try_cast(properties['is_charge'] AS DOUBLE) = 1 AND request.properties['event'] = 'click' AND cost IS NOT NULL""")
    prices = {}
    for account, day, cost in clicks:
        prices.setdefault((account, day), []).append(cost)
        prices.setdefault((account, "all"), []).append(cost)
    check_percentiles(click_price_percentiles(spark, tables).collect(), prices)


def test_percentiles_of_many_clicks(spark):
    random.seed(6)
    rows = [("a", f"2026-03-0{k % 7 + 1}", float(int(random.paretovariate(1) * 100))) for k in range(100_000)]
    prices = {}
    for account, day, cost in rows:
        prices.setdefault((account, day), []).append(cost)
        prices.setdefault((account, "all"), []).append(cost)
    check_percentiles(price_percentiles(spark.createDataFrame(rows, "accountid string, date string, cost double").repartition(20)).collect(), prices)
