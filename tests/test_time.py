import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from audiencelab.functions.time import epoch_ms_date, epoch_ms_hour, lagged_day, ten_minute_bucket


def test_charge_day_and_hour_in_other_zones(spark):
    times = [1440032400000, 1440032999999, 1440054000000, 0, -1, 1711846800000, 1711850400000]
    df = spark.createDataFrame([(t,) for t in times], "ms bigint")
    for tz in ("UTC", "Asia/Shanghai", "America/New_York", "Europe/Berlin"):
        got = [(r.d, r.h) for r in df.select(epoch_ms_date(F.col("ms"), tz).alias("d"), epoch_ms_hour(F.col("ms"), tz).alias("h")).collect()]
        want = []
        for t in times:
            local = dt.datetime.fromtimestamp(t / 1000, tz=dt.timezone.utc).astimezone(ZoneInfo(tz))
            want.append((local.date().isoformat(), str(local.hour)))
        assert got == want, tz


def test_bucket_floors_negative_times(spark):
    df = spark.createDataFrame([(599999,), (600000,), (-1,), (-600000,), (-600001,)], "ms bigint")
    assert [r.b for r in df.select(ten_minute_bucket(F.col("ms")).alias("b")).collect()] == [0, 1, -1, -1, -2]


def test_lagged_default_days():
    assert lagged_day("2026-03-09", 2) == "2026-03-07"
    assert lagged_day("2026-03-01", 1) == "2026-02-28"
