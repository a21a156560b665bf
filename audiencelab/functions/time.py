"""Time expressions: epoch conversions, report days and time buckets.

All conversions are arithmetic on epoch numbers, so they do not depend on the
session time zone. A zone other than UTC goes through ``convert_timezone`` on a
``TIMESTAMP_NTZ`` value, which is also independent of the session zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
TEN_MINUTES_MS = 600_000
MAX_MS = 9_000_000_000_000_000  # about the range of timestamps, which count microseconds


def lagged_day(as_of: str | None, lag_days: int) -> str:
    """``as_of`` (default: today, UTC) minus ``lag_days``, as ``yyyy-MM-dd``."""
    base = _dt.date.fromisoformat(as_of) if as_of else _dt.datetime.now(_dt.timezone.utc).date()
    return (base - _dt.timedelta(days=lag_days)).isoformat()


def filter_lagged_day(df: DataFrame, as_of: str | None, lag_days: int, col: str = "p_day") -> DataFrame:
    """Rows of the default report day: ``lag_days`` before ``as_of``."""
    return df.where(F.col(col) == F.lit(lagged_day(as_of, lag_days)))


def integer_text(text: Column) -> Column:
    """A text value as a long when it is an integer (optional sign, digits), else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def _ntz_wall_time(ms: Column, tz: str) -> Column:
    epoch = F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    utc = F.timestamp_add("MILLISECOND", F.when(F.abs(ms) < MAX_MS, ms), epoch)
    return F.when(F.abs(ms) < MAX_MS, F.convert_timezone(F.lit("UTC"), F.lit(tz), utc))


def epoch_ms_date(ms: Column, tz: str = "UTC") -> Column:
    """``yyyy-MM-dd`` of an epoch-millisecond value in zone ``tz``; null beyond the range of dates."""
    if tz.upper() == "UTC":
        return F.date_from_unix_date(floor_div(ms, MS_PER_DAY).try_cast("int")).cast("string")
    return F.to_date(_ntz_wall_time(ms, tz)).cast("string")


def epoch_ms_hour(ms: Column, tz: str = "UTC") -> Column:
    """Unpadded hour ('0'..'23') of an epoch-millisecond value in zone ``tz``."""
    if tz.upper() == "UTC":
        return F.pmod(floor_div(ms, MS_PER_HOUR), F.lit(24)).cast("string")
    return F.hour(_ntz_wall_time(ms, tz)).cast("string")


def epoch_s_date(s: Column) -> Column:
    """UTC ``yyyy-MM-dd`` of an epoch-second value."""
    return F.date_from_unix_date(floor_div(s, 86_400).try_cast("int")).cast("string")


def floor_div(x: Column, width: int) -> Column:
    """``floor(x / width)`` in exact integer arithmetic; negatives floor down."""
    w = F.lit(width).cast("bigint")
    return F.call_function("div", x.cast("bigint"), w) - F.when(x % w < 0, 1).otherwise(0)


def ten_minute_bucket(ms: Column, width_ms: int = TEN_MINUTES_MS) -> Column:
    """The ten-minute bucket of an epoch-millisecond time, counted from the epoch."""
    return floor_div(ms, width_ms)
