"""Column expressions that parse raw log lines.

Every parser is made of native expressions (regex split, ``get``,
``try_cast``), so a malformed line yields nulls instead of an error and the
whole parse stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from audiencelab.functions.time import integer_text, ten_minute_bucket

TAB = "\t"

# Fields of a raw billing log line, in order.
BILLING_LOG_FIELDS = (
    "request_timestamp", "insert_time", "action", "remote_host", "response_timestamp", "recv_time",
    "request", "response", "properties", "p_day", "p_hour",
)

INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _quoted(sep: str) -> str:
    return "\\Q" + sep + "\\E"


def split_fields(text: Column, sep: str = TAB) -> Column:
    """Split on a literal separator, keeping empty leading and trailing fields."""
    return F.split(text, _quoted(sep), -1)


def rstrip_blanks(text: Column) -> Column:
    return F.regexp_replace(text, r"\s+$", "")


def strip_blanks(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def rows_where(df, flag: str, columns: Sequence[str]):
    """Rows of ``df`` whose boolean column ``flag`` is true, projected to ``columns``.

    The test runs inside a generator (each row yields zero or one rows), which
    the optimizer does not push below the projections that computed ``flag``;
    a plain ``where`` would be pushed down and inline the whole parse into the
    filter, repeating the split and the regexes wherever a column is used.
    """
    return df.select(F.inline(F.when(F.col(flag), F.array(F.struct(*columns)))))


def field(fields: Column, i: int) -> Column:
    """0-based field ``i``, null when the line is shorter."""
    return F.get(fields, i)


# --- billing log -----------------------------------------------------------


def billing_log_fields(line: Column) -> Column:
    """The fields of a billing log line after removing trailing blanks."""
    return split_fields(rstrip_blanks(line))


def json_charge_ms(properties_json: Column) -> Column:
    """Integer ``charge_timestamp`` of a JSON object (number or numeric string), else null.

    Invalid or cut-off JSON, a missing or null key and a non-integer value all
    give null.
    """
    # The parser stops after the first value, so text after the object
    # (which makes the JSON invalid) is rejected by this shape test.
    one_object = properties_json.rlike(r"^\s*\{.*\}\s*$")
    raw = F.get_json_object(properties_json, "$.charge_timestamp")
    return F.when(one_object, integer_text(raw))


def billing_log_columns(line: Column) -> list[Column]:
    """The eleven text fields and the ten-minute bucket of the charge time."""
    return billing_log_columns_of(billing_log_fields(line))


def billing_log_columns_of(fields: Column) -> list[Column]:
    """:func:`billing_log_columns` over an already split line."""
    cols = [field(fields, i).alias(name) for i, name in enumerate(BILLING_LOG_FIELDS)]
    bucket = ten_minute_bucket(json_charge_ms(field(fields, BILLING_LOG_FIELDS.index("properties"))))
    return cols + [bucket.alias("ten_minute")]


# --- behaviour log ---------------------------------------------------------


def _rest(fields: Column, first: int, sep: str = TAB) -> Column:
    """Fields from 0-based position ``first`` onward, joined by ``sep`` ('' if none)."""
    n = F.size(fields) - F.lit(first)
    return F.array_join(F.slice(fields, first + 1, F.greatest(n, F.lit(0))), sep)


def event_log_checks(fields: Column, weighted: bool) -> list[tuple[str, Column]]:
    """Ordered ``(reason, failed)`` checks of a behaviour log line."""
    need = 5 if weighted else 4
    checks = [
        ("too_few_fields", F.size(fields) < need),
        ("bad_timestamp", ~F.coalesce(field(fields, 0).rlike(INTEGER) & field(fields, 0).try_cast("bigint").isNotNull(), F.lit(False))),
        ("bad_label", ~F.coalesce(field(fields, 3).rlike(INTEGER) & field(fields, 3).try_cast("int").isNotNull(), F.lit(False))),
    ]
    if weighted:
        checks.append(("bad_weight", ~F.coalesce(field(fields, 4).rlike(DECIMAL), F.lit(False))))
    return checks


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first failing check, null when all pass."""
    out = F.lit(None).cast("string")
    for reason, failed in reversed(checks):
        out = F.when(failed, F.lit(reason)).otherwise(out)
    return out


def _event_exprs(fields: Column, weighted: bool, sep: str) -> list[tuple[str, Column]]:
    exprs = [
        ("timestamp", field(fields, 0).try_cast("bigint")),
        ("userid", field(fields, 1)),
        ("docid", field(fields, 2)),
        ("label", field(fields, 3).try_cast("int")),
    ]
    if weighted:
        exprs.append(("weight", field(fields, 4).try_cast("double")))
    exprs.append(("feature", _rest(fields, 5 if weighted else 4, sep)))
    return exprs


def parse_event_lines(lines, weighted: bool, sep: str = TAB, keep: tuple[str, ...] = ("log_offset",)):
    """Parse a DataFrame of behaviour log lines in stages (split once, check once)."""
    staged = lines.select(*keep, split_fields(strip_blanks(F.col("line")), sep).alias("_f"))
    staged = staged.select(*keep, "_f", first_failure(event_log_checks(F.col("_f"), weighted)).alias("_bad"))
    valid = F.col("_bad").isNull()
    return staged.select(*keep, *[F.when(valid, e).alias(name) for name, e in _event_exprs(F.col("_f"), weighted, sep)])


def event_log_reject_reason(line: Column, weighted: bool = True, sep: str = TAB) -> Column:
    fields = split_fields(strip_blanks(line), sep)
    return first_failure(event_log_checks(fields, weighted))


def feature_at(feature: Column, position: Column) -> Column:
    """Feature field at a 0-based position; null when the position is null, negative or past the end."""
    return F.get(split_fields(feature), position)
