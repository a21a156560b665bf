"""Raw log ingestion: billing log tagging and behaviour log parsing.

The billing log is tagged line by line with the ten-minute bucket of its
charge time; the behaviour log is parsed into typed events, and named feature
fields are picked out by a position side file. All of it is narrow
(map-only) work on native expressions; only the audit counts shuffle, and
they aggregate partially in each task first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.functions import logs as L
from audiencelab.functions.ads import charge_ms
from audiencelab.functions.time import epoch_s_date, ten_minute_bucket
from audiencelab.session import run_folder
from audiencelab.sources import sinks
from audiencelab.sources import tables as T

# Feature names extracted into their own columns by default.
EXTRACT_NAMES = ("ct", "sct")
SELECT_NAMES = ("ct", "src", "kw")

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


# --------------------------------------------------------------------------
# operators


def tag_billing_log(lines: DataFrame) -> DataFrame:
    """One row per line: its offset, eleven text fields and the ten-minute bucket."""
    staged = lines.select("log_offset", L.billing_log_fields(F.col("line")).alias("_f"))
    return staged.select("log_offset", *L.billing_log_columns_of(F.col("_f")))


def billing_log_reject_rows(lines: DataFrame) -> DataFrame:
    """Lines with fewer than eleven fields ('short') or no usable charge time ('no_charge_time')."""
    split = lines.select("log_offset", "line", L.billing_log_fields(F.col("line")).alias("_f"))
    staged = split.select("log_offset", "line", F.size("_f").alias("_n"), L.billing_log_columns_of(F.col("_f"))[-1].alias("_b"))
    reason = F.when(F.col("_n") < len(L.BILLING_LOG_FIELDS), F.lit("short")).when(F.col("_b").isNull(), F.lit("no_charge_time"))
    flagged = staged.select("log_offset", reason.alias("reason"), "line").withColumn("_keep", F.col("reason").isNotNull())
    return L.rows_where(flagged, "_keep", ["log_offset", "reason", "line"])


def hourly_volume(tagged: DataFrame) -> DataFrame:
    """Lines and untagged lines per (p_day, p_hour, action)."""
    return tagged.groupBy("p_day", "p_hour", "action").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("ten_minute").isNull()).alias("untagged")
    )


def parse_event_log(lines: DataFrame, weighted: bool, sep: str = L.TAB) -> DataFrame:
    """Typed behaviour events; an invalid line keeps its offset with null columns."""
    return L.parse_event_lines(lines, weighted, sep)


def event_log_reject_rows(lines: DataFrame, sep: str = L.TAB) -> DataFrame:
    """Lines the weighted parser rejects, with the first failing check."""
    reason = L.event_log_reject_reason(F.col("line"), True, sep)
    flagged = lines.select("log_offset", reason.alias("reason"), "line").withColumn("_keep", F.col("reason").isNotNull())
    return L.rows_where(flagged, "_keep", ["log_offset", "reason", "line"])


def schema_positions(schema_lines: DataFrame, sep: str = L.TAB) -> DataFrame:
    """``(name, position)`` from a side file of ``position<sep>name`` lines; the last line wins."""
    fields = L.split_fields(F.col("line"), sep)
    pos_text = L.strip_blanks(L.field(fields, 0))
    counted = schema_lines.select(
        "line_no",
        F.when(pos_text.rlike(L.INTEGER), pos_text.try_cast("int")).alias("position"),
        L.field(fields, 1).alias("name"),
    ).where((F.size(fields) >= 2) & F.col("position").isNotNull())
    return counted.groupBy("name").agg(F.max_by("position", "line_no").alias("position"))


def resolve_positions(positions: DataFrame, names: Sequence[str]) -> dict[str, Column]:
    """Positions of the requested names as plan literals (null for an unknown name).

    The side file is a small configuration table and only the requested
    names' positions leave it, once per run; as literals they keep the parse
    of the large log a single map-only stage.
    """
    found = dict(positions.where(F.col("name").isin(list(names))).select("name", "position").collect())
    return {n: F.lit(found.get(n)).cast("int") for n in names}


def named_features(events: DataFrame, positions: dict[str, Column]) -> tuple[DataFrame, Column]:
    """Add one column per name; also return the condition that every name resolved in range."""
    staged = events.select("*", L.split_fields(F.col("feature")).alias("_ff"))
    feats = F.col("_ff")
    ok = F.col("timestamp").isNotNull()
    for pos in positions.values():
        ok = ok & pos.isNotNull() & (pos >= 0) & (pos < F.size(feats))
    ok = F.coalesce(ok, F.lit(False))
    out = staged.select("*", *[F.get(feats, pos).alias(name) for name, pos in positions.items()], ok.alias("_ok"))
    return out.drop("_ff"), F.col("_ok")


def extract_features(events: DataFrame, positions: dict[str, Column]) -> DataFrame:
    """Valid weighted events with named feature columns; rows failing any position are dropped."""
    out, _ = named_features(events, positions)
    return L.rows_where(out, "_ok", ["log_offset", "timestamp", "userid", "docid", "label", "weight", *positions])


def select_features(events: DataFrame, positions: dict[str, Column]) -> DataFrame:
    """Every row with named feature columns, all null when any name fails."""
    out, ok = named_features(events, positions)
    return out.select("log_offset", *[F.when(ok, F.col(n)).alias(n) for n in positions])


def category_clicks(features: DataFrame) -> DataFrame:
    """Shows, users, clicks and dislikes per UTC day, category and subcategory.

    A dislike is an unclicked row with a weight above 1. Times outside the
    years 1 to 9999 have a null day.
    """
    in_calendar = F.col("timestamp").between(FIRST_SECOND, LAST_SECOND)
    day = F.when(in_calendar, epoch_s_date(F.col("timestamp")))
    counts = features.groupBy(day.alias("day"), "ct", "sct").agg(
        F.count(F.lit(1)).alias("shown"),
        F.count_distinct("userid").alias("users"),
        F.count_if(F.col("label") == 1).alias("clicks"),
        F.count_if((F.col("weight") > 1) & (F.col("label") < 1)).alias("dislikes"),
    )
    return counts.withColumn("click_rate", F.col("clicks") / F.col("shown"))


def reconcile_billing(lines: DataFrame, billing: DataFrame) -> DataFrame:
    """Log lines and billing records, all and distinct, per ten-minute bucket of charge time.

    A bucket that only one side has counts 0 on the other; rows without a
    usable charge time form the null bucket.
    """
    fields = lines.select("line", L.billing_log_fields(F.col("line")).alias("_f"))
    logged = fields.select("line", L.billing_log_columns_of(F.col("_f"))[-1]).groupBy("ten_minute").agg(
        F.count(F.lit(1)).alias("log_lines"), F.count_distinct("line").alias("log_distinct"))
    booked = billing.select("request_id", ten_minute_bucket(charge_ms()).alias("ten_minute")).groupBy("ten_minute").agg(
        F.count(F.lit(1)).alias("table_rows"), F.count_distinct("request_id").alias("table_distinct"))
    names = ["log_lines", "log_distinct", "table_rows", "table_distinct"]
    both = logged.unionByName(booked, allowMissingColumns=True).groupBy("ten_minute")
    counts = both.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
    return counts.withColumn("missing", F.col("log_distinct") - F.col("table_distinct"))


# --------------------------------------------------------------------------
# jobs


def _billing_lines(spark: SparkSession, tables: str) -> DataFrame:
    return T.read_table(spark, tables, T.BILLING_LOG_LINES)


def _event_lines(spark: SparkSession, tables: str) -> DataFrame:
    return T.read_table(spark, tables, T.EVENT_LINES)


def _positions(spark: SparkSession, tables: str, names: Sequence[str]) -> dict[str, Column]:
    return resolve_positions(schema_positions(T.read_table(spark, tables, T.FEATURE_SCHEMA)), names)


def billing_log_ten_minute(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Every billing log line tagged with its ten-minute bucket; also stored as 12-field TSV."""
    tagged = tag_billing_log(_billing_lines(spark, tables))
    path = out or run_folder(spark, "billing_log_ten_minute")
    sinks.sink_tsv(tagged.drop("log_offset"), path)
    return tagged


def billing_log_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Billing log lines that cannot be tagged, with the reason and the raw line."""
    return billing_log_reject_rows(_billing_lines(spark, tables))


def billing_log_hourly_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Line counts per day, hour and action, with the untagged share."""
    return hourly_volume(tag_billing_log(_billing_lines(spark, tables)))


def ingest_event_log(spark: SparkSession, tables: str) -> DataFrame:
    """Behaviour log lines in the unweighted layout as typed rows."""
    return parse_event_log(_event_lines(spark, tables), weighted=False)


def ingest_weighted_event_log(spark: SparkSession, tables: str) -> DataFrame:
    """Behaviour log lines in the weighted layout as typed rows."""
    return parse_event_log(_event_lines(spark, tables), weighted=True)


def event_log_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Behaviour log lines rejected by the weighted parser, with the reason."""
    return event_log_reject_rows(_event_lines(spark, tables))


def feature_schema_positions(spark: SparkSession, tables: str) -> DataFrame:
    """The name-to-position map of the feature schema side file."""
    return schema_positions(T.read_table(spark, tables, T.FEATURE_SCHEMA)).select("name", "position")


def feature_log_extract(spark: SparkSession, tables: str, names: Sequence[str] = EXTRACT_NAMES) -> DataFrame:
    """Weighted behaviour log as typed rows with named feature columns; failing lines dropped."""
    events = parse_event_log(_event_lines(spark, tables), weighted=True)
    return extract_features(events, _positions(spark, tables, names))


def select_named_features(spark: SparkSession, tables: str, names: Sequence[str] = SELECT_NAMES) -> DataFrame:
    """Named feature fields of every weighted log row, null where a name fails."""
    events = parse_event_log(_event_lines(spark, tables), weighted=True)
    return select_features(events, _positions(spark, tables, names))


def category_click_report(spark: SparkSession, tables: str) -> DataFrame:
    """How often articles of each category were shown, clicked and disliked per day."""
    return category_clicks(feature_log_extract(spark, tables))


def billing_log_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """The raw billing log against the billing table, to find records lost or loaded twice."""
    return reconcile_billing(_billing_lines(spark, tables), T.read_table(spark, tables, T.AD_BILLING))


# --------------------------------------------------------------------------
# SQL statements (DuckDB).

_BILLING_FIELDS_SQL = """
WITH s AS (
  SELECT log_offset, line, string_split(regexp_replace(line, '\\s+$', ''), chr(9)) AS f FROM billing_log_lines
), t AS (
  SELECT log_offset, line, f,
    f[1] AS request_timestamp, f[2] AS insert_time, f[3] AS action, f[4] AS remote_host,
    f[5] AS response_timestamp, f[6] AS recv_time, f[7] AS request, f[8] AS response, f[9] AS properties,
    f[10] AS p_day, f[11] AS p_hour,
    CAST(floor(TRY_CAST(CASE WHEN json_valid(f[9])
      AND regexp_full_match(json_extract_string(f[9], '$.charge_timestamp'), '[+-]?[0-9]+')
      THEN json_extract_string(f[9], '$.charge_timestamp') END AS BIGINT) / 600000) AS BIGINT) AS ten_minute
  FROM s
)
"""

BILLING_LOG_TEN_MINUTE_SQL = _BILLING_FIELDS_SQL + """
SELECT log_offset, request_timestamp, insert_time, action, remote_host, response_timestamp, recv_time,
       request, response, properties, p_day, p_hour, ten_minute FROM t
"""

BILLING_LOG_REJECTS_SQL = _BILLING_FIELDS_SQL + """
SELECT log_offset, CASE WHEN len(f) < 11 THEN 'short' ELSE 'no_charge_time' END AS reason, line
FROM t WHERE len(f) < 11 OR ten_minute IS NULL
"""

BILLING_LOG_HOURLY_VOLUME_SQL = _BILLING_FIELDS_SQL + """
SELECT p_day, p_hour, action, count(*) AS lines, count(*) FILTER (WHERE ten_minute IS NULL) AS untagged
FROM t GROUP BY ALL
"""

_EVENT_FIELDS_SQL = """
WITH s AS (
  SELECT log_offset, line, string_split(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), chr(9)) AS f FROM event_lines
), c AS (
  SELECT *,
    CASE WHEN len(f) < {need} THEN 'too_few_fields'
         WHEN NOT coalesce(regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL, false) THEN 'bad_timestamp'
         WHEN NOT coalesce(regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL, false) THEN 'bad_label'
         {weight_check}
    END AS reason
  FROM s
)
"""

_WEIGHT_CHECK = "WHEN NOT coalesce(regexp_full_match(f[5], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'), false) THEN 'bad_weight'"

INGEST_EVENT_LOG_SQL = _EVENT_FIELDS_SQL.format(need=4, weight_check="") + """
SELECT log_offset,
  CASE WHEN reason IS NULL THEN CAST(f[1] AS BIGINT) END AS timestamp,
  CASE WHEN reason IS NULL THEN f[2] END AS userid,
  CASE WHEN reason IS NULL THEN f[3] END AS docid,
  CASE WHEN reason IS NULL THEN CAST(f[4] AS INTEGER) END AS label,
  CASE WHEN reason IS NULL THEN array_to_string(f[5:], chr(9)) END AS feature
FROM c
"""

INGEST_WEIGHTED_EVENT_LOG_SQL = _EVENT_FIELDS_SQL.format(need=5, weight_check=_WEIGHT_CHECK) + """
SELECT log_offset,
  CASE WHEN reason IS NULL THEN CAST(f[1] AS BIGINT) END AS timestamp,
  CASE WHEN reason IS NULL THEN f[2] END AS userid,
  CASE WHEN reason IS NULL THEN f[3] END AS docid,
  CASE WHEN reason IS NULL THEN CAST(f[4] AS INTEGER) END AS label,
  CASE WHEN reason IS NULL THEN CAST(f[5] AS DOUBLE) END AS weight,
  CASE WHEN reason IS NULL THEN array_to_string(f[6:], chr(9)) END AS feature
FROM c
"""

EVENT_LOG_REJECTS_SQL = _EVENT_FIELDS_SQL.format(need=5, weight_check=_WEIGHT_CHECK) + """
SELECT log_offset, reason, line FROM c WHERE reason IS NOT NULL
"""

FEATURE_SCHEMA_POSITIONS_SQL = """
WITH s AS (SELECT line_no, string_split(line, chr(9)) AS f FROM feature_schema),
c AS (
  SELECT line_no, TRY_CAST(trim(f[1]) AS INTEGER) AS position, f[2] AS name FROM s
  WHERE len(f) >= 2 AND regexp_full_match(trim(f[1]), '[+-]?[0-9]+')
)
SELECT name, arg_max(position, line_no) AS position FROM c WHERE position IS NOT NULL GROUP BY name
"""

_NAMED_SQL = (
    "WITH w AS (" + INGEST_WEIGHTED_EVENT_LOG_SQL + "), p AS (" + FEATURE_SCHEMA_POSITIONS_SQL + """),
n AS (
  SELECT w.*, string_split(w.feature, chr(9)) AS ff,
    {pos_cols}
  FROM w
), k AS (
  SELECT *, coalesce(timestamp IS NOT NULL {range_checks}, false) AS ok FROM n
)
"""
)


def _named_sql(names: Sequence[str]) -> str:
    pos_cols = ",\n    ".join(f"(SELECT max(position) FROM p WHERE name = '{n}') AS pos_{n}" for n in names)
    checks = " ".join(f"AND pos_{n} IS NOT NULL AND pos_{n} >= 0 AND pos_{n} < len(ff)" for n in names)
    return _NAMED_SQL.format(pos_cols=pos_cols, range_checks=checks)


FEATURE_LOG_EXTRACT_SQL = _named_sql(EXTRACT_NAMES) + """
SELECT log_offset, timestamp, userid, docid, label, weight, ff[pos_ct + 1] AS ct, ff[pos_sct + 1] AS sct
FROM k WHERE ok
"""

SELECT_NAMED_FEATURES_SQL = _named_sql(SELECT_NAMES) + """
SELECT log_offset,
  CASE WHEN ok THEN ff[pos_ct + 1] END AS ct,
  CASE WHEN ok THEN ff[pos_src + 1] END AS src,
  CASE WHEN ok THEN ff[pos_kw + 1] END AS kw
FROM k
"""

STREAM_BILLING_TEN_MINUTE_COUNTS_SQL = _BILLING_FIELDS_SQL + """
SELECT ten_minute, ten_minute * 600000 AS bucket_start_ms, count(*) AS lines FROM t WHERE ten_minute IS NOT NULL GROUP BY ALL
"""

CATEGORY_CLICK_REPORT_SQL = "WITH x AS (" + FEATURE_LOG_EXTRACT_SQL + """)
SELECT CASE WHEN timestamp BETWEEN -62135596800 AND 253402300799
            THEN strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d') END AS day,
  ct, sct, count(*) AS shown, count(DISTINCT userid) AS users, count(*) FILTER (WHERE label = 1) AS clicks,
  count(*) FILTER (WHERE weight > 1 AND label < 1) AS dislikes, count(*) FILTER (WHERE label = 1) / count(*) AS click_rate
FROM x GROUP BY ALL
"""

BILLING_LOG_RECONCILIATION_SQL = _BILLING_FIELDS_SQL + """
, l AS (SELECT ten_minute, count(*) AS n, count(DISTINCT line) AS d FROM t GROUP BY ALL),
b AS (
  SELECT CASE WHEN regexp_full_match(properties['charge_timestamp'], '[+-]?[0-9]+')
              THEN CAST(floor(TRY_CAST(properties['charge_timestamp'] AS BIGINT) / 600000) AS BIGINT) END AS ten_minute,
    count(*) AS n, count(DISTINCT request_id) AS d
  FROM ad_billing GROUP BY ALL
)
SELECT coalesce(l.ten_minute, b.ten_minute) AS ten_minute, coalesce(l.n, 0) AS log_lines, coalesce(l.d, 0) AS log_distinct,
  coalesce(b.n, 0) AS table_rows, coalesce(b.d, 0) AS table_distinct, coalesce(l.d, 0) - coalesce(b.d, 0) AS missing
FROM l FULL JOIN b ON l.ten_minute IS NOT DISTINCT FROM b.ten_minute
"""
