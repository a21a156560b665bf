"""Stored segment reports: build them for a list of dimensions, then read top-N back.

Building maps each requested dimension to the report that holds it and
writes each needed report once, whole, as headerless TSV under its own folder
(the interest profile totally ordered and bzip2-compressed). Only the folders
of the reports being built are replaced. Querying reads the stored reports
and never recomputes them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.functions.profiles import DEFAULT_FACETS
from audiencelab.functions.time import lagged_day
from audiencelab.operators.topk import top_n
from audiencelab.plans import segments
from audiencelab.plans.run_days import SNAPSHOT_DAY
from audiencelab.session import work_dir
from audiencelab.sources import sinks

PROFILE = "profile"
DIM_USER = "dim_user"
DEVICE_TIER = "profile_2"

# Dimension names as operators type them, mapped to the column or tag they
# select: category, subcategory, channel, keyword; city, region, province,
# city tier, age, gender, platform; device tier; and an old misspelling of
# region that older report requests still use.
DIMENSION_ALIASES = {
    "大类": "cs_ct",
    "小类": "cs_sct",
    "频道": "cs_fromid",
    "关键词": "cs_keyword",
    "城市": "city",
    "地域": "region",
    "省份": "province",
    "几线城市": "depth",
    "年龄": "age",
    "性别": "gender",
    "平台": "platform",
    "档次": "dlevel",
    "regin": "region",
}

PROFILE_SCHEMA = "segment string, facet string, interest string, mean double, var double, pos double, count double"
BREAKDOWN_SCHEMA = "segment string, type string, detail string, cnt bigint"

DEFAULT_DIMENSIONS = ("cs_ct", "cs_keyword", "city", "gender", "dlevel")


def canonical(dim: str) -> str:
    return DIMENSION_ALIASES.get(dim, dim)


def report_of(dim: str) -> str | None:
    """The stored report holding a dimension, or None for an unknown name."""
    d = canonical(dim)
    if d in DEFAULT_FACETS:
        return PROFILE
    if d in segments.DIMENSIONS:
        return DIM_USER
    if d == "dlevel":
        return DEVICE_TIER
    return None


def build_reports(spark: SparkSession, tables: str, dims: Sequence[str], day: str, out: str) -> list[str]:
    """Write the reports the dimensions need under ``out``; return the report names built."""
    needed = sorted({r for r in (report_of(d) for d in dims) if r is not None})
    for report in needed:
        path = f"{out}/{report}"
        if report == PROFILE:
            profile = segments.profile_report(spark, tables, day)
            keys = [F.col("segment"), F.col("facet"), F.col("mean").desc(), F.col("interest")]
            sinks.sink_sorted_bzip2(profile, path, keys)
        elif report == DIM_USER:
            sinks.sink_tsv(segments.segment_demographics(spark, tables, day), path)
        else:
            sinks.sink_tsv(segments.segment_device_tier(spark, tables, day), path)
    return needed


def read_report(spark: SparkSession, out: str, report: str) -> DataFrame:
    schema = PROFILE_SCHEMA if report == PROFILE else BREAKDOWN_SCHEMA
    return sinks.scan_tsv(spark, f"{out}/{report}", schema)


def long_layout(spark: SparkSession, out: str, reports: Sequence[str]) -> DataFrame:
    """Stored reports in one layout: ``(report, segment, type, detail, value)``."""
    parts = []
    for report in reports:
        df = read_report(spark, out, report)
        if report == PROFILE:
            parts.append(df.select(F.lit(report).alias("report"), "segment", F.col("facet").alias("type"),
                                   F.col("interest").alias("detail"), F.col("mean").alias("value")))
        else:
            parts.append(df.select(F.lit(report).alias("report"), "segment", "type", "detail",
                                   F.col("cnt").cast("double").alias("value")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def query_reports(spark: SparkSession, out: str, dims: Sequence[str], segment: str, n: int) -> DataFrame:
    """Top ``n`` values of each requested dimension for one segment, from stored reports.

    Facets rank interests by mean (descending, then interest); the other
    dimensions rank values by count, then value, both descending.
    """
    parts = []
    for dim in dims:
        report = report_of(dim)
        if report is None:
            continue
        key = canonical(dim)
        df = read_report(spark, out, report).where(F.col("segment") == F.lit(segment))
        if report == PROFILE:
            sel = df.where(F.col("facet") == key).select(
                F.lit(dim).alias("dim"), F.col("interest").alias("detail"), F.col("mean").alias("value"),
                F.col("mean").alias("_k1"), F.col("interest").alias("_k2"), F.lit(1).alias("_asc"),
            )
        else:
            sel = df.where(F.col("type") == key).select(
                F.lit(dim).alias("dim"), "detail", F.col("cnt").cast("double").alias("value"),
                F.col("cnt").cast("double").alias("_k1"), F.col("detail").alias("_k2"), F.lit(0).alias("_asc"),
            )
        parts.append(sel)
    if not parts:
        return spark.createDataFrame([], "dim string, rank int, detail string, value double")
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    order = [
        F.col("_k1").desc_nulls_last(),
        F.when(F.col("_asc") == 1, F.col("_k2")).asc_nulls_last(),
        F.when(F.col("_asc") == 0, F.col("_k2")).desc_nulls_last(),
    ]
    ranked = top_n(union, ["dim"], order, n)
    return ranked.select("dim", F.col("rank").cast("int"), "detail", "value")


# --------------------------------------------------------------------------
# jobs


def default_report_folder(spark: SparkSession, tables: str, day: str) -> str:
    """Where reports of one tables folder and day are stored unless a folder is given."""
    digest = hashlib.sha1(tables.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{work_dir(spark)}/audiencelab/segment_reports/{digest}/day={day}"


def _report_stored(spark: SparkSession, out: str, report: str) -> bool:
    try:
        spark.read.text(f"{out}/{report}/_SUCCESS").limit(1).collect()
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise


def segment_report_build(
    spark: SparkSession,
    tables: str,
    dims: Sequence[str] = DEFAULT_DIMENSIONS,
    day: str | None = SNAPSHOT_DAY,
    as_of: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Build and store the reports the dimensions need; return them read back in one layout.

    Without a day, the snapshot two days before ``as_of`` (default today) is
    used. Without ``out``, reports go to the default folder of this tables
    folder and day, where :func:`segment_report_query` finds them.
    """
    snapshot = day or lagged_day(as_of, 2)
    root = out or default_report_folder(spark, tables, snapshot)
    built = build_reports(spark, tables, dims, snapshot, root)
    if not built:
        return spark.createDataFrame([], "report string, segment string, type string, detail string, value double")
    return long_layout(spark, root, built)


def segment_report_query(
    spark: SparkSession,
    tables: str,
    segment: str = "active_30d",
    n: int = 10,
    dims: Sequence[str] = DEFAULT_DIMENSIONS,
    day: str = SNAPSHOT_DAY,
    out: str | None = None,
) -> DataFrame:
    """Top-N values per dimension for one segment from stored reports.

    Reads the reports stored under ``out`` (default: the folder that
    :func:`segment_report_build` uses for this tables folder and day). A
    needed report that was never stored is built first; stored ones are
    read as they are, never recomputed.
    """
    root = out or default_report_folder(spark, tables, day)
    missing = [d for d in dims if report_of(d) is not None and not _report_stored(spark, root, report_of(d))]
    if missing:
        build_reports(spark, tables, missing, day, root)
    return query_reports(spark, root, dims, segment, n)


# --------------------------------------------------------------------------
# SQL statements (DuckDB) for the default dimensions, segment and n.

SEGMENT_REPORT_BUILD_SQL = (
    "WITH prof AS (" + segments.SEGMENT_INTEREST_PROFILE_SQL + "), demo AS (" + segments.SEGMENT_DEMOGRAPHICS_SQL
    + "), tier AS (" + segments.SEGMENT_DEVICE_TIER_SQL + """)
SELECT 'profile' AS report, segment, facet AS type, interest AS detail, mean AS value FROM prof
UNION ALL SELECT 'dim_user', segment, type, detail, CAST(cnt AS DOUBLE) FROM demo
UNION ALL SELECT 'profile_2', segment, type, detail, CAST(cnt AS DOUBLE) FROM tier
"""
)

SEGMENT_REPORT_QUERY_SQL = (
    "WITH b AS (" + SEGMENT_REPORT_BUILD_SQL + """), s AS (SELECT * FROM b WHERE segment = 'active_30d'),
f AS (
  SELECT type AS dim, detail, value,
         row_number() OVER (PARTITION BY type ORDER BY value DESC NULLS LAST, detail ASC NULLS LAST) AS rank
  FROM s WHERE report = 'profile' AND type IN ('cs_ct', 'cs_keyword')
), c AS (
  SELECT type AS dim, detail, value,
         row_number() OVER (PARTITION BY type ORDER BY value DESC NULLS LAST, detail DESC NULLS LAST) AS rank
  FROM s WHERE report <> 'profile' AND type IN ('city', 'gender', 'dlevel')
)
SELECT dim, CAST(rank AS INTEGER) AS rank, detail, value FROM f WHERE rank <= 10
UNION ALL SELECT dim, CAST(rank AS INTEGER), detail, value FROM c WHERE rank <= 10
"""
)
