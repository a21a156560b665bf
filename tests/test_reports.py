import pyarrow.parquet as pq
import pytest

from audiencelab.plans import reports as R
from audiencelab.plans import segments as S
from tests.oracle import normalised


def test_build_returns_each_report_exactly(spark, sf001, tmp_path):
    out = str(tmp_path / "reports")
    got = R.segment_report_build(spark, sf001, out=out)
    assert {r.report for r in got.select("report").distinct().collect()} == {"profile", "dim_user", "profile_2"}
    prof = S.segment_interest_profile(spark, sf001).selectExpr("'profile'", "segment", "facet", "interest", "mean")
    demo = S.segment_demographics(spark, sf001).selectExpr("'dim_user'", "segment", "type", "detail", "CAST(cnt AS DOUBLE)")
    tier = S.segment_device_tier(spark, sf001).selectExpr("'profile_2'", "segment", "type", "detail", "CAST(cnt AS DOUBLE)")
    want = prof.unionAll(demo).unionAll(tier)
    assert normalised(map(tuple, got.collect())) == normalised(map(tuple, want.collect()))
    files = sorted(p.name for p in (tmp_path / "reports" / "profile").iterdir() if p.name.startswith("part-"))
    assert files and all(f.endswith(".bz2") for f in files)


def test_profile_report_is_totally_ordered_across_parts(spark, sf001, tmp_path):
    out = str(tmp_path / "reports")
    R.build_reports(spark, sf001, ["cs_ct"], "2026-03-07", out)
    stored = spark.read.text(f"{out}/profile").collect()
    parts = sorted(p for p in (tmp_path / "reports" / "profile").iterdir() if p.name.startswith("part-"))
    import bz2

    lines = [ln for p in parts for ln in bz2.open(p, "rt").read().splitlines()]
    assert len(lines) == len(stored)
    keys = []
    for ln in lines:
        seg, facet, interest, mean = ln.split("\t")[:4]
        m = float("inf") if mean == "\\N" else -float(mean)
        keys.append((seg != "\\N", seg, facet != "\\N", facet, m, interest != "\\N", interest))
    assert keys == sorted(keys)


def test_only_requested_reports_are_replaced(spark, sf001, tmp_path):
    out = str(tmp_path / "reports")
    R.build_reports(spark, sf001, ["city", "dlevel"], "2026-03-07", out)
    before = sorted(p.name for p in (tmp_path / "reports" / "profile_2").iterdir())
    assert R.build_reports(spark, sf001, ["年龄", "nosuch"], "2026-03-07", out) == ["dim_user"]
    assert sorted(p.name for p in (tmp_path / "reports" / "profile_2").iterdir()) == before
    assert not (tmp_path / "reports" / "profile").exists()


def test_query_reads_top_n_per_dimension(spark, sf001, tmp_path):
    out = str(tmp_path / "reports")
    dims = ["cs_ct", "city", "dlevel", "nosuch"]
    R.build_reports(spark, sf001, dims, "2026-03-07", out)
    got = {(r.dim, r.rank): (r.detail, r.value) for r in R.query_reports(spark, out, dims, "active_30d", 3).collect()}
    prof = [r for r in S.segment_interest_profile(spark, sf001).collect() if r.segment == "active_30d" and r.facet == "cs_ct"]
    prof.sort(key=lambda r: (-r.mean, r.interest is None, r.interest or ""))
    assert [got[("cs_ct", i + 1)] for i in range(3)] == [(r.interest, r.mean) for r in prof[:3]]
    demo = [r for r in S.segment_demographics(spark, sf001).collect() if r.segment == "active_30d" and r.type == "city"]
    demo.sort(key=lambda r: (r.cnt, r.detail), reverse=True)
    assert [got[("city", i + 1)] for i in range(3)] == [(r.detail, float(r.cnt)) for r in demo[:3]]
    assert not any(d == "nosuch" for d, _ in got)


def _py_bag_text(bag):
    if bag is None:
        return None
    def f(v):
        return "None" if v is None else repr(v) if isinstance(v, float) else str(v)
    return ",".join(":".join(f(e[k]) for k in S.BAG_FIELDS) for e in bag)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bag_text_matches_python_formatting(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = normalised((r.user_id, r.text) for r in S.profile_interest_bag_text(spark, tables).collect())
    t = pq.read_table(f"{tables}/user_profiles.parquet").to_pylist()
    want = normalised((r["user_id"], _py_bag_text(r["user_headfea_off"])) for r in t
                      if r["p_day"] == "2026-03-07" and r["p_type"] == "full")
    assert got == want


def test_bag_text_doubles_and_nulls(spark):
    bag = "array<struct<facet:string,interest:string,mean:double,variance:double,poscnt:double,negcnt:double,update_date:string>>"
    df = spark.createDataFrame(
        [("u1", [("cs_ct", "a", 1.0, 1e-05, None, 2e23, "2026-03-01"), ("x", None, -0.5, 12345678.0, float("nan"), 0.0001, None)]),
         ("u2", []), ("u3", None)],
        f"user_id string, user_headfea_off {bag}",
    )
    got = dict(map(tuple, S.bag_text(df).collect()))
    assert got == {
        "u1": "cs_ct:a:1.0:1e-05:None:2e+23:2026-03-01,x:None:-0.5:12345678.0:nan:0.0001:None",
        "u2": "",
        "u3": None,
    }


def test_query_reads_reports_stored_by_build_without_rebuilding(spark, sf001, tmp_path):
    out = str(tmp_path / "reports")
    R.segment_report_build(spark, sf001, dims=["city", "dlevel"], out=out)
    stamp = (tmp_path / "reports" / "dim_user" / "_SUCCESS").stat().st_mtime_ns
    got = R.segment_report_query(spark, sf001, dims=["city", "cs_ct"], out=out).collect()
    assert (tmp_path / "reports" / "dim_user" / "_SUCCESS").stat().st_mtime_ns == stamp
    assert (tmp_path / "reports" / "profile" / "_SUCCESS").exists()
    assert {r.dim for r in got} == {"city", "cs_ct"}
