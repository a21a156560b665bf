import pytest

from audiencelab.plans import logs as LG
from tests.oracle import assert_matches_sql

CASES = [
    (LG.billing_log_ten_minute, LG.BILLING_LOG_TEN_MINUTE_SQL),
    (LG.billing_log_rejects, LG.BILLING_LOG_REJECTS_SQL),
    (LG.billing_log_hourly_volume, LG.BILLING_LOG_HOURLY_VOLUME_SQL),
    (LG.ingest_event_log, LG.INGEST_EVENT_LOG_SQL),
    (LG.ingest_weighted_event_log, LG.INGEST_WEIGHTED_EVENT_LOG_SQL),
    (LG.event_log_rejects, LG.EVENT_LOG_REJECTS_SQL),
    (LG.feature_schema_positions, LG.FEATURE_SCHEMA_POSITIONS_SQL),
    (LG.feature_log_extract, LG.FEATURE_LOG_EXTRACT_SQL),
    (LG.select_named_features, LG.SELECT_NAMED_FEATURES_SQL),
    (LG.category_click_report, LG.CATEGORY_CLICK_REPORT_SQL),
    (LG.billing_log_reconciliation, LG.BILLING_LOG_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_jobs_match_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, tables), tables, sql)


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "log_offset bigint, line string")


def test_weighted_parse_and_extract_hand_case(spark):
    # Log lines made up for the test, including deliberately broken ones.
    lines = _lines(spark, [
        "100\tu1\td1\t1\t2.0\tsport\tnba",
        "100\tu1\td1\t1\t2.0\tsport\t",
        "100\tu1\td1\t0\t1.0",
        "100\tu1\td1\t1.5\t1.0\ta\tb",
        "100\tu1",
    ])
    parsed = {r.log_offset: r for r in LG.parse_event_log(lines, weighted=True).collect()}
    assert parsed[0].feature == "sport\tnba" and parsed[0].weight == 2.0 and parsed[0].label == 1
    assert parsed[1].feature == "sport"
    assert parsed[2].feature == ""
    assert parsed[3].timestamp is None and parsed[3].feature is None
    assert parsed[4].userid is None
    schema = spark.createDataFrame([(1, "0\tct"), (2, "junk"), (3, "1\tsct")], "line_no int, line string")
    positions = LG.schema_positions(schema)
    events = LG.parse_event_log(lines, weighted=True)
    out = LG.extract_features(events, LG.resolve_positions(positions, ("ct", "sct"))).collect()
    assert [(r.log_offset, r.ct, r.sct) for r in out] == [(0, "sport", "nba")]
    reasons = {r.log_offset: r.reason for r in LG.event_log_reject_rows(lines).collect()}
    assert reasons == {3: "bad_label", 4: "too_few_fields"}


def test_schema_positions_last_line_wins_and_blanks(spark):
    schema = spark.createDataFrame(
        [(1, "0\tct"), (2, "# comment"), (3, "x\tbad"), (4, "3\tsrc"), (5, " 2 \tsrc"), (6, "-1\tneg"), (7, "")],
        "line_no int, line string",
    )
    got = dict(map(tuple, LG.schema_positions(schema).select("name", "position").collect()))
    assert got == {"ct": 0, "src": 2, "neg": -1}


def test_billing_log_tagging_hand_case(spark):
    # Billing log lines made up for the test; the third has deliberately cut-off JSON.
    props_num = '{"charge_timestamp": 1440033000000}'
    props_txt = '{"charge_timestamp": "1440032999999"}'
    lines = _lines(spark, [
        "\t".join(["a", "b", "click", "h", "r", "t", "/q", "{}", props_num, "2015-08-20", "1"]) + " \r",
        "\t".join(["", "b", "show", "h", "r", "t", "/q", "{}", props_txt, "2015-08-20", "1"]),
        "\t".join(["a", "b", "show", "h", "r", "t", "/q", "{}", '{"charge_timestamp": 14400', "2015-08-20", "1"]),
        "a\tb\tshort",
        "",
    ])
    tagged = {r.log_offset: r for r in LG.tag_billing_log(lines).collect()}
    assert tagged[0].ten_minute == 2400055 and tagged[0].p_hour == "1"
    assert tagged[1].request_timestamp == "" and tagged[1].ten_minute == 2400054
    assert tagged[2].ten_minute is None
    assert tagged[3].action == "short" and tagged[3].properties is None
    rejects = {r.log_offset: r.reason for r in LG.billing_log_reject_rows(lines).collect()}
    assert rejects == {2: "no_charge_time", 3: "short", 4: "short"}


def test_charge_time_needs_one_whole_json_object(spark):
    from pyspark.sql import functions as F

    from audiencelab.functions.logs import json_charge_ms

    # JSON texts made up for the test, several deliberately malformed.
    vals = [
        ('{"charge_timestamp": 7}', 7), ('{"charge_timestamp": "8"}', 8), ('{"charge_timestamp": 7}trailing', None),
        ('{"charge_timestamp": 7, "x": ', None), ('{"charge_timestamp": 1.5e3}', None), ('{"charge_timestamp": null}', None),
        ('{"other": 1}', None), ("not json", None), ('  {"charge_timestamp": -3}  ', -3),
    ]
    df = spark.createDataFrame([(v,) for v, _ in vals], "p string")
    got = [r.ms for r in df.select(json_charge_ms(F.col("p")).alias("ms")).collect()]
    assert got == [w for _, w in vals]
