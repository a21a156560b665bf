"""Text readers and generic column helpers on small files the tests write."""

from audiencelab.functions.columns import columns_to_rows, concat_columns
from audiencelab.plans import logs as LG
from audiencelab.sources import sinks, text


def test_scan_segments_keeps_blanks_and_nulls(spark, tmp_path):
    p = tmp_path / "seg.tsv"
    p.write_text("A\tu1\nA\tu2 \n\tu3\nB\nC\tu4\textra\n", encoding="utf-8")
    got = sorted(map(tuple, text.scan_segments(spark, str(p)).collect()), key=repr)
    assert got == sorted([("A", "u1"), ("A", "u2 "), (None, "u3"), ("B", None), ("C", "u4")], key=repr)


def test_side_file_lines_and_positions(spark, tmp_path):
    p = tmp_path / "schema.txt"
    p.write_text("0\tct\n# note\n1\tsct\n\n2\tct\n", encoding="utf-8")
    lines = text.scan_feature_schema(spark, str(p))
    assert sorted(map(tuple, lines.collect())) == [(1, "0\tct"), (2, "# note"), (3, "1\tsct"), (4, ""), (5, "2\tct")]
    assert dict(map(tuple, LG.schema_positions(lines).select("name", "position").collect())) == {"ct": 2, "sct": 1}


def test_term_list_file(spark, tmp_path):
    p = tmp_path / "terms.txt"
    p.write_text("sport\nTech \nsport", encoding="utf-8")
    assert sorted(map(tuple, text.scan_term_list(spark, str(p)).collect())) == [(0, "sport"), (1, "Tech "), (2, "sport")]


def test_billing_log_files_tagged(spark, tmp_path):
    # A log file made up for the test, with one deliberately short line.
    p = tmp_path / "log.txt"
    good = "\t".join(["a", "b", "click", "h", "r", "t", "/q", "{}", '{"charge_timestamp": 1440033000000}', "2015-08-20", "1"])
    p.write_text(good + "\nshort\n", encoding="utf-8")
    tagged = LG.tag_billing_log(text.scan_lines(spark, str(p))).collect()
    assert sorted(r.ten_minute is None for r in tagged) == [False, True]
    assert len({r.log_offset for r in tagged}) == 2


def test_tsv_round_trip_keeps_empty_apart_from_null(spark, tmp_path):
    df = spark.createDataFrame([("", 1, 0.5), (None, None, None), (" x ", 2, 1e-05)], "s string, n bigint, d double")
    sinks.sink_tsv(df, str(tmp_path / "t"))
    back = sinks.scan_tsv(spark, str(tmp_path / "t"), "s string, n bigint, d double")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_concat_and_columns_to_rows(spark):
    df = spark.createDataFrame([("a", "b", None), ("a", "b", "c")], "x string, y string, z string")
    assert [r.k for r in df.select(concat_columns(["x", "y", "z"]).alias("k")).collect()] == [None, "abc"]
    rows = columns_to_rows(df.limit(1), ["x"], ["y", "z"]).collect()
    assert [(r.x, r.position, r.value) for r in rows] == [("a", 0, "b"), ("a", 1, None)]


def test_tsv_round_trip_of_difficult_values(spark, tmp_path):
    # Made-up values that text tables can't hold as they are.
    values = ["a\tb", "a\nb", "a\rb", "#tag", "\\", "\\N", "\\t", "\\\\N\t", "", None, " a ", '"q"', "\x00", "\\e"]
    rows = [(v, w) for v in values for w in values]
    for name, compression in (("plain", None), ("packed", "bzip2")):
        df = spark.createDataFrame(rows, "first string, second string")
        sinks.sink_tsv(df, str(tmp_path / name), compression=compression)
        back = sinks.scan_tsv(spark, str(tmp_path / name), "first string, second string")
        assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_partitioned_tsv_keeps_every_folder_value(spark, tmp_path):
    rows = [("u1", ""), ("u2", None), ("u\t3", "#a/b=c"), ("u4", "\\e"), ("u5", "x\ny")]
    df = spark.createDataFrame(rows, "user_id string, keyword string")
    sinks.sink_partitioned_tsv(df, str(tmp_path / "p"), "keyword")
    back = sinks.scan_tsv(spark, str(tmp_path / "p"), "user_id string, keyword string", partition_cols=("keyword",))
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
