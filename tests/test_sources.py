"""File readers, number parsing and report publishing."""

from __future__ import annotations

import zipfile

from pyspark.sql import functions as F

from regiostat.functions.numbers import mean_half_up, to_decimal, to_integer, to_number, truncated
from regiostat.plans import publish
from regiostat.sources.catalog import LINE_TABLES, lines
from regiostat.sources.files import read_text_lines, read_zipped_lines
from regiostat.sources.lines import classify, short_lines
from regiostat.sources.storage import newest

# Made-up file content: a header, CRLF and LF endings, blank lines, a repeated header.
CONTENT = "h0;h1;h2\n1;2;3\r\n\na;b\nh0;h1;h2\n4;5;6\n\n"
EXPECTED = [(1, "h0;h1;h2"), (2, "1;2;3"), (3, ""), (4, "a;b"), (5, "h0;h1;h2"), (6, "4;5;6"), (7, "")]


def test_text_and_zip_readers_agree(spark, tmp_path):
    (tmp_path / "plain" / "d1").mkdir(parents=True)
    (tmp_path / "plain" / "d1" / "f.txt").write_text(CONTENT, encoding="utf-8")
    (tmp_path / "plain" / "g.txt").write_text("h0;h1;h2\nlast;line;unterminated", encoding="utf-8")
    (tmp_path / "zips").mkdir()
    with zipfile.ZipFile(tmp_path / "zips" / "a.zip", "w") as z:
        z.writestr("d1/f.txt", CONTENT)
    with zipfile.ZipFile(tmp_path / "zips" / "b.zip", "w") as z:
        z.writestr("g.txt", "h0;h1;h2\nlast;line;unterminated")
    plain = read_text_lines(spark, str(tmp_path / "plain"), "*.txt").orderBy("source_file", "line_no")
    zipped = read_zipped_lines(spark, str(tmp_path / "zips")).orderBy("source_file", "line_no")
    got_plain = [tuple(r) for r in plain.collect()]
    assert got_plain == [tuple(r) for r in zipped.collect()]
    assert got_plain[:7] == [("d1/f.txt", n, t) for n, t in EXPECTED]
    assert got_plain[7:] == [("g.txt", 1, "h0;h1;h2"), ("g.txt", 2, "last;line;unterminated")]


def test_classification_of_lines(spark, tmp_path):
    (tmp_path / "f").mkdir()
    (tmp_path / "f" / "a.txt").write_text(CONTENT, encoding="utf-8")
    df = read_text_lines(spark, str(tmp_path / "f"))
    kinds = [r.kind for r in classify(df, 3).orderBy("line_no").collect()]
    assert kinds == ["header", "data", "blank", "short", "header", "data", "blank"]
    bad = short_lines(df, 3, "t").orderBy("line_no").collect()
    assert [(r.line_no, r.fields) for r in bad] == [(3, 1), (4, 2), (7, 1)]


def test_number_reading(spark):
    texts = ["20.00", " 3 ", "1,5", "NA", "", "1e5", "Infinity", "1f", "+.5", "-0.5", "2.", "021", "2A"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(to_number("t").alias("n"), to_integer("t").alias("i"),
                     truncated("t").alias("y")).collect()
    assert [r.n for r in rows] == [20.0, 3.0, None, None, None, None, None, None, 0.5, -0.5, 2.0, 21.0, None]
    assert [r.i for r in rows] == [None, 3, None, None, None, None, None, None, None, None, None, 21, None]
    assert [r.y for r in rows] == [20, 3, None, None, None, None, None, None, 0, 0, 2, 21, None]


def test_exact_mean_rounding(spark):
    cases = [(["20.00", "25.01"], 22.51), (["-0.005", "-0.01"], -0.01), (["1.005"], 1.01),
             (["0.004", "0.005"], 0.0), (["0.0051", "0.0049", "0.005"], 0.01)]
    for values, expected in cases:
        df = spark.createDataFrame([(v,) for v in values], "v string")
        got = df.agg(mean_half_up(F.sum(to_decimal("v")), F.count(to_decimal("v"))).alias("m")).first().m
        assert got == expected, (values, got)


def test_publish_writes_and_verifies_reports(spark, sf001, tmp_path):
    tables = {name: lines(spark, sf001, name) for name in LINE_TABLES}
    out = str(tmp_path / "reports")
    first = {r.report: (r.rows, r.text_matches) for r in
             publish.publish_reports(spark, tables, out).collect()}
    assert set(first) == set(publish.REPORT_NAMES)
    assert all(ok for _, ok in first.values())
    expected = {name: df.count() for name, df in publish.build_reports(tables).items()}
    assert {k: v[0] for k, v in first.items()} == expected
    again = {r.report: r.rows for r in publish.publish_reports(spark, tables, out).collect()}
    assert again == expected
    back = spark.read.parquet(f"{newest(spark, f'{out}/top_offence_communes')}/parquet")
    assert back.count() == expected["top_offence_communes"]
    header = spark.read.text(f"{newest(spark, f'{out}/wages_by_department')}/text").first().value
    assert header.startswith("dept_name;wage_all;")


def test_sql_over_tables_binds_named_frames(spark, sf001):
    tables = {name: lines(spark, sf001, name) for name in LINE_TABLES}
    named = {**tables, **publish.parsed_tables(tables)}
    got = publish.sql_over_tables(
        spark, "SELECT dept_code, count(*) AS n FROM {stations} GROUP BY dept_code", named)
    direct = named["stations"].groupBy("dept_code").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, direct.collect()))


def test_command_line_runs_a_job(spark, tmp_path, data_root):
    from regiostat.__main__ import available, main
    assert "vote_share_by_department" in available()
    main(["run", "annual_unemployment", f"{data_root}/sf0.001", str(tmp_path / "out"), "--format", "text"])
    head = spark.read.text(str(tmp_path / "out")).first().value
    assert head == "dept_name;q1;q2;q3;q4;unemployment_rate"


def test_reading_never_raises_under_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    df = spark.createDataFrame([("99999999999999999999",), ("-1e400",), ("12345678901234567890.5",)], "t string")
    rows = df.select(truncated("t").alias("y"), to_integer("t").alias("i"), to_number("t").alias("n")).collect()
    assert [r.y for r in rows] == [None, None, None]
    assert [r.i for r in rows] == [None, None, None]
