"""Publishing, text files shared among tasks, whole deliveries and the record of short lines."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from regiostat import jobs
from regiostat.plans import audits, loads, publish
from regiostat.sources import storage
from regiostat.sources.catalog import LINE_TABLES, lines
from regiostat.sources.files import read_text_lines
from tests.helpers import same_rows, spark_rows


def test_a_failed_run_leaves_the_old_version(spark, tmp_path):
    path = str(tmp_path / "report")
    storage.publish(spark, path, lambda folder: spark.range(3).write.parquet(folder))

    def stopped(folder):
        spark.range(9).write.parquet(folder)
        raise RuntimeError("stopped midway")

    with pytest.raises(RuntimeError):
        storage.publish(spark, path, stopped)
    assert spark.read.parquet(storage.newest(spark, path)).count() == 3
    storage.publish(spark, path, lambda folder: spark.range(4).write.parquet(folder))
    assert spark.read.parquet(storage.newest(spark, path)).count() == 4
    assert storage.publish(spark, path, stopped, version=1) == storage.newest(spark, path)  # a repeated batch


def test_a_failed_report_leaves_the_published_ones(spark, data_root, tmp_path, monkeypatch):
    tables = {name: lines(spark, f"{data_root}/sf0.001", name) for name in LINE_TABLES}
    report = {"annual_unemployment": publish.reports.annual_unemployment(tables["jobless_lines"])}
    monkeypatch.setattr(publish, "build_reports", lambda _: report)
    out = str(tmp_path / "out")
    publish.publish_reports(spark, tables, out)
    before = storage.newest(spark, f"{out}/annual_unemployment")

    def stopped(df, path):
        raise RuntimeError("no space")

    monkeypatch.setattr(publish, "write_text", stopped)
    with pytest.raises(RuntimeError):
        publish.publish_reports(spark, tables, out)
    assert storage.newest(spark, f"{out}/annual_unemployment") == before


def test_one_text_file_is_shared_by_several_tasks(spark, tmp_path):
    draw = random.Random(3)
    folder = tmp_path / "text files" / "a+b %20é"
    folder.mkdir(parents=True)
    texts = [draw.choice(["", "x" * draw.randint(0, 90), "é;1", "with return\r"]) for _ in range(30_000)]
    (folder / "one.txt").write_bytes("".join(f"{t}\n" for t in texts).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert spark.read.text(str(folder)).rdd.getNumPartitions() >= 8
        got = read_text_lines(spark, str(tmp_path / "text files"), keep_returns=True)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")  # as if there were other machines by now
        rows = sorted(map(tuple, got.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == [("a+b %20é/one.txt", n, t) for n, t in enumerate(texts, 1)]


def test_a_delivery_is_loaded_in_one_run_and_again(spark, data_root, tmp_path):
    tables = {name: lines(spark, f"{data_root}/odd", name) for name in LINE_TABLES}
    runs = [loads.load_delivery(spark, tables, str(tmp_path / "loaded")).collect() for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == 5
    assert all(r.lines == r.headers + r.quarantined + r.accepted for r in runs[0])
    folder = storage.newest(spark, str(tmp_path / "loaded"))
    assert same_rows(spark_rows(spark.read.parquet(f"{folder}/quarantine")), spark_rows(audits.quarantine_bad_lines(tables)))
    for name, (target, load) in loads.TYPED_TABLES.items():
        assert same_rows(spark_rows(spark.read.parquet(f"{folder}/{target}")), spark_rows(load(tables[name])))


@pytest.mark.parametrize(("job", "tables"), [
    (jobs.load_station_results, ["vote_lines"]), (jobs.load_offence_counts, ["offence_lines"]),
    (jobs.load_jobless_quarters, ["jobless_lines"]), (jobs.load_hourly_wages, ["wage_lines"]),
    (jobs.load_departments, ["dept_lines"]), (jobs.vote_share_by_department, ["vote_lines"]),
    (jobs.annual_unemployment, ["jobless_lines"]), (jobs.top_offence_communes, ["offence_lines"]),
    (jobs.wages_by_department, ["wage_lines", "dept_lines"]),
    (jobs.election_factors, ["vote_lines", "jobless_lines", "wage_lines"])])
def test_loads_and_reports_record_short_lines(spark, tmp_path, job, tables):
    for k, name in enumerate(LINE_TABLES):  # made-up lines: a header, then a blank and a short one
        rows = [("f", 1, ";".join(["h"] * 170)), ("f", 2, ""), ("f", 3, f"only;{k}")]
        spark.createDataFrame(rows, "source_file string, line_no bigint, line string").write.parquet(f"{tmp_path}/{name}.parquet")
    job(spark, str(tmp_path))
    for name in tables:
        written = spark.read.parquet(storage.newest(spark, loads.quarantine_folder(spark, name)))
        text = f"only;{LINE_TABLES.index(name)}"
        assert sorted(map(tuple, written.collect())) == [(name, "f", 2, 1, ""), (name, "f", 3, 2, text)]


def test_archives_are_opened_once(spark, tmp_path):
    import zipfile

    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        archive.writestr("f.txt", "h;h\n1;2\n")
    from regiostat.sources.files import read_zipped_lines

    table = read_zipped_lines(spark, str(tmp_path))
    (tmp_path / "a.zip").write_bytes(b"")  # later steps must not need it
    assert table.agg(F.count(F.lit(1))).first()[0] == 2
