"""Streaming jobs: results do not depend on batch sizes, arrival in waves or restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from regiostat.plans import feed as feed_plans
from regiostat.sources.keyed import KeyedTable
from regiostat.streaming import feed, rules
from tests.helpers import same_rows, spark_rows


@pytest.fixture(scope="module")
def waves(spark, sf001, tmp_path_factory):
    """The sf0.01 feed cut into four Parquet files by arrival, plus a folder to land them in."""
    root = tmp_path_factory.mktemp("feed")
    source = spark.read.parquet(f"{sf001}/station_reports.parquet")
    bounds = source.approxQuantile("report_id", [0.25, 0.5, 0.75], 0.0)
    cuts = [float("-inf")] + bounds + [float("inf")]
    paths = []
    for i in range(4):
        part = source.where((F.col("report_id") > cuts[i]) & (F.col("report_id") <= cuts[i + 1]))
        path = str(root / f"staged/part{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return source, paths, root


def _land(paths, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(landing, f"w{i}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(path, name), target)


def test_station_state_in_waves_with_restarts(spark, waves):
    source, paths, root = waves
    landing, work = str(root / "land-state"), str(root / "work-state")
    for upto in (1, 3, 4, 4):
        _land(paths, landing, upto)
        stations, totals = feed.station_state_job(spark, landing, work, files_per_trigger=1)
    expected = feed.current_by_station(source)
    assert same_rows(spark_rows(stations.select(*expected.columns)), spark_rows(expected))
    assert totals.agg(F.sum("stations")).first()[0] == expected.count()


def test_dedup_in_waves_matches_one_pass(spark, waves):
    source, paths, root = waves
    landing, work = str(root / "land-dedup"), str(root / "work-dedup")
    for upto in (2, 4):
        _land(paths, landing, upto)
        got = feed.feed_message_dedup(spark, landing, work, files_per_trigger=1)
    expected = feed.earliest_delivery(source).select(*feed.FEED_COLUMNS)
    assert same_rows(spark_rows(got), spark_rows(expected))
    # what is written, not only what is returned, has each report once
    table = KeyedTable(spark, f"{work}/deduplicated", ["digest", "digest2"], f"{rules.FEED_SCHEMA}, digest bigint, digest2 bigint")
    written = spark.read.parquet(*table.current().values())
    assert written.count() == written.select("report_id").distinct().count() == expected.count()


def test_quarantines_do_not_repeat_after_restart(spark, waves):
    source, paths, root = waves
    landing, work = str(root / "land-late"), str(root / "work-late")
    for upto in (1, 2, 4, 4):
        _land(paths, landing, upto)
        late = feed.late_report_quarantine(spark, landing, work)
        bad = feed.malformed_report_quarantine(spark, landing, work)
    messages = feed_plans.messages(source)
    assert same_rows(spark_rows(late), spark_rows(feed.late_messages(messages)))
    assert same_rows(spark_rows(bad), spark_rows(feed.malformed_messages(messages)))
    assert late.count() == late.select("report_id").distinct().count()


def test_windows_in_waves_match_one_pass(spark, waves):
    source, paths, root = waves
    landing, work = str(root / "land-win"), str(root / "work-win")
    for upto in (1, 2, 3, 4):
        _land(paths, landing, upto)
        got = feed.reporting_progress_by_window(spark, landing, work)
    rows = feed._window_rows(feed_plans.messages(source))
    expected = feed.window_counts(rows)
    assert same_rows(spark_rows(got), spark_rows(expected))
    published = spark.read.parquet(f"{work}/windows")
    assert published.count() == published.select("window_start").distinct().count()
    assert published.count() > 0


def test_stations_reporting_in_waves(spark, waves):
    source, paths, root = waves
    landing, work = str(root / "land-count"), str(root / "work-count")
    for upto in (2, 4):
        _land(paths, landing, upto)
        got = feed.approx_stations_reporting(spark, landing, work)
    expected = source.groupBy("dept_code").agg(
        F.count_distinct("dept_code", "commune_code", "station_code").cast("double").alias("n"))
    assert same_rows(spark_rows(got), spark_rows(expected))


def test_jobs_start_on_an_empty_landing_folder(spark, waves, tmp_path):
    source, paths, root = waves
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    os.makedirs(landing)
    stations, totals = feed.station_state_job(spark, landing, work)
    assert stations.count() == totals.count() == 0
    _land(paths, landing, 4)
    stations, _ = feed.station_state_job(spark, landing, work)
    assert stations.count() == feed.current_by_station(source).count()


def _message(minute: int, seq: int, registered: int, report_id: int, station: str = "1") -> tuple:
    received = dt.datetime(2022, 4, 10, 18, minute)
    return (report_id, received, received, "01", "01001", station, seq, "final", registered, 5, None, 0, 5, [1] * 12, None)


# Made-up messages: (minute, seq, registered, report_id).  The third repeats the values of the second,
# the fourth is older than the second in seq, and the last has the time of the one before it.
MESSAGES = [(1, 1, 100, 1), (5, 2, 200, 2), (9, 3, 200, 3), (11, 1, 999, 4), (20, 4, 300, 5), (20, 4, 400, 6)]


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4, 5], [5, 4, 3, 2, 1, 0], [2, 0, 5, 1, 3, 4]])
def test_history_is_the_same_for_any_arrival(spark, tmp_path, order):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    for turn, at in enumerate(order):
        rows = [_message(*MESSAGES[at]), _message(*MESSAGES[order[0]])]  # the first message arrives again and again
        spark.createDataFrame(rows, rules.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        if turn % 2:  # stopped and started again
            feed.station_result_history(spark, landing, work, files_per_trigger=1)
    got = feed.station_result_history(spark, landing, work, files_per_trigger=2).orderBy("version").collect()
    assert [(r.version, r.valid_from.minute, r.valid_to and r.valid_to.minute, r.registered, r.report_id) for r in got] == [
        (1, 1, 5, 100, 1), (2, 5, 20, 200, 2), (3, 20, None, 400, 6)]


def test_a_late_message_reopens_a_closed_span(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    spans = []
    for rows in ([(1, 1, 100, 1), (9, 3, 100, 3)], [(5, 2, 200, 2)]):
        spark.createDataFrame([_message(*r) for r in rows], rules.FEED_SCHEMA).write.mode("append").parquet(landing)
        got = feed.station_result_history(spark, landing, work).orderBy("version").collect()
        spans.append([(r.valid_from.minute, r.valid_to and r.valid_to.minute, r.registered) for r in got])
    assert spans == [[(1, None, 100)], [(1, 5, 100), (5, 9, 200), (9, None, 100)]]


def test_a_batch_touches_only_its_buckets_and_counts_once(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"], "k int, n bigint", buckets=8)

    def total(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    table.merge(spark.range(100).selectExpr("cast(id as int) as k", "1L as n"), 0, total)
    before = table.current()
    for _ in range(2):  # the second is the same batch again
        table.merge(spark.createDataFrame([(7, 5)], "k int, n bigint"), 1, total)
    changed = [bucket for bucket, folder in table.current().items() if before[bucket] != folder]
    assert len(changed) == len(table.superseded()) == 1
    assert {r.k: r.n for r in table.read().collect()} == {k: 6 if k == 7 else 1 for k in range(100)}
