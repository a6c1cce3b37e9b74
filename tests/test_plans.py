"""Physical plan checks: no cartesian products, no Python in the reports, top-k and pruning."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from regiostat import jobs

# Jobs that run work while being built (streaming runs, model fits, iterations).
EAGER = {"live_department_totals", "station_upsert", "late_report_quarantine",
         "malformed_report_quarantine", "feed_message_dedup", "approx_stations_reporting",
         "reporting_progress_by_window", "publish_reports", "department_similarity_components",
         "station_profile_clusters", "work_folder"}
BATCH_JOBS = sorted(name for name, fn in vars(jobs).items()
                    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "")
                    == "regiostat.jobs" and name not in EAGER)
REPORTS = ["vote_share_by_department", "annual_unemployment", "top_offence_communes",
           "wages_by_department", "election_factors"]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cartesian_product(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_top_offences_is_a_top_k(spark, sf001):
    plan = plan_of(jobs.top_offence_communes(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_line_scans_read_only_line_columns(spark, sf001):
    plan = plan_of(jobs.election_factors(spark, sf001))
    assert "ReadSchema: struct<source_file:string,line_no:bigint,line:string>" in plan
    assert "EqualTo(line_no,1)" in plan


@pytest.mark.parametrize("name", ["offence_rate_by_commune", "station_count_consistency", "offence_suspect_lines",
                                  "official_share_by_department", "top_offence_communes"])
def test_lines_are_split_once_and_never_sorted(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1
    assert not re.search(r"SortAggregate\(key=\[[^]]", plan)
