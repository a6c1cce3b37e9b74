"""Every query with expected-result SQL gives the same rows in Spark and DuckDB."""

from __future__ import annotations

import pytest

from regiostat import jobs
from regiostat.oracles import oracle_queries
from tests.helpers import duck_rows, first_difference, same_rows, spark_rows

# Queries whose values are unrounded doubles are compared to 6 decimals.
UNROUNDED = {
    "load_station_results", "offence_trend_by_commune", "reporting_latency_by_department",
    "station_share_outliers", "unemployment_forecast_2022", "unweighted_share_bias",
    "vote_share_regression", "vote_unemployment_correlation", "turnout_outlier_communes", "election_night_projection",
}

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_expected_sql(spark, data_root, name, folder):
    job = getattr(jobs, name, None)
    if job is None:
        pytest.skip("reads stand-in delivered files; checked with the entry-point tests")
    data_dir = f"{data_root}/{folder}"
    cols, expected = duck_rows(oracle_queries()[name], data_dir)
    df = job(spark, data_dir)
    assert df.columns == cols
    got = spark_rows(df)
    assert same_rows(got, expected, approx=name in UNROUNDED), first_difference(got, expected)
