"""Results do not depend on line order, partitioning or how lines are cut into files."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from regiostat.plans import election, offences, reports
from regiostat.sources import parsed
from regiostat.sources.catalog import lines
from tests.helpers import same_rows, spark_rows


def shuffled(df, parts):
    return df.orderBy(F.rand(seed=parts)).repartition(parts)


def recut(df):
    """The same lines cut into files of 50 lines (header first in every file)."""
    header = df.where(F.col("line_no") == 1).select(F.min_by("line", "source_file")).first()[0]
    body = df.where(F.col("line") != header)
    n = F.row_number().over(Window.orderBy("source_file", "line_no")) - 1
    numbered = body.withColumn("n", n)
    data = numbered.select(F.concat(F.lit("cut/"), F.format_string("%05d", (F.col("n") / 50).cast("int")))
                           .alias("source_file"), (F.col("n") % 50 + 2).cast("long").alias("line_no"), "line")
    heads = data.select("source_file").distinct().select(
        "source_file", F.lit(1).cast("long").alias("line_no"), F.lit(header).alias("line"))
    return data.unionByName(heads)


PLANS = {
    "vote_share_by_department": lambda t: reports.vote_share_by_department(t["vote_lines"]),
    "election_factors": lambda t: reports.election_factors(t["vote_lines"], t["jobless_lines"],
                                                           t["wage_lines"]),
    "top_offence_communes": lambda t: reports.top_offence_communes(t["offence_lines"]),
    "load_station_results": lambda t: parsed.load_station_results(t["vote_lines"]),
    "official_share_by_department": lambda t: election.official_share_by_department(t["vote_lines"]),
    "offences_by_department_year": lambda t: offences.offences_by_department_year(t["offence_lines"]),
}


@pytest.fixture(scope="module")
def tables(spark, sf001):
    names = ("vote_lines", "jobless_lines", "wage_lines", "offence_lines")
    return {n: lines(spark, sf001, n) for n in names}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_permuted_and_repartitioned_lines(tables, name):
    base = spark_rows(PLANS[name](tables))
    for parts in (1, 5, 13):
        moved = {k: shuffled(v, parts) for k, v in tables.items()}
        assert same_rows(spark_rows(PLANS[name](moved)), base), parts


@pytest.mark.parametrize("name", ["vote_share_by_department", "load_station_results",
                                  "official_share_by_department"])
def test_file_boundaries(tables, name):
    base = spark_rows(PLANS[name](tables))
    cut = dict(tables, vote_lines=recut(tables["vote_lines"]))
    assert same_rows(spark_rows(PLANS[name](cut)), base)
