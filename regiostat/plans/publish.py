"""Publishing the five reports, and running SQL over the delivered tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.plans import reports
from regiostat.sources import parsed
from regiostat.sources.sinks import read_text, same_rows, write_parquet, write_text
from regiostat.sources.storage import publish

REPORT_NAMES = ("vote_share_by_department", "annual_unemployment", "top_offence_communes",
                "wages_by_department", "election_factors")


def build_reports(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five reports over the line tables, by name."""
    return {
        "vote_share_by_department": reports.vote_share_by_department(tables["vote_lines"]),
        "annual_unemployment": reports.annual_unemployment(tables["jobless_lines"]),
        "top_offence_communes": reports.top_offence_communes(tables["offence_lines"]),
        "wages_by_department": reports.wages_by_department(tables["wage_lines"],
                                                           tables["dept_lines"]),
        "election_factors": reports.election_factors(tables["vote_lines"], tables["jobless_lines"],
                                                     tables["wage_lines"]),
    }


def _strings_as_text(df: DataFrame) -> DataFrame:
    return df.select(*[F.coalesce(F.col(f.name), F.lit("")).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name)
                       for f in df.schema.fields])


def publish_reports(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each report as Parquet and as `;` text under `out_dir`, then verify both copies.

    A report's two copies, `parquet` and `text`, are one version of the folder
    with its name (`storage.newest` finds it) and become visible together.  If
    a run stops midway, the earlier report stays.

    Returns one row per report: its name, the rows written and whether the
    text copy, read back with numbers reparsed, equals the Parquet copy.
    Empty strings and NULLs both appear as empty text fields, so strings are
    compared with NULL read as empty.
    """
    rows = []
    for name, df in build_reports(tables).items():
        def write(folder: str) -> None:
            write_parquet(df, f"{folder}/parquet")
            write_text(spark.read.parquet(f"{folder}/parquet"), f"{folder}/text")

        folder = publish(spark, f"{out_dir}/{name}", write)
        written = spark.read.parquet(f"{folder}/parquet")
        back = read_text(spark, f"{folder}/text", written.schema)
        check = same_rows(_strings_as_text(written), back)
        count = written.select(F.count(F.lit(1))).scalar()
        rows.append(check.select(F.lit(name).alias("report"), count.alias("rows"),
                                 F.col("same").alias("text_matches")))
    return reduce(lambda a, b: a.unionByName(b), rows)


def parsed_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The typed tables derived from the line tables, under short names."""
    return {
        "stations": parsed.load_station_results(tables["vote_lines"]),
        "offences": parsed.load_offence_counts(tables["offence_lines"]),
        "jobless_quarters": parsed.load_jobless_quarters(tables["jobless_lines"]),
        "wages": parsed.load_hourly_wages(tables["wage_lines"]),
        "departments": parsed.load_departments(tables["dept_lines"]),
    }


def sql_over_tables(spark: SparkSession, query: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run a user's SQL over DataFrames named in `tables`.

    Each table is referenced in the query as `{name}`; Spark binds the
    DataFrames directly, without registering session-wide views.
    """
    return spark.sql(query, **tables)


EXAMPLE_QUERY = """
SELECT d.dept_name,
       count(*) AS stations,
       sum(s.voters) AS voters,
       round(100.0 * sum(s.voters) / sum(s.registered), 2) AS turnout
FROM {stations} AS s
JOIN (SELECT dept_code, min(dept_name) AS dept_name FROM {departments} GROUP BY dept_code) AS d
  ON s.dept_code = d.dept_code
GROUP BY d.dept_name
ORDER BY d.dept_name
"""
