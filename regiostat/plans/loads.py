"""Loading a whole delivery, and keeping a record of the lines that are too short to load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.plans.audits import quarantine_bad_lines
from regiostat.sources import catalog, parsed
from regiostat.sources.lines import WIDTHS, classify
from regiostat.sources.storage import publish, shared_folder

#: The typed table made of each line table.
TYPED_TABLES = {
    "vote_lines": ("station_results", parsed.load_station_results),
    "offence_lines": ("offence_counts", parsed.load_offence_counts),
    "jobless_lines": ("jobless_quarters", parsed.load_jobless_quarters),
    "wage_lines": ("hourly_wages", parsed.load_hourly_wages),
    "dept_lines": ("departments", parsed.load_departments),
}


def load_delivery(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the typed tables of a delivery and one quarantine, and balance their lines.

    All six tables are one version of `out_dir` and become visible together,
    in place of those of an earlier run (`storage.newest` finds them).

    Returns per line table: its lines; headers, the copies of the header
    line; quarantined, its rows in the written quarantine; accepted, the
    lines wide enough to load; rows_written, the rows of its written table.
    Lines are counted in the input and in what was written, so the three
    parts add up to all lines only if none was lost.
    """
    def write(folder: str) -> None:
        for name, (target, load) in TYPED_TABLES.items():
            load(tables[name]).write.parquet(f"{folder}/{target}")
        quarantine_bad_lines(tables).write.parquet(f"{folder}/quarantine")

    folder = publish(spark, out_dir, write)
    bad = spark.read.parquet(f"{folder}/quarantine")
    balance = []
    for name, (target, _) in TYPED_TABLES.items():
        written = spark.read.parquet(f"{folder}/{target}").agg(F.count(F.lit(1))).scalar()
        quarantined = bad.where(F.col("table_name") == name).agg(F.count(F.lit(1))).scalar()
        balance.append(classify(tables[name], WIDTHS[name]).agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(F.col("kind") == "header").alias("headers"),
            F.count_if(F.col("kind") == "data").alias("accepted")).select(
                F.lit(name).alias("table_name"), "lines", "headers", quarantined.alias("quarantined"), "accepted",
                written.alias("rows_written")))
    return reduce(DataFrame.unionByName, balance)


def record_bad_lines(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> str:
    """Write the short lines of the given line tables as the newest version of `out_dir`; its folder."""
    return publish(spark, out_dir, lambda folder: quarantine_bad_lines(tables).write.parquet(folder))


def quarantine_folder(spark: SparkSession, table: str) -> str:
    """Where the short lines of a line table are recorded."""
    return f"{shared_folder(spark)}/regiostat-quarantine/{table}"


def recorded_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A line table of the data folder, after its short lines were written to the quarantine."""
    table = catalog.lines(spark, data_dir, name)
    record_bad_lines(spark, {name: table}, quarantine_folder(spark, name))
    return table
