"""Locating the delivered tables inside a data folder.

A data folder holds one Parquet dataset per table, named `<table>.parquet`:
the five line tables and the `station_reports` feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regiostat.sources.lines import read_line_table

LINE_TABLES = ("vote_lines", "offence_lines", "jobless_lines", "wage_lines", "dept_lines")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A line table (source_file, line_no, line) of the data folder."""
    return read_line_table(spark, table_path(data_dir, name))


def reports_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station message feed, read as a bounded table."""
    return spark.read.parquet(table_path(data_dir, "station_reports"))
