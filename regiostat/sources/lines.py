"""Delivered text files as DataFrames of raw lines, and their classification.

A *line table* has one row per physical line of a delivered file:
`source_file` (path of the file), `line_no` (from 1) and `line` (the text
without its line break).  Fields are the pieces of `line` split on every
`;`, with no quoting or trimming, numbered from 0; a blank line has one
empty field.

Every file of one table starts with the same header.  The header is line 1
of the first file in code-point order of `source_file`, and every line equal
to it is dropped wherever it occurs (files are often concatenated, so copies
recur mid-stream).  A non-header line with fewer fields than the table's
layout needs is *short*: it is kept out of the data and reported by
`short_lines` with where it came from.

The header is found with a scalar subquery over `line_no = 1`, which Spark
pushes into the Parquet scan and evaluates once; no action runs on the
driver while a plan is being built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATOR = ";"

# Minimum number of fields of a data line in each delivered file set.
WIDTHS = {
    "vote_lines": 105,
    "offence_lines": 12,
    "jobless_lines": 162,
    "wage_lines": 19,
    "dept_lines": 4,
}

LINE_COLUMNS = ("source_file", "line_no", "line")


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a line table stored as Parquet (source_file, line_no, line)."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def header_of(lines: DataFrame) -> Column:
    """The table's header line, as a scalar subquery column (NULL if empty)."""
    return (lines.where(F.col("line_no") == 1)
            .select(F.min_by("line", "source_file"))
            .scalar())


def split_fields(line: Column | str = "line") -> Column:
    """The fields of a line: split on every separator, empty fields kept."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, SEPARATOR, -1)


def field_count(line: Column | str = "line") -> Column:
    """Number of fields of a line (separators + 1), without building an array."""
    c = F.col(line) if isinstance(line, str) else line
    return (F.length(c) - F.length(F.replace(c, F.lit(SEPARATOR), F.lit(""))) + 1).cast("int")


def classify(lines: DataFrame, width: int) -> DataFrame:
    """Tag each line as `header`, `blank`, `short` or `data`.

    Adds `n_fields` (int) and `kind` (string).  A blank line that is not the
    header is tagged `blank`; for layouts wider than one field it is also
    short.
    """
    header = header_of(lines)
    n = field_count("line")
    is_header = F.coalesce(F.col("line") == header, F.lit(False))
    kind = (F.when(is_header, "header")
            .when(F.col("line") == "", "blank")
            .when(n < width, "short")
            .otherwise("data"))
    return lines.withColumn("n_fields", n).withColumn("kind", kind)


def data_lines(lines: DataFrame, width: int) -> DataFrame:
    """Non-header lines with at least `width` fields, with a `fields` array.

    Repeated lines are kept; callers that need distinct lines deduplicate.
    """
    header = header_of(lines)
    keep = (~F.coalesce(F.col("line") == header, F.lit(False))) & (field_count("line") >= width)
    return lines.where(keep).withColumn("fields", split_fields("line"))


def short_lines(lines: DataFrame, width: int, table_name: str) -> DataFrame:
    """Non-header lines with fewer than `width` fields: the quarantine rows."""
    header = header_of(lines)
    n = field_count("line")
    bad = (~F.coalesce(F.col("line") == header, F.lit(False))) & (n < width)
    return lines.where(bad).select(
        F.lit(table_name).alias("table_name"),
        "source_file",
        "line_no",
        n.alias("fields"),
        "line",
    )


def fld(i: int) -> Column:
    """Field `i` (from 0) of the `fields` array; NULL past the end."""
    return F.get(F.col("fields"), i)


def parsed(*columns: Column) -> Column:
    """Columns that are computed once per line, to be selected together.

    A filter on a plain parsed column is pushed below the projection, where
    its expressions split the line again.  Filters stay above a generator.
    """
    return F.inline(F.array(F.struct(*columns)))


def fld_sql(i: int) -> str:
    """SQL text of field `i` (from 0) of the `fields` array; NULL past the end."""
    return f"get(fields, {i})"


def prefix_key(width: int) -> Column:
    """The text of the first `width` fields, used to find identical lines."""
    return F.substring_index(F.col("line"), SEPARATOR, width)
