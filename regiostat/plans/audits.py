"""Data-quality audits over the five delivered file sets.

These jobs describe the delivered lines themselves: which are too short for
their layout, how many are headers, blank or repeated, which numeric fields
hold values that do not read as numbers, and which department codes fail to
match the lookup.  Each table is tagged in one pass and the tables are
combined with `unionByName`, so all five are audited in a single job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiostat.functions.numbers import COMMA_DECIMAL_PATTERN, is_number_text
from regiostat.sources.lines import WIDTHS, classify, data_lines, fld, fld_sql, short_lines
from regiostat.sources.parsed import padded_code

NUMERIC_FIELDS = {
    "vote_lines": list(range(7, 21)) + sorted(p for j in range(12) for p in (25 + 7 * j, 26 + 7 * j,
                                                                              27 + 7 * j)),
    "offence_lines": [5, 6, 8],
    "jobless_lines": list(range(2, 162)),
    "wage_lines": list(range(1, 19)),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def quarantine_bad_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-header line too short for its layout, with its file and line number."""
    return _union([short_lines(df, WIDTHS[name], name) for name, df in tables.items()])


def dataset_line_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per file set: files, header copies, blank, short, data and distinct data lines."""
    frames = []
    for name, df in tables.items():
        tagged = classify(df, WIDTHS[name])
        def is_kind(k: str) -> Column:
            return F.count(F.when(F.col("kind") == k, F.lit(1)))

        frames.append(tagged.agg(
            F.count_distinct("source_file").alias("files"),
            F.count(F.lit(1)).alias("total_lines"),
            is_kind("header").alias("header_lines"),
            is_kind("blank").alias("blank_lines"),
            is_kind("short").alias("short_lines"),
            is_kind("data").alias("data_lines"),
            F.count_distinct(F.when(F.col("kind") == "data", F.col("line"))).alias("distinct_data_lines"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return _union(frames)


def numeric_field_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per numeric field of every layout: values, empty, not numbers, decimal commas.

    Each full-width line is expanded in generated code to (field, text) pairs
    and counted with a grouped aggregation that combines map-side, so the
    shuffle carries one partial row per field and partition.
    """
    frames = []
    for name, positions in NUMERIC_FIELDS.items():
        rows = data_lines(tables[name], WIDTHS[name])
        pairs = rows.select(F.expr("inline(array(" + ", ".join(
            f"named_struct('field', {p}, 'text', {fld_sql(p)})" for p in positions) + "))"))
        text = F.col("text")
        frames.append(pairs.groupBy("field").agg(
            F.count(F.lit(1)).alias("values"),
            F.count(F.when(text == "", F.lit(1))).alias("empty"),
            F.count(F.when((text != "") & ~is_number_text(text), F.lit(1))).alias("not_number"),
            F.count(F.when(text.rlike(COMMA_DECIMAL_PATTERN), F.lit(1))).alias("comma_decimal"),
        ).select(F.lit(name).alias("table_name"), F.col("field").cast("int").alias("field"),
                 "values", "empty", "not_number", "comma_decimal"))
    return _union(frames)


def _code_counts(df: DataFrame, table: str, position: int) -> DataFrame:
    rows = data_lines(df, WIDTHS[table])
    return rows.groupBy(fld(position).alias("code")).agg(F.count(F.lit(1)).alias("lines"))


def unmatched_department_codes(tables: dict[str, DataFrame]) -> DataFrame:
    """Codes of each file set missing from the lookup (and lookup codes no result line uses).

    `padded_match` tells whether giving a one-character code a leading zero
    would make it match the other side.  Codes are aggregated per source
    before any join, so the joins see one row per distinct code.
    """
    lookup = _code_counts(tables["dept_lines"], "dept_lines", 2)
    lookup_codes = lookup.select("code").withColumn("hit", F.lit(True))
    frames = []
    for name in ("vote_lines", "jobless_lines", "wage_lines"):
        counts = _code_counts(tables[name], name, 0)
        missing = counts.join(lookup_codes.select("code"), "code", "left_anti")
        frames.append(_padded(missing, lookup_codes, name))
    vote_codes = _code_counts(tables["vote_lines"], "vote_lines", 0).select("code").withColumn(
        "hit", F.lit(True))
    unused = lookup.join(vote_codes.select("code"), "code", "left_anti")
    frames.append(_padded(unused, vote_codes, "dept_lines"))
    return _union(frames)


def _padded(missing: DataFrame, other: DataFrame, source: str) -> DataFrame:
    probe = missing.withColumn("padded", padded_code(F.col("code")))
    return (probe.join(other.withColumnRenamed("code", "padded"), "padded", "left")
            .select(F.lit(source).alias("source"), "code", "lines",
                    F.coalesce("hit", F.lit(False)).alias("padded_match")))
