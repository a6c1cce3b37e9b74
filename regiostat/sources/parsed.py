"""Typed tables parsed from the delivered line tables.

Each loader takes a line table (source_file, line_no, line), drops header
copies and short lines (see `regiostat.sources.lines`), and projects typed
columns with built-in expressions.  Short lines are available separately
from `lines.short_lines` for the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiostat.functions.numbers import (integer_sql, number_sql, to_integer, to_number,
                                         truncated)
from regiostat.sources import layouts as L
from regiostat.sources.lines import (WIDTHS, data_lines, fld, fld_sql, parsed, prefix_key,
                                     split_fields)


DIGESTS = ["digest", "digest2"]


def distinct_lines(rows: DataFrame, text: Column, columns: list[Column]) -> DataFrame:
    """The given columns of each distinct text, parsed once, with the text's DIGESTS.

    Two 64-bit hashes stand for the text, so that repeated lines are found by
    hash aggregation and only the columns asked for are shuffled.  Filters on
    the columns are applied before the shuffle.
    """
    digest = [F.xxhash64(text).alias("digest"), F.xxhash64(F.lit(1), text).alias("digest2")]
    return rows.select(parsed(*digest, *columns)).distinct()


def station_rows(vote_lines: DataFrame, *names: str) -> DataFrame:
    """The named columns of `station_columns`, one row per distinct station line.

    Lines are the same when their first 105 fields are.
    """
    width = WIDTHS["vote_lines"]
    columns = station_columns()
    return distinct_lines(data_lines(vote_lines, width), prefix_key(width),
                          [columns[name].alias(name) for name in names]).drop(*DIGESTS)


def _int_array(positions: list[int]) -> Column:
    return F.expr("array(" + ", ".join(integer_sql(fld_sql(p)) for p in positions) + ")")


def _num_array(positions: list[int]) -> Column:
    return F.expr("array(" + ", ".join(number_sql(fld_sql(p)) for p in positions) + ")")


def station_columns() -> dict[str, Column]:
    """Every column that can be read from the fields of a station line."""
    ks = range(1, L.CANDIDATES + 1)
    return {
        "dept_code": fld(L.VOTE_DEPT_CODE),
        "dept_name": fld(L.VOTE_DEPT_NAME),
        "constituency": fld(L.VOTE_CONSTITUENCY),
        "commune_code": fld(L.VOTE_COMMUNE_CODE),
        "commune_name": fld(L.VOTE_COMMUNE_NAME),
        "station_code": fld(L.VOTE_STATION_CODE),
        "registered": to_integer(fld_sql(L.VOTE_REGISTERED)),
        "voters": to_integer(fld_sql(L.VOTE_VOTERS)),
        "blank": to_integer(fld_sql(L.VOTE_BLANK)),
        "invalid": to_integer(fld_sql(L.VOTE_INVALID)),
        "expressed": to_integer(fld_sql(L.VOTE_EXPRESSED)),
        "votes": _int_array([L.candidate_votes(k) for k in ks]),
        "share_exp": _num_array([L.candidate_share_exp(k) for k in ks]),
        "surnames": F.array(*[fld(L.candidate_surname(k)) for k in ks]),
    }


STATION_COLUMNS = ["dept_code", "dept_name", "commune_code", "station_code", "registered", "voters",
                   "blank", "invalid", "expressed", "votes", "share_exp"]


def load_station_results(vote_lines: DataFrame) -> DataFrame:
    """Typed station table: one row per distinct full-width station line."""
    return station_rows(vote_lines, *STATION_COLUMNS)


def offence_columns() -> dict[str, Column]:
    return {
        "commune_code": fld(L.OFFENCE_COMMUNE),
        "year": truncated(fld_sql(L.OFFENCE_YEAR)).try_cast("int"),
        "offence_class": fld(L.OFFENCE_CLASS),
        "unit": fld(L.OFFENCE_UNIT),
        "published": fld(L.OFFENCE_PUBLISHED),
        "count": to_integer(fld_sql(L.OFFENCE_COUNT)),
        "population": to_integer(fld_sql(L.OFFENCE_POPULATION)),
        "dwellings": to_integer(fld_sql(L.OFFENCE_DWELLINGS)),
        "month": to_integer(fld_sql(L.OFFENCE_MONTH)),
        "service": fld(L.OFFENCE_SERVICE),
    }


OFFENCE_COLUMNS = ["commune_code", "year", "offence_class", "unit", "published", "count",
                   "population", "dwellings", "month", "service"]


def load_offence_counts(offence_lines: DataFrame, *names: str) -> DataFrame:
    """Typed offence counts per commune, year, class, month and service.

    One row per distinct full-width line, with the named columns or all.
    """
    columns = offence_columns()
    return distinct_lines(data_lines(offence_lines, WIDTHS["offence_lines"]), F.col("line"),
                          [columns[name].alias(name) for name in names or OFFENCE_COLUMNS]).drop(*DIGESTS)


def load_jobless_quarters(jobless_lines: DataFrame) -> DataFrame:
    """One row per data line and quarter, 1982 Q1 to 2021 Q4 (160 per line)."""
    width = WIDTHS["jobless_lines"]
    n_quarters = 4 * (L.JOBLESS_LAST_YEAR - L.JOBLESS_FIRST_YEAR + 1)
    first = L.jobless_field(L.JOBLESS_FIRST_YEAR, 1)
    rows = data_lines(jobless_lines, width)
    return (rows.select(
                fld(L.JOBLESS_CODE).alias("code"),
                fld(L.JOBLESS_LABEL).alias("label"),
                F.posexplode(F.slice("fields", first + 1, n_quarters)).alias("pos", "text"))
            .select(
                "code", "label",
                (F.lit(L.JOBLESS_FIRST_YEAR) + F.floor(F.col("pos") / 4)).cast("int").alias("year"),
                (F.col("pos") % 4 + 1).cast("int").alias("quarter"),
                to_number("text").alias("rate")))


def padded_code(code: Column) -> Column:
    """A one-character department code with a leading `0`; others unchanged."""
    return F.when(F.length(code) == 1, F.concat(F.lit("0"), code)).otherwise(code)


def load_hourly_wages(wage_lines: DataFrame) -> DataFrame:
    """Typed wage table with a lookup-compatible `dept_code`."""
    rows = data_lines(wage_lines, WIDTHS["wage_lines"])
    distinct = rows.select("line").distinct().withColumn("fields", split_fields("line"))
    code = fld(L.WAGE_CODE)
    return distinct.select(
        code.alias("code"),
        padded_code(code).alias("dept_code"),
        *[to_number(fld_sql(i + 1)).alias(name) for i, name in enumerate(L.WAGE_COLUMNS)],
    )


def load_departments(dept_lines: DataFrame) -> DataFrame:
    """Department lookup with `names`, the distinct names carried by the code."""
    rows = data_lines(dept_lines, WIDTHS["dept_lines"])
    distinct = (rows.select("line").distinct()
                .withColumn("fields", split_fields("line"))
                .select(fld(L.DEPT_REGION).alias("region_code"),
                        fld(L.DEPT_CHIEF_TOWN).alias("chief_town"),
                        fld(L.DEPT_CODE).alias("dept_code"),
                        fld(L.DEPT_NAME).alias("dept_name")))
    names = distinct.groupBy("dept_code").agg(F.count_distinct("dept_name").alias("names"))
    return distinct.join(names, "dept_code").select(
        "region_code", "chief_town", "dept_code", "dept_name", "names")


def lookup_codes(dept_lines: DataFrame) -> DataFrame:
    """Distinct department codes of the lookup's data lines (one column)."""
    rows = data_lines(dept_lines, WIDTHS["dept_lines"])
    return rows.select(fld(L.DEPT_CODE).alias("code")).distinct()
