"""Recorded-offence analyses over the parsed offence counts.

Inputs are the rows of `parsed.load_offence_counts` (distinct full-width
lines).  Communes are commune codes with surrounding spaces trimmed; the
department of a commune is its first two characters, or three for overseas
codes starting with `97`.  Years run from 16 to 22 and are reported as
2000 + year where the query says so.

The offence files are heavily skewed (one commune can hold a large share of
all lines); every aggregation here is a plain groupBy, whose map-side
partial aggregation collapses a hot commune before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiostat.functions.numbers import ratio_half_up, to_integer
from regiostat.operators.ranking import first_n_per_group
from regiostat.sources.lines import WIDTHS, data_lines, fld, parsed
from regiostat.sources import layouts as L
from regiostat.sources.parsed import load_offence_counts

FIRST_YEAR, LAST_YEAR = 16, 22
BURGLARY_CLASS = "home burglary"


def commune() -> Column:
    return F.trim(F.col("commune_code"))


def department() -> Column:
    c = commune()
    return F.when(c.startswith("97"), F.substring(c, 1, 3)).otherwise(F.substring(c, 1, 2))


def _counted(offence_lines: DataFrame, *names: str) -> DataFrame:
    """Year, count and the named columns of the rows of years 16-22 with a count."""
    rows = load_offence_counts(offence_lines, "year", "count", *names)
    return rows.where(F.col("year").between(FIRST_YEAR, LAST_YEAR) & F.col("count").isNotNull())


def offences_by_department_year(offence_lines: DataFrame) -> DataFrame:
    """Offences, lines and distinct communes per department and year.

    Two grouped aggregations, per commune and then per department, give the
    distinct commune count exactly without expanding every row.
    """
    rows = _counted(offence_lines, "commune_code")
    per_commune = rows.groupBy(department().alias("dept_code"), "year", commune().alias("c")).agg(
        F.sum("count").alias("offences"), F.count(F.lit(1)).alias("lines"))
    return per_commune.groupBy("dept_code", (F.col("year") + 2000).cast("int").alias("year")).agg(
        F.sum("offences").cast("long").alias("offences"),
        F.sum("lines").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("communes"))


def offence_rate_by_department_year(offence_lines: DataFrame) -> DataFrame:
    """Offences per thousand inhabitants per department and year, 2016-2022.

    Offences are the counts of the year; the population of a commune and
    year is its largest stated population among that year's rows, counted
    once per commune.  Both come from one aggregation per commune and year.
    """
    rows = (load_offence_counts(offence_lines, "commune_code", "year", "count", "population")
            .where(F.col("year").between(FIRST_YEAR, LAST_YEAR)))
    per_commune = rows.groupBy(department().alias("dept_code"), "year", commune().alias("c")).agg(
        F.sum("count").alias("offences"), F.max("population").alias("population"))
    g = per_commune.groupBy("dept_code", (F.col("year") + 2000).cast("int").alias("year")).agg(
        F.coalesce(F.sum("offences"), F.lit(0)).cast("long").alias("offences"),
        F.coalesce(F.sum("population"), F.lit(0)).cast("long").alias("population"))
    return g.select("dept_code", "year", "offences", "population",
                    ratio_half_up("offences", "population", 2, 1000.0).alias("rate_per_1000"))


def _commune_year_21(offence_lines: DataFrame) -> DataFrame:
    """Per commune with a year-21 row: offences, population and dwellings."""
    rows = load_offence_counts(offence_lines, "commune_code", "year", "offence_class", "count",
                               "population", "dwellings").where(F.col("year") == 21)
    return rows.groupBy(commune().alias("commune_code")).agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("offences"),
        F.max("population").cast("long").alias("population"),
        F.max("dwellings").cast("long").alias("dwellings"),
        F.coalesce(F.sum(F.when(F.col("offence_class") == BURGLARY_CLASS, F.col("count"))),
                   F.lit(0)).cast("long").alias("burglaries"))


def offence_rate_by_commune(offence_lines: DataFrame) -> DataFrame:
    """Offences per thousand inhabitants per commune in year 21."""
    c = _commune_year_21(offence_lines)
    return c.select("commune_code", "offences", "population",
                    ratio_half_up("offences", "population", 2, 1000.0).alias("rate_per_1000"))


def offences_by_class_year(offence_lines: DataFrame) -> DataFrame:
    """National offences per class and year, with the class's share of the year."""
    rows = _counted(offence_lines, "commune_code", "offence_class")
    per_commune = rows.groupBy("offence_class", "year", commune().alias("c")).agg(
        F.sum("count").alias("offences"), F.max(F.col("count") > 0).alias("positive"))
    g = per_commune.groupBy("offence_class", (F.col("year") + 2000).cast("int").alias("year")).agg(
        F.sum("offences").cast("long").alias("offences"),
        F.count(F.when(F.col("positive"), F.lit(1))).alias("communes"))
    year_total = F.sum("offences").over(Window.partitionBy("year"))
    return g.select("offence_class", "year", "offences", "communes",
                    ratio_half_up(F.col("offences"), year_total, 2, 100.0).alias("share"))


def offence_change_by_commune(offence_lines: DataFrame) -> DataFrame:
    """Change in offences per commune from year 20 to year 21."""
    rows = (load_offence_counts(offence_lines, "commune_code", "year", "count")
            .where(F.col("year").isin(20, 21) & F.col("count").isNotNull()))
    g = rows.groupBy(commune().alias("commune_code")).agg(
        F.coalesce(F.sum(F.when(F.col("year") == 20, F.col("count"))), F.lit(0))
        .cast("long").alias("off_2020"),
        F.coalesce(F.sum(F.when(F.col("year") == 21, F.col("count"))), F.lit(0))
        .cast("long").alias("off_2021"))
    change = F.col("off_2021") - F.col("off_2020")
    pct = F.when(F.col("off_2020") > 0, F.round(F.lit(100.0) * change / F.col("off_2020"), 2))
    return g.select("commune_code", "off_2020", "off_2021", change.alias("change"),
                    pct.alias("pct_change"))


def top_communes_per_class(offence_lines: DataFrame, n: int = 10) -> DataFrame:
    """The ten communes with most offences in year 21, for each class.

    The window runs over (class, commune) sums; Spark limits each window
    partition to the first n rows before the shuffle (window group limit).
    """
    rows = (load_offence_counts(offence_lines, "commune_code", "year", "offence_class", "count")
            .where((F.col("year") == 21) & F.col("count").isNotNull()))
    g = rows.groupBy("offence_class", commune().alias("commune_code")).agg(
        F.sum("count").cast("long").alias("offences"))
    top = first_n_per_group(g, ["offence_class"], [F.desc("offences"), F.asc("commune_code")], n)
    return top.select("offence_class", "rank", "commune_code", "offences")


def monthly_offence_profile(offence_lines: DataFrame) -> DataFrame:
    """Offences per class and calendar month, as a share of the class total."""
    rows = _counted(offence_lines, "offence_class", "month").where(F.col("month").between(1, 12))
    g = rows.groupBy("offence_class", "month").agg(F.sum("count").cast("long").alias("offences"))
    total = F.sum("offences").over(Window.partitionBy("offence_class"))
    return g.select("offence_class", "month", "offences",
                    ratio_half_up(F.col("offences"), total, 2, 100.0).alias("share"))


def burglary_rate_by_department(offence_lines: DataFrame) -> DataFrame:
    """Home burglaries per thousand dwellings per department in year 21."""
    c = _commune_year_21(offence_lines).withColumn("dept_code", department())
    d = c.groupBy("dept_code").agg(
        F.sum("burglaries").cast("long").alias("burglaries"),
        F.coalesce(F.sum("dwellings"), F.lit(0)).cast("long").alias("dwellings"))
    return d.select("dept_code", "burglaries", "dwellings",
                    ratio_half_up("burglaries", "dwellings", 2, 1000.0).alias("rate_per_1000"))


def offences_by_service_type(offence_lines: DataFrame) -> DataFrame:
    """Offences per year by kind of reporting service (first two characters)."""
    rows = _counted(offence_lines, "service")
    per_service = rows.groupBy(F.substring("service", 1, 2).alias("service_type"), "year",
                               "service").agg(F.sum("count").alias("offences"))
    g = per_service.groupBy("service_type", (F.col("year") + 2000).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("services"), F.sum("offences").cast("long").alias("offences"))
    year_total = F.sum("offences").over(Window.partitionBy("year"))
    return g.select("service_type", "year", "services", "offences",
                    ratio_half_up(F.col("offences"), year_total, 2, 100.0).alias("share"))


def offence_unpublished_share(offence_lines: DataFrame) -> DataFrame:
    """Share of lines withheld from publication per department and year."""
    rows = load_offence_counts(offence_lines, "commune_code", "year", "published", "count")
    unpublished = (F.col("published") == "ndiff") | F.col("count").isNull()
    g = rows.groupBy(department().alias("dept_code"), "year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(unpublished, F.lit(1))).alias("unpublished"))
    return g.select("dept_code", "year", "lines", "unpublished",
                    ratio_half_up("unpublished", "lines", 2, 100.0).alias("share"))


def offence_suspect_lines(offence_lines: DataFrame) -> DataFrame:
    """Full-width offence lines with doubtful values, and the reasons in order."""
    rows = data_lines(offence_lines, WIDTHS["offence_lines"])
    count = to_integer(fld(L.OFFENCE_COUNT))
    reasons = [
        ("negative_count", count < 0),
        ("odd_year", ~fld(L.OFFENCE_YEAR).rlike(r"^[0-9]{2}$")),
        ("odd_commune", ~fld(L.OFFENCE_COMMUNE).rlike(r"^[0-9A-Z]{5}$")),
        ("missing_count", (fld(L.OFFENCE_PUBLISHED) == "diff") & count.isNull()),
        ("no_population", fld(L.OFFENCE_POPULATION) == ""),
    ]
    arr = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name))
                                    for name, c in reasons]))
    return (rows.select("source_file", "line_no", parsed(arr.alias("reasons")))
            .where(F.size("reasons") > 0))


def offence_trend_by_commune(offence_lines: DataFrame, min_total: int = 50) -> DataFrame:
    """Least-squares yearly trend of offences per commune, 2016-2022, and a 2023 value.

    With t centred on 2019 the slope is sum((t - 2019) * y_t) / 28, so one
    pass of sums per commune gives the fit; years without rows count as 0.
    """
    rows = _counted(offence_lines, "commune_code")
    t = F.col("year") + 2000 - 2019
    g = rows.groupBy(commune().alias("commune_code")).agg(
        F.sum("count").cast("long").alias("total"),
        F.sum(t * F.col("count")).cast("double").alias("sty"))
    slope = F.col("sty") / F.lit(28.0)
    return (g.where(F.col("total") >= min_total)
            .select("commune_code", "total", slope.alias("slope"),
                    (F.col("total") / F.lit(7.0) + F.lit(4.0) * slope).alias("forecast_2023")))


def heavy_offence_communes(offence_lines: DataFrame, min_share: float = 1.0) -> DataFrame:
    """Communes holding at least `min_share` percent of all positive counts.

    The per-commune sums are exact (map-side combined); the grand total is a
    scalar subquery over them, so no row of the result is estimated.
    """
    rows = load_offence_counts(offence_lines, "commune_code", "count").where(F.col("count") > 0)
    per = rows.groupBy(commune().alias("commune_code")).agg(F.sum("count").alias("n"))
    total = per.select(F.sum("n")).scalar()
    share = F.lit(100.0) * F.col("n") / total
    return per.select("commune_code", share.alias("est_share")).where(F.col("est_share") >= min_share)


def approx_communes_with_offences(offence_lines: DataFrame) -> DataFrame:
    """Distinct communes with positive offences per department and year.

    The count is exact: Spark plans `count_distinct` as a two-level
    aggregation that first removes repeated (department, year, commune)
    keys map-side, so the shuffle carries at most one row per distinct
    commune and group.  A HyperLogLog sketch was not used because its dense
    registers collide on small groups and cannot promise a fixed relative
    error on every row.
    """
    rows = _counted(offence_lines, "commune_code").where(F.col("count") > 0)
    return rows.groupBy(department().alias("dept_code"),
                        (F.col("year") + 2000).cast("int").alias("year")).agg(
        F.count_distinct(commune()).cast("double").alias("communes_est"))
