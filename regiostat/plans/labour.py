"""Unemployment and wage analyses.

Unemployment inputs are the rows of `parsed.load_jobless_quarters` with exact
repeats counted once; wage inputs are the rows of `parsed.load_hourly_wages`.
Both tables have one line per area, so they stay small at any input size;
the plans still use only grouped aggregations and bounded windows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiostat.functions.numbers import ratio_half_up, round_half_up
from regiostat.operators.quantiles import exact_median
from regiostat.operators.ranking import skip_rank
from regiostat.sources.parsed import load_hourly_wages, load_jobless_quarters, lookup_codes

AREA = ["code", "label"]


def quarters(jobless_lines: DataFrame) -> DataFrame:
    """Quarterly rates with exact repeated rows counted once."""
    return load_jobless_quarters(jobless_lines).distinct()


def _quarter(year: int, q: int) -> Column:
    return F.max(F.when((F.col("year") == year) & (F.col("quarter") == q), F.col("rate")))


def _year_mean(year: int) -> Column:
    """(q1 + q2 + q3 + q4) / 4 as an exact decimal, so that equal means are equal; NULL if any is NULL."""
    q = [_quarter(year, i).cast("decimal(18,6)") for i in range(1, 5)]
    return (q[0] + q[1] + q[2] + q[3]) * F.lit(Decimal("0.25"))


def unemployment_by_year(jobless_lines: DataFrame) -> DataFrame:
    """Annual rate (mean of four quarters) per area and year, 1982-2021."""
    q = quarters(jobless_lines)
    by_q = [F.max(F.when(F.col("quarter") == i, F.col("rate"))) for i in range(1, 5)]
    g = q.groupBy(*AREA, "year").agg(
        ((by_q[0] + by_q[1] + by_q[2] + by_q[3]) / F.lit(4.0)).alias("mean"),
        F.count("rate").cast("int").alias("quarters"))
    return g.select(*AREA, "year", round_half_up("mean", 2).alias("annual_rate"), "quarters")


def _rates_2020_2021(jobless_lines: DataFrame) -> DataFrame:
    q = quarters(jobless_lines).where(F.col("year").isin(2020, 2021))
    return q.groupBy(*AREA).agg(_year_mean(2020).alias("r20"), _year_mean(2021).alias("r21"))


def unemployment_change_2020_2021(jobless_lines: DataFrame) -> DataFrame:
    """Change in annual unemployment from 2020 to 2021, ranked from the largest rise."""
    r = _rates_2020_2021(jobless_lines).where(F.col("r20").isNotNull() & F.col("r21").isNotNull())
    change = F.col("r21") - F.col("r20")
    return r.select(*AREA, round_half_up("r20", 2).cast("double").alias("rate_2020"),
                    round_half_up("r21", 2).cast("double").alias("rate_2021"),
                    round_half_up(change, 2).cast("double").alias("change"),
                    skip_rank([], [change.desc()]).alias("rank"))


def department_rates_2021(jobless_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Exact 2021 rate, a decimal, per lookup department code (highest line if several)."""
    q = quarters(jobless_lines).where(F.col("year") == 2021)
    per_line = q.groupBy(*AREA).agg(_year_mean(2021).alias("r21"))
    codes = lookup_codes(dept_lines)
    return (per_line.join(codes, "code", "left_semi").where(F.col("r21").isNotNull())
            .groupBy("code").agg(F.max("r21").alias("r21")))


def unemployment_rank_2021(jobless_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Lookup departments ranked by their 2021 annual unemployment rate."""
    r = department_rates_2021(jobless_lines, dept_lines)
    return r.select("code", round_half_up("r21", 2).cast("double").alias("rate_2021"),
                    skip_rank([], [F.desc("r21")]).alias("rank"))


def unemployment_peak_quarter(jobless_lines: DataFrame) -> DataFrame:
    """Highest and lowest quarterly rate of each area, and the earliest quarter of each."""
    q = quarters(jobless_lines).where(F.col("rate").isNotNull())
    order = F.col("year") * 4 + F.col("quarter")
    g = q.groupBy(*AREA).agg(
        F.max(F.struct(F.col("rate"), F.negative(order).alias("o"), "year", "quarter")).alias("hi"),
        F.min(F.struct(F.col("rate"), order.alias("o"), "year", "quarter")).alias("lo"))
    return g.select(*AREA,
                    F.col("hi.rate").alias("peak_rate"), F.col("hi.year").alias("peak_year"),
                    F.col("hi.quarter").alias("peak_quarter"),
                    F.col("lo.rate").alias("low_rate"), F.col("lo.year").alias("low_year"),
                    F.col("lo.quarter").alias("low_quarter"))


def national_unemployment_median(jobless_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Exact median and range of departmental rates for every quarter."""
    q = (quarters(jobless_lines).where(F.col("rate").isNotNull())
         .join(lookup_codes(dept_lines), "code", "left_semi"))
    ranges = q.groupBy("year", "quarter").agg(F.min("rate").alias("min_rate"),
                                              F.max("rate").alias("max_rate"))
    medians = exact_median(q, ["year", "quarter"], "rate")
    return medians.join(ranges, ["year", "quarter"]).select(
        "year", "quarter", F.col("n").alias("departments"), F.col("median").alias("median_rate"),
        "min_rate", "max_rate")


def unemployment_forecast_2022(jobless_lines: DataFrame) -> DataFrame:
    """Straight-line projection of 2022 quarters from 2020 Q1 - 2021 Q4.

    With t = 1..8 centred on 4.5, the least-squares slope is
    sum((t - 4.5) * rate) / 42 and the intercept mean(rate) - 4.5 * slope.
    """
    q = quarters(jobless_lines).where(F.col("year").isin(2020, 2021))
    t = (F.col("year") - 2020) * 4 + F.col("quarter")
    g = (q.groupBy(*AREA)
         .agg(F.count("rate").alias("n"), F.count(F.lit(1)).alias("rows"),
              F.sum("rate").alias("sy"), F.sum((t - F.lit(4.5)) * F.col("rate")).alias("sty"))
         .where((F.col("n") == 8) & (F.col("rows") == 8)))
    slope = F.col("sty") / F.lit(42.0)
    a = F.col("sy") / F.lit(8.0) - F.lit(4.5) * slope
    out = g.select(*AREA, a.alias("a"), slope.alias("slope"),
                   F.explode(F.sequence(F.lit(1), F.lit(4))).alias("quarter"))
    return out.select(*AREA, F.col("quarter").cast("int").alias("quarter"),
                      (F.col("a") + F.col("slope") * (F.col("quarter") + 8)).alias("forecast"),
                      "slope")


def wage_gaps_by_department(wage_lines: DataFrame) -> DataFrame:
    """Manager/manual and oldest/youngest ratios and the gender gap per wage row."""
    w = load_hourly_wages(wage_lines)
    return w.select(
        "code", "dept_code",
        F.when(F.col("wage_manual") != 0, F.round(F.col("wage_manager") / F.col("wage_manual"), 3))
        .alias("manager_manual_ratio"),
        ratio_half_up(F.col("men_all") - F.col("women_all"), "men_all", 2, 100.0)
        .alias("gender_gap_pct"),
        F.when(F.col("age_18_25") != 0, F.round(F.col("age_51_plus") / F.col("age_18_25"), 3))
        .alias("age_ratio"))


OCCUPATIONS = ["all", "manager", "intermediate", "employee", "manual"]


def wage_rank_by_occupation(wage_lines: DataFrame) -> DataFrame:
    """Departments ranked by hourly wage within each occupation group."""
    w = load_hourly_wages(wage_lines)
    long = w.select("dept_code", F.inline(F.array(*[
        F.struct(F.lit(o).alias("occupation"), F.col(f"wage_{o}").alias("wage"))
        for o in OCCUPATIONS])))
    best = (long.where(F.col("wage").isNotNull())
            .groupBy("occupation", "dept_code").agg(F.max("wage").alias("wage")))
    return best.select("occupation", "dept_code", "wage",
                       skip_rank(["occupation"], [F.desc("wage")]).alias("rank"))
