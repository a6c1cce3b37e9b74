"""The five published reports over the delivered line tables.

* vote_share_by_department: unweighted mean share of each candidate per
  department name.
* annual_unemployment: the four 2021 quarters and their rounded mean, per line.
* top_offence_communes: the communes and years with the most positive
  offence counts in one year.
* wages_by_department: 2018 hourly wages by occupation and age, with names.
* election_factors: candidate shares beside unemployment and wages for a
  chosen set of departments.

Each takes line tables and returns a lazy, ordered DataFrame.  Means are
exact: values are summed as decimals and divided with integer arithmetic
(`mean_half_up`), so results do not depend on partitioning or line order.
Row arithmetic on a single line stays in double, rounded half away from zero
on the shortest decimal form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiostat.functions.numbers import (
    EXACT,
    mean_half_up,
    number_sql,
    round_half_up,
    to_decimal,
    to_number,
    truncated,
)
from regiostat.sources import layouts as L
from regiostat.sources.lines import WIDTHS, data_lines, fld, fld_sql, parsed

CAND_COLUMNS = [f"cand_{k}" for k in range(1, L.CANDIDATES + 1)]
FACTOR_PANELS = (3, 5, 6, 7, 9, 10)

# Wage fields of the reports: overall, four occupations and three age bands.
REPORT_WAGES = [
    ("wage_all", 1), ("wage_manager", 2), ("wage_intermediate", 3), ("wage_employee", 4),
    ("wage_manual", 5), ("wage_age_18_25", 16), ("wage_age_26_50", 17), ("wage_age_oldest", 18),
]
QUARTERS_2021 = [L.jobless_field(2021, q) for q in range(1, 5)]


def _share_sums(panels) -> list[Column]:
    """Exact sum and count of candidate shares for each panel."""
    out = []
    for k in panels:
        v = number_sql(fld_sql(L.candidate_share_exp(k)), EXACT)
        out += [F.expr(f"sum({v})").alias(f"s{k}"), F.expr(f"count({v})").alias(f"n{k}")]
    return out


def vote_share_by_department(vote_lines: DataFrame) -> DataFrame:
    """Unweighted mean percent-of-expressed per candidate and department name.

    Every full-width line counts once per occurrence; each station weighs the
    same whatever its size.  Ordered by department name.
    """
    panels = range(1, L.CANDIDATES + 1)
    rows = data_lines(vote_lines, WIDTHS["vote_lines"])
    sums = rows.groupBy(fld(L.VOTE_DEPT_NAME).alias("dept_name")).agg(*_share_sums(panels))
    return (sums.select("dept_name",
                        *[mean_half_up(F.col(f"s{k}"), F.col(f"n{k}")).alias(f"cand_{k}")
                          for k in panels])
            .orderBy("dept_name"))


def _annual_rate(quarters: list[Column]) -> Column:
    q1, q2, q3, q4 = [to_number(q) for q in quarters]
    return round_half_up((q1 + q2 + q3 + q4) / F.lit(4.0), 2)


def annual_unemployment(jobless_lines: DataFrame) -> DataFrame:
    """Per line, the raw 2021 quarters and their mean rounded to 2 decimals."""
    rows = data_lines(jobless_lines, WIDTHS["jobless_lines"])
    qs = [fld(p) for p in QUARTERS_2021]
    return (rows.select(fld(L.JOBLESS_LABEL).alias("dept_name"),
                        *[q.alias(f"q{i}") for i, q in enumerate(qs, 1)],
                        _annual_rate(qs).alias("unemployment_rate"))
            .orderBy("dept_name"))


def top_offence_communes(offence_lines: DataFrame, year: int = 21, k: int = 100) -> DataFrame:
    """The k (commune, year) groups with the most positive counts in `year`.

    Year and count are truncated toward zero for the tests; the sum uses the
    counts as written.  Groups are the raw texts, so `21` and `021` differ.
    Ties are broken by commune code, then year.  Sort and limit compile to
    a per-partition top-k followed by a merge of k rows per partition.
    """
    rows = data_lines(offence_lines, 6).select(parsed(
        fld(L.OFFENCE_COMMUNE).alias("commune_code"), fld(L.OFFENCE_YEAR).alias("year"),
        fld(L.OFFENCE_COUNT).alias("count")))
    kept = rows.where((truncated(F.col("year")) == year) & (truncated(F.col("count")) > 0))
    sums = kept.groupBy("commune_code", "year").agg(
        F.sum(to_decimal(F.col("count"), "decimal(28,6)")).alias("total"))
    return (sums.select("commune_code", "year", F.col("total").cast("double").alias("offences"))
            .orderBy(F.desc("offences"), "commune_code", "year")
            .limit(k))


def _wage_columns() -> list[Column]:
    return [F.expr(f"round({number_sql(fld_sql(p))}, 2)").alias(name) for name, p in REPORT_WAGES]


def wages_by_department(wage_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Rounded wages joined to department names on the raw code (`7` is not `07`).

    Both sides are per-department tables; Spark broadcasts the smaller one
    when its measured size is under the broadcast threshold and otherwise
    sort-merges.
    """
    wages = data_lines(wage_lines, WIDTHS["wage_lines"]).select(
        fld(L.WAGE_CODE).alias("code"), *_wage_columns())
    depts = data_lines(dept_lines, WIDTHS["dept_lines"]).select(
        fld(L.DEPT_CODE).alias("code"), fld(L.DEPT_NAME).alias("dept_name"))
    return (wages.join(depts, "code")
            .select("dept_name", *[name for name, _ in REPORT_WAGES])
            .orderBy("dept_name"))


def election_factors(vote_lines: DataFrame, jobless_lines: DataFrame, wage_lines: DataFrame,
                     codes=L.FACTOR_DEPARTMENTS) -> DataFrame:
    """Six candidates' mean shares beside 2021 unemployment and 2018 wages.

    Vote lines are filtered on the department code first and pre-aggregated
    per (code, name) into exact sums and counts, so the joins see one row
    per department instead of one per station.  Each vote line joins every
    unemployment and wage line with its raw code; groups are the department
    name plus the raw joined fields, as the mean is over joined rows.
    """
    votes = data_lines(vote_lines, WIDTHS["vote_lines"])
    votes = votes.where(truncated(fld(L.VOTE_DEPT_CODE)).isin(list(codes)))
    pre = votes.groupBy(fld(L.VOTE_DEPT_CODE).alias("code"),
                        fld(L.VOTE_DEPT_NAME).alias("dept_name")).agg(*_share_sums(FACTOR_PANELS))
    jobless = data_lines(jobless_lines, WIDTHS["jobless_lines"]).select(
        fld(L.JOBLESS_CODE).alias("code"),
        *[fld(p).alias(f"q{i}") for i, p in enumerate(QUARTERS_2021, 1)])
    wages = data_lines(wage_lines, WIDTHS["wage_lines"]).select(
        fld(L.WAGE_CODE).alias("code"), *[fld(p).alias(f"w_{name}") for name, p in REPORT_WAGES])
    joined = pre.join(jobless, "code").join(wages, "code")
    keys = ["dept_name", "q1", "q2", "q3", "q4"] + [f"w_{name}" for name, _ in REPORT_WAGES]
    groups = joined.groupBy(*keys).agg(
        *[F.sum(f"s{k}").alias(f"s{k}") for k in FACTOR_PANELS],
        *[F.sum(f"n{k}").alias(f"n{k}") for k in FACTOR_PANELS])
    return (groups.select(
                "dept_name",
                *[mean_half_up(F.col(f"s{k}"), F.col(f"n{k}")).alias(f"cand_{k}")
                  for k in FACTOR_PANELS],
                _annual_rate([F.col(f"q{i}") for i in range(1, 5)]).alias("unemployment_rate"),
                *[round_half_up(to_number(F.col(f"w_{name}")), 2).alias(name)
                  for name, _ in REPORT_WAGES])
            .orderBy(F.desc_nulls_last("unemployment_rate"), "dept_name"))
