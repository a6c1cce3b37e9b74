"""Analyses that combine votes, unemployment, wages and offences by department.

Every input is first aggregated to one row per department (or commune), so
the joins here are between small aggregated tables; Spark's adaptive
execution broadcasts them after measuring their real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiostat.functions.numbers import ratio_half_up
from regiostat.operators.reshape import panel_rows
from regiostat.operators.stats import ols_two_regressors, pearson, weighted_least_squares
from regiostat.plans import election, labour, offences
from regiostat.sources.parsed import (load_departments, load_hourly_wages, load_offence_counts,
                                      station_rows)


def department_profile(vote_lines: DataFrame, jobless_lines: DataFrame, wage_lines: DataFrame,
                       offence_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """One row per lookup department: turnout, leader, unemployment, wage, offence rate.

    Station rows are aggregated once per department for both the turnout
    and the leading candidate, and year-21 offence rows once per commune
    for both the offence count and the population.
    """
    depts = (load_departments(dept_lines).groupBy("dept_code")
             .agg(F.min("dept_name").alias("dept_name")))
    rows = station_rows(vote_lines, "dept_code", "registered", "voters", "expressed", "votes")
    sums = rows.groupBy("dept_code").agg(
        *election.vote_sums(),
        F.sum(F.coalesce("registered", F.lit(0))).alias("registered"),
        F.sum(F.coalesce("voters", F.lit(0))).alias("voters"))
    best = F.sort_array(F.array(*[F.struct(F.negative(F.col(f"v{k}")).alias("nv"),
                                           F.lit(k).alias("panel"), F.col(f"v{k}").alias("votes"))
                                  for k in election.PANELS]))
    votes = sums.select(
        "dept_code", ratio_half_up("voters", "registered", 2, 100.0).alias("turnout"),
        F.when(F.col("expressed") > 0, F.get(best, 0)["panel"]).alias("leader_panel"),
        F.when(F.col("expressed") > 0, ratio_half_up(F.get(best, 0)["votes"], "expressed", 2, 100.0))
        .alias("leader_share"))
    unemployment = labour.unemployment_rank_2021(jobless_lines, dept_lines).select(
        F.col("code").alias("dept_code"), F.col("rate_2021").alias("unemployment_2021"))
    wage = (load_hourly_wages(wage_lines).groupBy("dept_code")
            .agg(F.max("wage_all").alias("wage_all")))
    rows21 = load_offence_counts(offence_lines, "commune_code", "year", "count", "population").where(F.col("year") == 21)
    communes = rows21.groupBy(offences.department().alias("dept_code"), offences.commune().alias("c")).agg(
        F.sum("count").alias("offences"), F.count("count").alias("counted"),
        F.max("population").alias("population"))
    rate = communes.groupBy("dept_code").agg(
        F.when(F.sum("counted") > 0, F.sum("offences")).alias("offences"),
        F.coalesce(F.sum("population"), F.lit(0)).alias("population")).select(
        "dept_code", ratio_half_up("offences", "population", 2, 1000.0).alias("offence_rate"))
    out = depts
    for part in (votes, unemployment, wage, rate):
        out = out.join(part, "dept_code", "left")
    return out.select("dept_code", "dept_name", "turnout", F.col("leader_panel").cast("int"),
                      "leader_share", "unemployment_2021", "wage_all", "offence_rate")


def share_by_unemployment_quartile(vote_lines: DataFrame, jobless_lines: DataFrame,
                                   dept_lines: DataFrame) -> DataFrame:
    """Weighted vote share per candidate in four groups of departments by unemployment.

    The quartile assignment numbers the ranked departments in one ordered
    window; its input is one row per lookup department.
    """
    rates = labour.department_rates_2021(jobless_lines, dept_lines)
    n = F.count(F.lit(1)).over(Window.partitionBy())
    i = F.row_number().over(Window.orderBy("r21", "code"))
    q = rates.select(F.col("code").alias("dept_code"),
                     (F.floor(F.lit(4) * (i - 1) / n) + 1).cast("int").alias("quartile"))
    sizes = q.groupBy("quartile").agg(F.count(F.lit(1)).alias("departments"))
    shares = election.official_share_by_department(vote_lines)
    g = (q.join(shares, "dept_code").groupBy("quartile", "panel")
         .agg(F.sum("votes").cast("long").alias("votes"),
              F.sum("expressed").cast("long").alias("expressed")))
    return (g.join(sizes, "quartile")
            .select("quartile", "panel", "departments", "votes", "expressed",
                    ratio_half_up("votes", "expressed", 2, 100.0).alias("share")))


def _department_regressors(vote_lines: DataFrame, jobless_lines: DataFrame,
                           wage_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Per department and panel: y (weighted share), x1 (2021 rate), x2 (wage)."""
    shares = (election.official_share_by_department(vote_lines)
              .where(F.col("expressed") > 0)
              .select("dept_code", "panel",
                      (F.lit(100.0) * F.col("votes") / F.col("expressed")).alias("y")))
    x1 = labour.department_rates_2021(jobless_lines, dept_lines).select(
        F.col("code").alias("dept_code"), F.col("r21").cast("double").alias("x1"))
    x2 = (load_hourly_wages(wage_lines).where(F.col("wage_all").isNotNull())
          .groupBy("dept_code").agg(F.max("wage_all").alias("x2")))
    return shares.join(x1, "dept_code").join(x2, "dept_code")


def vote_share_regression(vote_lines: DataFrame, jobless_lines: DataFrame,
                          wage_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Least-squares fit of each candidate's departmental share on unemployment and wage."""
    d = _department_regressors(vote_lines, jobless_lines, wage_lines, dept_lines)
    fit = ols_two_regressors(d, ["panel"], "y", "x1", "x2", min_rows=4)
    return fit.select("panel", F.col("n").alias("departments"), "intercept",
                      F.col("b1").alias("coef_unemployment"), F.col("b2").alias("coef_wage"), "r2")


def vote_unemployment_correlation(vote_lines: DataFrame, jobless_lines: DataFrame,
                                  wage_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Correlation of each candidate's share with unemployment and with the wage."""
    d = _department_regressors(vote_lines, jobless_lines, wage_lines, dept_lines)
    return d.groupBy("panel").agg(F.count(F.lit(1)).alias("departments"),
                                  pearson("y", "x1").alias("corr_unemployment"),
                                  pearson("y", "x2").alias("corr_wage"))


def commune_offences_vs_votes(vote_lines: DataFrame, offence_lines: DataFrame) -> DataFrame:
    """Communes' 2021 offence rates beside their turnout and leading candidate."""
    rates = offences.offence_rate_by_commune(offence_lines)
    rows = station_rows(vote_lines, "dept_code", "commune_code", "registered", "voters", "expressed", "votes")
    sums = rows.groupBy(F.concat("dept_code", "commune_code").alias("commune_code")).agg(
        *election.vote_sums(), F.sum("registered").alias("registered"), F.sum("voters").alias("voters"))
    votes = F.array(*[F.col(f"v{k}") for k in election.PANELS])
    leader = F.when(F.col("expressed") > 0, F.array_position(votes, F.array_max(votes))).cast("int")
    communes = sums.select(
        "commune_code", leader.alias("leader_panel"),
        ratio_half_up(F.coalesce("voters", F.lit(0)), F.coalesce("registered", F.lit(0)), 2, 100.0)
        .alias("turnout"))
    return (rates.join(communes, "commune_code")
            .select("commune_code", "offences", "population", "rate_per_1000", "turnout",
                    "leader_panel"))


def turnout_vs_unemployment_by_commune(vote_lines: DataFrame, jobless_lines: DataFrame,
                                       dept_lines: DataFrame) -> DataFrame:
    """Each commune's turnout beside its department's turnout and 2021 unemployment.

    Separates local from departmental effects: `turnout_gap` is the commune's
    turnout minus its department's, both as in the turnout reports, rounded
    half away from zero to 2 decimals; `unemployment_2021` is the
    department's rounded 2021 rate (NULL when the lookup has no rate).
    Communes are keyed by their five-character code within a department.
    """
    rows = station_rows(vote_lines, "dept_code", "commune_code", "registered", "voters")
    communes = rows.groupBy("dept_code", F.concat("dept_code", "commune_code").alias("commune_code")).agg(
        F.sum(F.coalesce("registered", F.lit(0))).alias("registered"),
        F.sum(F.coalesce("voters", F.lit(0))).alias("voters"))
    rates = labour.unemployment_rank_2021(jobless_lines, dept_lines).select(
        F.col("code").alias("dept_code"), F.col("rate_2021").alias("unemployment_2021"))
    department = Window.partitionBy("dept_code")
    voters, registered = (F.sum(c).over(department) for c in ("voters", "registered"))
    return (communes.select("dept_code", "commune_code",
                            ratio_half_up("voters", "registered", 2, 100.0).alias("turnout"),
                            ratio_half_up(voters, registered, 2, 100.0).alias("dept_turnout"))
            .join(rates, "dept_code", "left")
            .select("commune_code", "dept_code", "turnout", "dept_turnout",
                    F.round(F.col("turnout") - F.col("dept_turnout"), 2).alias("turnout_gap"),
                    "unemployment_2021"))


FACTORS = ["unemployment", "wage", "offences"]


def commune_vote_factors(vote_lines: DataFrame, offence_lines: DataFrame, jobless_lines: DataFrame,
                         wage_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """How much unemployment, wages and offences explain of each candidate's share across communes.

    A commune's share is fitted by its department's 2021 unemployment rate and mean hourly
    wage and its own offences per thousand inhabitants in year 21; each commune weighs as much
    as it has valid votes.  Communes without one of these values take no part.  r2 is the
    explained part of the variance, r2_lost what of it is lost without the factor.
    """
    votes = station_rows(vote_lines, "dept_code", "commune_code", "expressed", "votes").groupBy(
        "dept_code", "commune_code").agg(*election.vote_sums()).where(F.col("expressed") > 0)
    rates = offences.offence_rate_by_commune(offence_lines).where(F.col("rate_per_1000").isNotNull()).select(
        F.col("commune_code").alias("code"), (1000.0 * F.col("offences") / F.col("population")).alias("offences"))
    unemployment = labour.department_rates_2021(jobless_lines, dept_lines).select(
        F.col("code").alias("dept_code"), F.col("r21").cast("double").alias("unemployment"))
    wages = (load_hourly_wages(wage_lines).where(F.col("wage_all").isNotNull())
             .groupBy("dept_code").agg(F.max("wage_all").alias("wage")))
    communes = (votes.withColumn("code", F.concat("dept_code", "commune_code")).join(rates, "code")
                .join(unemployment, "dept_code").join(wages, "dept_code"))
    rows = panel_rows(communes, ["expressed", *FACTORS], {
        "share": lambda k: 100.0 * F.col(f"v{k}") / F.col("expressed")}, election.PANELS)
    fit = weighted_least_squares(rows, "panel", "share", FACTORS, "expressed", min_rows=5)
    every = vote_lines.sparkSession.range(1, 1 + len(election.PANELS)).select(
        F.col("id").cast("int").alias("panel"), F.explode(F.array(*map(F.lit, FACTORS))).alias("factor"))
    return every.join(fit, ["panel", "factor"], "left").select(
        "panel", "factor", F.coalesce("n", F.lit(0)).alias("communes"), "coefficient",
        F.round("r2", 4).alias("r2"), F.round("r2_lost", 4).alias("r2_lost"))


def commune_directory(vote_lines: DataFrame, offence_lines: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per commune code that results, offences or the message feed know, with what they say of it.

    Each source is first reduced to a row per commune; repeats change nothing.  Codes are
    compared without surrounding spaces.
    """
    results = (station_rows(vote_lines, "dept_code", "commune_code", "commune_name", "constituency")
               .groupBy(F.trim(F.concat("dept_code", "commune_code")).alias("commune_code"))
               .agg(F.min("commune_name").alias("commune_name"), F.collect_set("constituency").alias("constituencies"))
               .withColumn("source", F.lit("results")))
    counted = (load_offence_counts(offence_lines, "commune_code", "population")
               .groupBy(offences.commune().alias("commune_code")).agg(F.max("population").alias("population"))
               .withColumn("source", F.lit("offences")))
    heard = feed.select(offences.commune().alias("commune_code")).distinct().withColumn("source", F.lit("feed"))
    every = (results.unionByName(counted, allowMissingColumns=True).unionByName(heard, allowMissingColumns=True)
             .where(F.col("commune_code").isNotNull()))
    found = every.groupBy("commune_code").agg(
        F.min("commune_name").alias("commune_name"), F.max("constituencies").alias("constituencies"),
        F.max("population").alias("population"),
        *[F.bool_or(F.col("source") == source).alias(f"in_{source}") for source in ("results", "offences", "feed")])
    return found.select(
        "commune_code", offences.department().alias("dept_code"), "commune_name",
        F.array_sort(F.coalesce("constituencies", F.array().cast("array<string>"))).alias("constituencies"),
        "population", "in_results", "in_offences", "in_feed")


def turnout_outlier_communes(vote_lines: DataFrame, offence_lines: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Communes whose turnout lies over `threshold` standard deviations from their department's stations.

    Mean and deviation are those of the department's station turnouts, each station weighing
    the same; the commune's 2021 offence rate stands beside them where there is one.
    """
    rows = station_rows(vote_lines, "dept_code", "commune_code", "station_code", "registered", "voters").where(
        (F.col("registered") > 0) & F.col("voters").isNotNull())
    own = 100.0 * F.col("voters") / F.col("registered")
    departments = rows.groupBy("dept_code").agg(F.avg(own).alias("dept_mean"), F.stddev_pop(own).alias("dept_deviation"))
    communes = rows.groupBy("dept_code", F.concat("dept_code", "commune_code").alias("commune_code")).agg(
        (100.0 * F.sum("voters") / F.sum("registered")).alias("turnout"))
    z = (F.col("turnout") - F.col("dept_mean")) / F.col("dept_deviation")
    outliers = (communes.join(departments.where("dept_deviation > 0"), "dept_code").withColumn("z", z)
                .where(F.abs("z") > threshold))
    rates = offences.offence_rate_by_commune(offence_lines).select("commune_code", "rate_per_1000")
    return outliers.join(rates, "commune_code", "left").select(
        "dept_code", "commune_code", "turnout", "dept_mean", "dept_deviation", "z", "rate_per_1000")
