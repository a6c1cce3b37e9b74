"""Election analyses over polling-station lines.

"Station rows" are the distinct full-width lines of the result files (see
`parsed.station_rows`).  Weighted shares come from vote counts; unweighted
ones from the published percentages.  Aggregations keep the 12 candidates
as 12 wide aggregate columns, so each group is combined map-side in one
pass, and only the small aggregated result is unpivoted to one row per
candidate.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.functions.numbers import ratio_half_up, to_integer, to_number
from regiostat.operators.ranking import skip_rank
from regiostat.operators.reshape import panel_rows
from regiostat.sources import layouts as L
from regiostat.sources.lines import WIDTHS, data_lines, fld, fld_sql, parsed
from regiostat.sources.parsed import station_rows

PANELS = list(range(1, L.CANDIDATES + 1))


def _vote(k: int) -> Column:
    return F.coalesce(F.get(F.col("votes"), k - 1), F.lit(0))


def vote_sums() -> list[Column]:
    return ([F.sum(_vote(k)).cast("long").alias(f"v{k}") for k in PANELS]
            + [F.sum(F.coalesce("expressed", F.lit(0))).cast("long").alias("expressed")])


def _long_votes(df: DataFrame, keys: list[str]) -> DataFrame:
    return panel_rows(df, keys + ["expressed"], {"votes": lambda k: F.col(f"v{k}")}, PANELS)


def official_share_by_department(vote_lines: DataFrame) -> DataFrame:
    """Vote-weighted share of each candidate per department code."""
    rows = station_rows(vote_lines, "dept_code", "expressed", "votes")
    sums = rows.groupBy("dept_code").agg(*vote_sums())
    long = _long_votes(sums, ["dept_code"])
    return long.select("dept_code", "panel", "votes", "expressed",
                       ratio_half_up("votes", "expressed", 2, 100.0).alias("share"))


def national_vote_share(vote_lines: DataFrame) -> DataFrame:
    """National totals, weighted shares and ranking of the 12 candidates.

    Rows are summed per list of surnames as written, so that one pass gives
    both the totals and each candidate's most frequent surname.
    """
    lists = (station_rows(vote_lines, "surnames", "expressed", "votes").groupBy("surnames")
             .agg(*vote_sums(), F.count(F.lit(1)).alias("rows")))
    spelled = (panel_rows(lists, ["expressed", "rows"], {
        "surname": lambda k: F.get("surnames", k - 1), "votes": lambda k: F.col(f"v{k}")}, PANELS)
        .groupBy("panel", "surname")
        .agg(*[F.sum(c).alias(c) for c in ("votes", "expressed", "rows")]))
    totals = spelled.groupBy("panel").agg(
        F.sum("votes").alias("votes"), F.sum("expressed").alias("expressed"),
        F.min(F.struct(F.negative("rows").alias("rows"), "surname")).alias("most"))
    return totals.select("panel", F.col("most.surname").alias("surname"), "votes",
                         ratio_half_up("votes", "expressed", 2, 100.0).alias("share"),
                         skip_rank([], [F.desc("votes")]).alias("rank"))


def turnout_by_department(vote_lines: DataFrame) -> DataFrame:
    """Registered voters, turnout, blank and invalid ballots per department."""
    counts = ("registered", "voters", "blank", "invalid", "expressed")
    sums = station_rows(vote_lines, "dept_code", *counts).groupBy("dept_code").agg(
        F.count(F.lit(1)).alias("stations"),
        *[F.sum(F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in counts])
    return sums.select(
        "dept_code", "stations", "registered", "voters", "blank", "invalid", "expressed",
        ratio_half_up("voters", "registered", 2, 100.0).alias("turnout"),
        ratio_half_up("blank", "voters", 2, 100.0).alias("blank_share"),
        ratio_half_up("invalid", "voters", 2, 100.0).alias("invalid_share"))


def _full_commune() -> Column:
    return F.concat(F.col("dept_code"), F.col("commune_code"))


def turnout_by_commune(vote_lines: DataFrame) -> DataFrame:
    """Registered voters, voters and turnout per five-character commune code."""
    rows = station_rows(vote_lines, "dept_code", "commune_code", "commune_name", "registered", "voters")
    sums = rows.groupBy(_full_commune().alias("commune_code")).agg(
        F.min("commune_name").alias("commune_name"),
        F.count(F.lit(1)).alias("stations"),
        F.sum(F.coalesce("registered", F.lit(0))).cast("long").alias("registered"),
        F.sum(F.coalesce("voters", F.lit(0))).cast("long").alias("voters"))
    return sums.select("commune_code", "commune_name", "stations", "registered", "voters",
                       ratio_half_up("voters", "registered", 2, 100.0).alias("turnout"))


STATION_KEY = ["dept_code", "commune_code", "station_code"]


def station_winner(vote_lines: DataFrame) -> DataFrame:
    """Leading candidate of every station with one row, and its margin.

    Missing counts read as 0; the lowest panel wins a tie.
    """
    once = (station_rows(vote_lines, *STATION_KEY, "votes").groupBy(*STATION_KEY)
            .agg(F.count(F.lit(1)).alias("rows"), F.any_value("votes").alias("votes"))
            .where(F.col("rows") == 1))
    votes = F.transform("votes", lambda x: F.coalesce(x, F.lit(0)))
    top = F.array_max(votes)
    second = F.coalesce(F.get(F.sort_array(votes, asc=False), 1), F.lit(0))
    has_winner = top > 0
    leaders = F.size(F.filter(votes, lambda x: x == top))
    return once.select(
        *STATION_KEY,
        F.when(has_winner, F.array_position(votes, top)).cast("int").alias("winner_panel"),
        F.when(has_winner, top).cast("int").alias("winner_votes"),
        F.when(has_winner, top - second).otherwise(0).cast("int").alias("margin"),
        (has_winner & (leaders >= 2)).alias("tie"))


def department_top_two(vote_lines: DataFrame) -> DataFrame:
    """The two leading candidates of each department by votes, and the gap."""
    shares = official_share_by_department(vote_lines).where(F.col("expressed") > 0)
    ordered = shares.groupBy("dept_code").agg(
        F.sort_array(F.collect_list(F.struct(F.negative("votes").alias("nv"), "panel", "share")))
        .alias("c"))
    first, second = F.get("c", 0), F.get("c", 1)
    return ordered.select(
        "dept_code",
        first["panel"].alias("first_panel"), first["share"].alias("first_share"),
        second["panel"].alias("second_panel"), second["share"].alias("second_share"),
        F.round(first["share"] - second["share"], 2).alias("gap"))


def candidate_rank_by_department(vote_lines: DataFrame) -> DataFrame:
    """Rank of each candidate in each department, and the part of its national vote."""
    from pyspark.sql import Window
    shares = official_share_by_department(vote_lines)
    national = F.sum("votes").over(Window.partitionBy("panel"))
    return shares.select(
        "dept_code", "panel", "votes",
        skip_rank(["dept_code"], [F.desc("votes")]).alias("rank"),
        ratio_half_up(F.col("votes"), national, 2, 100.0).alias("part_of_national"))


def station_votes_long(vote_lines: DataFrame) -> DataFrame:
    """One row per station row and candidate: surname, votes and percent of expressed."""
    rows = station_rows(vote_lines, *STATION_KEY, "surnames", "votes", "share_exp")
    return panel_rows(rows, STATION_KEY, {
        "surname": lambda k: F.get("surnames", k - 1),
        "votes": lambda k: F.get("votes", k - 1),
        "pct_exp": lambda k: F.get("share_exp", k - 1),
    }, PANELS)


def commune_results(vote_lines: DataFrame) -> DataFrame:
    """Weighted share and rank of each candidate per five-character commune."""
    rows = station_rows(vote_lines, "dept_code", "commune_code", "expressed", "votes")
    sums = rows.groupBy(_full_commune().alias("commune_code")).agg(*vote_sums())
    long = _long_votes(sums, ["commune_code"])
    return long.select("commune_code", "panel", "votes", "expressed",
                       ratio_half_up("votes", "expressed", 2, 100.0).alias("share"),
                       skip_rank(["commune_code"], [F.desc("votes")]).alias("rank"))


def constituency_results(vote_lines: DataFrame) -> DataFrame:
    """Weighted share and rank of each candidate per legislative constituency.

    A constituency is the department code with field 2 of the station line.
    """
    rows = station_rows(vote_lines, "dept_code", "constituency", "expressed", "votes")
    sums = rows.groupBy("dept_code", "constituency").agg(*vote_sums())
    long = _long_votes(sums, ["dept_code", "constituency"])
    return long.select("dept_code", "constituency", "panel", "votes", "expressed",
                       ratio_half_up("votes", "expressed", 2, 100.0).alias("share"),
                       skip_rank(["dept_code", "constituency"], [F.desc("votes")]).alias("rank"))


def results_rollup(vote_lines: DataFrame) -> DataFrame:
    """Totals per commune, constituency, department and nation, in one pass.

    Station rows are summed by commune and constituency first, so that only
    those sums are copied for each level.  Each level's totals add up to the
    national row.
    """
    counts = ("registered", "voters")
    rows = station_rows(vote_lines, "dept_code", "constituency", "commune_code", *counts, "expressed",
                        "votes")
    lowest = rows.groupBy("dept_code", "constituency", F.col("commune_code").alias("commune_local")).agg(
        *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in counts], *vote_sums())
    sums = lowest.groupingSets(
        [[], ["dept_code"], ["dept_code", "constituency"], ["dept_code", "commune_local"]],
        "dept_code", "constituency", "commune_local",
    ).agg(
        F.grouping_id().alias("gid"),
        *[F.sum(c).alias(c) for c in (*counts, "expressed", *[f"v{k}" for k in PANELS])])
    level = (F.when(F.col("gid") == 7, "national").when(F.col("gid") == 3, "department")
             .when(F.col("gid") == 1, "constituency").otherwise("commune"))
    area = (F.when(F.col("gid") == 1, F.col("constituency"))
            .when(F.col("gid") == 2, F.concat("dept_code", "commune_local")))
    return sums.select(level.alias("level"), "dept_code", area.alias("area"),
                       "registered", "voters", "expressed",
                       F.array(*[F.col(f"v{k}") for k in PANELS]).alias("votes"))


def _full_width_lines(vote_lines: DataFrame) -> DataFrame:
    return data_lines(vote_lines, WIDTHS["vote_lines"])


def station_count_consistency(vote_lines: DataFrame) -> DataFrame:
    """Station lines whose counts contradict each other, with the failed rules."""
    rows = _full_width_lines(vote_lines)
    # Counts are read as longs so that adding them cannot overflow.
    reg, abst, vot = (to_integer(fld_sql(p), "long") for p in (L.VOTE_REGISTERED, L.VOTE_ABSTENTIONS,
                                                           L.VOTE_VOTERS))
    blank, inv, exp = (to_integer(fld_sql(p), "long") for p in (L.VOTE_BLANK, L.VOTE_INVALID,
                                                            L.VOTE_EXPRESSED))
    total = None
    for k in PANELS:
        v = to_integer(fld_sql(L.candidate_votes(k)), "long")
        total = v if total is None else total + v
    rules = [
        ("abstentions", reg == abst + vot),
        ("ballots", vot == blank + inv + exp),
        ("votes_sum", total == exp),
        ("voters_le_registered", vot <= reg),
    ]
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name))
                                       for name, ok in rules]))
    return (rows.select("source_file", "line_no",
                        parsed(fld(L.VOTE_DEPT_CODE).alias("dept_code"),
                               fld(L.VOTE_COMMUNE_CODE).alias("commune_code"),
                               fld(L.VOTE_STATION_CODE).alias("station_code"),
                               failed.alias("failed")))
            .where(F.size("failed") > 0))


def share_recompute_mismatch(vote_lines: DataFrame) -> DataFrame:
    """Published percentages that disagree with 100 * votes / expressed."""
    rows = _full_width_lines(vote_lines)
    exp = to_integer(fld_sql(L.VOTE_EXPRESSED))
    rows = rows.where(exp > 0).withColumn("exp", exp)
    long = panel_rows(rows, ["source_file", "line_no", "exp"], {
        "published": lambda k: to_number(fld_sql(L.candidate_share_exp(k))),
        "v": lambda k: to_integer(fld_sql(L.candidate_votes(k))),
    }, PANELS)
    out = long.select("source_file", "line_no", "panel", "published",
                      ratio_half_up("v", "exp", 2, 100.0).alias("recomputed"))
    return out.where(~F.coalesce(F.col("published") == F.col("recomputed"), F.lit(False)))


def duplicate_station_lines(vote_lines: DataFrame) -> DataFrame:
    """Stations that appear on more than one full-width line."""
    rows = _full_width_lines(vote_lines)
    return (rows.groupBy(fld(L.VOTE_DEPT_CODE).alias("dept_code"),
                         fld(L.VOTE_COMMUNE_CODE).alias("commune_code"),
                         fld(L.VOTE_STATION_CODE).alias("station_code"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("line").alias("distinct_lines"),
                 F.count_distinct("source_file").alias("files"))
            .where(F.col("lines") >= 2))


def department_name_variants(vote_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Department codes written with several names across results and lookup.

    Only the distinct (code, name) pairs reach the Python name folding, so
    its cost does not grow with the number of lines.
    """

    @F.pandas_udf(T.StringType())
    def loose_name(names: pd.Series) -> pd.Series:
        # Trimmed, NFC-normalised and case-folded; self-contained for executors.
        import unicodedata
        return names.map(lambda s: None if s is None
                         else unicodedata.normalize("NFC", s.strip()).casefold())

    votes = (_full_width_lines(vote_lines)
             .groupBy(fld(L.VOTE_DEPT_CODE).alias("dept_code"),
                      fld(L.VOTE_DEPT_NAME).alias("dept_name"))
             .agg(F.count(F.lit(1)).alias("vote_lines")))
    lookup = (data_lines(dept_lines, WIDTHS["dept_lines"])
              .select(fld(L.DEPT_CODE).alias("dept_code"), fld(L.DEPT_NAME).alias("dept_name"))
              .distinct())
    pairs = (votes.join(lookup.withColumn("in_lookup", F.lit(True)),
                        ["dept_code", "dept_name"], "full")
             .select("dept_code", "dept_name",
                     F.coalesce("vote_lines", F.lit(0)).cast("long").alias("vote_lines"),
                     F.coalesce("in_lookup", F.lit(False)).alias("in_lookup")))
    multi = (pairs.groupBy("dept_code").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= 2).select("dept_code"))
    pairs = pairs.join(multi, "dept_code", "left_semi").withColumn("loose", loose_name("dept_name"))
    loose_lookup = (lookup.join(multi, "dept_code", "left_semi")
                    .select("dept_code", loose_name("dept_name").alias("loose"))
                    .distinct().withColumn("hit", F.lit(True)))
    return (pairs.join(loose_lookup, ["dept_code", "loose"], "left")
            .select("dept_code", "dept_name", "vote_lines", "in_lookup",
                    F.coalesce("hit", F.lit(False)).alias("loose_match")))


def _long_shares(vote_lines: DataFrame) -> DataFrame:
    rows = station_rows(vote_lines, *STATION_KEY, "share_exp")
    return panel_rows(rows, STATION_KEY, {"share": lambda k: F.get(F.col("share_exp"), k - 1)},
                      PANELS).where(F.col("share").isNotNull())


def station_share_outliers(vote_lines: DataFrame, threshold: float = 4.0,
                           min_rows: int = 10) -> DataFrame:
    """Station shares at least `threshold` standard deviations from the department mean.

    Per-department statistics are a small aggregate joined back to the rows;
    no window holds a whole department.
    """
    long = _long_shares(vote_lines)
    stats = (long.groupBy("dept_code", "panel")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("share").alias("mean"),
                  F.stddev_pop("share").alias("sd"))
             .where((F.col("n") >= min_rows) & (F.col("sd") > 0)))
    z = (F.col("share") - F.col("mean")) / F.col("sd")
    return (long.join(stats, ["dept_code", "panel"])
            .select(*STATION_KEY, "panel", "share", z.alias("z"))
            .where(F.abs("z") >= threshold))


def unweighted_share_bias(vote_lines: DataFrame) -> DataFrame:
    """Unweighted station-mean share minus vote-weighted share, per department."""
    rows = station_rows(vote_lines, "dept_code", "expressed", "votes", "share_exp")
    sums = rows.groupBy("dept_code").agg(
        *vote_sums(),
        *[F.avg(F.get(F.col("share_exp"), k - 1)).alias(f"m{k}") for k in PANELS])
    long = panel_rows(sums, ["dept_code", "expressed"], {
        "votes": lambda k: F.col(f"v{k}"), "mean_share": lambda k: F.col(f"m{k}")}, PANELS)
    weighted = F.when(F.col("expressed") != 0,
                      F.lit(100.0) * F.col("votes") / F.col("expressed"))
    return long.select("dept_code", "panel", "mean_share", weighted.alias("weighted_share"),
                       (F.col("mean_share") - weighted).alias("bias"))
