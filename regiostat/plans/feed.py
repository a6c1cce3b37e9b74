"""Batch analyses of the station message feed.

These read the feed as a bounded table.  Rows sharing a `report_id` are
copies and are removed first; message rules are in `streaming.rules`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiostat.functions.numbers import ratio_half_up
from regiostat.operators.quantiles import exact_median
from regiostat.sources.parsed import station_rows
from regiostat.streaming import rules
from regiostat.streaming.feed import current_by_station


def _hour():
    return F.expr("INTERVAL 1 HOUR")


def _utc_hour(ts: str):
    """Start of the whole UTC hour holding `ts`, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * 3600)


def messages(feed: DataFrame) -> DataFrame:
    """One row per message."""
    return feed.dropDuplicates(["report_id"])


def _changes_by_hour(feed: DataFrame) -> DataFrame:
    """For each station and whole hour before which its current message changed: cur, and prev before that.

    Messages are reduced to the best one per station and arrival hour first.
    """
    hourly = (feed.where(rules.is_valid())
              .groupBy(*rules.STATION, (_utc_hour("received_at") + _hour()).alias("hour"))
              .agg(F.max(rules.current_struct()).alias("best")))
    order = Window.partitionBy(*rules.STATION).orderBy("hour")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cur = hourly.select(*rules.STATION, "hour", F.max("best").over(running).alias("cur"))
    steps = cur.select("*", F.lag("cur").over(order).alias("prev"))
    return steps.where(F.col("prev").isNull() | (F.col("cur") != F.col("prev")))


def election_night_projection(feed: DataFrame, vote_lines: DataFrame) -> DataFrame:
    """The national result as it could be projected before each whole hour of the night.

    A station is counted once its current message is `final` or `correction`.  Each department's
    counted votes are scaled up by its roll (the registered voters of the result files) over
    the registered voters counted there, so that departments that report early do not weigh more.
    `coverage` is the counted part of the whole roll, in percent.
    """
    def counted(side: str, value: Column) -> Column:
        done = F.col(f"{side}.status").isin("final", "correction")
        return F.when(done, F.coalesce(value, F.lit(0))).otherwise(0).cast("long")

    def change(value: Callable[[str], Column]) -> Column:
        return F.sum(counted("cur", value("cur")) - F.coalesce(counted("prev", value("prev")), F.lit(0)))

    panels = range(1, 13)
    deltas = _changes_by_hour(feed).groupBy("dept_code", "hour").agg(
        change(lambda side: F.col(f"{side}.registered")).alias("registered"),
        *[change(lambda side, k=k: F.get(F.col(f"{side}.votes"), k - 1)).alias(f"v{k}") for k in panels])
    rolls = station_rows(vote_lines, "dept_code", "registered").groupBy("dept_code").agg(F.sum("registered").alias("roll"))
    span = feed.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    lo, hi = span.select(_utc_hour("first")).scalar(), span.select(_utc_hour("last") + _hour()).scalar()
    grid = rolls.where("roll > 0").select("dept_code", "roll", F.explode(F.sequence(lo, hi, _hour())).alias("hour"))
    upto = Window.partitionBy("dept_code").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = grid.join(deltas, ["dept_code", "hour"], "left").select(
        "hour", "roll", *[F.sum(c).over(upto).alias(c) for c in ("registered", *(f"v{k}" for k in panels))])
    weight = F.col("roll") / F.col("registered")
    hours = known.where("registered > 0").groupBy("hour").agg(
        F.count(F.lit(1)).alias("departments"), F.sum("registered").alias("registered"),
        *[F.sum(weight * F.col(f"v{k}")).alias(f"p{k}") for k in panels])
    everyone = rolls.agg(F.sum("roll")).scalar()
    total = reduce(add, [F.col(f"p{k}") for k in panels])
    rows = hours.select("hour", "departments", total.alias("total"), (100.0 * F.col("registered") / everyone).alias("coverage"),
                        F.posexplode(F.array(*[F.col(f"p{k}") for k in panels])).alias("at", "projected_votes"))
    return rows.select("hour", (F.col("at") + 1).alias("panel"), "departments", "projected_votes",
                       F.when(F.col("total") != 0, 100.0 * F.col("projected_votes") / F.col("total")).alias("projected_share"),
                       "coverage")


def national_leader_by_hour(feed: DataFrame) -> DataFrame:
    """For each whole hour h, the national totals over current messages received before h.

    Messages are first reduced to the best one per station and arrival hour
    (a grouped aggregation, combined map-side, so a station that sends many
    messages costs no more than one row per hour).  A running maximum over
    those hourly rows gives each station's current message after each hour;
    each change becomes a delta (new current minus the previous one) dated
    to the first hour that sees it, and a running sum over hours gives every
    hour's totals without re-reading the feed per hour.  Repeated messages
    change neither a maximum nor the span of hours, so they are not removed.
    """
    changes = _changes_by_hour(feed)

    def vote(side: str, k: int):
        return F.coalesce(F.get(F.col(f"{side}.votes"), k), F.lit(0)).cast("long")

    deltas = changes.select(
        "hour",
        F.when(F.col("prev").isNull(), 1).otherwise(0).alias("new_station"),
        *[(vote("cur", k) - F.when(F.col("prev").isNull(), 0).otherwise(vote("prev", k)))
          .alias(f"d{k}") for k in range(12)])
    per_hour = deltas.groupBy("hour").agg(F.sum("new_station").alias("ds"),
                                          *[F.sum(f"d{k}").alias(f"d{k}") for k in range(12)])
    span = feed.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    bounds = span.select(_utc_hour("first").alias("lo"), (_utc_hour("last") + _hour()).alias("hi"))
    hours = bounds.select(F.explode(F.sequence("lo", "hi", _hour())).alias("hour"))
    upto = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = hours.join(per_hour, "hour", "left").select(
        "hour", F.coalesce(F.sum("ds").over(upto), F.lit(0)).cast("long").alias("stations"),
        F.array(*[F.coalesce(F.sum(f"d{k}").over(upto), F.lit(0)).cast("long")
                  for k in range(12)]).alias("votes"))
    top = F.array_max("votes")
    return filled.select(
        "hour", "stations", "votes",
        F.when(top > 0, F.array_position("votes", top)).cast("int").alias("leader_panel"),
        F.when(top > 0, top).alias("leader_votes"))


def feed_progress_by_department(feed: DataFrame, vote_lines: DataFrame) -> DataFrame:
    """Hour by hour, the share of each department's stations with a final report.

    Stations are those of the result files (department code, full commune
    code, station code).  For each whole UTC hour h from the first arrival
    to the hour after the last, `final_stations` counts the department's
    stations whose current valid message received before h is `final` or
    `correction`; `share` is 100 * final_stations / stations, rounded half
    away from zero to 2 decimals.  Status changes are turned into +1/-1
    deltas dated to the first hour that sees them and summed per department
    over the hours, so each station costs at most one row per hour.
    """
    file_stations = (station_rows(vote_lines, "dept_code", "commune_code", "station_code")
                     .select("dept_code", F.concat("dept_code", "commune_code").alias("commune_code"),
                             "station_code").distinct())
    per_dept = file_stations.groupBy("dept_code").agg(F.count(F.lit(1)).alias("stations"))
    valid = (feed.where(rules.is_valid())
             .join(file_stations, rules.STATION, "left_semi"))
    hourly = (valid.groupBy(*rules.STATION, (_utc_hour("received_at") + _hour()).alias("hour"))
              .agg(F.max(rules.current_struct()).alias("best")))
    order = Window.partitionBy(*rules.STATION).orderBy("hour")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    final = F.col("cur.status").isin("final", "correction").cast("int")
    steps = (hourly.select(*rules.STATION, "hour", F.max("best").over(running).alias("cur"))
             .select(*rules.STATION, "hour", final.alias("f"))
             .select("*", F.coalesce(F.lag("f").over(order), F.lit(0)).alias("before")))
    deltas = (steps.where(F.col("f") != F.col("before"))
              .groupBy("dept_code", "hour").agg(F.sum(F.col("f") - F.col("before")).alias("d")))
    span = feed.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    lo = span.select(_utc_hour("first")).scalar()
    hi = span.select(_utc_hour("last") + _hour()).scalar()
    grid = per_dept.select("dept_code", "stations", F.explode(F.sequence(lo, hi, _hour())).alias("hour"))
    upto = Window.partitionBy("dept_code").orderBy("hour").rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow)
    out = grid.join(deltas, ["dept_code", "hour"], "left").select(
        "dept_code", "hour", "stations",
        F.coalesce(F.sum("d").over(upto), F.lit(0)).cast("long").alias("final_stations"))
    return out.withColumn("share", ratio_half_up("final_stations", "stations", 2, 100.0))


def reporting_latency_by_department(feed: DataFrame) -> DataFrame:
    """Seconds from count to arrival of final reports, per department.

    The median is exact; only latencies close to it are ranked in one task
    (`operators.quantiles.exact_median`).
    """
    final = (messages(feed).where((F.col("status") == "final") & F.col("counted_at").isNotNull())
             .withColumn("latency", (F.unix_micros("received_at") - F.unix_micros("counted_at"))
                         / F.lit(1_000_000.0)))
    totals = final.groupBy("dept_code").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("latency").alias("max_seconds"),
        F.count(F.when(F.col("latency") > rules.LATE_AFTER_SECONDS, F.lit(1))).alias("late_messages"))
    medians = exact_median(final, ["dept_code"], "latency")
    return totals.join(medians.select("dept_code", F.col("median").alias("median_seconds")),
                       "dept_code", "left").select(
        "dept_code", "messages", "median_seconds", "max_seconds", "late_messages")


def feed_vs_file_reconciliation(feed: DataFrame, vote_lines: DataFrame) -> DataFrame:
    """Compare each station's final feed report with the published result file."""
    key = rules.STATION
    fed = (current_by_station(feed).where(F.col("status").isin("final", "correction"))
           .select(*key, F.col("registered").alias("f_reg"), F.col("expressed").alias("f_exp"),
                   F.col("votes").alias("f_votes"), F.lit(True).alias("in_feed")))
    rows = station_rows(vote_lines, "dept_code", "commune_code", "station_code", "registered",
                        "expressed", "votes")
    st = rows.select(
        "dept_code", F.concat("dept_code", "commune_code").alias("commune_code"), "station_code",
        "registered", "expressed", "votes")
    once = (st.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"),
                                 F.any_value("registered").alias("p_reg"),
                                 F.any_value("expressed").alias("p_exp"),
                                 F.any_value("votes").alias("p_votes"))
            .where(F.col("rows") == 1).drop("rows").withColumn("in_file", F.lit(True)))
    both = fed.join(once, key, "full")
    on_both = F.col("in_feed").isNotNull() & F.col("in_file").isNotNull()
    votes_diff = F.aggregate(
        F.zip_with("f_votes", "p_votes",
                   lambda a, b: F.abs(F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0)))),
        F.lit(0).cast("long"), lambda acc, x: acc + x)
    out = both.select(
        *key, F.coalesce("in_feed", F.lit(False)).alias("in_feed"),
        F.coalesce("in_file", F.lit(False)).alias("in_file"),
        F.when(on_both, F.col("f_reg") - F.col("p_reg")).cast("long").alias("registered_diff"),
        F.when(on_both, F.col("f_exp") - F.col("p_exp")).cast("long").alias("expressed_diff"),
        F.when(on_both, votes_diff).cast("long").alias("votes_diff"))
    matches = F.coalesce((F.col("registered_diff") == 0) & (F.col("expressed_diff") == 0)
                         & (F.col("votes_diff") == 0), F.lit(False))
    return out.withColumn("matches", matches)
