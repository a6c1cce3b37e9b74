"""Message rules of the station feed, shared by streaming and batch jobs.

Rows sharing a `report_id` are copies of one message.  A message is *valid*
when its votes list has the 12 candidates.  A station's *current* message is
its valid message with the highest `seq`, then the latest `received_at`,
then the highest `report_id`; `current_struct` orders messages that way so
that `max` over it picks the current one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATION = ["dept_code", "commune_code", "station_code"]

# Columns of a feed message, as delivered.
FEED_SCHEMA = (
    "report_id bigint, received_at timestamp, counted_at timestamp, dept_code string, "
    "commune_code string, station_code string, seq int, status string, registered int, "
    "voters int, blank int, invalid int, expressed int, votes array<int>, comment string"
)
FEED_TYPES = dict(column.split() for column in FEED_SCHEMA.split(", "))
LATE_AFTER_SECONDS = 6 * 3600
PAYLOAD = ["status", "registered", "voters", "blank", "invalid", "expressed", "votes"]


def is_valid() -> Column:
    return F.size("votes") == 12


def current_struct() -> Column:
    """Struct whose maximum is a station's current message."""
    return F.struct("seq", "received_at", "report_id", *PAYLOAD)


def lateness_seconds() -> Column:
    return F.unix_micros(F.col("received_at")) / F.lit(1_000_000) - \
        F.unix_micros(F.col("counted_at")) / F.lit(1_000_000)


def is_late() -> Column:
    """No count time, or received more than six hours after the count."""
    return F.col("counted_at").isNull() | (
        (F.unix_micros("received_at") - F.unix_micros("counted_at"))
        > F.lit(LATE_AFTER_SECONDS * 1_000_000))


def malformed_reasons() -> Column:
    """Names of the broken rules, in rule order (empty when none)."""
    total = F.aggregate("votes", F.lit(0).cast("long"), lambda acc, v: acc + F.coalesce(v, F.lit(0)))
    not_partial = F.col("status") != "partial"
    rules = [
        ("votes_length", F.size("votes") != 12),
        ("voters_over_registered", F.col("voters") > F.col("registered")),
        ("missing_totals", not_partial & (F.col("blank").isNull() | F.col("invalid").isNull()
                                          | F.col("expressed").isNull())),
        ("votes_sum", not_partial & F.col("expressed").isNotNull() & (F.col("expressed") != total)),
    ]
    return F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]))


def department_totals(current) -> Column:
    """Aggregates of department totals over current station messages."""
    return [
        F.count(F.lit(1)).alias("stations"),
        F.count(F.when(F.col("status").isin("final", "correction"), F.lit(1))).alias("final_stations"),
        F.sum(F.coalesce("registered", F.lit(0))).cast("long").alias("registered"),
        F.sum(F.coalesce("voters", F.lit(0))).cast("long").alias("voters"),
        F.array(*[F.sum(F.coalesce(F.get(F.col("votes"), k), F.lit(0))).cast("long")
                  for k in range(12)]).alias("votes"),
    ]
