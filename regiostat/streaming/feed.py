"""Streaming jobs over the station message feed.

Each job reads the feed folder with the file stream source, keeps its state
in Spark's checkpointed state store, and writes its result table so that a
stopped job restarts from its checkpoint without losing or double counting
a message:

* quarantines (late and malformed messages) drop repeated `report_id`s with
  streaming deduplication and append to a Parquet file sink, whose commit
  log makes the output exactly-once;
* stations (current message), their history and the deduplicated feed are
  tables into which each trigger merges its messages by key
  (`sources.keyed`), so that the table itself is the state; a replayed batch
  changes nothing, and readers always find a complete table;
* windowed progress counts keep the messages that pass the lateness rule
  and publish each 15-minute window once no later message can change it.

`run_feed_job` starts a query with the available-now trigger, so a job
processes everything present and stops; run it again to pick up new files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from regiostat.sources.keyed import KeyedTable
from regiostat.sources.storage import publish, read_newest
from regiostat.streaming import rules


def read_feed(spark: SparkSession, feed_path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream; `feed_path` is a folder or a glob of Parquet files.

    The schema is declared, so a job can start before the first file lands.
    """
    reader = spark.readStream.schema(rules.FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(_stream_path(feed_path))


def _stream_path(path: str) -> str:
    # The file stream source lists folders; a single file is matched by a glob.
    if path.endswith(".parquet") and not any(ch in path for ch in "*?["):
        return path[:-1] + "[t]"
    return path


def run_feed_job(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a streaming query over everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _publish(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rows as its version of a table; a repeated batch changes nothing."""
    publish(df.sparkSession, path, lambda folder: df.write.parquet(folder), batch_id)


# -- per-station state ---------------------------------------------------------------------------

def current_by_station(feed: DataFrame) -> DataFrame:
    """Streaming (or batch) aggregation: each station's current valid message."""
    return (feed.where(rules.is_valid())
            .groupBy(*rules.STATION)
            .agg(F.max(rules.current_struct()).alias("cur"))
            .select(*rules.STATION, "cur.report_id", "cur.received_at", "cur.seq",
                    *[F.col(f"cur.{c}").alias(c) for c in rules.PAYLOAD]))


STATION_TABLE_COLUMNS = rules.STATION + ["report_id", "received_at", "seq"] + rules.PAYLOAD
STATION_SCHEMA = ", ".join(f"{c} {rules.FEED_TYPES[c]}" for c in STATION_TABLE_COLUMNS)
TOTALS_SCHEMA = ("dept_code string, stations bigint, final_stations bigint, registered bigint, voters bigint, "
                 "votes array<bigint>")


def station_table(spark: SparkSession, work_dir: str) -> KeyedTable:
    """Each station's latest valid report."""
    return KeyedTable(spark, f"{work_dir}/stations", rules.STATION, STATION_SCHEMA)


def station_state_job(spark: SparkSession, feed_path: str, work_dir: str,
                      files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Keep the station table and department totals up to date from the feed; both tables."""
    stations, totals_path = station_table(spark, work_dir), f"{work_dir}/department_totals"

    def apply(batch: DataFrame, batch_id: int) -> None:
        stations.merge(batch.select(*STATION_TABLE_COLUMNS), batch_id, current_by_station)
        current = stations.read()
        totals = current.groupBy("dept_code").agg(*rules.department_totals(current))
        _publish(totals, totals_path, batch_id)

    stream = read_feed(spark, feed_path, files_per_trigger).where(rules.is_valid())
    run_feed_job(stream.writeStream.foreachBatch(apply), f"{work_dir}/checkpoint-stations")
    return stations.read(), read_newest(spark, totals_path, TOTALS_SCHEMA)


def station_upsert(spark: SparkSession, feed_path: str, work_dir: str) -> DataFrame:
    """The station results table holding each station's latest valid report."""
    return station_state_job(spark, feed_path, work_dir)[0]


def live_department_totals(spark: SparkSession, feed_path: str, work_dir: str) -> DataFrame:
    """Per-department totals over each station's current message."""
    return station_state_job(spark, feed_path, work_dir)[1]


# -- history -------------------------------------------------------------------------------------

MESSAGE_COLUMNS = STATION_TABLE_COLUMNS
HISTORY_SCHEMA = f"{STATION_SCHEMA}, version int, valid_to timestamp, opens boolean"
HISTORY_COLUMNS = [*rules.STATION, "version", "valid_from", "valid_to", "report_id", "seq", *rules.PAYLOAD]


def with_versions(messages: DataFrame) -> DataFrame:
    """The messages that were their station's current one at some time, and the version each belongs to.

    A message that arrived after a better one never counts, whatever else
    arrives, and is dropped.  One that repeats the values before it opens no
    version but stays, since a late message may yet come between the two.
    """
    own = F.struct("seq", "received_at", "report_id")
    arrival = Window.partitionBy(*rules.STATION).orderBy("received_at")
    ranked = messages.select(*MESSAGE_COLUMNS, F.max(own).over(arrival).alias("best"))  # equal times count as earlier
    current = ranked.where(own == F.col("best")).select(*MESSAGE_COLUMNS, F.lag("report_id").over(arrival).alias("before"))
    once = current.where(~F.col("before").eqNullSafe(F.col("report_id"))).drop("before")
    values = F.struct(*rules.PAYLOAD)
    opened = once.withColumn("opens", ~values.eqNullSafe(F.lag(values).over(arrival)))
    later = arrival.rowsBetween(1, Window.unboundedFollowing)
    return opened.select(
        *MESSAGE_COLUMNS,
        F.count_if("opens").over(arrival.rowsBetween(Window.unboundedPreceding, 0)).cast("int").alias("version"),
        F.min(F.when(F.col("opens"), F.col("received_at"))).over(later).alias("valid_to"), "opens")


def station_result_history(spark: SparkSession, feed_path: str, work_dir: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Every version of each station's result, with the time span in which it was the current one."""
    table = KeyedTable(spark, f"{work_dir}/history", rules.STATION, HISTORY_SCHEMA)
    new = "cast(null as int) as version", "cast(null as timestamp) as valid_to", "cast(null as boolean) as opens"

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.selectExpr(*MESSAGE_COLUMNS, *new), batch_id, with_versions)

    stream = read_feed(spark, feed_path, files_per_trigger).where(rules.is_valid())
    run_feed_job(stream.writeStream.foreachBatch(apply), f"{work_dir}/checkpoint-history")
    return table.read().where("opens").withColumn("valid_from", F.col("received_at")).select(*HISTORY_COLUMNS)


# -- quarantines ---------------------------------------------------------------------------------

def _append_job(spark: SparkSession, feed_path: str, work_dir: str, name: str,
                transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
    out = f"{work_dir}/{name}"
    stream = transform(read_feed(spark, feed_path).dropDuplicates(["report_id"]))
    run_feed_job(stream.writeStream.outputMode("append").format("parquet").option("path", out),
                 f"{work_dir}/checkpoint-{name}")
    return spark.read.parquet(out)


LATE_COLUMNS = ["report_id", "dept_code", "commune_code", "station_code", "seq", "status",
                "received_at", "counted_at", "lateness_minutes"]


def late_messages(feed: DataFrame) -> DataFrame:
    minutes = F.floor((F.unix_micros("received_at") - F.unix_micros("counted_at"))
                      / F.lit(60_000_000)).cast("long")
    return feed.where(rules.is_late()).withColumn("lateness_minutes", minutes).select(*LATE_COLUMNS)


def late_report_quarantine(spark: SparkSession, feed_path: str, work_dir: str) -> DataFrame:
    """Messages with no count time or received over six hours after it."""
    return _append_job(spark, feed_path, work_dir, "late_reports", late_messages).select(*LATE_COLUMNS)


def malformed_messages(feed: DataFrame) -> DataFrame:
    return (feed.select("report_id", "status", rules.malformed_reasons().alias("reasons"))
            .where(F.size("reasons") > 0))


def malformed_report_quarantine(spark: SparkSession, feed_path: str, work_dir: str) -> DataFrame:
    """Messages breaking the content rules, with the reasons in rule order."""
    return _append_job(spark, feed_path, work_dir, "malformed_reports",
                       malformed_messages).select("report_id", "status", "reasons")


# -- deduplication -------------------------------------------------------------------------------

FEED_COLUMNS = ["report_id", "received_at", "counted_at", "dept_code", "commune_code",
                "station_code", "seq", "status", "registered", "voters", "blank", "invalid",
                "expressed", "votes", "comment"]
CONTENT = [c for c in FEED_COLUMNS if c not in ("report_id", "received_at")]


def earliest_delivery(feed: DataFrame) -> DataFrame:
    """Per report content, the earliest delivery (then the lowest report_id)."""
    return (feed.groupBy(*CONTENT)
            .agg(F.min(F.struct("received_at", "report_id")).alias("first"))
            .select("first.report_id", "first.received_at", *CONTENT))


def _with_digest(feed: DataFrame) -> DataFrame:
    """Adds two hashes that stand for a message's content, nulls told apart from other values."""
    values = {c: F.unix_micros(c) if rules.FEED_TYPES[c] == "timestamp" else F.col(c).cast("string") for c in CONTENT}
    content = [F.struct(value.isNull(), value) for value in values.values()]
    return feed.select(*FEED_COLUMNS, F.xxhash64(*content).alias("digest"), F.xxhash64(F.lit(1), *content).alias("digest2"))


def _earliest_by_digest(feed: DataFrame) -> DataFrame:
    first = F.min_by(F.struct(*FEED_COLUMNS), F.struct("received_at", "report_id")).alias("first")
    return feed.groupBy("digest", "digest2").agg(first).select("first.*", "digest", "digest2")


def feed_message_dedup(spark: SparkSession, feed_path: str, work_dir: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """The feed without repeated deliveries and unchanged re-sends: a table that holds each report once."""
    table = KeyedTable(spark, f"{work_dir}/deduplicated", ["digest", "digest2"],
                       f"{rules.FEED_SCHEMA}, digest bigint, digest2 bigint")

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(_with_digest(batch), batch_id, _earliest_by_digest)

    run_feed_job(read_feed(spark, feed_path, files_per_trigger).writeStream.foreachBatch(apply),
                 f"{work_dir}/checkpoint-dedup")
    return table.read().select(*FEED_COLUMNS)


# -- distinct stations ---------------------------------------------------------------------------

def approx_stations_reporting(spark: SparkSession, feed_path: str, work_dir: str) -> DataFrame:
    """Stations that sent at least one message, per department.

    Streaming deduplication of station keys feeds a per-department count;
    both keep their state in the checkpoint, so the count survives restarts.
    The count is exact.
    """
    out = f"{work_dir}/stations_reporting"

    def apply(batch: DataFrame, batch_id: int) -> None:
        _publish(batch, out, batch_id)

    stream = (read_feed(spark, feed_path).select(*rules.STATION).dropDuplicates(rules.STATION)
              .groupBy("dept_code").agg(F.count(F.lit(1)).cast("double").alias("stations_est")))
    run_feed_job(stream.writeStream.outputMode("complete").foreachBatch(apply),
                 f"{work_dir}/checkpoint-stations-reporting")
    return read_newest(spark, out, "dept_code string, stations_est double")


# -- windows -------------------------------------------------------------------------------------

WINDOW = "15 minutes"


def _window_rows(messages: DataFrame) -> DataFrame:
    return messages.where(~rules.is_late()).select(
        F.window("counted_at", WINDOW).start.alias("window_start"),
        F.window("counted_at", WINDOW).end.alias("window_end"),
        "report_id", (F.col("status") == "final").alias("is_final"), *rules.STATION)


def window_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start").agg(
        F.count_distinct("report_id").alias("messages"),
        F.count_distinct(F.when(F.col("is_final"), F.col("report_id"))).alias("final_messages"),
        F.count_distinct(*rules.STATION).alias("stations"))


def reporting_progress_by_window(spark: SparkSession, feed_path: str, work_dir: str) -> DataFrame:
    """Messages, final messages and stations per 15-minute window of count time.

    New messages (after streaming deduplication of `report_id`) that pass
    the lateness rule are kept per batch.  A window is published to
    `windows/` once the feed has moved more than six hours past its end,
    since any later message for it would be late; the returned result is
    the count over all kept messages, which equals the published windows
    and completes the still-open ones.
    """
    kept_path, windows_path, horizon_path = (f"{work_dir}/{n}" for n in
                                             ("kept", "windows", "horizon"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        _publish(_window_rows(batch), kept_path, batch_id)
        _publish(batch.agg(F.max("received_at").alias("horizon")), horizon_path, batch_id)
        horizons = session.read.parquet(horizon_path)
        now = horizons.where(F.col("version") <= batch_id).agg(F.max("horizon")).scalar()
        before = horizons.where(F.col("version") < batch_id).agg(F.max("horizon")).scalar()
        # Windows that close with this batch: their end plus six hours has
        # just been passed by the feed.  Earlier batches published the rest.
        closes = F.col("window_end") + F.expr("INTERVAL 6 HOURS")
        closing = (closes < now) & (before.isNull() | (closes >= before))
        kept = session.read.parquet(kept_path).where((F.col("version") <= batch_id) & closing)
        _publish(window_counts(kept), windows_path, batch_id)

    run_feed_job(read_feed(spark, feed_path).dropDuplicates(["report_id"])
                 .writeStream.outputMode("append").foreachBatch(apply),
                 f"{work_dir}/checkpoint-windows")
    return window_counts(spark.read.parquet(kept_path)).select(
        "window_start", "messages", "final_messages", "stations")
