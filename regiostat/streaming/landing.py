"""Loading result files into the station table as they land.

The landing folder is read as a stream of text, so each file is taken exactly
once, in the micro-batch that first lists it; the source's log remembers
applied files across restarts.  Large files are shared among tasks.  Each
batch is one new version (`sources.storage`) of two tables that grow by it:

* stations: full-width lines whose first 105 fields no earlier batch had;
* quarantine: non-header lines shorter than the layout, with file and line
  number.

A version becomes visible by one rename.  A batch that is repeated after a stop
finds its version and leaves it, so that no line is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regiostat.sources.files import numbered_lines, qualified_path, text_options, text_rows
from regiostat.sources.lines import WIDTHS, data_lines, prefix_key, short_lines
from regiostat.sources.parsed import DIGESTS, STATION_COLUMNS, distinct_lines, station_columns
from regiostat.sources.storage import publish, versions, work_folder
from regiostat.streaming.feed import run_feed_job

QUARANTINE_SCHEMA = "table_name string, source_file string, line_no bigint, fields int, line string"
STATION_SCHEMA = ("digest bigint, digest2 bigint, dept_code string, dept_name string, commune_code string, "
                  "station_code string, registered int, voters int, blank int, invalid int, expressed int, "
                  "votes array<int>, share_exp array<double>")


def _all_versions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    found = versions(spark, path).values()
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def incremental_station_load(spark: SparkSession, landing_dir: str, work_dir: str,
                             files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply every file that has landed so far; return the station table and the quarantine.

    Run it again after new files land or after a stop: it resumes from its
    checkpoint and applies only files not yet applied.
    """
    width, columns = WIDTHS["vote_lines"], station_columns()
    stations_path, quarantine_path = f"{work_dir}/stations", f"{work_dir}/quarantine"
    root = qualified_path(spark, landing_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id in versions(spark, stations_path) and batch_id in versions(spark, quarantine_path):
            return
        lines = numbered_lines(batch, root, work_folder(spark, "landed-lines"))
        rows = distinct_lines(data_lines(lines, width), prefix_key(width), [columns[c].alias(c) for c in STATION_COLUMNS])
        known = _all_versions(spark, stations_path, STATION_SCHEMA).select(*DIGESTS)
        new = rows.join(known, DIGESTS, "left_anti")
        publish(spark, stations_path, lambda folder: new.write.parquet(folder), batch_id)
        bad = short_lines(lines, width, "vote_lines")
        publish(spark, quarantine_path, lambda folder: bad.write.parquet(folder), batch_id)

    source = spark.readStream.format("text").options(**text_options("*"))
    if files_per_trigger:
        source = source.option("maxFilesPerTrigger", files_per_trigger)
    run_feed_job(text_rows(source.load(landing_dir)).writeStream.foreachBatch(apply), f"{work_dir}/checkpoint-landing")
    return (_all_versions(spark, stations_path, STATION_SCHEMA).select(*STATION_COLUMNS),
            _all_versions(spark, quarantine_path, QUARANTINE_SCHEMA))
