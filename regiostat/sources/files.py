"""Reading delivered files into line tables (source_file, line_no, line).

Delivered files must keep their line numbers (the quarantine reports them),
which Spark's line-oriented text reader does not provide.

* Plain text files are read by Spark's text source, which cuts large files
  into blocks for several tasks.  Each line is stored once with its block and
  its place there; the lines of earlier blocks of the file are then counted
  and added.  Files can have any size.
* Zip archives are opened with Python's `zipfile` in `mapInPandas`, which
  streams each member and yields bounded batches of lines.  Work is parallel
  across archives, since one is read by one task; the `binaryFile` source
  limits an archive to 2 GB.

`source_file` is the file's path relative to the folder read (for archives:
the member name).  Lines are split on `\n`; a trailing `\r` is removed; the
line break that ends the last line does not start a new line.  Files whose
name starts with `_` or `.` are skipped, as everywhere in Spark.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiostat.sources.storage import bounded_broadcast, work_folder

LINE_SCHEMA = "source_file string, line_no bigint, line string"
BATCH_LINES = 50_000

#: Most lines in a stored file. Repetitive lines compress so well that a task which reads a
#: large file would get many millions of them.
STORED_LINES = 100_000

#: Greatest number of blocks whose places in their files are sent to all executors.
BROADCAST_BLOCKS = 1_000_000


def qualified_path(spark: SparkSession, folder: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")


def _binary_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true")
            .load(folder))


def text_rows(source: DataFrame) -> DataFrame:
    """The lines of a `text` source, a batch or a stream, each with its file and block."""
    return source.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_block_start").alias("block"))


def text_options(pattern: str) -> dict[str, str]:
    return {"lineSep": "\n", "recursiveFileLookup": "true", "pathGlobFilter": pattern}


def numbered_lines(rows: DataFrame, root: str, store: str, keep_returns: bool = False) -> DataFrame:
    """The rows of `text_rows` with the number of each line in its file.

    They are written to the folder `store` and read from there: how files are cut into
    blocks follows the machines at hand, and must not change between counting and numbering.
    """
    spark = rows.sparkSession
    # A block's lines are neighbours in one task, in order.
    rows.select("*", F.monotonically_increasing_id().alias("place")).write.parquet(store)
    stored = spark.read.parquet(store)
    blocks = stored.groupBy("file", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select("file", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + 1 - F.col("first"))
                           .alias("shift"))
    path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    line = F.col("line") if keep_returns else F.regexp_replace("line", "\r\\z", "")
    return (stored.join(bounded_broadcast(shifts, BROADCAST_BLOCKS), ["file", "block"])
            .select(F.substring(F.regexp_replace(path, "^([a-z0-9]+):/+", "$1:/"), len(short_root(root)) + 2, 1 << 30)
                    .alias("source_file"), (F.col("place") + F.col("shift")).alias("line_no"), line.alias("line")))


def short_root(root: str) -> str:
    """A qualified path with one slash after the scheme, as it may come with one or three."""
    return re.sub("^([a-z0-9]+):/+", r"\1:/", root)


def read_text_lines(spark: SparkSession, folder: str, pattern: str = "*", keep_returns: bool = False) -> DataFrame:
    """All lines of the plain text files under `folder`, with file and line number.

    With `keep_returns`, a `\r` before the line break is part of the line.
    """
    source = spark.read.format("text").options(**text_options(pattern)).load(folder)
    return numbered_lines(text_rows(source), qualified_path(spark, folder), work_folder(spark, "text-lines"), keep_returns)


def read_zipped_lines(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """All lines of all members of the zip archives under `folder`.

    Archives are spread over tasks by the file source; each task streams its
    archives' members and never holds more than one batch of lines.  The lines
    are stored once and read from there, so that finding the header, bad lines
    and results does not open the archives again.
    """
    batch_lines = BATCH_LINES

    def zip_lines(batches):
        # Self-contained (standard library and pandas only) so executors
        # need not import this package.
        import io
        import zipfile

        import pandas as pd

        def frame(names, numbers, texts):
            clean = [t[:-1] if t.endswith("\r") else t for t in texts]
            return pd.DataFrame({"source_file": names, "line_no": numbers, "line": clean})

        for batch in batches:
            for content in batch["content"]:
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for member in archive.infolist():
                        if member.is_dir():
                            continue
                        names, numbers, texts = [], [], []
                        with archive.open(member) as raw:
                            reader = io.TextIOWrapper(raw, encoding="utf-8", errors="replace",
                                                      newline="\n")
                            for number, text in enumerate(reader, start=1):
                                names.append(member.filename)
                                numbers.append(number)
                                texts.append(text[:-1] if text.endswith("\n") else text)
                                if len(texts) >= batch_lines:
                                    yield frame(names, numbers, texts)
                                    names, numbers, texts = [], [], []
                        if texts:
                            yield frame(names, numbers, texts)

    files = _binary_files(spark, folder, pattern).select("content")
    store = work_folder(spark, "zipped-lines")
    files.mapInPandas(zip_lines, LINE_SCHEMA).write.option("maxRecordsPerFile", STORED_LINES).parquet(store)
    return spark.read.schema(LINE_SCHEMA).parquet(store)
