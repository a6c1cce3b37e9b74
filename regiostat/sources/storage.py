"""Output folders on shared storage, whose new content becomes visible by one rename.

A *published* folder holds `version=<n>` folders. A run writes into a hidden folder beside
them, which is renamed when all is written. Readers take the newest version, or all of them if the
versions add up to one table. A run that stops midway leaves what was there before. Earlier
versions stay until their owner removes them: jobs only delete what they wrote themselves.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder that all machines of the cluster share: spark.checkpoint.dir."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return base.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, under the shared folder."""
    return f"{shared_folder(spark)}/regiostat-runs/{name}-{uuid.uuid4().hex}"


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob pattern, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder; false, and nothing changed, if the target exists."""
    context = spark.sparkContext
    fs = context._jvm.org.apache.hadoop.fs
    old, new = fs.Path(source), fs.Path(target)
    no_options = context._gateway.new_array(fs.Options.Rename, 0)
    try:
        fs.FileContext.getFileContext(old.toUri(), context._jsc.hadoopConfiguration()).rename(old, new, no_options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def versions(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of each published version."""
    found = folders(spark, f"{path}/version=*")
    return {int(folder.rpartition("=")[2]): folder for folder in found}


def newest(spark: SparkSession, path: str) -> str:
    """The folder of the newest version."""
    found = versions(spark, path)
    if not found:
        raise FileNotFoundError(f"nothing was published in {path}")
    return found[max(found)]


def read_newest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest version of a published Parquet table; empty before the first."""
    if not versions(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(newest(spark, path))


def publish(spark: SparkSession, path: str, write: Callable[[str], None], version: int | None = None) -> str:
    """Let write fill a folder, then make it a version of path; its folder.

    Without a number it becomes the newest. A numbered version that is there already stays as
    it is, and nothing is written: a stream can thus repeat a batch.
    """
    if version is not None and version in (found := versions(spark, path)):
        return found[version]
    staged = f"{path}/_staged-{uuid.uuid4().hex}"
    write(staged)
    while True:
        number = max(versions(spark, path), default=-1) + 1 if version is None else version
        target = f"{path}/version={number:06d}"
        if move(spark, staged, target) or version is not None:
            return target


def bounded_broadcast(df: DataFrame, rows: int) -> DataFrame:
    """df with a hint to send it to all executors, unless it has more than so many rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
