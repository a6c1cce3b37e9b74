"""Numbers for rows whose keys may be missing or recur."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder that all machines of the cluster share: spark.checkpoint.dir."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return shared.rstrip("/")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once to the shared folder and read from there."""
    path = f"{shared_folder(rows.sparkSession)}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def numbered(rows: DataFrame) -> DataFrame:
    """Every row's columns in the struct `row`, and its own `number`.

    Numbers follow from how the input is split, which can differ each time it is read. The
    rows are therefore written once, with their numbers, and read from there.
    """
    return stored(rows.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "numbered")
