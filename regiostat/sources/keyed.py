"""Tables that a stream merges its batches into, bucket by bucket.

Rows belong to one of a fixed number of buckets by a hash of their key. Merging a batch reads
only the buckets that its keys fall into and writes these anew, all in one folder that
becomes visible by one rename. Of each bucket the newest folder counts. A reader that started
earlier keeps the files it began with, and a batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.sources.storage import folders, publish, versions

BUCKETS = 64


class KeyedTable:
    """A table in a folder of its own; schema is its columns as DDL text.

    The number of buckets cannot change once the table has rows. Batches are numbered by
    the stream, whose checkpoint has to be kept as long as the table.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: str, buckets: int = BUCKETS) -> None:
        self.spark, self.path, self.keys, self.schema, self.buckets = spark, path, list(keys), schema, buckets

    def current(self) -> dict[int, str]:
        """The newest folder of each bucket that has rows."""
        found = folders(self.spark, f"{self.path}/version=*/bucket=*")
        return {int(folder.rpartition("=")[2]): folder for folder in found}  # later versions come later

    def superseded(self) -> list[str]:
        """Folders that no reader needs who starts now."""
        return sorted({*folders(self.spark, f"{self.path}/version=*/bucket=*")} - {*self.current().values()})

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        chosen = [folder for bucket, folder in self.current().items() if buckets is None or bucket in buckets]
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*chosen)

    def merge(self, batch: DataFrame, number: int, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the rows of all touched buckets by combine(their rows and those of the batch).

        combine must give the same rows for the same input in any order, and keep each row's key.
        """
        if number in versions(self.spark, self.path):
            return
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        batch = batch.persist()
        try:
            touched = [row["bucket"] for row in batch.select(bucket.alias("bucket")).distinct().collect()]
            if touched:
                merged = combine(self.read(touched).unionByName(batch)).withColumn("bucket", bucket)
                publish(self.spark, self.path,
                        lambda folder: merged.repartition("bucket").write.partitionBy("bucket").parquet(folder), number)
        finally:
            batch.unpersist()
