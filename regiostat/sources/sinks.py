"""Writing reports: Parquet and semicolon-delimited text, written by the executors.

A folder that exists is never overwritten.  Reports that replace earlier ones
are written through `regiostat.sources.storage.publish`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_OPTIONS = {"sep": ";", "header": "true", "nullValue": "", "emptyValue": "",
                "encoding": "UTF-8", "quote": "\u0000", "escape": "\\",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


def write_text(df: DataFrame, path: str) -> None:
    """UTF-8 text with a header line, `;` between fields and NULL as an empty field."""
    out = df.select(*[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType)
                      else F.col(f.name) for f in df.schema.fields])
    out.write.options(**TEXT_OPTIONS).csv(path)


def read_text(spark: SparkSession, path: str, like: T.StructType) -> DataFrame:
    """Read a text copy back with the column types of `like`, numbers reparsed."""
    raw = (spark.read.options(**TEXT_OPTIONS)
           .schema(T.StructType([T.StructField(f.name, T.StringType()) for f in like.fields]))
           .csv(path))
    cols = []
    for f in like.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            cols.append(F.coalesce(c, F.lit("")).alias(f.name))
        elif isinstance(f.dataType, T.ArrayType):
            cols.append(F.from_json(c, f.dataType).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def same_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One-row DataFrame: true when a and b hold the same rows as multisets."""
    diff = a.exceptAll(b).unionByName(b.exceptAll(a))
    return diff.agg((F.count(F.lit(1)) == 0).alias("same"))
