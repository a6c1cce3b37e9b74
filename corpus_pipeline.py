"""From raw documents to packed training sequences.

`run` applies the stages in order. Each takes (spark, docs, data_dir), where docs has the
columns of the table documents, and works on all rows that the stage before it kept. Its
result is written as Parquet below the cluster's shared folder, spark.checkpoint.dir, and
read again, so that a lost executor costs no more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.llm import byte_bpe, jaccard_join, line_dedup, packing, quality_model, quality_rules
from regiostat.llm.queries import read, trusted_documents
from regiostat.llm.row_numbers import numbered, shared_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = quality_model.train(docs, read(spark, data_dir, "labels"))
    return docs.where(quality_model.score(F.col("text"), model) >= quality_model.THRESHOLD)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are repetitive or unlike trusted text."""
    return quality_rules.keep_passing(docs, trusted_documents(spark, data_dir))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops lines that an earlier document has, and documents of which no line is left."""
    clean = line_dedup.remove_repeated_lines(docs).where((F.col("n_removed") == 0) | F.regexp("text", F.lit(r"\S")))
    changed = F.col("row").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    return clean.select(changed.alias("row")).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    rows = numbered(docs)  # as doc_id may recur
    grouped = jaccard_join.join_similar(rows.select("number", "row.text"), key="number")
    first = grouped.where("number = component_id").select("number")
    return rows.join(first, "number", "left_semi").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return packing.pack_documents(docs, byte_bpe.load_vocabulary(spark))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table documents of a data folder."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
