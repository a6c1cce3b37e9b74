"""The operations of this package applied to the tables of a data folder.

Every function takes (spark, data_dir). The folder holds documents (doc_id, text, lang,
source, n_chars), labels (doc_id, quality, toxic), pages (page_id, url, html) and embeddings
(vec_id, embedding, label), each a Parquet dataset named after its table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.llm import (byte_bpe, labels, line_dedup, packing, personal_data, quality_model,
                           quality_rules, sharding, vector_codes)
from regiostat.sources.catalog import table_path

SHARDS = 40


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the text."""
    vocabulary = byte_bpe.load_vocabulary(spark)
    coded = read(spark, data_dir, "documents").select(
        "doc_id", byte_bpe.round_trip(F.col("text"), vocabulary).alias("coded"))
    return coded.select(
        "doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.text", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in training sequences of 2048 tokens."""
    vocabulary = byte_bpe.load_vocabulary(spark)
    pieces = packing.pack_documents(read(spark, data_dir, "documents"), vocabulary)
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of them, held_out, was never learned from."""
    docs = read(spark, data_dir, "documents")
    model = quality_model.train(docs, read(spark, data_dir, "labels"))
    return (docs.select("doc_id", labels.held_out(F.col("doc_id")).alias("held_out"),
                        quality_model.score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality_model.THRESHOLD).cast("int")))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of all labelled documents that are good, without the held-out fold."""
    return labels.known_labels(read(spark, data_dir, "labels"), "quality").where("label = 1").select("doc_id")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and say whether the quality rules keep it."""
    measured = quality_rules.apply_rules(read(spark, data_dir, "documents"), trusted_documents(spark, data_dir))
    return measured.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "log_ratio")


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 40 shards of nearly equal bytes."""
    placed = sharding.assign_shards(read(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has, exactly or nearly."""
    clean = line_dedup.remove_repeated_lines(read(spark, data_dir, "documents"))
    return clean.select("row.doc_id", F.size(F.split("row.text", "\n")).alias("n_lines"), "n_removed", "text")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code every vector in four bytes; how far each is from its code, and a digest of the codebooks."""
    coded = vector_codes.learn_codes(read(spark, data_dir, "embeddings"))
    books = hashlib.sha256(",".join(map(str, coded.entries.ravel().tolist())).encode()).hexdigest()
    return vector_codes.with_label_errors(coded.rows).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(books).alias("codebooks_sha256"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, and how much its fixed forms find of each kind."""
    docs = read(spark, data_dir, "documents")
    found = docs.select("doc_id", personal_data.find(F.col("text"), personal_data.train(docs)).alias("found"))
    base = F.filter("found", lambda s: s["base"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(counted, personal_data.KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
