"""The corpus operators applied to whole tables of a folder, with their production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm import (
    bpe,
    byte_bpe,
    decontaminate,
    hard_negatives,
    license_scan,
    pii,
    quality_model,
    quality_rules,
    repeats,
    sharding,
    simhash,
    token_links,
    toxicity,
)
from catalogflow.tables import read_table


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in the folder that ``TOKENIZER_DIR`` names; the word-level vocabulary unless told otherwise."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that each document names, to leave out texts whose terms forbid training."""
    return license_scan.license_report(read_table(spark, tables, "documents"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of the quality rules for each document."""
    return quality_rules.quality_report(read_table(spark, tables, "documents"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return simhash.near_duplicate_groups(read_table(spark, tables, "documents")).select(
        "doc_id", "fingerprint", "component_id")


def training_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard and slot of each document, with every source spread evenly over 40 shards."""
    return sharding.interleaved_shards(read_table(spark, tables, "documents"), shards=40)


def leaked_questions(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark questions that documents hold, to keep test data out of training."""
    return decontaminate.benchmark_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")).drop("text_hash")


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of each document, with digests that show whether two encoders agree."""
    return bpe.encoding_report(read_table(spark, tables, "documents"), vocabulary())


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds e-mail addresses, IP addresses, card and phone numbers."""
    return pii.personal_data_report(read_table(spark, tables, "documents"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for each document, learned from the labelled ones."""
    return quality_model.score_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for each document, learned from the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats passages of 100 bytes or more from earlier ones, and a digest of what is left."""
    kept = repeats.without_repeats(read_table(spark, tables, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def mined_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every hundredth vector; a part of the rows gets the next label first, as a stand-in for wrong labels."""
    vectors = read_table(spark, tables, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two vocabularies cover each document, to carry models or labels from one to the other."""
    return token_links.alignment_report(read_table(spark, tables, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def byte_token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of each document in a byte-level vocabulary for many languages, with digests of ids and decoded bytes."""
    return byte_bpe.encoding_report(read_table(spark, tables, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))
