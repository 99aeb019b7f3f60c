"""Corpus preparation from raw documents to packed training sequences.

:data:`STAGES` lists the stages in order. Each takes (spark, docs, data_dir) and returns what goes on;
:func:`run` writes every stage's result to shared storage and reads it again, so a lost executor
never sends the work back to an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm import decontamination, jobs, line_dedup, packing, simhash, toxicity
from lakeops.session import fresh_dir

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity stays below :data:`TOXIC`."""
    scored = toxicity.score(docs, jobs.toxicity_model(spark, data_dir), into="__toxicity")
    return scored.filter(F.col("__toxicity") < TOXIC).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages of lines that an earlier document already has."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Rows without an id come last. Rows that repeat an id and its text are one document; rows that repeat only
    the id are several.
    """
    row = [F.coalesce("doc_id", F.lit(0)).alias("__id"), F.xxhash64("doc_id", "text").alias("__body")]
    groups = simhash.near_duplicates(docs, shingle=3, distance=3, carry=tuple(row))
    first = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "__id", "__body")).alias("first")) \
        .select("first.__id", "first.__body")
    return docs.select("*", *row).join(first, ["__id", "__body"], "left_semi").dropDuplicates(["__id", "__body"]) \
        .select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = decontamination.with_benchmark_hits(docs, jobs.read(spark, data_dir, "benchmark"))
    return found.filter(F.size("hits") == 0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document and their place in sequences of 2048 tokens."""
    return packing.pack(docs, jobs.tokenizer_ranks(), added=jobs.added_tokens())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences of the documents of ``data_dir`` that pass every stage."""
    docs = jobs.read(spark, data_dir, "documents")
    base = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
