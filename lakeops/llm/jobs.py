"""Text jobs over a data folder: functions of (spark, data_dir), one row per document unless stated."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm import (chat, clusters, decontamination, line_dedup, neighbours, packing, passages, quality, repeats, search,
                         secrets, simhash, toxicity)
from lakeops.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_ranks(folder: str | None = None) -> bytes:
    """Content of the 50,257-id byte-level vocabulary in ``folder`` (default: the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def added_tokens(folder: str | None = None) -> dict[str, int]:
    """Strings that the vocabulary in ``folder`` reads as one token before it splits a text, and their ids."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the base kinds, a digest of their spans, and all spans."""
    found = secrets.with_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(secrets.BASE_KINDS))
    return found.select("doc_id", *(of(k) for k in secrets.BASE_KINDS),
                        F.sha2(secrets.listed(base), 256).alias("base_sha256"),
                        secrets.listed(F.col("secrets")).alias("spans"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces of at most 2048 tokens and their place in a training sequence."""
    pieces = packing.pack(read(spark, data_dir, "documents"), tokenizer_ranks(), added=added_tokens())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def may_learn(doc_id: str = "doc_id"):
    """Rows whose labels a classifier may see; the other third measures it."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 != 1


def toxicity_model(spark: SparkSession, data_dir: str) -> dict:
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    return toxicity.train_on(docs.filter(may_learn()), labels.filter(may_learn()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text from 0 to 1, and whether it reaches the limit of 0.7."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score(docs, toxicity_model(spark, data_dir), into="score").select(
        "doc_id", (~may_learn()).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, those inside benchmark passages, and the items they come from."""
    found = decontamination.with_benchmark_hits(read(spark, data_dir, "documents").select("doc_id", "text"),
                                                read(spark, data_dir, "benchmark"))
    hit = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["first"], h["last"]))))
    items = F.array_sort(F.array_distinct(F.filter(F.transform("hits", lambda h: h["item_id"]), lambda i: i.isNotNull())))
    return found.select("doc_id", "n_words", F.size(hit).cast("long").alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def line_dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of three or more lines that occur earlier in the corpus."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id in its group of near-duplicates."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the strings of 200 bytes that also start elsewhere."""
    found = repeats.without_repeats(read(spark, data_dir, "documents"), least=200)
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", F.col("n_bytes").cast("long").alias("n_bytes"), length.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, and whether it is worth keeping.

    A document's source is its site; the language editions of a source are the sections of the site.
    """
    docs = read(spark, data_dir, "documents")
    found = quality.quality_of(docs, quality.train_on(docs, read(spark, data_dir, "labels")))
    return found.withColumn("keep", F.col("quality") >= 0.5)


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares, at least by four fifths, with an earlier place."""
    return passages.shared_passages(read(spark, data_dir, "documents"), words=50, similarity=0.8)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest(read(spark, data_dir, "embeddings"), every=20, k=20)


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that suit each benchmark item best by their words."""
    return search.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=10)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, with the spread of its cluster and of all, and a digest of its centroid."""
    whole = clusters.integer_vectors(read(spark, data_dir, "embeddings"), width=64, scale=1024)
    found, centroids = clusters.cluster(whole, k=8, rounds=10)
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    spread = spread.crossJoin(F.broadcast(spread.agg(F.sum("cluster_inertia").alias("inertia"))))
    digests = spark.createDataFrame([(n, clusters.centroid_hash(c)) for n, c in enumerate(centroids)], "cluster int, centroid_sha256 string")
    return found.join(F.broadcast(spread.join(F.broadcast(digests), "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Conversations written as training text, read back: their turns, and what a model learns to say."""
    found = chat.format_conversations(conversations).withColumn("whole", chat.formatted(F.col("segments")))
    found = found.withColumn("turns", chat.turns(F.col("whole")))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = chat.unescape(chat.formatted(F.filter("segments", lambda s: s["loss"])))
    return found.withColumn("learnt", learnt).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("whole").cast("long").alias("formatted_chars"))
