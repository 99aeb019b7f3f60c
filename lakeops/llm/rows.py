"""Documents as rows that results can be joined back to, even where ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id, ``body`` (a hash of the text; the same for all null texts) and text, and nothing else."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text).alias("body"), F.col(text).alias("text"))


def same_row(docs: DataFrame, found: DataFrame, how: str, key: tuple[str, str] = ("doc_id", "body")) -> DataFrame:
    """Join ``found`` to the rows of :func:`keyed` its ``key`` names: id (null or not) and text hash.

    The key columns of ``found`` are dropped where they have the names of the document's.
    """
    found = found.withColumnsRenamed({key[0]: "__id", key[1]: "__body"})
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["__id"]) & (docs["body"] == found["__body"]), how)
    return joined.drop("__id", "__body")
