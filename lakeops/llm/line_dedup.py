"""Passages of lines that repeat across a corpus, removed everywhere but at their first place.

Every three consecutive lines form a window. Windows that occur more than once are found by hash over
the whole corpus; each later occurrence covers its lines, and covered lines go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, though the body uses it in inner functions."""
    return F.transform(F.array(value), body)[0]


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def window_hashes(lines: Column) -> Column:
    """Position and 128-bit hash of each window that holds more than white space."""
    at = lambda i: [F.get(lines, i + k) for k in range(WINDOW)]
    every = F.transform(F.sequence(F.lit(0), F.size(lines) - WINDOW), lambda i: F.struct(
        i.alias("at"), F.xxhash64(*at(i)).alias("h1"), F.xxhash64(F.lit("second"), *at(i)).alias("h2"),
        (F.length(F.trim(F.concat(*at(i)))) > 0).alias("full")))
    return F.when(F.size(lines) >= WINDOW, F.filter(every, lambda w: w["full"]))


def drop_repeated_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` less its repeated passages, and ``n_lines`` and ``n_removed``.

    First means smallest id, then position; rows without an id come last. A window that overlaps its own first
    occurrence covers only the lines after that. Rows that repeat an id and its text are one document
    and keep the same lines. Null texts stay null and, like texts of fewer than three lines, lose nothing.
    """
    doc = [F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.xxhash64(text).alias("body")]
    windows = docs.select(*doc, F.explode(bound(split_lines(F.col(text)), window_hashes)).alias("w")) \
        .select("no_id", "doc_id", "body", "w.at", "w.h1", "w.h2")
    place = F.struct("no_id", "doc_id", "body", "at")
    repeated = windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last")) \
        .filter("first <> last").drop("last")
    same = F.struct("no_id", "doc_id", "body") == F.struct("first.no_id", "first.doc_id", "first.body")
    covered = windows.join(repeated, ["h1", "h2"]) \
        .withColumn("from", F.when(same, F.greatest("at", F.col("first.at") + WINDOW)).otherwise(F.col("at"))) \
        .filter((place != F.col("first")) & (F.col("from") < F.col("at") + WINDOW)) \
        .groupBy("doc_id", "body").agg(F.collect_set(F.struct("from", (F.col("at") + WINDOW - 1).alias("to"))).alias("__gone")) \
        .select(F.col("doc_id").alias("__id"), F.col("body").alias("__body"), "__gone")
    gone = F.flatten(F.transform(F.coalesce("__gone", F.array()), lambda g: F.sequence(g["from"], g["to"])))
    kept = lambda lines: F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i))
    return docs.join(covered, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__body")), "left") \
        .withColumn("n_lines", F.size(split_lines(F.col(text)))) \
        .withColumn("n_removed", F.size(F.array_distinct(gone))) \
        .withColumn(text, F.when(F.col("__gone").isNull(), F.col(text))
                    .otherwise(F.array_join(bound(split_lines(F.col(text)), kept), "\n"))) \
        .drop("__id", "__body", "__gone")
