"""Joins along a time line: intervals that overlap, and the state in force at an instant.

Both spread one busy key over many tasks by cutting its time line into slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR, DAY = 3_600_000_000, 86_400_000_000


def slice_of(at: Column, width: int) -> Column:
    return F.floor(at / F.lit(width)).cast("long")


def overlaps(left: DataFrame, right: DataFrame, keys: list[str], width: int = HOUR) -> DataFrame:
    """Pairs of rows with equal ``keys`` whose intervals overlap, with ``overlap``, the length they share.

    Both sides have ``begin`` and ``end`` (end exclusive, as numbers, such as microseconds); the result has neither.
    Rows are matched by the slices of ``width`` that they touch, so the width should be near the shorter
    intervals' length. A pair is taken in the first slice both touch. Empty intervals match nothing.
    """
    def sliced(df: DataFrame) -> DataFrame:
        touched = F.sequence(slice_of(F.col("begin"), width), slice_of(F.col("end") - 1, width))
        return df.filter(F.col("end") > F.col("begin")).withColumn("_slice", F.explode(touched))

    other = sliced(right).withColumnsRenamed({"begin": "_begin", "end": "_end"})
    begin, end = F.greatest("begin", "_begin"), F.least("end", "_end")
    return (sliced(left).join(other, [*keys, "_slice"])
            .filter((end > begin) & (F.col("_slice") == slice_of(begin, width)))
            .withColumn("overlap", end - begin).drop("_slice", "begin", "end", "_begin", "_end"))


def in_force(rows: DataFrame, states: DataFrame, keys: list[str], width: int = DAY) -> DataFrame:
    """``rows`` with ``state``: that of the latest of ``states`` with equal ``keys`` at or before the row; null if none.

    Both sides have ``keys`` and ``at``, a number; ``states`` also has ``state``. Of states at the same point the
    greatest is in force. Each slice of a key is ordered by itself. What an earlier slice leaves in force is
    carried over a small table with one row for each slice of a key.
    """
    kept = [c for c in rows.columns if c not in (*keys, "at")]
    none = lambda df, c: F.lit(None).cast(df.schema[c].dataType).alias(c)
    both = rows.select(*keys, "at", *kept, F.lit(True).alias("_row"), none(states, "state")).unionByName(
        states.select(*keys, "at", *(none(rows, c) for c in kept), F.lit(False).alias("_row"), "state"))
    both = both.withColumn("_slice", slice_of(F.col("at"), width))
    order = Window.partitionBy("_slice", *keys).orderBy("at", "_row", "state").rowsBetween(Window.unboundedPreceding, 0)
    here = both.withColumn("_here", F.last("state", ignorenulls=True).over(order)).filter("_row")
    latest = F.max(F.when(~F.col("_row"), F.struct("at", "state")))["state"].alias("_latest")
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("_slice", *keys).agg(latest).withColumn("_before", F.last("_latest", ignorenulls=True).over(before))
    return here.join(carried.select("_slice", *keys, "_before"), ["_slice", *keys]).select(
        *keys, "at", *kept, F.coalesce("_here", "_before").alias("state"))
