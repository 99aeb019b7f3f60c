"""Refunds matched with the purchases they reverse, first in, first out.

A user's purchases are laid end to end on a line of money, in the order they were made. Refunds take from the same
line from its start, never past the purchases made so far. So what a refund takes is an interval, its purchases are
those it overlaps, and running totals replace a ledger that is read row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeops.operators.timeline import DAY, in_force, slice_of
from lakeops.session import shared_dir

MONEY = "decimal(38,2)"
#: Length of the slices into which a user's line of money is cut, some ten thousand purchases.
STRETCH = 1_000_000


def money_lines(silver: DataFrame) -> DataFrame:
    """Purchases and refunds as intervals ``begin`` to ``end`` on their user's line, with ``size``, a refund's amount.

    Let P and R be the totals of purchases and refunds so far. What no purchase covered so far is the greatest
    R - P up to now. Totals are taken within each UTC day of a user and then over the days.
    """
    amount = F.col("amount").try_cast(MONEY)
    bought = (F.col("event_type") == "purchase") & (amount > 0)
    returned = (F.col("event_type") == "refund") & (amount != 0)
    rows = silver.filter(F.col("id").isNotNull() & F.col("event_ts").isNotNull() & (bought | returned)).select(
        "user_id", "id", "event_ts", bought.alias("bought"), F.abs(amount).cast(MONEY).alias("size"),
        slice_of(F.unix_micros("event_ts"), DAY).alias("day"))
    total = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0)).cast(MONEY)
    zero = F.lit(0).cast(MONEY)
    so_far = Window.partitionBy("day", "user_id").orderBy("event_ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({"p": total(F.when(F.col("bought"), F.col("size")), so_far), "r": total(F.when(~F.col("bought"), F.col("size")), so_far)})
    rows = rows.withColumn("excess", F.max(F.col("r") - F.col("p")).over(before))
    days = rows.groupBy("day", "user_id").agg(F.max("p").alias("day_p"), F.max("r").alias("day_r"), F.max(F.col("r") - F.col("p")).alias("day_excess"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumns({"p0": total("day_p", earlier), "r0": total("day_r", earlier)})
    days = days.withColumn("excess0", F.greatest(F.max(F.col("r0") - F.col("p0") + F.col("day_excess")).over(earlier), zero))
    rows = rows.join(days.select("day", "user_id", "p0", "r0", "excess0"), ["day", "user_id"])
    uncovered = F.greatest("excess0", F.col("excess") + F.col("r0") - F.col("p0"))
    bought_so_far, returned_so_far = F.col("p0") + F.col("p"), F.col("r0") + F.col("r")
    begin = F.when(F.col("bought"), bought_so_far - F.col("size")).otherwise(returned_so_far - F.col("size") - uncovered)
    end = F.when(F.col("bought"), bought_so_far).otherwise(F.least(begin + F.col("size"), bought_so_far))
    return rows.select("user_id", "id", "event_ts", "bought", "size", begin.cast(MONEY).alias("begin"), end.cast(MONEY).alias("end"))


def match_refunds(silver: DataFrame) -> DataFrame:
    """One row per refund and purchase it takes from, and one for what no earlier purchase covers.

    Overlaps begin where a refund or a purchase begins, so two look-ups of the interval in force find them all.
    """
    shared_dir(silver.sparkSession)
    lines = money_lines(silver).checkpoint()
    interval = F.struct("begin", "end", "id", "event_ts")
    at = ["user_id", F.col("begin").alias("at")]
    purchases, refunds = lines.filter("bought"), lines.filter("not bought")
    taking = refunds.filter("end > begin")
    first = in_force(taking.select(*at, interval.alias("refund")), purchases.select(*at, interval.alias("state")), ["user_id"], STRETCH) \
        .select("user_id", "refund", F.col("state").alias("purchase"))
    further = in_force(purchases.select(*at, interval.alias("purchase")), taking.select(*at, interval.alias("state")), ["user_id"], STRETCH) \
        .filter((F.col("state.begin") < F.col("at")) & (F.col("state.end") > F.col("at"))).select("user_id", F.col("state").alias("refund"), "purchase")
    taken = F.least("refund.end", "purchase.end") - F.greatest("refund.begin", "purchase.begin")
    matched = first.unionByName(further).select(
        "user_id", F.col("refund.id").alias("refund_id"), F.col("refund.event_ts").alias("refund_ts"),
        F.col("purchase.id").alias("purchase_id"), F.col("purchase.event_ts").alias("purchase_ts"), taken.cast("double").alias("refunded_amount"))
    left = F.col("size") - (F.col("end") - F.col("begin"))
    return matched.unionByName(refunds.filter(left > 0).select(
        "user_id", F.col("id").alias("refund_id"), F.col("event_ts").alias("refund_ts"), F.lit(None).cast("bigint").alias("purchase_id"),
        F.lit(None).cast("timestamp").alias("purchase_ts"), left.cast("double").alias("refunded_amount")))
