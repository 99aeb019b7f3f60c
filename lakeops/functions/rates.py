"""Rates and exact money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money and DBU quantities carry at most six decimals; summing them as
# decimals keeps totals exact and independent of partitioning and order.
EXACT = "decimal(18,6)"
# Totals of such sums may be far larger than any single value.
EXACT_TOTAL = "decimal(38,6)"


def _total(c) -> Column:
    """Exact sum as decimal(38,6).

    Values of 10^12 and above don't fit the quick type and are summed beside the others. Those that no decimal
    holds (10^32 and above, infinite, not a number) are left out instead of stopping the job.
    """
    col = F.col(c) if isinstance(c, str) else c
    quick = col.try_cast(EXACT)
    large = F.try_sum(F.when(quick.isNull(), col.try_cast(EXACT_TOTAL)))
    usual = F.sum(quick)
    return F.coalesce(F.try_add(usual, large), usual, large).cast(EXACT_TOTAL)


def exact_sum(c) -> Column:
    """Exact sum of a double column holding at most six decimals, as a double."""
    return _total(c).cast("double")


def exact_total_sum(c) -> Column:
    """Exact sum of totals made by :func:`exact_sum`, as a double."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(EXACT_TOTAL)).cast("double")


def exact_sum_decimal(c) -> Column:
    """The same sum as a decimal that leaves room for a price; null if it needs more than 22 digits before the point."""
    return _total(c).try_cast("decimal(28,6)")


def money_round(decimal_col: Column, places: int = 2) -> Column:
    """Round half away from zero in decimal arithmetic, returned as a double."""
    return F.round(decimal_col, places).cast("double")
