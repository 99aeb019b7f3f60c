"""Lookups in usage tag maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags every compute resource must carry.
REQUIRED_TAGS = ("owner", "cost_center", "env")


def usage_tag(key: str, metadata: str = "usage_metadata") -> Column:
    """Value of an exact, case-sensitive tag key; NULL when the key or the map is missing."""
    return F.col(metadata).getField("custom_tags").getItem(key)
