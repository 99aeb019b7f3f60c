"""Text normalisation helpers."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's vectorised helpers by value, so executors need not have lakeops installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Zero-width characters dropped before comparing spellings:
# zero-width space, non-joiner, joiner, word joiner and byte-order mark.
ZERO_WIDTH = "\u200b\u200c\u200d\u2060\ufeff"


def _canonical(value: str | None) -> str | None:
    if value is None:
        return None
    text = unicodedata.normalize("NFKC", value)
    text = text.translate({ord(c): None for c in ZERO_WIDTH})
    return text.strip().lower()


@F.pandas_udf(T.StringType())
def canonical_text(values: pd.Series) -> pd.Series:
    """NFKC-normalised, zero-width-free, trimmed, lower-case text.

    Spark has no Unicode normalisation function, so this vectorised helper
    runs over distinct spellings only (a handful), never over raw rows.
    """
    return values.map(_canonical)
