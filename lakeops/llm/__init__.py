"""Preparation of text for language-model training: deduplication, filtering, search and packing.

Every operator takes and returns DataFrames. :mod:`lakeops.llm.jobs` runs them over the
tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside tasks travel with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
