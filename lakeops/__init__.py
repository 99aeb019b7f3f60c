"""lakeops: Spark jobs for running and governing a lakehouse.

The package refines a raw event feed through bronze, silver and gold layers
with data-quality metrics, reports on revenue, compute usage, cost and job
reliability, and audits the exported inventory of many workspaces at once.

Layout:

* ``sources``   - declared schemas, table readers, layer storage, inventory documents
* ``functions`` - column expressions shared by the operators (time parsing, tags, rates)
* ``operators`` - pure ``DataFrame -> DataFrame`` transformations
* ``plans``     - jobs that read tables from a data folder and run operators end to end
* ``streaming`` - Structured Streaming jobs with checkpointed, exactly-once sinks
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
