"""linetally: batch and streaming analytics over raw text lines, on Spark.

The library turns line-oriented inputs (free text, tab-separated traffic
logs, comma-separated order and product files) into typed tables and
summaries: word counts, per-phone traffic totals and rankings, province
splits, broadcast and shuffle joins of orders to a product catalogue, and
extension points that run user-written row, group, routing and ordering
logic.  Everything is expressed as DataFrame operations so that Spark plans
the shuffles, pushes filters and columns into the scans and spreads the work
over the cluster.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run inside tasks (pandas UDF bodies) are shipped with
# their code, so executors need no separate installation of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
