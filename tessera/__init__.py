"""tessera: rating, text, population and activity-log analytics as Spark jobs.

Every job is a function from DataFrames (or paths) to a DataFrame, so Catalyst
sees one lazy plan per job and can push filters and column pruning into the
scans.  Sources and sinks live in ``tessera.sources``, reusable column
expressions in ``tessera.functions``, per-domain queries in
``tessera.operators``, whole multi-step jobs in ``tessera.plans`` and
Structured Streaming jobs in ``tessera.streaming``.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers (pandas folds, caller mappings,
# per-partition callbacks) are shipped with their code, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
