"""keelson: batch and streaming analytics on tables and text, written as Spark DataFrame jobs.

The package is organised by what a data team reaches for:

* ``keelson.functions`` – Column expressions (word splitting, strict number parsing, trimming).
* ``keelson.sources`` – readers, parsers and sinks (text files, JSON lines, delimited lines,
  gateway access logs, JDBC tables, retry-safe folder sinks).
* ``keelson.operators`` – table operations that need more than one DataFrame call to get the
  semantics right at scale (keyed joins with presence flags, co-grouping, gap-free indexes,
  range-ordered output, partition routing, observed metrics, sketches).
* ``keelson.plans`` – the jobs themselves: each reads named tables from a folder, composes the
  operators above and returns a DataFrame.
* ``keelson.streaming`` – the same work over tables that arrive in batches.
"""

import sys

from pyspark import cloudpickle

# Functions and classes of this package that run on executors (reducers, per-partition
# transforms, sink writers) travel with the task by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
