"""skytrace: PySpark operators and jobs for flight-tracking, weather and contrail data.

Sub-packages:
  functions  - Column expressions (physics, geodesy, time, text)
  sources    - table, feed, topic and feature-store readers and writers
  operators  - DataFrame -> DataFrame transforms (filters, lookups, trajectory fills,
               rolling features, sampling, statistics, models)
  plans      - end-to-end jobs over a folder of tables, one function per job
  streaming  - Structured Streaming forms of the jobs
"""

import sys

from pyspark import cloudpickle

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

# Ship the package's code with the Python functions it hands to executors (vectorised UDFs,
# stateful stream functions), so workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
