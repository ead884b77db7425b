"""Value-for-cost analytics on Spark.

The package ranks entities (basketball players) by output per dollar of
salary. It extracts stat tables from landed HTML pages, cleans and types
them, matches records across sources by a normalised name key, computes
per-cost ratios with tie-aware and composite ranks, and compares every
entity with peers of similar playing time.

Layout:

* ``functions``  Column-to-Column expressions (name keys, number parsing,
  guarded division, display rounding and labels).
* ``operators``  DataFrame-to-DataFrame building blocks (cleaning, name
  matching, distributed mid-ranks, peer bands, first-row selection).
* ``sources``    Landed pages, HTML table extraction, stored tables and the
  snapshot store that replaces tables atomically.
* ``plans``      The jobs: ingest, value metrics, reports and refreshes.
* ``streaming``  The streaming form of the advanced-stats ingest.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run in Python workers (the name fold and
# the page readers) travel by value, so workers need not import the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
