"""strata: layered batch analytics for a paged brewery directory, on Spark.

The library fetches a paged JSON API, lands the raw records, and refines them
into bronze (raw text), silver (typed) and gold (aggregated) tables. Around
that core it offers incremental maintenance, history, data-quality, matching,
geographic and monitoring jobs. Every transform takes and returns Spark
DataFrames; paths and parameters are arguments and the caller owns the session.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside tasks (the Unicode UDF, the page
# fetcher) travel with the job by value, so executors need not install the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
