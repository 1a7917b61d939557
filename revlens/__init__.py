"""revlens: subscription-revenue analytics on Spark.

Monthly and annual recurring revenue, revenue movements and bridges, net and
gross retention, signup cohorts, acquisition cost, lifetime value and payback,
with breakdowns by segment, channel and plan. Every metric is a function from
DataFrames to a DataFrame; the jobs in :mod:`revlens.plans.jobs` read the
source tables from a location and return the finished result.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
