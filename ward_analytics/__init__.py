"""Hospital operations analytics on Spark.

Reports over patients, staff, visits, admissions, treatments, pharmacy stock
and billing, written as DataFrame plans that Catalyst optimizes and that run
unchanged from a laptop to a large cluster.

Layout:

* :mod:`ward_analytics.sources` reads and stores the hospital tables.
* :mod:`ward_analytics.functions` holds column expressions (dates, money, text).
* :mod:`ward_analytics.operators` holds reusable relational and integrity operators.
* :mod:`ward_analytics.plans` holds the views, reports and analyses.
* :mod:`ward_analytics.streaming` holds the streaming ingest and aggregates.
* :mod:`ward_analytics.jobs` exposes every analysis as ``job(spark, data_dir)``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few Python functions that run on executors (pandas UDFs, the heavy-hitter
# summary, the alert state function) are shipped by value, so executors need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
