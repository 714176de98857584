"""layerkit: layered batch pipelines for paged JSON APIs on Apache Spark.

Records are fetched from a paginated API (or from captured page responses),
landed as a raw layer partitioned by load date, cleaned into a layer
partitioned by location, aggregated by category and location, and measured
by a quality report. Every step is a lazy ``DataFrame -> DataFrame``
operator built on Spark's public API; ``layerkit.plans`` chains them into
jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python UDFs defined in this package are shipped to executors by value, so
# executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
