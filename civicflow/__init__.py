"""civicflow: Spark-native analytics over a city's civic event data.

Raw CSV deliveries of traffic accidents and non-emergency service requests are
loaded into dated Parquet snapshots; operators and reports answer questions such
as "are accidents seasonal?", "do road conditions explain them?", "where do
service calls come from?" and "are those the same places that have accidents?".

Layout:

* ``sources``   -- table store, snapshot reads/writes, delivered-CSV parsing,
                   zipped shapefile decoding.
* ``functions`` -- Column-level helpers (labels, month names, geometry maths,
                   name normalisation, distributions).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks (dedup, shares,
                   pivots, regression, logistic models, clustering, sketches,
                   point-in-polygon, snapshot merge).
* ``plans``     -- the reports and jobs, each a function ``(spark, root, ...)``
                   that reads the table store under ``root``.
* ``streaming`` -- Structured Streaming versions of the snapshot jobs.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# Python code that runs on executors (pandas UDFs, mapInPandas decoders) is
# shipped with each task by value, so executors need no installed copy of
# this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
