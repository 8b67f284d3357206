"""Board-game catalog, ratings and rulebook analytics on Spark.

The package turns raw catalog and review exports into clean tables, profiles
them, serves content-plus-collaborative recommendations for whole tables of
requests, and indexes rulebook files for page-cited question answering.

Layout:

* ``functions`` - column expressions (number reading, tag parsing, tokens, vectors).
* ``sources`` - readers and writers (Parquet tables, CSV exports, JSON, files).
* ``operators`` - DataFrame-in, DataFrame-out transformations.
* ``plans`` - end-to-end jobs that take ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the request and ingest jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python UDFs defined in this package (the embedder, the fold-in solver, the
# precision@k block scorer) are shipped to executors by value, so workers need
# no installed copy of the package; installing it or passing it with
# ``--py-files`` works as well.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
