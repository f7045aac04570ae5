"""heldout: tabular machine learning on Spark DataFrames.

The library reads raw measurement tables, CSV exports, LIBSVM text and line
streams; labels, scales, encodes, selects and projects features; splits rows
reproducibly; fits linear, tree and clustering models; and compares them on
held-out rows.  Every result is a DataFrame, and the heavy lifting runs as
Spark jobs (scans, aggregations, joins, windows, streaming), with only
model-sized state (weights, centres, small matrices) on the driver.

Layout:

* ``sources``    readers and writers: tables, raw lines, CSV, LIBSVM, landing files
* ``functions``  Column expressions: labels, split hashes, number parsing, vectors
* ``operators``  DataFrame operators: splits, profiles, scalers, one-hot, PCA,
                 chi-square selection, descent and exact linear fits, trees,
                 clustering and metrics
* ``plans``      end-to-end jobs, each a function of ``(spark, data_dir)``
* ``streaming``  Structured Streaming relay of received text lines
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package travel to the Python workers by value, so the workers need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
