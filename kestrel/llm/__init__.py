"""Operators for preparing large text corpora: search, cleaning, de-duplication, mixing, sharding.

Each module holds one operator (a function on DataFrames with its settings as parameters) and the
job `(spark, folder) -> DataFrame` that applies it to a folder's tables.
"""

import sys

from pyspark import cloudpickle

# functions that run in tasks travel with the job, so executors need no installed copy of this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])
