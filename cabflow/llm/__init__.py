"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
corpus tables (``documents``, ``pages``, ``embeddings``). Functions of this
package travel to the executors by value, so the workers need the third-party
libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
