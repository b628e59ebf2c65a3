"""Preparation of text corpora for language-model training: cleaning, deduplication, scoring and encoding.

Functions of this package that run inside Python tasks are shipped to the executors by value,
so that workers need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
