"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to a folder
of tables. Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Tasks get these functions by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
