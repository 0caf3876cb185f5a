"""Operators that prepare a text corpus for training a language model. Nothing else in the library imports them.

``documents`` defines how they handle nulls, duplicate rows and extra columns, ``queries`` applies each operator to
its input table, and ``stages`` wraps five of them as document pipeline stages.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need numpy, pandas, pyarrow and xxhash but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
