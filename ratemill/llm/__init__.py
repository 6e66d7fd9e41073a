"""Operators that turn a raw document corpus into training data for language models.

A corpus is a DataFrame with a long `doc_id` and a string `text`. The predefined mixing and sharding recipes also use
its `lang` and `source` columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
