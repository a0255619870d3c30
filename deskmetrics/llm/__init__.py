"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a DataFrame in and a DataFrame out;
``queries`` applies them to a folder of tables.  The task code travels to
the Python workers by value, so workers need not have this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
