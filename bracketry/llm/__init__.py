"""Operators that prepare large text corpora for training language models.

Each module holds one operator as a DataFrame-to-DataFrame function;
``queries`` applies them to the stored tables. Functions that run inside
tasks travel to executors by value, so executors need only the third-party
packages.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
