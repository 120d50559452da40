"""Operators that prepare a text corpus for training a language model.

Each operator lives in its own module and takes DataFrames. :mod:`slipgauge.llm.queries` applies them to a folder of
tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with the tasks and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
