"""Operators that turn a raw text corpus into training data for language models.

Each module defines one DataFrame operator and a query that applies it to the tables in a data
directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
