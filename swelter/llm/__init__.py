"""Operators that turn raw pages, documents and conversations into training data for language models.

Each module implements one operator as DataFrame transformations; :mod:`swelter.llm.queries` applies them
to the tables in a corpus directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
