"""Operators that prepare text and embeddings for training language models.

Text operators read the columns ``doc_id`` and ``text``. Those that add columns to each document take
``keep``, the input columns to pass through; a result column overwrites a kept column of the same name.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
