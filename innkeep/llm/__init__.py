"""Operators that turn a document corpus into training data for language models.

Nothing else in the library depends on this package. Its task code is pickled by value, so
executors need NumPy, PyArrow, xxhash and tokenizers, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
