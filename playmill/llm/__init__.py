"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its code is pickled by value, so executors
need numpy, pyarrow, xxhash, zstandard and tokenizers installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
