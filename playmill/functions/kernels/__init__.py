"""Dense linear algebra kernels that operate on a task's Arrow batches.

The package is pickled by value, so executors need numpy and pyarrow installed but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
