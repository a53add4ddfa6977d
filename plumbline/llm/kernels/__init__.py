"""Kernels that run inside Spark tasks, each on a single batch, page or bounded group.

They are pickled by value and shipped with the tasks, so executors need NumPy, pandas, PyArrow and xxhash installed,
but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
