"""NumPy kernels that run inside Spark tasks, each on a bounded subset of the data.

They cover operations that Spark SQL lacks: merging two sorted runs, aggregating a sorted run without a shuffle, binary
search and matrix multiplication. The kernels are pickled by value and shipped with the tasks, so executors need NumPy,
pandas and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
