"""NumPy kernels that run inside Spark tasks on batches of bounded size.

These modules import nothing else from the package and are pickled by value with the task, so executors
need only NumPy, pandas and PyArrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
