"""Array kernels that run inside Spark tasks on size-bounded batches of rows.

These modules are pickled by value, so executors need their dependencies but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
