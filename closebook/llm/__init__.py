"""Operators that prepare text corpora and embeddings for training language models.

Spark handles partitioning, shuffles and joins; NumPy and Arrow process size-bounded slices within each task.
Intermediate tables are written to the session's shared directory, so every job tolerates executor loss. The rest of
the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that this package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
