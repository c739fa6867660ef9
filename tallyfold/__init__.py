"""Customer analytics and cross-trained tabular models on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations and ``learning``
the model trainers. ``sources`` handles I/O. ``plans`` and ``streaming`` compose them into jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
