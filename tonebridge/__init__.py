"""Cross-lingual review sentiment on Apache Spark.

Train a sentiment classifier on English reviews, learn a mapping from Chinese to
English word vectors, and score Chinese reviews without any Chinese labels.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
