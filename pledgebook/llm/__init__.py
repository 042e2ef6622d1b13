"""Operators that turn raw documents and web pages into training data for language models.

Each module implements one DataFrame operator; `jobs` applies them to the tables in a data directory. Spark handles
partitioning and shuffling, while tasks process Arrow batches with NumPy. Nothing else in the library depends on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
