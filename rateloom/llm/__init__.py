"""Training data preparation for language models: filtering, deduplication, scans, mixing, formatting and packing.

Operators take DataFrames and expose their thresholds as parameters; ``plans`` runs them on a data directory. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with the tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
