"""Leakage-safe survival prediction on Spark, from raw manifests to an audited prediction file."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task functions by value so that the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
