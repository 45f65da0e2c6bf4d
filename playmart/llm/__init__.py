"""Operators that turn a raw text corpus into training data for a language model."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
