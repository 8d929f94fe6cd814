"""Operators that turn raw text into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle the per-row helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
