"""Lockstep: correlation analytics for financial assets, built on Spark."""

import sys

from pyspark import cloudpickle

from lockstep.config import Settings

__all__ = ["Settings"]
__version__ = "0.2.0"

# Pickle the helpers used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
