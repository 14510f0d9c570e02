"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames and, at its end, the named analysis that
applies it to a folder of Parquet tables.
"""

import sys

from pyspark import Broadcast, SparkContext, cloudpickle

# Task functions of this package travel to the executors with the job itself, so the
# package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ByValue:
    """Pickles as the value it holds, with the value's classes."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(context: SparkContext, value: object) -> Broadcast:
    """Broadcast an object of a class of this package; tasks read it as ``value``."""
    return context.broadcast(ByValue(value))
