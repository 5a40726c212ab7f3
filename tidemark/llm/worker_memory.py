"""Keeps the memory of Python workers and the disks of executors small.

Spark hands a worker process from one job to the next. What an operator keeps there to save time (models,
results by word) would pile up over the stages of a pipeline, so all operators share a few places.
"""

from __future__ import annotations

import ctypes
import gc
from collections import OrderedDict
from collections.abc import Callable
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

# Objects kept in a process, over all operators.
MOST = 2
_held: OrderedDict = OrderedDict()


def release() -> None:
    """Give memory that is no longer used back to the system, where it can be done."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def forget_shuffles(spark: SparkSession) -> None:
    """Let executors delete the shuffle files of finished steps.

    Spark does so when the driver's garbage collector meets their traces, and a driver with memory to spare
    seldom collects. Jobs of many steps would fill the disks meanwhile."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def kept_in_worker[**P, T](make: Callable[P, T]) -> Callable[P, T]:
    """Keep what ``make`` returns for its arguments until other operators need the place."""

    @wraps(make)
    def get(*args: P.args) -> T:
        key = (make.__module__, make.__qualname__, args)
        if key not in _held:
            if len(_held) >= MOST:
                while len(_held) >= MOST:
                    _held.popitem(last=False)
                gc.collect()
                release()
            _held[key] = make(*args)
        _held.move_to_end(key)
        return _held[key]

    return get
