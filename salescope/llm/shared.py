"""Read-only objects that tasks use, sent to every executor once and kept from task to task."""

from __future__ import annotations

import sys
from typing import Any

from pyspark import cloudpickle
from pyspark.core.broadcast import Broadcast
from pyspark.sql import SparkSession

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def share(spark: SparkSession, thing: Any) -> Broadcast:
    """Broadcast ``thing`` together with its code, so that executors need no copy of the package."""
    return spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(thing)})


def shared(sent: Broadcast) -> Any:
    """What was sent by :func:`share`.  A Python worker unpacks it once, and it may keep caches."""
    held = sent.value
    if "thing" not in held:
        held["thing"] = cloudpickle.loads(held["pickled"])
    return held["thing"]
