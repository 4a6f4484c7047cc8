"""Size-checked broadcast of small lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in bytes as Spark estimates them from its files, that is sent to every task.
SMALL_TABLE_BYTES = 8 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Spark's size estimate of ``df``, taken from its plan and file sizes without running a job.

    Frames without files behind them count as unbounded.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(df: DataFrame, source: DataFrame | None = None, max_bytes: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when it (or ``source``, a table it is drawn from) is small.

    Rule tables keyed by cadence label are joined to every asset, and a few
    labels cover most assets, so a shuffled join on them would pile those
    assets into a few tasks; a broadcast avoids the shuffle. Passing the table
    ``df`` was filtered or aggregated from as ``source`` bounds ``df`` by that
    table's size. A table above the bound (:data:`SMALL_TABLE_BYTES` unless
    given) keeps Spark's own choice of join.
    """
    bound = SMALL_TABLE_BYTES if max_bytes is None else max_bytes
    return F.broadcast(df) if estimated_bytes(df if source is None else source) <= bound else df
