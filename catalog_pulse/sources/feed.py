"""The tracker as a stream: new exports are taken in as they arrive, and bad rows set aside.

Layout of a feed folder:

* ``accepted/batch=<n>``: the rows that each batch brought, already reduced to one per asset id;
* ``set_aside/batch=<n>``: rows whose dates a strict run would reject;
* ``progress``: which files were read, kept by Spark;
* ``release_plan``: the current tracker, one row per asset id, for later jobs.

Every batch overwrites its own two folders, so a batch that is repeated after a stop neither loses nor doubles rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_pulse.operators.checks import STRICT_DATES, is_bad_date
from catalog_pulse.operators.releases import dedup_raw_tracker, filter_release_status
from catalog_pulse.sources.schemas import TRACKER
from catalog_pulse.sources.writers import swap_table


def take_in(rows: DataFrame, batch: int, folder: str) -> None:
    """Store one batch of tracker rows in the feed at ``folder``."""
    kept = filter_release_status(rows)
    bad = reduce(lambda a, b: a | b, [is_bad_date(F.col(c)) for c in STRICT_DATES])
    kept.where(bad).write.mode("overwrite").parquet(f"{folder}/set_aside/batch={batch}")
    dedup_raw_tracker(kept.where(~bad)).write.mode("overwrite").parquet(f"{folder}/accepted/batch={batch}")


def follow_tracker(spark: SparkSession, exports: str, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """Take in the Parquet exports that ``exports``, a folder or pattern, has gained since the last run.

    Returns the current tracker.

    The earliest release of each asset over all batches is the earliest of the
    batches' earliest ones, so the order of arrival does not matter. The
    current tracker is written beside the old one and replaces it when it is
    complete.
    """
    stream = (
        spark.readStream.schema(TRACKER)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(exports)
        .writeStream.foreachBatch(lambda rows, batch: take_in(rows, batch, folder))
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(availableNow=True)
        .start()
    )
    stream.awaitTermination()
    accepted = spark.read.schema(TRACKER).parquet(f"{folder}/accepted")
    new, current = f"{folder}/release_plan-standby", f"{folder}/release_plan"
    dedup_raw_tracker(accepted).write.mode("overwrite").parquet(new)
    swap_table(spark, new, current)
    return spark.read.schema(TRACKER).parquet(current)
