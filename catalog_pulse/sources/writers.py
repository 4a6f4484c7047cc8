"""Writers: typed tables, published reports and lineage cuts.

Reports are small but their inputs are not, so a job that reuses an
intermediate result (the scored assets, the scored releases) cuts its lineage
by writing it as a Parquet table in the shared folder the cluster names in
``spark.checkpoint.dir``. A lost executor then costs a re-read of that folder,
not a recomputation from the raw exports.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from catalog_pulse.config import PUBLISH_ROOT_SETTING

# Folders written by materialize(), keyed by the id of the frame reading them.
_written: dict[int, str] = {}


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when the cluster names none."""
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` once for reuse by several reports.

    With a checkpoint folder the result is written there as a Parquet table
    and read back, which cuts its lineage after a single computation and lets
    each later reader prune columns. Without one it is persisted to memory and
    disk, so a lost block is recomputed from its lineage.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        path = f"{folder.rstrip('/')}/catalog_pulse/{uuid.uuid4().hex}"
        df.write.parquet(path)
        stored = spark.read.schema(df.schema).parquet(path)
        _written[id(stored)] = path
        return stored
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def discard(df: DataFrame) -> None:
    """Free what :func:`materialize` stored for ``df``: its folder or its cached blocks."""
    path = _written.pop(id(df), None)
    if path is None:
        df.unpersist()
        return
    files, folder = _file_system(df.sparkSession, path)
    files.delete(folder, True)


def replace_stored(df: DataFrame, used: Iterable[DataFrame]) -> DataFrame:
    """Store ``df``, then free the stored frames it was built from."""
    stored = materialize(df)
    if stored.storageLevel.useDisk:
        stored.count()  # a persisted frame is computed only when it is used
    for frame in used:
        discard(frame)
    return stored


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and ``path`` in its terms."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the cluster uses for it."""
    files, folder = _file_system(spark, path)
    return files.exists(folder)


def remove_if_empty(spark: SparkSession, path: str) -> None:
    """Remove the folder ``path``, which this run has made, if nothing is in it."""
    files, folder = _file_system(spark, path)
    if not len(files.listStatus(folder)):
        files.delete(folder, False)


def publish_root(spark: SparkSession, target: str | None = None) -> str:
    """Folder that receives published tables.

    The argument wins, then the setting ``catalog_pulse.publish_root``, then a
    ``catalog_pulse`` folder in the session's warehouse directory.
    """
    if target:
        return target.rstrip("/")
    root = spark.conf.get(PUBLISH_ROOT_SETTING, None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/catalog_pulse"


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write ``df`` to ``path``, replacing any earlier copy; return the rows written.

    Rows are counted during the write, so nothing is read back.

    Spark's commit protocol publishes the files only when every task has
    finished, so a stopped write leaves no partial table behind a rerun.
    """
    written = Observation()
    writer = df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(
            header="true",
            nullValue="\\N",
            escape='"',
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
        )
    writer.save(path)
    return written.get["rows"]


def replace_partitions(df: DataFrame, path: str, key: str) -> None:
    """Write ``df`` partitioned by ``key``, replacing the partitions it has rows for and no others.

    Rows are gathered by ``key`` to avoid many small files; large partitions
    are still written by several tasks.
    """
    (
        df.hint("rebalance", key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
        .parquet(path)
    )


def swap_table(spark: SparkSession, new: str, live: str) -> None:
    """Put the complete table at ``new`` in the place of ``live``, and any earlier copy in the place of ``new``.

    Only renames, so no file is copied or deleted; if the new table can't take
    its place, the earlier copy returns to it.
    """
    files, new_path = _file_system(spark, new)
    live_path, aside = (_file_system(spark, path)[1] for path in (live, f"{new}-{uuid.uuid4().hex}"))

    def move(source, to) -> None:
        if not files.rename(source, to):
            raise OSError(f"can't rename {source} to {to}")

    replaces = files.exists(live_path)
    if replaces:
        move(live_path, aside)
    else:
        files.mkdirs(live_path.getParent())
    try:
        move(new_path, live_path)
    except Exception:
        if replaces:
            move(aside, live_path)
        raise
    if replaces:
        move(aside, new_path)


def write_bucketed_table(df: DataFrame, table: str, key: str, buckets: int) -> None:
    """Save ``df`` as catalog table ``table``, bucketed and sorted by ``key``, replacing it.

    Later joins on ``key`` read the table bucket by bucket, so Spark shuffles
    only the other side of the join, not this table.
    """
    (
        df.write.mode("overwrite")
        .format("parquet")
        .bucketBy(buckets, key)
        .sortBy(key)
        .saveAsTable(table)
    )
