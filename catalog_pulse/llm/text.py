"""Column helpers for text and the stored frames that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD_BREAK = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def whole_text(text: Column) -> Column:
    """The text, null counting as empty."""
    return F.coalesce(text.cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character unchanged."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def split_words(text: Column) -> Column:
    """All words of the text in order."""
    return F.array_remove(F.split(text, WORD_BREAK), "")


def holdout_fold(key: Column, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its key as text, modulo `folds`."""
    return F.crc32(key.cast("string")) % folds


def checkpointed(frame: DataFrame) -> DataFrame:
    """The frame, computed once and written to the shared checkpoint folder.

    Uses the session's `spark.checkpoint.dir`; where none is set, as in a local test, a folder below
    the warehouse. Spark removes the files with the frame if
    `spark.cleaner.referenceTracking.cleanCheckpoints` is on.
    """
    spark = frame.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints")
    return frame.checkpoint()


def keep_rows(docs: DataFrame, key: Column, kept: DataFrame) -> DataFrame:
    """The documents listed in `kept`, one row for each, with their own columns.

    key tells texts with the same doc_id apart. kept: key, doc_id and copies, the number of rows with that key and id;
    a null id counts as an id. Only documents with several equal rows take a shuffle of their own.
    """
    rows = docs.select(F.struct("*").alias("row"), key.alias("row_key"))
    same = (F.col("row_key") == F.col("key")) & F.col("row.doc_id").eqNullSafe(F.col("doc_id"))
    once = rows.join(kept.where("copies = 1"), same, "left_semi").select("row.*")
    repeated = kept.where("copies > 1")
    if repeated.isEmpty():
        return once
    several = rows.join(repeated, same, "left_semi").withColumn("id", F.col("row.doc_id")).dropDuplicates(["row_key", "id"])
    return once.unionByName(several.select("row.*"))
