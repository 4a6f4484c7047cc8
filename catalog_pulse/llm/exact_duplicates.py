"""Exact duplicates: rows whose normalised texts are identical, byte for byte.

Texts are grouped by a 128-bit hash together with the text itself, so Spark compares the bytes and a hash
collision can't merge two texts. Copies are combined before the shuffle, which makes a text that a third of
all rows share as cheap as any other, and the text leaves the plan right after this step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_pulse.llm.text import checkpointed, keep_rows, lower_ascii, whole_text


def duplicate_groups(
    docs: DataFrame,
    keep: str = "smallest",
    normalise: Callable[[Column], Column] = lower_ascii,
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    keep: "smallest" or "largest", the id that stays in each group. Null text counts as empty, so all
    empty documents form one group. Rows that repeat the same id share its verdict. A null id never
    stays while its group has another id. An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    text = normalise(whole_text(F.col("text")))
    rows = docs.select("doc_id", text.alias("text")).withColumn("hash", content_hash(F.col("text")))
    texts = rows.groupBy("hash", "text").agg(best("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = checkpointed(
        texts.groupBy("hash").agg(
            F.count("*").alias("texts"),
            best("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
        )
    )
    members = rows.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"))
    found = members.join(groups.where("texts = 1"), "hash")
    collided = groups.where("texts > 1").select("hash")
    if not collided.isEmpty():
        found = found.select(_COLUMNS).unionByName(_by_text(rows, texts, collided))
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


_COLUMNS = ["doc_id", "keep_id", "group_size", "text_sha256"]


def _by_text(rows: DataFrame, texts: DataFrame, collided: DataFrame) -> DataFrame:
    """Members of the groups whose hash several texts share, matched on the text itself."""
    return (
        rows.join(collided, "hash", "left_semi")
        .join(texts, ["hash", "text"])
        .withColumn("text_sha256", F.sha2("text", 256))
        .select(_COLUMNS)
    )


def drop_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row of each group of identical texts, with all its columns.

    The row with the smallest (or largest) id stays, one without an id only where no row of the group has one. Of
    several rows with the same id and text one stays; another text with that id is judged by its own group.
    """
    staying = duplicate_groups(docs, keep).where("kept").groupBy(F.col("text_sha256").alias("key"), "doc_id")
    kept = checkpointed(staying.agg(F.count("*").alias("copies")))
    return keep_rows(docs, F.sha2(lower_ascii(whole_text(F.col("text"))), 256), kept)
