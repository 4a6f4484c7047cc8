"""Prefix trie of conversations: which openings they share, and how much text that saves.

A node stands for one distinct sequence of first turns; its members are the conversations that start with it. Turns
are grouped by blocks of fixed length first: conversations with the same digest up to the end of a block are counted
together. Only where several blocks follow the same beginning are their turns compared one by one, with one row for
each distinct block instead of each conversation.

Sums over whole subtrees need no walk through the tree. Each node belongs to its smallest member, so a conversation
owns the nodes from some depth to its end. A subtree then holds all nodes that its members own, except those that its
smallest member owns further up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_pulse.llm.text import checkpointed, whole_text

#: Turns per block.
BLOCK_TURNS = 4
#: Conversation ids joined into one text before the lists of a node are hashed.
IDS_PER_TEXT = 10_000

#: A beginning is known by its length and a 128-bit digest.
NODE, PARENT = ["depth", "high", "low"], ["before.high", "before.low"]


def _turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its depth, the digest of all turns up to it and of those before it.

    The digest combines a hash of each turn with its place, so it runs along a conversation of any length.
    """
    role, text = whole_text(F.col("role")), whole_text(F.col("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = (
        conversations.where(F.col("conv_id").isNotNull())
        .select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumn("depth", F.row_number().over(in_order).cast("long"))
        .withColumn("turn_digest", F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text")))
    )
    halves = {half: F.bit_xor(F.xxhash64(F.lit(half), "depth", "turn_digest")).over(so_far) for half in ("high", "low")}
    before = F.struct(*[F.coalesce(F.lag(half).over(in_order), F.lit(0)).alias(half) for half in halves])
    return (
        turns.withColumns(halves)
        .withColumn("before", before)
        .withColumn("is_last", F.lead("depth").over(in_order).isNull())
        .withColumn("bytes", F.octet_length("text").cast("long"))
        .select("conv_id", *NODE, "before", "bytes", "is_last")
    )


def _blocks(turns: DataFrame) -> DataFrame:
    """Each conversation cut into blocks: number, digests before and after it, and its turns in order."""
    block = F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("block")
    turn = F.struct(*NODE, "before", "bytes")
    return (
        turns.groupBy("conv_id", block)
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .withColumn("start", F.col("turns")[0]["before"])
        .withColumn("end", F.element_at("turns", -1).dropFields("before", "bytes"))
    )


def _nodes(blocks: DataFrame, sums: dict[str, Column], merged: dict[str, Column]) -> DataFrame:
    """Aggregates of the members of every node but the root.

    sums: from conversations to distinct blocks. merged: the same columns, from blocks to nodes.
    """
    distinct = blocks.groupBy("block", "start", "end").agg(F.any_value("turns").alias("turns"), *[v.alias(k) for k, v in sums.items()])
    siblings = distinct.groupBy("block", "start").agg((F.count("*") > 1).alias("diverge"))
    turns = distinct.join(siblings, ["block", "start"]).select("diverge", *sums, F.inline("turns"))
    columns = [*NODE, "before", "bytes", *sums]
    apart = turns.where("diverge").groupBy(*NODE, "before", "bytes").agg(*[v.alias(k) for k, v in merged.items()])
    return turns.where("NOT diverge").select(columns).unionByName(apart.select(columns))


def _ends(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas.

    The ids of a node are joined in ranges of their values first, so no task holds them all.
    """
    last = turns.where("is_last").select("conv_id", *NODE)
    without = ids.join(last, "conv_id", "left_anti").select("conv_id", *[F.lit(0).cast("long").alias(c) for c in NODE])
    span = F.floor(F.col("conv_id") / IDS_PER_TEXT).alias("span")
    texts = (
        last.unionByName(without)
        .groupBy(*NODE, span)
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    )

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *at, text in batch[[*NODE, "ids"]].itertuples(index=False):
                if at != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = at, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(text.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])

    in_order = texts.repartition(*NODE).sortWithinPartitions(*NODE, "span")
    return in_order.mapInPandas(digests, "depth long, high long, low long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of `conversations` (conv_id, turn, role, text).

    conv_id: the smallest member. depth: turns of the node, 0 for the root. parent_conv_id: the parent's conv_id, null
    for the root. n_convs: members. n_children. n_leaves: nodes without children below it, itself included.
    saved_tokens: over all nodes below it and itself, the UTF-8 bytes of the last text times the members but one.
    ends_sha256: hash of the comma-joined ids of the members that end here.

    Turns count in the order of `turn`, nulls first, equal ones by role and text; null role or text is empty. Rows
    without conv_id belong to no conversation. `ids` may name conversations (conv_id) that have no turns; they are
    members of the root alone. Without any conversation the result is empty.
    """
    turns = checkpointed(_turns(conversations))
    ids = turns.select("conv_id") if ids is None else ids.where("conv_id IS NOT NULL").select("conv_id")
    ids = ids.distinct()
    blocks = _blocks(turns)
    counted = _nodes(
        blocks,
        {"n_convs": F.count("*"), "conv_id": F.min("conv_id")},
        {"n_convs": F.sum("n_convs"), "conv_id": F.min("conv_id")},
    )
    zero = F.lit(0).cast("long")
    nobody = F.struct(zero.alias("high"), zero.alias("low"))
    root = ids.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    root = root.select(*[zero.alias(c) for c in NODE], nobody.alias("before"), zero.alias("bytes"), "n_convs", "conv_id")
    nodes = checkpointed(counted.unionByName(root))

    children = (
        nodes.where("depth > 0")
        .groupBy((F.col("depth") - 1).alias("depth"), *[F.col(c).alias(c.split(".")[1]) for c in PARENT])
        .agg(F.count("*").alias("n_children"))
    )
    up = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    leaf, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("bytes")
    owned = checkpointed(
        nodes.join(children, NODE, "left")
        .withColumn("n_children", F.coalesce("n_children", zero))
        .withColumns({"own_leaves": F.sum(leaf).over(up), "own_saved": F.sum(saved).over(up)})
    )
    totals = owned.groupBy("conv_id").agg(F.max("own_leaves").alias("leaves"), F.max("own_saved").alias("saved"))
    totals = checkpointed(totals)
    per_member = {"leaves": F.sum(F.coalesce("leaves", zero)), "saved": F.sum(F.coalesce("saved", zero))}
    below = _nodes(blocks.join(totals, "conv_id", "left"), per_member, {c: F.sum(c) for c in per_member})
    below = below.select(*NODE, F.col("leaves").alias("all_leaves"), F.col("saved").alias("all_saved"))
    everything = totals.agg(F.sum("leaves").alias("all_leaves"), F.sum("saved").alias("all_saved"))
    below = below.unionByName(everything.select(*[zero.alias(c) for c in NODE], "all_leaves", "all_saved"))

    # all first turns have the same parent, so the root is not looked up by its key
    parents = nodes.where("depth > 0").select(
        (F.col("depth") + 1).alias("depth"), F.struct("high", "low").alias("before"), F.col("conv_id").alias("above")
    )
    first = nodes.where("depth = 0").select("conv_id").scalar()
    return (
        owned.join(below, NODE)
        .join(totals, "conv_id")
        .join(parents, ["depth", "before"], "left")
        .join(_ends(turns, ids), NODE, "left")
        .select(
            "conv_id",
            "depth",
            F.when(F.col("depth") == 1, first).otherwise(F.col("above")).alias("parent_conv_id"),
            "n_convs",
            "n_children",
            (F.col("all_leaves") - F.col("leaves") + F.col("own_leaves")).alias("n_leaves"),
            (F.col("all_saved") - F.col("saved") + F.col("own_saved")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
