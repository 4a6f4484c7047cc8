"""The trie equals one that is built node by node. All conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from catalog_pulse.llm import prefix_trie as pt

TURNS = "conv_id long, turn long, role string, text string"


def _node_by_node(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children, found = defaultdict(list), defaultdict(set), {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    for node in sorted(members, key=len, reverse=True):
        below = [found[child] for child in children[node]]
        saved = (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        found[node] = (
            min(members[node]),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(members[node]),
            len(below),
            sum(child[5] for child in below) or 1,
            saved + sum(child[6] for child in below),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(found.values(), key=repr)


def _rows(conversations):
    return [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]


@pytest.mark.parametrize("block", [1, 3, 4])
def test_random_conversations_give_the_same_trie(spark, monkeypatch, block):
    monkeypatch.setattr(pt, "BLOCK_TURNS", block)
    monkeypatch.setattr(pt, "IDS_PER_TEXT", 7)
    rnd = random.Random(block)
    turns = [("user", "a"), ("user", "ü" * 3), ("assistant", "a"), ("", "")]
    conversations = {c: [rnd.choice(turns[: 1 + i % 4]) for i in range(rnd.randint(1, 11))] for c in range(40)}
    conversations |= {c: conversations[c % 3] for c in range(100, 130)}
    found = pt.prefix_trie(spark.createDataFrame(_rows(conversations), TURNS).repartition(5))
    assert sorted(map(tuple, found.collect()), key=repr) == _node_by_node(conversations)


def test_nulls_order_and_conversations_without_turns(spark):
    rows = [(5, 2, "user", None), (5, None, None, "first"), (5, 2, "user", None), (7, 0, "", "first"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 AS depth", "'x' AS high")
    ids = spark.createDataFrame([(5,), (7,), (7,), (3,), (None,)], "conv_id long")
    conversations = {5: [("", "first"), ("user", ""), ("user", "")], 7: [("", "first")], 3: []}
    assert sorted(map(tuple, pt.prefix_trie(turns, ids).collect()), key=repr) == _node_by_node(conversations)
    assert pt.prefix_trie(turns.limit(0)).isEmpty()
