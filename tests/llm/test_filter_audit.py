"""The audit equals running the filters one after another. All rows are made up for the tests."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from catalog_pulse.llm import filter_audit as fa

DOCS, LABELS = "doc_id long, text string, lang string", "doc_id long, good boolean, toxic boolean"


def _tests():
    return {"A": F.length("text") < 3, "B": F.col("text").contains("b")}


def _one_by_one(docs, labels):
    """docs: id, text, part; ids are unique or null."""
    first = {}
    for key, text, _ in docs:
        if key is not None:
            first[text or ""] = min(key, first.get(text or "", key))
    rows, removed = [], Counter()
    for part in {lang or "" for *_, lang in docs}:
        here = []
        for key, text, lang in docs:
            if (lang or "") == part:
                fails = {"A": text is not None and len(text) < 3, "B": "b" in (text or "")}
                fails["E"] = key is not None and first[text or ""] < key
                here.append(({f for f in fails if fails[f]}, labels.get(key, (False, False))))
        for order in permutations("ABE"):
            left, gone = here, []
            for step, letter in enumerate(order, 1):
                out = [doc for doc in left if letter in doc[0]]
                redundant, alone = sum(letter in doc[0] for doc in gone), sum(doc[0] == {letter} for doc in here)
                left, gone = [doc for doc in left if letter not in doc[0]], gone + out
                removed[part, letter] += len(out)
                lost = [sum(bool(doc[1][i]) for doc in out) for i in (0, 1)]
                rows.append((part, "".join(order), step, len(left), len(out), redundant, alone, *lost, letter))
    return sorted((*row[:-1], removed[row[0], row[-1]]) for row in rows)


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.substring(F.md5(text), 1, 1)], ids=["md5", "weak"])
def test_every_order_equals_filters_run_one_by_one(spark, monkeypatch, content_hash):
    rnd = random.Random(3)
    texts = [None, "", "a", "ab", "abc", "xyz", "b" * 5, "long text"]
    docs = [(i, rnd.choice(texts), rnd.choice([None, "", "en", "de"])) for i in range(150)] + [(None, "xyz", "en")] * 3
    labels = {i: (rnd.random() < 0.5, rnd.random() < 0.2) for i in range(0, 200, 2)}
    repeats = fa.repeats
    monkeypatch.setattr(fa, "repeats", lambda docs: repeats(docs, content_hash))
    rows = spark.createDataFrame([(key, *label) for key, label in labels.items()] + [(None, True, True)], LABELS)
    table = spark.createDataFrame(docs, DOCS).selectExpr("*", "'x' AS part", "7 AS hash").repartition(4)
    found = fa.audit_filters(table, F.col("lang"), _tests(), "E", rows)
    assert sorted(map(tuple, found.collect())) == _one_by_one(docs, labels)


def test_rows_of_one_id_are_one_document(spark):
    docs = spark.createDataFrame([(1, "abb", "en"), (1, "xyz", "en"), (2, "xyz", "en")], DOCS)
    none = spark.createDataFrame([], LABELS)
    first = {r.filter_order: r.removed for r in fa.audit_filters(docs, F.col("lang"), _tests(), "E", none).where("step = 1").collect()}
    assert first == {"ABE": 0, "AEB": 0, "BAE": 1, "BEA": 1, "EAB": 1, "EBA": 1}
    assert fa.audit_filters(docs.limit(0), F.col("lang"), _tests(), "E", none).isEmpty()


def test_too_many_filters_are_refused(spark):
    tests = dict.fromkeys("ABCDEFG", F.lit(False))
    with pytest.raises(ValueError, match="at most"):
        fa.audit_filters(spark.createDataFrame([], DOCS), F.col("lang"), tests, "Z", spark.createDataFrame([], LABELS))
