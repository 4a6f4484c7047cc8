"""Audit of a chain of filters: what each one removes, depending on the order in which they run.

Every document is reduced to one number whose bits say which filters it fails. With n filters there are at most 2^n
such numbers per part of the corpus, however large it is, and every order of the filters follows from their counts.
Repeated texts are found by a semi join: a document fails if an earlier one has the same text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_pulse.llm.text import checkpointed, whole_text

#: Orders of the filters are listed one by one, so there may be only so many filters.
MOST_FILTERS = 7


def repeats(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """The doc_id of every document whose text, null counting as empty, a row with a smaller doc_id has too.

    Copies are combined before the shuffle, so each text is sent about once. The join that follows carries hashes only;
    where different texts share a hash it compares the texts themselves. Rows without an id neither have nor are
    repeats.
    """
    rows = docs.where(F.col("doc_id").isNotNull()).select("doc_id", whole_text(F.col("text")).alias("text"))
    rows = rows.withColumn("hash", content_hash(F.col("text")))
    texts = rows.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    firsts = checkpointed(
        texts.groupBy("hash").agg(
            F.count("*").alias("texts"), F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id")
        )
    )

    def later(rows: DataFrame, firsts: DataFrame, *same: str) -> DataFrame:
        earlier = firsts.select(*[F.col(c).alias(f"other_{c}") for c in same], "first_id")
        matches = [F.col(c) == F.col(f"other_{c}") for c in same]
        return rows.join(earlier, [*matches, F.col("first_id") < F.col("doc_id")], "left_semi").select("doc_id")

    found = later(rows.select("doc_id", "hash"), firsts.where("texts = 1 AND first_id < last_id"), "hash")
    shared = firsts.where("texts > 1").select("hash")
    if shared.isEmpty():
        return found
    return found.unionByName(later(rows.join(shared, "hash", "left_semi"), texts, "hash", "text"))


def audit_filters(
    docs: DataFrame, part: Column, tests: Mapping[str, Column], repeated: str, labels: DataFrame
) -> DataFrame:
    """One row per part, order of the filters and step: what the filter of that step does there.

    tests: for each one-letter filter, whether a document fails it; null passes. repeated: the letter of the filter
    that removes repeated texts. labels: doc_id, good and toxic (both boolean).

    Returns part, filter_order, step and these counts of documents: kept after the step, removed by it, redundant
    (failing its filter but removed before), unique_fails (failing no other filter), good_lost and toxic_lost (removed
    here), and shapley (removed by the filter, summed over all orders).

    Rows with the same doc_id are one document, which fails what any of them fails. Rows without an id are documents
    of their own, without labels and never repeated. Labels of unknown documents don't count. An empty table gives an
    empty result.
    """
    letters = sorted([*tests, repeated])
    if len(letters) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters, not {len(letters)}")
    bits = {letter: 1 << i for i, letter in enumerate(letters)}
    fails = sum((F.when(test, F.lit(bits[letter])).otherwise(F.lit(0)) for letter, test in tests.items()), F.lit(0))
    no, unknown = F.lit(False), F.lit(None).cast("string")
    rows = docs.select(
        "doc_id", F.coalesce(part, F.lit("")).alias("part"), fails.alias("fails"), no.alias("good"), no.alias("toxic")
    )
    known = F.col("doc_id").isNotNull()
    again = repeats(docs).select("doc_id", unknown.alias("part"), F.lit(bits[repeated]).alias("fails"), no.alias("good"), no.alias("toxic"))
    marks = labels.where(known).select("doc_id", unknown.alias("part"), F.lit(0).alias("fails"), "good", "toxic")
    documents = (
        rows.where(known)
        .unionByName(again)
        .unionByName(marks)
        .groupBy("doc_id")
        .agg(
            F.min("part").alias("part"),
            F.bit_or("fails").alias("fails"),
            F.bool_or("good").alias("good"),
            F.bool_or("toxic").alias("toxic"),
        )
        .where(F.col("part").isNotNull())
    )
    combinations = (
        documents.unionByName(rows.where(~known))
        .groupBy("part", "fails")
        .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )
    return _by_order(combinations, letters)


def _by_order(combinations: DataFrame, letters: list[str]) -> DataFrame:
    """All orders of the filters from the number of documents with each combination of failures.

    What a filter does depends only on which filters ran before it, not on their order.
    """
    size = len(letters)
    fails, before, own = F.col("fails"), F.col("before"), F.expr("shiftleft(1, filter)")
    here, earlier = fails.bitwiseAND(own) != 0, fails.bitwiseAND(before) != 0

    def total(count: str, when: Column) -> Column:
        return F.sum(F.when(when, F.col(count)).otherwise(0))

    steps = (
        combinations.withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(size - 1))))
        .withColumn("before", F.explode(F.sequence(F.lit(0), F.lit((1 << size) - 1))))
        .where(before.bitwiseAND(own) == 0)
        .groupBy("part", "filter", "before")
        .agg(
            total("n", ~here & ~earlier).alias("kept"),
            total("n", here & ~earlier).alias("removed"),
            total("n", here & earlier).alias("redundant"),
            total("n", fails == own).alias("unique_fails"),
            total("good", here & ~earlier).alias("good_lost"),
            total("toxic", here & ~earlier).alias("toxic_lost"),
        )
    )
    ways = F.element_at(
        F.array(*[F.lit(factorial(k) * factorial(size - 1 - k)) for k in range(size)]), F.bit_count("before") + 1
    )
    shapley = F.sum(F.col("removed") * ways).over(Window.partitionBy("part", "filter"))
    orders = [
        ("".join(letters[i] for i in order), step + 1, order[step], sum(1 << i for i in order[:step]))
        for order in permutations(range(size))
        for step in range(size)
    ]
    listed = combinations.sparkSession.createDataFrame(orders, "filter_order string, step int, filter int, before int")
    return (
        steps.withColumn("shapley", shapley)
        .join(F.broadcast(listed), ["filter", "before"])
        .select(
            "part",
            "filter_order",
            "step",
            "kept",
            "removed",
            "redundant",
            "unique_fails",
            "good_lost",
            "toxic_lost",
            "shapley",
        )
    )
