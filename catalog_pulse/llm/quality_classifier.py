"""Quality classifier: a sparse ensemble of rules over text statistics.

Small trees are grown on labelled documents and every path from a root becomes a rule such as "capitals above
0.3 and stop words below 0.1". A logistic regression with an L1 penalty keeps the few rules that matter, and
these are compiled into one Spark expression, so scoring is a projection without user functions.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_pulse.llm.quality_rules import STOP_WORDS
from catalog_pulse.llm.text import checkpointed, split_words, whole_text

#: Statistics of a text, all between 0 and 1 but for the two lengths.
STATISTICS = "log_words word_length distinct_words distinct_lines capitals digits symbols marks stop_words".split()

#: A condition on one statistic: its name, whether it must lie above the threshold, and the threshold.
Condition = tuple[str, bool, float]


class RuleModel(NamedTuple):
    """The log-odds of good quality: a bias and a weight per rule that holds."""

    bias: float
    rules: list[tuple[tuple[Condition, ...], float]]


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each text. Null text counts as empty; an empty text has 0 everywhere."""
    frame = docs.select("doc_id", whole_text(F.col("text")).alias("text"))
    frame = frame.withColumns({"words": split_words(F.col("text")), "lines": F.split("text", "\n")})
    n, letters = F.size("words"), F.char_length("text")

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(0.0)

    def count(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern))

    return frame.select(
        "doc_id",
        F.log1p(n).alias("log_words"),
        share(letters, n).alias("word_length"),
        share(F.size(F.array_distinct("words")), n).alias("distinct_words"),
        share(F.size(F.array_distinct("lines")), F.size("lines")).alias("distinct_lines"),
        share(count("[A-Z]"), letters).alias("capitals"),
        share(count("[0-9]"), letters).alias("digits"),
        share(count(r"[#*$%&|<>{}\[\]\\^~=_]"), letters).alias("symbols"),
        share(count("[!?]"), letters).alias("marks"),
        share(F.size(F.array_intersect("words", F.array(*map(F.lit, STOP_WORDS)))), F.lit(len(STOP_WORDS))).alias("stop_words"),
    )


def tree_rules(description: str) -> set[tuple[Condition, ...]]:
    """Every path from a root, as conditions, in Spark's printed form of a tree ensemble."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, (STATISTICS[int(found[2])], found[3] == ">", float(found[4]))))
            rules.add(tuple(condition for _, condition in path))
    return rules


def _holds(rule: tuple[Condition, ...]) -> Column:
    return reduce(Column.__and__, (F.col(name) > at if above else F.col(name) <= at for name, above, at in rule))


def train_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 12_000) -> RuleModel:
    """Fit the rules on at most `most_rows` labelled documents.

    labels: doc_id and label (0 or 1; null is left out). Rows are chosen by a hash of their id. With one
    label only, every text gets that label.
    """
    chosen = labels.where("label IS NOT NULL").select("doc_id", F.col("label").cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    # `chosen` is small by its limit, so the texts stay where they are
    sample = text_statistics(docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"))
    sample = checkpointed(sample.join(F.broadcast(chosen), "doc_id").repartition(2))
    classes = [row[0] for row in sample.select("label").distinct().collect()]
    if len(classes) < 2:
        return RuleModel(10.0 if classes == [1.0] else -10.0, [])
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=12, maxDepth=3, seed=1, featureSubsetStrategy="onethird").fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString))
    held = sample.select("label", *(_holds(rule).cast("double").alias(f"rule_{i}") for i, rule in enumerate(rules)))
    held = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held).select("label", "features")
    model = LogisticRegression(elasticNetParam=1.0, regParam=0.001, maxIter=40, standardization=False).fit(checkpointed(held))
    weights = model.coefficients.toArray()
    return RuleModel(float(model.intercept), [(rule, float(w)) for rule, w in zip(rules, weights, strict=True) if w])


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """doc_id and score, from 0 to 1: how likely the text is of good quality."""
    odds = [F.when(_holds(rule), F.lit(weight)).otherwise(0.0) for rule, weight in model.rules]
    total = reduce(Column.__add__, odds, F.lit(model.bias))
    return text_statistics(docs).select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))
