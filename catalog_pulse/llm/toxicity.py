"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

The ratios say how much likelier an n-gram is in toxic text; a logistic regression on the scaled features
then weighs them together. Scoring reads each text once, in tasks, against one fixed table of weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_pulse.llm.hashing import chunks, lower_bytes, mixed, summed_arrays
from catalog_pulse.llm.text import checkpointed, whole_text

#: Lengths of the n-grams in bytes, and the number of buckets they are hashed into.
LENGTHS = (4, 6)
BUCKETS = 1 << 20


class ToxicityModel(NamedTuple):
    """slots: for each bucket its place in `weights`, or -1."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def _ngrams(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: the bucket of the n-gram at every byte, where it starts, and where each text does."""
    text, starts = lower_bytes(list(texts))
    for length in LENGTHS:
        if len(text) >= length:
            packed = np.zeros(len(text) - length + 1, np.uint64)
            for i in range(length):
                packed = (packed << np.uint64(8)) | text[i : i + len(packed)]
            buckets = mixed(packed + np.uint64(length)) & np.uint64(BUCKETS - 1)
            yield buckets.astype(np.int32), np.arange(len(packed)), starts


def _present(texts: pd.Series, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text and slot, each once, for the n-grams that lie within one text and have a slot."""
    pairs = [np.zeros(0, np.int64)]
    for (buckets, at, starts), length in zip(_ngrams(texts), LENGTHS, strict=False):
        slot = slots[buckets]
        hit = np.flatnonzero(slot >= 0)
        owner = np.searchsorted(starts, at[hit], "right") - 1
        inside = at[hit] + length < starts[owner + 1]
        pairs.append((owner * len(slots) + slot[hit])[inside])
    pairs = np.unique(np.concatenate(pairs))
    return pairs // len(slots), pairs % len(slots)


def _count_by_label(sample: DataFrame) -> np.ndarray:
    """Number of labelled texts that hold each bucket's n-grams, for label 0 and label 1."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, every = np.zeros((2, BUCKETS), np.int32), np.arange(BUCKETS, dtype=np.int32)
        for rows in chunks(batches):
            owner, bucket = _present(rows["text"], every)
            toxic = rows["label"].to_numpy()[owner] == 1
            counts[0] += np.bincount(bucket[~toxic], minlength=BUCKETS).astype(np.int32)
            counts[1] += np.bincount(bucket[toxic], minlength=BUCKETS).astype(np.int32)
        yield pd.DataFrame({"array": [counts.tobytes()]})

    return summed_arrays(sample.mapInPandas(count, "array binary"), np.int32).reshape(2, -1)


def _fit_logistic(
    owner: np.ndarray, value: np.ndarray, slot: np.ndarray, labels: np.ndarray, size: int
) -> tuple[np.ndarray, float]:
    """Weights and bias of an L2-penalised logistic regression on sparse features, by accelerated descent."""
    n = len(labels)
    weights, bias = np.zeros(size), 0.0
    ahead, ahead_bias = weights, bias
    norms = np.bincount(owner, value**2, n)
    step = 4 / (norms.mean() + 1)
    for k in range(300):
        score = np.bincount(owner, ahead[slot] * value, n) + ahead_bias
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) / n
        new = ahead - step * (np.bincount(slot, error[owner] * value, size) + 1e-4 * ahead)
        new_bias = ahead_bias - step * error.sum()
        pace = k / (k + 3)
        ahead, ahead_bias = new + pace * (new - weights), new_bias + pace * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def train_toxicity(
    docs: DataFrame, labels: DataFrame, most_rows: int = 12_000, surprise: float = 5.0
) -> ToxicityModel:
    """Fit the classifier on at most `most_rows` labelled documents.

    docs: doc_id and text. labels: doc_id and label (0 or 1; null is left out). Rows are chosen by a hash of
    their id. Rows that repeat an id are documents of their own, each with every label of that id; rows without
    one have no label. With one label only, every text gets a score near that label.

    An n-gram gets a weight if its shares of toxic and other texts differ by `surprise` standard errors or more. At 5,
    chance alone picks fewer than one of a million n-grams, so all that tell the labels apart take part.
    """
    chosen = labels.where("label IS NOT NULL").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    texts = docs.select("doc_id", whole_text(F.col("text")).alias("text"))
    # `chosen` is small by its limit, so the texts stay where they are
    sample = checkpointed(texts.join(F.broadcast(chosen), "doc_id").select("text", "label").repartition(8))
    totals = dict(sample.groupBy("label").count().collect())
    none = ToxicityModel(np.full(BUCKETS, -1, np.int32), np.zeros(1), 0.0)
    if len(totals) < 2:
        return none._replace(bias=10.0 if 1 in totals else -10.0)
    counts = _count_by_label(sample)
    share = (counts + 1) / (np.array([[totals[0]], [totals[1]]]) + 2)
    ratio = np.log(share[1] / share[0])
    overall = (counts.sum(0) + 1) / (sum(totals.values()) + 2)
    noise = np.sqrt(overall * (1 - overall) * (1 / totals[0] + 1 / totals[1]))
    best = np.flatnonzero(np.abs(share[1] - share[0]) >= surprise * noise)
    slots = none.slots.copy()
    slots[best] = np.arange(len(best), dtype=np.int32)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in chunks(batches):
            owner, slot = _present(rows["text"], slots)
            ends = np.searchsorted(owner, np.arange(len(rows) + 1))
            slot = slot.astype(np.int32)
            yield pd.DataFrame(
                {"label": rows["label"].to_numpy(), "slots": [slot[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)]}
            )

    rows = sample.mapInPandas(features, "label int, slots binary").toPandas()
    found = [np.frombuffer(row, np.int32) for row in rows["slots"]]
    owner, slot = np.repeat(np.arange(len(found)), list(map(len, found))), np.concatenate(found).astype(np.int64)
    weights, bias = _fit_logistic(owner, ratio[best][slot], slot, rows["label"].to_numpy(float), len(best))
    return ToxicityModel(slots, weights * ratio[best], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, from 0 to 1, of every whole text. Null and empty texts get the model's bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots, weights, bias = shared.value
        for rows in chunks(batches):
            owner, slot = _present(rows["text"], slots)
            total = np.bincount(owner, weights[slot], len(rows)) + bias
            yield pd.DataFrame(
                {"doc_id": rows["doc_id"].astype("Int64").to_numpy(), "score": 1 / (1 + np.exp(-np.clip(total, -500, 500)))}
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text(F.col("text")).alias("text"))
    return texts.mapInPandas(score, "doc_id long, score double")
