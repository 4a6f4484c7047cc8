"""Proposed inventory spellings for agency names that only the release tracker uses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_pulse.config import MISSING_AGENCY

# Words that tell no agency from another, and abbreviations read in full.
FILLER_WORDS = ("of", "the", "and", "agency")
FULL_WORDS = {"dept": "department"}

# Least share of common words at which a spelling is proposed.
MIN_SIMILARITY = 0.6


def name_words(name: Column | str) -> Column:
    """The distinct words of an agency name: letters and digits, lower-cased, fillers left out."""
    name = F.col(name) if isinstance(name, str) else name

    def in_full(word: Column) -> Column:
        word = F.lower(word)
        for short, full in FULL_WORDS.items():
            word = F.when(word == short, F.lit(full)).otherwise(word)
        return word

    words = F.transform(F.regexp_extract_all(name, F.lit(r"([\p{L}\p{N}]+)")), in_full)
    return F.array_except(words, F.array(*[F.lit(w) for w in FILLER_WORDS]))


def match_agency_names(assets: DataFrame, releases: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row per agency credited with releases but spelled so on no asset, with the closest asset spelling.

    Similarity is the number of common words over the number of all words of
    both names. Ties go to the spelling with more assets, then to the first in
    text order; below ``min_similarity`` nothing is proposed.

    Only names that share a rare word are compared. Two names as similar as
    required share at least one of the first ``n - ceil(min_similarity * n) +
    1`` of their ``n`` words when both list the rarer words first, so common
    words like "department" bring no names together and no match is lost.
    """
    names = (
        assets.groupBy("agency").agg(F.count(F.lit(1)).alias("assets"))
        .unionByName(
            releases.where(F.col("agency").isNotNull()).select("agency").distinct().withColumn("assets", F.lit(0))
        )
        .groupBy("agency")
        .agg(F.sum("assets").alias("assets"))
    )
    words = names.select("agency", "assets", F.explode(name_words("agency")).alias("word"))
    uses = words.groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    rare_first = F.transform(F.array_sort(F.collect_list(F.struct("uses", "word"))), lambda w: w["word"])
    listed = words.join(uses, "word").groupBy("agency", "assets").agg(rare_first.alias("words"))
    size = F.size("words")
    # the small term keeps rounding errors of the product from raising the ceiling
    compared = size - F.ceil(size * F.lit(min_similarity) - F.lit(1e-9)).cast("int") + 1
    keyed = listed.withColumn("key", F.explode(F.slice("words", F.lit(1), compared)))

    ours = keyed.where(F.col("assets") == 0).select("key", F.col("agency").alias("tracker_agency"), "words")
    theirs = keyed.where((F.col("assets") > 0) & (F.col("agency") != MISSING_AGENCY)).select(
        "key", F.col("agency").alias("inventory_agency"), "assets", F.col("words").alias("inventory_words")
    )
    common = F.size(F.array_intersect("words", "inventory_words"))
    similarity = common / (F.size("words") + F.size("inventory_words") - common)
    best = (
        ours.join(theirs, "key")
        .withColumn("similarity", similarity)
        .where(F.col("similarity") >= min_similarity)
        .groupBy("tracker_agency")
        .agg(F.min(F.struct(-F.col("similarity"), -F.col("assets"), "inventory_agency", "similarity")).alias("best"))
        .select("tracker_agency", "best.inventory_agency", "best.similarity")
    )
    return names.where(F.col("assets") == 0).select(F.col("agency").alias("tracker_agency")).join(
        best, "tracker_agency", "left"
    )
