"""The operators of this subpackage applied to whole tables, each as a job (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_pulse.llm import (
    backoff_model,
    exact_duplicates,
    filter_audit,
    near_duplicates,
    packing,
    personal_data,
    piece_encoder,
    quality_classifier,
    quality_rules,
    source_mix,
    toxicity,
    url_reputation,
)
from catalog_pulse.llm.text import holdout_fold, split_words, whole_text
from catalog_pulse.llm.url_reputation import UrlRule

#: Target share of the text for sources with a fixed one, and for all others, which divide it by their damped sizes.
SOURCE_WEIGHTS, OTHER_SOURCES = {"src0": 0.2}, 0.8
SEQUENCE_TOKENS = 4096
#: Score from which a document counts as toxic, or as good.
LABEL_SCORE = 0.3
URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names, by default the one for packing."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LABEL_SCORE).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the labels is held out from training."""
    docs, held_out = _table(spark, data_dir, "documents"), holdout_fold(F.col("doc_id"), 4) == 2
    labels = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train_toxicity(docs, labels)
    return _predictions(toxicity.score_toxicity(docs, model), held_out)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 4096 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer_path(), SEQUENCE_TOKENS)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents in random order, repeated or dropped so that sources reach their target weights."""
    return source_mix.mix_sources(_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, OTHER_SOURCES)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by url rules, else by the reputation of its host.

    A page's path names the document extracted from it, whose labels tell whether the page was good.
    """
    pages, labels = _table(spark, data_dir, "pages"), _table(spark, data_dir, "labels")
    path = url_reputation.url_path(F.col("url"))
    origin = pages.withColumn("path", path).select(
        url_reputation.url_host(F.col("url")).alias("host"),
        F.regexp_extract("path", r"/([0-9]{1,18})(?:\.[a-z]+|/)?$", 1).try_cast("long").alias("doc_id"),
    )
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    outcomes = origin.join(labels.select("doc_id", good.alias("good")), "doc_id").select("host", "good")
    return url_reputation.judge_urls(pages, outcomes, URL_RULES)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts and a digest of the usual shapes, and all spans found."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(listed("known"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of identical texts each document belongs to; the newest one, by id, stays."""
    return exact_duplicates.duplicate_groups(_table(spark, data_dir, "documents"), keep="largest")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules, and whether each document passes them."""
    return quality_rules.measured(_table(spark, data_dir, "documents")).select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE_RULES)).alias("base_failed"),
        quality_rules.passes(quality_rules.RULES).alias("kept"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality; a fifth of the labels is held out from training."""
    docs, held_out = _table(spark, data_dir, "documents"), holdout_fold(F.col("doc_id"), 5) == 0
    labels = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.train_quality(docs, labels)
    return _predictions(quality_classifier.score_quality(docs, model), held_out)


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is under a language model of the corpus; a fifth of it is held out from training."""
    held_out = holdout_fold(F.col("doc_id"), 5) == 1
    scores = backoff_model.score_documents(_table(spark, data_dir, "documents"), ~held_out)
    return scores.withColumn("held_out", held_out)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates each document belongs to, named by its smallest id."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and digest of each document's SentencePiece ids, and a digest of the text they decode to."""
    encoded = piece_encoder.encode_documents(_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def filter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from the documents of each language, in every order.

    A: fewer than 100 words. B: under 80% of the words differ. C: over 10% capitals. D: has a symbol. E: repeats a text.
    """
    text = whole_text(F.col("text"))
    words = split_words(text)
    tests = {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    labels = _table(spark, data_dir, "labels").select(
        "doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic")
    )
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), F.col("lang"), tests, "E", labels)
