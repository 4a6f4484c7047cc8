"""The corpus pipeline: from raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from catalog_pulse.llm import exact_duplicates, near_duplicates, packing, quality_rules, queries, source_mix


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.keep_good(docs)


def exact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of identical texts."""
    return exact_duplicates.drop_duplicates(docs)


def near(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights, in random order."""
    return source_mix.mix_sources(docs, queries.SOURCE_WEIGHTS, queries.OTHER_SOURCES)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return packing.pack(docs, queries.tokenizer_path(), queries.SEQUENCE_TOKENS)


STAGES = [("quality", quality), ("exact", exact), ("near", near), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each result is written to the shared checkpoint folder and read again."""
    root = spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    folder = f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        result = stage(spark, docs, data_dir)
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{name}")
    return docs
