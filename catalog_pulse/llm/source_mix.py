"""Mixing sources to target weights by Poisson replication.

A source whose share of the text should double has a repetition rate of 2: each of its documents appears a
Poisson-distributed number of times with that mean. The number comes from inverting the distribution at a
hash of the document, so it needs no state, is the same on every run and treats each row independently of
the others.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_pulse.llm.text import checkpointed, whole_text

#: Rates of up to this size are sent to all executors; larger tables are joined by shuffle.
BROADCAST_BYTES = 8_000_000


#: The highest repetition rate that is drawn as one number.
MOST_AT_ONCE = 500


def uniform(*columns: Column | str, seed: int = 0) -> Column:
    """A number in [0, 1) drawn from a hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(2**53))


def poisson_count(rate: Column, at: Column) -> Column:
    """The smallest n whose Poisson distribution function with mean `rate` exceeds `at`.

    Adds up the probabilities in log space, so large rates don't underflow. The sum runs to 12 standard
    deviations above the mean, beyond which no double below 1 lies.
    """
    steps = F.sequence(F.lit(0), F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int"))
    start = F.struct(F.lit(0).alias("n"), F.lit(0.0).alias("below"), (-rate).alias("log_p"))

    def step(state: Column, k: Column) -> Column:
        below = state["below"] + F.exp(state["log_p"])
        return F.struct(
            F.when(below <= at, k + 1).otherwise(state["n"]).cast("int").alias("n"),
            below.alias("below"),
            (state["log_p"] + F.log(rate / (k + 1))).alias("log_p"),
        )

    return F.when(rate > 0, F.aggregate(steps, start, step, lambda state: state["n"])).otherwise(0)


def repetition_rates(
    docs: DataFrame, weights: Mapping[str, float], other: float, epochs: float = 1.0, power: float = 0.5
) -> DataFrame:
    """Mean number of copies of each source's documents: columns source and rate, one row per source, null included.

    Sizes are characters of text over all documents. Sources in `weights` have that target share; the others divide
    the share `other` in proportion to their size to the given power, which holds large ones back and lifts small
    ones. The targets of the sources present are scaled to add up to 1. A source without text has no share to
    reach, so its documents appear `epochs` times.
    """
    if other < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    sizes = docs.groupBy("source").agg(F.sum(F.char_length(whole_text(F.col("text")))).alias("size"))
    listed = [F.when(F.col("source") == source, F.lit(float(weight))) for source, weight in weights.items()]
    sizes = checkpointed(sizes.withColumn("listed", F.coalesce(F.lit(None).cast("double"), *listed)))
    damped = F.pow("size", F.lit(power))
    sums = (
        sizes.where("size > 0")
        .agg(F.sum("size"), F.sum("listed"), F.sum(F.when(F.col("listed").isNull(), damped)))
        .first()
    )
    whole, named, rest = (float(x or 0) for x in sums)
    total = named + (other if rest else 0)
    target = F.coalesce("listed", F.lit(float(other)) * damped / F.lit(rest or 1.0)) / F.lit(total or 1.0)
    rate = F.when(F.col("size") > 0, target * F.lit(whole) / F.col("size")).otherwise(1.0)
    return sizes.select("source", (F.lit(float(epochs)) * rate).alias("rate"))


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float], other: float, epochs: float = 1.0, seed: int = 0, power: float = 0.5
) -> DataFrame:
    """The documents in random order, each as often as its source's repetition rate asks for.

    weights: target share of the text per source; `other`: share of all sources not named, null included, which
    they divide by size to the given power. epochs: size of the result relative to the input. Returns the input's
    columns. Rows that are equal in source, id and text get the same count; a document without text follows its
    source's rate.
    """
    rates = repetition_rates(docs, weights, other, epochs, power).withColumnRenamed("source", "rated")
    size = rates.agg(F.sum(F.coalesce(F.octet_length("rated"), F.lit(0)) + 32)).first()[0] or 0
    rates = F.broadcast(rates) if size <= BROADCAST_BYTES else rates
    key = F.struct("row.doc_id", "row.text")
    # a sum of Poisson numbers is one itself, so high rates are drawn in parts and no row builds a long array
    parts = F.greatest(F.ceil(F.col("rate") / MOST_AT_ONCE), F.lit(1)).cast("int")
    copies = (
        docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at"))
        .join(rates, F.col("row.source").eqNullSafe(F.col("rated")))
        .select("*", F.explode(F.sequence(F.lit(1), parts)).alias("part"))
        .withColumn("copies", poisson_count(F.col("rate") / parts, uniform(key, "part", seed=seed)))
        .where("copies > 0")
        .select("row", "at", "part", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("place", F.xxhash64(F.lit(seed + 1), "at", "part", "copy"))
    )
    # a random partition and a random place in it: a global shuffle that a lost task repeats exactly
    return copies.repartition("place").sortWithinPartitions("place").select("row.*")
