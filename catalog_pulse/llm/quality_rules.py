"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a built-in expression over the words and lines of a document, so filtering is a single
pass without shuffle or user functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_pulse.llm.text import split_words, whole_text

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on are with be "
    "le la les des et un une est que dans du "
    "der die das und ist den von mit zu ein eine "
    "el los las y en de por con una"
).split()


class Rule(NamedTuple):
    """A document passes when the measure lies within the bounds; an open bound is None."""

    measure: str
    least: float | None = None
    most: float | None = None


#: The two rules of which any failure is final, whatever other rules a caller adds.
BASE_RULES = (Rule("n_words", least=50), Rule("repeated_word_share", most=0.5))

#: Shares are per word, per character (capitals) or per line (duplicate lines).
RULES = (
    *BASE_RULES,
    Rule("mean_word_length", least=2, most=15),
    Rule("symbol_share", most=0.1),
    Rule("capital_share", most=0.4),
    Rule("n_stop_words", least=1),
    Rule("duplicate_line_share", most=0.5),
)


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)


#: The 3-word windows with their positions, sorted so that equal windows are neighbours.
_SORTED_WINDOWS = """
CASE WHEN size(words) > 2 THEN sort_array(arrays_zip(
    slice(words, 1, size(words) - 2), slice(words, 2, size(words) - 2), slice(words, 3, size(words) - 2),
    sequence(1, size(words) - 2)))
END"""

#: Positions of the windows that equal a neighbour, in order.
_REPEATS = """
CASE WHEN size(windows) > 1 THEN sort_array(array_distinct(flatten(transform(
    filter(arrays_zip(slice(windows, 1, size(windows) - 1), slice(windows, 2, size(windows))),
           x -> x.`0`.`0` = x.`1`.`0` AND x.`0`.`1` = x.`1`.`1` AND x.`0`.`2` = x.`1`.`2`),
    x -> array(x.`0`.`3`, x.`1`.`3`)))))
ELSE array() END"""


def measured(docs: DataFrame) -> DataFrame:
    """Each input row as the struct `row`, beside every count and share that a rule can name.

    Null text counts as empty; the shares of an empty document are 0. Repeated words are the words inside
    3-word windows that occur twice or more in the document, the first occurrence included.
    """
    frame = docs.select(F.struct("*").alias("row"), whole_text(F.col("text")).alias("text"))
    frame = frame.withColumn("words", split_words(F.col("text")))
    frame = frame.withColumn("windows", F.expr(_SORTED_WINDOWS)).withColumn("repeats", F.expr(_REPEATS))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    frame = frame.withColumn("lines", lines)
    frame = frame.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"[A-Z]")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        # each repeated window adds the words up to the next one, three at most
        F.expr(
            "aggregate(transform(repeats, (at, i) -> least(3, coalesce(get(repeats, i + 1) - at, 3))), "
            "0L, (sum, words) -> sum + words)"
        ).alias("n_repeat_words"),
        F.size(F.array_intersect("words", F.array(*map(F.lit, STOP_WORDS)))).alias("n_stop_words"),
    )
    return frame.select(
        "*",
        _share("n_repeat_words", "n_words").alias("repeated_word_share"),
        _share("word_chars", "n_words").alias("mean_word_length"),
        _share("n_symbols", "n_words").alias("symbol_share"),
        _share("n_capitals", "word_chars").alias("capital_share"),
        _share("n_dup_lines", "n_lines").alias("duplicate_line_share"),
    )


def passes(rules: Sequence[Rule]) -> Column:
    """The rule table as one Boolean column over the measures."""
    bounds = [F.col(r.measure) >= r.least for r in rules if r.least is not None]
    bounds += [F.col(r.measure) <= r.most for r in rules if r.most is not None]
    return reduce(Column.__and__, bounds, F.lit(True))


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that pass every rule, with their own columns.

    Rows are picked by a generator, not a filter: Spark would push a filter below the measures and compute
    each of them again wherever the filter names it.
    """
    return measured(docs).select(F.explode(F.when(passes(rules), F.array("row"))).alias("row")).select("row.*")
