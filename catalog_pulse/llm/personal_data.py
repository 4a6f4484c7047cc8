"""Personal data in text: fixed patterns first, then bootstrapped contextual extraction.

Emails, IP addresses, payment cards and phone numbers of the usual shape are found by fixed patterns. These seeds show
which words stand next to each kind of identifier: the one or two before it, and the one or two after it. Such lexical
patterns and the values seen in them form a graph. A pattern is trusted as far as its values are believed to be
identifiers, and a value without a known shape is believed as far as its best trusted pattern is. Each round believes
new values, and these lead to patterns in which no seed was ever seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_pulse.llm.text import checkpointed, whole_text

#: The kinds, in the order in which spans with the same start are listed.
KINDS = ["email", "ip", "card", "phone"]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match always starts where a run of digits does; saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: What an identifier without a known shape looks like: a word with five digits or more, or with an `@`.
_CANDIDATE = re.compile(r"[^\s,;:!?\"'()<>=]+")
_WORD = re.compile(r"\w+")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    """Like a search for local part, `@` and domain, but each character is read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _is_card(digits: str) -> bool:
    """14 to 19 digits whose Luhn sum is a multiple of 10."""
    if not 14 <= len(digits) <= 19:
        return False
    numbers = [int(d) for d in reversed(digits)]
    return (sum(numbers[::2]) + sum(sum(divmod(2 * d, 10)) for d in numbers[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def known_spans(text: str) -> list[Span]:
    """Identifiers of the usual shapes: kind, start and end in code points, by start and kind."""
    spans = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        for found in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found[0].split(".")):
                spans.append(("ip", *found.span()))
        spans += [("card", *found.span()) for found in _CARD.finditer(text) if _is_card(_digits(found[0]))]
        if "+" in text:
            spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _patterns(text: str, spans: list[tuple]) -> Iterator[list[str]]:
    """For each span the one and two whole words before it, and those after it, lower-cased; `_` is the span's place."""
    starts, ends = np.fromiter((i for word in _WORD.finditer(text) for i in word.span()), np.int64).reshape(-1, 2).T
    for *_, start, end in spans:
        before, after = np.searchsorted(ends, start, "right"), np.searchsorted(starts, end)
        near = [text[a:b].lower() for a, b in zip(starts[max(0, before - 2) : before], ends[max(0, before - 2) : before], strict=True)]
        next_to = [text[a:b].lower() for a, b in zip(starts[after : after + 2], ends[after : after + 2], strict=True)]
        yield [" ".join([*near[-n:], "_"]) for n in range(1, len(near) + 1)] + [
            " ".join(["_", *next_to[:n]]) for n in range(1, len(next_to) + 1)
        ]


def _candidates(text: str, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Words that could be an identifier and overlap none of the spans."""
    taken, i = sorted((start, end) for _, start, end in spans), 0
    for found in _CANDIDATE.finditer(text):
        start, end = found.start(), found.start() + len(found[0].rstrip("."))
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if (i == len(taken) or end <= taken[i][0]) and ("@" in found[0] or len(_digits(found[0])) >= 5):
            yield start, end


_MENTION = "struct<kind: string, start: long, end: long, value: string, patterns: array<string>>"


def mentions(docs: DataFrame) -> DataFrame:
    """Per document its known identifiers and its candidates, whose kind is null, each with its lexical patterns."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                rows = []
                if "@" in text or _DIGIT.search(text):
                    spans = known_spans(text)
                    rows = spans + [(None, *span) for span in _candidates(text, spans)]
                found.append(
                    [
                        {"kind": kind, "start": start, "end": end, "value": text[start:end].lower(), "patterns": patterns}
                        for (kind, start, end), patterns in zip(rows, _patterns(text, rows) if rows else (), strict=True)
                    ]
                )
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "mentions": found})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text(F.col("text")).alias("text"))
    return texts.mapInPandas(read, f"doc_id long, mentions array<{_MENTION}>")


def trusted_patterns(seen: DataFrame, rounds: int, support: int, trust: float) -> DataFrame:
    """Patterns in which an unknown value is an identifier: pattern, kind `of` the identifier and `trust`.

    seen: kind (null: unknown), value and patterns, one row per mention. A pattern is trusted if it holds at least
    `support` different values that are believed to be of one kind, and if their belief makes up a share of `trust` or
    more of all its values. Each of the `rounds` believes the unknown values in trusted patterns, then trusts anew.
    """
    edges = seen.select(F.explode("patterns").alias("pattern"), "value", "kind")
    edges = edges.groupBy("pattern", "value").agg(F.min("kind").alias("kind"))
    # with fewer values a pattern never finds support
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("size")).where(F.col("size") >= support)
    edges = checkpointed(edges.join(sizes, "pattern"))
    unknown = edges.where("kind IS NULL").drop("kind")
    seeds = edges.where("kind IS NOT NULL").select("pattern", "size", F.col("kind").alias("of"), F.lit(1.0).alias("belief"))

    def trusted(believed: DataFrame) -> DataFrame:
        scores = believed.groupBy("pattern", "of").agg(
            F.count("*").alias("support"), (F.sum("belief") / F.first("size")).alias("trust")
        )
        return scores.where((F.col("support") >= support) & (F.col("trust") >= trust)).drop("support")

    patterns = trusted(seeds)
    for _ in range(rounds):
        values = unknown.join(patterns, "pattern").groupBy("value").agg(
            F.max_by("of", F.struct("trust", "of")).alias("of"), F.max("trust").alias("belief")
        )
        patterns = trusted(seeds.unionByName(unknown.join(values, "value").drop("value")))
    return patterns


def find_personal_data(docs: DataFrame, rounds: int = 3, support: int = 5, trust: float = 0.8) -> DataFrame:
    """Per document doc_id, `known` and `spans`: arrays of kind, start and end, by start and then kind.

    `known` holds the identifiers of the usual shapes, `spans` also those that a trusted pattern gives away.
    Null text counts as empty. Rows with the same id are judged separately.
    """
    found = checkpointed(mentions(docs)).withColumn("row", F.monotonically_increasing_id())
    each = found.select("row", F.explode("mentions").alias("mention")).select("row", "mention.*")
    patterns = trusted_patterns(each, rounds, support, trust)
    added = each.where("kind IS NULL").select("row", "start", "end", F.explode("patterns").alias("pattern")).join(patterns, "pattern")
    added = added.groupBy("row", "start", "end").agg(F.max_by("of", F.struct("trust", "of")).alias("found"))
    added = added.groupBy("row").agg(F.collect_list(_span("found", "start", "end")).alias("added"))
    known = F.transform(F.filter("mentions", lambda m: m["kind"].isNotNull()), lambda m: _span(m["kind"], m["start"], m["end"]))
    both = found.withColumn("known", known).join(added, "row", "left")
    every = F.when(F.col("added").isNull(), F.col("known")).otherwise(F.concat("known", "added"))
    return both.select("doc_id", _plain("known").alias("known"), _plain(every).alias("spans"))


def _span(kind: Column | str, start: Column | str, end: Column | str) -> Column:
    """A span that sorts by start and then kind."""
    kind = F.col(kind) if isinstance(kind, str) else kind
    start, end = (F.col(x) if isinstance(x, str) else x for x in (start, end))
    place = F.array_position(F.array(*map(F.lit, KINDS)), kind)
    return F.struct(start.alias("start"), place.alias("place"), kind.alias("kind"), end.alias("end"))


def _plain(spans: Column | str) -> Column:
    return F.transform(F.sort_array(spans), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
