"""URL filters: explicit rules first, and the reputation of the host where none applies.

Reputation is the share of good pages, learnt from labelled ones. Few hosts have many labels, so each level
borrows from the one above: a beta-binomial prior is fitted to the spread among suffixes, domains and hosts,
and a host's posterior starts from its domain's mean, which starts from its suffix's.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_pulse.llm.text import UPPER, LOWER, checkpointed


class UrlRule(NamedTuple):
    """A verdict for a host, its subdomains, and all paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty for a null url or one without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of text and verdict; null where none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda rule: len(rule.text)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


#: From the whole web down to a host. A suffix is where anyone can register a domain, which has one label more.
LEVELS = ("suffix", "domain", "host")
#: Suffixes of two labels; every other suffix is a host's last label.
LONG_SUFFIXES = (
    "ac.jp", "ac.uk", "co.id", "co.il", "co.in", "co.jp", "co.ke", "co.kr", "co.nz", "co.th", "co.uk", "co.za", "com.ar",
    "com.au", "com.br", "com.cn", "com.co", "com.eg", "com.hk", "com.mx", "com.my", "com.ng", "com.pe", "com.ph", "com.pk",
    "com.pl", "com.sg", "com.tr", "com.tw", "com.ua", "com.vn", "edu.au", "edu.cn", "gob.mx", "gov.au", "gov.br", "gov.cn",
    "gov.in", "gov.uk", "ne.jp", "net.au", "net.br", "net.cn", "net.nz", "or.jp", "or.kr", "org.au", "org.br", "org.cn",
    "org.nz", "org.uk", "org.za",
)


def _named(level: str) -> Column:
    if level == "host":
        return F.col("host")
    labels, two = (1 if level == "suffix" else 2), F.substring_index("host", ".", -2)
    longer = F.substring_index("host", ".", -labels - 1)
    return F.when(two.isin(*LONG_SUFFIXES), longer).otherwise(F.substring_index("host", ".", -labels))


def _prior_strength(groups: DataFrame) -> float:
    """Pseudo-counts of the beta prior whose spread matches that among the groups, by the method of moments."""
    spread = groups.agg(
        F.sum("pages").alias("n"),
        F.sum(F.col("pages") ** 2).alias("n2"),
        F.sum(F.col("pages") * (F.col("good") / F.col("pages") - F.col("prior_mean")) ** 2).alias("squares"),
        F.sum(F.col("pages") * F.col("prior_mean") * (1 - F.col("prior_mean"))).alias("binomial"),
        F.count("*").alias("groups"),
    ).first()
    if not spread["groups"] or not spread["binomial"]:
        return 1.0
    variance = spread["binomial"] / spread["n"]
    # share of the variance that lies between groups, beyond what drawing pages at random gives
    between = (spread["squares"] - spread["groups"] * variance) / (variance * (spread["n"] - spread["groups"] or 1))
    return min(max(1 / max(between, 1e-4) - 1, 1.0), 1e4)


def host_reputation(outcomes: DataFrame) -> tuple[DataFrame, float]:
    """Posterior per labelled host, domain and suffix, and the mean over all pages.

    outcomes: `host` and `good` (Boolean), one row per labelled page; null hosts and outcomes are left out.
    Returns level, name, a and b: the parameters of the beta posterior of the share of good pages, and that of
    a host that has no labels of its own but lies below.
    """
    pages = outcomes.where("host IS NOT NULL AND good IS NOT NULL")
    hosts = checkpointed(pages.groupBy("host").agg(F.count("*").alias("pages"), F.count_if("good").alias("good")))
    overall = hosts.agg((F.sum("good") + 1) / (F.sum("pages") + 2)).first()[0] or 0.5
    levels, above = [], None
    for level in LEVELS:
        groups = hosts.groupBy(_named(level).alias("name"), _parent(level).alias("parent")).agg(
            F.sum("pages").alias("pages"), F.sum("good").alias("good")
        )
        if above is None:
            groups = groups.withColumn("prior_mean", F.lit(overall))
        else:
            means = above.select(F.col("name").alias("parent"), (F.col("a") / (F.col("a") + F.col("b"))).alias("prior_mean"))
            groups = groups.join(means, "parent")
        groups = checkpointed(groups)
        strength = _prior_strength(groups)
        above = groups.select(
            F.lit(level).alias("level"),
            "name",
            (F.col("good") + strength * F.col("prior_mean")).alias("a"),
            (F.col("pages") - F.col("good") + strength * (1 - F.col("prior_mean"))).alias("b"),
        )
        levels.append(above)
    return reduce(DataFrame.unionByName, levels), overall


def _parent(level: str) -> Column:
    order = [None, *LEVELS]
    above = order[order.index(level) - 1]
    return _named(above) if above else F.lit("")


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    least_good: float = 0.5,
    deviations: float = 2.0,
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, good_share.

    Without a rule, a page is blocked when its host's share of good pages is surely below `least_good`: when
    even the posterior mean plus `deviations` standard deviations is. Hosts without labels are judged by their
    domain, else their suffix, else all pages. A url without host has no rule and is judged by all pages.
    """
    reputation, overall = host_reputation(outcomes)
    mean = F.col("a") / (F.col("a") + F.col("b"))
    deviation = F.sqrt(mean * (1 - mean) / (F.col("a") + F.col("b") + 1))
    posteriors = reputation.select("level", "name", F.struct(mean.alias("mean"), deviation.alias("deviation")).alias("share"))
    found = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # reputations are looked up once per host, not per page
    hosts = found.select("host").distinct()
    for level in LEVELS:
        known = posteriors.where(F.col("level") == level)
        known = known.select(F.col("name").alias(f"{level}_name"), F.col("share").alias(f"{level}_share"))
        hosts = hosts.join(known, _named(level) == F.col(f"{level}_name"), "left")
    everywhere = F.struct(F.lit(float(overall)).alias("mean"), F.lit(0.0).alias("deviation"))
    share = F.coalesce(*(f"{level}_share" for level in reversed(LEVELS)), everywhere)
    judged = found.join(hosts.select("host", share.alias("share")), "host")
    judged = judged.withColumn("match", matching_rule(rules, F.col("host"), F.col("path")))
    surely_bad = F.col("share.mean") + deviations * F.col("share.deviation") < least_good
    return judged.select(
        "page_id",
        "host",
        "path",
        "match.rule",
        F.coalesce("match.verdict", F.when(surely_bad, "block").otherwise("allow")).alias("verdict"),
        F.col("share.mean").alias("good_share"),
    )
