"""URL filtering by rules and by an empirical-Bayes reputation of hosts.

Pages that a rule judges are labelled outcomes.  Their counts give each host
a beta posterior for the share of blocked pages, whose prior comes from its
registered domain, whose prior comes from its public suffix, whose prior comes
from all pages.  Each level's prior strength is fitted to how much the groups
of that level differ (method of moments).  A page without a rule is blocked
when the lower bound of its host's posterior is high enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.llm.common import ascii_lower, stored


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
#: Public suffixes of two labels; any other host's suffix is its last label.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, lower-cased; empty without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct of its text and verdict; null if none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _suffix_and_domain(host: Column) -> tuple[Column, Column]:
    bare = F.regexp_replace(host, r":\d*$", "")
    last_two = F.substring_index(bare, ".", -2)
    suffix = F.when(last_two.isin(*TWO_LABEL_SUFFIXES), last_two).otherwise(F.substring_index(bare, ".", -1))
    domain = F.when(last_two.isin(*TWO_LABEL_SUFFIXES), F.substring_index(bare, ".", -3)).otherwise(last_two)
    return suffix, domain


def _strength(groups: DataFrame) -> tuple[float, float]:
    """Overall rate of ``blocked`` among ``judged`` and the fitted weight of a prior around it."""
    total = groups.agg(F.sum("judged").alias("n"), F.sum("blocked").alias("b"), F.count(F.when(F.col("judged") > 0, 1)).alias("k"),
                       F.sum(F.when(F.col("judged") > 0, F.col("blocked") * F.col("blocked") / F.col("judged"))).alias("squares")).first()
    n, b, k = total["n"] or 0, total["b"] or 0, total["k"]
    rate = (b + 0.5) / (n + 1)
    if n <= k:
        return rate, 1.0
    spread = max(0.0, (total["squares"] / n - (b / n) ** 2) / (rate * (1 - rate)))
    likeness = min(0.99, max(0.001, (spread - k / n) / (1 - k / n)))
    return rate, 1 / likeness - 1


def host_reputation(judged: DataFrame, bound_deviations: float = 2.0) -> DataFrame:
    """Each host's posterior share of blocked pages and its lower bound.

    ``judged`` has one row per page with ``host`` and ``blocked`` (1, 0, or
    null where the outcome is unknown).  Hosts without outcomes get their
    domain's estimate.
    """
    suffix, domain = _suffix_and_domain(F.col("host"))
    hosts = stored(judged.groupBy("host").agg(F.count("blocked").alias("judged"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked"))
                   .withColumns({"suffix": suffix, "domain": domain}), "host-outcomes")
    sums = (F.sum("judged").alias("judged"), F.sum("blocked").alias("blocked"))
    domains = hosts.groupBy("suffix", "domain").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    (base, suffix_weight), (_, domain_weight), (_, host_weight) = _strength(suffixes), _strength(domains), _strength(hosts)

    def shrunk(prior: Column, weight: float) -> Column:
        return (prior * weight + F.col("blocked")) / (F.lit(weight) + F.col("judged"))

    by_suffix = suffixes.select("suffix", shrunk(F.lit(base), suffix_weight).alias("suffix_rate"))
    by_domain = domains.join(by_suffix, "suffix").select("domain", "suffix", shrunk(F.col("suffix_rate"), domain_weight).alias("domain_rate"))
    rate = shrunk(F.col("domain_rate"), host_weight)
    deviation = F.sqrt(rate * (1 - rate) / (F.lit(host_weight + 1) + F.col("judged")))
    return hosts.join(by_domain, ["domain", "suffix"]).select(
        "host", rate.alias("blocked_rate"), F.greatest(F.lit(0.0), rate - bound_deviations * deviation).alias("blocked_bound"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, block_from: float = 0.5) -> DataFrame:
    """Judge every page: ``page_id, host, path, rule, verdict, blocked_rate, blocked_bound``.

    The verdict is the longest fitting rule's, else ``block`` when the host's
    lower posterior bound reaches ``block_from``, else ``allow``.  Null urls and
    urls without ``://`` have an empty host and path and are judged with the
    other such rows.  Repeated rows stay repeated; other columns are dropped.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    found = match_rule(F.col("host"), F.col("path"), rules)
    judged = parts.withColumn("found", found)
    outcome = F.when(F.col("found.verdict") == "block", 1).when(F.col("found.verdict") == "allow", 0)
    reputation = stored(host_reputation(judged.select("host", outcome.alias("blocked"))), "host-reputation")
    by_method = F.when(F.col("blocked_bound") >= block_from, "block").otherwise("allow")
    return judged.join(reputation, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce(F.col("found.verdict"), by_method).alias("verdict"),
        "blocked_rate", "blocked_bound")
