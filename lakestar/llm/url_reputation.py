"""Url filter: hand-written rules first, then the reputation of the host.

Hosts are judged by the labelled outcomes of their pages.  Most hosts have few
or none, so each rate of bad pages is shrunk towards that of the registered
domain, the domain's towards that of its suffix, and the suffix's towards the
overall rate.  How strongly is learnt from the data: a beta-binomial model per
level, fitted by moments.  A host without labelled pages gets the rate of the
nearest level above it that has some.  A host is blocked only when even the
lower bound of its posterior rate is above the limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm.tables import read_table, stored

#: (verdict, start of host and path), as editors write them.
RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/")]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = ["suffix", "domain", "host_name"]
#: Labels under which countries register domains of anyone.
SHARED_LABELS = ["ac", "co", "com", "edu", "go", "gob", "gov", "ltd", "ne", "net", "nom", "or", "org", "plc", "sch"]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty without it."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (size, rule, verdict) of the longest rule that fits, else null."""
    fits = []
    for verdict, rule in rules:
        rule_host, slash, rest = rule.partition("/")
        inside = (host == rule_host) | host.endswith("." + rule_host)
        fits.append(F.when(inside & path.startswith(slash + rest),
                           F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    none = F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    return reduce(lambda best, fit: F.when(best.isNull() | (fit["size"] > best["size"]), F.coalesce(fit, best)).otherwise(best), fits, none)


def host_levels(host: Column) -> list[Column]:
    """Suffix, registered domain and host name (without port) as columns.

    Below a country's code, labels such as ``co`` or ``ac`` are part of the suffix:
    two shops under ``co.uk`` have nothing to do with each other.  A numeric address
    is a domain of its own, and all of them share the empty suffix.
    """
    name = F.regexp_replace(host, r":\d*$", "")
    address = name.rlike(r"^[0-9.]+$|^\[")
    two = name.rlike(rf"(?:^|\.)(?:{'|'.join(SHARED_LABELS)})\.[a-z]{{2}}$")
    suffix = F.when(address, "").when(two, F.substring_index(name, ".", -2)).otherwise(F.substring_index(name, ".", -1))
    domain = F.when(address, name).when(two, F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2))
    return [suffix.alias("suffix"), domain.alias("domain"), name.alias("host_name")]


def host_reputation(outcomes: DataFrame, deviations: float = 1.645) -> DataFrame:
    """Posterior rate of bad pages for each host, with its lower bound.

    ``outcomes`` has suffix, domain, host_name and bad (true, false, or null for
    a page without label).  Returns bad_rate and bad_rate_low for every host in
    it.  Without labelled pages, a host's rate is that of its domain, or else its
    suffix, and the bound allows for how much the levels between them differ.
    Only one row of totals per level visits the driver.
    """
    counts = stored(outcomes.groupBy(*LEVELS).agg(F.count("bad").alias("n"), F.count_if("bad").alias("k")), "host-counts")
    n, k = counts.agg(F.sum("n"), F.sum("k")).first()
    overall = ((k or 0) + 0.5) / ((n or 0) + 1.0)
    parents = None
    for depth, level in enumerate(LEVELS, 1):
        keys = LEVELS[:depth]
        groups = counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        groups = (groups.withColumns({"prior": F.lit(overall), "prior_doubt": F.lit(0.0)}) if parents is None
                  else groups.join(parents, keys[:-1]))
        strength = _prior_strength(groups.where("n > 0"))
        seen = F.col("n") + strength
        rate = (F.col("k") + strength * F.col("prior")) / seen
        # variance as a share of rate * (1 - rate); levels without labelled pages add up
        doubt = 1 - (1 - F.when(F.col("n") > 0, 0.0).otherwise(F.col("prior_doubt"))) * (1 - 1 / (seen + 1))
        rated = groups.select(*keys, "n", rate.alias("rate"), doubt.alias("doubt"))
        parents = rated.select(*keys, F.col("rate").alias("prior"), F.when(F.col("n") > 0, 0.0).otherwise(F.col("doubt")).alias("prior_doubt"))
    spread = F.sqrt(F.col("rate") * (1 - F.col("rate")) * F.col("doubt"))
    return rated.select("host_name", F.col("rate").alias("bad_rate"),
                        (F.col("rate") - deviations * spread).alias("bad_rate_low"))


def _prior_strength(groups: DataFrame) -> float:
    """How many pages the prior counts for: the less groups differ, the more."""
    p = F.col("prior")
    excess = F.col("n") * F.pow(F.col("k") / F.col("n") - p, F.lit(2)) / (p * (1 - p))
    size, total, spread = groups.agg(F.count("*"), F.sum("n"), F.sum(excess)).first()
    if not total or total <= size:
        return 10.0
    likeness = min(max((spread - size) / (total - size), 0.001), 0.5)
    return 1 / likeness - 1


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = tuple(RULES),
               bad_limit: float = 0.5) -> DataFrame:
    """A verdict for each page: the longest fitting rule's, else the host's.

    ``pages`` has page_id and url, ``outcomes`` url and bad.  Pages without a
    usable url have an empty host and are allowed.  Repeated pages keep their
    rows.
    """
    hosts = outcomes.select("url", "bad").union(pages.select("url", F.lit(None).cast("boolean")))
    hosts = host_reputation(hosts.where(host_of(F.col("url")) != "").select(*host_levels(host_of(F.col("url"))), "bad"))
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = (judged.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("match"),
                            host_levels(F.col("host"))[-1])
              .join(stored(hosts, "host-reputation"), "host_name", "left"))
    own = F.when(F.col("bad_rate_low") > bad_limit, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("match.rule").alias("rule"),
                         F.coalesce("match.verdict", own).alias("verdict"), "bad_rate", "bad_rate_low")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page; pages made from a labelled document are the outcomes.

    The last number in a url's path is the id of the document behind the page.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = read_table(spark, folder, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    number = F.regexp_extract(path_of(F.col("url")), r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    outcomes = pages.select("url", number.try_cast("bigint").alias("doc_id")).join(labels, "doc_id").select("url", "bad")
    return judge_urls(pages, outcomes)
