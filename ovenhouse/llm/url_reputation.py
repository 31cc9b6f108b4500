"""Judging page addresses by rules and by the empirical-Bayes reputation of their hosts.

Labelled outcomes of pages are counted per host.  Hosts of one registered domain,
domains of one suffix and all suffixes each share a beta prior, whose strength is
estimated from how much the groups differ beyond chance.  A host with few labelled
pages thus leans on its domain, and a domain on its suffix.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Second labels under which names are registered in two-letter suffixes, as in co.uk.
SECOND_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host and path of an address; both are empty for a null or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url if isinstance(url, Column) else F.col(url), F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), _UPPER, _LOWER), F.regexp_extract(text, pattern, 2)


def suffix_of(host: Column) -> Column:
    """The public suffix: the last label, or two as in co.uk."""
    return F.regexp_extract(host, rf"((?:(?:{'|'.join(SECOND_LABELS)})\.[a-z]{{2}}|[^.:]*))(?::[0-9]*)?$", 1)


def domain_of(host: Column) -> Column:
    """The registered domain: the suffix and the label before it."""
    return F.regexp_extract(host, rf"((?:[^.:]+\.)?(?:(?:{'|'.join(SECOND_LABELS)})\.[a-z]{{2}}|[^.:]*))(?::[0-9]*)?$", 1)


def matching_rule(host: str, path: str, rules: Mapping[str, str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent of it and starts the path, or null."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((F.col(host) == name) | F.col(host).endswith(f".{name}")) & F.startswith(F.col(path), F.lit(slash + start))
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _strength(groups: DataFrame) -> float:
    """Pseudo-counts of the beta prior shared by groups (``bad`` of ``n``), by the moments of their rates."""
    x = groups.agg(
        F.count("*").alias("k"), F.sum("n").alias("n"), F.sum(F.col("n").cast("double") ** 2).alias("n2"), F.sum("bad").alias("bad"),
        F.sum(F.col("bad").cast("double") ** 2 / F.col("n")).alias("bad2"),
    ).first()
    if not x.n or not 0 < x.bad < x.n:
        return 100.0
    rate = x.bad / x.n
    between, chance = x.bad2 - x.n * rate**2, (x.k - 1) * rate * (1 - rate)
    scale = (x.n - x.n2 / x.n - (x.k - 1)) * rate * (1 - rate)
    correlation = (between - chance) / scale if scale > 0 else 0.0
    return min(max((1 - correlation) / max(correlation, 1e-4), 1.0), 10_000.0)


def host_reputation(outcomes: DataFrame, url_col: str = "url", bad_col: str = "bad") -> tuple[dict[str, DataFrame], float]:
    """Posterior beta counts of bad pages per ``host``, ``domain`` and ``suffix``, and the overall rate.

    Each table has its key, ``alpha`` and ``beta``.  Outcomes are 0 or 1; nulls are
    not counted.  They are summed per host before anything is joined.
    """
    host, _ = url_parts(url_col)
    hosts = outcomes.where(F.col(bad_col).isNotNull()).groupBy(host.alias("host")).agg(F.sum(bad_col).alias("bad"), F.count("*").alias("n"))
    hosts = hosts.withColumns({"domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host"))})
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    suffixes = domains.groupBy("suffix").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    total = suffixes.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).first()
    rate = (total.bad + 1) / (total.n + 2) if total.n else 0.5

    def shrink(groups: DataFrame, prior: Column, *keep: str) -> DataFrame:
        strength = _strength(groups)
        alpha, beta = F.col("bad") + strength * prior, F.col("n") - F.col("bad") + strength * (1 - prior)
        return groups.select(*keep, alpha.alias("alpha"), beta.alias("beta"))

    def mean(table: DataFrame, key: str) -> DataFrame:
        return table.select(key, (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("prior"))

    suffixes = shrink(suffixes, F.lit(rate), "suffix")
    domains = shrink(domains.join(mean(suffixes, "suffix"), "suffix"), F.col("prior"), "domain")
    hosts = shrink(hosts.join(mean(domains, "domain"), "domain"), F.col("prior"), "host")
    return {"host": hosts, "domain": domains, "suffix": suffixes}, rate


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: Mapping[str, str], url_col: str = "url", most_bad: float = 0.5, deviations: float = 1.64
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``bad_bound`` and ``verdict`` (allow or block).

    The longest fitting rule decides.  Without one, a page is blocked when the lower
    bound of its host's rate of bad pages (``deviations`` standard deviations below
    the posterior mean) exceeds ``most_bad``.  A host without outcomes is judged by
    its domain, else its suffix, else all pages.  Null addresses have an empty host
    and path.  Columns of ``pages`` with the names of new ones are replaced.
    """
    host, path = url_parts(url_col)
    judged = pages.withColumns({"host": host, "path": path})
    judged = judged.withColumn("rule", matching_rule("host", "path", rules))
    levels, rate = host_reputation(outcomes)
    hosts = judged.select("host").distinct().withColumns({"domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host"))})
    for level, known in levels.items():
        a, b = F.col("alpha"), F.col("beta")
        bound = a / (a + b) - deviations * F.sqrt(a * b / ((a + b) ** 2 * (a + b + 1)))
        hosts = hosts.join(known.select(level, bound.alias(f"{level}_bound")), level, "left")
    bounds = hosts.select("host", F.coalesce(*(f"{level}_bound" for level in levels), F.lit(rate)).alias("bad_bound"))
    by_rule = reduce(lambda c, r: c.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), ""))
    judged = judged.drop("bad_bound", "verdict").join(bounds, "host")
    return judged.withColumn("verdict", F.coalesce(by_rule, F.when(F.col("bad_bound") > most_bad, "block").otherwise("allow")))
