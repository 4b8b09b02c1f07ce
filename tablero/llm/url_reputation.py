"""Filters URLs by rules and by the reputation of their hosts.

Reputation is the share of bad pages among a host's labelled ones.  Most hosts
have few labels, so each share is shrunk: suffixes (``org``) towards the whole
table, registered domains (``example.org``, ``shop.co.uk``) towards their suffix and hosts
towards their domain.  How strongly follows from the data: each level gets a
beta prior whose weight is estimated from how much its shares differ beyond
chance.  A host is blocked when even the lower bound of its posterior is over
the tolerated share.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOLERATED = 0.3
# Standard deviations between the posterior mean and its lower bound.
BOUND = 1.645
# Share of bad pages that is assumed as long as there are no labels.
ASSUMED = 0.05
# Least and greatest weight of a prior, in labelled pages.
_WEIGHTS = (1.0, 10_000.0)
# Suffixes of two labels under which domains are registered.
PUBLIC_SUFFIXES = tuple(
    f"{kind}.{country}"
    for country, kinds in {
        "ar": "com edu gob net org", "au": "com edu gov id net org", "br": "com edu gov net org", "cn": "ac com edu gov net org",
        "co": "com edu gov net org", "es": "com edu gob nom org", "hk": "com edu gov net org", "id": "ac co go or",
        "il": "ac co gov net org", "in": "ac co gov net org", "jp": "ac co go ne or", "kr": "ac co go ne or",
        "mx": "com edu gob net org", "my": "com edu gov net org", "nz": "ac co govt net org", "pe": "com edu gob net org",
        "pl": "com edu gov net org", "sg": "com edu gov net org", "th": "ac co go or", "tr": "com edu gov net org",
        "tw": "com edu gov net org", "ua": "com edu gov net org", "uk": "ac co gov ltd me net nhs org plc sch", "za": "ac co gov net org",
    }.items()
    for kind in kinds.split()
)

Rule = tuple[str, str, str]  # host, start of the path, verdict


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to the path; A-Z become lower case.  Empty without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_text(html: Column) -> Column:
    """What a page shows, one line per block, without its menus, scripts and comments."""
    bare = F.regexp_replace(html, r"(?is)<!--.*?-->|<(head|script|style|nav)\b.*?</\1\s*>", " ")
    lines = F.regexp_replace(bare, r"(?i)</?(?:p|br|div|h[1-6]|li|tr|article|section|table|ul|ol)\b[^<>]*>", "\n")
    return F.regexp_replace(lines, r"<[^<>]*>", "")


def _matching(host: Column, path: Column, rules: Sequence[Rule], value: int) -> Column:
    """Text (0) or verdict (1) of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.lit((name + start, verdict)[value])).otherwise(found)
    return found


def _prior_weight(units: DataFrame, bad: str, n: str, mean: Column) -> float:
    """Weight of a level's beta prior, by the method of moments."""
    row = units.where(F.col(n) > 0).agg(
        F.count(F.lit(1)).alias("units"),
        F.sum(n).alias("n"),
        F.sum(F.col(n) * (F.col(bad) / F.col(n) - mean) ** 2).alias("spread"),
        F.sum(mean * (1 - mean)).alias("chance"),
        F.sum(F.col(n) * mean * (1 - mean)).alias("most"),
    ).first()
    if not row["units"] or row["most"] <= row["chance"]:
        return _WEIGHTS[1]
    # Share of the variance between units that chance doesn't explain.
    excess = (row["spread"] - row["chance"]) / (row["most"] - row["chance"])
    weight = 1 / excess - 1 if excess > 0 else math.inf
    return min(max(weight, _WEIGHTS[0]), _WEIGHTS[1])


def host_reputation(outcomes: DataFrame, public_suffixes: Sequence[str] = PUBLIC_SUFFIXES) -> DataFrame:
    """Posterior ``bad_share`` and ``bad_bound`` of each host.

    ``outcomes`` has ``host``, and ``bad``: 1, 0 or null without a label.
    ``public_suffixes`` are those of two labels; all others have one.
    """
    hosts = outcomes.groupBy("host").agg(F.sum("bad").alias("_bad"), F.count("bad").alias("_n")).fillna(0, ["_bad"])
    bare = F.regexp_replace("host", r":\d*$", "")
    last = lambda labels: F.substring_index(bare, ".", -labels)
    longer = last(2).isin(*public_suffixes)
    hosts = hosts.withColumns({"_domain": F.when(longer, last(3)).otherwise(last(2)), "_suffix": F.when(longer, last(2)).otherwise(last(1))})
    sums = lambda df, key, tag: df.groupBy(*key).agg(F.sum("_bad").alias(f"_bad_{tag}"), F.sum("_n").alias(f"_n_{tag}"))
    domains = sums(hosts, ["_domain", "_suffix"], "d")
    suffixes = domains.groupBy("_suffix").agg(F.sum("_bad_d").alias("_bad_s"), F.sum("_n_d").alias("_n_s"))
    whole = suffixes.agg(F.sum("_bad_s"), F.sum("_n_s")).first()
    mean = F.lit(((whole[0] or 0) + ASSUMED) / ((whole[1] or 0) + 1))

    def shrunk(df: DataFrame, tag: str, prior: Column) -> DataFrame:
        weight = _prior_weight(df, f"_bad{tag}", f"_n{tag}", prior)
        total = F.col(f"_n{tag}") + weight
        return df.withColumn(f"_mean{tag}", (F.col(f"_bad{tag}") + weight * prior) / total).withColumn(f"_total{tag}", total)

    suffixes = shrunk(suffixes, "_s", mean)
    domains = shrunk(domains.join(suffixes, "_suffix"), "_d", F.col("_mean_s")).drop("_suffix")
    hosts = shrunk(hosts.join(domains, "_domain"), "", F.col("_mean_d"))
    deviation = F.sqrt(F.col("_mean") * (1 - F.col("_mean")) / (F.col("_total") + 1))
    return hosts.select("host", F.col("_mean").alias("bad_share"), F.greatest(F.lit(0.0), F.col("_mean") - BOUND * deviation).alias("bad_bound"))


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule],
    *,
    id_column: str = "page_id",
    url: str = "url",
    tolerated: float = TOLERATED,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``bad_bound``.

    ``labels`` has the page's id and ``bad`` (0 or 1; null tells nothing); of
    several labels of a page, the worst counts.  ``rules`` is a short list that
    becomes part of the query.  The longest rule that fits decides; all other
    pages follow their host's reputation.  A null url has an empty host and
    path.  Other columns are left out.
    """
    parsed = pages.select(id_column, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    known = labels.where(F.col(id_column).isNotNull()).groupBy(id_column).agg(F.max("bad").alias("bad"))
    reputation = host_reputation(parsed.join(known, id_column, "left").select("host", "bad"), public_suffixes)
    judged = parsed.join(reputation, "host", "left")
    host, path = F.col("host"), F.col("path")
    return judged.select(
        id_column,
        "host",
        "path",
        _matching(host, path, rules, 0).alias("rule"),
        F.coalesce(_matching(host, path, rules, 1), F.when(F.col("bad_bound") > tolerated, "block").otherwise("allow")).alias("verdict"),
        "bad_share",
        "bad_bound",
    )
