"""Judges page addresses by rules, and pages without a rule by the reputation of their host.

Pages whose outcome is known, for example because a rule allows or blocks them, count for
their host. A host with few such pages says little, so its share of good pages is pulled
toward that of its registered domain, the domain's toward that of its suffix, and the suffix's
toward that of all pages. How strongly is estimated from the pages themselves, as the
spread of a beta-binomial distribution at each level. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpulse.llm.text import lower_ascii
from fieldpulse.session import checkpoint_reliably

#: Suffixes of two labels under which anyone can register a domain. Others have one label.
SHARED_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "com.au", "com.br", "com.cn", "org.uk")
#: From the widest group of hosts to the narrowest. Each level is the prior of the next.
LEVELS = ("suffix", "domain", "host")
#: A host is blocked if its share of good pages lies below this with the certainty of `DEVIATIONS`.
LEAST_GOOD_SHARE = 0.5
#: Standard deviations of the posterior between its mean and the bound: one-sided 95%.
DEVIATIONS = 1.645
#: Tables of hosts with at most so many rows, of about 100 bytes each, are sent to every executor.
MAX_BROADCAST_HOSTS = 300_000
#: In a larger table each host is repeated so often, so that the pages of one host spread over as many tasks.
HOST_SLICES = 32


def host_of(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?`, `#` or the end, with A to Z in lower case. Else empty."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end. Else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits a page, or null.

    A rule such as `example.org/news/` fits its host and all subdomains, for paths that start with
    its own. `rules` are tried one by one in each row, so there should be some hundreds at most.
    """
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str],
    shared_suffixes: Sequence[str] = SHARED_SUFFIXES,
    least_good_share: float = LEAST_GOOD_SHARE,
    deviations: float = DEVIATIONS,
) -> DataFrame:
    """One row per page: `page_id`, `host`, `path`, `rule`, `verdict`, `good_share` and `good_bound`.

    `rules` gives `allow` or `block` for each rule. Pages that a rule fits take its verdict,
    and are the known outcomes that the hosts are judged by. Any other page is blocked if
    the posterior of its host's share of good pages lies below `least_good_share`: even
    `good_bound`, the mean `good_share` and so many `deviations`, stays under it. Hosts without
    known pages take what is known of their domain, suffix or all pages.

    Null urls and those without `://` have an empty host and path, and are judged like a host of
    that name. Repeated rows repeat, extra columns are ignored, and an empty table gives an
    empty result.
    """
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = placed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(says)).otherwise(verdict)
    judged = judged.withColumn("known", verdict)
    outcomes = judged.groupBy("host").agg(
        F.count("known").alias("pages"), F.count(F.when(F.col("known") == "allow", 1)).alias("good")
    )
    known = _with_hosts(judged, host_reputations(outcomes, shared_suffixes))
    bound = F.col("good_share") + deviations * F.col("deviation")
    return known.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("known", F.when(bound < least_good_share, "block").otherwise("allow")).alias("verdict"),
        "good_share",
        F.least(bound, F.lit(1.0)).alias("good_bound"),
    )


def host_reputations(outcomes: DataFrame, shared_suffixes: Sequence[str] = SHARED_SUFFIXES) -> DataFrame:
    """The posterior of each host's share of good pages: `host`, `good_share` and `deviation`.

    `outcomes` has one row per host, with its number of known `pages` and how many of them are
    `good`. A host may have none.
    """
    name = F.split("host", r"\.")
    suffix = F.concat_ws(".", F.slice(name, -2, 2))
    labels = F.when(F.size(name) < 2, 1).when(suffix.isin(*shared_suffixes), 2).otherwise(1)
    hosts = checkpoint_reliably(
        outcomes.withColumn("suffix", F.concat_ws(".", F.slice(name, -labels, labels))).withColumn(
            "domain", F.concat_ws(".", F.slice(name, -F.least(labels + 1, F.size(name)), labels + 1))
        )
    )
    total = hosts.agg(F.sum("good"), F.sum("pages")).first()
    # One good and one bad page are assumed, so that a share is never exactly 0 or 1.
    above = ((total[0] or 0) + 1) / ((total[1] or 0) + 2)
    groups = None
    for depth, level in enumerate(LEVELS):
        keys = list(LEVELS[: depth + 1])
        counted = hosts.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("pages").alias("pages"))
        if groups is None:
            counted = counted.withColumn("prior", F.lit(above))
        else:
            counted = counted.join(groups.select(*keys[:-1], F.col("good_share").alias("prior")), keys[:-1])
        groups = checkpoint_reliably(_posteriors(counted))
    return groups.select("host", "good_share", "deviation")


def _posteriors(counted: DataFrame) -> DataFrame:
    """Adds `good_share` and `deviation` of the beta posterior to counts with the mean of their `prior`.

    The prior weighs as many pages as the spread of the shares around their priors suggests: few
    if the groups differ more than chance explains, many if they do not.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    excess = F.pow(F.col("good") - F.col("pages") * F.col("prior"), F.lit(2)) - F.col("pages") * chance
    pairs = F.col("pages") * (F.col("pages") - 1) * chance
    spread = counted.agg(F.sum(excess), F.sum(pairs)).first()
    alike = min(max(spread[0] / spread[1], 0.001), 0.9) if spread[1] else 0.5
    weight = 1 / alike - 1
    share = (F.col("good") + weight * F.col("prior")) / (F.col("pages") + weight)
    return counted.withColumn("good_share", share).withColumn(
        "deviation", F.sqrt(share * (1 - share) / (F.col("pages") + weight + 1))
    )


def _with_hosts(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Adds what is known of the host to each page, however many pages one host has."""
    if hosts.count() <= MAX_BROADCAST_HOSTS:
        return pages.join(F.broadcast(hosts), "host", "left")
    slices = F.sequence(F.lit(0), F.lit(HOST_SLICES - 1))
    sliced = pages.withColumn("slice", F.pmod(F.xxhash64("page_id", "path"), F.lit(HOST_SLICES)).cast("int"))
    return sliced.join(hosts.withColumn("slice", F.explode(slices)), ["host", "slice"], "left")
