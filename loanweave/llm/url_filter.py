"""Allow or block urls by a few rules, and otherwise by what labelled pages say about their host.

The share of bad pages is modelled as beta-binomial on three levels: public suffix, registered domain and host.
Each level's prior is centred on the level above, and its strength is estimated from how much siblings differ.
A host with few labels is thus judged by its domain, and one with many by itself. Only built-in functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    to_json,
    translate,
    try_divide,
    when,
)

from loanweave.llm.joins import skew_aware_join, flatten_with_results
from loanweave.sources.scratch import Workspace

ALLOW, BLOCK = "allow", "block"

# Widely used public suffixes of more than one label. Pass the full public list where it matters.
COMMON_SUFFIXES = (
    *(
        "ac.jp",
        "ac.uk",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.uk",
        "co.za",
        "com.ar",
        "com.au",
    ),
    *(
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "edu.au",
        "gov.uk",
        "net.au",
        "org.au",
        "org.uk",
    ),
)

_URL_PARTS = "://([^/?#]*)([^?#]*)"
_HOST_LEVELS = ("suffix", "domain", "site")
# A prior counts as this many labelled pages at least and at most.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 200.0
# Below this many pages on one side of a posterior, its cube root would have a negative mean.
_MIN_PSEUDO_COUNT = 1 / 9


class Rule(NamedTuple):
    """A verdict for a lower-case host and all its subdomains, where the path starts with `path`."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class ReputationConfig:
    """A host is blocked if its share of bad pages exceeds `max_bad_share` with the given `confidence`."""

    max_bad_share: float = 0.5
    confidence: float = 0.95
    public_suffixes: Sequence[str] = COMMON_SUFFIXES

    def __post_init__(self) -> None:
        if not 0.5 <= self.confidence < 1:
            raise ValueError("The confidence must be at least 0.5 and below 1")


def url_host(url: str | Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A to Z in lower case; empty if there is none."""
    return translate(
        coalesce(regexp_extract(url, _URL_PARTS, 1), lit("")),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url: str | Column) -> Column:
    """What follows the host up to `?` or `#`."""
    return coalesce(regexp_extract(url, _URL_PARTS, 2), lit(""))


def _with_host_levels(hosts: DataFrame, public_suffixes: Sequence[str]) -> DataFrame:
    """Add the `site` (a host without user, port and final dot), its registered `domain` and its `suffix`."""
    site = col("site")
    lengths = sorted(
        {suffix.count(".") + 1 for suffix in public_suffixes}, reverse=True
    )
    is_address = site.rlike(r"^(\d+(\.\d+){3}|\[.*\])$")

    def last_labels(extra: int) -> Column:
        listed = (
            when(
                substring_index(site, ".", -n).isin(*public_suffixes),
                substring_index(site, ".", -n - extra),
            )
            for n in lengths
        )
        return coalesce(*listed, substring_index(site, ".", -1 - extra))

    return hosts.withColumn(
        "site", regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    ).withColumns(
        {
            "domain": when(is_address, site).otherwise(last_labels(1)),
            "suffix": when(is_address, "").otherwise(last_labels(0)),
        }
    )


def _estimate_prior_strength(nodes: DataFrame) -> float:
    """The beta-binomial moment estimate: the more that counts vary beyond chance, the weaker the prior."""
    excess = "sum(pow(n_bad - n_labelled * prior, 2) - n_bad * (1 - 2 * prior) - n_labelled * prior * prior)"
    possible = "sum(prior * (1 - prior) * n_labelled * (n_labelled - 1))"
    correlation = nodes.selectExpr(f"try_divide({excess}, {possible})").first()[0]
    if correlation is None:
        return _WEAKEST_PRIOR
    return max(1 / max(correlation, 1 / (_STRONGEST_PRIOR + 1)) - 1, _WEAKEST_PRIOR)


def _site_posteriors(hosts: DataFrame, work: Workspace) -> DataFrame:
    """Per site, the beta posterior as `bad` pages out of a `total`.

    A node's prior is its parent's posterior without the node's own pages, so that no label counts twice.
    """
    counts = [F.sum(name).alias(name) for name in ("n_labelled", "n_bad")]
    n_labelled, n_bad = (count or 0 for count in hosts.agg(*counts).first())
    parents = None
    for depth in range(1, len(_HOST_LEVELS) + 1):
        path = _HOST_LEVELS[:depth]
        nodes = hosts.groupBy(*path).agg(*counts, F.count("*").alias("n_hosts"))
        if parents is None:
            nodes = nodes.withColumns(
                {"bad": lit(n_bad + 0.5), "total": lit(n_labelled + 1.0)}
            )
        else:
            nodes = skew_aware_join(nodes, parents, path[:-1], col(path[-1]))
        nodes = work.store(
            nodes.withColumn("prior", expr("(bad - n_bad) / (total - n_labelled)"))
        )
        strength = _estimate_prior_strength(nodes)
        parents = nodes.select(
            *path,
            col("n_hosts").alias("n_rows"),
            (strength * col("prior") + col("n_bad")).alias("bad"),
            (strength + col("n_labelled")).alias("total"),
        )
    return parents


def beta_lower_bound(bad: Column, good: Column, confidence: float) -> Column:
    """The share that a Beta(`bad`, `good`) variable exceeds with the given `confidence`, of one half or more.

    Its odds are a ratio of two gamma variables, whose cube roots are nearly normal (Paulson, "An Approximate
    Normalization of the Analysis of Variance Distribution", 1942). Unlike a symmetric margin around the mean, this
    follows the skew of a posterior from few labels.
    """
    z = NormalDist().inv_cdf(confidence)
    bad_variance, good_variance = (
        1 / (9 * greatest(pages, lit(_MIN_PSEUDO_COUNT))) for pages in (bad, good)
    )
    bad_mean = 1 - bad_variance
    good_mean = 1 - good_variance
    clearance = greatest(bad_mean * bad_mean - z * z * bad_variance, lit(0.0))
    spread = z * sqrt(good_variance * clearance + good_mean * good_mean * bad_variance)
    root = coalesce(try_divide(clearance, bad_mean * good_mean + spread), lit(0.0))
    return 1 - 1 / (1 + F.pow(root, 3) * good_variance / bad_variance)


def host_reputation(
    pages: DataFrame,
    outcomes: DataFrame,
    url: str = "url",
    bad: str = "bad",
    reputation: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Per `host` of the pages: their `n_rows`, the posterior mean `bad_share` and its lower bound `bad_share_low`.

    `outcomes` has a url and the boolean `bad` for each labelled page; rows where that is null are ignored.
    """
    seen = pages.select(url_host(url).alias("host"), lit(True).alias("is_page"))
    labelled = outcomes.select(
        url_host(url).alias("host"), col(bad).cast("boolean").alias("bad")
    )
    counted = (
        seen.unionByName(labelled, allowMissingColumns=True)
        .groupBy("host")
        .agg(
            F.count("is_page").alias("n_pages"),
            F.count("bad").alias("n_labelled"),
            count_if("bad").alias("n_bad"),
        )
    )
    with Workspace(pages.sparkSession, "host-reputation") as work:
        hosts = work.store(_with_host_levels(counted, reputation.public_suffixes))
        judged = skew_aware_join(
            hosts.filter("n_pages > 0"),
            _site_posteriors(hosts, work),
            _HOST_LEVELS,
            col("host"),
        )
        mean = col("bad") / col("total")
        low = beta_lower_bound(
            col("bad"), col("total") - col("bad"), reputation.confidence
        )
        return work.keep(
            judged.select(
                "host",
                col("n_pages").alias("n_rows"),
                mean.alias("bad_share"),
                low.alias("bad_share_low"),
            )
        )


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The `name` and `verdict` of the longest rule that fits; of equally long ones, the first given."""
    fitting = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return coalesce(*fitting, lit(None).cast("struct<name: string, verdict: string>"))


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    url: str = "url",
    bad: str = "bad",
    reputation: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Every row with its `host`, `path`, fitting `rule` or null, `verdict`, and the figures of `host_reputation`.

    A rule overrides the reputation; the rules are a short list, compiled into one expression. A url that is null
    or has no `://` has an empty host and path, and such urls share one reputation. Without labels only rules block.
    Repeated rows each count and each get a result. The results replace columns of their names.
    """
    hosts = host_reputation(pages, outcomes, url, bad, reputation)
    parsed = pages.select(
        struct("*").alias("doc"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    joined = skew_aware_join(parsed, hosts, ["host"], to_json("doc"))
    ruled = joined.withColumn(
        "rule", _longest_matching_rule(rules, col("host"), col("path"))
    )
    by_reputation = when(
        col("bad_share_low") > reputation.max_bad_share, BLOCK
    ).otherwise(ALLOW)
    results = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("rule.name"),
        "verdict": coalesce("rule.verdict", by_reputation),
        "bad_share": col("bad_share"),
        "bad_share_low": col("bad_share_low"),
    }
    return flatten_with_results(ruled, results)
