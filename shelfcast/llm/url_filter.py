"""Page filtering by explicit URL rules and empirical-Bayes host reputation.

Few hosts have enough labelled pages for a reliable estimate on their own, so the model is
hierarchical. A host's share of good pages has a beta prior centred on that of its registered
domain, a domain's on that of its public suffix, and a suffix's on that of the corpus. The strength
of each of the three priors is estimated from the variance between siblings, net of sampling noise.
A host is allowed if the lower credible bound of its posterior share meets the threshold.

Only built-in Spark functions are used.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.beta_quantile import with_beta_quantile
from shelfcast.operators.skew import salted_left_join
from shelfcast.sources.scratch import materialize

# Second-level labels used by country-code registries, as in co.uk or com.br.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")
# Prior strength as a pseudo-count of pages. The default applies when it cannot be estimated.
MIN_STRENGTH = 1.0
MAX_STRENGTH = 1000.0
DEFAULT_STRENGTH = 10.0

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_COUNT_COLUMNS = ("n_labelled", "n_good")
# Clamp shares away from 0 and 1, which rounding can reach when all of a host's labels agree.
_EPSILON = 1e-9


class UrlRule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on a host and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class ReputationPolicy:
    """Allows hosts with a good-page share of at least ``min_good_share`` at this ``confidence``."""

    min_good_share: float = 0.5
    confidence: float = 0.95
    # Additional public suffixes, such as hosting services whose subdomains have different owners.
    public_suffixes: tuple[str, ...] = ()

    def __post_init__(self):
        if not 0 < self.confidence < 1:
            raise ValueError("confidence must lie between 0 and 1")


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Only ASCII letters are lower-cased. Returns an empty string if there is no host.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if the URL has no host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def _with_domain_and_suffix(
    hosts: DataFrame, public_suffixes: Sequence[str]
) -> DataFrame:
    """Add ``domain`` and ``suffix``. An IP address is its own domain, with an empty suffix."""
    hostname = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    default_patterns = [rf"(?:{'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}", "[^.]*"]
    suffix_pattern = "|".join([*map(re.escape, public_suffixes), *default_patterns])
    is_ip_address = hostname.rlike(r"^(\[.*\]|[\d.]+)$")
    domain = F.regexp_extract(
        hostname, rf"(?:^|\.)((?:[^.]*\.)?(?:{suffix_pattern}))$", 1
    )
    return hosts.withColumns(
        {
            "domain": F.when(is_ip_address, hostname).otherwise(domain),
            "suffix": F.when(is_ip_address, "").otherwise(
                F.regexp_extract(domain, rf"(?:^|\.)({suffix_pattern})$", 1)
            ),
        }
    )


def estimate_prior_strength(children: DataFrame, parent: Column) -> float:
    """Estimate the strength of the parent prior for ``children``, as a pseudo-count of pages.

    Uses the beta-binomial method-of-moments estimate 1 / r - 1, where r is the intraclass
    correlation of labels within a child, from an ANOVA across the children of each parent.
    """
    n = F.col("n_labelled").cast("double")
    n_good = F.col("n_good").cast("double")
    parent_stats = (
        children.filter(n > 0)
        .groupBy(parent)
        .agg(
            F.count("*").alias("n_children"),
            F.sum(n).alias("n_labelled"),
            F.sum(n_good).alias("n_good"),
            F.sum(n_good * n_good / n).alias("explained"),
            F.sum(n * n).alias("squared_sizes"),
        )
    )
    ss_between, dof_between, ss_within, dof_within, effective_size = parent_stats.agg(
        F.sum(F.col("explained") - n_good * n_good / n),
        F.sum(F.col("n_children") - 1),
        F.sum(n_good - F.col("explained")),
        F.sum(n - F.col("n_children")),
        F.sum(n - F.col("squared_sizes") / n),
    ).first()
    if not dof_between or not dof_within:
        return DEFAULT_STRENGTH
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / effective_size
    return (
        min(max(var_within / var_between, MIN_STRENGTH), MAX_STRENGTH)
        if var_between > 0
        else MAX_STRENGTH
    )


def _with_posterior(nodes: DataFrame, prior_strength: float) -> DataFrame:
    """Add each node's posterior mean and variance, propagating the uncertainty of its prior."""
    weight = F.col("n_labelled") + prior_strength
    mean = (F.col("n_good") + prior_strength * F.col("prior_mean")) / weight
    propagated_variance = F.pow(prior_strength / weight, 2) * F.col("prior_variance")
    variance = (mean * (1 - mean) + weight * propagated_variance) / (weight + 1)
    return nodes.withColumns({"good_share": mean, "variance": variance})


def _shrink_to_parent(
    children: DataFrame, key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Compute the posteriors of one level, using the parent posteriors as priors."""
    priors = parents.select(
        parent_key,
        "n_children",
        F.col("good_share").alias("prior_mean"),
        F.col("variance").alias("prior_variance"),
    )
    joined = salted_left_join(
        children, materialize(priors), parent_key, "n_children", [key]
    )
    return _with_posterior(joined, estimate_prior_strength(children, F.col(parent_key)))


def _with_lower_bound(hosts: DataFrame, confidence: float) -> DataFrame:
    """Add the lower credible bound of a beta distribution moment-matched to each posterior."""
    mean = F.least(F.greatest("good_share", F.lit(_EPSILON)), F.lit(1 - _EPSILON))
    max_var = mean * (1 - mean)
    weight = F.greatest(
        max_var / F.greatest("variance", _EPSILON * max_var) - 1, F.lit(_EPSILON)
    )
    alpha, beta = mean * weight, (1 - mean) * weight
    return with_beta_quantile(hosts, "lower_bound", alpha, beta, 1 - confidence)


def _roll_up(children: DataFrame, *keys: str) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    return materialize(
        children.groupBy(*keys).agg(*sums, F.count("*").alias("n_children"))
    )


def compute_host_reputation(
    pages: DataFrame,
    labelled_urls: DataFrame,
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Score every host in ``pages`` (``url``) or ``labelled_urls`` (``url``, boolean ``is_good``).

    Returns ``host``, ``domain``, ``suffix``, ``n_pages``, ``n_labelled``, the posterior mean
    ``good_share`` and its ``lower_bound`` at the policy's confidence. A host without
    labels inherits the reputation of its nearest labelled ancestor.
    """
    host = url_host(F.col("url")).alias("host")
    host_labels = (
        labelled_urls.select("url", "is_good").distinct().select(host, "is_good")
    )
    page_hosts = pages.select(host, F.lit(True).alias("is_page"))
    counts = (
        page_hosts.unionByName(host_labels, allowMissingColumns=True)
        .groupBy("host")
        .agg(
            F.count("is_page").alias("n_pages"),
            F.count("is_good").alias("n_labelled"),
            F.count_if("is_good").alias("n_good"),
        )
    )
    hosts = materialize(_with_domain_and_suffix(counts, policy.public_suffixes))
    domains = _roll_up(hosts, "domain", "suffix")
    suffixes = _roll_up(domains, "suffix")

    # The corpus level uses a uniform prior.
    n_labelled, n_good = (
        n or 0 for n in suffixes.agg(*map(F.sum, _COUNT_COLUMNS)).first()
    )
    mean = (n_good + 1) / (n_labelled + 2)
    variance = mean * (1 - mean) / (n_labelled + 3)
    priors = suffixes.withColumns(
        {"prior_mean": F.lit(mean), "prior_variance": F.lit(variance)}
    )
    suffix_posteriors = _with_posterior(
        priors, estimate_prior_strength(suffixes, F.lit("corpus"))
    )
    domain_posteriors = _shrink_to_parent(
        domains, "domain", suffix_posteriors, "suffix"
    )
    host_posteriors = _shrink_to_parent(hosts, "host", domain_posteriors, "domain")
    return _with_lower_bound(host_posteriors, policy.confidence).select(
        "host", "domain", "suffix", "n_pages", "n_labelled", "good_share", "lower_bound"
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule. Block rules win ties."""
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda r: (len(r.host + r.path), r.verdict), reverse=True
        )
    ]
    return F.coalesce(*matches, F.lit(None).cast("array<string>"))


def classify_urls(
    pages: DataFrame,
    labelled_urls: DataFrame,
    rules: Sequence[UrlRule] = (),
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to host reputation.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's ``domain``,
    ``good_share`` and ``lower_bound``.

    Every page produces one row, even with a null or duplicate id. A URL that is null or lacks
    ``://`` has an empty host and path, and is blocked. Null labels are ignored and duplicate
    labels count once. If there are no labels at all, pages are allowed only by explicit rules.
    Extra columns are ignored. The result is empty if ``pages`` is empty.
    """
    hosts = materialize(
        compute_host_reputation(pages, labelled_urls, policy).drop(
            "suffix", "n_labelled"
        )
    )
    url = F.col("url")
    parsed = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    scored_pages = salted_left_join(
        parsed, hosts, "host", "n_pages", ["page_id", "path"]
    )
    is_reputable = (F.col("lower_bound") >= policy.min_good_share) & (
        F.col("host") != ""
    )
    reputation_verdict = F.when(is_reputable, "allow").otherwise("block")
    return scored_pages.withColumn("rule", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        F.col("rule")[0].alias("rule"),
        F.coalesce(F.col("rule")[1], reputation_verdict).alias("verdict"),
        "domain",
        "good_share",
        "lower_bound",
    )
