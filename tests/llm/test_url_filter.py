"""Tests for URL rules and host reputation. All hosts are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.url_filter import (
    DEFAULT_STRENGTH,
    ReputationPolicy,
    compute_host_reputation,
    classify_urls,
    estimate_prior_strength,
)
from shelfcast.operators import skew
from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, make_df

pytestmark = pytest.mark.usefixtures("side_by_side")


def pages(spark, urls):
    return make_df(spark, "page_id long, url string", enumerate(urls))


def make_labelled_urls(spark, label_counts: dict[str, tuple[int, int]]):
    rows = [
        (f"http://{host}/{n}", n < n_good)
        for host, (n_good, n_bad) in label_counts.items()
        for n in range(n_good + n_bad)
    ]
    return make_df(spark, "url string, is_good boolean", rows)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.COM/en/X?q=/": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/#": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://net/fr/a://b.com/": ("net", "/fr/a://b.com/", "net/fr/", "block"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://Ü.example.net:80/es/\n": ("Ü.example.net:80", "/es/\n", None, "allow"),
        "example.com/en/": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    trusted_df = make_labelled_urls(spark, {"a.test": (200, 0)})
    classified_df = classify_urls(pages(spark, cases), trusted_df, queries.URL_RULES)
    result = collect_by_id(classified_df, "page_id")
    assert [result[n][1:5] for n in range(len(cases))] == list(cases.values())
    assert not any(
        keyword in get_physical_plan(classified_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_extracts_registered_domain_and_public_suffix(spark):
    expected = {
        "a.b.example.com": ("example.com", "com"),
        "user@shop.example.co.uk.:8080": ("example.co.uk", "co.uk"),
        "x.me.pages.test": ("me.pages.test", "pages.test"),
        "localhost": ("localhost", "localhost"),
        "192.0.2.1:80": ("192.0.2.1", ""),
    }
    pages_df = pages(spark, [f"http://{host}/" for host in expected])
    policy = ReputationPolicy(public_suffixes=("pages.test",))
    hosts = compute_host_reputation(
        pages_df, make_labelled_urls(spark, {}), policy
    ).collect()
    assert {row.host: (row.domain, row.suffix) for row in hosts} == expected


def test_host_reputation_shrinks_toward_domain_and_suffix_priors(spark):
    (host,) = compute_host_reputation(
        pages(spark, []), make_labelled_urls(spark, {"a.b.test": (3, 1)})
    ).collect()
    mean = 4 / 6
    variance = 4 / 6 * 2 / 6 / 7
    weight = 4 + DEFAULT_STRENGTH
    for _ in ("suffix", "domain", "host"):
        mean = (3 + DEFAULT_STRENGTH * mean) / weight
        propagated_variance = (DEFAULT_STRENGTH / weight) ** 2 * variance
        variance = (mean * (1 - mean) - propagated_variance) / (
            weight + 1
        ) + propagated_variance
    assert host.good_share == pytest.approx(mean)
    concentration = mean * (1 - mean) / variance - 1
    grid = (np.arange(1_000_000) + 0.5) / 1_000_000
    density = grid ** (mean * concentration - 1) * (1 - grid) ** (
        (1 - mean) * concentration - 1
    )
    lower_tail_prob = density[grid < host.lower_bound].sum() / density.sum()
    assert lower_tail_prob == pytest.approx(0.05, abs=1e-4)


def test_unanimous_labels_give_lower_bound_near_zero_or_one(spark):
    for counts, expected in [((50_000, 0), 1), ((0, 50_000), 0)]:
        (host,) = compute_host_reputation(
            pages(spark, []), make_labelled_urls(spark, {"a.test": counts})
        ).collect()
        assert host.lower_bound == pytest.approx(expected, abs=1e-3)


def test_recovers_beta_prior_strength(spark):
    rng = np.random.default_rng(0)
    sample_sizes = rng.integers(1, 60, 6000)
    means = np.resize([0.2, 0.8], 6000)
    good_counts = rng.binomial(sample_sizes, rng.beta(20 * means, 20 * (1 - means)))
    rows = zip(means.tolist(), sample_sizes.tolist(), good_counts.tolist())
    child_counts_df = make_df(
        spark, "parent double, n_labelled long, n_good long", rows
    )
    assert estimate_prior_strength(child_counts_df, F.col("parent")) == pytest.approx(
        20, rel=0.1
    )


def test_domain_prior_dominates_unless_host_has_enough_labels(spark):
    label_counts = {f"h{n}.good.test": (19, 1) for n in range(30)}
    label_counts |= {f"h{n}.bad.test": (1, 19) for n in range(30)}
    label_counts |= {"lucky.bad.test": (1, 0), "hacked.good.test": (0, 30)}
    expected = {
        "h0.good.test": "allow",
        "new.good.test": "allow",
        "hacked.good.test": "block",
        "new.bad.test": "block",
        "lucky.bad.test": "block",
    }
    pages_df = pages(spark, [f"http://{host}/" for host in expected])
    classified_df = classify_urls(pages_df, make_labelled_urls(spark, label_counts))
    assert {row.host: row.verdict for row in classified_df.collect()} == expected


def test_salting_skewed_host_preserves_results(spark, monkeypatch):
    pages_df = pages(
        spark, [f"http://h{n % 3 and n}.example.test/{n}" for n in range(90)]
    )
    labelled_df = make_labelled_urls(
        spark, {"h0.example.test": (20, 2), "h1.example.test": (1, 5)}
    )
    unsalted = classify_urls(pages_df, labelled_df).toArrow()
    monkeypatch.setattr(skew, "ROWS_PER_PART", 7)
    assert_same_rows(classify_urls(pages_df, labelled_df), unsalted)


def test_handles_duplicates_nulls_long_urls_and_conflicting_columns(spark):
    urls = [
        (1, "http://a.test/"),
        (1, "http://a.test/"),
        (None, ""),
        (2, "x://" + "a." * 50_000),
    ]
    labels = [("http://a.test/", True)] * 9 + [("http://a.test/2", None), (None, False)]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, url string", urls)
    )
    labelled_df = with_conflicting_columns(
        make_df(spark, "url string, is_good boolean", labels)
    )
    assert len(classify_urls(pages_df, labelled_df).collect()) == 4
    assert (
        collect_by_id(compute_host_reputation(pages_df, labelled_df), "host")[
            "a.test"
        ].n_labelled
        == 1
    )


def test_handles_empty_pages_and_labels(spark):
    empty_labels_df = make_labelled_urls(spark, {})
    assert classify_urls(pages(spark, []), empty_labels_df).isEmpty()
    assert (
        classify_urls(pages(spark, ["http://a.test/"]), empty_labels_df).first().verdict
        == "block"
    )


def test_url_verdicts_query_classifies_every_sample_page(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    verdicts = collect_by_id(
        queries.url_verdicts(spark, sample_dir), "page_id"
    ).values()
    assert len(verdicts) == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    for row in verdicts:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "allow" if row.lower_bound >= 0.5 else "block"
        )
