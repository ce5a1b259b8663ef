"""Test URL parsing, rule matching and host reputation. All URLs are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from loanweave.llm.reports import URL_RULES, url_verdicts
from loanweave.llm.url_filter import beta_lower_bound, host_reputation, classify_urls
from loanweave.sources.tables import create_local_table
from tests.llm.samples import with_conflicting_columns
from tests.support import collect_by_key, get_physical_plan, rows

# Each case is a URL followed by its expected host, path, rule and verdict.
CASES = [
    (None, "", "", None, "allow"),
    ("example.net/en/", "", "", None, "allow"),
    (
        "HTTP://A.Example.NET/en/X?q=/1#b",
        "a.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://net/", "net", "/", "net/", "block"),
    (
        "http://example.com/de/a\nb",
        "example.com",
        "/de/a\nb",
        "example.com/de/",
        "block",
    ),
    ("http://example.com?u=http://x.net/de/", "example.com", "", None, "allow"),
    ("://É.org/fr/#", "É.org", "/fr/", "org/fr/", "allow"),
    ("http://x.net/" + "a" * 100_000, "x.net", "/" + "a" * 100_000, "net/", "block"),
]


def make_labelled_urls_df(spark, counts):
    labelled = [
        (f"http://{host}/{n}", n < n_bad)
        for host, (n_bad, total) in counts.items()
        for n in range(total)
    ]
    return create_local_table(spark, labelled, "url string, bad boolean")


def test_longest_matching_rule_takes_precedence(spark):
    expected_df = create_local_table(
        spark,
        CASES * 2,
        "url string, host string, path string, rule string, verdict string",
    )
    pages_df = with_conflicting_columns(expected_df.select("url"), "HOST", "rule")
    classified_df = classify_urls(pages_df, make_labelled_urls_df(spark, {}), URL_RULES)
    assert rows(classified_df, *expected_df.columns) == rows(expected_df)
    assert set(rows(classified_df, "n_rows", "doc")) == {("own n_rows", "own doc")}


def test_hosts_with_few_labels_shrink_towards_domain_prior(spark, either_plan):
    counts = {f"{sub}.site{n}.co.uk": (n % 3, 20) for n in range(8) for sub in "ab"}
    counts |= {f"{sub}.spam.co.uk": (19, 20) for sub in "abcd"}
    counts |= {
        "honest.spam.co.uk": (0, 20),
        "unlucky.site1.co.uk": (1, 1),
        "hacked.site2.co.uk": (30, 30),
    }
    expected = {
        "a.site0.co.uk": "allow",
        "unlucky.site1.co.uk": "allow",
        "hacked.site2.co.uk": "block",
        "user@a.spam.co.uk.:8080": "block",
        "honest.spam.co.uk": "allow",
        "unknown.co.uk": "allow",
        "10.0.0.1": "allow",
    }
    pages_df = create_local_table(
        spark,
        zip(f"http://{host}/" for host in [*expected, "new.spam.co.uk"]),
        "url string",
    )
    by_host = collect_by_key(
        classify_urls(pages_df, make_labelled_urls_df(spark, counts)), "host"
    )
    assert {host: by_host[host].verdict for host in expected} == expected
    assert (
        by_host["new.spam.co.uk"].bad_share
        > 0.7
        > 0.4
        > by_host["unknown.co.uk"].bad_share
    )


def test_prior_strength_is_estimated_from_between_host_variance(spark):
    rng = random.Random(4)
    bad_rates = [rng.betavariate(3, 7) for _ in range(600)]
    counts = {
        f"h{n}.one.org": (sum(rng.random() < rate for _ in range(30)), 30)
        for n, rate in enumerate(bad_rates)
    }
    labelled_df = make_labelled_urls_df(spark, counts | {"probe.one.org": (10, 10)})
    posterior = collect_by_key(host_reputation(labelled_df, labelled_df), "host")[
        "probe.one.org"
    ]
    assert posterior.bad_share == pytest.approx((3 + 10) / (10 + 10), abs=0.03)


@pytest.mark.parametrize("confidence", [0.5, 0.9, 0.95])
def test_beta_lower_bound_matches_posterior_quantile_even_with_few_labels(
    spark, confidence
):
    shapes = list(product((1.0, 1.5, 4.0, 30.0, 5000.0), repeat=2)) + [
        (0.0, 2.0),
        (0.01, 2.0),
        (0.5, 9.0),
        (9.0, 0.5),
    ]
    posteriors_df = create_local_table(spark, shapes, "bad double, good double")
    bounds_df = posteriors_df.withColumn(
        "low", beta_lower_bound(posteriors_df.bad, posteriors_df.good, confidence)
    )
    for bad, good, lower_bound in bounds_df.collect():
        samples = np.random.default_rng(1).beta(max(bad, 1e-9), good, 100_000)
        assert lower_bound == pytest.approx(
            np.quantile(samples, 1 - confidence), abs=0.01
        )


def test_url_filter_avoids_python_udfs_and_handles_empty_input(spark, tiny_dir):
    verdicts_df = url_verdicts(spark, tiny_dir)
    assert verdicts_df.count() == 50
    assert verdicts_df.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert not [
        node
        for node in ("Python", "Pandas", "Arrow")
        if node in get_physical_plan(verdicts_df)
    ]
    assert (
        classify_urls(
            make_labelled_urls_df(spark, {}), make_labelled_urls_df(spark, {})
        ).count()
        == 0
    )
