"""Tests for URL rules and for host reputation on synthetic hosts with known bad-page rates."""

import numpy as np
import pytest

from shoptally.llm import queries
from shoptally.llm.url_filter import compute_host_reputation, classify_urls
from tests.compare import assert_same_rows, create_df, collect_rows
from tests.llm.corpora import with_clashing_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING"
OUTCOMES_SCHEMA = "url STRING, bad BOOLEAN"


def build_host_reputation(spark, host_counts):
    """Return pages and reputation DataFrames from (labelled, bad) page counts per host."""
    outcomes = [
        (f"http://{host}/", i < bad)
        for host, (labelled, bad) in host_counts.items()
        for i in range(labelled)
    ]
    pages_df = create_df(
        spark,
        [(i, f"http://{host}/") for i, host in enumerate(host_counts)],
        PAGES_SCHEMA,
    )
    return pages_df, compute_host_reputation(
        pages_df, create_df(spark, [*outcomes, (None, None)], OUTCOMES_SCHEMA)
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.NET/en/1?a=/b#c": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "x\n://É.example.com/de/\n://b": (
            "É.example.com",
            "/de/\n://b",
            "example.com/de/",
            "block",
        ),
        "://a.org/fr/": ("a.org", "/fr/", "org/fr/", "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://"
        + "a." * 50_000
        + "net/": ("a." * 50_000 + "net", "/", "net/", "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_clashing_columns(
        create_df(spark, [(None, url) for url in cases] * 2, PAGES_SCHEMA)
    )
    classified_df = classify_urls(
        pages_df,
        compute_host_reputation(pages_df, create_df(spark, [], OUTCOMES_SCHEMA)),
        queries.URL_RULES,
    )
    assert_same_rows(
        classified_df.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )


def test_domain_prior_dominates_until_host_has_enough_labels(spark):
    host_counts = {
        f"h{i}.site{site}.co.uk": (30, (i + site) % 7)
        for site in range(60)
        for i in range(5)
    }
    host_counts |= {f"h{i}.junk.co.uk": (30, 26 + i % 3) for i in range(20)}
    cases = {
        "new.junk.co.uk:8080": ((0, 0), "block"),
        "honest.junk.co.uk": ((60, 1), "allow"),
        "unlucky.site1.co.uk": ((1, 1), "allow"),
        "hacked.site2.co.uk": ((80, 76), "block"),
        "new.site3.co.uk": ((0, 0), "allow"),
        "10.0.0.1": ((0, 0), "allow"),
    }
    classified_df = classify_urls(
        *build_host_reputation(
            spark, host_counts | {host: counts for host, (counts, _) in cases.items()}
        )
    )
    actual = dict(collect_rows(classified_df.select("host", "verdict")))
    assert {host: actual[host] for host in cases} == {
        host: verdict for host, (_, verdict) in cases.items()
    }


def test_shrinkage_beats_raw_rates_and_bound_matches_posterior_quantile(spark):
    rng, true_rate_by_host = np.random.default_rng(0), {}
    for site, mean in enumerate(rng.beta(2, 5, 40)):
        true_rate_by_host |= {
            f"h{i}.site{site}.org": rate
            for i, rate in enumerate(rng.beta(30 * mean, 30 * (1 - mean), 8))
        }
    _, reputation_df = build_host_reputation(
        spark,
        {
            host: (6, int(rng.binomial(6, rate)))
            for host, rate in true_rate_by_host.items()
        },
    )
    hosts = reputation_df.where("host != ''").toArrow().to_pandas()
    true_rates = hosts.host.map(true_rate_by_host)

    assert ((hosts.bad_rate - true_rates) ** 2).mean() < 0.4 * (
        (hosts.bad / hosts.labelled - true_rates) ** 2
    ).mean()
    assert 0.88 < (hosts.bad_rate_bound <= true_rates).mean() < 0.995
    sampled_quantiles = np.quantile(
        rng.beta(hosts.alpha, hosts.beta, (20_000, len(hosts))), 0.05, axis=0
    )
    assert hosts.bad_rate_bound.to_numpy() == pytest.approx(sampled_quantiles, abs=0.01)


def test_empty_input_returns_no_verdicts(spark):
    pages_df = create_df(spark, [], PAGES_SCHEMA)
    assert (
        collect_rows(
            classify_urls(
                pages_df,
                compute_host_reputation(
                    pages_df, create_df(spark, [], OUTCOMES_SCHEMA)
                ),
            )
        )
        == []
    )


def test_classifies_sample_from_labels_without_python_udfs(spark, archives, capsys):
    classified_df = queries.url_verdicts(spark, archives["medium"])
    classified_df.explain()
    assert not any(
        keyword in capsys.readouterr().out for keyword in ("Python", "Arrow", "Pandas")
    )
    assert (
        classified_df.count()
        == queries.table(spark, archives["medium"], "pages").count()
    )
    assert classified_df.where("bad_rate NOT BETWEEN 0.05 AND 0.49").isEmpty()
