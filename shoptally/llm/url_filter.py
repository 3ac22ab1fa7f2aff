"""Allow or block pages by URL, applying explicit rules first and falling back to host reputation.

Reputation is an empirical Bayes estimate of a host's bad page rate. Each suffix, registered domain
and host has a beta prior centered on its parent's leave-one-out rate. Prior strength is estimated
per level from the variance between siblings. Hosts with few labels therefore shrink toward their
domain's rate, while those with many stay close to their own. Uses only built-in Spark expressions.
"""

import re
from collections.abc import Sequence
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    translate,
    try_divide,
    when,
)

from shoptally.operators.joins import adaptive_join, broadcast_or_salted_join
from shoptally.storage import Folder, materialize, scratch_folder

# Common two-label public suffixes. For all other hosts, the suffix is the last label.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "com.au",
    "com.br",
    "com.cn",
    "github.io",
    "org.uk",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LEVELS = ("suffix", "domain", "host")
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2, 1_000


class Rule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the text from the first `://` up to `/`, `?` or `#`, with A-Z lowercased. Empty if there is no `://`."""
    return translate(
        regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to `?` or `#`. Empty if there is no `://`."""
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2)


def compute_host_reputation(
    pages_df: DataFrame,
    outcomes_df: DataFrame,
    credible_level: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Materialize one reputation row per host in `pages_df` (`url`) or `outcomes_df` (`url`, boolean `bad`).

    Rows contain `host`, `domain`, `suffix`, the `labelled` and `bad` page counts, the posterior mean
    `bad_rate`, and `bad_rate_bound`, which the true rate exceeds with probability `credible_level`.
    Duplicate outcomes are counted and nulls are ignored. With no outcomes, all hosts get the uniform prior.
    """
    counts_df = (
        outcomes_df.select(extract_host(outcomes_df["url"]).alias("host"), "bad")
        .union(pages_df.select(extract_host(pages_df["url"]), lit(None)))
        .groupBy("host")
        .agg(F.count("bad").alias("labelled"), count_if("bad").alias("bad"))
    )
    with scratch_folder(pages_df.sparkSession, "reputation") as scratch:
        hosts_df = materialize(counts_df.withColumns(_ancestors(suffixes)), scratch)
        labelled_count, bad_count = (
            total or 0
            for total in hosts_df.agg(F.sum("labelled"), F.sum("bad")).first()
        )
        posterior_df = None
        for depth in range(1, len(_LEVELS) + 1):
            level_df = hosts_df.groupBy(*_LEVELS[:depth]).agg(
                F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
            )
            if posterior_df is None:
                level_df = level_df.withColumns(
                    {
                        "alpha": lit(bad_count + 1.0),
                        "beta": lit(labelled_count - bad_count + 1.0),
                    }
                )
            else:
                level_df = adaptive_join(
                    level_df, posterior_df.drop("labelled", "bad"), _LEVELS[: depth - 1]
                )
            posterior_df = _apply_shrinkage(level_df, scratch)
        rate_exprs = {
            "bad_rate": expr("alpha / (alpha + beta)"),
            "bad_rate_bound": _lower_bound(credible_level),
        }
        return materialize(posterior_df.withColumns(rate_exprs))


def classify_urls(
    pages_df: DataFrame,
    reputation_df: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `bad_rate` and `bad_rate_bound` for each page.

    The longest matching rule applies, with ties going to the first listed. If no rule matches, a page is
    blocked when the lower bound of its host's bad rate exceeds `max_bad_rate`. Null and malformed URLs get
    an empty host. Each input row produces one output row regardless of its id; other columns are ignored.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    decision = coalesce(*rule_matches, array(lit(None), reputation_verdict))

    urls_df = pages_df.select(
        "page_id",
        extract_host(pages_df["url"]).alias("host"),
        extract_path(pages_df["url"]).alias("path"),
    )
    rate_cols = ("bad_rate", "bad_rate_bound")
    scored_df = broadcast_or_salted_join(
        urls_df, reputation_df.select("host", *rate_cols), ["host"], ["page_id"], "left"
    )
    return scored_df.select(
        *urls_df.columns,
        decision[0].alias("rule"),
        decision[1].alias("verdict"),
        *rate_cols,
    )


def _ancestors(suffixes: Sequence[str]) -> dict[str, Column]:
    """Derive the suffix and registered domain of `host`. An IP address is its own domain, with an empty suffix."""
    hostname = regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    is_ip_address = hostname.rlike(r"^[\d.]+$|^\[")
    has_compound_suffix = hostname.rlike(
        rf"(^|\.)({'|'.join(map(re.escape, suffixes))})$"
    )

    def extract_last_labels(count: int) -> Column:
        simple, compound = (
            substring_index(hostname, ".", -num_labels)
            for num_labels in (count, count + 1)
        )
        return when(has_compound_suffix, compound).otherwise(simple)

    return {
        "suffix": when(is_ip_address, "").otherwise(extract_last_labels(1)),
        "domain": when(is_ip_address, hostname).otherwise(extract_last_labels(2)),
    }


def _apply_shrinkage(children_df: DataFrame, scratch: Folder) -> DataFrame:
    """Replace the parent's posterior (`alpha`, `beta`) on each child row with the child's posterior.

    The prior mean excludes the child's own pages to avoid double counting. The prior variance combines the
    uncertainty of that mean with the dispersion between siblings, a method-of-moments estimate per level.
    """
    children_df = materialize(children_df, scratch)
    n, bad_count = col("labelled"), col("bad")
    leave_one_out_count = col("alpha") + col("beta") - n
    prior_mean = (col("alpha") - bad_count) / leave_one_out_count
    uncertainty = 1 / (leave_one_out_count + 1)
    variance = prior_mean * (1 - prior_mean)
    excess_variance = F.sum(
        F.pow(bad_count - n * prior_mean, 2) / n
        - variance * (1 + (n - 1) * uncertainty)
    )
    dispersion = (
        children_df.filter(n > 1)
        .agg(try_divide(excess_variance, F.sum(variance * (n - 1) * (1 - uncertainty))))
        .first()[0]
    )
    # Round for determinism, since floating-point sums depend on row order.
    dispersion = min(
        max(round(dispersion or 0, 9), 1 / (_STRONGEST_PRIOR + 1)),
        1 / (_WEAKEST_PRIOR + 1),
    )
    prior_strength = 1 / (dispersion + (1 - dispersion) * uncertainty) - 1
    return children_df.withColumns(
        {
            "alpha": bad_count + prior_strength * prior_mean,
            "beta": n - bad_count + prior_strength * (1 - prior_mean),
        }
    )


def _lower_bound(credible_level: float) -> Column:
    """Approximate a lower quantile of Beta(alpha, beta) via the Wilson-Hilferty transform of its two gamma variables."""
    z = NormalDist().inv_cdf(credible_level)
    alpha = col("alpha")
    beta = greatest("beta", lit(0.5))
    var_a = try_divide(lit(1 / 9), alpha)
    var_b = 1 / (9 * beta)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    constant_term = mean_a**2 - z * z * var_a
    odds = (
        alpha
        / beta
        * (
            constant_term
            / (mean_a * mean_b + z * sqrt(constant_term * var_b + mean_b**2 * var_a))
        )
        ** 3
    )
    return when((mean_a > 0) & (constant_term > 0), odds / (1 + odds)).otherwise(0.0)
