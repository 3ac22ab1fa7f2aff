"""Tests for graph and market basket operators, checked against exact reference solutions."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from shoptally.catalog import with_shared_ctes
from shoptally.operators.baskets import find_item_pairs
from shoptally.operators.graphs import connected_components
from shoptally.plans.navigation import page_importance
from tests.compare import assert_same_rows, connect_duckdb, create_df, collect_rows

STEPS_SQL = """
    SELECT page, lead(page) OVER (PARTITION BY user_id, session_id ORDER BY event_time, record_id)
    FROM event_records
    WHERE event_type = 'page_view' AND page IS NOT NULL AND event_time IS NOT NULL
      AND user_id IS NOT NULL AND session_id IS NOT NULL
"""


@pytest.mark.parametrize("archive", ["odd", "medium"])
def test_page_importance_matches_exact_pagerank_within_tolerance(
    spark, archives, archive
):
    steps = (
        connect_duckdb(archives[archive]).sql(with_shared_ctes(STEPS_SQL)).fetchall()
    )
    page_index = {page: i for i, page in enumerate({page for page, _ in steps})}
    num_pages = len(page_index)
    transitions = np.zeros((num_pages, num_pages))
    for page, next_page in steps:
        if next_page is not None:
            transitions[page_index[next_page], page_index[page]] += 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    exact_scores = np.linalg.solve(
        np.eye(num_pages) - 0.85 * transitions / transitions.sum(axis=0),
        np.full(num_pages, 0.15 / num_pages),
    )

    scores = collect_rows(page_importance(spark, archives[archive]))
    assert_same_rows(
        scores, zip(page_index, exact_scores.tolist(), strict=True), tolerance=0.001
    )
    assert sum(score for _, score in scores) == pytest.approx(1)


def test_connected_components_of_chain_star_and_pair(spark):
    nodes = random.Random(3).sample(range(1000), 300)
    chain = nodes[:200]
    star = nodes[200:298]
    pair = nodes[298:]
    edges = [
        *itertools.pairwise(chain),
        *((leaf, star[0]) for leaf in star[1:]),
        pair,
        pair[::-1],
    ]

    components = {}
    for node, component in collect_rows(
        connected_components(create_df(spark, edges, "a INT, b INT"))
    ):
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, pair])
    )


def test_item_pairs_match_brute_force_counts(spark):
    rng = random.Random(4)
    sizes = [40, 31, 31, *rng.choices([1, 2, 3, 6], k=60)]
    baskets = [sorted(rng.sample(range(40), size)) for size in sizes]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    expected = [
        (a, b, n, n * len(sizes) / support[a] / support[b])
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]

    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    duplicated_df = create_df(spark, basket_items * 2, "basket INT, item INT")
    assert_same_rows(find_item_pairs(duplicated_df, chunk_items=7), expected)
