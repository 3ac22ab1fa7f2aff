"""Test per-source targets against a reference implementation and check dependent rounding guarantees."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from shoptally.llm import mixing, queries
from tests.compare import create_df, collect_rows
from tests.llm.corpora import with_clashing_columns

SOURCED_DOCUMENTS_SCHEMA = "doc_id BIGINT, source STRING, text STRING"
WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def compute_reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {source: i % 3 + 1 for i, source in enumerate(sources)}, {}
    while True:
        uncapped = [source for source in sources if source not in targets]
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source: 3.0 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= capped


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    sources = (
        ["hot"] * 900
        + ["a"] * 300
        + ["B"] * 200
        + [None] * 150
        + ["～"] * 90
        + ["😀"] * 40
        + [""] * 2
    )
    rows = [
        (doc_id, source, "w\xa0w\t " * rng.randint(1, 60))
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        (None, "a", None),
        (-1, "blank", " \r\n"),
        (-2, "hot", "w " * 20_000),
        *[(-3, "a", "x y")] * 2,
    ]


def test_each_source_is_within_half_a_document_of_target(spark, corpus):
    plan = queries.build_mix_plan(
        with_clashing_columns(create_df(spark, corpus, SOURCED_DOCUMENTS_SCHEMA))
    ).collect()
    sizes = Counter()
    for _, source, text in corpus:
        sizes[source] += len((text or "").encode().split())
    targets = compute_reference_targets(sizes)

    assert len(plan) == len(corpus) and {row.copies for row in plan} == {0, 1, 2, 3}
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_plan_depends_on_seed_but_not_row_order(spark, corpus):
    def collect_plan(rows, num_partitions, seed):
        sizes_df = mixing.compute_document_sizes(
            create_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA).repartition(num_partitions)
        )
        weights_df = create_df(
            spark,
            [("hot", 1.0), ("a", 0.5), ("a", 0.5), (None, 0.2), ("B", None)],
            WEIGHTS_SCHEMA,
        )
        return Counter(
            collect_rows(
                mixing.plan_mix(sizes_df, weights_df, seed=seed, fan_in=12).select(
                    "doc_id", "copies"
                )
            )
        )

    assert (
        collect_plan(corpus, 1, seed=0)
        == collect_plan(corpus[::-1], 7, seed=0)
        != collect_plan(corpus, 1, seed=1)
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    rows = [(i, "only", "w " * (1, 10, 100)[i % 3]) for i in range(9_000)]
    sizes_df = mixing.compute_document_sizes(
        create_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA)
    )
    plan_df = mixing.plan_mix(
        sizes_df,
        create_df(spark, [("only", 1.0)], WEIGHTS_SCHEMA),
        budget=1.3,
        fan_in=6,
    )
    for _, avg_copies, min_copies, max_copies in collect_rows(
        plan_df.groupBy("size").agg(avg("copies"), F.min("copies"), F.max("copies"))
    ):
        assert (min_copies, max_copies) == (1, 2) and avg_copies == pytest.approx(
            1.3, abs=0.03
        )


def test_mix_replicates_full_rows_according_to_plan(spark, corpus):
    docs_df = with_clashing_columns(create_df(spark, corpus, SOURCED_DOCUMENTS_SCHEMA))
    plan_df = queries.build_mix_plan(docs_df)
    planned_copies = Counter()
    for doc_id, copies in collect_rows(plan_df.select("doc_id", "copies")):
        planned_copies[doc_id] += copies
    mixed_df = mixing.apply_mix_plan(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns and mixed_df.subtract(docs_df).isEmpty()
    assert (
        Counter(doc_id for (doc_id,) in collect_rows(mixed_df.select("doc_id")))
        == planned_copies
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs_df = create_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA)
    plan_df = queries.build_mix_plan(docs_df)
    assert (
        plan_df.count() == len(rows)
        and mixing.apply_mix_plan(docs_df, plan_df).isEmpty()
    )
