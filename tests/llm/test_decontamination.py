"""Test benchmark leak detection against a brute-force reference that fingerprints and compares every window."""

import random
from collections import Counter

import numpy as np
import pytest

from shoptally.llm import queries, words
from shoptally.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    build_leak_report,
)
from tests.compare import assert_same_rows, create_df, collect_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_words,
    extract_shingles,
    text,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def weighted_shingles(content):
    hashes = words.build_shingles(words.words([content]), 3).hashes.tolist()
    return list(
        zip(
            hashes,
            (len("".join(shingle)) for shingle in extract_shingles(content, 3)),
            strict=True,
        )
    )


def build_shingle_bag(shingles):
    bag = Counter()
    for shingle, weight in shingles:
        bag[shingle] += weight
    return bag


def simhash(bag):
    votes = [
        sum(weight * (shingle >> bit & 1) for shingle, weight in bag.items())
        for bit in range(64)
    ]
    return 2 * np.array(votes) > bag.total()


def find_best_window(content, item, config):
    doc_shingles = weighted_shingles(content)
    item_shingles = weighted_shingles(item)
    item_bag = build_shingle_bag(item_shingles)
    best_similarity = 0.0
    for start in range(max(1, len(doc_shingles) - len(item_shingles) + 1)):
        window_bag = build_shingle_bag(doc_shingles[start : start + len(item_shingles)])
        similarity = (window_bag & item_bag).total() / (window_bag | item_bag).total()
        if (
            similarity >= config.similarity
            and (simhash(window_bag) != simhash(item_bag)).sum() <= config.radius
        ):
            best_similarity = max(best_similarity, similarity)
    return best_similarity


@pytest.mark.parametrize(
    ("matching", "part_chars"), [(MatchConfig(), 10**6), (MatchConfig(radius=11), 700)]
)
def test_leaks_match_brute_force(spark, matching, part_chars):
    items = [
        generate_words(f"item{i}", length)
        for i, length in enumerate([8, 14, 14, 25, 40, 57])
    ]
    texts = [
        " ".join(
            generate_words(seed, seed % 5 * 9)
            + apply_random_edits(items[seed % 6], seed, seed % 7)
            + generate_words(-seed, seed % 3 * 20)
        )
        for seed in range(90)
    ]
    items = [" ".join(item) for item in items]
    expected = [
        (doc_id, item_id, similarity)
        for doc_id, content in enumerate(texts)
        for item_id, item in enumerate(items)
        if (similarity := find_best_window(content, item, matching))
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        create_df(spark, enumerate(items), ITEMS_SCHEMA),
        matching,
        part_chars,
    )
    assert 20 < len(expected) < len(texts)
    assert_same_rows(leaks_df.select("doc_id", "item_id", "similarity"), expected)


def test_repeated_shingles_use_multiset_intersection(spark):
    rng = random.Random(0)
    items, texts = (
        [
            " ".join(rng.choices(["a", "bbb"], k=rng.randint(3, max_length)))
            for _ in range(count)
        ]
        for count, max_length in ((8, 20), (25, 50))
    )
    expected = [
        (doc_id, item_id, similarity)
        for doc_id, content in enumerate(texts)
        for item_id, item in enumerate(items)
        if (similarity := find_best_window(content, item, MatchConfig()))
    ]
    leaks_df = find_leaks(
        documents(spark, texts), create_df(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert len({similarity for *_, similarity in expected}) > 20
    assert_same_rows(leaks_df.select("doc_id", "item_id", "similarity"), expected)


def test_finds_long_item_at_correct_offsets(spark):
    prefix, item, suffix = (text(seed, 20_000) for seed in range(3))
    leaks_df = find_leaks(
        documents(spark, [f"{prefix} {item} {suffix}"]),
        create_df(spark, [(1, item)], ITEMS_SCHEMA),
    )
    assert collect_rows(leaks_df.select("similarity", "start", "end")) == [
        (1.0, len(prefix) + 1, len(prefix) + 1 + len(item))
    ]


def test_finds_all_verbatim_leaks_in_sample_with_few_extra_matches(spark, archives):
    items = [
        item
        for _, item in collect_rows(
            queries.table(spark, archives["medium"], "benchmark")
        )
    ]
    texts = collect_rows(
        queries.table(spark, archives["medium"], "documents").select("doc_id", "text")
    )
    verbatim_ids = {
        doc_id for doc_id, content in texts if any(item in content for item in items)
    }
    report = collect_rows(queries.benchmark_leaks(spark, archives["medium"]))
    flagged_ids = {row[0] for row in report if row[1]}
    assert (
        len(report) == len(texts)
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )


def test_handles_edge_case_documents_and_items(spark):
    item = text("item", 20)
    reformatted_item = "😀 " + item.upper().replace(" ", ",\n")
    long_text = text("long", 80_000)
    rows = [
        (0, None),
        (1, ""),
        (2, reformatted_item),
        (2, reformatted_item),
        (2, "clean"),
        (None, item),
        (5, f"{long_text} {item}"),
    ]
    rows += [(6, "Yes."), (7, "yes and no")]
    docs_df = with_clashing_columns(documents(spark, rows))
    items_df = create_df(
        spark, [(1, item), (1, item), (2, None), (3, "?"), (None, "yes")], ITEMS_SCHEMA
    )
    leaks_df = find_leaks(docs_df, items_df)

    no_leak_values = (False, 0, 0.0, None, None, None)
    assert_same_rows(
        build_leak_report(docs_df, leaks_df),
        [
            *((doc_id, *no_leak_values) for doc_id in (0, 1, 2, 7)),
            *[(2, True, 1, 1.0, 1, 2, len(reformatted_item))] * 2,
            (None, True, 1, 1.0, 1, 0, len(item)),
            (5, True, 1, 1.0, 1, len(long_text) + 1, len(long_text) + 1 + len(item)),
            (6, True, 1, 1.0, None, 0, 3),
        ],
    )
    clean_df = drop_contaminated(docs_df, leaks_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("text"), zip([None, "", "clean", "yes and no"]))


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "a b c d")]), (["a b c d"], [])]
)
def test_empty_input_has_no_leaks(spark, texts, items):
    docs_df = documents(spark, texts)
    assert drop_contaminated(
        docs_df, find_leaks(docs_df, create_df(spark, items, ITEMS_SCHEMA))
    ).count() == len(texts)
