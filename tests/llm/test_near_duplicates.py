"""Test near-duplicate classes against brute-force pairwise alignment."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from shoptally.llm import near_duplicates, order_minhash
from shoptally.llm.near_duplicates import (
    SimilarityConfig,
    find_duplicate_classes,
    deduplicate_by_class,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_words,
    extract_shingles,
    text,
    with_clashing_columns,
)


def similarity(left, right):
    """Return the longest common subsequence length divided by the alignment length, using the full DP table."""
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for i, right_item in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_item == right_item
                else max(prev_row[i + 1], row[i])
            )
    return row[-1] / (len(left) + len(right) - row[-1])


def brute_force_classes(texts):
    sequences, class_ids = [extract_shingles(content, 5) for content in texts], list(
        range(len(texts))
    )
    bags = [Counter(sequence) for sequence in sequences]
    for a, b in itertools.combinations(range(len(texts)), 2):
        is_candidate = class_ids[a] != class_ids[b] and (
            bags[a] & bags[b]
        ).total() >= 0.8 * len(sequences[a])
        if is_candidate and similarity(sequences[a], sequences[b]) >= 0.8:
            merged_ids = class_ids[a], class_ids[b]
            class_ids = [
                min(merged_ids) if class_id in merged_ids else class_id
                for class_id in class_ids
            ]
    return class_ids


@pytest.mark.parametrize("seed", range(40))
def test_banded_alignment_matches_full_alignment(seed):
    rng = random.Random(seed)
    left = rng.choices(range(rng.choice([2, 10, 10_000])), k=rng.randint(1, 450))
    offset = rng.randrange(len(left) // 4 + 1)
    right = [
        value for value in left[offset:] + left[:offset] if rng.random() > seed / 200
    ] or [-1]
    exact_similarity = similarity(left, right)
    assert order_minhash.are_similar(np.array(left), np.array(right), exact_similarity)
    assert not order_minhash.are_similar(
        np.array(right), np.array(left), exact_similarity + 1e-4
    )


def test_aligns_long_sequences_without_truncation():
    sequence = np.arange(100_000)
    insertion = -1 - np.arange(25_001)
    assert order_minhash.are_similar(
        sequence, np.insert(sequence, 500, insertion[1:]), 0.8
    )
    assert not order_minhash.are_similar(
        sequence, np.insert(sequence, 500, insertion), 0.8
    )
    assert order_minhash.are_similar(sequence, np.roll(sequence, 1_000), 0.8)
    assert not order_minhash.are_similar(sequence, np.roll(sequence, 50_000), 0.8)
    assert not order_minhash.are_similar(sequence, sequence[:0], 0.8)


def test_reordering_shingles_reduces_sketch_collisions():
    def compute_sketch_keys(words):
        (sequence,) = SimilarityConfig().sequences([" ".join(words)])
        return order_minhash.Sketcher(400, 4).keys(
            sequence, order_minhash.label_occurrences(sequence)
        )

    words = generate_words(1, 2_000)
    reordered = [
        word
        for start in reversed(range(0, 2_000, 250))
        for word in words[start : start + 250]
    ]
    assert (
        compute_sketch_keys(words)
        == compute_sketch_keys(apply_random_edits(words, 1, 7))
    ).mean() > 0.75
    assert (compute_sketch_keys(words) == compute_sketch_keys(reordered)).mean() < 0.05
    assert (
        compute_sketch_keys(words[:50] * 2) == compute_sketch_keys(words[:50] * 20)
    ).mean() < 0.05


def test_parity_hamming_distance_is_at_most_shingle_difference():
    words = generate_words(2, 140)
    for seed in range(30):
        pair = SimilarityConfig().sequences(
            [
                " ".join(words),
                " ".join(apply_random_edits(words[: 140 - seed], seed, seed)),
            ]
        )
        left_parity, right_parity = (
            order_minhash.fold_parity(order_minhash.parity(sequence), 32)
            for sequence in pair
        )
        assert np.bitwise_count(left_parity ^ right_parity).sum() <= len(
            np.setxor1d(*pair)
        )


@pytest.mark.parametrize("tile_load", [1 << 20, 6_000])
def test_duplicate_classes_match_brute_force(spark, tile_load):
    base = generate_words("base", 150)
    passage = generate_words("passage", 90)
    edit_chain = list(
        itertools.accumulate(
            range(14),
            lambda prev, step: apply_random_edits(prev, step, 2),
            initial=generate_words(3, 120),
        )
    )
    texts = [
        *(apply_random_edits(base, seed, seed % 7) for seed in range(70)),
        *(
            apply_random_edits(apply_random_edits(base, "cousin", 7), seed, 1)
            for seed in range(25)
        ),
        *(passage + generate_words(seed, seed % 30) for seed in range(45)),
        *edit_chain,
        base[75:] + base[:75],
        *(generate_words(seed, 60) for seed in range(100, 120)),
    ]
    texts = [" ".join(words) for words in random.Random(0).sample(texts, len(texts))]
    expected = brute_force_classes(texts)
    classes_df = find_duplicate_classes(documents(spark, texts), tile_load=tile_load)
    assert_same_rows(
        classes_df.drop("text_hash"),
        [
            (doc_id, class_id, expected.count(class_id), doc_id == class_id)
            for doc_id, class_id in enumerate(expected)
        ],
    )


def test_prunes_shared_template_candidates_without_missing_duplicates(
    spark, monkeypatch
):
    template = generate_words("template", 150)
    original_deal = near_duplicates._deal
    recorded_nodes = set()
    texts = [" ".join(template + generate_words(seed, 45)) for seed in range(300)]
    texts += [" ".join(apply_random_edits(texts[i].split(), i, 2)) for i in range(5)]

    def record_nodes(members, mixed):
        recorded_nodes.update(
            collect_rows(original_deal(members, mixed).select("node"))
        )
        return original_deal(members, mixed)

    monkeypatch.setattr(near_duplicates, "_deal", record_nodes)
    duplicates_df = find_duplicate_classes(
        documents(spark, texts), tile_load=3_000
    ).filter("NOT is_first")
    assert_same_rows(
        duplicates_df.select("doc_id", "class_id"), [(300 + i, i) for i in range(5)]
    )
    # Besides the duplicates, a few texts collide in small buckets because their non-template parts start similarly.
    assert len(recorded_nodes) < len(texts) / 4


def test_classifies_and_deduplicates_edge_case_rows(spark):
    long_doc_words = generate_words("long", 60_000)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "?!"),
            (5, "..."),
            (6, "Hi there"),
            (7, "hi,  THERE!"),
            (8, "hi"),
        ],
        *[
            (9, text(9, 30)),
            (9, text(9, 30)),
            (9, text(10, 30)),
            (None, text(9, 30)),
            (None, text(11, 30)),
        ],
        *[
            (20, " ".join(long_doc_words)),
            (21, " ".join(apply_random_edits(long_doc_words, 0, 300))),
            (22, " ".join(long_doc_words[:30_000] + generate_words(0, 30_000))),
        ],
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    classes_df = find_duplicate_classes(docs_df)
    expected_class_ids = [1, 1, 1, 4, 5, 6, 6, 8, 9, 9, 9, 9, None, 20, 20, 22]
    assert_same_rows(
        classes_df.select("doc_id", "class_id"),
        zip((row[0] for row in rows), expected_class_ids, strict=True),
    )

    deduplicated_df = deduplicate_by_class(docs_df, classes_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), zip([1, 4, 5, 6, 8, 9, 9, None, 20, 22])
    )


def test_deduplication_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        collect_rows(deduplicate_by_class(docs_df, find_duplicate_classes(docs_df)))
        == []
    )
