"""Test multi-index hashing against brute-force search."""

import math
from unittest.mock import Mock, patch

import numpy as np
import pyarrow as pa
import pytest

from shoptally.llm import hamming, neighbours, queries
from shoptally.llm.hamming import MultiIndex
from tests.compare import assert_same_rows, create_df, collect_rows
from tests.llm.corpora import with_clashing_columns

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_neighbours(rows, query_ids, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for query_id in query_ids:
        scores = (vectors * vectors[ids == query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        )


def recall(actual, expected):
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    hits = [
        (score, scores[query_id, vec_id])
        for query_id, _, vec_id, score in actual
        if (query_id, vec_id) in scores
    ]
    assert all(math.isclose(*pair, abs_tol=1e-12) for pair in hits) and len(
        actual
    ) == len(scores)
    return len(hits) / len(scores)


def quantize_vectors(ids, vectors):
    codebook = neighbours._fit_code_book(vectors, bits=128, recall=0.98, seed=0)
    codes = [code.tobytes() for code in codebook.codes(vectors)]
    return codebook, pa.table(
        {"vec_id": ids, "embedding": vectors.tolist(), "code": codes}
    )


@pytest.mark.parametrize("substring", [np.uint8, np.uint16])
@pytest.mark.parametrize("radius", [0, 3, 4, 7, 8, 19, 27, 64])
def test_radius_search_matches_brute_force(substring, radius):
    rng = np.random.default_rng(radius)
    bits = rng.random((400, 64)) < rng.random((400, 1)) ** 2
    codes = np.packbits(bits, axis=1).view(substring)
    expected = np.nonzero((bits[:30, None] != bits).sum(axis=2) <= radius)
    assert np.array_equal(MultiIndex(codes).within(codes[:30], radius), expected)


@pytest.mark.parametrize("substring", [np.uint8, np.uint16])
@pytest.mark.parametrize("radii", [range(-1, 66), (3, 3, 19, 7, 27), (500,)])
def test_incremental_search_returns_exactly_the_new_matches(substring, radii):
    rng = np.random.default_rng(3)
    bits = rng.random((400, 64)) < rng.random((400, 1)) ** 2
    bits[1], bits[2] = bits[0], ~bits[0]
    codes = np.packbits(bits, axis=1).view(substring)
    distances = (bits[0] != bits).sum(axis=1)
    search = hamming.IncrementalRadiusSearch(MultiIndex(codes), codes[0])
    searched_radius = -1
    for radius in radii:
        assert np.array_equal(
            search.widen(radius),
            np.flatnonzero((searched_radius < distances) & (distances <= radius)),
        )
        searched_radius = max(searched_radius, radius)


def test_query_reads_each_bucket_and_reranks_each_row_at_most_once():
    vectors = np.random.default_rng(4).normal(size=(300, 16))
    codebook = neighbours._fit_code_book(vectors, bits=128, recall=0.98, seed=0)
    codes = [code.tobytes() for code in codebook.codes(vectors)]
    rows = pa.table(
        {"vec_id": range(300), "embedding": vectors.tolist(), "code": codes}
    )
    with (
        patch.object(hamming, "ranges", wraps=hamming.ranges) as ranges_spy,
        patch.object(np, "einsum", wraps=np.einsum) as einsum_spy,
    ):
        assert (
            len(
                neighbours._search_shard(
                    rows, rows[:1], codebook, k=300, fixed_radius=None
                )
            )
            == 299
        )
    bucket_starts = np.concatenate([call.args[0] for call in ranges_spy.call_args_list])
    assert len(bucket_starts) == len(set(bucket_starts))
    assert sum(len(call.args[1]) for call in einsum_spy.call_args_list) == 299


def test_large_radius_search_probes_fewer_buckets_than_shard_rows():
    vectors = np.random.default_rng(5).normal(size=(2000, 16))
    codebook, rows = quantize_vectors(range(2000), vectors)
    tables = neighbours._Shard(rows, 16).tables
    codes = codebook.codes(vectors)
    with patch.object(tables, "_occupied", Mock(wraps=tables._occupied)) as buckets_spy:
        matches = hamming.IncrementalRadiusSearch(tables, codes[0]).widen(58)
    assert np.array_equal(
        matches, np.flatnonzero(np.bitwise_count(codes ^ codes[0]).sum(axis=1) <= 58)
    )
    assert (
        0
        < sum(len(call.args[0]) for call in buckets_spy.take.call_args_list)
        < len(rows)
    )


@pytest.mark.parametrize("radius", [None, 0, 50, 128])
def test_result_is_independent_of_substring_length_with_duplicate_ids_and_vectors(
    radius,
):
    vectors = np.random.default_rng(6).normal(size=(600, 32))
    vectors[::5] = vectors[0]
    codebook, rows = quantize_vectors([i % 450 for i in range(600)], vectors)
    expected = neighbours._search_shard(rows, rows[:40], codebook, 5, radius)
    with patch.object(neighbours, "_SUBSTRING", np.dtype(np.uint16)):
        assert (
            neighbours._search_shard(rows, rows[:40], codebook, 5, radius).to_pylist()
            == expected.to_pylist()
            != []
        )


def test_recall_on_sample(spark, archives):
    rows = collect_rows(queries.table(spark, archives["large"], "embeddings"))
    expected = brute_force_neighbours(
        rows, [row[0] for row in rows if row[0] % 50 == 0], 5
    )
    assert (
        recall(
            collect_rows(queries.nearest_embeddings(spark, archives["large"])), expected
        )
        >= 0.95
    )


@pytest.mark.parametrize(("dimension", "shift"), [(3, 0), (8, 0), (32, 5), (200, 1)])
def test_recall_on_clusters_over_many_shards_and_blocks(spark, dimension, shift):
    rng = np.random.default_rng(dimension)
    vectors = rng.normal(size=(12, dimension))[rng.integers(12, size=1500)] + shift
    rows = list(
        enumerate((vectors + rng.normal(scale=0.5, size=vectors.shape)).tolist())
    )
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA)
    index = neighbours.build_index(vectors_df, sample_rows=700, shard_rows=400)
    neighbours_df = neighbours.find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 25 = 0"), 5, block_rows=20
    )
    assert index.rows.count() == len(rows)
    actual_recall = recall(
        collect_rows(neighbours_df), brute_force_neighbours(rows, range(0, 1500, 25), 5)
    )
    assert (
        0.95
        <= actual_recall
        == pytest.approx(
            neighbours.measure_recall(index, vectors_df.filter("vec_id % 25 = 0"), 5)
        )
    )


def test_fixed_radius_search_reranks_only_codes_within_radius(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 16))
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = neighbours.build_index(vectors_df)
    codes = index.book.codes(vectors)
    expected_ids = np.flatnonzero(np.bitwise_count(codes ^ codes[0]).sum(axis=1) <= 50)[
        1:
    ]
    neighbours_df = neighbours.find_nearest_neighbours(
        index, vectors_df.filter("vec_id = 0"), k=300, radius=50
    )
    assert (
        sorted(row[2] for row in collect_rows(neighbours_df))
        == expected_ids.tolist()
        != []
    )


def test_breaks_ties_between_identical_vectors_by_smallest_id(spark):
    random_vectors = np.random.default_rng(2).normal(size=(200, 6)).tolist()
    vectors_df = create_df(
        spark,
        [
            (i, [1.0, 2, 3, 4, 5, 6] if i % 3 == 0 else random_vectors[i])
            for i in range(200)
        ],
        VECTORS_SCHEMA,
    )
    neighbours_df = neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors_df, shard_rows=40),
        vectors_df.filter("vec_id = 6"),
        4,
    )
    assert sorted(row[1:3] for row in collect_rows(neighbours_df)) == [
        (1, 0),
        (2, 3),
        (3, 9),
        (4, 12),
    ]


def test_ties_and_duplicate_ids_rank_consistently_across_radii(spark):
    axes = np.eye(12)
    tied_rows = [(i, (axes[0] + axes[i]).tolist()) for i in range(1, 12)]
    duplicate_id_rows = [
        (20, (-axes[0]).tolist()),
        (20, (3 * axes[0]).tolist()),
        (20, (axes[0] - axes[1]).tolist()),
    ]
    invalid_rows = [(None, axes[0].tolist()), (1, None), (2, [])]
    vectors_df = create_df(
        spark,
        [(0, axes[0].tolist()), *tied_rows, *duplicate_id_rows, *invalid_rows] * 2,
        VECTORS_SCHEMA,
    )
    neighbours_df = neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id = 0"), 4
    )
    assert_same_rows(
        neighbours_df,
        [(0, 1, 20, 1.0), *((0, i + 1, i, math.sqrt(0.5)) for i in (1, 2, 3))],
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1e200, 0.0]),
        (2, [3e-200, 4e-200]),
        (2, [3e-200, 4e-200]),
        (3, [2.0]),
    ]
    vectors_df = with_clashing_columns(
        create_df(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
            VECTORS_SCHEMA,
        )
    )
    neighbours_df = neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors_df),
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"),
        5,
    )
    assert_same_rows(neighbours_df, [(0, 1, 3, 1.0), (0, 2, 2, 0.6), (0, 3, 1, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0, 2.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA)
    assert (
        collect_rows(
            neighbours.find_nearest_neighbours(
                neighbours.build_index(vectors_df), vectors_df, 5
            )
        )
        == []
    )
