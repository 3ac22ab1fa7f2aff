"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing of learned binary codes.

Iterative quantisation (Gong and Lazebnik, 2011) learns a rotation that minimises binarisation error.
Each row is assigned a binary code and a shard. Each task takes one shard and one block of queries,
retrieves all codes within each query's Hamming radius and reranks them by exact cosine similarity.

Vectors that are null, empty, zero or contain a null or non-finite component are excluded, as are rows
with a null `vec_id`. Shorter vectors are zero-padded. Results are deduplicated by `vec_id`, keeping the
highest score. Other columns are ignored, and empty input produces an empty result.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    xxhash64,
)

from shoptally.llm.hamming import MultiIndex, IncrementalRadiusSearch
from shoptally.llm.tasks import configure_workers
from shoptally.storage import materialize

# Longer substrings would leave most of a shard's buckets empty, and a wide search would still probe them all.
_SUBSTRING = np.dtype(np.uint8)
# Minimum number of steps for the search radius to reach the full code length.
_WIDENING_STEPS = 16
_ROTATION_STEPS = 20
_CALIBRATION_QUERIES = 200
_CALIBRATION_NEIGHBOURS = 5
_MIN_SLACK = 2.0
_MAX_TASKS = 200_000
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)

_TopScores = dict[int, float]


@dataclass(frozen=True)
class CodeBook:
    """Encodes vectors as binary codes and converts angular distances to Hamming search radii."""

    centre: np.ndarray
    projection: np.ndarray
    slack: float = _MIN_SLACK

    @property
    def bits(self) -> int:
        return self.projection.shape[1]

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(self._centred(vectors) @ self.projection > 0, axis=1).view(
            _SUBSTRING
        )

    def expected_distance(
        self, query: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the mean and standard deviation of the Hamming distance from `query` to each vector.

        Each bit differs with probability angle / pi.
        """
        cosines = (
            _l2_normalize(self._centred(vectors))
            @ _l2_normalize(self._centred(query[None]))[0]
        )
        flip_prob = np.arccos(np.clip(cosines, -1, 1)) / np.pi
        return self.bits * flip_prob, np.sqrt(
            self.bits * flip_prob * (1 - flip_prob) + 1
        )

    def radius(self, query: np.ndarray, vectors: np.ndarray) -> int:
        """Return a Hamming radius that very likely covers any vector as close to `query` as `vectors` are."""
        mean, std = self.expected_distance(query, vectors)
        return min(self.bits, int(np.ceil((mean + self.slack * std).max())))

    def _centred(self, vectors: np.ndarray) -> np.ndarray:
        return _l2_normalize(vectors)[:, : len(self.centre)] - self.centre


@dataclass(frozen=True)
class VectorIndex:
    """A materialised table of `vec_id`, `embedding`, `code` and `shard`, with the code book used to encode it."""

    rows: DataFrame
    book: CodeBook
    shards: int


def build_index(
    vectors: DataFrame,
    bits: int = 128,
    sample_rows: int = 5_000,
    recall: float = 0.98,
    shard_rows: int = 1 << 15,
    seed: int = 0,
) -> VectorIndex:
    """Index each valid (`vec_id`, `embedding`) row by a binary code of length `bits`, a multiple of 64.

    The rotation is learned from at most `sample_rows` rows. A brute-force search over that sample then
    calibrates the search radii to the target `recall`. The shard hash includes the id, so duplicate
    vectors are distributed evenly and do not cause skew.
    """
    if bits <= 0 or bits % 64:
        raise ValueError("codes must have a multiple of 64 bits")
    configure_workers(vectors.sparkSession)
    valid_df = _filter_valid_vectors(vectors)
    count, dimension = valid_df.agg(
        F.count("*"), coalesce(F.max(size("embedding")), lit(1))
    ).first()
    sample_key = (
        shiftrightunsigned(xxhash64("vec_id", "embedding", lit(seed)), 1) / 2.0**63
    )
    sample = (
        valid_df.filter(sample_key * count <= 2 * sample_rows)
        .orderBy(sample_key)
        .limit(sample_rows)
        .toArrow()
    )
    code_book = _fit_code_book(
        _to_scaled_matrix(sample["embedding"], dimension), bits, recall, seed
    )

    @arrow_udf("binary")
    def encode(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for row in code_book.codes(_to_scaled_matrix(embeddings, dimension))
            ],
            pa.binary(),
        )

    num_shards = count // shard_rows + 1
    encoded_df = valid_df.withColumns(
        {"code": encode("embedding"), "shard": _deal(num_shards)}
    )
    return VectorIndex(materialize(encoded_df), code_book, num_shards)


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    radius: int | None = None,
    block_rows: int = 1 << 14,
) -> DataFrame:
    """Return the top `k` neighbours found per query: `query_id`, 1-based `rank`, `vec_id` and cosine `score`.

    A query's own `vec_id` is excluded, and ties are broken by the smaller id. If `radius` is set, the
    candidates are exactly the codes within it. Otherwise, each query expands its radius until it covers
    the current top `k`, so `k` rows are returned whenever that many exist.
    """
    code_book = index.book
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    queries = _filter_valid_vectors(queries)
    num_blocks = max(queries.count() // block_rows + 1, parallelism // index.shards)
    num_partitions = min(2 * index.shards * num_blocks, _MAX_TASKS)

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            _search_shard(shard, block, code_book, k, radius)
            if len(shard) and len(block)
            else _RESULT_SCHEMA.empty_table()
        )

    def group_by_shard_and_block(df: DataFrame, shard: Column, block: Column):
        keyed_df = df.withColumn("shard", shard).withColumn("block", block)
        return keyed_df.repartition(num_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    candidates_df = (
        group_by_shard_and_block(index.rows, col("shard"), _explode_range(num_blocks))
        .cogroup(
            group_by_shard_and_block(
                queries, _explode_range(index.shards), _deal(num_blocks)
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    deduped_df = (
        candidates_df.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return deduped_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def measure_recall(index: VectorIndex, queries: DataFrame, k: int) -> float | None:
    """Compute recall@k of `find_nearest_neighbours`. The exact baseline scores every row, so pass few `queries`."""
    join_keys = ["query_id", "vec_id"]
    exact_df = find_nearest_neighbours(
        index, queries, k, radius=index.book.bits
    ).select(join_keys)
    return (
        exact_df.join(find_nearest_neighbours(index, queries, k), join_keys, "left")
        .agg(avg(isnotnull("rank").cast("int")))
        .first()[0]
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    return df.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )


def _deal(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), lit(num_buckets)).cast("int")


def _explode_range(stop: int) -> Column:
    return explode(sequence(lit(0), lit(stop - 1)))


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Build a float64 matrix, scaling each row by a power of two to keep cosines exact and avoid overflow."""
    matrix = np.zeros((len(embeddings), dimension))
    has_value = (
        np.arange(dimension) < np.asarray(pc.list_value_length(embeddings))[:, None]
    )
    matrix[has_value] = np.asarray(pc.list_flatten(embeddings))
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _fit_code_book(sample: np.ndarray, bits: int, recall: float, seed: int) -> CodeBook:
    """Fit a code book with PCA and iterative quantisation, stacking rotations if `bits` exceeds the dimension."""
    centre = _l2_normalize(sample).sum(axis=0) / max(len(sample), 1)
    centred = _l2_normalize(sample) - centre
    components = np.linalg.eigh(centred.T @ centred)[1][:, -bits:]
    projected = centred @ components
    rng = np.random.default_rng(seed)
    rotated_components = []
    for _ in range(-(-bits // components.shape[1])):
        rotation = np.linalg.qr(rng.normal(size=(components.shape[1],) * 2))[0]
        for _ in range(_ROTATION_STEPS if len(sample) > components.shape[1] else 0):
            u, _, vh = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
            rotation = u @ vh
        rotated_components.append(components @ rotation)
    code_book = CodeBook(centre, np.hstack(rotated_components)[:, :bits])
    return replace(
        code_book,
        slack=max(
            _MIN_SLACK, _calibrate_slack(code_book, _l2_normalize(sample), recall)
        ),
    )


def _calibrate_slack(code_book: CodeBook, sample: np.ndarray, recall: float) -> float:
    """Return the margin over the expected Hamming distance, in standard deviations, needed to reach `recall`."""
    codes, z_scores = code_book.codes(sample), [0.0]
    for query, code in zip(sample[:_CALIBRATION_QUERIES], codes, strict=False):
        true_neighbours = np.argsort(-(sample @ query))[1 : _CALIBRATION_NEIGHBOURS + 1]
        mean, std = code_book.expected_distance(query, sample[true_neighbours])
        z_scores.extend(
            (np.bitwise_count(codes[true_neighbours] ^ code).sum(axis=1) - mean) / std
        )
    return float(np.quantile(z_scores, recall))


class _Shard:
    """The rows of one shard sorted by id, with one hash table per code substring."""

    def __init__(self, rows: pa.Table, dimension: int):
        rows = rows.sort_by("vec_id")
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _to_scaled_matrix(rows["embedding"], dimension)
        self._norms = np.linalg.norm(self.vectors, axis=1)
        codes = np.frombuffer(b"".join(rows["code"].to_pylist()), _SUBSTRING)
        self.tables = MultiIndex(codes.reshape(len(rows), -1))

    def best(
        self,
        query_id: int,
        query: np.ndarray,
        rows: np.ndarray,
        top_k: _TopScores,
        k: int,
    ) -> _TopScores:
        """Merge candidate `rows` with `top_k` and return the best `k` as {row: cosine}, excluding `query_id`."""
        rows = rows[self.ids[rows] != query_id]
        if not len(rows):
            return top_k
        # Row-wise summation gives identical vectors identical scores; a matrix product does not guarantee that.
        dot_products = np.einsum("ij,j->i", self.vectors.take(rows, axis=0), query)
        scores = dot_products / (self._norms[rows] * np.linalg.norm(query))
        if len(top_k) == k:
            meets_threshold = scores >= min(top_k.values())
            rows = rows[meets_threshold]
            scores = scores[meets_threshold]
        if top_k:
            rows = np.append(rows, list(top_k))
            scores = np.append(scores, list(top_k.values()))
        best_by_id = {}
        for i in np.lexsort((rows, -scores)):
            best_by_id.setdefault(self.ids[rows[i]], (rows[i], scores[i]))
            if len(best_by_id) == k:
                break
        return dict(best_by_id.values())


def _search_shard(
    rows: pa.Table,
    block: pa.Table,
    code_book: CodeBook,
    k: int,
    fixed_radius: int | None,
) -> pa.Table:
    dimension = max(
        len(code_book.centre), pc.max(pc.list_value_length(block["embedding"])).as_py()
    )
    shard = _Shard(rows, dimension)
    queries = _to_scaled_matrix(block["embedding"], dimension)
    step = code_book.bits // _WIDENING_STEPS
    results = []
    for query_id, query, code in zip(
        block["vec_id"].to_pylist(), queries, code_book.codes(queries), strict=True
    ):
        radius = step - 1 if fixed_radius is None else fixed_radius
        search = IncrementalRadiusSearch(shard.tables, code)
        top_k = shard.best(query_id, query, search.widen(radius), {}, k)
        while fixed_radius is None:
            required_radius = (
                code_book.radius(query, shard.vectors[list(top_k)])
                if len(top_k) == k
                else code_book.bits
            )
            if required_radius <= radius:
                break
            radius = min(required_radius, radius + step)
            top_k = shard.best(query_id, query, search.widen(radius), top_k, k)
        results += [(query_id, shard.ids[row], score) for row, score in top_k.items()]
    return pa.Table.from_struct_array(pa.array(results, pa.struct(_RESULT_SCHEMA)))
