"""Store a corpus as a single entropy-coded sequence of token ids, sorted by ascending `doc_id`.

A store is a directory of two Parquet tables, so it works on any file system that Spark supports and
task retries leave no partial output:

- `blocks`: one row per independently decodable `rans` block of whole documents, with their ids and
  lengths. Each file is a shard covering a contiguous range of documents.
- `manifest`: one row with the frequency table shared by all blocks and the start offset of each shard
  in the sequence. It is written last as a commit marker; a store without it is incomplete.
"""

import itertools
import logging
from collections.abc import Iterator
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    concat,
    lit,
    spark_partition_id,
    xxhash64,
)

from shoptally.llm import rans
from shoptally.llm.tasks import (
    Batches,
    iter_chunks,
    map_batches,
    packed_bytes,
    prefix_sums,
    create_small_df,
    sanitize_text,
)
from shoptally.llm.tokenizing import TextEncoder, worker_encoder
from shoptally.session import get_cluster_parallelism
from shoptally.storage import scratch_folder

logger = logging.getLogger(__name__)

MAX_SHARDS = 1_000_000

_TEXT_BYTES_PER_BATCH = 1 << 22
_BLOCKS_SCHEMA = (
    "shard int, offset long, first_doc_id long, last_doc_id long,"
    " doc_ids array<long>, lengths array<long>, block binary"
)
_MANIFEST_SCHEMA = "frequencies array<int>, shard_starts array<long>"
# Rows are large, so Parquet must check the row group size after every row.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(1 << 24),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_tokens(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int = 0,
    block_ids: int = 1 << 20,
    shard_ids: int = 1 << 26,
) -> None:
    """Tokenize each document's full `text`, append `eos_token_id` and write a new store to `path`.

    Texts are tokenized once, and only token ids are shuffled. Frequencies are computed over all tokens.

    A null or empty text is stored as just the EOS token. Rows are not deduplicated. Null document ids
    sort last, and ties on `doc_id` are broken by a hash of the tokens. Other columns are ignored.
    An empty input produces an empty store.
    """
    spark = docs_df.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    if not 0 <= eos_token_id < encoder.vocabulary_size:
        raise ValueError(f"the end id {eos_token_id} is not in the vocabulary")

    with scratch_folder(spark, "tokens") as scratch:
        tokens_df = _tokenize(
            docs_df, tokenizer_json, np.array(eos_token_id, encoder.id_type).tobytes()
        )
        tokens_df.write.options(compression="zstd", **_SMALL_ROW_GROUP_OPTIONS).parquet(
            scratch.path
        )
        tokens_df = spark.read.schema(tokens_df.schema).parquet(scratch.path)

        token_counts = _count_ids(tokens_df, encoder.id_type, encoder.vocabulary_size)
        frequencies = rans.frequencies(token_counts)
        total_tokens = int(token_counts.sum())
        num_shards = min(
            max(
                total_tokens // shard_ids + 1,
                min(get_cluster_parallelism(spark), total_tokens // block_ids),
            ),
            MAX_SHARDS,
        )
        blocks_df = _encode_blocks(
            _range_partition_and_sort(tokens_df, num_shards),
            frequencies,
            encoder.id_type,
            block_ids,
        )
        blocks_df.write.options(compression="none", **_SMALL_ROW_GROUP_OPTIONS).parquet(
            f"{path}/blocks"
        )

    block_size = aggregate(
        "lengths", lit(0).cast("long"), lambda acc, length: acc + length
    )
    shard_sizes = dict(
        _read_blocks(spark, path).groupBy("shard").agg(F.sum(block_size)).collect()
    )
    shard_starts = itertools.accumulate(
        (shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0))),
        initial=0,
    )
    manifest_df = create_small_df(
        spark, [(frequencies.tolist(), list(shard_starts))], _MANIFEST_SCHEMA
    )
    manifest_df.coalesce(1).write.parquet(f"{path}/manifest")
    logger.info(
        "wrote %d token ids in %d shards to %s", total_tokens, len(shard_sizes), path
    )


def read_tokens(
    spark: SparkSession, path: str, doc_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read a store as `doc_id`, `start` (global token offset) and `ids` (little-endian uint32 bytes).

    Blocks are decoded in parallel, and a corrupt block fails the job. If `doc_range` gives inclusive
    bounds on `doc_id`, only the blocks and segments containing those documents are decoded.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest").first()
    manifest_broadcast = spark.sparkContext.broadcast(
        (np.array(manifest.frequencies), np.array(manifest.shard_starts))
    )
    blocks_df = _read_blocks(spark, path)
    if doc_range:
        blocks_df = blocks_df.filter(
            (col("last_doc_id") >= doc_range[0]) & (col("first_doc_id") <= doc_range[1])
        )

    def is_in_range(doc_id: int | None) -> bool:
        return not doc_range or (
            doc_id is not None and doc_range[0] <= doc_id <= doc_range[1]
        )

    def decode_partition(batches: Batches) -> Iterator[list]:
        frequencies, shard_starts = manifest_broadcast.value
        codec = rans.RansCodec(frequencies)
        for row in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            if doc_indices := [
                i for i, doc_id in enumerate(row["doc_ids"]) if is_in_range(doc_id)
            ]:
                offsets = prefix_sums(np.array(row["lengths"]))[
                    doc_indices[0] : doc_indices[-1] + 2
                ]
                token_ids = codec.decode(
                    row["block"], int(offsets[0]), int(offsets[-1])
                )
                yield [
                    [row["doc_ids"][i] for i in doc_indices],
                    shard_starts[row["shard"]] + row["offset"] + offsets[:-1],
                    [
                        doc_tokens.tobytes()
                        for doc_tokens in np.split(
                            token_ids, offsets[1:-1] - offsets[0]
                        )
                    ],
                ]

    return map_batches(
        blocks_df, decode_partition, "doc_id long, start long, ids binary"
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")


def _tokenize(docs_df: DataFrame, tokenizer_json: str, eos_bytes: bytes) -> DataFrame:
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(batches: Batches) -> Iterator[list]:
        for doc_ids, texts in (batch.columns for batch in batches):
            for chunk in iter_chunks(texts, size=_TEXT_BYTES_PER_BATCH):
                yield [
                    doc_ids[chunk],
                    worker_encoder(tokenizer_broadcast.value).encode(texts[chunk]),
                ]

    texts_df = docs_df.select(
        col("doc_id").cast("long"), sanitize_text(col("text")).alias("text")
    )
    tokens_df = map_batches(texts_df, tokenize_partition, "doc_id long, ids binary")
    return tokens_df.withColumn("ids", concat("ids", lit(eos_bytes)))


def _count_ids(
    tokens_df: DataFrame, id_type: np.dtype, vocabulary_size: int
) -> np.ndarray:
    def count_tokens(batches: Batches) -> Iterator[list]:
        partition_counts = np.zeros(vocabulary_size, np.int64)
        for (token_ids,) in (batch.columns for batch in batches):
            for chunk in iter_chunks(token_ids):
                partition_counts += np.bincount(
                    packed_bytes(token_ids[chunk])[0].view(id_type),
                    minlength=vocabulary_size,
                )
        yield [np.flatnonzero(partition_counts), partition_counts[partition_counts > 0]]

    token_counts = np.zeros(vocabulary_size, np.int64)
    partial_counts_df = map_batches(
        tokens_df.select("ids"), count_tokens, "id long, count long"
    )
    for token_id, total in partial_counts_df.groupBy("id").sum("count").collect():
        token_counts[token_id] = total
    return token_counts


def _range_partition_and_sort(tokens_df: DataFrame, num_shards: int) -> DataFrame:
    """Range-partition documents into sorted shards. The file row index lets duplicates span shards."""
    sort_cols = [asc_nulls_last("doc_id"), "tie", "place"]
    keyed_df = tokens_df.select(
        "*", xxhash64("ids").alias("tie"), col("_metadata.row_index").alias("place")
    )
    sorted_df = keyed_df.repartitionByRange(
        num_shards, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return sorted_df.select(spark_partition_id().alias("shard"), "doc_id", "ids")


def _encode_blocks(
    sorted_df: DataFrame, frequencies: np.ndarray, id_type: np.dtype, block_ids: int
) -> DataFrame:
    frequencies_broadcast = sorted_df.sparkSession.sparkContext.broadcast(frequencies)

    def encode_partition(batches: Batches) -> Iterator[list]:
        codec = rans.RansCodec(frequencies_broadcast.value)
        offset = 0
        for rows in _pack_blocks(batches, block_ids * id_type.itemsize):
            shards, doc_ids, token_ids = zip(*rows, strict=True)
            lengths = [
                len(token_bytes) // id_type.itemsize for token_bytes in token_ids
            ]
            block = codec.encode(np.frombuffer(b"".join(token_ids), id_type))
            last_doc_id = max(
                (doc_id for doc_id in doc_ids if doc_id is not None), default=None
            )
            yield [
                [shards[0]],
                [offset],
                [doc_ids[0]],
                [last_doc_id],
                [doc_ids],
                [lengths],
                [block],
            ]
            offset += sum(lengths)

    return map_batches(sorted_df, encode_partition, _BLOCKS_SCHEMA)


def _pack_blocks(batches: Batches, block_bytes: int) -> Iterator[list[tuple]]:
    """Group the rows of a shard into blocks. A document larger than `block_bytes` gets its own block."""
    rows, buffered_bytes = [], 0
    for batch in batches:
        for shard, doc_id, token_bytes in zip(*batch.to_pydict().values(), strict=True):
            if rows and buffered_bytes + len(token_bytes) > block_bytes:
                yield rows
                rows, buffered_bytes = [], 0
            rows.append((shard, doc_id, token_bytes))
            buffered_bytes += len(token_bytes)
    if rows:
        yield rows
