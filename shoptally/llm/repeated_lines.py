"""Hash-based deduplication of lines or paragraphs across a corpus.

Each unit (a line or paragraph) is normalised to its words, ignoring case, punctuation and whitespace,
and keyed by their 64-bit hash and count. Only the earliest occurrence is kept: the first one in the
document with the smallest id. The duplicates are removed, and their original offsets are reported.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    rank,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoptally.llm import words
from shoptally.llm.tasks import (
    Batches,
    iter_chunks,
    join_documents,
    map_batches,
    map_texts,
    text_hash,
    sanitize_text,
)
from shoptally.operators.joins import MOST_BROADCAST_ROWS
from shoptally.storage import materialize

LINE_END = r"\n"
PARAGRAPH_END = r"\n[^\S\n]*\n\s*"
_SENTENCE_END = r"[.!?][\"')\]]*[^\S\n]+"
# Shorter parts would mostly match by chance and only increase shuffle size.
_MIN_PART_WORDS = 4

_RANK_COLUMNS = ("doc_id", "text_hash", "number")
_UNITS_SCHEMA = "doc_id long, text_hash long, number int, start int, end int, words int, digest long, outranked boolean"


class UnitConfig(NamedTuple):
    """Controls how texts are split into units and which duplicates are removed.

    `ends` is the unit delimiter regex. A copied passage may begin or end inside a long unit, so units
    over `split_above` words are split into sentences, and sentences still over that limit are split at
    content-defined word boundaries. None disables this splitting. Only runs of at least `min_words`
    consecutive duplicate words are removed, which preserves headings and phrases that recur by chance;
    set it to 1 to remove every duplicate.
    """

    ends: str = LINE_END
    split_above: int | None = 20
    min_words: int = 25


def find_repeated_spans(
    docs: DataFrame, config: UnitConfig = UnitConfig()
) -> DataFrame:
    """Return one row per run of duplicate units: `doc_id`, `text_hash`, `start`, `end` (exclusive) and `words`.

    Only digests and offsets are shuffled. Duplicates already detected within their batch are partitioned
    by position instead of by digest, so a line that occurs in every document does not become a hot key.
    """
    partition_key = when(col("outranked"), xxhash64(*_RANK_COLUMNS)).otherwise(
        col("digest")
    )
    dedup_window = Window.partitionBy("digest", "words").orderBy(
        *map(asc_nulls_last, _RANK_COLUMNS)
    )
    duplicates_df = (
        _hash_units(docs, config)
        .withColumn("digest", partition_key)
        .withColumn("outranked", col("outranked") | (rank().over(dedup_window) > 1))
        .filter("outranked")
        .select(*_RANK_COLUMNS, "start", "end", "words")
        .repartition("doc_id", "text_hash")
        .distinct()
    )
    run_id = col("number") - row_number().over(
        Window.partitionBy("doc_id", "text_hash").orderBy("number")
    )
    return (
        duplicates_df.withColumn("run", run_id)
        .groupBy("doc_id", "text_hash", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("words").alias("words"),
        )
        .filter(col("words") >= config.min_words)
        .drop("run")
    )


def remove_repeated_spans(
    docs: DataFrame, config: UnitConfig = UnitConfig()
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text` and the `removed` spans (`start`, `end`, `words`) for each row.

    Offsets are in code points of the original text. Null text stays null, and units without words are
    never duplicates. Null ids rank last, and ties on id are broken by text hash. Rows with the same id and
    text are treated as one document and get the same result. Other columns are ignored, and empty input
    produces an empty result.
    """
    spans_df = materialize(find_repeated_spans(docs, config))
    sorted_spans = sort_array(collect_list(struct("start", "end", "words")))
    removals_df = spans_df.groupBy("doc_id", "text_hash").agg(
        sorted_spans.alias("removed")
    )
    removals_df = (
        broadcast(removals_df)
        if spans_df.count() <= MOST_BROADCAST_ROWS
        else removals_df
    )

    def remove_spans(
        texts: list[str], spans_per_text: list[list[dict]]
    ) -> Iterator[str]:
        for text, spans in zip(texts, spans_per_text, strict=True):
            bounds = [
                0,
                *(span[field] for span in spans for field in ("start", "end")),
                len(text),
            ]
            yield "".join(
                text[start:end]
                for start, end in zip(bounds[::2], bounds[1::2], strict=True)
            )

    # Most texts have nothing to remove, so avoid sending them to the Python UDF.
    has_removals = removals_df["removed"].isNotNull()
    removed = coalesce(removals_df["removed"], array())
    cleaned_text = when(
        has_removals,
        map_texts(remove_spans, "string", when(has_removals, docs["text"]), removed),
    ).otherwise(docs["text"])
    return join_documents(docs, removals_df, "left").select(
        docs["doc_id"], cleaned_text.alias("text"), removed.alias("removed")
    )


def _hash_units(docs: DataFrame, config: UnitConfig) -> DataFrame:
    def hash_units(batches: Batches) -> Iterator[list]:
        for batch in filter(len, batches):
            chunks = [
                _split_into_units(batch["text"][rows].to_pylist(), rows.start, config)
                for rows in iter_chunks(batch["text"])
            ]
            row, unit_index, start, end, word_count, digest = map(
                np.concatenate, zip(*chunks, strict=True)
            )
            is_duplicate = _has_earlier_occurrence(
                digest, word_count, _document_ranks(batch)[row] << 32 | unit_index
            )
            int32_columns = (
                column.astype(np.int32)
                for column in (unit_index, start, end, word_count)
            )
            yield [
                batch["doc_id"].take(row),
                batch["text_hash"].take(row),
                *int32_columns,
                digest,
                is_duplicate,
            ]

    texts_df = docs.select(
        docs["doc_id"].cast("long"),
        text_hash(docs),
        sanitize_text(docs["text"]).alias("text"),
    )
    return map_batches(texts_df, hash_units, _UNITS_SCHEMA)


def _split_into_units(
    texts: Sequence[str], first_row: int, config: UnitConfig
) -> tuple[np.ndarray, ...]:
    """Return the row, index within its text, start, end, word count and digest of each unit that has words."""
    word_spans = words.words(texts)
    text_offsets = words.text_offsets(texts)
    joined_text = words.SEPARATOR.join(texts)

    def find_match_ends(pattern: str) -> np.ndarray:
        return np.fromiter(
            map(re.Match.end, re.finditer(pattern, joined_text)), np.int64
        )

    bounds = np.union1d(text_offsets, find_match_ends(config.ends))
    if config.split_above is not None:
        bounds = _split_long_units(
            bounds, find_match_ends(_SENTENCE_END), word_spans, config.split_above
        )
        bounds = _split_long_units(
            bounds, _local_minima(bounds, word_spans), word_spans, config.split_above
        )
    word_bounds = np.searchsorted(word_spans.starts, bounds)
    non_empty = np.flatnonzero(np.diff(word_bounds))
    row = np.searchsorted(text_offsets, bounds[non_empty], "right") - 1
    return (
        first_row + row,
        np.arange(len(non_empty)) - np.searchsorted(row, row),
        bounds[non_empty] - text_offsets[row],
        np.minimum(bounds[non_empty + 1], text_offsets[row + 1] - 1)
        - text_offsets[row],
        np.diff(word_bounds)[non_empty],
        words.span_hashes(
            word_spans.hashes, word_bounds[non_empty], word_bounds[non_empty + 1]
        ).view(np.int64),
    )


def _split_long_units(
    bounds: np.ndarray, candidates: np.ndarray, word_spans: words.Spans, max_words: int
) -> np.ndarray:
    """Add candidate split points inside long units to `bounds`, skipping any too close to the previous candidate."""
    is_long = np.diff(np.searchsorted(word_spans.starts, bounds)) > max_words
    unit_index = np.searchsorted(bounds, candidates, "right") - 1
    has_min_gap = (
        np.diff(np.searchsorted(word_spans.starts, candidates), prepend=0)
        >= _MIN_PART_WORDS
    )
    return np.union1d(
        bounds,
        candidates[
            is_long[unit_index] & (has_min_gap | (np.diff(unit_index, prepend=-1) > 0))
        ],
    )


def _local_minima(bounds: np.ndarray, word_spans: words.Spans) -> np.ndarray:
    """Return the start offsets of words whose hash is a local minimum within their unit (about one in seven)."""
    unit_index = np.searchsorted(bounds, word_spans.starts, "right")
    hashes = word_spans.hashes
    is_minimum = np.ones(len(hashes), bool)
    for step in range(1, _MIN_PART_WORDS):
        crosses_boundary = unit_index[step:] != unit_index[:-step]
        right_is_smaller = hashes[step:] < hashes[:-step]
        is_minimum[step:] &= crosses_boundary | right_is_smaller
        is_minimum[:-step] &= crosses_boundary | ~right_is_smaller
    return word_spans.starts[is_minimum]


def _document_ranks(batch: pa.RecordBatch) -> np.ndarray:
    """Return dense ranks for a batch's documents in `_RANK_COLUMNS` order. Duplicate rows share a rank."""
    sort_keys = (
        pc.is_null(batch["doc_id"]),
        pc.fill_null(batch["doc_id"], 0),
        batch["text_hash"],
    )
    return np.unique(np.column_stack(sort_keys), axis=0, return_inverse=True)[1].ravel()


def _has_earlier_occurrence(
    digests: np.ndarray, word_counts: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    _, group_ids = np.unique(digests + word_counts, return_inverse=True)
    min_ranks = np.full(len(ranks), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, group_ids, ranks)
    return ranks > min_ranks[group_ids]
