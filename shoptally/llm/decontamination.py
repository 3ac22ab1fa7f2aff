"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows.

Texts are split into word shingles, each weighted by its letter count so that sequences of short,
common words contribute little. For every item length, each window of that length is a candidate for the
items whose 64-bit SimHash (Charikar, 2002) is within a Hamming radius of its own; multi-index hashing
finds all such items. A candidate is a leak if its exact weighted Jaccard similarity meets the threshold.

A window whose weight comes mostly from shingles absent from the benchmark cannot pass verification. Pruning
it before fingerprinting preserves the results and makes the cost nearly independent of the number of item
lengths. Overlapping candidates are verified together, so cost is roughly linear in leak length, not quadratic.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from shoptally.llm.hamming import MultiIndex
from shoptally.llm.tasks import (
    broadcast_if_few,
    join_documents,
    map_texts,
    prefix_sums,
    ranges,
    text_hash,
    sanitize_text,
)
from shoptally.llm.words import text_offsets, mix64, build_shingles, words
from shoptally.storage import materialize, create_work_folder

_LEAKS_TYPE = "array<struct<item_id: long, similarity: double, start: long, end: long>>"
_WINDOWS_PER_BATCH = 1 << 16
# Up to this many items per length, most buckets are empty and replicating items is cheaper than multi-probing.
_SMALL_ITEM_COUNT = 128


class MatchConfig(NamedTuple):
    """Criteria for matching a window to an item. Verbatim copies have distance 0 and are always found."""

    shingle_words: int = 3
    radius: int = 19
    similarity: float = 0.5


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    chunk_chars: int = 4_000_000,
) -> DataFrame:
    """Find benchmark items (`item_id`, `text`) in documents (`doc_id`, `text`) and materialize one row per match.

    Each row has `doc_id`, `text_hash`, `item_id`, and the `similarity`, `start` and `end` (code points, end
    exclusive) of the best window, or the earliest on a tie. The corpus is never shuffled. The benchmark
    is broadcast in chunks of about `chunk_chars` characters, each requiring one corpus scan.

    Null texts and texts without words never match. A document shorter than an item is treated as one window.
    An item shorter than a shingle matches only a document of exactly its words. Items are deduplicated,
    duplicate documents produce duplicate rows, null ids are preserved and other columns are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text(col("text")).alias("text")
    ).distinct()
    num_chunks = (
        items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    ) // chunk_chars + 1
    folder = create_work_folder(spark, "leaks")
    for chunk_id in range(num_chunks):
        chunk_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_chunks)) == chunk_id
        ).collect()
        index = spark.sparkContext.broadcast(_ItemIndex(chunk_items, config))
        matches = map_texts(
            lambda texts, index=index: index.value.leaks(texts),
            _LEAKS_TYPE,
            docs["text"],
        )
        leaks = docs.select(
            docs["doc_id"].cast("long"), text_hash(docs), inline(matches)
        )
        leaks.write.mode("append").parquet(folder.path)
        index.destroy()
    return spark.read.schema(leaks.schema).parquet(folder.path)


def build_leak_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best match in `leaks`, if any, for each row of `docs`."""
    best_match = F.min(
        struct(-col("similarity"), "item_id", "start", "end", "similarity")
    )
    summary = (
        leaks.distinct()
        .groupBy("doc_id", "text_hash")
        .agg(count("*").alias("items"), best_match.alias("best"))
    )
    summary = broadcast_if_few(materialize(summary))

    def get_best_match_field(name: str) -> Column:
        return summary["best"][name].alias(name)

    return join_documents(docs, summary, "left").select(
        docs["doc_id"],
        summary["items"].isNotNull().alias("contaminated"),
        coalesce(summary["items"], lit(0)).alias("n_items"),
        coalesce(get_best_match_field("similarity"), lit(0.0)).alias("similarity"),
        *map(get_best_match_field, ("item_id", "start", "end")),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of `docs` that have no match in `leaks`, keeping all columns."""
    return join_documents(
        docs, broadcast_if_few(leaks.select("doc_id", "text_hash")), "left_anti"
    )


class _WeightedShingles:
    """Weighted shingles for a batch of texts. A window is a contiguous range of shingles."""

    def __init__(self, texts: Sequence[str], size: int):
        tokens = words(texts)
        self.hashes, word_starts, word_stops, self.bounds = build_shingles(tokens, size)
        letter_offsets = prefix_sums(tokens.ends - tokens.starts)
        self.weights = letter_offsets[word_stops] - letter_offsets[word_starts]
        self.starts = tokens.starts[word_starts]
        self.ends = tokens.ends[word_stops - 1]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def simhashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute an 8-byte SimHash per window: the bitwise weighted majority of its shingle hashes."""
        size = len(self.hashes) + 1
        is_covered = (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
            )
            > 0
        )
        covered = np.flatnonzero(is_covered)
        covered_offsets = prefix_sums(is_covered)
        bits = np.unpackbits(self.hashes[covered].view(np.uint8).reshape(-1, 8), axis=1)
        votes = prefix_sums(
            (2 * bits.view(np.int8) - 1) * self.weights[covered, None].astype(np.int32),
            np.int32,
        )
        return np.packbits(
            votes[covered_offsets[stops]] - votes[covered_offsets[starts]] > 0, axis=1
        )


def _owned(hashes: np.ndarray, item_indices: np.ndarray) -> np.ndarray:
    """Return a composite hash for each (shingle hash, item index) pair."""
    return hashes + mix64(item_indices.astype(np.uint64))


class _ItemIndex:
    """Fingerprint index for one benchmark chunk, with one multi-index per item length."""

    def __init__(self, items: Sequence[tuple[int | None, str]], config: MatchConfig):
        self._matching = config
        self._ids = [item_id for item_id, _ in items]
        self._items = _WeightedShingles(
            [text for _, text in items], config.shingle_words
        )
        lengths = np.diff(self._items.bounds)
        self._lengths = np.unique(lengths[lengths > 0])
        self._members = [np.flatnonzero(lengths == length) for length in self._lengths]
        self._tables = [
            MultiIndex(
                self._fingerprints(members),
                config.radius if len(members) <= _SMALL_ITEM_COUNT else None,
            )
            for members in self._members
        ]
        self._maybe_known = np.zeros(16 << len(self._items.hashes).bit_length(), bool)
        self._maybe_known[self._slots(self._items.hashes)] = True
        self._item_weights = np.diff(
            prefix_sums(self._items.weights)[self._items.bounds]
        )
        self._owned = np.sort(
            _owned(self._items.hashes, np.repeat(np.arange(len(lengths)), lengths))
        )

    def leaks(self, texts: Sequence[str]) -> list[list[tuple]]:
        """For each text, return the best-matching window of every item it contains."""
        shingles = _WeightedShingles(texts, self._matching.shingle_words)
        best_matches = [{} for _ in texts]
        offsets = text_offsets(texts)
        for starts, stops, items in self._candidates(shingles):
            similarities = self._similarities(shingles, starts, stops, items)
            verified = np.flatnonzero(similarities >= self._matching.similarity)
            for i, doc_idx in zip(
                verified, shingles.text_of(starts[verified]), strict=True
            ):
                if similarities[i] > best_matches[doc_idx].get(items[i], (0,))[0]:
                    span = (
                        shingles.starts[starts[i]] - offsets[doc_idx],
                        shingles.ends[stops[i] - 1] - offsets[doc_idx],
                    )
                    best_matches[doc_idx][items[i]] = (similarities[i], *span)
        return [
            [(self._ids[item], *match) for item, match in matches.items()]
            for matches in best_matches
        ]

    def _fingerprints(self, items: np.ndarray) -> np.ndarray:
        bounds = self._items.bounds
        batches = np.array_split(
            items, np.diff(bounds)[items].sum() // _WINDOWS_PER_BATCH + 1
        )
        return np.concatenate(
            [
                self._items.simhashes(bounds[batch], bounds[batch + 1])
                for batch in batches
            ]
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._maybe_known) - 1)

    def _candidates(
        self, shingles: _WeightedShingles
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (starts, stops, items) batches of windows within the radius of an item, sorted by item and start."""
        for starts, stops, length_indices in self._windows(shingles):
            fingerprints = shingles.simhashes(starts, stops)
            for length_idx in np.unique(length_indices):
                length_group = np.flatnonzero(length_indices == length_idx)
                query_indices, rows = self._tables[length_idx].within(
                    fingerprints[length_group], self._matching.radius
                )
                if len(query_indices):
                    order = np.lexsort((query_indices, rows))
                    windows = length_group[query_indices[order]]
                    yield starts[windows], stops[windows], self._members[length_idx][
                        rows[order]
                    ]

    def _similarities(
        self,
        shingles: _WeightedShingles,
        starts: np.ndarray,
        stops: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Compute the exact weighted Jaccard similarity between each window and its item.

        Windows are flattened into one array, where those of the same item overlap as they do in the text. A
        shingle occurring n times in the item counts towards the intersection of windows that contain it but not its
        nth previous occurrence. Those windows are consecutive, so a cumulative sum gives all intersection weights.
        """
        new_starts = np.where(
            np.diff(items, prepend=-1) == 0,
            np.maximum(starts, np.roll(stops, 1)),
            starts,
        )
        positions = ranges(new_starts, stops - new_starts)
        flat_stops = np.cumsum(stops - new_starts)
        flat_starts = flat_stops - (stops - starts)
        weights = shingles.weights[positions]

        keys = _owned(shingles.hashes[positions], np.repeat(items, stops - new_starts))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        counts_in_item = np.searchsorted(self._owned, keys, "right") - np.searchsorted(
            self._owned, keys
        )
        nth_previous = np.arange(len(order)) - counts_in_item
        excluded = np.where(
            nth_previous >= np.searchsorted(keys, keys),
            order.take(nth_previous, mode="clip"),
            -1,
        )
        first = np.maximum(
            np.searchsorted(flat_stops, order, "right"),
            np.searchsorted(flat_starts, excluded, "right"),
        )
        stop = np.searchsorted(flat_starts, order, "right")

        added, removed = (
            np.bincount(bound, weights[order], len(starts) + 1)
            for bound in (first, stop)
        )
        overlap = np.cumsum(added - removed)[:-1]
        cum_weights = prefix_sums(weights)
        return overlap / (
            cum_weights[flat_stops]
            - cum_weights[flat_starts]
            + self._item_weights[items]
            - overlap
        )

    def _windows(
        self, shingles: _WeightedShingles
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (starts, stops, length indices) for all windows that could meet the similarity threshold."""
        if not len(self._lengths):
            return
        # `surplus` is non-decreasing from start to stop only if benchmark shingles have the required share of weight.
        threshold = int(self._matching.similarity * 1024)
        surplus = prefix_sums(
            shingles.weights
            * (1024 * self._maybe_known.take(self._slots(shingles.hashes)) - threshold)
        )
        suffix_max = np.maximum.accumulate(surplus[::-1])[::-1][self._lengths[0] :]
        text_starts = shingles.bounds[:-1][np.diff(shingles.bounds) > 0]
        candidate_starts = np.union1d(
            np.flatnonzero(suffix_max >= surplus[: len(suffix_max)]), text_starts
        )

        batch_size = max(1, _WINDOWS_PER_BATCH // len(self._lengths))
        for offset in range(0, len(candidate_starts), batch_size):
            starts = candidate_starts[offset : offset + batch_size, None]
            doc_indices = shingles.text_of(starts)
            stops = np.minimum(starts + self._lengths, shingles.bounds[doc_indices + 1])
            is_valid = (stops - starts == self._lengths) | (
                starts == shingles.bounds[doc_indices]
            )
            rows, length_indices = np.nonzero(
                is_valid & (surplus[stops] >= surplus[starts])
            )
            if len(rows):
                yield starts[rows, 0], stops[rows, length_indices], length_indices
