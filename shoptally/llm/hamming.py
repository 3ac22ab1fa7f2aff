"""Multi-index hashing (Norouzi, Punjani and Fleet, 2012) to find all binary codes within a Hamming radius.

A code is a row of `m` substrings, and each substring has its own hash table. If two codes differ in at
most `m * t + a` bits, then by the pigeonhole principle one of the first `a + 1` substrings differs in
at most `t` bits, or one of the others in fewer. Probing only those buckets gives no false negatives.
"""

from functools import lru_cache

import numpy as np

from shoptally.llm.tasks import prefix_sums, ranges

_ENTRIES_PER_BATCH = 1 << 18
_NOT_PENDING = np.iinfo(np.uint16).max


class MultiIndex:
    """Hash tables over `codes`, a matrix of 8-bit or 16-bit substrings whose rows fill whole 64-bit words.

    If `max_radius` is set, each code is replicated to all neighbouring buckets for that radius. Searches
    then probe only one bucket per table but cannot exceed `max_radius`. This suits small indexes.
    """

    def __init__(self, codes: np.ndarray, max_radius: int | None = None):
        self._substrings = codes.shape[1]
        self._bits = 8 * codes.itemsize
        self._words = _words(codes)
        self._reach = max_radius
        tables, masks = _build_probes(self._substrings, self._bits, max_radius)
        buckets = (codes.take(tables, axis=1) ^ masks).ravel()
        self._rows = np.argsort(buckets) // len(masks)
        self._sizes = np.bincount(
            buckets, minlength=self._substrings << self._bits
        ).astype(np.int32)
        self._starts = prefix_sums(self._sizes, np.int32)
        self._occupied = self._sizes > 0

    def __len__(self) -> int:
        return self._words.shape[1]

    def within(self, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return (indices into `codes`, indexed rows) for all pairs that differ in at most `radius` bits."""
        if self._reach is not None and radius > self._reach:
            raise ValueError(f"this index reaches only {self._reach} bits")
        tables, masks = _build_probes(
            self._substrings, self._bits, radius if self._reach is None else None
        )
        query_words = _words(codes)
        row_count = self._words.shape[1]
        batch_size = max(
            1, _ENTRIES_PER_BATCH // (len(masks) + self._substrings * row_count)
        )
        pairs = [np.empty(0, np.int64)]
        for offset in range(0, len(codes), batch_size):
            probed = (
                codes[offset : offset + batch_size].take(tables, axis=1) ^ masks
            ).ravel()
            hits = np.flatnonzero(self._occupied.take(probed))
            buckets = probed[hits]
            sizes = self._sizes[buckets]
            query_indices = np.repeat(hits // len(masks) + offset, sizes)
            rows = self._rows[ranges(self._starts[buckets], sizes)]
            distances = np.zeros(len(rows), np.uint16)
            for query_word, indexed_word in zip(query_words, self._words, strict=True):
                distances += np.bitwise_count(
                    query_word[query_indices] ^ indexed_word[rows]
                )
            matches = np.flatnonzero(distances <= radius)
            pair_keys = np.sort(query_indices[matches] * row_count + rows[matches])
            pairs.append(pair_keys[np.diff(pair_keys, prepend=-1) > 0])
        return np.divmod(np.concatenate(pairs), max(row_count, 1))

    def probe(self, code: np.ndarray, radii: range) -> np.ndarray:
        """Return the rows in the buckets that `radii` add to a search for `code`, once per matching table.

        Radius `m * t + a` adds the buckets of table `a` that differ from the code in exactly `t` bits.
        """
        tables, masks, bounds = _probes_by_radius(self._substrings, self._bits)
        new_probes = slice(bounds[radii.start], bounds[radii.stop])
        buckets = code.take(tables[new_probes]) ^ masks[new_probes]
        buckets = buckets.compress(self._occupied.take(buckets))
        return self._rows.take(
            ranges(self._starts.take(buckets), self._sizes.take(buckets))
        )

    def distances(self, code: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the Hamming distance from `code` to each of `rows`."""
        distances = np.zeros(len(rows), np.uint16)
        for query_word, indexed_word in zip(
            _words(code[None]), self._words, strict=True
        ):
            distances += np.bitwise_count(query_word ^ indexed_word.take(rows))
        return distances


class IncrementalRadiusSearch:
    """An expanding-radius search around one `code` that probes each bucket at most once.

    Probes also return rows outside the radius. Their distances are cached until the radius includes them.
    """

    def __init__(self, index: MultiIndex, code: np.ndarray):
        self._index = index
        self._code = code
        self._radius = -1
        self._is_met = np.zeros(len(index), bool)
        self._waiting = np.full(len(index), _NOT_PENDING, np.uint16)

    def widen(self, radius: int) -> np.ndarray:
        """Return the rows within `radius` that no earlier call has returned, in ascending order."""
        previous_radius = self._radius
        radius = min(radius, 8 * self._code.nbytes)
        if radius <= previous_radius:
            return np.empty(0, np.int64)
        was_seen = self._is_met.copy()
        self._is_met[
            self._index.probe(self._code, range(previous_radius + 1, radius + 1))
        ] = True
        new_rows = np.flatnonzero(self._is_met ^ was_seen)
        self._waiting[new_rows] = self._index.distances(self._code, new_rows)
        matches = np.flatnonzero(self._waiting <= radius)
        self._waiting[matches], self._radius = _NOT_PENDING, radius
        return matches


def _words(codes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.ascontiguousarray(codes).view(np.uint64).T)


@lru_cache(maxsize=32)
def _build_probes(
    substrings: int, bits: int, radius: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each probe's table index and the XOR mask that maps a substring to a bucket.

    If `radius` is None, only each substring's exact-match bucket is probed.
    """
    if radius is None:
        return np.arange(substrings), np.arange(substrings) << bits
    popcounts = np.bitwise_count(np.arange(1 << bits)).astype(np.int16)
    masks = np.flatnonzero(
        popcounts * substrings + np.arange(substrings, dtype=np.int16)[:, None]
        <= radius
    )
    return masks >> bits, masks


@lru_cache(maxsize=2)
def _probes_by_radius(
    substrings: int, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all probes (see `_build_probes`) sorted by the radius that adds them, and each radius's start offset."""
    tables, substring_masks = np.divmod(np.arange(substrings << bits), 1 << bits)
    radii = np.bitwise_count(substring_masks).astype(np.int64) * substrings + tables
    masks = np.argsort(radii, kind="stable")
    return tables[masks], masks, prefix_sums(np.bincount(radii))
