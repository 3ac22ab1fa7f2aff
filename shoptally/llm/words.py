"""Vectorized extraction of words and word shingles as arrays of 64-bit hashes.

A word is a run of letters, marks and digits. Case, punctuation and whitespace are ignored.
"""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from shoptally.llm.tasks import prefix_sums, ranges

SEPARATOR = "\0"

_SPANS_AT_ONCE = 1 << 14

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_2)
    return values ^ (values >> 31)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return an order-sensitive, position-independent hash of each `values[start:end]`. Offsets must be sorted."""
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SPANS_AT_ONCE):
        batch = slice(batch_start, batch_start + _SPANS_AT_ONCE)
        offset = starts[batch_start]
        hashes[batch] = _polynomial_hashes(
            values[offset : ends[batch][-1]],
            starts[batch] - offset,
            ends[batch] - offset,
        )
    return hashes


def _polynomial_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    powers = np.cumprod(np.full(len(values) + 1, _GOLDEN, np.uint64))
    prefix_hashes = prefix_sums(values * powers[:-1], np.uint64)
    inverse_powers = powers[len(values) - starts] * np.uint64(
        pow(_GOLDEN, -len(values), 1 << 64)
    )
    return mix64((prefix_hashes[ends] - prefix_hashes[starts]) * inverse_powers)


def fold_code_points(text: str, categories: str) -> np.ndarray:
    """Return the lowercased code points of `text`, with 0 for any outside the given major Unicode `categories`."""
    return _build_folding_table(categories).take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    )


@cache
def _build_folding_table(categories: str) -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    included_codes = [
        code
        for code in range(len(table))
        if unicodedata.category(chr(code))[0] in categories
    ]
    table[included_codes] = [ord(chr(code).lower()[0]) for code in included_codes]
    return table


class Spans(NamedTuple):
    """Hashed spans for a batch of texts. Entries `bounds[i]:bounds[i + 1]` belong to text `i`."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def by_text(self) -> list[np.ndarray]:
        return np.split(self.hashes, self.bounds[1:-1])


def text_offsets(texts: Sequence[str]) -> np.ndarray:
    """Return each text's start offset after joining with `SEPARATOR`, plus the offset where the next would start."""
    return prefix_sums(np.array([len(text) + 1 for text in texts], np.int64))


def words(texts: Sequence[str]) -> Spans:
    """Extract hashed word spans from `texts`. Starts and ends are code point offsets, as in `text_offsets`."""
    code_points = fold_code_points(SEPARATOR.join(texts), "LMN")
    boundaries = np.flatnonzero(np.diff(code_points != 0, prepend=False, append=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Spans(
        span_hashes(code_points, starts, ends),
        starts,
        ends,
        np.searchsorted(starts, text_offsets(texts)),
    )


def build_shingles(word_spans: Spans, size: int) -> Spans:
    """Build all shingles of `size` words. Starts and ends are word offsets.

    A shorter text produces a single shingle if it has at least one word.
    """
    word_counts = np.diff(word_spans.bounds)
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    starts = ranges(word_spans.bounds[:-1], shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, size), shingle_counts)
    return Spans(
        span_hashes(word_spans.hashes, starts, ends),
        starts,
        ends,
        prefix_sums(shingle_counts),
    )
