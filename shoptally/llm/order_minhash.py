"""Order MinHash sketches (Marçais et al., 2019) and banded alignment to verify candidate pairs.

Both represent a text as a sequence of shingle hashes. The similarity of two texts is the fraction of
matching columns in their optimal alignment, where each unmatched shingle is an insertion or a deletion.
This equals the Jaccard similarity when shared passages are in the same order; reordering lowers it.
"""

import math

import numpy as np

from shoptally.llm.words import mix64

_RANKS_PER_BATCH = 1 << 18
_ROWS_PER_BATCH = 128
_MIN_BAND_WIDTH = 16


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Assign a distinct hash to each repeat of a shingle so that every occurrence is counted."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return shingles
    occurrence = np.empty(len(shingles), np.uint64)
    occurrence[np.argsort(shingles, kind="stable")] = np.arange(
        len(shingles)
    ) - np.searchsorted(sorted_shingles, sorted_shingles)
    return shingles ^ mix64(occurrence)


class Sketcher:
    """Selects the `sketch_size` lowest-ranked shingles, in text order, under `num_sketches` random permutations."""

    def __init__(self, num_sketches: int, sketch_size: int):
        seeds = mix64(np.arange(1, num_sketches + sketch_size + 1, dtype=np.uint64)) | 1
        self._orders = seeds[:num_sketches]
        self._places = seeds[num_sketches:]

    def keys(self, shingles: np.ndarray, labelled: np.ndarray) -> np.ndarray:
        """Return one hash per sketch. For similarity s, each collides with probability about s ** sketch_size."""
        sketch_size = min(len(self._places), len(shingles))
        if not sketch_size:
            return np.empty(0, np.int64)
        batch_size = _RANKS_PER_BATCH // len(shingles) + 1
        positions = [
            np.sort(
                np.argpartition(
                    self._orders[start : start + batch_size, None] * labelled,
                    sketch_size - 1,
                )[:, :sketch_size]
            )
            for start in range(0, len(self._orders), batch_size)
        ]
        return (
            shingles[np.concatenate(positions)] @ self._places[:sketch_size]
            + self._orders
        ).view(np.int64)


def parity(labelled: np.ndarray, bits_per_shingle: int = 2) -> bytes:
    """Build a bitmap in which each bit is the parity of the number of shingles that hash to it.

    The bitmap has at least `bits_per_shingle` (a power of two) bits for each shingle. Shared shingles
    cancel out, so the Hamming distance of two bitmaps is a lower bound on the number of unshared shingles.
    """
    num_bits = bits_per_shingle << max(7, len(labelled).bit_length())
    positions = labelled & np.uint64(num_bits - 1)
    bitmap = np.zeros(num_bits // 64, np.uint64)
    np.bitwise_xor.at(bitmap, positions >> 6, np.uint64(1) << (positions & 63))
    return bitmap.tobytes()


def fold_parity(bitmap: bytes, num_bytes: int) -> np.ndarray:
    """XOR-fold a `parity` bitmap down to `num_bytes` and return it as 64-bit words."""
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint64).reshape(-1, num_bytes // 8)
    )


def max_edit_distance(
    total_length: int | np.ndarray, threshold: float
) -> float | np.ndarray:
    """Return how many unmatched shingles the similarity `threshold` allows for a combined `total_length`."""
    return total_length * (1 - threshold) / (1 + threshold) + 1e-6


def are_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Return whether the exact similarity of two shingle sequences is at least `threshold`.

    Shingles missing from the other text can never match, so they are dropped first. Most duplicates then
    align on the main diagonal. Otherwise, the band widens until it covers every alignment with enough matches.
    """
    total_length = len(left) + len(right)
    min_matches = math.ceil(
        (total_length - math.floor(max_edit_distance(total_length, threshold))) / 2
    )
    shorter, longer = sorted(
        (_filter_shared_shingles(left, right), _filter_shared_shingles(right, left)),
        key=len,
    )
    if np.count_nonzero(shorter == longer[: len(shorter)]) >= min_matches:
        return True
    max_band = len(shorter) - min_matches
    band = min(_MIN_BAND_WIDTH, max_band)
    while band >= 0:
        if _aligns_in_band(shorter, longer, band, min_matches):
            return True
        band = min(8 * band, max_band) if band < max_band else -1
    return False


def _filter_shared_shingles(shingles: np.ndarray, other: np.ndarray) -> np.ndarray:
    if not len(other):
        return other
    sorted_other = np.sort(other)
    return shingles[
        sorted_other.take(np.searchsorted(sorted_other, shingles), mode="clip")
        == shingles
    ]


def _aligns_in_band(
    shorter: np.ndarray, longer: np.ndarray, band: int, min_matches: int
) -> bool:
    """Check for a common subsequence of length `min_matches` within about `band` diagonals of the direct path.

    Uses bit-parallel LCS (Hyyrö, 2004): each row of the DP table is one integer with a 0 bit for every
    column where the LCS length increases. The row is a sliding window over the columns in the band.
    """
    matches = row = low = high = 0
    for start in range(0, len(shorter), _ROWS_PER_BATCH):
        shift = max(0, start - band) - low
        matches += shift - (row & ((1 << shift) - 1)).bit_count()
        low += shift
        overlap = high - low
        high = min(
            len(longer), start + _ROWS_PER_BATCH + band + len(longer) - len(shorter)
        )
        band_mask = (1 << (high - low)) - 1
        row = row >> shift | band_mask >> overlap << overlap
        is_match = shorter[start : start + _ROWS_PER_BATCH, None] == longer[low:high]
        for match_mask in np.packbits(is_match, axis=1, bitorder="little"):
            match_bits = row & int.from_bytes(match_mask, "little")
            row = (row + match_bits | row - match_bits) & band_mask
        missing_matches = min_matches - (matches + high - low - row.bit_count())
        if not 0 < missing_matches <= len(shorter) - start - _ROWS_PER_BATCH:
            return missing_matches <= 0
    return False
