"""Block compression of token ids with a static range asymmetric numeral system (rANS).

The id at position `i` is assigned to coder `i mod lanes`. All coders share one stream of 32-bit words,
so each step is vectorised across them (Giesen, "Interleaved entropy coders", 2014).

Block layout (little-endian):

    header       magic, lanes, ids per segment, total ids
    checkpoints  per segment: its word offset, the CRC-32 of its ids, the state of every coder
    words        the encoded stream
    checksum     the CRC-32 of all the above

Each segment can be decoded and verified independently from its checkpoint.
"""

import struct
import zlib

import numpy as np

PRECISION = 20
MAX_LANES = 512
SEGMENT_STEPS = 512

_MAGIC = b"rAN1"
_HEADER = struct.Struct("<4sIIQ")
_CHECKSUM = struct.Struct("<I")
_STATE_LOWER_BOUND = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Normalise `counts` to sum to 2^PRECISION, giving every observed id a frequency of at least 1."""
    is_present = counts > 0
    free_slots = (1 << PRECISION) - int(is_present.sum())
    if free_slots < 0:
        raise ValueError(f"more than 2^{PRECISION} different ids")
    cdf = np.cumsum(counts) / max(counts.sum(), 1)
    return np.diff(np.rint(cdf * free_slots).astype(np.int64), prepend=0) + is_present


def _checkpoint_type(lanes: int) -> np.dtype:
    return np.dtype([("word", "<i8"), ("crc", "<u4"), ("states", "<u8", (lanes,))])


class RansCodec:
    """Encodes and decodes blocks using a fixed table from `frequencies`."""

    def __init__(self, table: np.ndarray):
        self._width = table.astype(np.uint64)
        self._first_slot = np.cumsum(self._width) - self._width
        self._id_of_slot = np.repeat(np.arange(len(table), dtype=np.int32), table)

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode `ids` as a block. Short blocks use fewer lanes, since each lane costs eight bytes per segment."""
        lanes = min(MAX_LANES, len(ids) // SEGMENT_STEPS + 1)
        segment_size = lanes * SEGMENT_STEPS
        checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_type(lanes))
        states = np.full(lanes, _STATE_LOWER_BOUND, np.uint64)
        streams = []
        for i in reversed(range(len(checkpoints))):
            segment = ids[i * segment_size : (i + 1) * segment_size].astype("<u4")
            streams.insert(0, self._push(segment, states))
            checkpoints[i] = (0, zlib.crc32(segment), states)
        checkpoints["word"][1:] = np.cumsum([len(stream) for stream in streams[:-1]])
        body = b"".join(
            [
                _HEADER.pack(_MAGIC, lanes, segment_size, len(ids)),
                checkpoints.tobytes(),
                *streams,
            ]
        )
        return body + _CHECKSUM.pack(zlib.crc32(body))

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the ids `start:stop` of a block, decoding only the segments that contain them."""
        body = memoryview(block)[: -_CHECKSUM.size]
        checksum = block[-_CHECKSUM.size :]
        if (
            body[: len(_MAGIC)] != _MAGIC
            or _CHECKSUM.pack(zlib.crc32(body)) != checksum
        ):
            raise CorruptBlockError("the block does not match its checksum")
        _, lanes, segment_size, total_ids = _HEADER.unpack_from(body)
        checkpoints = np.frombuffer(
            body, _checkpoint_type(lanes), -(-total_ids // segment_size), _HEADER.size
        )
        stream = np.frombuffer(body, "<u4", offset=_HEADER.size + checkpoints.nbytes)

        stop = total_ids if stop is None else min(stop, total_ids)
        segments = [np.empty(0, "<u4")]
        for i in range(start // segment_size, -(-stop // segment_size)):
            word_offset, crc, states = checkpoints[i]
            count = min(segment_size, total_ids - i * segment_size)
            segments.append(self._pop(count, states.copy(), stream[word_offset:]))
            if zlib.crc32(segments[-1]) != crc:
                raise CorruptBlockError("the decoded ids do not match their checksum")
        return np.concatenate(segments)[start % segment_size :][: stop - start]

    def _push(self, ids: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Encode `ids` in reverse, updating `states` in place. Return the emitted words in decoding order."""
        freqs = self._width.take(ids)
        cum_freqs = self._first_slot.take(ids)
        if not freqs.all():
            raise ValueError("an id has no frequency")
        emitted = []
        for offset in reversed(range(0, len(ids), len(states))):
            freq = freqs[offset : offset + len(states)]
            state = states[: len(freq)]
            (renorm_lanes,) = (state >> (63 - PRECISION) >= freq).nonzero()
            emitted.append(state[renorm_lanes])
            state[renorm_lanes] = emitted[-1] >> 32
            quotient, remainder = np.divmod(state, freq)
            np.add(
                quotient << PRECISION,
                remainder + cum_freqs[offset : offset + len(states)],
                out=state,
            )
        return np.concatenate(emitted[::-1]).astype("<u4")

    def _pop(self, count: int, states: np.ndarray, stream: np.ndarray) -> np.ndarray:
        ids, cursor = np.empty(count, "<u4"), 0
        for offset in range(0, count, len(states)):
            states = states[: count - offset]
            slot = states & ((1 << PRECISION) - 1)
            symbols = self._id_of_slot.take(slot.view(np.int64)).astype(np.intp)
            ids[offset : offset + len(states)] = symbols
            states = (
                self._width[symbols] * (states >> PRECISION)
                + slot
                - self._first_slot[symbols]
            )
            (renorm_lanes,) = (states < _STATE_LOWER_BOUND).nonzero()
            next_words = stream[cursor : cursor + len(renorm_lanes)]
            if len(next_words) < len(renorm_lanes):
                raise CorruptBlockError("the block ends before its ids do")
            states[renorm_lanes] = (states[renorm_lanes] << 32) | next_words
            cursor += len(renorm_lanes)
        return ids
