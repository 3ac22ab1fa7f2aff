"""Encode full texts as token ids using a tokenizer file from the `tokenizers` library."""

import json
import os
from collections.abc import Callable, Iterable
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shoptally.llm.tasks import iter_chunks, packed_bytes, prefix_sums

_MAX_CACHE_BYTES = 1 << 25
_BYTES_PER_CALL = 1 << 13

# The leading and second-to-last UTF-8 bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_SPACES, _PUNCTUATION = b" \n", b"!,.:;?"


class TextEncoder:
    """Batch encoder whose ids exactly match `Tokenizer.encode(text, add_special_tokens=False)`.

    Byte-level tokenizers never merge across word boundaries, so texts are split at those boundaries
    and repeated pieces are encoded only once. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_at_words = _splits_at_word_boundaries(json.loads(definition))
        self._known = _TokenCache()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype(
            np.uint16 if self.vocabulary_size <= 1 << 16 else np.uint32
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as the raw bytes of an `id_type` array."""
        data, text_offsets = packed_bytes(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        if self._cuts_at_words:
            is_split_point[_find_word_boundaries(data)] = True
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)

        pieces = _array_from_buffers(
            pa.large_string(), data, split_points
        ).dictionary_encode()
        token_bytes, piece_offsets = packed_bytes(
            self._known.get(pieces.dictionary, self._tokenize).take(pieces.indices)
        )
        return _array_from_buffers(
            pa.large_binary(),
            token_bytes,
            piece_offsets[np.searchsorted(split_points, text_offsets)],
        ).cast(pa.binary())

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        list_type = pa.large_list(pa.from_numpy_dtype(self.id_type))
        encoded_chunks = []
        for chunk in iter_chunks(pieces, size=_BYTES_PER_CALL):
            texts = pieces[chunk].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            encoded_chunks.append(
                pa.array([encoding.ids for encoding in encodings], list_type)
            )
        token_ids = pa.chunked_array(encoded_chunks, list_type).combine_chunks()
        offsets = (
            prefix_sums(token_ids.value_lengths().to_numpy()) * self.id_type.itemsize
        )
        return _array_from_buffers(
            pa.large_binary(), token_ids.values.to_numpy(), offsets
        )


class _TokenCache:
    """Cache of token ids for recently used pieces. Arrow arrays use a fifth of the memory of a dict."""

    def __init__(self):
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())
        self._ages = np.empty(0, np.int32)

    def get(
        self, unique_pieces: pa.Array, tokenize: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        if self._pieces.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            is_recent = self._ages < np.median(self._ages)
            self._pieces, self._ids = self._pieces.filter(is_recent), self._ids.filter(
                is_recent
            )
            self._ages = self._ages[is_recent]

        input_indices = (
            pc.index_in(self._pieces, unique_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = unique_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )

        self._pieces = pa.concat_arrays([self._pieces, cache_misses])
        self._ids = pa.concat_arrays([self._ids, tokenize(cache_misses)])
        self._ages = np.pad(
            np.where(input_indices < 0, self._ages + 1, 0), (0, len(cache_misses))
        )
        return self._ids.take(cache_indices)


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TextEncoder:
    """Return the encoder shared by a Python worker's tasks. It is single-threaded, as a task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(definition)


def _splits_at_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and not any(map(_may_span_boundary, definition["added_tokens"]))
    )


def _may_span_boundary(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return is_context_sensitive or not set(token["content"].encode()).isdisjoint(
        _SPACES + _PUNCTUATION
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return split offsets: before whitespace following text, after a lone newline, and between a letter and punctuation."""

    def is_in(values: np.ndarray, byte_set: Iterable[int]) -> np.ndarray:
        return np.isin(np.arange(256), list(byte_set)).take(values)

    positions = np.flatnonzero(data[2:] <= max(_PUNCTUATION)) + 2
    byte = data[positions]
    prev_byte = data[positions - 1]
    after_text = (prev_byte > ord(" ")) & ~(
        (prev_byte >= 0x80) & is_in(data[positions - 2], _MULTIBYTE_SPACE_BYTES)
    )
    after_letter = is_in(prev_byte, ascii_letters.encode())
    is_boundary = (after_text & is_in(byte, _SPACES)) | (
        after_letter & is_in(byte, _PUNCTUATION)
    )
    line_starts = (
        positions[after_text & (byte == ord("\n")) & (positions + 1 < len(data))] + 1
    )
    starts_with_text = (data[line_starts] > ord(" ")) & ~is_in(
        data[line_starts], _MULTIBYTE_SPACE_LEAD_BYTES
    )
    return np.concatenate([positions[is_boundary], line_starts[starts_with_text]])


def _array_from_buffers(
    data_type: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
