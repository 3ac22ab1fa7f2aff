"""Tests for lossless token ID round trips and corruption detection."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptally.llm import queries, rans, token_store
from shoptally.llm.tokenizing import TextEncoder
from tests.compare import collect_rows
from tests.llm.corpora import documents, text, with_clashing_columns

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "a",
    "é",
    "à",
    "'s",
    "7",
    "!",
    "😀",
]
EDGE_CASE_FRAGMENTS += [".", "'", "<|endoftext|>"]


def tokenizer_file(name=queries.TOKENIZER_NAME):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def generate_skewed_ids(count):
    return np.random.default_rng(count).zipf(1.3, count) % 50_000


def build_coder(ids):
    return rans.RansCodec(rans.frequencies(np.bincount(ids, minlength=50_000)))


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 5_000, 262_144, 600_001])
def test_block_round_trip_preserves_ids(count):
    ids = generate_skewed_ids(count)
    codec = build_coder(ids)
    assert np.array_equal(codec.decode(codec.encode(ids)), ids)


def test_block_size_is_close_to_entropy_bound():
    ids = generate_skewed_ids(1 << 20)
    counts = np.bincount(ids)
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8
    assert len(build_coder(ids).encode(ids)) < 1.03 * entropy_bytes
    constant_ids = np.full(1000, 7)
    assert np.array_equal(
        build_coder(constant_ids).decode(
            build_coder(constant_ids).encode(constant_ids)
        ),
        constant_ids,
    )


@pytest.mark.parametrize(
    ("start", "stop"),
    [(0, 1), (262_143, 262_145), (300_000, 300_000), (524_288, 600_001)],
)
def test_decoding_can_begin_at_any_checkpoint(start, stop):
    ids = generate_skewed_ids(600_001)
    codec = build_coder(ids)
    assert np.array_equal(codec.decode(codec.encode(ids), start, stop), ids[start:stop])


def test_detects_bit_flips_truncation_and_wrong_frequency_table():
    ids = generate_skewed_ids(5_000)
    block = build_coder(ids).encode(ids)
    flipped_blocks = (
        block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :]
        for i in range(0, len(block), 97)
    )
    for corrupt_block in (*flipped_blocks, block[:-9], b""):
        with pytest.raises(rans.CorruptBlockError):
            build_coder(ids).decode(corrupt_block)
    with pytest.raises(rans.CorruptBlockError):
        build_coder(generate_skewed_ids(4_000)).decode(block)


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_reference_tokenizer(name):
    encoder = TextEncoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(name))

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        actual = [
            np.frombuffer(ids, encoder.id_type).tolist()
            for ids in encoder.encode(pa.array(texts)).to_pylist()
        ]
        assert actual == [
            reference_tokenizer.encode(content, add_special_tokens=False).ids
            for content in texts
        ]

    assert_matches_reference()


def test_store_contains_all_rows_ordered_by_doc_id(spark, folder):
    rows = [(i * 7 % 60, text(i, 40)) for i in range(60)]
    rows += [
        (None, "no id"),
        (-5, None),
        (61, ""),
        (62, text("long", 30_000)),
        *[(63, "again and again")] * 40,
    ]
    token_store.write_tokens(
        with_clashing_columns(documents(spark, rows)),
        folder.path,
        tokenizer_file(),
        block_ids=500,
        shard_ids=9_000,
    )

    reference_tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    start = 0
    for doc_id, content in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        ids = [
            *reference_tokenizer.encode(content or "", add_special_tokens=False).ids,
            0,
        ]
        expected.append((doc_id, start, np.array(ids, "<u4").tobytes()))
        start += len(ids)

    def read_stored_rows(**options):
        return collect_rows(
            token_store.read_tokens(spark, folder.path, **options).orderBy("start")
        )

    assert len((folder / "blocks").names("part-")) > 3
    assert read_stored_rows() == expected
    assert read_stored_rows(doc_range=(10, 13)) == expected[11:15]


def test_digests_match_stored_ids(spark):
    ids = np.array([15496, 995, 0], "<u4")
    digests = collect_rows(
        queries.round_trip_token_digests(
            documents(spark, [(4, "Hello world"), (2, None)])
        )
    )
    assert sorted(digests) == [
        (2, 0, 1, zlib.crc32(bytes(4))),
        (4, 1, 3, zlib.crc32(ids)),
    ]
    assert collect_rows(queries.round_trip_token_digests(documents(spark, []))) == []


def test_existing_store_is_not_overwritten(spark, folder):
    token_store.write_tokens(documents(spark, ["first"]), folder.path, tokenizer_file())
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        token_store.write_tokens(
            documents(spark, ["second"]), folder.path, tokenizer_file()
        )
