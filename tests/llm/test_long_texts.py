"""Test that hashing long texts in chunks bounds memory usage without changing results."""

import tracemalloc

import numpy as np
import pytest

from shoptally.llm import language, words
from tests.llm.corpora import text


def shingled(content):
    return words.build_shingles(words.words([content, "", "two words"]), 5)


@pytest.mark.parametrize("compute", [shingled, language.features])
@pytest.mark.parametrize("size", [1, 2, 7])
def test_result_is_independent_of_chunk_size(monkeypatch, compute, size):
    content = text(0, 60, "fr")
    expected = compute(content)
    monkeypatch.setattr(words, "_SPANS_AT_ONCE", size)
    monkeypatch.setattr(language, "_RUNS_AT_ONCE", size)
    np.testing.assert_equal(compute(content), expected)


@pytest.mark.parametrize("compute", [shingled, language.features])
def test_peak_memory_is_under_twenty_bytes_per_character(compute):
    long_text = f"{text(0, 10_000)}.\n" * 30
    compute("the table of letters is built once")
    tracemalloc.start()
    compute(long_text)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 20 * len(long_text)
