"""Tests for repeated span removal, checked against a single-pass, set-based reference."""

import random
import re

import pytest

from shoptally.llm import queries
from shoptally.llm.repeated_lines import (
    PARAGRAPH_END,
    UnitConfig,
    remove_repeated_spans,
    find_repeated_spans,
)
from shoptally.session import settings
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import documents, text, with_clashing_columns

EVERY_LINE_UNITS = UnitConfig(split_above=None, min_words=1)


def reference_deduplicate_lines(texts):
    seen = set()
    for content in texts:
        unique_lines = []
        for line in content.splitlines(keepends=True):
            words = tuple(re.findall(r"\w+", line.lower()))
            if words not in seen:
                unique_lines.append(line)
            seen.add(words)
        yield "".join(unique_lines)


def generate_sentences(seed, count):
    return " ".join(f"{text(f'{seed}-{i}', 9)}." for i in range(count))


@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_keeps_only_first_occurrence_of_each_line(spark, batch_rows):
    rng = random.Random(0)
    lines = (
        ["Hot line"] * 40
        + ["HOT,  line!", "é😀 x"]
        + [text(seed, 1 + seed % 70) for seed in range(80)]
    )
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(120)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        cleaned_rows = collect_rows(
            remove_repeated_spans(documents(spark, texts), EVERY_LINE_UNITS)
        )
    assert_same_rows(
        [row[:2] for row in cleaned_rows], enumerate(reference_deduplicate_lines(texts))
    )
    for doc_id, cleaned_text, removed_spans in cleaned_rows:
        removed_offsets = {
            i for span in removed_spans for i in range(span["start"], span["end"])
        }
        assert (
            "".join(
                char for i, char in enumerate(texts[doc_id]) if i not in removed_offsets
            )
            == cleaned_text
        )


def test_removes_duplicate_passages_at_any_position_and_keeps_short_phrases(spark):
    passage = generate_sentences("passage", 7)
    unpunctuated = text("plain", 60)
    texts = [
        f"Read more.\n{passage}\n{unpunctuated}",
        f"Read more.\n{generate_sentences(1, 3)}\n{unpunctuated}\n{generate_sentences(2, 3)}",
        f"{generate_sentences(3, 2)} {passage} {generate_sentences(4, 2)}",
        f"Read more.\n{generate_sentences(5, 9)}",
    ]
    expected = [
        texts[0],
        texts[1].replace(f"{unpunctuated}\n", ""),
        texts[2].replace(f"{passage} ", ""),
        texts[3],
    ]
    assert_same_rows(
        remove_repeated_spans(documents(spark, texts)).select("doc_id", "text"),
        enumerate(expected),
    )


def test_removes_most_of_duplicate_passage_without_punctuation_boundaries(spark):
    passage = text("passage", 70)
    texts = [f"{text(seed, 40)} {passage} {text(-seed, 40)}" for seed in (1, 2)]
    first, second = sorted(collect_rows(remove_repeated_spans(documents(spark, texts))))
    ((start, end, word_count),) = (span.values() for span in second[2])
    assert (
        first[1] == texts[0]
        and texts[1][start:end] in f"{passage} "
        and word_count > 45
    )


def test_result_is_independent_of_partitioning(spark, archives):
    docs_df = queries.table(spark, archives["medium"], "documents")
    assert_same_rows(
        find_repeated_spans(docs_df.repartition(7)),
        collect_rows(find_repeated_spans(docs_df)),
    )


def test_paragraph_deduplication_ignores_line_wrapping(spark):
    texts = ["one two\nthree\n\nfour", "four five\n \nOne\ntwo three\n\none two"]
    cleaned_df = remove_repeated_spans(
        documents(spark, texts), EVERY_LINE_UNITS._replace(ends=PARAGRAPH_END)
    )
    assert_same_rows(
        cleaned_df.select("text"), zip([texts[0], "four five\n \none two"])
    )


def test_handles_edge_case_rows(spark):
    long_text = "".join(f"{text(seed, 8)}\n" for seed in range(12_000))
    rows = [
        (None, "a"),
        (1, None),
        (2, ""),
        (3, "--\n--"),
        *[(4, "a\nb\na")] * 2,
        (5, long_text),
        (6, f"{long_text}new"),
    ]
    cleaned_df = remove_repeated_spans(
        with_clashing_columns(documents(spark, rows)), EVERY_LINE_UNITS
    )
    expected_texts = ["", None, "", "--\n--", "a\nb\n", "a\nb\n", long_text, "new"]
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        zip((row[0] for row in rows), expected_texts, strict=True),
    )
    assert collect_rows(remove_repeated_spans(documents(spark, []))) == []
