"""Tests for the trigram-indexed secret scan, checked against a brute-force scan. All credentials are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptally.llm import queries, trigrams
from shoptally.llm.secret_scan import BASE_RULES, FORMAT_RULES, Rule, find_secrets
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import documents, text, with_clashing_columns

RULES = BASE_RULES + FORMAT_RULES
HEX = "0123456789abcdef" * 2
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FRAGMENTS = [
    *[
        "password",
        "PassWd",
        "ſecret",
        "token",
        "API_KEY",
        "apikey",
        "=",
        ":",
        " ",
        " ",
        '"',
        "'",
        "\n",
        "é😀",
    ],
    *[
        "abc",
        "made-up.value",
        HEX,
        HEX[:23],
        FAKE_AWS_ACCESS_KEY,
        FAKE_AWS_ACCESS_KEY[:19],
        " ghp_" + "x" * 36,
        "db://ann:made-up@host",
    ],
    *[
        "-----BEGIN RSA PRIVATE KEY-----",
        " xoxb-" + "0" * 12,
        " eyJ" + "a" * 9 + ".eyJ" + "b" * 9 + "." + "c" * 9,
    ],
]
PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "ab",
            "abc",
            "bcaB",
            "é",
            "[ab]",
            "[^a]",
            "[a-c]",
            ".",
            r"\b",
            r"\w",
            "(?=a)",
            "(?i:aB)",
        ]
    ),
    lambda children: st.builds("{}{}".format, children, children)
    | st.builds("({}|{})".format, children, children)
    | st.builds(
        "(?:{}){}".format,
        children,
        st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{3,}"]),
    ),
    max_leaves=7,
)


def holds(query, content):
    if isinstance(query, bytes):
        return query in content.encode().lower()
    return (all if query.needs_all else any)(
        holds(term, content) for term in query.terms
    )


def reference_scan(content, rules):
    matches = sorted(
        (start, i, end)
        for i, rule in enumerate(rules)
        for start, end in rule.spans(content or "")
    )
    return [
        {"kind": rules[i].kind, "start": start, "end": end} for start, i, end in matches
    ]


@settings(max_examples=600, deadline=None, database=None)
@given(
    PATTERNS,
    st.lists(
        st.lists(st.sampled_from(["a", "b", "abc", "bcaB", "é", " "]), max_size=6),
        min_size=15,
    ),
)
def test_trigram_query_accepts_every_regex_match(pattern, fragment_lists):
    query = trigrams.build_trigram_query(pattern)
    for content in map("".join, fragment_lists):
        assert all(
            holds(query, match[0]) for match in re.finditer(pattern, content, re.ASCII)
        )


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind
        for rule in RULES
        if trigrams.build_trigram_query(rule.pattern) == trigrams.MATCH_ALL
    ] == ["hex"]
    assert trigrams.build_trigram_query("AKIA[A-Z]+").trigrams() == {b"aki", b"kia"}
    assert trigrams.build_trigram_query("secret|ab") == trigrams.MATCH_ALL


def test_candidates_are_exactly_the_texts_with_required_trigrams(spark):
    docs_df = documents(
        spark, ["my TOKEN", "tok oke ken", "tok", "en", "a secret", text(0, 50)]
    )
    candidates_df = trigrams.find_candidates(
        trigrams.build_postings(docs_df),
        {"rule": trigrams.build_trigram_query("token|secret")},
    )
    matched_df = docs_df.selectExpr("doc_id", "xxhash64(text) AS text_hash").join(
        candidates_df, "text_hash"
    )
    assert_same_rows(
        matched_df.select("doc_id", "names"),
        [(doc_id, ["rule"]) for doc_id in (0, 1, 4)],
    )


@pytest.mark.parametrize(
    ("rules", "full_index"),
    [(RULES, False), (RULES, True), ([Rule("digits", r"\d+")], False), ([], False)],
)
def test_indexed_scan_matches_brute_force_scan(spark, rules, full_index):
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices(FRAGMENTS, k=i % 25))) for i in range(400)]
    rows += [
        (400, None),
        (None, FAKE_AWS_ACCESS_KEY),
        (None, FAKE_AWS_ACCESS_KEY),
        (1, text(1, 100_000) + " token=made-up"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    secrets_df = find_secrets(
        docs_df, rules, trigrams.build_postings(docs_df) if full_index else None
    )
    assert_same_rows(
        secrets_df,
        [(doc_id, reference_scan(content, rules)) for doc_id, content in rows],
    )


def test_report_counts_and_lists_secret_spans(spark, tmp_path):
    cases = {
        f'😀 Token" = "{HEX}"': ((1, 0, 1), "assign:2:44,hex:12:44", ""),
        "token=token: made-up": ((0, 0, 0), "", ""),
        "ſecret=made-up": ((0, 0, 0), "", ""),
        f"{FAKE_AWS_ACCESS_KEY} {FAKE_AWS_ACCESS_KEY[:19]} db://a:made-up@b": (
            (0, 1, 0),
            "access:0:20",
            ",url_password:48:55",
        ),
        None: ((0, 0, 0), "", ""),
    }
    documents(spark, list(cases)).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            doc_id,
            *counts,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            base_spans + format_spans,
        )
        for doc_id, (counts, base_spans, format_spans) in enumerate(cases.values())
    ]
    assert_same_rows(queries.secret_spans(spark, str(tmp_path)), expected)
    assert collect_rows(find_secrets(documents(spark, []))) == []


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    # These are fake test credentials.
    cases = {
        "password=abcdef": ((1, 0, 0), "assign:0:15", ""),
        "password=abcde": ((0, 0, 0), "", ""),
        "é😀 my_API_KEY' : 'made-up' passwd:made-up": (
            (2, 0, 0),
            "assign:6:25,assign:27:41",
            "",
        ),
        f"{HEX} secret={FAKE_AWS_ACCESS_KEY}": (
            (1, 1, 1),
            "hex:0:32,assign:33:60,access:40:60",
            "",
        ),
        "db://a:token=made-up@b": ((1, 0, 0), "assign:7:20", ",url_password:7:20"),
    }
    documents(spark, list(cases)).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            doc_id,
            *counts,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            base_spans + format_spans,
        )
        for doc_id, (counts, base_spans, format_spans) in enumerate(cases.values())
    ]
    assert_same_rows(queries.secret_spans(spark, str(tmp_path)), expected)
