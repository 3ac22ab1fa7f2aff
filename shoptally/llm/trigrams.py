"""A trigram inverted index for prefiltering the texts that a regular expression can match.

Based on Cox, "Regular expression matching with a trigram index" (2012). Trigrams are three UTF-8
bytes with A-Z lowercased. The corpus is indexed in segments of bounded size, so posting lists stay
short even for a trigram that occurs in every text, and segments are queried in parallel.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    struct,
)

from shoptally.llm.tasks import (
    Batches,
    iter_chunks,
    map_batches,
    packed_bytes,
    text_hash,
    sanitize_text,
)
from shoptally.storage import Folder, materialize

_SEGMENT_BYTES = 1 << 21
_MAX_EXPANSIONS = 8
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


class Query(NamedTuple):
    """A boolean query over `terms` (trigrams and subqueries): AND if `needs_all`, otherwise OR."""

    needs_all: bool
    terms: frozenset[bytes | Query]

    def trigrams(self) -> set[bytes]:
        return set().union(
            *(
                term.trigrams() if isinstance(term, Query) else {term}
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that contains a match for `pattern` (under `re.ASCII`).

    Return `MATCH_ALL` if the pattern has no required trigram.
    """
    return (
        MATCH_ALL
        if re.search(r"\(\?[a-zA-Z]*u", pattern)
        else _required_trigrams(syntax.parse(pattern, re.ASCII))
    )


def build_postings(
    docs_df: DataFrame,
    trigram_filter: Collection[bytes] | None = None,
    parent_folder: Folder | None = None,
) -> DataFrame:
    """Build and materialize the index: one posting list (`texts`, by `text_hash`) per `segment` and `trigram`.

    A full index can be reused for any pattern. One restricted to `trigram_filter` is much smaller.
    """
    trigram_codes = (
        None
        if trigram_filter is None
        else [int.from_bytes(trigram) for trigram in trigram_filter]
    )

    def index_partition(batches: Batches) -> Iterator[list]:
        trigram_mask = np.full(1 << 24, trigram_codes is None)
        trigram_mask[trigram_codes or []] = True
        segment_ids = itertools.count(TaskContext.get().partitionId() << 32)
        for hashes, texts in (batch.columns for batch in batches):
            for chunk in iter_chunks(texts, size=_SEGMENT_BYTES):
                trigrams, postings = _build_inverted_index(
                    texts[chunk], hashes[chunk], trigram_mask
                )
                yield [np.full(len(trigrams), next(segment_ids)), trigrams, postings]

    texts_df = docs_df.select(
        text_hash(docs_df), sanitize_text(docs_df["text"]).alias("text")
    )
    return materialize(
        map_batches(
            texts_df, index_partition, "segment long, trigram int, texts array<long>"
        ),
        parent_folder,
    )


def find_candidates(postings_df: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each matching `text_hash` with the `names` of the queries it satisfies. No query may be `MATCH_ALL`."""
    trigram_codes = sorted(
        {
            int.from_bytes(trigram)
            for query in queries.values()
            for trigram in query.trigrams()
        }
    )
    posting_lists = map_from_entries(collect_list(struct("trigram", "texts")))
    segments_df = (
        postings_df.filter(col("trigram").isin(trigram_codes))
        .groupBy("segment")
        .agg(posting_lists.alias("lists"))
    )
    query_results = (
        struct(lit(name).alias("name"), _evaluate_query(query).alias("texts"))
        for name, query in queries.items()
    )
    matches_df = segments_df.select(inline(array(*query_results))).select(
        "name", explode("texts").alias("text_hash")
    )
    return matches_df.groupBy("text_hash").agg(collect_set("name").alias("names"))


def _evaluate_query(query: Query | bytes) -> Column:
    """Evaluate `query` as intersections and unions of a segment's posting `lists`."""
    if isinstance(query, Query):
        return reduce(
            array_intersect if query.needs_all else array_union,
            map(_evaluate_query, query.terms),
        )
    return expr(f"coalesce(lists[{int.from_bytes(query)}], array())")


def _build_inverted_index(
    texts: pa.Array, hashes: pa.Array, trigram_mask: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    data, text_offsets = packed_bytes(pc.ascii_lower(texts))
    data = data.astype(np.int32)
    trigram_codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    positions = np.flatnonzero(trigram_mask.take(trigram_codes))
    row_indices = np.searchsorted(text_offsets, positions, "right") - 1
    entries = np.unique(
        (trigram_codes[positions].astype(np.int64) << 32 | row_indices)[
            positions + 3 <= text_offsets[row_indices + 1]
        ]
    )
    trigrams, starts = np.unique(entries >> 32, return_index=True)
    posting_offsets = np.append(starts, len(entries)).astype(np.int32)
    return trigrams.astype(np.int32), pa.ListArray.from_arrays(
        posting_offsets, hashes.take(entries & 0xFFFFFFFF)
    )


def _all_of(subqueries: Iterable[Query]) -> Query:
    return Query(
        True,
        frozenset().union(
            *(query.terms if query.needs_all else {query} for query in subqueries)
        ),
    )


def _any_of(alternatives: Iterable[Query]) -> Query:
    """Combine AND queries, as built by `_all_of`, with OR and factor out their common terms."""
    alternatives = [alternative.terms for alternative in alternatives]
    common_terms = frozenset.intersection(*alternatives)
    remainders = frozenset(Query(True, terms - common_terms) for terms in alternatives)
    return Query(
        True,
        (
            common_terms
            if MATCH_ALL in remainders
            else common_terms | {Query(False, remainders)}
        ),
    )


def _contains_any(literals: set[bytes]) -> Query:
    return _any_of(
        Query(True, frozenset(literal[i : i + 3] for i in range(len(literal) - 2)))
        for literal in literals
    )


def _required_trigrams(nodes: Iterable[tuple]) -> Query:
    """Expand consecutive regex nodes into small sets of literals and build a query from their trigrams."""
    subqueries, literals = [], {b""}
    for opcode, value in nodes:
        node_literals = _expand_node(opcode, value)
        if extended_literals := _concat_expansions([literals, node_literals]):
            literals = extended_literals
            continue
        subqueries.append(_contains_any(literals))
        literals = node_literals or {b""}
        if node_literals is None and opcode is syntax.SUBPATTERN:
            subqueries.append(_required_trigrams(value[-1]))
        elif node_literals is None and opcode is syntax.BRANCH:
            subqueries.append(_any_of(map(_required_trigrams, value[1])))
        elif node_literals is None and opcode in _REPEATS:
            subqueries.append(_required_trigrams(list(value[2]) * min(value[0], 3)))
    return _all_of([*subqueries, _contains_any(literals)])


def _expand_node(opcode: object, value: object) -> set[bytes] | None:
    """Return all strings that a regex node can match, or None if there are too many to enumerate."""

    def expand_sequence(nodes: Iterable[tuple]) -> set[bytes] | None:
        return _concat_expansions(_expand_node(*node) for node in nodes)

    if opcode is syntax.LITERAL:
        return {chr(value).encode(errors="replace").lower()}
    if opcode in _ZERO_WIDTH:
        return {b""}
    if opcode is syntax.RANGE:
        return _union_expansions(
            _expand_node(syntax.LITERAL, code) for code in range(value[0], value[1] + 1)
        )
    if opcode is syntax.IN:
        return _union_expansions(_expand_node(*member) for member in value)
    if opcode is syntax.SUBPATTERN:
        return expand_sequence(value[-1])
    if opcode is syntax.BRANCH:
        return _union_expansions(map(expand_sequence, value[1]))
    if opcode in _REPEATS and value[1] <= _MAX_EXPANSIONS:
        return _union_expansions(
            _concat_expansions([expand_sequence(value[2])] * count)
            for count in range(value[0], value[1] + 1)
        )
    return None


def _union_expansions(expansions: Iterable[set[bytes] | None]) -> set[bytes] | None:
    literals = set()
    for expansion in expansions:
        if expansion is None or len(literals := literals | expansion) > _MAX_EXPANSIONS:
            return None
    return literals


def _concat_expansions(expansions: Iterable[set[bytes] | None]) -> set[bytes] | None:
    literals = {b""}
    for expansion in expansions:
        if expansion is None or len(literals) * len(expansion) > _MAX_EXPANSIONS:
            return None
        literals = {prefix + suffix for prefix in literals for suffix in expansion}
    return literals
