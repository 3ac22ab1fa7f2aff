"""Secret scanning with regex rules, using a trigram index to select the rules to run on each text."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptally.llm import trigrams
from shoptally.llm.tasks import broadcast_if_few, map_texts, create_small_df, text_hash
from shoptally.storage import materialize, scratch_folder


class Rule(NamedTuple):
    """A detection rule that reports capture `group` of each leftmost, non-overlapping match as a secret.

    Secrets shorter than `min_length` are skipped. If `length_group` is set, its length is checked instead.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    length_group: int | None = None

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        length_group = self.group if self.length_group is None else self.length_group
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(length_group) - match.start(length_group) >= self.min_length:
                yield match.span(self.group)


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        length_group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@]+)@", 1, 3),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return each row's `doc_id` and `secrets` (`kind`, `start`, `end`), with secrets sorted by start, then rule.

    Offsets are in code points of the full text, and `end` is exclusive. Rules with required trigrams run
    only on candidate texts from the index; other rules run on every text. Pass `postings` from
    `trigrams.build_postings(docs)` to reuse one index across rule sets.

    Null or empty text has no secrets. Each input row produces exactly one output row, regardless of its
    id or any duplicates, so empty input produces an empty result. Other columns are ignored.
    """
    queries = {
        str(rule_id): trigrams.build_trigram_query(rule.pattern)
        for rule_id, rule in enumerate(rules)
    }
    queries = {
        name: query for name, query in queries.items() if query != trigrams.MATCH_ALL
    }
    unindexed_rule_ids = [
        rule_id for rule_id in range(len(rules)) if str(rule_id) not in queries
    ]

    def scan_texts(
        texts: list[str], query_names: list[list[str] | None]
    ) -> Iterator[list[tuple]]:
        for text, matched_names in zip(texts, query_names, strict=True):
            rule_ids = (*unindexed_rule_ids, *map(int, matched_names or ()))
            matches = sorted(
                (start, rule_id, end)
                for rule_id in rule_ids
                for start, end in rules[rule_id].spans(text)
            )
            yield [(rules[rule_id].kind, start, end) for start, rule_id, end in matches]

    texts_df = docs.select("doc_id", "text", text_hash(docs))
    texts_df = texts_df.join(
        broadcast_if_few(_candidates(docs, queries, postings)), "text_hash", "left"
    )
    secrets = map_texts(
        scan_texts,
        "array<struct<kind: string, start: long, end: long>>",
        col("text"),
        col("names"),
    )
    return texts_df.select("doc_id", secrets.alias("secrets"))


def _candidates(
    docs: DataFrame, queries: dict[str, trigrams.Query], postings: DataFrame | None
) -> DataFrame:
    if not queries:
        return create_small_df(
            docs.sparkSession, [], "text_hash long, names array<string>"
        )
    with scratch_folder(docs.sparkSession, "trigrams") as scratch:
        if postings is None:
            query_trigrams = set().union(
                *(query.trigrams() for query in queries.values())
            )
            postings = trigrams.build_postings(docs, query_trigrams, scratch)
        return materialize(trigrams.find_candidates(postings, queries))
