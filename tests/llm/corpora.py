"""Helpers for generating small test corpora from synthetic words."""

import random
import re

from tests.compare import create_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing ly wh".split(),
    "de": "en sch ein ung ge keit ach ber tz pf ü ö".split(),
    "nl": "ij aa oo sch ge en oe lijk ver ui ee heid".split(),
    "fr": "é eau ou ai ment que eux oi è elle ier ç".split(),
    "es": "ción os as ue ado ñ rr ll ez ja bo í".split(),
}


def generate_words(seed, length, lang="en"):
    """Generate a list of `length` random words, with little overlap between seeds."""
    rng = random.Random(f"{lang}{seed}")
    return [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(length)
    ]


def text(seed, length, lang="en"):
    return " ".join(generate_words(seed, length, lang))


def apply_random_edits(words, seed, num_edits):
    """Return a copy of `words` with `num_edits` random substitutions, deletions or insertions."""
    rng, words = random.Random(seed), list(words)
    for new_word in generate_words(f"edit{seed}", num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[new_word], [new_word], [], [words[i], new_word]]
        )
    return words


def extract_shingles(content, size):
    words = re.findall(r"[^\W_]+", (content or "").lower())
    return [
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    ]


def documents(spark, rows):
    """Build a multi-partition (doc_id, text) DataFrame. Plain texts use their zero-based index as the ID."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_df(spark, rows_with_ids, DOCUMENTS_SCHEMA).repartition(3)


def with_clashing_columns(df):
    """Add columns whose names collide with the operators' internal column names."""
    column_names = """
        bucket class_id class_size copies count digest end first host ids is_first item_id keys label names node
        path rank removed row score secrets shard size start target text_hash unit verdict weight words
    """
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in column_names.split())
    )
