"""Two-stage language identification: predict the family, then the language within it.

Both stages use voting among one-versus-one linear SVMs. A classifier for two similar languages
is trained on only those two, so its weights focus on the features that distinguish them. Texts are
represented as vectors of hashed character n-grams of length one to three.
"""

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    xxhash64,
)

from shoptally.llm.tasks import map_texts, create_small_df
from shoptally.llm.words import fold_code_points

UNDETERMINED = "und"
MAX_CLASSIFIERS = 1_000

# ISO 639-1 codes by language family. All other labels are grouped into one additional family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "semitic": ("am", "ar", "he", "mt"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_FEATURE_BITS = 14
# Odd multipliers, one for each position in a trigram.
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_RUNS_AT_ONCE = 1 << 16
_MAX_EPOCHS = 50
_TOLERANCE = 0.05

LanguageGroup = tuple[str, ...]


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector (indices, values) from the square roots of the full text's n-gram counts."""
    letters = fold_code_points(f" {text} ", "L")
    is_letter = letters != 0
    letters = letters[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])]
    counts = reduce(
        np.add,
        (
            _count_ngrams(letters[offset:])
            for offset in range(0, len(letters), _RUNS_AT_ONCE)
        ),
    )
    indices = np.flatnonzero(counts > 0)
    counts = counts[indices]
    return indices.astype(np.int32), np.sqrt(counts / counts.sum(), dtype=np.float32)


def _count_ngrams(letters: np.ndarray) -> np.ndarray:
    """Count, per hashed feature, the n-grams that start in the first `_RUNS_AT_ONCE` positions of `letters`."""
    letters = letters[: _RUNS_AT_ONCE + 2]
    unigrams = letters * _HASH_MULTIPLIERS[0]
    bigrams = unigrams[:-1] + (letters[1:] + 1) * _HASH_MULTIPLIERS[1]
    trigrams = bigrams[:-1] + (letters[2:] + 1) * _HASH_MULTIPLIERS[2]
    ngrams = np.concatenate(
        [
            unigrams[:_RUNS_AT_ONCE][letters[:_RUNS_AT_ONCE] != 0],
            bigrams[:_RUNS_AT_ONCE],
            trigrams,
        ]
    )
    return np.bincount(ngrams >> (32 - _FEATURE_BITS), minlength=1 << _FEATURE_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages grouped by family, and the SVM weights for each one-versus-one class pair."""

    families: tuple[LanguageGroup, ...]
    machines: Mapping[tuple[LanguageGroup, LanguageGroup], np.ndarray]

    def predict(self, text: str) -> tuple[str, float]:
        """Return the language and a confidence score from 0 to 1 that increases with its smallest margin."""
        vector = features(text)
        if not self.families or not len(vector[0]):
            return UNDETERMINED, 0.0
        family, family_margin = self._vote(self.families, *vector)
        (language,), margin = self._vote([(language,) for language in family], *vector)
        return language, math.tanh(2 * max(0.0, min(family_margin, margin)))

    def _vote(
        self, groups: Sequence[LanguageGroup], indices: np.ndarray, values: np.ndarray
    ) -> tuple[LanguageGroup, float]:
        margins = {group: [math.inf] for group in groups}
        for left, right in itertools.combinations(groups, 2):
            margin = float(self.machines[left, right].take(indices) @ values)
            margins[left].append(margin)
            margins[right].append(-margin)
        winner = max(
            groups,
            key=lambda group: (
                sum(margin > 0 for margin in margins[group]),
                min(margins[group]),
            ),
        )
        return winner, min(margins[winner])


def fit(
    labelled: DataFrame,
    sample_per_language: int = 1_000,
    cost: float = 10.0,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train a model on `text` and `lang`, using at most `sample_per_language` distinct texts per language.

    Sampling uses a hash of the text, so the model does not depend on row order or partitioning. Each
    classifier is trained in its own task. Rows with no label or no letters are ignored, and duplicates count
    once. A model trained on one language always predicts it; one trained on none always predicts `und`.
    """
    valid_df = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    valid_df = valid_df.select(
        "lang", "text", shiftrightunsigned(xxhash64("text"), 1).alias("draw")
    )
    text_counts = dict(
        valid_df.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(MAX_CLASSIFIERS + 2)
    )
    groups = _group_by_family(text_counts, families)
    pairs = [*itertools.combinations(groups, 2)]
    pairs += [
        ((left,), (right,))
        for family in groups
        for left, right in itertools.combinations(family, 2)
    ]
    if len(pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"these languages need over {MAX_CLASSIFIERS} machines; divide them into more families"
        )
    if not pairs:
        return LanguageModel(groups, {})

    sample = _sample_per_language(valid_df, text_counts, sample_per_language)
    vector = map_texts(
        lambda texts: map(features, texts),
        "indices array<int>, values array<float>",
        col("text"),
    )
    labels = [
        (lang, i, 1 - 2 * side)
        for i, pair in enumerate(pairs)
        for side in (0, 1)
        for lang in pair[side]
    ]
    labels = broadcast(
        create_small_df(
            labelled.sparkSession, labels, "lang string, machine int, sign int"
        )
    )
    examples = sample.select("lang", "draw", vector.alias("vector")).join(
        labels, "lang"
    )

    def train_classifier(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("draw", "ascending"), ("sign", "ascending")])
        weights = _train_svm(
            *(rows[name].to_numpy() for name in ("indices", "values", "sign")), cost
        )
        return pa.table(
            {"machine": rows["machine"][:1], "weights": [weights.tobytes()]}
        )

    by_classifier = examples.select("machine", "draw", "sign", "vector.*").groupBy(
        "machine"
    )
    classifiers = by_classifier.applyInArrow(
        train_classifier, "machine int, weights binary"
    ).collect()
    return LanguageModel(
        groups,
        {pairs[i]: np.frombuffer(weights, np.float32) for i, weights in classifiers},
    )


def predict_language(model: LanguageModel, text: Column) -> Column:
    """Return a struct of `lang` and `score` for the full text, or `und` and 0 if it is null or has no letters.

    Predictions depend only on the text, so duplicate rows get the same result. Tied votes are broken by
    the larger margin, then alphabetically.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    return map_texts(
        lambda texts: map(broadcast_model.value.predict, texts),
        "lang string, score double",
        text,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.2
) -> DataFrame:
    """Keep rows of `docs` scoring at least `min_score`, with all columns. Unknown and mixed languages fall below it."""
    return docs.filter(predict_language(model, docs["text"])["score"] >= min_score)


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> tuple[LanguageGroup, ...]:
    family_by_language = {
        language: name for name, members in families.items() for language in members
    }
    groups = {}
    for language in sorted(languages):
        groups.setdefault(family_by_language.get(language), []).append(language)
    return tuple(map(tuple, groups.values()))


def _sample_per_language(
    df: DataFrame, text_counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Return the `sample_size` texts with the smallest hashes per language. About twice as many are shuffled."""
    fractions = [
        min(1.0, (2 * sample_size + 50) / max(count, 1))
        for count in text_counts.values()
    ]
    hash_threshold = (
        map_from_arrays(lit(list(text_counts)), lit(fractions))[col("lang")] * 2.0**63
    )
    candidates = df.filter(col("draw") <= hash_threshold).distinct()
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates.withColumn("number", row_number).filter(
        col("number") <= sample_size
    )


def _train_svm(
    indices: np.ndarray, values: np.ndarray, labels: np.ndarray, cost: float
) -> np.ndarray:
    """Train a linear SVM with hinge loss using dual coordinate descent (Hsieh et al., 2008).

    There is no bias term, so a text that shares no features with either class has a margin of zero.
    """
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(labels)):
            margin_violation = 1 - labels[i] * (weights.take(indices[i]) @ values[i])
            if step := min(max(duals[i] + margin_violation, 0.0), cost) - duals[i]:
                duals[i] += step
                weights[indices[i]] += step * labels[i] * values[i]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights
