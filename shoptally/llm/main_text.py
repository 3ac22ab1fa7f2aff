"""Main text extraction from HTML using maximum subsequence segmentation (Pasternack and Roth, 2009).

Words get positive scores and tags get negative scores. The weights are learned from labelled pages as
the log odds of each feature appearing inside versus outside the content. A feature is a (zone, token
type) pair. The token type is a block tag, or a word or inline tag in either prose or a link-heavy
block. The zones are:

- `furniture`: boilerplate such as menus, ads, forms and comment sections. Never included in the output.
- `inset`: boilerplate between two paragraphs of the same container.
- `article`: inside the element that the page marks as its article.
- `beside`: outside the article or, if there is none, outside the marked content area or the container
  holding the title and most of the text.
- `open`: everything else.

A single linear scan then finds the contiguous range of blocks with the highest total score.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from shoptally.llm import markup
from shoptally.llm.tasks import (
    Batches,
    iter_chunks,
    map_batches,
    map_texts,
    sanitize_text,
)

FeatureKey = tuple[str, str]

WORD, LINK_WORD = "word", "word among links"
_INLINE_TAG = "inline tag"
_LINK_TAG = "tag among links"
_OTHER_TAG = "other tag"
_ZONES = ("furniture", "inset", "article", "beside", "open")
_PROSE_TAGS = (_INLINE_TAG, "blockquote", "h1", "h2", "h3", "h4", "p", "pre")
_LAYOUT_TAGS = (
    "article",
    "body",
    "div",
    "figure",
    "li",
    "main",
    "ol",
    "section",
    "table",
    "td",
    "tr",
    "ul",
)
_NAMED_TAGS = frozenset(_PROSE_TAGS + _LAYOUT_TAGS)

_MIN_WEIGHT = 1e-6
# Pseudo-count: a feature's prior weight counts as this many labelled tokens.
_PRIOR_TOKENS = 20
# A marked area with less than this fraction of the page's prose is treated as a teaser.
_MIN_MARKED_FRACTION = 0.1


def fit_weights(pages: DataFrame) -> dict[FeatureKey, float]:
    """Fit a weight for each feature from token counts over the labelled `pages` (column `html`).

    A page is labelled if it marks its content as an article. Each one is counted twice, with and without
    its markers, so that weights are also learned for unmarked pages. Rare features are smoothed towards
    a prior, so the result is usable even for empty input.
    """

    def count_features(batches: Batches) -> Iterator[list]:
        counts = Counter()
        for (pages_html,) in (batch.columns for batch in batches):
            for chunk in iter_chunks(pages_html):
                for page in pages_html[chunk].to_pylist():
                    _Page(page).count_into(counts)
        if counts:
            yield [*zip(*counts, strict=True), list(counts.values())]

    schema = "zone string, token string, is_content boolean, count long"
    partial_counts = map_batches(
        pages.select(sanitize_text(pages["html"]).alias("html")), count_features, schema
    )
    totals = (
        partial_counts.groupBy("zone", "token", "is_content").sum("count").collect()
    )
    return _log_odds(
        Counter(
            {
                (zone, token, is_content): total
                for zone, token, is_content, total in totals
            }
        )
    )


def main_text(weights: Mapping[FeatureKey, float], html: Column) -> Column:
    """Extract the main text from `html`, with blocks in document order and words joined by single spaces.

    Null, empty and boilerplate-only pages produce an empty string. Ties go to the first region. The result
    depends only on the page and the weights, so duplicate pages get the same text regardless of other columns.
    """
    broadcast = SparkSession.active().sparkContext.broadcast(weights)
    return map_texts(
        lambda pages: [extract_page_text(page, broadcast.value) for page in pages],
        "string",
        html,
    )


def extract_page_text(html: str, weights: Mapping[FeatureKey, float]) -> str:
    """Extract the main text from a single page. See `main_text`."""
    page = _Page(html)
    scores = [
        sum(weights[zone, token] * count for token, count in tokens.items())
        for zone, tokens in zip(page.zones, page.tokens, strict=True)
    ]
    return " ".join(
        word
        for i in find_max_subarray(scores)
        if page.is_shown[i]
        for word in page.words[i]
    )


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the first maximum-sum index range (Kadane's algorithm), or an empty range if no score is positive."""
    best_range = range(0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = i, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_range = range(start, i + 1)
            best_sum = current_sum
    return best_range


class _Page:
    """A parsed page with the words, token counts and zone of each fragment."""

    def __init__(self, html: str):
        fragments = markup.parse_fragments(html)
        self.words = [frag.words() for frag in fragments]
        self.is_shown = [not frag.element.is_furniture for frag in fragments]
        self.tokens = [
            _count_tokens(frag, len(words))
            for frag, words in zip(fragments, self.words, strict=True)
        ]
        prose_counts = [
            tokens.get(WORD, 0) * is_shown
            for tokens, is_shown in zip(self.tokens, self.is_shown, strict=True)
        ]
        self.zones = _assign_zones([frag.element for frag in fragments], prose_counts)

    def count_into(self, counts: Counter) -> None:
        if "article" not in self.zones:
            return
        content_indices = [
            i
            for i, zone in enumerate(self.zones)
            if zone == "article" and self.words[i]
        ]
        for i, (zone, tokens) in enumerate(zip(self.zones, self.tokens, strict=True)):
            for feature_zone in (zone, "open") if self.is_shown[i] else (zone,):
                for token, count in tokens.items():
                    counts[
                        feature_zone,
                        token,
                        content_indices[0] <= i <= content_indices[-1],
                    ] += count


def _count_tokens(fragment: markup.Fragment, word_count: int) -> dict[str, int]:
    if not word_count:
        return {tag if tag in _NAMED_TAGS else _OTHER_TAG: 1 for tag in fragment.tags}
    word, tag = (
        (LINK_WORD, _LINK_TAG)
        if 2 * fragment.link_words > word_count
        else (WORD, _INLINE_TAG)
    )
    return {word: word_count, tag: len(fragment.tags)}


def _assign_zones(
    elements: Sequence[markup.Element], prose_counts: Sequence[int]
) -> list[str]:
    """Return the zone of each fragment, given its element and its count of non-boilerplate prose words."""
    by_article = Counter()
    by_parent = Counter()
    content_words = 0
    spans = {}
    for i, (element, count) in enumerate(zip(elements, prose_counts, strict=True)):
        if count:
            by_article[element.article] += count
            by_parent[element.parent or element] += count
            content_words += count * element.is_content
            for container in (element, element.parent):
                spans[container] = (spans.get(container, (i,))[0], i)
    min_words = max(1, _MIN_MARKED_FRACTION * by_article.total())
    candidates = (
        element
        for element, count in by_article.items()
        if element and count >= min_words
    )
    article = max(
        candidates,
        key=lambda element: (element.has_title, by_article[element]),
        default=None,
    )
    area = (
        _find_titled_container(elements, max(by_parent, key=by_parent.get))
        if by_parent and not article
        else None
    )

    zones, outer_containers = [], {}
    for i, element in enumerate(elements):
        in_article = article is not None and element.article is article
        if element.is_furniture:
            outer_containers[element] = outer_containers.get(
                element.parent, element.parent
            )
            first, last = spans.get(outer_containers[element], (0, 0))
            zones.append(
                "inset"
                if in_article or (not article and first < i < last)
                else "furniture"
            )
        elif article:
            zones.append("article" if in_article else "beside")
        else:
            is_open = (element.is_content or content_words < min_words) and (
                not area or area.holds(element)
            )
            zones.append("open" if is_open else "beside")
    return zones


def _find_titled_container(
    elements: Sequence[markup.Element], container: markup.Element
) -> markup.Element | None:
    """Return the lowest common ancestor of `container` and the last `h1` before its end, if there is one."""
    end = container.number + container.descendants
    ancestor = container
    title = next(
        (
            element
            for element in reversed(elements)
            if element.name == "h1" and element.number <= end
        ),
        None,
    )
    while title and not ancestor.holds(title):
        ancestor = ancestor.parent
    return ancestor if title else None


def _prior_weight(zone: str, token: str) -> float:
    if token in (WORD, LINK_WORD):
        return (
            1.0
            if zone == "article"
            else {WORD: 1.0, LINK_WORD: 0.2}[token] if zone == "open" else 0.0
        )
    if zone in ("article", "inset"):
        return 0.0
    return -0.3 if zone == "open" and token in _PROSE_TAGS else -1.5


def _log_odds(counts: Counter) -> dict[FeatureKey, float]:
    """Compute naive Bayes weights relative to a prose word, clamped positive for words and negative for tags."""
    totals = Counter()
    for (zone, _, is_content), count in counts.items():
        totals[zone == "open", is_content] += count

    def log_ratio(zone: str, token: str) -> float:
        inside, outside = (
            1 + totals[zone == "open", is_content] for is_content in (True, False)
        )
        eps = 1 / (inside + outside)
        return math.log(
            (counts[zone, token, True] / inside + eps)
            / (counts[zone, token, False] / outside + eps)
        )

    def compute_weight(zone: str, token: str) -> float:
        sign = 1 if token in (WORD, LINK_WORD) else -1
        learned = max(0.0, sign * log_ratio(zone, token)) / max(
            1.0, log_ratio("open", WORD)
        )
        count = counts[zone, token, True] + counts[zone, token, False]
        magnitude = (
            count * learned + _PRIOR_TOKENS * abs(_prior_weight(zone, token))
        ) / (count + _PRIOR_TOKENS)
        return sign * max(magnitude, _MIN_WEIGHT)

    tokens = (WORD, LINK_WORD, _LINK_TAG, _OTHER_TAG, *_NAMED_TAGS)
    return {
        (zone, token): compute_weight(zone, token)
        for zone in _ZONES
        for token in tokens
    }
