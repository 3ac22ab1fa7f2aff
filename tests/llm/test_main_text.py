"""Test main-text extraction on synthetic pages with different layouts."""

import html
import itertools
import random
import re

import pytest

from shoptally.llm import main_text, queries
from tests.compare import assert_same_rows, create_df, collect_rows
from tests.llm.corpora import generate_words, text, with_clashing_columns

PAGES_SCHEMA = "page_id BIGINT, html STRING"
LAYOUTS = {
    "elements": "<header>{note}</header><nav>{menu}</nav><article>{body}</article><aside>{chat}</aside><footer>{note}",
    "classes": (
        '<div id="topMenu">{menu}</div><div class="cookie-bar">{note}</div><div class="page has-sidebar">'
        '<div>{body}</div><div class="comments"><p>{chat}</p></div></div><div class=footer>{note}</div>'
    ),
    "article only": "<div>{menu}</div><div><div>{note}</div></div><article>{body}</article><div>{menu}<div>{note}",
    "bare": "<div>{menu}</div><div><div>{note}</div></div><div>{body}</div><div>{menu}<div>{note}",
    "titled": "<div><h1>{note}</h1></div><div>{note}</div><div><h1></h1>{body}</div><div><div><p>{note} {note}",
    "table": "<table><tr><td>{menu}<td><h1></h1><div>{body}</div><td><p>{note} {note}</table><p>{note}",
}


def page(layout, seed):
    """Return a synthetic HTML page and its expected article text."""
    rng = random.Random(seed)
    paragraphs = [
        text(f"{seed}-{i}", rng.randint(12, 60)) for i in range(rng.randint(2, 6))
    ]
    parts = {
        "body": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        "menu": "<ul>"
        + "".join(
            f'<li><a href="/{word}">{word}</a>' for word in generate_words(seed, 6)
        )
        + "</ul>",
        "note": text(-seed, 6),
        "chat": text(f"chat{seed}", 200),
    }
    return f"<html><body>{LAYOUTS[layout].format(**parts)}", " ".join(paragraphs)


@pytest.fixture(scope="module")
def weights(spark):
    labelled_pages = [
        page(layout, seed)[0]
        for layout in ("elements", "article only")
        for seed in range(100, 160)
    ]
    return main_text.fit_weights(
        create_df(spark, enumerate(labelled_pages), PAGES_SCHEMA)
    )


def test_max_subarray_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        scores = [rng.randint(-5, 4) for _ in range(rng.randrange(12))]
        max_sum = max(
            sum(scores[start:end])
            for start, end in itertools.combinations_with_replacement(range(13), 2)
        )
        assert sum(scores[i] for i in main_text.find_max_subarray(scores)) == max_sum
    assert main_text.find_max_subarray([2, -3, 2]) == range(1)


def test_fitted_weights_are_positive_for_words_and_negative_for_tags(weights):
    is_word = {main_text.WORD, main_text.LINK_WORD}.__contains__
    assert all((weight > 0) == is_word(token) for (_, token), weight in weights.items())
    assert weights["open", "div"] < -3 < -0.5 < weights["open", "p"]
    assert weights["open", main_text.WORD] > 10 * weights["open", main_text.LINK_WORD]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_held_out_pages(weights, layout):
    for markup, article in (page(layout, seed) for seed in range(30)):
        assert main_text.extract_page_text(markup, weights) == article


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<article><h1>Ti<b>tle</h1><p>a&amp;b &lt;p&gt;\n &#233;<br>c<p>d</article>",
            "Title a&b <p> é c d",
        ),
        (
            '<article><p>a</p><div class="ad"><p>buy <b>now</b></div><form><input>x</form><p>b</article>',
            "a b",
        ),
        (
            '<script>"</p><p>no"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes 1 < 2',
            "yes 1 < 2",
        ),
        (
            '<form class="sidebar-layout"><main><p>kept</p><p hidden>no</p></main><p>no</form>',
            "kept",
        ),
        (
            "<article><ul><li>a<li><a href=/b/>b</a></ul><table><tr><td>c<td>d</table></article>",
            "a b c d",
        ),
        (
            '<div class="content-sidebar"><h1>a</h1><p>all of it</p><div class="sidebar">no</div>',
            "a all of it",
        ),
        ("<nav>only a menu</nav><footer>and this", ""),
        ("<div>one two</p>three four</br>five</div>", "one two three four five"),
        (
            '<p>a<script src=/b/>no</script><script src="c"/> d<script>no</script>',
            "a d",
        ),
        ("plain text", "plain text"),
        ("<p>cut off <a href='x", "cut off"),
    ],
)
def test_parses_html_like_a_browser(weights, markup, expected):
    assert main_text.extract_page_text(markup, weights) == expected


@pytest.mark.parametrize(
    ("inset", "kept"),
    [
        (
            "<header><h2>A <i>title</i></h2><p>by someone</p><nav><h2>Menu</h2></nav></header>",
            "A title",
        ),
        ('<div class="entry-header"><h2>Title</h2>today</div>', "Title"),
        ('<pre><code><span class="hljs-comment"># note</span></code></pre>', "# note"),
        ('<h2 id="social-history">Social history</h2>', "Social history"),
        ('<section id="side-effects"><p>none</section>', "none"),
        ('<table><tr class="header"><th>Year</table>', "Year"),
        (
            '<section id="share"><p>tell a friend</section><section id="related-posts">more</section>',
            "",
        ),
        ("<section><article><p>a reader writes</p></article></section>", ""),
        ('<div role="alert">we have moved</div>', ""),
        ("<video>Your browser cannot play this.</video>", ""),
        (
            '<p style="Visibility: hidden">no<p style="DISPLAY:NONE">no<p style="backface-visibility:hidden">yes',
            "yes",
        ),
    ],
)
def test_keeps_content_and_removes_boilerplate_inside_article(weights, inset, kept):
    extracted_text = main_text.extract_page_text(
        f"<article><p>before</p>{inset}<p>after</p></article>", weights
    )
    assert extracted_text.split() == ["before", *kept.split(), "after"]


def test_prefers_titled_article_over_longer_article(weights):
    story = text("story", 30)
    comment = text("comment", 90)
    markup = f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>{story}</article>"
    assert (
        main_text.extract_page_text(f"{markup}<article><p>{comment}</article>", weights)
        == f"Title {story}"
    )


def test_handles_edge_case_pages_without_training_data(spark):
    long_text = text(0, 100_000)
    cases = {
        None: "",
        "": "",
        f"<p>{long_text}": long_text,
        "<div>" * 20_000 + "deep": "deep",
        "<a " * 50_000: "",
    }
    pages_df = with_clashing_columns(
        create_df(spark, [(None, markup) for markup in cases] * 2, PAGES_SCHEMA)
    )
    main_text_col = main_text.main_text(
        main_text.fit_weights(pages_df.limit(0)), pages_df["html"]
    )
    assert_same_rows(pages_df.select(main_text_col), zip([*cases.values()] * 2))
    assert collect_rows(pages_df.limit(0).select(main_text_col)) == []


def test_extracts_exact_article_from_sample_pages(spark, archives):
    def extract_article(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_rows(queries.table(spark, archives["medium"], "pages"))
    expected = [
        (page_id, url, extract_article(markup), len(extract_article(markup)))
        for page_id, url, markup in pages
    ]
    assert_same_rows(queries.page_main_text(spark, archives["medium"]), expected)
