"""Single-pass HTML parser that flattens a page into block tags and text blocks, tolerating malformed markup."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

# HTML tag names, grouped by parsing and rendering behaviour.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "iframe noembed noframes noscript script style template textarea title".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TABLE_PART_TAGS = frozenset("td tfoot th thead tr".split())

# Tags and class, id or role keywords that identify boilerplate or the main content area.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright disqus foot footer gdpr masthead menu modal nav"
    " navbar navigation newsletter notice pagination popup promo related replies reply respond share side sidebar"
    " signup social sponsor sponsored subscribe topbar widget".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog dialog form menubar search toolbar tooltip".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Section ids are often generated from the heading text, where these words do not indicate boilerplate.
_AMBIGUOUS_WORDS = frozenset(
    "consent cookie cookies copyright foot menu notice share side social".split()
)

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(
    r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with classification flags derived from its own tag and its ancestors."""

    name: str
    parent: "Element | None" = None
    is_furniture: bool = False
    is_content: bool = False
    is_article: bool = False
    is_header: bool = False
    has_title: bool = False
    article: "Element | None" = None
    letters: int = 0
    number: int = 0
    descendants: int = 0

    def holds(self, other: "Element") -> bool:
        return self.number <= other.number <= self.number + self.descendants


@dataclass(slots=True)
class Fragment:
    """Either a single block tag, or the text and inline tags between two block tags."""

    element: Element
    tags: list[str] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    link_words: int = 0

    def words(self) -> list[str]:
        return "".join(self.parts).split()


def parse_fragments(page: str) -> list[Fragment]:
    """Parse a page into ordered fragments, decoding character references and skipping scripts and comments."""
    state = _ParserState()
    for text, name, is_end, attributes in _iter_tags(page):
        if text:
            state.add_text(html.unescape(text))
        if is_end:
            state.end(name)
        elif name:
            state.open(name, attributes)
    return state.finish()


def _iter_tags(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield (preceding text, tag name, is end tag, attributes) for each tag."""
    pos = 0
    while tag := _TAG.search(page, pos):
        name = (tag[2] or "").lower()
        is_end = bool(tag[1])
        yield page[pos : tag.start()], (
            "" if name in _NON_RENDERED_TAGS else name
        ), is_end, tag[3]
        pos = tag.end()
        if name in _NON_RENDERED_TAGS and not is_end:
            pos = _find_non_rendered_end(
                page, name, pos, may_be_empty=tag[3].endswith("/")
            )
    yield page[pos:], "", False, ""


def _find_non_rendered_end(page: str, name: str, start: int, may_be_empty: bool) -> int:
    """Return the end offset of a non-rendered element. A self-closing one is empty unless it has its own end tag."""
    if may_be_empty:
        next_tag = re.compile(f"<(/?){name}", re.IGNORECASE).search(page, start)
        return next_tag.start() if next_tag and next_tag[1] else start
    end_tag = re.compile(f"</{name}", re.IGNORECASE).search(page, start)
    return end_tag.start() if end_tag else len(page)


def _build_element(
    name: str, attributes: str, parent: Element, open_tags: Counter
) -> Element:
    element = Element(
        name,
        parent,
        name in _BOILERPLATE_TAGS,
        name == "main",
        name == "article",
        name == "header",
    )
    if attributes and name not in ("html", "body"):
        attrs = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE.findall(attributes)
        }
        hints = _extract_hints(name, attrs, open_tags)
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        element.is_furniture |= (
            is_hidden
            or bool(hints & _BOILERPLATE_WORDS)
            or attrs.get("role") in _BOILERPLATE_ROLES
        )
        element.is_content |= bool(hints & _CONTENT_WORDS)
        element.is_article |= attrs.get("itemprop") == "articleBody"
        element.is_header |= "header" in hints
    return element


def _extract_hints(name: str, attrs: dict[str, str], open_tags: Counter) -> set[str]:
    """Return an element's class, id and role keywords, except those describing its text rather than its purpose."""
    if open_tags["code"] or open_tags["pre"]:
        return set()
    hints = _split_name_words(f"{attrs.get('class', '')} {attrs.get('role', '')}")
    id_words = _split_name_words(attrs["id"]) if "id" in attrs else set()
    if (
        open_tags["article"]
        and len(id_words) > 1
        and (name == "section" or name in _HEADING_TAGS)
    ):
        id_words -= _AMBIGUOUS_WORDS
    if open_tags["article"] and name in _TABLE_PART_TAGS:
        hints -= {"footer", "header"}
    return hints | id_words


def _split_name_words(names: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(_STATE_CLASS.sub("", names))}


class _ParserState:
    """The stack of open elements and the fragments parsed so far."""

    def __init__(self):
        self._top = Element("")
        self._elements: list[Element] = []
        self._open_names = Counter()
        self._article_has_begun = False
        self._pieces = [Fragment(self._top)]

    def add_text(self, text: str) -> None:
        self._pieces[-1].parts.append(text)
        self._top.letters += len(text.strip())
        if self._open_names["a"]:
            self._pieces[-1].link_words += len(text.split())

    def open(self, name: str, attributes: str) -> None:
        if name == "a" or (name in _IMPLICITLY_CLOSED_TAGS and self._top.name == name):
            self.close(name)
        elif name not in _INLINE_TAGS and name not in ("button", "select", "svg"):
            self.close("p")
        element = _build_element(name, attributes, self._top, self._open_names)
        # A nested article that follows the outer article's text is treated as a user comment or teaser.
        self._article_has_begun = bool(self._open_names["article"]) and (
            self._article_has_begun or name == "p"
        )
        element.is_furniture |= name == "article" and self._article_has_begun
        self._elements.append(element)
        element.number = len(self._elements)
        if (
            name not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._top = element
            self._open_names[name] += 1
        self._add_tag(element)

    def end(self, name: str) -> None:
        """Handle an end tag. As in browsers, `</p>` and `</br>` split the text even without a matching start tag."""
        if name in ("br", "p") and not self._open_names[name]:
            self.open(name, "")
        self.close(name)

    def close(self, name: str) -> None:
        """Close the innermost open element with this name, along with any unclosed descendants."""
        open_count = self._open_names[name]
        while open_count and self._open_names[name] == open_count:
            element, self._top = self._top, self._top.parent
            self._open_names[element.name] -= 1
            self._add_tag(element)

    def finish(self) -> list[Fragment]:
        """Propagate each element's flags to its descendants and return the non-empty fragments.

        Wrappers of the main content are not boilerplate, regardless of their tag or attributes. Neither are
        headings in an article's own header.
        """
        wrappers = set()
        total_chars = sum(element.letters for element in self._elements)
        for element in reversed(self._elements):
            element.parent.letters += element.letters
            element.parent.descendants += element.descendants + 1
            element.parent.has_title |= element.has_title or element.name == "h1"
            has_most_text = (
                element.name in ("div", "form") and 2 * element.letters > total_chars
            )
            if (
                element in wrappers
                or element.name == "main"
                or (element.has_title and (element.is_article or has_most_text))
            ):
                element.is_furniture = element.is_header = False
                wrappers.add(element.parent)
        for element in self._elements:
            parent = element.parent
            element.is_furniture |= parent.is_furniture or (
                element.is_header and not parent.article
            )
            element.is_header = (
                element.is_header or parent.is_header
            ) and element.name not in _HEADING_TAGS
            element.is_content |= parent.is_content
            element.article = parent.article or (
                element if element.is_article else None
            )
        for element in self._elements:
            element.is_furniture |= element.is_header
        return [
            fragment for fragment in self._pieces if fragment.tags or fragment.parts
        ]

    def _add_tag(self, element: Element) -> None:
        if element.name in _INLINE_TAGS and not (
            element.is_furniture or element.is_header
        ):
            self._pieces[-1].tags.append(element.name)
            if element.name == "br":
                self._pieces[-1].parts.append(" ")
        else:
            self._pieces += [Fragment(element, [element.name]), Fragment(self._top)]
