"""Parse an HTML page into a tree of block-level elements and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level HTML elements, which delimit text blocks.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset("body br hr html".split())
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe widget".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(?P<unseen>script|style|title|textarea|noscript|template|iframe|svg|select|button)"
    rf"(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</(?P=unseen)\s*>|\Z)"
    rf"|(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


class ElementLabel(NamedTuple):
    """Key for aligning elements across pages: the tag and id, class and role names without digits."""

    tag: str
    names: tuple[str, ...] = ()
    is_furniture: bool = False
    is_article: bool = False


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element and its direct block-level children."""

    label: ElementLabel
    children: list["Element"] = field(default_factory=list)


class TextBlock(NamedTuple):
    """Text between block boundaries, with its parent element and link character count."""

    element: Element
    text: str
    linked: int


class Page(NamedTuple):
    """A parsed page: the root element and the text blocks in document order."""

    root: Element
    blocks: list[TextBlock]


@lru_cache(maxsize=4096)
def _build_label(tag: str, attributes: str) -> ElementLabel:
    attr_values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    identifiers = " ".join(
        attr_values.get(name, "") for name in ("id", "class", "role")
    )
    names = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", identifiers)}
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not names.isdisjoint(_BOILERPLATE_WORDS)
    )
    is_article = (
        "article" in (tag, attr_values.get("role"))
        or attr_values.get("itemprop") == "articleBody"
    )
    return ElementLabel(tag, tuple(sorted(names)), is_boilerplate, is_article)


def _open_element(
    stack: list[Element], open_tags: Counter, label: ElementLabel
) -> None:
    while stack[-1].label.tag == "p" or stack[-1].label.tag in _IMPLIED_END_TAGS.get(
        label.tag, ()
    ):
        open_tags[stack.pop().label.tag] -= 1
    stack[-1].children.append(element := Element(label))
    stack.append(element)
    open_tags[label.tag] += 1


def _close_element(stack: list[Element], open_tags: Counter, tag: str) -> None:
    """Close the innermost open ``tag``. The counts avoid a stack scan for unmatched end tags."""
    target_count = max(open_tags[tag] - 1, 0)
    while open_tags[tag] > target_count:
        open_tags[stack.pop().label.tag] -= 1


def traverse_bottom_up(root: Element) -> list[Element]:
    """Return all elements, children before parents. Iterative, so any tree depth is supported."""
    elements = [root]
    for element in elements:
        elements.extend(element.children)
    return elements[::-1]


def parse_page(html: str) -> Page:
    """Parse HTML into an element tree and visible text, tolerating missing and unmatched tags.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    """
    stack = [Element(ElementLabel("html"))]
    open_tags = Counter()
    blocks = []
    fragments = []
    link_chars = 0
    in_link = False
    position = 0
    for match in [*_MARKUP_RE.finditer(html), None]:
        if fragment := html[position : match and match.start()]:
            fragments.append(unescape(fragment))
            link_chars += len(fragments[-1].strip()) if in_link else 0
        _, closing, tag, attributes = (
            match.groups("") if match else ("", "/", "html", "")
        )
        position, tag = match and match.end(), tag.lower()
        if tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            if fragments and (text := " ".join("".join(fragments).split())):
                blocks.append(TextBlock(stack[-1], text, min(link_chars, len(text))))
            fragments, link_chars = [], 0
            if tag in _BLOCK_TAGS and closing:
                in_link = False
                _close_element(stack, open_tags, tag)
            elif tag in _BLOCK_TAGS:
                _open_element(stack, open_tags, _build_label(tag, attributes))
    return Page(stack[0], blocks)
