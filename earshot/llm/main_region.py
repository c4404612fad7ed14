"""Identify the article within a page's non-template text.

Menus, ads and reader comments also vary between pages. They are detected by their tag or name, by
high link density, or by their position outside the region that contains most of the text.
"""

from collections import defaultdict
from collections.abc import Iterator

from earshot.llm.page_tree import (
    HEADING_TAGS,
    TextBlock,
    Element,
    Page,
    traverse_bottom_up,
)

# A container with at least this fraction of its parent's text holds the main content.
_MAIN_CONTENT_RATIO = 0.6
# Weight of text inside boilerplate. It is small, but enough to find an article wrapped in a form
# or in a container with a name like "has-sidebar".
_BOILERPLATE_WEIGHT = 0.02
_CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)


class _ElementTextStats:
    """Plain-text and link-text lengths for each element's subtree."""

    def __init__(self, page: Page):
        self.plain = defaultdict(float)
        self.linked = defaultdict(float)
        self.with_article: set[Element] = set()
        self.with_headline: set[Element] = set()
        for element, text, raw_link_length in page.blocks:
            link_length = 0 if element.label.tag == "h1" else raw_link_length
            self.plain[element] += len(text) - link_length
            self.linked[element] += link_length
        for element in traverse_bottom_up(page.root):
            self._add_up(element)

    def _add_up(self, element: Element) -> None:
        for child in element.children:
            self.plain[element] += self.plain[child]
            self.linked[element] += self.linked[child]
        label = element.label
        if label.is_furniture:
            self.plain[element] *= _BOILERPLATE_WEIGHT
            self.linked[element] *= _BOILERPLATE_WEIGHT
        if self.plain[element]:
            if label.tag == "h1" or not self.with_headline.isdisjoint(element.children):
                self.with_headline.add(element)
            has_article_markup = label.is_article or not self.with_article.isdisjoint(
                element.children
            )
            if has_article_markup and self.may_frame(element):
                self.with_article.add(element)

    def may_frame(self, element: Element) -> bool:
        """Check whether the element can contain the article. Boilerplate must have a headline."""
        is_eligible = not element.label.is_furniture or element in self.with_headline
        return (
            is_eligible
            and element.label.tag in _CONTAINER_TAGS
            and self.plain[element] > 0
        )

    def main_child(self, region: Element) -> Element | None:
        """Return the child that contains the article, or None if no single child does."""
        containers = [child for child in region.children if self.may_frame(child)]
        if not containers or region.label.is_article:
            return None
        largest = max(containers, key=self.plain.get)
        articles = [
            container for container in containers if container in self.with_article
        ]
        largest_article = max(articles, key=self.plain.get, default=None)
        if largest_article in self.with_headline or largest_article is largest:
            return largest_article
        has_sibling_sections = (
            largest.label.tag == "section"
            and sum(c.label == largest.label for c in containers) > 1
        )
        has_prose = any(c.label.tag == "p" and self.plain[c] for c in region.children)
        spans_region = (
            has_prose
            and region in self.with_headline
            and largest not in self.with_headline
        )
        is_dominant = self.plain[largest] >= _MAIN_CONTENT_RATIO * self.plain[region]
        return (
            largest
            if is_dominant and not has_sibling_sections and not spans_region
            else None
        )

    def content(self, element: Element) -> Iterator[Element]:
        """Yield the element and its descendants, skipping boilerplate and link lists."""
        stack = [element]
        while stack:
            yield (parent := stack.pop())
            for child in parent.children:
                if "header" in (child.label.tag, *child.label.names):
                    yield from (
                        grandchild
                        for grandchild in child.children
                        if grandchild.label.tag in HEADING_TAGS
                    )
                if not child.label.is_furniture and not self._is_link_list(child):
                    stack.append(child)

    def _is_link_list(self, element: Element) -> bool:
        is_prose = element.label.tag == "p" or element.label.tag in HEADING_TAGS
        return not is_prose and self.linked[element] > 2 * self.plain[element]


def article_blocks(page: Page) -> list[TextBlock]:
    """Return the main region's text blocks, plus a headline just outside it if it has none."""
    stats = _ElementTextStats(page)
    region, headlines = page.root, []
    while main_child := stats.main_child(region):
        headlines = [
            child for child in region.children if child.label.tag == "h1"
        ] or headlines
        region = main_child
    article_elements = {
        *stats.content(region),
        *([] if region in stats.with_headline else headlines),
    }
    return [block for block in page.blocks if block.element in article_elements]
