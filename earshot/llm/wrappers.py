"""Wrapper induction to separate a site's template from the content of its pages.

The wrapper is a tree of slots. Each page is aligned to it by simple tree matching (Yang, 1991),
and a slot is added for each unmatched element. Text shared across pages in the same slot is
treated as template text.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import chain
from typing import NamedTuple

from earshot.llm.page_tree import Element, ElementLabel, Page, traverse_bottom_up

# Minimum (fraction, count) of pages that must share a text in one slot for it to be template text.
# Thresholds are higher inside article elements, as articles quote each other and reuse sentences.
TEMPLATE_THRESHOLDS = 0.6, 2
ARTICLE_TEMPLATE_THRESHOLDS = 0.9, 5


@dataclass(eq=False, slots=True)
class Shape:
    """An element's structure, with identically shaped children (e.g. paragraphs) deduplicated.

    Shapes are interned per page, so they compare by identity without a tree traversal.
    """

    label: ElementLabel
    children: tuple["Shape", ...] = ()


@dataclass(eq=False, slots=True)
class Slot:
    """A node in the wrapper tree. ``path`` is a hash of the labels on the path from the root."""

    label: ElementLabel
    children: list["Slot"] = field(default_factory=list)
    in_article: bool = False
    path: int = 0


class BlockSignature(NamedTuple):
    """Identifies a text block by hashes that are stable across all wrappers of a site."""

    key: int
    path: int
    text: int
    length: int
    in_article: bool


def _digest(*parts: object) -> int:
    return int.from_bytes(
        blake2b(repr(parts).encode(), digest_size=8).digest(), signed=True
    )


Match = tuple[int, dict[int, int]]
MatchCache = dict[tuple[Slot, Shape], Match]


def match_trees(slot: Slot, shape: Shape, cache: MatchCache | None = None) -> Match:
    """Return the size of the largest top-down, order-preserving match (simple tree matching).

    Also returns a mapping from the index of each matched child of ``shape`` to its slot's index.
    ``cache`` memoizes subtree matches across calls.
    """
    if slot.label != shape.label:
        return 0, {}
    cache = {} if cache is None else cache
    queue = [] if (slot, shape) in cache else [(slot, shape)]
    for parent_slot, parent_shape in queue:
        for child in parent_shape.children:
            queue.extend(
                (child_slot, child)
                for child_slot in parent_slot.children
                if child_slot.label == child.label
            )
    for pair in reversed(queue):
        cache[pair] = _match_children(*pair, cache)
    return cache[slot, shape]


def _match_children(slot: Slot, shape: Shape, cache: MatchCache) -> Match:
    if not shape.children:
        return 1, {}
    labels = {child.label for child in shape.children}
    positions = [
        i for i, child_slot in enumerate(slot.children) if child_slot.label in labels
    ]
    scores = [[0] * (len(shape.children) + 1)]
    for position in positions:
        prev_row, row = scores[-1], [0]
        for col_idx, child in enumerate(shape.children):
            match_score = (
                prev_row[col_idx] + cache.get((slot.children[position], child), (0,))[0]
            )
            row.append(max(row[-1], prev_row[col_idx + 1], match_score))
        scores.append(row)
    alignment = {}
    row_idx = len(positions)
    col_idx = len(shape.children)
    while row_idx and col_idx:
        if scores[row_idx][col_idx] == scores[row_idx - 1][col_idx]:
            row_idx -= 1
        elif scores[row_idx][col_idx] == scores[row_idx][col_idx - 1]:
            col_idx -= 1
        else:
            row_idx, col_idx = row_idx - 1, col_idx - 1
            alignment[col_idx] = positions[row_idx]
    return scores[-1][-1] + 1, alignment


def _compute_shapes(root: Element) -> dict[Element, Shape]:
    shapes, interned = {}, {}
    for element in traverse_bottom_up(root):
        key = element.label, tuple(
            dict.fromkeys(shapes[child] for child in element.children)
        )
        shapes[element] = interned.setdefault(key, Shape(*key))
    return shapes


def align_to_wrapper(wrapper: Slot, root: Element) -> dict[Element, Slot]:
    """Map each element of a page to its slot, adding missing slots to ``wrapper`` in place."""
    shapes, cache = _compute_shapes(root), {}
    slots, stack = {}, [(wrapper, [root])]
    while stack:
        slot, elements = stack.pop()
        children_by_shape = defaultdict(list)
        for element in elements:
            slots[element] = slot
            for child in element.children:
                children_by_shape[shapes[child]].append(child)
        _, alignment = match_trees(slot, shapes[elements[0]], cache)
        position, num_inserted = -1, 0
        for i, (shape, children) in enumerate(children_by_shape.items()):
            if i in alignment:
                position = alignment[i] + num_inserted
            else:
                position = position + 1
                num_inserted = num_inserted + 1
                in_article = slot.in_article or shape.label.is_article
                path = _digest(slot.path, *shape.label)
                slot.children.insert(position, Slot(shape.label, [], in_article, path))
            stack.append((slot.children[position], children))
    return slots


def _find_template_texts(
    page_texts: list[list[tuple[Slot, str]]],
) -> set[tuple[Slot, str]]:
    """Return the ``(slot, text)`` pairs shared by most pages, counting duplicate articles once."""
    unique_pages, seen_texts = set(), set()
    for slot_texts in page_texts:
        article = [text for slot, text in slot_texts if slot.in_article]
        is_duplicate = 2 * sum(
            len(text) for text in article if text in seen_texts
        ) > sum(map(len, article))
        if slot_texts and not is_duplicate:
            unique_pages.add(frozenset(slot_texts))
        seen_texts.update(article)
    threshold, article_threshold = (
        max(min_count, min_fraction * len(unique_pages))
        for min_fraction, min_count in (
            TEMPLATE_THRESHOLDS,
            ARTICLE_TEMPLATE_THRESHOLDS,
        )
    )
    counts = Counter(chain.from_iterable(unique_pages)).items()
    return {
        pair
        for pair, count in counts
        if count >= (article_threshold if pair[0].in_article else threshold)
    }


def _extract_slot_texts(pages: list[Page]) -> list[list[tuple[Slot, str]]]:
    wrapper = Slot(ElementLabel("html"))
    page_texts = []
    for root, blocks in pages:
        slots = align_to_wrapper(wrapper, root)
        page_texts.append([(slots[block.element], block.text) for block in blocks])
    return page_texts


def compute_block_signatures(pages: list[Page]) -> list[list[BlockSignature]]:
    """Return a signature per block for pages of one site. ``key`` identifies the slot and text.

    Slots with the same path are disambiguated by how many pages have the text in each. Positions
    are unreliable for this, as they shift with the optional elements present in the given pages.
    """
    page_texts = _extract_slot_texts(pages)
    signatures = {}
    ranks = Counter()
    for (slot, text), _ in Counter(
        chain.from_iterable(map(dict.fromkeys, page_texts))
    ).most_common():
        hashes = slot.path, _digest(text)
        signatures[slot, text] = BlockSignature(
            _digest(*hashes, ranks[hashes]), *hashes, len(text), slot.in_article
        )
        ranks[hashes] += 1
    return [[signatures[pair] for pair in slot_texts] for slot_texts in page_texts]


def remove_template(pages: list[Page]) -> list[Page]:
    """Remove template blocks from pages of one site, keeping the text that varies between them."""
    page_texts = _extract_slot_texts(pages)
    template = _find_template_texts(page_texts)
    return [
        Page(
            root,
            [block for block, pair in zip(blocks, slot_texts) if pair not in template],
        )
        for (root, blocks), slot_texts in zip(pages, page_texts)
    ]
