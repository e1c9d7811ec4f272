"""Feature extraction for leaf blocks: DOM ancestry, text statistics and position relative to the main content."""

import re
from bisect import bisect
from collections import Counter
from itertools import pairwise
from typing import NamedTuple

from marketmill.llm.extraction.dom import Element, LeafBlock, Page, common_ancestor

# Common keywords in tags, classes, ids and roles, grouped by semantic role. Earlier roles take precedence.
_ROLE_KEYWORDS = {
    "comments": "comment comments commentlist reply replies respond responses discussion disqus feedback reviews",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promoted",
    "notice": "cookie cookies consent gdpr notice alert modal popup overlay dialog paywall disclaimer",
    "form": "form fieldset newsletter subscribe signup login search",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toc skip toolbar",
    "aside": "aside sidebar side rail widget complementary related recommended popular trending share social tags",
    "footer": "footer foot contentinfo copyright legal colophon bottom",
    "header": "header masthead banner topbar top logo brand",
    "byline": "byline meta author dateline",
    "content": "article main content post entry story body text prose",
}
_ROLE_BY_KEYWORD = {
    word: (rank, role)
    for rank, (role, words) in enumerate(_ROLE_KEYWORDS.items())
    for word in words.split()
}

# Phrases that are typical of page boilerplate.
_BOILERPLATE_PATTERN = re.compile(
    "©|copyright|rights reserved|cookie|privacy|terms of|subscribe|newsletter|sign (?:up|in)|log ?in|advertis|sponsor"
    "|read more|related|share (?:this|on)|comments?\\b|repl(?:y|ies)|wrote:|says:|posted (?:by|on)|skip to"
)
_MAX_BOILERPLATE_CHARS = 300

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Classes such as has-sidebar describe the page layout rather than the element itself.
_LAYOUT_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|is|tag|category)[-_]\S*")

_TABLE_CELL_TAGS = ("td", "th")
_RATIO_BIN_EDGES = (0.01, 0.2, 0.5, 0.9)
_MAX_SCORED_ANCESTOR_DEPTH = 3

# The edge type between adjacent blocks is their DOM tree distance, capped at NUM_EDGE_TYPES - 1.
NUM_EDGE_TYPES = 4


class Observations(NamedTuple):
    """The features of each block and the type of its incoming edge from the previous block."""

    features: list[list[str]]
    edges: list[int]


class Ancestry(NamedTuple):
    """The block tags and roles of an element and its ancestors, plus the nearest of those roles.

    ``boxes`` counts the ``div`` elements among them, which pages use to wrap content outside the main text flow.
    """

    tags: frozenset[str] = frozenset()
    roles: frozenset[str] = frozenset()
    role: str | None = None
    boxes: int = 0


def _infer_role(element: Element) -> str | None:
    if element.tag in ("html", "body"):
        return None
    words = (
        _NAME_TOKEN_PATTERN.findall(_LAYOUT_CLASS_PATTERN.sub("", element.names))
        if element.names
        else ()
    )
    ranked_roles = [
        _ROLE_BY_KEYWORD[word]
        for word in (element.tag, *map(str.lower, words))
        if word in _ROLE_BY_KEYWORD
    ]
    return min(ranked_roles)[1] if ranked_roles else None


def _get_container(element: Element) -> Element:
    """Return the parent block of the element's block, or the block itself at the root."""
    return element.block.parent.block if element.block.parent else element.block


def _find_page_wrappers(page: Page, headline_index: int | None) -> set[Element]:
    """Return the headline's ancestors that contain most of the other non-link text, such as a page-wide form."""
    if headline_index is None:
        return set()
    text_lengths = Counter()
    for index, (text, link_share, element) in enumerate(page.blocks):
        text_lengths[element] += (
            len(text) * (1 - link_share) * (index != headline_index)
        )
    for element in reversed(page.elements):
        text_lengths[element.parent] += text_lengths[element]
    wrappers = set()
    element = page.blocks[headline_index].element
    while element := element.parent:
        if 2 * text_lengths[element] > text_lengths[None]:
            wrappers.add(element)
    return wrappers


def compute_ancestries(
    page: Page, headline_index: int | None = None
) -> dict[Element | None, Ancestry]:
    """Compute the ancestry of every element. Page wrappers can only contribute the content or header role."""
    ancestries = {None: Ancestry()}
    wrappers = _find_page_wrappers(page, headline_index)
    for element in page.elements:
        tags, roles, nearest_role, div_depth = ancestries[element.parent]
        if element.block is element and element.tag not in tags:
            tags = tags | {element.tag}
        role = _infer_role(element)
        if role and (element not in wrappers or role in ("content", "header")):
            roles, nearest_role = roles | {role}, role
        ancestries[element] = Ancestry(
            tags, roles, nearest_role, div_depth + (element.tag == "div")
        )
    return ancestries


def _find_subtree_elements(page: Page, root: Element | None) -> set[Element | None]:
    subtree = {root}
    for element in page.elements:
        if root and element.parent in subtree:
            subtree.add(element)
    return subtree


def _find_densest_container(
    page: Page, ancestries: dict[Element, Ancestry]
) -> Element | None:
    """Return the element with the most non-link text in its near descendants, down-weighting non-content roles."""
    scores = Counter()
    for text, link_share, element in page.blocks:
        weight = (
            len(text)
            * (1 - link_share)
            * (0.01 if ancestries[element].roles - {"content"} else 1)
        )
        container = (
            element.block
            if element.block.tag in _TABLE_CELL_TAGS
            else _get_container(element)
        )
        for distance in range(_MAX_SCORED_ANCESTOR_DEPTH):
            scores[container] += weight / 3**distance
            container = _get_container(container)
    return max(scores, key=scores.get, default=None)


def _find_headline(page: Page) -> int | None:
    """Return the index of the likeliest headline block, ranked by page title match, then h1 tag, then match length."""

    def score_headline(index: int) -> tuple[int, int]:
        text, link_share, element = page.blocks[index]
        in_title = (
            len(text) * 3 > len(page.title) and text in page.title and not link_share
        )
        return 2 * in_title + (element.block.tag == "h1"), len(text) * in_title

    best_index = max(range(len(page.blocks)), key=score_headline, default=None)
    return (
        best_index if best_index is not None and score_headline(best_index)[0] else None
    )


def _is_boilerplate(text: str) -> bool:
    return len(text) <= _MAX_BOILERPLATE_CHARS and bool(
        _BOILERPLATE_PATTERN.search(text.lower())
    )


def _extract_text_features(block: LeafBlock) -> list[str]:
    text = block.text
    length_bin = min((text.count(" ") + 1).bit_length(), 8)
    link_bin = bisect(_RATIO_BIN_EDGES, block.link_share)
    features = [
        f"words:{length_bin}",
        f"links:{link_bin}",
        f"links:{link_bin}&long:{length_bin > 3}",
        f"stop:{text[-1] in '.!?。'}",
    ]
    if _is_boilerplate(text):
        features.append("furniture")
    return features


def _get_edge_type(left: Element, right: Element) -> int:
    ancestor = common_ancestor(left, right).block
    distance = 0
    for element in (_get_container(left), _get_container(right)):
        while element.depth > ancestor.depth and distance < NUM_EDGE_TYPES - 1:
            element = _get_container(element)
            distance = distance + 1
    return distance


def _find_landmarks(
    page: Page, ancestries: dict[Element, Ancestry], headline_index: int | None
) -> dict[str, Element | None]:
    """Return the reference elements for positional features.

    ``densest`` is the densest container. If a content block follows the headline, ``lead`` is the container of the
    first such block and ``headed`` is the common ancestor of that block and the headline.
    """
    landmarks = {"densest": _find_densest_container(page, ancestries)}
    for text, link_share, element in (
        page.blocks[headline_index + 1 :] if headline_index is not None else ()
    ):
        if (
            link_share < _RATIO_BIN_EDGES[1]
            and ancestries[element].roles <= {"content"}
            and not _is_boilerplate(text)
        ):
            ancestor = common_ancestor(page.blocks[headline_index].element, element)
            return landmarks | {"lead": _get_container(element), "headed": ancestor}
    return landmarks


def observe(page: Page) -> Observations:
    """Extract the features and edge types for every block of a page."""
    headline_index = _find_headline(page)
    ancestries = compute_ancestries(page, headline_index)
    landmarks = [
        (name, root, _find_subtree_elements(page, root))
        for name, root in _find_landmarks(page, ancestries, headline_index).items()
    ]
    has_content_role = any(
        ancestry.role == "content" for ancestry in ancestries.values()
    )
    sibling_counts = Counter(
        (block.element.block.parent, block.element.block.names) for block in page.blocks
    )

    features = []
    for index, block in enumerate(page.blocks):
        element, (tags, roles, role, _) = block.element.block, ancestries[block.element]
        div_depth = ancestries[
            (
                element
                if element.names and sibling_counts[element.parent, element.names] < 3
                else element.parent
            )
        ].boxes
        position = (
            "unknown"
            if headline_index is None
            else (
                "before"
                if index < headline_index
                else "after" if index > headline_index else "at"
            )
        )
        landmark_features = [
            f"{name}:{min(div_depth - ancestries[root].boxes, 2)}"
            for name, root, subtree in landmarks
            if element in subtree
        ]
        features.append(
            [
                *(f"tag:{tag}" for tag in tags),
                *(f"role:{role}" for role in roles),
                *(
                    f"own:{element.tag}",
                    f"nearest:{role}",
                    f"roles:{'+'.join(sorted(roles))}&{has_content_role}",
                ),
                *(
                    f"headline:{position}",
                    f"{position}&{'+'.join(landmark_features)}",
                    *landmark_features,
                ),
                *_extract_text_features(block),
            ]
        )
    edges = [
        _get_edge_type(left.element, right.element)
        for left, right in pairwise(page.blocks)
    ]
    return Observations(features, [0, *edges][: len(features)])
