"""Assign each text block to a zone based on the page's DOM structure."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pledgebook.llm.html_blocks import HEADING_TAGS, Element, Page
from pledgebook.llm.page_marks import (
    ARTICLE,
    MAIN,
    UNMARKED,
    Landmark,
    find_boilerplate_and_landmarks,
)

# In order: in the main container, unclassified, outside an explicitly marked main container, in boilerplate.
CORE, ELSEWHERE, OUTSIDE, FURNITURE = range(4)

_MIN_LINK_BOX_DENSITY = 0.3
_MAX_BLOCKS_IN_LEAD = 3


def assign_zones(page: Page) -> list[int]:
    """Return the zone of each block."""
    is_boilerplate, landmarks = find_boilerplate_and_landmarks(page)
    zones = [FURNITURE if flag else ELSEWHERE for flag in is_boilerplate]
    candidates = [index for index, zone in enumerate(zones) if zone != FURNITURE]
    if not candidates:
        return zones

    link_box_elements = _find_link_box_elements(page)
    densest = _find_densest_container(page, candidates, landmarks, link_box_elements)
    rank, core = landmarks[densest] if landmarks[densest].rank else (UNMARKED, densest)
    core_indices = {
        index
        for element in _expand_to_similar_siblings(page, core)
        for index in element.numbers
    }.intersection(candidates)
    if rank < ARTICLE:
        core_indices -= _find_peripheral_blocks(
            page, core_indices, densest, link_box_elements
        )
    for index in candidates:
        zones[index] = (
            CORE if index in core_indices else OUTSIDE if rank >= MAIN else ELSEWHERE
        )
    if core_indices and core_indices.isdisjoint(page.headlines):
        for index in _find_preceding_headlines(
            page, min(core_indices), is_boilerplate, rank
        )[-1:]:
            zones[index] = CORE
    return zones


def _find_densest_container(
    page: Page,
    candidates: list[int],
    landmarks: dict[Element, Landmark],
    link_box_elements: set[Element],
) -> Element:
    """Return the element with the most non-link text in its nearest descendants, boosting landmarks and headlines."""
    scores = Counter()
    record_elements = _find_repeated_record_elements(page)
    for index in candidates:
        element = page.blocks[index].element
        adjusted_rank = (
            landmarks[element].rank
            - (element in record_elements)
            - 2 * (element in link_box_elements)
        )
        weight = (
            page.blocks[index].unlinked_length + 100 * (element.tag == "h1")
        ) * 3.0**adjusted_rank
        # Skip single-block wrappers, since they don't group anything.
        while (
            element.size == 1
            and element.parent
            and landmarks[element].element is not element
        ):
            element = element.parent
        for decay in (1.0, 0.6, 0.35):
            scores[element] += decay * weight
            if not (element := element.parent):
                break
    return max(scores, key=scores.get)


def _find_repeated_record_elements(page: Page) -> set[Element]:
    """Return elements in repeated sibling containers with no major opening heading, typical of comments and teasers."""

    def get_signature(element: Element) -> tuple:
        return element.parent, element.tag, element.size

    containers = (element for element in page.elements if element.size > 1)
    signature_counts = Counter(
        get_signature(container)
        for container in containers
        if page.blocks[container.first].element.tag not in HEADING_TAGS[:2]
    )
    return _find_elements_within(
        page, lambda element: signature_counts[get_signature(element)] >= 3
    )


def _find_link_box_elements(page: Page) -> set[Element]:
    """Return elements in link-dense containers that start with a link or a minor heading, typical of sidebars."""

    def is_link_box(element: Element) -> bool:
        if (
            element.size < 3
            or page.headlines_in(element)
            or page.links_in(element) < _MIN_LINK_BOX_DENSITY * element.size
        ):
            return False
        first_block = page.blocks[element.first]
        return element.parent is not None and (
            first_block.is_link or first_block.element.tag in HEADING_TAGS[2:]
        )

    return _find_elements_within(page, is_link_box)


def _find_elements_within(
    page: Page, predicate: Callable[[Element], bool]
) -> set[Element]:
    matches = set()
    for element in page.elements:
        if element.parent in matches or predicate(element):
            matches.add(element)
    return matches


def _expand_to_similar_siblings(page: Page, core: Element) -> list[Element]:
    """Return the core element and the siblings that continue it: other sections, or containers of the same class."""
    signature = (core.parent, core.tag, core.attributes.get("class"))
    if core.tag != "section" and not core.attributes.get("class"):
        return [core]
    return [
        other
        for other in page.elements
        if (other.parent, other.tag, other.attributes.get("class")) == signature
    ]


def _find_peripheral_blocks(
    page: Page,
    core_indices: set[int],
    densest: Element,
    link_box_elements: set[Element],
) -> set[int]:
    """Return blocks to exclude from a weakly marked core: links above the headline, link boxes and a copyright line."""
    headline_index = min(core_indices.intersection(page.headlines), default=0)
    peripheral_indices = {
        index for index in range(headline_index) if page.blocks[index].is_link
    }
    if densest not in link_box_elements:
        peripheral_indices.update(
            index
            for index in core_indices
            if page.blocks[index].element in link_box_elements
        )
    last_index = len(page.blocks) - 1
    if "©" in page.blocks[last_index].text and (
        last_index not in densest.numbers or densest.parent is None
    ):
        peripheral_indices.add(last_index)
    return peripheral_indices


def _find_preceding_headlines(
    page: Page, core_start: int, is_boilerplate: list[bool], rank: int
) -> list[int]:
    """Return the headlines before `core_start` that may belong to the article. The rest are treated as site titles."""
    lacks_heading = page.blocks[core_start].element.tag not in HEADING_TAGS

    def is_article_headline(index: int) -> bool:
        is_near_core = core_start - index <= _MAX_BLOCKS_IN_LEAD and not any(
            b.is_link for b in page.blocks[index:core_start]
        )
        if is_boilerplate[index]:
            return is_near_core and lacks_heading and rank < MAIN
        return is_near_core or lacks_heading

    return [
        index
        for index in page.headlines
        if index < core_start and is_article_headline(index)
    ]
