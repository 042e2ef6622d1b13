"""Detect boilerplate and content landmarks from a page's tags, attributes and captions."""

from __future__ import annotations

import re
from typing import NamedTuple

from pledgebook.llm.html_blocks import HEADING_TAGS, Block, Element, Page

UNMARKED, NAMED_CONTENT, MAIN, ARTICLE = range(4)

# Tags and id, class and role tokens that sites commonly use to mark up page regions.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr"
    " header login masthead menu menubar modal nav navbar navigation newsletter notice overlay pager pagination paywall"
    " popup promo recommended related replies reply respond search share sharing side sidebar signup social sponsor"
    " sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())

# Common captions of comment sections, ads and related-content boxes.
_BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"(?:(?:\d+ |reader |user )?(?:comments|replies)|1 comment|\d+ responses|leave a (?:comment|reply)|advertisement"
    r"|sponsored(?: content| links)?|(?:more|popular|recent|related) (?:articles|links|posts|stories)"
    r"|most (?:popular|read)|share this)(?: \(\d+\))?:?",
    re.IGNORECASE,
)

# Modifier classes such as "has-sidebar" or "tag-social" describe the page rather than identify a region.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:\S*[-_])?(?:has|with|no|tag|category)[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_SHORT_TEXT_LENGTH = 200


class Landmark(NamedTuple):
    """The highest-ranked content marker on an element or its ancestors, and the `element` that has it."""

    rank: int
    element: Element


def find_boilerplate_and_landmarks(
    page: Page,
) -> tuple[list[bool], dict[Element, Landmark]]:
    """Return a boilerplate flag for each block and the landmark of each element."""
    root, *elements = page.elements
    boilerplate_containers = (
        _find_captioned_boilerplate(page)
        | _find_secondary_articles(page)
        | _find_form_containers(page)
    )
    is_boilerplate = {root: False}
    in_article_header = {root: False}
    landmarks = {root: Landmark(UNMARKED, root)}
    for element in elements:
        parent = element.parent
        tokens = _tokenize_element_names(element)
        boilerplate_signals = (
            tokens & _BOILERPLATE_WORDS | {element.tag} & _BOILERPLATE_TAGS
        )
        if not page.headlines_in(element):
            boilerplate_signals |= (
                {"box"} if element in boilerplate_containers else set()
            )
        elif page.length_in(element) > max(
            page.length_in(root) / 2, _SHORT_TEXT_LENGTH
        ):
            # Some sites wrap the whole article in a form or an unclosed element.
            boilerplate_signals = set()
        # An article's own header is boilerplate, except for the headline.
        starts_article_header = (
            boilerplate_signals == {"header"}
            and landmarks[parent].rank > UNMARKED
            and not is_boilerplate[parent]
        )
        in_article_header[element] = (
            starts_article_header
            or in_article_header[parent]
            and not boilerplate_signals
        )
        is_headline = in_article_header[element] and element.tag in ("h1", "h2")
        is_boilerplate[element] = (
            (is_boilerplate[parent] or bool(boilerplate_signals))
            and not is_headline
            and element.tag != "main"
        )
        rank = UNMARKED if is_boilerplate[element] else _content_rank(element, tokens)
        overrides_parent = (
            rank > landmarks[parent].rank
            or rank == landmarks[parent].rank == NAMED_CONTENT
        )
        landmarks[element] = (
            Landmark(rank, element) if overrides_parent else landmarks[parent]
        )
    return [
        is_boilerplate[block.element] or _is_inline_boilerplate(block)
        for block in page.blocks
    ], landmarks


def _find_captioned_boilerplate(page: Page) -> set[Element]:
    """Return boilerplate captions and the containers that have one as their opening heading or `aria-label`."""
    matches = {
        element
        for element in page.elements
        if _BOILERPLATE_CAPTION_PATTERN.fullmatch(
            element.attributes.get("aria-label", "")
        )
    }
    for index, block in enumerate(page.blocks):
        if block.element.size == 1 and _BOILERPLATE_CAPTION_PATTERN.fullmatch(
            block.text
        ):
            container = block.element
            while container.size == 1 and container.parent:
                container = container.parent
            matches.add(
                container
                if block.element.tag in HEADING_TAGS and container.first == index
                else block.element
            )
    return matches


def _find_secondary_articles(page: Page) -> set[Element]:
    """Return all articles as possible comments or teasers if one has both a headline and its own body text."""
    nearest_article = {None: None}
    for element in page.elements:
        nearest_article[element] = (
            element if element.tag == "article" else nearest_article[element.parent]
        )
    with_headline = {
        nearest_article[block.element]
        for block in page.blocks
        if block.element.tag == "h1"
    }
    with_body_text = {
        nearest_article[block.element]
        for block in page.blocks
        if block.element.tag != "h1" and block.ends_sentence
    }
    return (
        set(nearest_article.values())
        if with_headline & with_body_text - {None}
        else set()
    )


def _find_form_containers(page: Page) -> set[Element]:
    """Return small containers of a form, whose text is usually just a call to action."""
    max_length = min(page.length_in(page.elements[0]) / 4, _SHORT_TEXT_LENGTH)
    return {
        form.parent
        for form in page.elements
        if form.tag == "form" and page.length_in(form.parent) < max_length
    }


def _is_inline_boilerplate(block: Block) -> bool:
    is_wrapped = block.wrapper is not None and block.element.tag not in HEADING_TAGS
    return is_wrapped and not _BOILERPLATE_WORDS.isdisjoint(
        _tokenize_element_names(block.wrapper)
    )


def _tokenize_element_names(element: Element) -> set[str]:
    """Return lowercase id, class and role tokens. Heading ids are skipped because they are derived from the text."""
    if not element.attributes:
        return set()
    attribute_names = (
        ("class", "role") if element.tag in HEADING_TAGS else ("id", "class", "role")
    )
    attribute_text = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(element.attributes.get(name, "") for name in attribute_names)
    )
    return {token.lower() for token in _NAME_TOKEN_PATTERN.findall(attribute_text)}


def _content_rank(element: Element, tokens: set[str]) -> int:
    if element.tag == "article":
        return ARTICLE
    if "main" in (element.tag, element.attributes.get("role")):
        return MAIN
    return (
        NAMED_CONTENT
        if tokens & _CONTENT_WORDS and element.tag in ("div", "section", "td")
        else UNMARKED
    )
