"""Parse possibly malformed HTML into visible text blocks and the elements that contain them."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate

HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# HTML tags grouped by how they affect text extraction: block-level (start a new block), void (no content), raw text
# (content is not markup) and hidden (no visible body text).
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead"
    " tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Maps a start tag to the open block elements it implicitly closes, besides <p>, when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element containing the text blocks with indices from `first` to `stop` (exclusive).

    For an inline element, `wrapper` is the outermost enclosing inline element in its block, possibly itself.
    """

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    first: int
    stop: int = 0
    is_hidden: bool = False
    is_link: bool = False
    wrapper: Element | None = None

    @property
    def numbers(self) -> range:
        return range(self.first, self.stop)

    @property
    def size(self) -> int:
        return self.stop - self.first


@dataclass(frozen=True, slots=True)
class Block:
    """A block of visible text.

    `link_share` is the link density (the fraction of text inside links) and `element` is the innermost enclosing
    block-level element. `wrapper` is the outermost inline element that contains all of the text, if any.
    """

    text: str
    link_share: float
    element: Element
    wrapper: Element | None

    @property
    def is_link(self) -> bool:
        return self.link_share > 0.5

    @property
    def unlinked_length(self) -> float:
        return len(self.text) * (1 - self.link_share)

    @property
    def ends_sentence(self) -> bool:
        return self.text[-1] in ".!?。"


@dataclass
class Page:
    """A parsed page: the root and block-level `elements` in start tag order, and text `blocks` in document order."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    @cached_property
    def headlines(self) -> list[int]:
        """The indices of the `h1` blocks."""
        return [
            index
            for index, block in enumerate(self.blocks)
            if block.element.tag == "h1"
        ]

    @cached_property
    def headlines_in(self) -> Callable[[Element], float]:
        return _make_element_sum(block.element.tag == "h1" for block in self.blocks)

    @cached_property
    def links_in(self) -> Callable[[Element], float]:
        return _make_element_sum(block.is_link for block in self.blocks)

    @cached_property
    def length_in(self) -> Callable[[Element], float]:
        return _make_element_sum(block.unlinked_length for block in self.blocks)


def _make_element_sum(block_values: Iterable[float]) -> Callable[[Element], float]:
    prefix_sums = [0, *accumulate(block_values)]
    return lambda element: prefix_sums[element.stop] - prefix_sums[element.first]


def parse_page(markup: str) -> Page:
    """Parse HTML, decoding character references and collapsing whitespace (including line breaks) in each block."""
    parser, position = _PageParser(), 0
    while match := _MARKUP_PATTERN.search(markup, position):
        parser.add_text(markup[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if match["closing"]:
            parser.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not match["attributes"].endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(markup, position).start()
        elif tag not in ("", "html", "head", "body"):
            parser.open(tag, match["attributes"])
    parser.add_text(markup[position:])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        root = Element("body", {}, None, 0)
        self._page = Page([root])
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._parts = []
        self._link_length = 0
        self._wrappers = set()

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].is_hidden:
            self._parts.append(_unescape_html(raw_text))
            if not raw_text.isspace():
                self._wrappers.add(self._open[-1].wrapper)
            if self._open[-1].is_link:
                self._link_length += len(" ".join(self._parts[-1].split()))

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(open_tag)
        if tag == "br":
            self.add_text(" ")
        if (
            tag in _VOID_TAGS
            or raw_attributes.endswith("/")
            and tag not in _BLOCK_TAGS
            and tag != "a"
        ):
            return
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        element = Element(
            tag, attributes, self._open_blocks[-1], len(self._page.blocks)
        )
        element.is_hidden = self._open[-1].is_hidden or _is_hidden_element(
            tag, attributes
        )
        element.is_link = self._open[-1].is_link or tag == "a" and "href" in attributes
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)
            self._page.elements.append(element)
        else:
            element.wrapper = self._open[-1].wrapper or element
        self._open.append(element)
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        if self._open_tags[tag]:
            while self._pop().tag != tag:
                pass

    def finish(self) -> Page:
        while self._open:
            self._pop()
        return self._page

    def _pop(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._open_blocks[-1]:
            self._end_block()
            self._open_blocks.pop().stop = len(self._page.blocks)
        return element

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            wrapper = self._wrappers.pop() if len(self._wrappers) == 1 else None
            self._page.blocks.append(
                Block(
                    text, self._link_length / len(text), self._open_blocks[-1], wrapper
                )
            )
        self._parts, self._link_length, self._wrappers = [], 0, set()


def _unescape_html(raw_text: str) -> str:
    """Decode character references, first truncating decimal ones to eight significant digits.

    Python refuses to parse integers with thousands of digits, and eight digits already exceed any valid code point.
    """
    return html.unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", raw_text))


def _is_hidden_element(tag: str, attributes: dict[str, str]) -> bool:
    has_hidden_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return (
        tag in _HIDDEN_TAGS
        or has_hidden_attr
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
