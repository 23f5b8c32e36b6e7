"""Parse possibly malformed HTML into visible text blocks with their tag paths."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags grouped by role.
_INLINE_TAGS = _name_set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby s samp "
    "small span strike strong sub sup time tt u var"
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_HIDDEN_TAGS = _name_set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video"
)
_BOILERPLATE_TAGS = _name_set("aside dialog footer form header menu nav")
_LANDMARK_TAGS = _name_set("article main")
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")

# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    "dt": _name_set("dt dd"),
    "dd": _name_set("dt dd"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = _name_set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply respond search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar topbar widget"
)

# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_DESCRIPTIVE_CLASS = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_WHITESPACE_PATTERN = re.compile(r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]")


@dataclass(eq=False)
class Element:
    """A parsed HTML element.

    Attributes:
        path: Tag path ID, shared by elements with the same tags and classes from the root down.
        landmark: The nearest enclosing <article> or <main>, which may be the element itself.
        marked: Whether the element's own tag, class, id or role marks it as boilerplate.
    """

    tag: str
    parent: Element | None = field(default=None, repr=False)
    path: int = 0
    unseen: bool = False
    in_link: bool = False
    landmark: Element | None = field(default=None, repr=False)
    marked: bool = False
    holds_title: bool = False
    characters: int = 0
    furniture: bool = False


@dataclass
class Block:
    """A span of text between block-level tags, with whitespace collapsed."""

    text: str
    element: Element
    link_share: float

    @property
    def is_heading(self) -> bool:
        return self.element.tag in _HEADING_TAGS


def extract_blocks(html: str) -> list[Block]:
    """Extract text blocks in document order, excluding hidden content and boilerplate."""
    parser = _BlockParser()
    # Python's parser rejects unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<!_["))
    parser.close()
    _propagate_boilerplate_flags(parser.elements)
    return [block for block in parser.blocks if not block.element.furniture]


def _propagate_boilerplate_flags(elements: list[Element]) -> None:
    """Propagate boilerplate flags to descendants.

    The flag is ignored on a wrapper that contains the title and most of the page's text.
    """
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.characters += element.characters
        element.parent.holds_title |= element.holds_title
    for element in descendants:
        is_wrapper = element.holds_title and 2 * element.characters > root.characters
        is_headline = element.tag == "h1" and element.landmark is not None
        is_boilerplate = element.parent.furniture or (element.marked and not is_wrapper)
        element.furniture = is_boilerplate and not is_headline


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("")
        self.elements = [root]
        self.blocks: list[Block] = []
        # Stack of (open element, nearest block-level element). A block is paired with itself.
        self._open = [(root, root)]
        self._open_tags: Counter[str] = Counter()
        self._paths: dict[tuple[int, str, str], int] = {}
        self._parts: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if (
            tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and not self._open[-1][0].unseen
        ):
            self._end_block()
            while (
                open_tag := self._open[-1][1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        self._begin(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            element, block = self._open[-1]
            if element is block:
                if tag in _INLINE_TAGS:
                    return
                self._end_block()
            self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1][0]
        if not element.unseen:
            self._parts.append(data)
            self._linked += len(data.strip()) * element.in_link

    def close(self) -> None:
        super().close()
        self._end_block()

    def _begin(self, tag: str, attributes: dict[str, str]) -> None:
        parent, block = self._open[-1]
        is_boilerplate = tag in _BOILERPLATE_TAGS or _has_boilerplate_name(
            tag, attributes
        )
        is_inline = tag in _INLINE_TAGS
        element = Element(
            tag,
            block,
            unseen=parent.unseen
            or (is_boilerplate and is_inline)
            or _is_hidden(tag, attributes),
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            landmark=parent.landmark,
            marked=is_boilerplate,
            holds_title=tag in ("h1", "main"),
        )
        if tag in _LANDMARK_TAGS or attributes.get("role") == "main":
            element.landmark = element
        if not is_inline and not element.unseen:
            path_key = (block.path, tag, attributes.get("class", ""))
            element.path = self._paths.setdefault(path_key, len(self._paths) + 1)
            self.elements.append(block := element)
        self._open.append((element, block))
        self._open_tags[tag] += 1

    def _end_block(self) -> None:
        if text := _WHITESPACE_PATTERN.sub(" ", "".join(self._parts)).strip():
            element = self._open[-1][1]
            element.characters += len(text)
            self.blocks.append(Block(text, element, min(1.0, self._linked / len(text))))
        self._parts, self._linked = [], 0


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    if (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    ):
        return True
    return "style" in attributes and bool(_INVISIBLE_STYLE.search(attributes["style"]))


def _has_boilerplate_name(tag: str, attributes: dict[str, str]) -> bool:
    if not attributes or tag in ("html", "body", "main") or tag in _HEADING_TAGS:
        return False
    attr_text = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    tokens = _NAME_PARTS.findall(_DESCRIPTIVE_CLASS.sub("", attr_text))
    return any(token.lower() in _BOILERPLATE_KEYWORDS for token in tokens)
