"""Segmentation of HTML pages into text blocks with structural features from the DOM."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple, get_type_hints

import pyarrow as pa

# HTML tags grouped by how they are parsed and rendered.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label
    mark nobr picture q rp rt ruby s samp select small source span strike strong sub sup svg time tt
    u var wbr""".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption li ol p pre ul".split()
)
# Maps each start tag to the open tags that it implicitly closes.
_IMPLIED_END_TAGS = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "a": ("a",)}
_IMPLIED_END_TAGS |= {"td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr")}

# Common class, id and role keywords that indicate boilerplate or an article container.
_BOILERPLATE_KEYWORDS = set(
    """ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner
    breadcrumb breadcrumbs comment comments commentlist complementary consent contentinfo cookie
    cookies copyright dialog disclaimer discussion disqus foot footer gdpr header login masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended
    related replies reply respond search share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget widgets""".split()
)
_ARTICLE_KEYWORDS = set("article articlebody content entry main post story".split())
# Class names with these prefixes describe a state or a topic, not the element itself.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
# Score multiplier for text inside an element with an article hint.
_ARTICLE_HINT_FACTOR = 10

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class Block(NamedTuple):
    text: str
    words: int
    link_share: float
    is_heading: bool
    in_article: bool
    in_clutter: bool
    in_core: bool
    # Index of the element that contains this block and its siblings.
    container: int
    # Distance in the DOM tree from the previous block.
    distance: int


_ARROW_TYPES = {
    str: pa.string(),
    int: pa.int32(),
    float: pa.float64(),
    bool: pa.bool_(),
}
BLOCK_TYPE = pa.struct(
    [(name, _ARROW_TYPES[py_type]) for name, py_type in get_type_hints(Block).items()]
)


class _Element:
    """A DOM node. `box` is the nearest non-inline element; `container` also skips paragraphs."""

    __slots__ = (
        *("tag", "parent", "number", "depth", "box", "container", "unseen", "linked"),
        *(
            "clutter",
            "article",
            "claimed",
            "core",
            "chars",
            "prose",
            "holds_main",
            "holds_title",
        ),
    )

    def __init__(
        self, tag: str, hints: tuple, parent: _Element | None, index: int
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.number = index
        self.unseen, self.clutter, self.article = hints
        self.depth, self.box, self.container, self.linked = 0, self, self, tag == "a"
        self.chars = 0
        self.prose = 0
        self.claimed = False
        self.core = False
        self.holds_main = tag == "main"
        self.holds_title = tag == "h1"
        if parent:
            self.unseen |= parent.unseen
            self.linked |= parent.linked
            self.depth = parent.depth + (tag not in _INLINE_TAGS)
            if tag in _INLINE_TAGS:
                self.box = parent.box
            if tag in _INLINE_TAGS or tag in _PARAGRAPH_TAGS:
                self.container = parent.container


def extract_blocks(html: str, use_hints: bool = True) -> list[Block]:
    """Return the visible blocks in document order, tolerating malformed or truncated HTML.

    If `use_hints` is False, boilerplate and article hints from tags and attributes are ignored.
    """
    elements, raw_blocks = _parse(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html))
    for element in () if use_hints else elements:
        element.clutter = element.article = element.holds_main = False
    _mark_boilerplate(elements, raw_blocks)
    _mark_article(elements, raw_blocks)
    return [
        Block(
            *(
                text,
                text.count(" ") + 1,
                link_chars / len(text),
                element.box.tag in _HEADING_TAGS,
            ),
            *(
                element.article,
                element.clutter,
                element.core,
                element.container.number,
                distance,
            ),
        )
        for element, text, link_chars, distance in raw_blocks
    ]


def _mark_boilerplate(elements: list[_Element], raw_blocks: list[tuple]) -> None:
    """Propagate boilerplate flags to descendants, except from elements that wrap the article."""
    for element, text, link_chars, _ in raw_blocks:
        element.chars += len(text) - link_chars
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.holds_main |= element.holds_main
        element.parent.holds_title |= element.holds_title
    for element in elements[1:]:
        # A form or "sidebar-layout" that wraps the whole article is not boilerplate, and neither
        # is the header that contains the article's title.
        is_article_header = element.parent.article and element.tag in ("header", "div")
        is_primary = is_article_header or 2 * element.chars > elements[0].chars
        wraps_article = element.holds_main or (element.holds_title and is_primary)
        element.clutter = element.parent.clutter or (
            element.clutter and not wraps_article
        )


def _mark_article(elements: list[_Element], raw_blocks: list[tuple]) -> None:
    """Mark the core (the element directly containing the most body text) and its enclosing article.

    If nested elements have article hints, the innermost one with a title takes precedence.
    """
    for element, text, link_chars, _ in raw_blocks:
        element.container.prose += 0 if element.clutter else len(text) - link_chars
    for element in elements[1:]:
        element.claimed = element.article or element.parent.claimed
    node = max(
        elements, key=lambda e: e.prose * (_ARTICLE_HINT_FACTOR if e.claimed else 1)
    )
    node.core, candidates = True, []
    while node:
        candidates += [node] if node.article else []
        node = node.parent
    with_title = [e for e in candidates if e.holds_title]
    with_article_tag = [e for e in candidates if e.tag == "article"]
    article = next(iter(with_title or with_article_tag or candidates[::-1]), None)
    for element in elements[1:]:
        element.core |= element.parent.core
        element.article = element is article or element.parent.article


def _parse(html: str) -> tuple[list[_Element], list[tuple]]:
    """Return all elements and an (element, text, link_chars, distance) tuple for each block."""
    root = _Element("", (False, False, False), None, 0)
    elements, raw_blocks, fragments, open_tags = [root], [], [], Counter()
    current, last_depth, min_depth = root, 0, 0

    def flush_block() -> None:
        nonlocal last_depth, min_depth
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            link_chars = sum(
                len(fragment.strip())
                for fragment, element in fragments
                if element.linked
            )
            # Attribute the block to an inline element only if that element contains all its text.
            text_elements = {
                element for fragment, element in fragments if fragment.strip()
            }
            element = (
                text_elements.pop() if len(text_elements) == 1 else fragments[0][1].box
            )
            distance = last_depth + element.depth - 2 * min(min_depth, element.depth)
            raw_blocks.append((element, text, min(link_chars, len(text)), distance))
            last_depth = min_depth = element.depth
        fragments.clear()

    def close_tag(tag: str) -> None:
        nonlocal current, min_depth
        closed_tag = None
        while closed_tag != tag:
            closed_tag, current = current.tag, current.parent
            open_tags[closed_tag] -= 1
        min_depth = min(min_depth, current.depth)

    parts = _MARKUP_PATTERN.split(html)
    fragments.append((unescape(parts[0]).removeprefix("\ufeff"), root))
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag := tag and tag.lower():
            if fragments and tag not in _INLINE_TAGS:
                flush_block()
            if slash and open_tags[tag]:
                close_tag(tag)
            elif (
                not slash
                and tag not in _VOID_TAGS
                and not (tag in _HIDDEN_TAGS and attributes[-1:] == "/")
            ):
                while (
                    open_element := current if tag in _INLINE_TAGS else current.box
                ).tag in _get_implied_end_tags(tag):
                    close_tag(open_element.tag)
                current = _Element(
                    tag, _get_element_hints(tag, attributes), current, len(elements)
                )
                elements.append(current)
                open_tags[tag] += 1
        if text and not current.unseen:
            fragments.append((unescape(text), current))
    flush_block()
    return elements, raw_blocks


def _get_implied_end_tags(tag: str) -> tuple[str, ...]:
    return (
        _IMPLIED_END_TAGS.get(tag, ())
        if tag in _INLINE_TAGS
        else ("p", *_IMPLIED_END_TAGS.get(tag, ()))
    )


def _get_element_hints(tag: str, attributes: str) -> tuple[bool, bool, bool]:
    """Return (is_hidden, is_boilerplate, is_article) based on an element's tag and attributes."""
    is_hidden = tag in _HIDDEN_TAGS
    is_boilerplate = tag in _BOILERPLATE_TAGS
    is_article = tag in ("article", "main")
    for name, *value_groups in (
        _ATTRIBUTE_PATTERN.findall(attributes) if tag not in ("html", "body") else ()
    ):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "role", "itemprop"):
            names = " ".join(
                part
                for part in value.split()
                if not part.startswith(_MODIFIER_PREFIXES)
            )
            tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(names)}
            is_boilerplate |= tag not in _HEADING_TAGS and not tokens.isdisjoint(
                _BOILERPLATE_KEYWORDS
            )
            is_article |= not tokens.isdisjoint(_ARTICLE_KEYWORDS)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            is_hidden = True
    return is_hidden, is_boilerplate, is_article
