"""Parse a possibly malformed HTML page into blocks of visible text in a single pass."""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

# Block flags derived from the markup. FURNITURE marks the boilerplate around an article, and NAMED
# marks a container that has a class or is a section.
FURNITURE, ARTICLE, MAIN, TITLE, LINKS, NAMED, SUBHEADING, CODE = (
    2**bit for bit in range(8)
)

_UNCLOSED = 2**31 - 1
_WRAPPER_SHARE = 2 / 3

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
           | (script|style|title|textarea|iframe|noscript)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Truncate numeric character references: eight digits already exceed the Unicode range, and
# thousands of digits would fail integer conversion.
_OVERLONG_NUMBER = re.compile("&#0*([0-9]{8})[0-9]*+")

# HTML tags grouped by role.
_CONTAINERS = {*"article aside body div footer form header main nav section td".split()}
_SUBHEADINGS = {"h2", "h3", "h4", "h5", "h6"}
_BLOCKS = {
    *_CONTAINERS,
    *_SUBHEADINGS,
    *"address blockquote caption center dd details dialog dl dt fieldset figcaption figure".split(),
    *"h1 hr html li menu ol p pre summary table th tr ul".split(),
}
_VOID = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
_CLOSED_BY_SIBLING = {"dd", "dt", "li", "td", "th"}
_BOILERPLATE_TAGS = {
    *"aside button dialog footer form header menu nav select svg template".split()
}
_TAG_FLAGS = {
    "h1": TITLE,
    "pre": CODE,
    "code": CODE,
    **dict.fromkeys(_SUBHEADINGS, SUBHEADING),
}

# Class names commonly used for boilerplate.
_BOILERPLATE_NAMES = {
    *"ad ads advert adverts advertisement advertising banner promo sponsor sponsored".split(),
    *"breadcrumb breadcrumbs menu nav navbar navigation pager pagination search toolbar".split(),
    *"foot footer header masthead topbar".split(),
    *"aside recommended related share sharing side sidebar social widget".split(),
    *"consent cookie cookies dialog modal newsletter notice popup signup subscribe".split(),
    *"comment comments replies reply respond".split(),
}
# Generic layout words ignored in class names, so that site-footer and share-bar still match.
_LAYOUT_WORDS = {
    *"bottom global inline inner left main outer primary right secondary sticky top".split(),
    *"article blog entry page post posts reader site story user".split(),
    *"area bar block body box buttons container content form item links list module panel".split(),
    *"section slot text thread unit wrap wrapper".split(),
}
# Ids are often derived from article headings, so only exact matches of these count as boilerplate.
_BOILERPLATE_IDS = {
    *"ad ads breadcrumbs comments cookie-banner cookie-notice disqus_thread footer header".split(),
    *"masthead menu nav navbar respond sidebar".split(),
}
_BOILERPLATE_ROLES = {
    *"alert banner complementary contentinfo dialog navigation search".split()
}
# Headings that start a comment or teaser section, in English, German, French and Spanish.
_BOILERPLATE_HEADING = re.compile(
    r"(\d+ |reader )?(comments|kommentare|commentaires|comentarios)[\W\d]*"
    r"|\d+ (comment|replies|responses|kommentar|commentaire|comentario)"
    r"|leave a (comment|reply)|related (articles|posts|stories)",
    re.IGNORECASE,
)


class Block(NamedTuple):
    """A block of text and its position in the page structure.

    Containers are numbered in opening order, so those between ``container`` and ``container_end``
    are descendants of the block's container. A ``div`` with no class and a single unbroken run of
    text is treated as a paragraph of its parent container. Blocks share a ``slot`` if their
    containers have the same path of tags and classes.
    """

    text: str
    flags: int
    slot: int
    container: int
    container_end: int


@dataclass(slots=True)
class _Region:
    """An article or boilerplate region. Regions that wrap the main content are not boilerplate."""

    around: _Region | None
    holds_content: bool = False
    titled: bool = False
    chars: int = 0

    def mark_content(self) -> None:
        region = self
        while region and not region.holds_content:
            region.holds_content, region = True, region.around


@dataclass(slots=True)
class _Element:
    tag: str
    block_depth: int = 0
    flags: int = 0
    slot: int = 0
    container: int = 0
    blocks_before: int = 0
    furniture: _Region | None = None
    article: _Region | None = None


def parse_blocks(source: str) -> list[Block]:
    """Return blocks in page order, with character references decoded and whitespace collapsed."""
    parser, cursor = _PageParser(), 0
    for match in _MARKUP.finditer(source):
        if match.start() > cursor:
            parser.add_text(source[cursor : match.start()])
        _, closing_slash, tag, raw_attrs = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), raw_attrs)
        cursor = match.end()
    parser.add_text(source[cursor:])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self._open = [_Element("")]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars, self._has_break = 0, False
        self._blocks: list[tuple[str, _Element, int]] = []
        self._furniture: list[_Region] = []
        self._container_ends = [_UNCLOSED]

    def add_text(self, source: str) -> None:
        element = self._open[-1]
        if element.furniture is self._open[element.block_depth].furniture:
            self._parts.append(
                text := html.unescape(_OVERLONG_NUMBER.sub(r"&#\1", source))
            )
            self._link_chars += len(text.strip()) if element.flags & LINKS else 0

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
            parent_tag = self._open[self._open[-1].block_depth].tag
            if (
                parent_tag == "p"
                or tag in _CLOSED_BY_SIBLING
                and parent_tag in _CLOSED_BY_SIBLING
            ):
                self.close(parent_tag)
        if tag == "br":
            self._parts.append(" ")
            self._has_break = True
        elif tag not in _VOID and not (tag != "a" and raw_attrs.endswith("/")):
            self._depths[tag].append(len(self._open))
            self._open.append(self._child(tag, raw_attrs))

    def close(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block(closes_div=tag == "div")
        depths = self._depths[tag]
        if depths and (tag in _BLOCKS or depths[-1] > self._open[-1].block_depth):
            for _ in range(len(self._open) - depths[-1]):
                element = self._open.pop()
                self._depths[element.tag].pop()
                if element.tag in _CONTAINERS:
                    self._container_ends[element.container] = len(self._container_ends)

    def finish(self) -> list[Block]:
        """Return the parsed blocks. If any article has a title, untitled ones count as teasers."""
        self._end_block()
        self._find_wrappers()
        has_titled_article = any(
            e.article and e.article.holds_content for _, e, _ in self._blocks
        )
        blocks = []
        for text, element, flags in self._blocks:
            if element.furniture and not element.furniture.holds_content:
                flags |= FURNITURE
            elif (
                element.article and element.article.holds_content == has_titled_article
            ):
                flags |= ARTICLE
            container_range = element.container, self._container_ends[element.container]
            blocks.append(Block(text, flags, element.slot, *container_range))
        return blocks

    def _find_wrappers(self) -> None:
        """Reclassify boilerplate regions that hold a title and most of the page text as content."""
        char_threshold = _WRAPPER_SHARE * sum(len(text) for text, _, _ in self._blocks)
        for text, element, flags in self._blocks:
            if element.furniture:
                element.furniture.chars += len(text)
                element.furniture.titled |= bool(flags & TITLE)
        for region in reversed(self._furniture):
            if region.titled and region.chars > char_threshold:
                region.mark_content()
            elif region.around:
                region.around.chars += region.chars
                region.around.titled |= region.titled

    def _make_furniture(self, *elements: _Element) -> None:
        self._furniture.append(region := _Region(elements[0].furniture))
        for element in elements:
            element.furniture = region

    def _end_block(self, closes_div: bool = False) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            depth = self._open[-1].block_depth
            element = self._open[depth]
            parent = self._open[depth - 1]
            if element.blocks_before == len(self._blocks):
                is_plain_div = element.tag == "div" and not element.flags & NAMED
                if closes_div and is_plain_div and not self._has_break:
                    element.container = parent.container
                elif element.tag in _SUBHEADINGS and _BOILERPLATE_HEADING.fullmatch(
                    text
                ):
                    self._make_furniture(parent, element)
            links_flag = LINKS if 2 * self._link_chars > len(text) else 0
            self._blocks.append((text, element, element.flags & ~LINKS | links_flag))
        self._parts, self._link_chars, self._has_break = [], 0, False

    def _child(self, tag: str, raw_attrs: str) -> _Element:
        parent = self._open[-1]
        attrs = {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attrs.lower())
        }
        element = _Element(
            tag,
            len(self._open) if tag in _BLOCKS else parent.block_depth,
            parent.flags | (LINKS if "href" in attrs else _TAG_FLAGS.get(tag, 0)),
            parent.slot,
            parent.container,
            parent.blocks_before,
            parent.furniture,
            parent.article,
        )
        if tag in _CONTAINERS:
            element.slot = (
                zlib.crc32(f"{tag}.{attrs.get('class')}".encode(), parent.slot) >> 1
            )
            is_named = tag == "section" or attrs.get("class")
            element.flags = element.flags & ~NAMED | (NAMED if is_named else 0)
            element.container = len(self._container_ends)
            element.blocks_before = len(self._blocks)
            self._container_ends.append(_UNCLOSED)
        is_comment = tag == "article" and parent.article
        if tag == "main" or attrs.get("role") == "main":
            element.flags |= MAIN
            _Region(parent.furniture).mark_content()
        elif (
            is_comment
            or tag in _BOILERPLATE_TAGS
            or attrs
            and _is_hidden_or_boilerplate(element, attrs)
        ):
            self._make_furniture(element)
        elif tag == "article":
            element.article = _Region(parent.furniture)
        elif tag == "h1" and parent.article and not parent.article.holds_content:
            parent.article.mark_content()
            element.furniture = None
        return element


def _is_hidden_or_boilerplate(element: _Element, attrs: dict[str, str]) -> bool:
    """Check whether an element's attributes mark it as hidden or as boilerplate.

    Headings and code are exempt from the boilerplate check.
    """
    if element.tag in ("html", "body", "h1"):
        return False
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return True
    return not element.flags & (SUBHEADING | CODE) and (
        attrs.get("role") in _BOILERPLATE_ROLES
        or attrs.get("id") in _BOILERPLATE_IDS
        or any(map(_is_boilerplate_name, attrs.get("class", "").split()))
    )


def _is_boilerplate_name(name: str) -> bool:
    """Check whether a class name contains only boilerplate words, ignoring layout words.

    Names with other words, such as topic-social-media and has-sidebar, do not match.
    """
    words = set(re.findall(r"[^\W\d_]+", name)) - _LAYOUT_WORDS
    return bool(words) and words <= _BOILERPLATE_NAMES
