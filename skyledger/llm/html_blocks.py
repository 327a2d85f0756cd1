"""Segment an HTML page into leaf blocks: the runs of text between block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Tags grouped by HTML parsing and rendering behaviour.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HIDDEN_TAGS = frozenset("audio canvas datalist object svg template video".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

# Page section roles and the keywords that commonly mark them in tags, classes, ids and ARIA roles.
ROLE_KEYWORDS = {
    "article": "article story post entry",
    "main": "main content",
    "menu": "nav navigation navbar menu menubar breadcrumb breadcrumbs crumbs pagination pager "
    "toolbar topnav tabs skip toc",
    "header": "header masthead topbar logo brand hdr",
    "footer": "footer contentinfo copyright legal colophon foot ftr",
    "sidebar": "aside sidebar side complementary widget rail related recommended popular trending "
    "teaser teasers",
    "notice": "cookie cookies consent gdpr notice alert alertdialog dialog modal popup overlay "
    "banner paywall",
    "advert": "ad ads advert adverts advertisement advertising adslot adbox sponsor sponsored "
    "promo promotion",
    "form": "form button select label fieldset search newsletter subscribe signup login",
    "comments": "comment comments reply replies respond responses discussion",
    "share": "share sharing social tags byline meta",
}
CONTENT_ROLES = frozenset({"article", "main"})
LABEL_ATTRIBUTE = "data-main-text"

_ROLE_BY_KEYWORD = {
    word: role for role, words in ROLE_KEYWORDS.items() for word in words.split()
}
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+(?!\d+[a-z])|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


@dataclass(eq=False)
class Element:
    """An HTML element and its inherited state, spanning block indices ``[first, end)``.

    ``parent`` is the nearest block-level ancestor. ``roles`` maps each own or inherited role to the
    nearest element with that role. ``label`` is the annotated main-text label.
    """

    tag: str
    parent: "Element | None" = None
    names: tuple[str, ...] = ()
    roles: dict[str, "Element"] = field(default_factory=dict)
    depth: int = 0
    first: int = 0
    end: int = 0
    is_block: bool = True
    is_link: bool = False
    is_hidden: bool = False
    label: bool = False

    def holds(self, block_index: int) -> bool:
        """Return whether this element contains the block at ``block_index``."""
        return self.first <= block_index < self.end


@dataclass
class Block:
    """Decoded, whitespace-normalised text with its containing element and link density."""

    text: str
    element: Element
    link_share: float


def parse_page(html: str) -> tuple[str, list[Block]]:
    """Parse a page into its title and visible blocks in linear time.

    Malformed markup is handled much as in browsers: unmatched end tags are ignored, and unclosed
    elements end with their parent or at a tag that implicitly closes them.
    """
    parser, position = _PageParser(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if slash:
            parser.close(tag)
        elif tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
            end = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            if tag == "title" and not parser.title:
                parser.title = " ".join(_decode_entities(html[position:end]).split())
            position = end
        elif tag:
            parser.open(tag, attributes)
    parser.add_text(html[position:])
    parser.finish()
    return parser.title, parser.blocks


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric reference with thousands of digits exceeds Python's int conversion limit.
        return unescape(re.sub(r"&#\d{100,};?", "�", text))


class _PageParser:
    def __init__(self) -> None:
        self.title = ""
        self.blocks: list[Block] = []
        self.stack = [Element("")]
        self.open_tags = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0

    @property
    def box(self) -> Element:
        """The innermost open block element."""
        top = self.stack[-1]
        return top if top.is_block else top.parent

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self.stack[-1].is_hidden:
            self.pieces.append(text := _decode_entities(raw_text))
            if self.stack[-1].is_link:
                self.link_chars += len(text.strip())

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self._end_block()
        is_self_closing = raw_attributes.endswith("/") and (
            tag in RAW_TEXT_TAGS or tag in HIDDEN_TAGS
        )
        if is_self_closing or tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if (
            tag not in INLINE_TAGS
            and tag not in HIDDEN_TAGS
            and not self.open_tags["svg"]
        ):
            while self.box.tag == "p" or self.box.tag in IMPLIED_END_TAGS.get(tag, ()):
                self.close(self.box.tag)
        elif tag == "a":
            self.close("a")
        element = self._child(tag, raw_attributes)
        if element.is_block:
            self._end_block()
        element.first = len(self.blocks)
        self.stack.append(element)
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if not self.open_tags[tag]:
            if tag == "p":
                self._end_block()
            return
        if tag in INLINE_TAGS and self.stack[-1].tag not in INLINE_TAGS:
            return
        while self._pop().tag != tag:
            pass

    def finish(self) -> None:
        while self.stack:
            self._pop()

    def _child(self, tag: str, raw_attributes: str) -> Element:
        parent = self.stack[-1]
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        child = Element(
            tag,
            self.box,
            roles=parent.roles,
            depth=parent.depth + 1,
            label=parent.label,
        )
        child.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        child.is_hidden = parent.is_hidden or tag in HIDDEN_TAGS
        if attributes:
            identifiers = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            child.names = tuple(
                word.lower() for word in _NAME_TOKEN_PATTERN.findall(identifiers)
            )
            has_hidden_style = (
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
            )
            child.is_hidden |= has_hidden_style or "hidden" in attributes
            if LABEL_ATTRIBUTE in attributes:
                child.label = attributes[LABEL_ATTRIBUTE] == "true"
        roles = [
            _ROLE_BY_KEYWORD[word]
            for word in (tag, *child.names)
            if word in _ROLE_BY_KEYWORD
        ]
        is_embedded = tag in HIDDEN_TAGS or (parent.is_hidden and not parent.is_block)
        child.is_block = not is_embedded and (
            tag not in INLINE_TAGS or "advert" in roles
        )
        if roles and child.is_block:
            child.roles = parent.roles | dict.fromkeys(roles, child)
        return child

    def _pop(self) -> Element:
        element = self.stack[-1]
        if element.is_block:
            self._end_block()
        element.end = len(self.blocks)
        self.open_tags[element.tag] -= 1
        return self.stack.pop()

    def _end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append(
                    Block(text, self.box, min(1.0, self.link_chars / len(text)))
                )
            self.pieces, self.link_chars = [], 0
