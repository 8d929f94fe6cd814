"""Parse HTML into lines of text using the standard library's event-driven parser.

A line is the text between two block boundaries. Each element records the range of lines it
spans, so no DOM tree or recursion is needed, regardless of nesting depth.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

FEED_CHARS = 1 << 16

# HTML tags, grouped by their effect on text flow.
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav "
    "section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote br caption dd dl dt figcaption figure hgroup hr legend li ol p pre summary "
        "table tbody tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate indicators: tags, ARIA roles, and words in class names and ids.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar "
    "navigation search".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert aside banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies "
    "copyright disclaimer disqus foot footer gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination paywall popup promo rail recommended related "
    "replies reply respond responses share sharing side sidebar signup social subscribe toolbar "
    "topbar widget".split()
)

_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
# A class such as "has-sidebar" describes an element's context or topic, not the element itself.
_DESCRIPTIVE_CLASS = re.compile(r"(?:has|no|tag|category)[-_]|.*\bwith(?:out)?[-_]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#([0-9]{9,})")
_SEPARATORS = " \t\r\n\xa0|·•/>»-,"


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning lines ``first`` to ``stop`` (exclusive).

    ``block`` and ``box`` are its nearest enclosing block and container elements.
    """

    tag: str
    classes: str = ""
    block: "Element | None" = None
    box: "Element | None" = None
    is_furniture: bool = False
    is_unread: bool = False
    landmark: str = ""
    first: int = 0
    stop: int = 0


@dataclass(slots=True)
class Line:
    """A line of text, with counts of ``tags`` since the previous line and non-link characters."""

    text: str
    tags: int
    plain_chars: int
    links: int
    block: Element
    box: Element

    @property
    def is_link(self) -> bool:
        """Whether links make up more than 80% of the text."""
        return self.links > 0 and 5 * self.plain_chars < len(self.text)


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines in document order and the block elements spanning at least one line."""
    # The parser raises on character references with thousands of digits. Truncate them to eight
    # significant digits, which is still out of range.
    html = _OVERSIZED_CHAR_REF.sub(
        lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", html
    )
    parser = _LineParser()
    for start in range(html.startswith("\N{BYTE ORDER MARK}"), len(html), FEED_CHARS):
        parser.feed(html[start : start + FEED_CHARS])
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.elements: list[Element] = []
        self._block = self._box = Element("html")
        self._stack = [self._box]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = self._plain_chars = self._links = 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            if tag != "br":
                self._end_implied_by(tag)
            if not self._stack[-1].is_unread:
                self._end_line()
        self._tags += 1
        attributes = {name: value or "" for name, value in attrs}
        if tag in _VOID_TAGS or (
            tag == "a" and "name" in attributes and "href" not in attributes
        ):
            return
        self._links += tag == "a"
        element = self._describe(tag, attributes)
        self._stack.append(element)
        self._open[element.tag] += 1
        if tag in BLOCK_TAGS:
            self._block = element
        if tag in CONTAINER_TAGS:
            self._box = element

    def handle_endtag(self, tag):
        self._tags += 1
        if self._open[tag]:
            self._end_through(tag)
        elif tag in ("p", "br") and not self._stack[-1].is_unread:
            self._end_line()

    def handle_data(self, data):
        if not self._stack[-1].is_unread:
            self._parts.append(data)
            if self._open["a"]:
                self._links = max(self._links, 1)
            else:
                self._plain_chars += len(data.strip(_SEPARATORS))

    def parse_marked_section(self, i, report=1):
        """Parse ``<![`` as a comment, as browsers do, instead of raising on an unknown keyword."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i, j):
        """Skip line number tracking, which is unused and takes 10% of the parse time."""
        return j

    def close(self):
        """Finish parsing, discarding a truncated final tag or comment so it is not read as text."""
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            super().close()
        while self._stack:
            self._end_element()

    def _describe(self, tag: str, attributes: dict[str, str]) -> Element:
        element = Element(tag, "", self._block, self._box, first=len(self.lines))
        element.is_unread = self._stack[-1].is_unread or tag in _SKIPPED_TAGS
        hints = {tag} & BOILERPLATE_TAGS
        role = attributes.get("role", "").lower()
        if attributes and tag not in ("html", "body", "main"):
            element.classes = attributes.get("class", "")
            names = [
                name
                for name in element.classes.split()
                if not _DESCRIPTIVE_CLASS.match(name)
            ]
            names += [] if tag in HEADING_TAGS else [attributes.get("id", "")]
            words = {
                word.lower() for name in names for word in _NAME_WORD.findall(name)
            }
            hints |= words & _BOILERPLATE_WORDS | {role} & _BOILERPLATE_ROLES
            element.is_unread |= bool(
                "hidden" in attributes
                or _HIDDEN_STYLE.search(attributes.get("style", ""))
                or (tag not in BLOCK_TAGS and hints & _ADVERT_WORDS)
            )
        is_content_header = hints == {"header"} and (
            self._open["article"] or tag in HEADING_TAGS
        )
        element.is_furniture = bool(hints) and not is_content_header
        if role in ("article", "main") or tag in ("article", "main"):
            element.landmark = "main" if "main" in (tag, role) else "article"
        return element

    def _end_implied_by(self, tag: str) -> None:
        if tag == "body" and self._open["head"]:
            self._end_through("head")
        if (
            self._block.tag == "p"
            and self._block.is_unread == self._stack[-1].is_unread
        ):
            self._end_through("p")
        while self._block.tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._end_through(self._block.tag)

    def _end_through(self, tag: str) -> None:
        while self._end_element().tag != tag:
            pass

    def _end_element(self) -> Element:
        element = self._stack.pop()
        self._open[element.tag] -= 1
        if element.tag in BLOCK_TAGS and not element.is_unread:
            self._end_line()
            element.stop = len(self.lines)
            if element.stop > element.first:
                self.elements.append(element)
        self._block, self._box = element.block, element.box
        return element

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            plain_chars = (
                min(self._plain_chars, len(text)) if self._links else len(text)
            )
            line = Line(
                text, self._tags, plain_chars, self._links, self._block, self._box
            )
            self.lines.append(line)
            self._tags = 0
        self._parts.clear()
        self._plain_chars = self._links = 0
