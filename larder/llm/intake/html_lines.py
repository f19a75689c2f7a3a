"""Convert events from the standard library's HTML parser into lines of text.

A line is the text between two block boundaries, so the result is independent of line wrapping in
the source. No DOM tree is built: each line references only its enclosing blocks.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Text blocks, followed by container blocks that may hold an entire article.
TEXT_BLOCKS = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption hgroup summary address".split()
)
_BLOCK_TAGS = TEXT_BLOCKS | frozenset(
    "body main article section div center details table tbody thead tfoot tr td th "
    "header footer nav aside menu form fieldset dialog".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "title script style noscript template svg iframe object canvas audio video "
    "button select textarea label".split()
)
# Maps each element with an optional end tag to the open elements its start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

HIDDEN = "hidden"
COMMENTS = "comments"
FURNITURE = "furniture"
HEADER = "header"
# Tag names, ARIA roles and class or id tokens that indicate boilerplate.
_HINTS = {
    COMMENTS: frozenset(
        "comment comments commentlist replies reply respond discussion".split()
    ),
    FURNITURE: frozenset(
        "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar "
        "footer foot contentinfo copyright legal aside sidebar side complementary widget related "
        "recommended popular trending share sharing social tags byline notice cookie cookies "
        "consent gdpr alert alertdialog dialog modal popup banner ad ads advert adverts "
        "advertisement advertising sponsor sponsored promo form search login signup subscribe "
        "newsletter".split()
    ),
    HEADER: frozenset("header masthead topbar".split()),
}
# Class names such as has-sidebar or comments-open describe a block's context, not its content.
_DESCRIPTIVE_CLASS = re.compile(
    r"(has|with|no|tag|category)[-_].*|.*[-_](with|open|closed|enabled|free)([-_].*)?",
    re.IGNORECASE,
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_FEED_CHARS = 1 << 16


@dataclass(eq=False)
class Block:
    """An HTML element spanning lines `start` (inclusive) to `stop` (exclusive)."""

    tag: str
    classes: str = ""
    hint: str | None = None
    parent: "Block | None" = None
    start: int = 0
    stop: int = 0
    is_main: bool = False

    def __post_init__(self):
        # The nearest container (a block not in TEXT_BLOCKS), which may be this block itself.
        self.holder = self.parent.holder if self.tag in TEXT_BLOCKS else self


class Line(NamedTuple):
    """Whitespace-normalised text, its non-link length and the tag count since the previous line."""

    text: str
    prose_chars: int
    tags: int
    block: Block


def read_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Parse a page and return its lines and blocks in document order."""
    reader = _LineReader()
    for start in range(0, len(html), _FEED_CHARS):
        reader.feed(html[start : start + _FEED_CHARS])
    reader.close()
    return reader.lines, reader.blocks


class _LineReader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("")]
        self._block = self.blocks[0]
        self._open = Counter()
        self._link_owner = None
        self._parts = []
        self._link_chars = 0
        self._tags = 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS or tag == "hr":
            self._end_line()
            while self._block.tag in ("p", *HEADINGS, *_IMPLIED_END_TAGS.get(tag, ())):
                self._end_block()
        self._tags += 1
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        attributes = {name: value or "" for name, value in attrs}
        if tag == "a" and "href" in attributes:
            self._link_owner = self._block
        is_main = "main" in (tag, attributes.get("role"))
        if self._block.hint == HIDDEN or _is_hidden(tag, attributes):
            hint = HIDDEN
        elif is_main or tag in ("html", "body") or self._open["pre"]:
            hint = None
        else:
            hint = _infer_hint(tag, attributes)
        # Track an inline tag only if it has a hint, or if its end tag could close one that does.
        if tag in _BLOCK_TAGS or hint or self._open[tag]:
            if hint != HIDDEN:
                self._end_line()
            classes = attributes.get("class", "")
            start = len(self.lines)
            self._block = Block(tag, classes, hint, self._block, start, is_main=is_main)
            self.blocks.append(self._block)
            self._open[tag] += 1

    def handle_endtag(self, tag):
        self._tags += 1
        if tag == "a":
            self._link_owner = None
        if tag in _BLOCK_TAGS:
            self._end_line()
        target_depth = max(self._open[tag] - 1, 0)
        while self._open[tag] > target_depth:
            self._end_block()

    def handle_data(self, data):
        if self._block.hint == HIDDEN:
            return
        self._parts.append(data)
        if self._link_owner:
            self._link_chars += len(data.strip())

    def parse_marked_section(self, i, report=1):
        """Treat `<![...>` as a comment, as browsers do; some parser versions would raise."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        while self._block:
            self._end_block()

    def _end_block(self):
        self._end_line()
        closed_block, self._block = self._block, self._block.parent
        closed_block.stop = len(self.lines)
        self._open[closed_block.tag] -= 1
        if closed_block is self._link_owner:
            self._link_owner = None

    def _end_line(self):
        # Hidden elements do not split the surrounding line.
        if not self._parts or self._block.hint == HIDDEN:
            return
        if text := " ".join("".join(self._parts).split()):
            prose_chars = max(len(text) - self._link_chars, 0)
            self.lines.append(Line(text, prose_chars, self._tags, self._block))
            self._tags = 0
        self._parts, self._link_chars = [], 0


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden or is a non-content element.

    `html` and `body` are exempt because pages hide them only until their scripts have loaded.
    """
    if tag in ("html", "body"):
        return False
    if (
        tag in _NON_CONTENT_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    ):
        return True
    return "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))


def _infer_hint(tag: str, attributes: dict[str, str]) -> str | None:
    names = attributes.get("class", "").split()
    # Skip heading ids and slug-like section ids, which are usually generated from the title.
    if "id" in attributes and tag not in HEADINGS and attributes["id"].count("-") < 2:
        names.append(attributes["id"])
    tokens = {tag, attributes.get("role")}
    for name in names:
        if not _DESCRIPTIVE_CLASS.fullmatch(name):
            tokens.update(part.lower() for part in _NAME_PART.findall(name))
    return next(
        (hint for hint, keywords in _HINTS.items() if not keywords.isdisjoint(tokens)),
        None,
    )
