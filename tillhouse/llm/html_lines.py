"""Parse HTML into lines with the standard library parser: one line per block of text, with its markup context."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_LAYOUT_TAGS = frozenset(
    "address article caption center details div fieldset main section summary table td th tr".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _LAYOUT_TAGS
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
_NO_CONTENT_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th tr",
    "th": "td th tr",
    "tr": "tr",
}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs byline comment comments complementary
    consent contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply search share sidebar social sponsor sponsored
    subscribe widget""".split()
)
# Headings that introduce a boilerplate section, matched in full.
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:\d+ |reader )?(?:comments?|replies)(?: \(\d+\))?|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|advertisements?|sponsored(?: content| links)?",
    re.IGNORECASE,
)
# Class names such as "has-sidebar", "tag-social" or "post-header" describe content, not boilerplate.
_IGNORED_CLASS_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|\b(?:article|entry|post|story)[-_]*[Hh]eader\b"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Block:
    """A block-level element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive).

    Blocks have the same ``shape`` if they and all their ancestors have the same tags and classes. Among the block and
    its ancestors, ``layout`` is the innermost non-prose block, and ``article`` the innermost marked as main content.
    """

    tag: str
    parent: "Block | None"
    shape: int
    first: int
    end: int = 0
    is_furniture: bool = False
    layout: "Block | None" = None
    article: "Block | None" = None

    def __post_init__(self) -> None:
        self.layout = self.parent.layout if self.tag in PROSE_TAGS else self


class Line(NamedTuple):
    """A line of text with its link character count, tag count since the previous line, and innermost block."""

    text: str
    link_chars: int
    n_tags: int
    block: Block


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's lines and blocks in document order. Unclosed tags and unmatched end tags are tolerated."""
    parser = _LineParser()
    # Treat marked sections as comments, as browsers do; the standard parser rejects unrecognized ones.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    return parser.lines, parser.blocks


class _OpenElement(NamedTuple):
    tag: str
    block: Block
    unseen: bool


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("", parent=None, shape=0, first=0)]
        self._stack = [_OpenElement("", self.blocks[0], unseen=False)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._n_tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self._stack[-1].unseen:
            self._end_what_this_ends(tag)
        self._n_tags += 1
        if tag in _NO_CONTENT_TAGS:
            return
        _, block, is_hidden = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = (
            is_hidden
            or tag in _IGNORED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        is_boilerplate = self._is_furniture(tag, attributes)
        if tag in _BLOCK_TAGS and not is_hidden:
            path_hash = hash((block.shape, tag, attributes.get("class")))
            block = Block(
                tag,
                block,
                path_hash,
                len(self.lines),
                is_furniture=is_boilerplate,
                article=block.article,
            )
            if tag in ("article", "main") or attributes.get("role") == "main":
                block.article = block
            self.blocks.append(block)
        self._stack.append(
            _OpenElement(
                tag, block, is_hidden or is_boilerplate and tag not in _BLOCK_TAGS
            )
        )
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if self._open[tag]:
            self._close(tag)
        elif tag == "p":
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._open["a"] else 0

    def close(self) -> None:
        super().close()
        self._end_line()
        for _, block, _ in self._stack:
            block.end = len(self.lines)

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        if attributes.get(
            "aria-hidden"
        ) == "true" or BOILERPLATE_HEADING_PATTERN.fullmatch(
            attributes.get("aria-label", "")
        ):
            return True
        markers = {tag} & _BOILERPLATE_TAGS
        if (
            attributes
            and tag != "main"
            and not (self._open["pre"] or self._open["code"])
        ):
            names = " ".join(
                attributes.get(name, "")
                for name in ("class", "role", *["id"] * (tag not in HEADING_TAGS))
            )
            markers |= _BOILERPLATE_KEYWORDS.intersection(
                map(
                    str.lower,
                    _NAME_TOKEN_PATTERN.findall(_IGNORED_CLASS_PATTERN.sub("", names)),
                )
            )
        # A header inside an article contains its title, so it does not count as boilerplate.
        return bool(markers - {"header"} if self._stack[-1].block.article else markers)

    def _end_what_this_ends(self, tag: str) -> None:
        """Apply implied end tags: a block ends the line, any open paragraph, and a sibling list item or table cell."""
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._stack[-1].block.tag
            ) == "p" or tag in _CLOSED_BY_SIBLING.get(open_tag, "").split():
                self._close(open_tag)
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_line()

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, block, _ = self._stack[-1]
            if block is not self._stack[-2].block:
                self._end_line()
                block.end = len(self.lines)
            self._open[closed_tag] -= 1
            self._stack.pop()

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(
                    text,
                    min(self._link_chars, len(text)),
                    self._n_tags,
                    self._stack[-1].block,
                )
            )
            self._n_tags = 0
        self._parts, self._link_chars = [], 0
