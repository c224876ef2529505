"""A lenient, linear-time HTML parser that produces text runs and their enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Tags that do not break the surrounding text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)

# Tags that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Tags that break the text but do not close the enclosing paragraph.
_PHRASING_TAGS = frozenset(
    "audio button canvas iframe math noscript object picture select svg video".split()
)

HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Maps each start tag to the open siblings it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": ("a",),
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Every alternative also terminates at end of input, so unclosed markup is never rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)(?:[\s/][^>]*+)?(?:>|\Z)|\Z)
      | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


@dataclass(eq=False)
class Element:
    """An HTML element whose text is `runs[start:stop]` of its page.

    `subtree` is a hash of its tag path and of the tags and text it contains. Attributes are excluded
    because menus use them to mark the current page.
    """

    tag: str
    raw_attributes: str
    parent: Element | None
    place: int
    start: int
    stop: int = 0
    subtree: int = 0
    content: list[str] = field(default_factory=list)

    @property
    def is_block(self) -> bool:
        return self.tag not in _INLINE_TAGS

    def attributes(self) -> dict[str, str]:
        """Return the attribute values keyed by lowercase name."""
        return {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(self.raw_attributes)
        }


class Page:
    """A parsed page: its text `runs` and its `elements` in document order, starting with a synthetic root.

    Character references are decoded, whitespace is collapsed, and each block boundary is a single-space run.
    Scripts, styles, titles and comments are dropped. Elements are closed where a browser would close them
    in common cases, and any still open are closed at end of input.
    """

    def __init__(self, html: str):
        self.runs: list[str] = []
        self.elements = [Element("", "", None, 0, 0)]
        self._open, self._open_blocks = self.elements[:], self.elements[:]
        self._open_tags: Counter[str] = Counter()
        offset = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[offset : markup.start()])
            offset = markup.end()
            if markup["slash"]:
                self._end_tag(markup["tag"].lower())
            elif markup["tag"]:
                self._start_tag(markup["tag"].lower(), markup["attributes"])
        self._add_text(html[offset:])
        self._close_through("")

    def _add_text(self, text: str) -> None:
        if text and (text := unescape(text)):
            normalized = " ".join(text.split())
            self.runs.append(
                " " * text[0].isspace() + normalized + " " * text[-1].isspace()
            )
            if normalized:
                self._open[-1].content.append(normalized)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        is_block = tag not in _INLINE_TAGS
        if tag not in _VOID_TAGS:
            self._end_what_yields_to(tag)
        if is_block:
            self.runs.append(" ")
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        parent = self._open[-1]
        element = Element(
            tag,
            attributes,
            parent,
            xxhash.xxh3_64_intdigest(tag.encode(), parent.place),
            len(self.runs),
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._open_blocks.append(element)

    def _end_what_yields_to(self, tag: str) -> None:
        is_block = tag not in _INLINE_TAGS
        if is_block and tag not in _PHRASING_TAGS and self._open_blocks[-1].tag == "p":
            self._close_through("p")
        stack = self._open_blocks if is_block else self._open
        while stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close_through(stack[-1].tag)

    def _end_tag(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            if self._open[-1].tag == tag:
                self._close_through(tag)
        elif self._open_tags[tag]:
            self._close_through(tag)
        else:
            self.runs.append(" ")

    def _close_through(self, tag: str) -> None:
        """Close the innermost open `tag` and all of its open descendants."""
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            element.stop = len(self.runs)
            if element.content:
                element.subtree = (
                    xxhash.xxh3_64_intdigest(
                        "\n".join(element.content).encode(), element.place
                    )
                    >> 1
                )
                if element.parent:
                    element.parent.content.append(f"\t{element.subtree}")
            if element.is_block:
                self._open_blocks.pop()
                self.runs.append(" ")
            if element.tag == tag:
                return
