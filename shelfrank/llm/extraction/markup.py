"""Parse possibly malformed HTML into properly nested block elements and text."""

import re
from html import unescape
from zlib import crc32

from shelfrank.llm.extraction.expressions import TEXT, Term, collapse_repeats

ROOT = "#page"

# Elements whose content is treated as neither markup nor readable text, such as scripts and styles.
_RAW_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|noembed|noframes|template|iframe|svg"
)

# Elements that delimit text blocks. All others are treated as inline and omitted from the tree.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section select summary "
    "table td th tr ul".split()
)
_BREAK_TAGS = ("br", "hr")

# Subheading ids are anchors generated from the heading text, so they carry no layout information.
_SUBHEADING_TAGS = ("h2", "h3", "h4", "h5", "h6")

# Elements with optional end tags that each start tag implicitly closes. Any block tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Elements nested deeper than this still separate blocks, but are flattened into their ancestor.
_MAX_DEPTH = 48

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    rf"""
      (?P<text>[^<]+)
    | <(?P<raw>{_RAW_TAGS_PATTERN})(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=raw)\b[^>]*>?|\Z)
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    | <!--.*?(?:-->|\Z) | <[!?/][^>]*>?
    | (?P<bracket><)
    """,
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{32,};?")


def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag and its class, id and role. Digits are dropped, as they tend to vary across pages."""
    words = [tag]
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "role", "itemprop") or (
            name == "id" and tag not in _SUBHEADING_TAGS
        ):
            words += [
                "-".join(_NAME_WORD.findall(part)).lower() for part in value.split()
            ]
        elif name == "hidden" or (name == "style" and _INVISIBLE_STYLE.search(value)):
            words.append("hidden")
    return " ".join(filter(None, words))


class _PageBuilder:
    """Incrementally builds a page's expression from a token stream."""

    def __init__(self) -> None:
        self.blocks: list[str] = []
        self._open, self._tags = [Term(ROOT)], [ROOT]
        self._too_deep = 0
        self._pieces: list[str] = []
        self._link_chars, self._link_depth = 0, 0

    def text(self, fragment: str) -> None:
        if "&" in fragment:
            fragment = unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", fragment))
        self._pieces.append(fragment)
        self._link_chars += len(fragment) if self._link_depth else 0

    def tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag == "a":
            self._link_depth = (
                len(self._open) if not is_end and "href" in attributes.lower() else 0
            )
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            if is_end:
                self._end_element(tag)
            else:
                self._start_element(tag, attributes)

    def finish(self) -> Term:
        self._end_block()
        root = self._open[0]
        while self._open:
            self._close()
        return root

    def _start_element(self, tag: str, attributes: str) -> None:
        while self._tags[-1] in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._close()
        if len(self._open) > _MAX_DEPTH:
            self._too_deep += 1
        else:
            self._open.append(
                Term(_build_label(tag, attributes) if attributes else tag)
            )
            self._tags.append(tag)

    def _end_element(self, tag: str) -> None:
        if self._too_deep:
            self._too_deep -= 1
        elif tag in self._tags:
            while self._close() != tag:
                pass

    def _close(self) -> str:
        """Close the innermost element and any unclosed link inside it. Elements without text are dropped."""
        element = self._open.pop()
        if self._link_depth > len(self._open):
            self._link_depth = 0
        element.children = collapse_repeats(element.children)
        if self._open and element.children:
            self._open[-1].children.append(element)
        return self._tags.pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            stats = len(text), min(self._link_chars, len(text)), crc32(text.encode())
            self._open[-1].children.append(
                Term(TEXT, [], 1, *stats, blocks=[len(self.blocks)])
            )
            self.blocks.append(text)
        self._pieces, self._link_chars = [], 0


def parse_page(html: str) -> tuple[Term, list[str]]:
    """Parse a page into an expression and a list of text blocks, which the slots reference by index.

    Within each block, character references are decoded and whitespace is collapsed. Unclosed elements are closed at
    the end of the input, and unmatched end tags are ignored.
    """
    builder = _PageBuilder()
    for text, _, slash, tag, attributes, bracket in (
        token.groups() for token in _TOKEN.finditer(html)
    ):
        if tag:
            builder.tag(tag.lower(), bool(slash), attributes)
        elif text or bracket:
            builder.text(text or bracket)
    return builder.finish(), builder.blocks
