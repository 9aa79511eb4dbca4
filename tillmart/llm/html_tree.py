"""Parse web pages into trees of block elements with text blocks as leaves. Malformed markup never raises an error."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

Kind = IntEnum(
    "Kind",
    "PAGE TEXT PARAGRAPH TITLE HEADING ITEM LIST BOX ARTICLE MAIN HEADER FURNITURE FORM",
    start=0,
)

# An element's likely purpose, inferred from its class, id or role. FURNITURE is boilerplate such as navigation or ads.
Hint = IntEnum("Hint", "NONE CONTENT HEADER FURNITURE HIDDEN", start=0)

_TAGS_BY_KIND = {
    Kind.PARAGRAPH: "address blockquote caption figcaption legend p pre summary",
    Kind.TITLE: "h1",
    Kind.HEADING: "h2 h3 h4 h5 h6",
    Kind.ITEM: "dd dt li td th",
    Kind.LIST: "dl ol table tbody tfoot thead tr ul",
    Kind.BOX: "center details div fieldset figure hgroup section",
    Kind.ARTICLE: "article",
    Kind.MAIN: "main",
    Kind.HEADER: "header",
    Kind.FURNITURE: "aside dialog footer menu nav",
    Kind.FORM: "form",
}
_KINDS = {
    tag: int(kind) for kind, tags in _TAGS_BY_KIND.items() for tag in tags.split()
}

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSES = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
_IMPLIED_END_TAGS = {
    tag: {"p", *_IMPLICITLY_CLOSES.get(tag, "").split()} for tag in _KINDS
}

# Tags treated as void elements, tags whose text is excluded from the page text, and form controls.
_VOID_TAGS = set(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_FORM_CONTROL_TAGS = {"button", "input", "select", "textarea"}

# Keywords in class names, ids and roles, grouped by hint. The first matching group takes precedence.
_HINT_KEYWORDS = {
    Hint.FURNITURE: r"""
        ad ads adsbygoogle adv advert\w* alert aside banner breadcrumb\w* colophon comment comments commentlist
        complementary consent contentinfo cookie\w* copyright dialog disclaimer discussion disqus foot \w*footer gdpr
        legal login \w*menu modal \w*nav navbar navigation newsletter notice overlay pager pagination popup promo\w*
        rail recommend\w* related replies reply respond search share sharing side sidebar\w* signup social sponsor\w*
        subscri\w* tags toolbar trending widget\w*""",
    Hint.HEADER: r"brand\w* head \w*header logo masthead top topbar",
    Hint.CONTENT: r"article\w* body content entry main post story text",
}
_HINT_PATTERNS = {
    hint: re.compile(rf"\b(?:{'|'.join(words.split())})\b")
    for hint, words in _HINT_KEYWORDS.items()
}

_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


class Node(NamedTuple):
    """An element or text block. Character counts exclude descendants."""

    parent: int
    depth: int
    kind: int
    hint: int = 0
    chars: int = 0
    link_chars: int = 0


@lru_cache(maxsize=4096)
def _detect_hint(attributes: str) -> int:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if "hidden" in values or re.search(
        r"display\s*:\s*none|visibility\s*:\s*hidden", values.get("style", "")
    ):
        return int(Hint.HIDDEN)
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = " ".join(re.findall("[A-Z]?[a-z]+|[A-Z]+", names)).lower()
    return int(
        next(
            (hint for hint, pattern in _HINT_PATTERNS.items() if pattern.search(words)),
            Hint.NONE,
        )
    )


class PageParser:
    """HTML parser that collects ``nodes`` in document order, leaf ``texts``, and the nodes with form ``controls``."""

    def __init__(self) -> None:
        self.nodes: list[Node] = []
        self.texts: dict[int, str] = {}
        self.controls: list[int] = []
        self._parts: list[str] = []
        self._link_chars = 0
        # Stack of open elements: (tag, enclosing block's node index, block tag, in_link, skip_text).
        self._open: list[tuple[str, int, str, bool, bool]] = []
        self._open_tags: Counter[str] = Counter()

    def read(self, html: str) -> None:
        self._open, self._open_tags = [
            ("", len(self.nodes), "", False, False)
        ], Counter()
        self.nodes.append(Node(len(self.nodes), 0, Kind.PAGE.value))
        pos = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            pos = match.end()
            raw_tag, closing_slash, tag, attributes = match.groups()
            if closing_slash:
                self._end(tag.lower())
            elif tag or raw_tag:
                self._start((tag or raw_tag).lower(), attributes)
        self._add_text(html[pos:])
        self._end_text()

    def _add_text(self, text: str) -> None:
        _, _, _, in_link, skip_text = self._open[-1]
        if not skip_text:
            self._parts.append(unescape(text))
            self._link_chars += in_link * len(self._parts[-1].strip())

    def _end_text(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            block = self._open[-1][1]
            self.texts[len(self.nodes)] = text
            depth = self.nodes[block].depth + 1
            self.nodes.append(
                Node(
                    block,
                    depth,
                    Kind.TEXT.value,
                    0,
                    len(text),
                    min(self._link_chars, len(text)),
                )
            )
        self._parts, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str | None) -> None:
        """Handle a start tag. ``attributes`` is None for raw-text elements, whose content is skipped."""
        if tag in _FORM_CONTROL_TAGS:
            self.controls.append(self._open[-1][1])
        if tag in _KINDS or tag in ("br", "hr"):
            self._end_text()
        if (
            attributes is None
            or tag in _VOID_TAGS
            or (tag in _NON_TEXT_TAGS and attributes.endswith("/"))
        ):
            return
        if tag == "a":
            self._end(tag)
        while self._open[-1][2] in _IMPLIED_END_TAGS.get(tag, ()):
            self._end(self._open[-1][2])
        _, block, block_tag, in_link, skip_text = self._open[-1]
        needs_hint = tag in _KINDS or "hidden" in attributes or "none" in attributes
        hint = _detect_hint(attributes) if attributes and needs_hint else 0
        if tag in _KINDS:
            self.nodes.append(
                Node(block, self.nodes[block].depth + 1, _KINDS[tag], hint)
            )
            block, block_tag = len(self.nodes) - 1, tag
        in_link = in_link or (tag == "a" and "href" in attributes.lower())
        self._open.append(
            (
                tag,
                block,
                block_tag,
                in_link,
                skip_text or tag in _NON_TEXT_TAGS or hint == Hint.HIDDEN,
            )
        )
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            if self._open[-1][0] in _KINDS:
                self._end_text()
            self._open_tags[self._open.pop()[0]] -= 1
