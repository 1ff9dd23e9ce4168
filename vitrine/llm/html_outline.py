"""Parse a page's HTML, even if malformed, into a tree of containers and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Layout elements. Each maps to a node in the outline.
_CONTAINERS = frozenset(
    "article aside center details dialog div dl fieldset footer form header main menu nav ol section table td th tr"
    " ul".split()
)
# Elements that end a text block. Unless they have a class, their text belongs to the enclosing container.
_PARAGRAPHS = frozenset(
    "address blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li p pre summary".split()
)
_BREAKS = frozenset({"br", "hr"})
_NEVER_OPENED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

# Tags, roles and class or id keywords that mark an element as boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies copyright disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter notice"
    " pager pagination popup promo related replies reply share sharing side sidebar social sponsor sponsored subscribe"
    " toolbar topbar widget".split()
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]++|=)*+)>?
    | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|hidden|style", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# ``unescape`` raises on numeric entities with thousands of digits. Eight digits are enough to stay out of range.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass
class Node:
    """A group of containers with the same ``label`` and ``parent``. ``style`` lists their child elements."""

    parent: int
    label: str
    is_furniture: bool = False
    is_article: bool = False
    has_headline: bool = False
    may_wrap_page: bool = False
    style: list[str] = field(default_factory=list)


@dataclass
class Block:
    """A text block. ``unlinked`` is the number of characters outside links."""

    node: int
    text: str
    unlinked: int


def _parse_attributes(attributes: str) -> tuple[str, set[str], bool]:
    """Return an element's digit-free name, its class and id words, and whether it is hidden or has a boilerplate role."""
    if not _RELEVANT_ATTRIBUTE.search(attributes):
        return "", set(), False
    values = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(attributes))
    }
    names = f"{values.get('class', '')} {values.get('id', '')}".split()
    is_hidden = (
        "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")) is not None
    )
    words = {word.lower() for name in names for word in _NAME_WORD.findall(name)}
    name = "-".join(_NAME_WORD.findall(names[0])) if names else ""
    return (
        name,
        words,
        is_hidden or values.get("role", "").lower() in _BOILERPLATE_ROLES,
    )


class Outline:
    """A parsed page, with ``nodes`` ordered parents first and ``blocks`` in document order. Node 0 is the page root."""

    def __init__(self, html: str) -> None:
        self.nodes, self.blocks = [Node(-1, "")], []
        self._numbers: dict[tuple[int, str], int] = {}
        self._nameless: Counter[tuple[int, str]] = Counter()
        self._open, self._n_open = [("", 0)], Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False
        offset = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > offset:
                self._add_text(html[offset : markup.start()])
            offset = markup.end()
            _, slash, tag, attributes = markup.groups()
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[offset:])
        self._end_block()
        self._settle_furniture()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
        self._pieces.append(text)
        if self._in_link:
            self._linked += len(text) + 1

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._open[-1][1], text, max(0, len(text) - self._linked))
                )
            self._pieces, self._linked = [], 0

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._n_open[tag] -= 1
        self._in_link = False
        return tag

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BREAKS:
            self._pieces.append(" ")
        if tag in _BREAKS or tag in _NEVER_OPENED_TAGS:
            return
        name, words, flagged_by_attributes = _parse_attributes(attributes)
        is_banner = (
            tag == "header" or name.lower() in ("header", "site-header")
        ) and not self._in_article()
        flagged_by_markup = (
            flagged_by_attributes or is_banner or tag in _BOILERPLATE_TAGS
        )
        # Only match keywords on these tags: heading ids repeat their text, and links and code use classes like "comment".
        flagged_by_keyword = (
            tag in _CONTAINERS or tag in ("p", "li", "ins")
        ) and not words.isdisjoint(_BOILERPLATE_WORDS)
        is_block = tag in _CONTAINERS or tag in _PARAGRAPHS
        is_boilerplate = flagged_by_markup or flagged_by_keyword
        if not is_block and (not is_boilerplate or attributes.endswith("/")):
            self._in_link |= tag == "a" and "href" in attributes.lower()
            return
        self._end_block()
        while (is_block and self._open[-1][0] == "p") or self._open[-1][
            0
        ] in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        node_id = self._open[-1][1]
        self.nodes[node_id].style.append(tag + name)
        self.nodes[node_id].has_headline |= tag == "h1"
        if tag in _CONTAINERS or is_boilerplate or (name and tag != "h1"):
            node_id = self._child(node_id, tag, name, is_boilerplate)
            self.nodes[node_id].may_wrap_page = tag == "form" or not flagged_by_markup
        self._open.append((tag, node_id))
        self._n_open[tag] += 1

    def _in_article(self) -> bool:
        return self._n_open["article"] + self._n_open["main"] > 0

    def _child(self, parent: int, tag: str, name: str, is_boilerplate: bool) -> int:
        """Get or create an element's node and return its id. Unnamed siblings are distinguished by position."""
        if not name:
            self._nameless[parent, tag] += 1
        label = f"{tag} {name or self._nameless[parent, tag]} {is_boilerplate}"
        node_id = self._numbers.setdefault((parent, label), len(self.nodes))
        if node_id == len(self.nodes):
            self.nodes.append(
                Node(parent, label, is_boilerplate, is_article=tag == "article")
            )
        return node_id

    def _end(self, tag: str) -> None:
        if self._n_open[tag]:
            self._end_block()
            while self._pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in ("p", "br"):
            self._end_block()

    def _settle_furniture(self) -> None:
        """Propagate boilerplate flags to descendants. Article wrappers (a form or a class like "with-sidebar") are exempt."""
        unlinked_chars = [0] * len(self.nodes)
        contains_headline = [node.has_headline for node in self.nodes]
        for block in self.blocks:
            unlinked_chars[block.node] += block.unlinked
        for node_id in range(len(self.nodes) - 1, 0, -1):
            unlinked_chars[self.nodes[node_id].parent] += unlinked_chars[node_id]
            contains_headline[self.nodes[node_id].parent] |= contains_headline[node_id]
        for node_id, node in enumerate(self.nodes[1:], 1):
            wraps_page = (
                node.may_wrap_page
                and contains_headline[node_id]
                and 3 * unlinked_chars[node_id] > unlinked_chars[0]
            )
            node.is_furniture = (node.is_furniture and not wraps_page) or self.nodes[
                node.parent
            ].is_furniture
