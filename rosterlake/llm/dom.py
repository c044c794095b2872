"""Lenient HTML parser that splits a page into block-level nodes and text blocks.

A node represents all elements with the same path of tags and classes, such as every paragraph of an
article. Its id is a hash of the site and that path, so node ids are shared across a site's pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter

from xxhash import xxh3_64_intdigest

# HTML element categories, and the elements that each start tag implicitly closes.
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr".split()
)
EMBEDDED_TAGS = set(
    "audio button canvas iframe object option path script select svg title video".split()
)
BREAK_TAGS = {"br", "hr", "html", "head", "body"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# These elements are identified by sibling position when they have no class or id.
INDEXED_TAGS = {"div", "section", "table", "td"}

# Elements and ARIA roles that never contain article text.
NOISE_TAGS = set(
    "aside audio button canvas dialog footer menu nav noscript object select svg template "
    "video".split()
)
NOISE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
# Keywords in class names and ids that usually indicate boilerplate.
BOILERPLATE_KEYWORDS = set(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disclaimer footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Boilerplate hints derived from markup. A header counts as boilerplate only outside an article.
PLAIN, HEADER, SUSPECT, NOISE = range(4)

_MARKUP_RE = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
      | (script|style|title|textarea|iframe) (?=[\s>]) [^>]*+ (?<!/)> .*? (?:</\1\s*>|\Z)
      | [!?] [^>]*+ >?
      | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE_RE = re.compile("class|hidden|id|role|style", re.IGNORECASE)
# Ignore names that describe something else (has-sidebar) or are auto-generated (x7ad3).
_IGNORED_NAME_RE = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)[-_]|\S*?\d[A-Za-z])\S*"
)
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def hash_text(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


class Node:
    """A DOM node. ``style`` lists its child ids in order, with consecutive duplicates collapsed."""

    def __init__(
        self, node_id: int, parent: Node | None, tag: str, named: bool, hint: int
    ) -> None:
        self.id = node_id
        self.tag = tag
        self.named = named
        self.hint = hint
        self.parent_id, self.depth = (
            (parent.id, parent.depth + 1) if parent else (None, 0)
        )
        self.style: list[int] = []
        self.link_chars = 0


class Page:
    """A parsed page with ``nodes`` by id and non-empty (node, text) ``blocks`` in page order."""

    def __init__(self, markup: str, site_id: int) -> None:
        root = Node(site_id, None, "body", False, PLAIN)
        self.nodes, self.blocks = {site_id: root}, []
        # Stack of open elements, each with its node and its child counts per indexed tag.
        self._open: list[tuple[Node, dict[str, int]]] = [(root, {})]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_depth = 0

        parts = _MARKUP_RE.split(markup)
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            *(parts[n::5] for n in range(2, 6)), strict=True
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def layout(self) -> int:
        """Return a layout hash that is equal for pages with the same set of nodes."""
        return sum(self.nodes) % (1 << 63)

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_CHARREF_RE.sub(r"&#\1", text))
        self._pieces.append(text)
        if self._link_depth:
            self._open[-1][0].link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append((self._open[-1][0], text))
            self._pieces.clear()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            return
        if tag in BREAK_TAGS:
            self._end_block()
            return
        name, hint = _classify_element(tag, attributes)
        if tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)
        if tag not in INLINE_TAGS:
            if self._open_tags["p"] and tag not in EMBEDDED_TAGS:
                self._end("p")
            while self._open[-1][0].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        elif hint < SUSPECT and not self._open_tags[tag]:
            return
        self._push(tag, name, hint)
        if attributes.endswith("/") and tag in EMBEDDED_TAGS:
            self._pop()

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag not in INLINE_TAGS:
            self._end_block()

    def _push(self, tag: str, name: str, hint: int) -> None:
        self._end_block()
        parent, sibling_counts = self._open[-1]
        if tag in INDEXED_TAGS and not name:
            sibling_counts[tag] = sibling_counts.get(tag, 0) + 1
        node_id = hash_text(
            f"{tag} {name or sibling_counts.get(tag)} {hint}", parent.id
        )
        if node_id not in self.nodes:
            self.nodes[node_id] = Node(node_id, parent, tag, bool(name), hint)
        if parent.style[-1:] != [node_id]:
            parent.style.append(node_id)
        self._open.append((self.nodes[node_id], {}))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        self._end_block()
        tag = self._open.pop()[0].tag
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag


def _classify_element(tag: str, attributes: str) -> tuple[str, int]:
    """Return an element's name (first class, else id, without digits) and its boilerplate hint."""
    hint = (
        NOISE
        if tag in NOISE_TAGS
        else {"header": HEADER, "form": SUSPECT}.get(tag, PLAIN)
    )
    if not _RELEVANT_ATTRIBUTE_RE.search(attributes):
        return "", hint
    attrs = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    # Ignore heading ids, which are anchors generated from the heading text.
    names = (
        f"{attrs.get('class', '')} {'' if tag in HEADING_TAGS else attrs.get('id', '')}"
    )
    words = {
        word.lower() for word in _NAME_WORD_RE.findall(_IGNORED_NAME_RE.sub("", names))
    }
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
    if is_hidden or attrs.get("role") in NOISE_ROLES:
        hint = NOISE
    elif words & BOILERPLATE_KEYWORDS:
        hint = max(hint, SUSPECT)
    elif "header" in words:
        hint = max(hint, HEADER)
    return re.sub(r"\d+", "", "".join(names.split()[:1])), hint
