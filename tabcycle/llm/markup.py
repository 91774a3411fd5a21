"""Parse an HTML page into a tree of block elements and their text blocks. Malformed markup never raises."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh64_intdigest

# Layout elements. Siblings with the same tag and attribute keywords are distinguished by their order.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section td tr".split()
)
# Prose elements. Siblings with the same tag and attribute keywords share a node, since their count varies by page.
PROSE_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre summary table "
    "tbody tfoot th thead ul".split()
)
# Markup that explicitly indicates boilerplate: tags, ARIA roles, and keywords in a class or id.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "alert alertdialog banner complementary contentinfo dialog navigation search "
    "ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header masthead menu modal nav navbar newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
_NON_TEXT_TAGS = (
    "script|style|title|textarea|noscript|template|iframe|svg|object|canvas|audio|video"
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr html head body".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block element closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:({_NON_TEXT_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_RELEVANT_ATTRIBUTES = re.compile(r"class|id|role|hidden|style", re.IGNORECASE)
# Classes such as "has-sidebar" or "tag-cookies" describe an element's content, not the element.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
_LETTERS = re.compile("[a-z]+")


@dataclass
class Node:
    """A node in a site's layout tree. Its `key` hashes the path from the root, so it is stable across pages."""

    key: int
    parent: "Node | None"
    tag: str
    look: str = ""
    furniture: bool = False
    children: dict[str, "Node"] = field(default_factory=dict)
    siblings_seen: dict[str, int] = field(default_factory=dict)
    n_chars: int = 0
    link_chars: int = 0


def _parse_attributes(tag: str, attributes: str) -> tuple[str, str, bool]:
    """Return an element's role-adjusted tag, its class, id and role keywords, and whether it is boilerplate."""
    if not _RELEVANT_ATTRIBUTES.search(attributes):
        return tag, "", tag in BOILERPLATE_TAGS
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    keywords = _LETTERS.findall(
        _MODIFIER_CLASS.sub(
            "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
        )
    )
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _INVISIBLE.search(values.get("style", ""))
    )
    is_boilerplate = (
        bool(hidden)
        or tag in BOILERPLATE_TAGS
        or not BOILERPLATE_KEYWORDS.isdisjoint(keywords)
    )
    return (
        values["role"] if values.get("role") in ("main", "article") else tag,
        " ".join(keywords),
        is_boilerplate,
    )


class Page:
    """A parsed page: `nodes` lists parents before children, and `blocks` holds (node, text) pairs in document order."""

    def __init__(self, html: str, site: int):
        self.nodes = [Node(site, None, "body")]
        self.blocks = []
        self._open = [("body", self.nodes[0])]
        self._open_tags = Counter()
        self._pieces = []
        self._in_link = False
        self._muted = []
        leading_text, *parts = _MARKUP.split(html)
        self._add_text(leading_text)
        for closing, tag, attributes, text in zip(
            parts[1::5], parts[2::5], parts[3::5], parts[4::5], strict=True
        ):
            tag = tag and tag.lower()
            if tag in PROSE_TAGS or tag in CONTAINER_TAGS:
                self._end_block()
                if closing:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
            elif tag:
                self._inline(tag, attributes, bool(closing))
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._muted:
            self._pieces.append(unescape(text))
            if self._in_link:
                self._open[-1][1].link_chars += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        self._muted.clear()
        if self._pieces:
            text, node, self._pieces = (
                " ".join("".join(self._pieces).split()),
                self._open[-1][1],
                [],
            )
            if text:
                self.blocks.append((node, text))
                node.n_chars += len(text)
                self._in_link = False

    def _inline(self, tag: str, attributes: str, closing: bool) -> None:
        if tag == "hr":
            self._end_block()
        elif self._muted:
            if tag == self._muted[-1]:
                self._muted = self._muted[:-1] if closing else [*self._muted, tag]
        elif tag == "br":
            self._pieces.append(" ")
        elif (
            not closing
            and tag not in _VOID_TAGS
            and _parse_attributes(tag, attributes)[2]
        ):
            self._muted.append(tag)
        elif tag == "a":
            self._in_link = not closing

    def _start(self, tag: str, attributes: str) -> None:
        while (
            innermost := self._open[-1][0]
        ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(innermost)
        parent, (role, keywords, is_boilerplate) = self._open[-1][1], _parse_attributes(
            tag, attributes
        )
        label = f"{tag} {keywords} {is_boilerplate}"
        if tag in CONTAINER_TAGS:
            parent.siblings_seen[label] = ordinal = (
                parent.siblings_seen.get(label, 0) + 1
            )
            label = f"{label} {ordinal}"
        if label not in parent.children:
            key = xxh64_intdigest(label.encode(), parent.key) >> 1
            parent.children[label] = Node(key, parent, role, keywords, is_boilerplate)
            self.nodes.append(parent.children[label])
        self._open.append((tag, parent.children[label]))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._open_tags[self._open.pop()[0]] -= 1
