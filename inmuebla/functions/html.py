"""Field extraction from untidy HTML, as a small per-page helper for ``mapInPandas``.

Spark's ``xpath`` functions need well-formed XML, and stored pages are not: unclosed list
items and paragraphs, entities, inline scripts. This module builds a tolerant element tree
with the standard library's ``html.parser`` and evaluates a declared list of :class:`Field`
specs against it. It only finds elements and returns their text or an attribute; every value
is parsed afterwards by Spark column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

VOID = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
                  "source", "track", "wbr"})
# An opening tag of the key closes an open element of a listed kind, up to a listed boundary.
IMPLICIT_CLOSE = {
    "li": ({"li"}, {"ul", "ol"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
}
BLOCKS = frozenset({"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1",
                    "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section",
                    "table", "ul"})
RAW_TEXT = frozenset({"script", "style"})
_SPACE = re.compile(r"[ \t\n\r\f\v]+")


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def walk(self):
        """Descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            n = stack.pop()
            yield n
            stack.extend(reversed([c for c in n.children if isinstance(c, Node)]))

    def raw_text(self) -> str:
        out: list[str] = []
        stack = [self]
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                out.append(n)
            elif n.tag not in RAW_TEXT:
                stack.extend(reversed(n.children))
        return "".join(out)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def _close_to(self, names: set[str], bounds: set[str]) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in bounds:
                return
            if tag in names:
                del self.stack[i:]
                return

    def handle_starttag(self, tag, attrs):
        if tag in IMPLICIT_CLOSE:
            self._close_to(*IMPLICIT_CLOSE[tag])
        if tag in BLOCKS:
            self._close_to({"p"}, {"div", "td", "th", "li", "table", "section", "article"})
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # an unknown declaration, which browsers skip like a comment
            return self.parse_bogus_comment(i, 0)


def parse(html: str) -> Node:
    """A tolerant element tree of ``html``: malformed markup never hides what follows it."""
    b = _TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


@dataclass(frozen=True)
class Sel:
    """Matches elements by tag, exact ``class`` attribute string, id, and an optional ancestor."""

    tag: str | None = None
    cls: str | None = None
    id: str | None = None
    within: Sel | None = None

    def matches(self, n: Node) -> bool:
        if self.tag is not None and n.tag != self.tag:
            return False
        if self.cls is not None and n.attrs.get("class") != self.cls:
            return False
        if self.id is not None and n.attrs.get("id") != self.id:
            return False
        if self.within is not None:
            p = n.parent
            while p is not None and not (p.tag != "#document" and self.within.matches(p)):
                p = p.parent
            if p is None:
                return False
        return True


@dataclass(frozen=True)
class Field:
    """One output column: the text or an attribute of the first (or every) matching element.

    ``sub`` moves from each match to its first descendant matching ``sub`` (for example the
    link inside a list item). ``attr`` names an attribute; without it the value is the
    element's text with tags removed, entities decoded and white space collapsed. Missing
    values and empty text are null. With ``many`` the value is a list, one entry per match
    (null entries kept unless ``skip_null``). ``items`` makes each match's value the list of
    texts of its descendants matching ``items`` (for example the entries of one facet block).
    """

    name: str
    sel: Sel
    attr: str | None = None
    sub: Sel | None = None
    many: bool = False
    skip_null: bool = False
    items: Sel | None = None


def clean_text(s: str | None) -> str | None:
    if s is None:
        return None
    t = _SPACE.sub(" ", s).strip()
    return t or None


def _value(n: Node, f: Field):
    if f.items is not None:
        return [clean_text(d.raw_text()) for d in n.walk() if f.items.matches(d)]
    if f.sub is not None:
        n = next((d for d in n.walk() if f.sub.matches(d)), None)
        if n is None:
            return None
    if f.attr is not None:
        return n.attrs.get(f.attr)
    return clean_text(n.raw_text())


def extract(root: Node, fields: list[Field]) -> dict:
    """Evaluate every field against one parsed page in a single walk of the tree."""
    nodes = list(root.walk())
    out: dict = {}
    for f in fields:
        hits = (n for n in nodes if f.sel.matches(n))
        if f.many:
            vals = [_value(n, f) for n in hits]
            out[f.name] = [v for v in vals if v is not None] if f.skip_null else vals
        else:
            first = next(hits, None)
            out[f.name] = None if first is None else _value(first, f)
    return out
