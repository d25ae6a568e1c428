"""A minimal element tree over the standard library's HTML tokenizer.

Used on executors to read one crawled page at a time. It keeps elements,
attributes and text in document order, closes void elements at once, and
on an end tag pops back to the nearest open element of that name (an end
tag with no open match is ignored). Script and style bodies are dropped
from text. Only the lookups the page layouts need are provided.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT = frozenset(("script", "style"))


class Element:
    """One element: tag, attributes, children (elements and text) and parent."""

    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    # -- attributes -------------------------------------------------------
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_classes(self, *names: str) -> bool:
        own = self.classes()
        return all(n in own for n in names)

    # -- traversal --------------------------------------------------------
    def descendants(self):
        """Elements below this one, in document order."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Element):
                    yield child
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def find_all(self, tags=None, cls: tuple = ()):
        tags = {tags} if isinstance(tags, str) else tags
        for el in self.descendants():
            if (tags is None or el.tag in tags) and (not cls or el.has_classes(*cls)):
                yield el

    def find(self, tags=None, cls: tuple = ()):
        return next(self.find_all(tags, cls), None)

    def next_siblings(self):
        if self.parent is None:
            return
        seen = False
        for child in self.parent.children:
            if child is self:
                seen = True
            elif seen and isinstance(child, Element):
                yield child

    def find_next_sibling(self, tag: str, cls: tuple = ()):
        for sib in self.next_siblings():
            if sib.tag == tag and (not cls or sib.has_classes(*cls)):
                return sib
        return None

    # -- text ---------------------------------------------------------------
    def strings(self):
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, str):
                    yield child
                elif child.tag not in RAW_TEXT:
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def text(self, sep: str = "", strip: bool = False) -> str:
        """All text below the element. With ``strip`` every piece is
        stripped and empty pieces are dropped before joining with ``sep``."""
        if strip:
            return sep.join(p for p in (s.strip() for s in self.strings()) if p)
        return sep.join(self.strings())

    def stripped_strings(self) -> list[str]:
        return [p for p in (s.strip() for s in self.strings()) if p]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(el)
        if tag not in VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(el)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        children = self.stack[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)


def parse(html: str) -> Element:
    """Element tree of one page; malformed markup never raises."""
    builder = _TreeBuilder()
    try:
        builder.feed(html)
        builder.close()
    except Exception:
        pass
    return builder.root
