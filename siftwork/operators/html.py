"""A small HTML tree builder and the selectors the page jobs use.

Runs inside Spark tasks (``mapInPandas``), one page at a time.  It follows the parts of the HTML5
tree-construction rules that decide which element contains which: elements close implicitly, character
references are decoded, ``script`` and ``style`` content is text, content that a table can't hold moves in
front of it, and formatting elements (links among them) that overlap blocks are split so that both nest.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input keygen link meta param source track wbr".split())

# Start tags that close an open <p> first.
CLOSES_P = frozenset(
    """address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer
    header hgroup main menu nav ol p search section summary ul h1 h2 h3 h4 h5 h6 pre listing form li dd dt
    plaintext table hr xmp""".split()
)

# Elements in the HTML5 "special" category; an end tag does not close across them.
SPECIAL = frozenset(
    """address applet area article aside base basefont bgsound blockquote body br button caption center col
    colgroup dd details dir div dl dt embed fieldset figcaption figure footer form frame frameset h1 h2 h3 h4
    h5 h6 head header hgroup hr html iframe img input keygen li link listing main marquee menu meta nav noembed
    noframes noscript object ol p param plaintext pre script search section select source style summary table
    tbody td template textarea tfoot th thead title tr track ul wbr xmp""".split()
)

FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SECTIONS = frozenset("tbody thead tfoot".split())
CELLS = frozenset("td th".split())
# Elements that only tables hold, and those whose own content other than these moves in front of the table.
TABLE_PARTS = frozenset("caption colgroup col tbody thead tfoot tr td th".split())
TABLE_CONTEXT = SECTIONS | {"table", "tr"}
# Elements inside which formatting starts afresh.
MARKERS = CELLS | {"applet", "object", "marquee", "template", "caption"}

# What a search for an open element does not look beyond.
SCOPE_LIMITS = frozenset("applet caption table td th marquee object template".split())
BUTTON_LIMITS, LIST_LIMITS, TABLE_LIMITS = SCOPE_LIMITS | {"button"}, SCOPE_LIMITS | {"ol", "ul"}, frozenset(("table", "template"))

# White space as HTML defines it; a no-break space is a letter like any other.
_WS = re.compile(r"[ \t\n\r\f]+")


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def text(self) -> str:
        """All text inside the element, as written."""
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)

    def iter(self):
        """Descendant elements in document order (not including self)."""
        stack = list(reversed([c for c in self.children if not isinstance(c, str)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if not isinstance(c, str)]))


def collapse(text: str) -> str:
    """White space runs collapsed to one space, trimmed."""
    return _WS.sub(" ", text).strip(" ")


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack: list[Node] = [self.root]
        # formatting elements that apply to what follows, None where a cell or object begins
        self.active: list[Node | None] = []
        # without a document type a table may stand inside a paragraph
        self.tables_close_p = False

    # -- open elements ---------------------------------------------------------------------
    def _in_scope(self, tags: frozenset | tuple, limits: frozenset = SCOPE_LIMITS) -> bool:
        for node in reversed(self.stack[1:]):
            if node.tag in tags:
                return True
            if node.tag in limits:
                return False
        return False

    def _pop_until(self, tags: frozenset | tuple) -> None:
        while len(self.stack) > 1:
            tag = self.stack.pop().tag
            if tag in MARKERS:
                while self.active and self.active.pop():
                    pass
            if tag in tags:
                return

    def _pop_down_to(self, tags: frozenset | tuple) -> None:
        while len(self.stack) > 1 and self.stack[-1].tag not in tags:
            self._pop_until((self.stack[-1].tag,))

    def _close_p(self) -> None:
        if self._in_scope(("p",), BUTTON_LIMITS):
            self._pop_until(("p",))

    # -- insertion -------------------------------------------------------------------------
    def _place(self, item, parent: Node, structural: bool = False) -> None:
        """Adds a node or text to ``parent``, or in front of the table if a table part can't hold it."""
        if structural or parent.tag not in TABLE_CONTEXT:
            parent.children.append(item)
        else:
            table = next(n for n in reversed(self.stack) if n.tag == "table")
            if table.parent is None:
                parent = self.stack[self.stack.index(table) - 1]
                at = len(parent.children)
            else:
                parent = table.parent
                at = next(i for i, c in enumerate(parent.children) if c is table)
            parent.children.insert(at, item)
        if isinstance(item, Node):
            item.parent = parent

    def _open(self, tag: str, attrs: dict[str, str], structural: bool = False) -> Node:
        node = Node(tag, attrs, None)
        self._place(node, self.stack[-1], structural)
        if tag not in VOID:
            self.stack.append(node)
            if tag in MARKERS:
                self.active.append(None)
        return node

    def _reopen_formatting(self) -> None:
        """Opens again the formatting elements that a block's end has closed."""
        if not self.active:
            return
        at = len(self.active)
        while at and self.active[at - 1] is not None and self.active[at - 1] not in self.stack:
            at -= 1
        for i in range(at, len(self.active)):
            self.active[i] = self._open(self.active[i].tag, self.active[i].attrs)

    def _latest(self, tag: str) -> Node | None:
        for node in reversed(self.active):
            if node is None or node.tag == tag:
                return node
        return None

    def _table_part(self, tag: str, attrs: dict[str, str]) -> None:
        """A start tag that belongs to a table's structure, with the parents it implies."""
        if not self._in_scope(("table",), frozenset(("template",))):
            return
        if tag in CELLS:
            self._pop_down_to(TABLE_CONTEXT)
            if self.stack[-1].tag == "table":
                self._open("tbody", {}, True)
            if self.stack[-1].tag in SECTIONS:
                self._open("tr", {}, True)
        elif tag == "tr":
            self._pop_down_to(SECTIONS | {"table"})
            if self.stack[-1].tag == "table":
                self._open("tbody", {}, True)
        elif tag == "col":
            self._pop_down_to(("table", "colgroup"))
            if self.stack[-1].tag == "table":
                self._open("colgroup", {}, True)
        else:
            self._pop_down_to(("table",))
        self._open(tag, attrs, True)

    # -- parser callbacks ------------------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        attr_map: dict[str, str] = {}
        for name, value in attrs:
            attr_map.setdefault(name, "" if value is None else value)
        if tag in ("html", "head", "body"):
            return
        if tag in TABLE_PARTS:
            self._table_part(tag, attr_map)
            return
        if tag == "table" and self.stack[-1].tag in TABLE_CONTEXT:
            self._pop_until(("table",))
        if tag in ("script", "style", "template"):
            self._open(tag, attr_map, True)
            return
        if tag == "form" and any(n.tag == "form" for n in self.stack):
            return
        if tag in CLOSES_P and (tag != "table" or self.tables_close_p):
            self._close_p()
        if tag in ("li", "dd", "dt"):
            alike = ("li",) if tag == "li" else ("dd", "dt")
            for node in reversed(self.stack[1:]):
                if node.tag in alike:
                    self._pop_until((node.tag,))
                    break
                if node.tag in SPECIAL and node.tag not in ("address", "div", "p"):
                    break
            self._close_p()
        elif tag in HEADINGS and self.stack[-1].tag in HEADINGS or tag == "option" and self.stack[-1].tag == "option":
            self.stack.pop()
        elif tag == "button" and self._in_scope(("button",)):
            self._pop_until(("button",))
        elif tag == "a" and (link := self._latest("a")):
            self._end_formatting("a")
            self.active = [n for n in self.active if n is not link]
            self.stack = [n for n in self.stack if n is not link]
        if tag not in CLOSES_P or tag == "hr":
            self._reopen_formatting()
        node = self._open(tag, attr_map)
        if tag in FORMATTING:
            since = len(self.active) - next((i for i, n in enumerate(reversed(self.active)) if n is None), len(self.active))
            same = [n for n in self.active[since:] if n.tag == tag and n.attrs == attr_map]
            if len(same) > 2:  # of four equal ones the oldest no longer applies
                self.active.remove(same[0])
            self.active.append(node)

    def handle_decl(self, decl):
        self.tables_close_p |= decl.lower().split()[:2] == ["doctype", "html"]

    def handle_startendtag(self, tag, attrs):
        """The slash closes an element only inside drawings and formulas; elsewhere it means nothing."""
        self.handle_starttag(tag, attrs)
        if self.stack[-1].tag == tag and any(n.tag in ("svg", "math") for n in self.stack):
            self.stack.pop()

    def handle_endtag(self, tag):
        if tag in ("html", "head", "body"):
            return
        if tag == "p" and not self._in_scope(("p",), BUTTON_LIMITS):
            self._open("p", {})  # a stray </p> makes an empty paragraph
            self.stack.pop()
        elif tag == "br":
            self.handle_starttag("br", [])
        elif tag in FORMATTING:
            self._end_formatting(tag)
        elif tag in TABLE_PARTS or tag == "table":
            if self._in_scope((tag,), TABLE_LIMITS):
                self._pop_until((tag,))
        elif tag in HEADINGS:
            if self._in_scope(HEADINGS):
                self._pop_until(HEADINGS)
        elif tag == "form":
            self.stack = [n for n in self.stack if n.tag != "form"]
        elif tag in SPECIAL:
            # a block's end tag closes all that is open inside it
            if self._in_scope((tag,), LIST_LIMITS if tag == "li" else SCOPE_LIMITS):
                self._pop_until((tag,))
        else:
            self._end_other(tag)

    def _end_other(self, tag: str) -> None:
        for node in reversed(self.stack[1:]):
            if node.tag == tag:
                self._pop_until((tag,))
                return
            if node.tag in SPECIAL:
                return

    def _end_formatting(self, tag: str) -> None:
        """Ends a formatting element.  A block begun inside it moves out, and what the block holds stays formatted."""
        for _ in range(8):
            ended = self._latest(tag)
            if ended is None:
                self._end_other(tag)
                return
            if ended not in self.stack:
                self.active.remove(ended)
                return
            at = self.stack.index(ended)
            if any(n.tag in SCOPE_LIMITS for n in self.stack[at + 1 :]):
                return
            block_at = next((i for i in range(at + 1, len(self.stack)) if self.stack[i].tag in SPECIAL), None)
            if block_at is None:
                del self.stack[at:]
                self.active.remove(ended)
                return
            block = last = self.stack[block_at]
            mark = self.active.index(ended)
            for depth, node in enumerate(reversed(self.stack[at + 1 : block_at]), 1):
                if node not in self.active or depth > 3:
                    self.stack.remove(node)
                    if node in self.active:
                        mark -= self.active.index(node) < mark
                        self.active.remove(node)
                    continue
                copy = Node(node.tag, node.attrs, None)
                self.active[self.active.index(node)] = self.stack[self.stack.index(node)] = copy
                if last is block:
                    mark = self.active.index(copy) + 1
                self._move(last, copy)
                last = copy
            self._detach(last)
            self._place(last, self.stack[at - 1])
            inner = Node(ended.tag, ended.attrs, None)
            for child in list(block.children):
                self._move(child, inner)
            block.children = [inner]
            inner.parent = block
            mark -= self.active.index(ended) < mark
            self.active.remove(ended)
            self.active.insert(mark, inner)
            self.stack.remove(ended)
            self.stack.insert(self.stack.index(block) + 1, inner)

    @staticmethod
    def _detach(item) -> None:
        if isinstance(item, Node) and item.parent is not None:
            item.parent.children = [c for c in item.parent.children if c is not item]

    def _move(self, item, parent: Node) -> None:
        self._detach(item)
        parent.children.append(item)
        if isinstance(item, Node):
            item.parent = parent

    def handle_data(self, data):
        if not data:
            return
        blank = self.stack[-1].tag in TABLE_CONTEXT and not data.strip(" \t\n\r\f")
        if not blank:
            self._reopen_formatting()
        self._place(data, self.stack[-1], structural=blank)


def parse(html: str) -> Node:
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root


# --- selectors used by the page jobs --------------------------------------------------------------

def _nonempty(text: str) -> str | None:
    return text if text else None


def _joined(texts: list[str]) -> str | None:
    """Texts in a row, each after a space unless nothing stands before it; None if all are empty."""
    return _nonempty(" ".join(texts[next((i for i, t in enumerate(texts) if t), len(texts)) :]))


def _to_int(text: str | None) -> int | None:
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[+-]?0*[0-9]{1,19}", t):
        return None
    return n if -(2**63) <= (n := int(t)) < 2**63 else None


def _joined_inside(p: Node, outer_class: str, inner_class: str) -> str | None:
    seen: list[Node] = []
    for outer in p.iter():
        if outer_class in outer.classes():
            for inner in outer.iter():
                if inner_class in inner.classes() and all(inner is not s for s in seen):
                    seen.append(inner)
    return _joined([collapse(n.text()) for n in seen])


def listings(html: str) -> list[tuple]:
    """Listing items of a search page: every ``p`` whose parent is an ``li`` with ``data-pid``.

    Rows ``(position, listing_id, title, price, detail_url, hood, first_title)``.
    """
    rows = []
    root = parse(html)
    for node in root.iter():
        if node.tag != "p" or node.parent is None:
            continue
        li = node.parent
        if li.tag != "li" or "data-pid" not in li.attrs:
            continue
        anchors = [a for a in node.iter() if a.tag == "a"]
        texts = [collapse(a.text()) for a in anchors]
        title = _joined(texts)
        first_title = _nonempty(texts[0]) if texts else None
        detail = next((a.attrs["href"] for a in anchors if "href" in a.attrs), None)
        rows.append((
            len(rows),
            _to_int(li.attrs.get("data-pid")),
            title,
            _joined_inside(node, "result-meta", "result-price"),
            _nonempty(detail) if detail is not None else None,
            _joined_inside(node, "result-meta", "result-hood"),
            first_title,
        ))
    return rows


def links(html: str) -> list[tuple]:
    """``(position, href, text)`` of every ``a`` element with an ``href``, in document order."""
    rows = []
    for node in parse(html).iter():
        if node.tag == "a" and "href" in node.attrs:
            rows.append((len(rows), node.attrs["href"], collapse(node.text())))
    return rows


def quote_price(html: str) -> str | None:
    """Text of the first ``span`` inside the first ``span.pr``, commas removed; None if absent or empty."""
    root = parse(html)
    box = next((n for n in root.iter() if n.tag == "span" and "pr" in n.classes()), None)
    if box is None:
        return None
    inner = next((n for n in box.iter() if n.tag == "span"), None)
    if inner is None:
        return None
    price = inner.text().replace(",", "")
    return price or None
