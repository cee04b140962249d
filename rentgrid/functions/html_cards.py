"""Locate listing cards and their raw field strings in a stored result page.

This is the one place where page markup is read. It builds a small element
tree (tolerant of unclosed tags, stray quotes and entities), finds the results header and the cards, and
returns *raw* strings and flags only. Every rule that turns those strings into
typed values (digits, currencies, defaults, keywords) is a Spark column
expression in :mod:`rentgrid.operators.fields`, so it runs in the JVM and is
testable without markup.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser

from rentgrid.config import PORTALS, Portal, Sel

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split()
)
RAW_TEXT_TAGS = frozenset(("script", "style", "template"))


class Document(list):
    """The elements of a page in document order. ``texts`` holds the text before, between and
    after its tags; ``unread`` lists elements whose text belongs to no other element."""

    __slots__ = ("texts", "unread")

    def __init__(self, texts):
        super().__init__()
        self.texts = texts
        self.unread = []


class Node:
    """An element. ``start``/``end`` bound its descendants in the document's element list and
    ``first``/``last`` its texts, so a descendant search and a text are slices. ``closed``
    tells whether its own end tag closed it."""

    __slots__ = ("tag", "attrs", "doc", "start", "end", "first", "last", "closed")

    def __init__(self, tag, attrs, doc, start, first):
        self.tag = tag
        self.attrs = attrs
        self.doc = doc
        self.start = start
        self.first = first
        self.end = None
        self.closed = False


def _close(stack, tag, last):
    """Close the nearest open element named ``tag`` and everything opened inside it."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag == tag:
            stack[depth].closed = True
            _end_from(stack, depth, last)
            return True
    return False


def _end_from(stack, depth, last):
    for node in stack[depth:]:
        node.end = len(node.doc)
        node.last = last
    del stack[depth:]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.doc = Document([""])
        self.root = Node("#root", {}, self.doc, -1, 0)
        self.stack = [self.root]

    def add(self, tag, attrs, empty):
        doc = self.doc
        node = Node(tag, {name: value or "" for name, value in attrs}, doc, len(doc), len(doc.texts))
        doc.append(node)
        doc.texts.append("")
        if tag in RAW_TEXT_TAGS:
            doc.unread.append(node)
        if empty:
            node.end, node.last, node.closed = len(doc), node.first, True
        else:
            self.stack.append(node)

    def handle_starttag(self, tag, attrs):
        self.add(tag, attrs, tag in VOID_TAGS)

    def handle_startendtag(self, tag, attrs):
        self.add(tag, attrs, True)

    def handle_endtag(self, tag):
        if _close(self.stack, tag, len(self.doc.texts)):
            self.doc.texts.append("")

    def handle_data(self, data):
        self.doc.texts[-1] += data


def _tolerant_tree(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    _end_from(builder.stack, 0, len(builder.doc.texts))
    return builder.root


# Whole comments, scripts and styles, whose text no card field reads.
_UNREAD = re.compile(
    r"<(?:!--(?!-?>)[^-]*+(?:-[^-]++)*+-->"
    r"|((?:script|style)(?: [^<>]*+)?(?<!/))>[^<]*+(?:<(?!/)[^<]*+)*+</(?:script|style)>)"
)
_PLAIN_TAG = re.compile(r'([a-zA-Z][a-zA-Z0-9]*+)((?:\s++[a-zA-Z][a-zA-Z0-9_-]*+="[^"]*+")*+)\s*+(/?)')
_ATTRIBUTE = re.compile(r'([a-zA-Z][a-zA-Z0-9_-]*+)="([^"]*+)"')
# Elements whose text parsers read by rules of their own: those that are plain if no tag
# stands in them, and those that are not.
_TEXT_ONLY = frozenset(("title", "textarea", "iframe"))
_SPECIAL = RAW_TEXT_TAGS | frozenset(("xmp", "noembed", "noframes", "plaintext"))
_OPEN, _EMPTY, _END, _NOTHING, _ONLY_TEXT = range(5)


@lru_cache(maxsize=8192)
def _element_shape(markup: str):
    """Kind, name and attribute names of a start tag whose attribute values are left out."""
    found = _PLAIN_TAG.fullmatch(markup)
    if found is None:
        return None
    tag, empty = found[1].lower(), found[3] or found[1].lower() in VOID_TAGS
    if tag in _SPECIAL and not (found[3] and tag in ("script", "style")):
        return None
    names = [name.lower() for name, _ in _ATTRIBUTE.findall(found[2])]
    return _EMPTY if empty else _ONLY_TEXT if tag in _TEXT_ONLY else _OPEN, tag, names


def _plain_tag(markup: str):
    """Kind, name and attributes of a tag that all parsers read alike, else None."""
    if markup[:1] == "/" and markup[1:].isascii() and markup[1:].isalnum() and markup[1].isalpha():
        return _END, markup[1:].lower(), None
    if markup == "!" or markup[:9].lower() == "!doctype ":
        return _NOTHING, None, None
    parts = markup.split('"')
    shape = _element_shape('""'.join(parts[::2]))
    if shape is None or len(parts) % 2 == 0:
        return None
    kind, tag, names = shape
    values = parts[1::2]
    return kind, tag, dict(zip(names, map(unescape, values) if "&" in markup else values))


def _plain_pieces(html: str) -> tuple[list[str], list[str]] | None:
    """Texts before, between and after the tags of a page, and the tags; None if a text holds a bracket."""
    if "<!>" in html or "<script/" in html or "<style/" in html:
        return None
    first, *pieces = _UNREAD.sub(lambda m: f"<{m[1]}/>" if m[1] else "<!>", html).split("<")
    parts = [piece.partition(">") for piece in pieces]
    texts = [first, *[text for _, _, text in parts]]
    if any(not closed for _, closed, _ in parts):
        return None
    if "&" in html:
        texts = [unescape(text) if "&" in text else text for text in texts]
    return texts, [tag for tag, _, _ in parts]


def _plain_tree(html: str) -> Node | None:
    """Element tree of a page that is plain markup throughout, else None."""
    pieces = _plain_pieces(html)
    if pieces is None:
        return None
    texts, tags = pieces
    doc = Document(texts)
    root = Node("#root", {}, doc, -1, 0)
    stack = [root]
    size = latest = 0
    for at, markup in enumerate(tags, 1):
        tag = _plain_tag(markup)
        if tag is None:
            return None
        kind, name, attrs = tag
        if kind == _END:
            node = stack[-1]
            if node.tag == name:
                node.end, node.last, node.closed = size, at, True
                stack.pop()
            elif not _close(stack, name, at):
                kind = _NOTHING
        elif kind != _NOTHING:
            node = Node(name, attrs, doc, size, at)
            doc.append(node)
            size += 1
            if kind == _EMPTY:
                node.end, node.last, node.closed = size, at, True
            else:
                stack.append(node)
                if kind == _ONLY_TEXT and tags[at:at + 1] != ["/" + name]:
                    return None
        if kind == _NOTHING:
            texts[latest] += texts[at]
            texts[at] = ""
        else:
            latest = at
    _end_from(stack, 0, len(texts))
    return root


def parse_html(html: str) -> Node:
    """Element tree of a page.

    An end tag closes the nearest open element of its name and everything opened
    inside it; an end tag with no open element of its name is ignored; elements
    still open at the end (a truncated page) stay in the tree.

    Plain markup is split at its tags. Pages with anything else (unquoted attributes, stray
    quotes or angle brackets, a tag cut off) go to the standard library's tolerant parser,
    which gives the same tree for plain pages but takes many times as long.
    """
    return _plain_tree(html) or _tolerant_tree(html)


def matches(node: Node | Tag, sel: Sel) -> bool:
    if sel.tag is not None and node.tag != sel.tag:
        return False
    if sel.cls is not None or sel.class_eq is not None:
        classes = node.attrs.get("class")
        if classes is None:
            return False
        tokens = classes.split()
        if sel.cls is not None and sel.cls not in tokens:
            return False
        if sel.class_eq is not None and " ".join(tokens) != sel.class_eq:
            return False
    for name, value in sel.attrs:
        if node.attrs.get(name) != value:
            return False
    return True


def text_of(node: Node | None) -> str | None:
    """All text inside ``node``, entities decoded; scripts and styles excluded."""
    if node is None:
        return None
    texts = node.doc.texts[node.first:node.last]
    for other in node.doc.unread:
        if node.start < other.start < node.end:
            at = slice(other.first - node.first, other.last - node.first)
            texts[at] = [""] * len(texts[at])
    return "".join(texts)


def text_after(node: Node | None) -> str | None:
    """The text right after ``node``, up to the next tag; None if there is none."""
    if node is None or not node.closed:
        return None
    return (node.doc.texts[node.last] if node.last < len(node.doc.texts) else "") or None


# ---------------------------------------------------------------- pages as flat lists


@lru_cache(maxsize=8192)
def _fields_begun(base: str, tag: str, cls: str | None, qa: str | None) -> tuple:
    """Fields of a portal whose path may begin at an element with this tag, class and ``data-qa``."""
    attrs = {name: value for name, value in (("class", cls), ("data-qa", qa)) if value is not None}
    element = Node(tag, attrs, None, 0, 0)
    return tuple(name for name, path in _paths(base).items() if matches(element, path[0]))


@lru_cache
def _paths(base: str) -> dict[str, tuple]:
    """Where a portal's pages hold each card field, their header, the container of cards and the cards."""
    portal = PORTALS[base]
    card = {} if portal.card is None else {"#card": (portal.card,)}
    return portal.fields | {"#header": portal.header, "#container": (portal.container,)} | card


class Tag:
    """A tag of plain markup. End tags are named ``/name`` and match no selector; ``end`` is the
    name of the end tag that an element needs and ``fields`` what begins at it."""

    __slots__ = ("kind", "tag", "end", "attrs", "fields")

    def __init__(self, kind, name, attrs, base):
        self.kind = kind
        self.end = None if name is None else "/" + name
        self.tag = self.end if kind == _END else name
        self.attrs = attrs or {}
        self.fields = () if attrs is None else _fields_begun(base, name, attrs.get("class"), attrs.get("data-qa"))


@lru_cache
def _tags_of(base: str):
    """Reader of the plain tags of a portal's pages.

    Most tags of a page repeat a few texts. They are shared, so they must not be changed.
    """

    @lru_cache(maxsize=8192)
    def read(markup: str) -> Tag | None:
        found = _plain_tag(markup)
        return None if found is None else Tag(*found, base)

    return read


class FlatPage:
    """A page whose elements are all closed in order, as lists by the position of its tags.

    The tags inside the element at ``i`` stand between ``i`` and ``ends[i]``, its text in
    ``texts[i:ends[i]]``; position 0 is the page. ``marked`` lists elements at which fields begin.
    """

    __slots__ = ("tags", "ends", "texts", "marked")

    def __init__(self, tags, ends, texts, marked):
        self.tags = tags
        self.ends = ends
        self.texts = texts
        self.marked = marked

    def fields(self, at: int) -> tuple:
        return self.tags[at].fields

    def text(self, at: int | None) -> str | None:
        return None if at is None else "".join(self.texts[at:self.ends[at]])

    def text_after(self, at: int | None) -> str | None:
        return None if at is None else self.texts[self.ends[at]] or None


class TreePage:
    """Any other page, from its element tree, with the same lists; position 0 is the page here too."""

    __slots__ = ("tags", "ends", "begun", "marked")

    def __init__(self, root: Node, base: str):
        self.tags = [root, *root.doc]
        self.ends = [node.end + 1 for node in self.tags]
        self.begun = [_fields_begun(base, n.tag, n.attrs.get("class"), n.attrs.get("data-qa")) for n in self.tags]
        self.marked = [at for at, begun in enumerate(self.begun) if begun]

    def fields(self, at: int) -> tuple:
        return self.begun[at]

    def text(self, at: int | None) -> str | None:
        return None if at is None else text_of(self.tags[at])

    def text_after(self, at: int | None) -> str | None:
        return None if at is None else text_after(self.tags[at])


def _flat_page(html: str, base: str) -> FlatPage | None:
    """A page of plain markup without elements left open or closed out of order, else None."""
    pieces = _plain_pieces(html)
    if pieces is None:
        return None
    texts, markups = pieces
    tags = [Tag(_OPEN, "#root", {}, base), *map(_tags_of(base), markups)]
    if None in tags:
        return None
    ends, marked, opened = list(range(len(tags))), [], []
    skipped = latest = -1
    for at, tag in enumerate(tags):
        kind = tag.kind
        if kind == _END:
            start = opened.pop()
            if tags[start].end != tag.tag:
                return None
            ends[start] = at
            continue
        if kind == _OPEN:
            opened.append(at)
        elif kind == _ONLY_TEXT:
            if markups[at:at + 1] != [tag.end]:
                return None
            opened.append(at)
        elif kind == _NOTHING:
            if skipped != at - 1:
                latest = at - 1
            skipped = at
            texts[latest] += texts[at]
            texts[at] = ""
        if tag.fields:
            marked.append(at)
    if opened != [0]:
        return None
    ends[0] = len(tags)
    return FlatPage(tags, ends, texts, marked)


def find(page, at: int | None, sel: Sel) -> int | None:
    """Position of the first element inside the one at ``at`` that matches."""
    if at is None:
        return None
    tags, tag = page.tags, sel.tag
    for i in range(at + 1, page.ends[at]):
        if (tag is None or tags[i].tag == tag) and matches(tags[i], sel):
            return i
    return None


def find_tag(page, at: int, tag: str) -> int | None:
    """Position of the first element of a name inside the one at ``at``."""
    tags = page.tags
    for i in range(at + 1, page.ends[at]):
        if tags[i].tag == tag:
            return i
    return None


def find_path(page, at: int | None, path) -> int | None:
    """First match of each selector inside the previous match."""
    for sel in path:
        at = find(page, at, sel)
    return at


def find_tags(page, at: int, tag: str) -> list[int]:
    """Positions of all elements of a name inside the one at ``at``."""
    start = at + 1
    return [i for i, el in enumerate(page.tags[start:page.ends[at]], start) if el.tag == tag]


def attr_of(page, at: int | None, name: str) -> str | None:
    return None if at is None else page.tags[at].attrs.get(name)


# Raw card fields, in the order of the Spark struct built by operators.cards.
CARD_FIELDS = (
    ("card_pos", "int"),
    ("link_found", "boolean"),
    ("id_attr", "string"),
    ("href", "string"),
    ("counter_text", "string"),
    ("photos_found", "boolean"),
    ("photo_srcs", "array<string>"),
    ("photos_all_img", "boolean"),
    ("rent_text", "string"),
    ("rent_after_text", "string"),
    ("fees_text", "string"),
    ("address_text", "string"),
    ("location_text", "string"),
    ("agent_text", "string"),
    ("publisher_src", "string"),
    ("points_text", "string"),
    ("description_text", "string"),
    ("title_text", "string"),
    ("discount_text", "string"),
    ("highlight_text", "string"),
    ("feature_icons", "array<string>"),
    ("feature_texts", "array<string>"),
    ("contact_href", "string"),
)


_FIELD_NAMES = tuple(name for name, _ in CARD_FIELDS)


def _empty_card(pos: int) -> dict:
    card = dict.fromkeys(_FIELD_NAMES)
    card["card_pos"] = pos
    return card


def _located(page, at: int, base: str) -> dict[str, int | None]:
    """Position of each field inside an element: what ``find_path`` gives, in one pass over it."""
    found = {}
    marked = page.marked
    for i in marked[bisect_right(marked, at):bisect_left(marked, page.ends[at])]:
        for name in page.fields(i):
            if name not in found:
                found[name] = i
    paths = _paths(base)
    return {name: find_path(page, i, paths[name][1:]) for name, i in found.items()}


def _card_a(page, card: int, pos: int, base: str) -> dict:
    f = _located(page, card, base)
    out = _empty_card(pos)
    link = f.get("link")
    out["link_found"] = link is not None
    out["id_attr"] = attr_of(page, link, "data-item-card")
    out["href"] = attr_of(page, link, "href")
    out["counter_text"] = page.text(f.get("counter"))
    photos = f.get("photos")
    out["photos_found"] = photos is not None
    if photos is not None:
        imgs = [find_tag(page, li, "img") for li in find_tags(page, photos, "li")]
        out["photos_all_img"] = None not in imgs
        out["photo_srcs"] = [attr_of(page, img, "data-src") for img in imgs]
    rent = f.get("rent")
    out["rent_text"] = page.text(rent)
    out["rent_after_text"] = page.text_after(rent)
    out["fees_text"] = page.text(f.get("fees"))
    out["address_text"] = page.text(f.get("address"))
    out["location_text"] = page.text(f.get("location"))
    out["agent_text"] = attr_of(page, f.get("agent"), "alt")
    out["points_text"] = page.text(f.get("points"))
    out["description_text"] = page.text(f.get("description"))
    out["title_text"] = page.text(f.get("title"))
    features = f.get("features")
    if features is not None:
        items = find_tags(page, features, "li")
        out["feature_icons"] = [attr_of(page, find_tag(page, li, "i"), "class") for li in items]
        out["feature_texts"] = [page.text(find_tag(page, li, "span")) for li in items]
    out["contact_href"] = attr_of(page, f.get("contact"), "data-href")
    return out


def _card_z(page, card: int, pos: int, base: str) -> dict:
    f = _located(page, card, base)
    out = _empty_card(pos)
    out["link_found"] = True
    out["id_attr"] = attr_of(page, card, "data-id")
    out["href"] = attr_of(page, card, "data-to-posting")
    out["rent_text"] = page.text(f.get("rent"))
    out["discount_text"] = page.text(f.get("discount"))
    out["fees_text"] = page.text(f.get("fees"))
    out["address_text"] = page.text(f.get("address"))
    out["location_text"] = page.text(f.get("location"))
    out["highlight_text"] = page.text(f.get("highlight"))
    features = f.get("features")
    if features is not None:
        out["feature_texts"] = [page.text(span) for span in find_tags(page, features, "span")]
    out["title_text"] = page.text(f.get("title"))
    out["description_text"] = page.text(f.get("description"))
    out["agent_text"] = page.text(f.get("owner"))
    out["publisher_src"] = attr_of(page, f.get("publisher"), "src")
    return out


def read_page(html: str | None, portal: Portal, with_cards: bool = True):
    """Return ``(header_text, cards)`` for one stored page.

    ``header_text`` is the text of the results header (None when absent).
    ``cards`` lists one dict of raw fields per card in document order; a card
    shown twice is listed twice.
    """
    if html is None:
        return None, []
    page = _flat_page(html, portal.base)
    if page is not None:
        return _read_cards(page, portal, with_cards)
    root = parse_html(html)
    found = _read_cards(TreePage(root, portal.base), portal, with_cards)
    root.doc.clear()  # Elements refer to their list: without this they would wait for the garbage collector.
    return found


def _read_cards(page, portal: Portal, with_cards: bool):
    header = page.text(find_path(page, _first(page, "#header"), portal.header[1:]))
    if not with_cards:
        return header, []
    if portal.cards_need_results and not any(ch in "123456789" for ch in (header or "")):
        return header, []
    container = _first(page, "#container")
    if container is None:
        return header, []
    if portal.card is None:
        elements, extract = _children(page, container), _card_a
    else:
        inside = range(container + 1, page.ends[container])
        elements, extract = [i for i in page.marked if i in inside and "#card" in page.fields(i)], _card_z
    return header, [extract(page, at, pos, portal.base) for pos, at in enumerate(elements, start=1)]


def _children(page, at: int) -> list[int]:
    """Positions of the elements directly inside another."""
    children, i = [], at + 1
    while i < page.ends[at]:
        name = page.tags[i].tag
        if name is not None and name[0] != "/":
            children.append(i)
        i = max(i + 1, page.ends[i])
    return children


def _first(page, field: str) -> int | None:
    return next((at for at in page.marked if field in page.fields(at)), None)
