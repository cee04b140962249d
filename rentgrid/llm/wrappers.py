"""Main text of web pages by wrappers inferred for each host.

Pages of one host come from few templates. A page is read as a row of text blocks,
each with the path of elements around it, and the rows of alike pages are aligned one
after another: where texts differ there is a slot, blocks that follow each other alike
are a repeated group, and whatever only some pages have is an optional group. The
resulting wrapper is a regular expression without alternatives. It tells which element
holds the main text and which texts in it belong to the template.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html.parser import HTMLParser
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.udfs import text_udf
from rentgrid.session import prepare_for_texts, stored

# Elements whose content is never shown as text of the page.
HIDDEN = frozenset("head button select textarea script style noscript template iframe svg object canvas".split())
# Elements that hold no main text, unless most of the host's text is in them.
OUTSIDE = frozenset("nav header footer aside form dialog menu".split())
# Words in class, id or role that mark such content on any other element.
MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|alert|popup|modal|"
    r"overlay|nav\w*|menu|breadcrumbs?|sidebar|side|widget|footer|header|masthead|comments?|commentlist|disqus|repl(?:y|ies)|"
    r"share|sharing|social|related|recommended|newsletter|subscribe|signup|login|search|pagination|pager|"
    r"complementary|contentinfo)(?:$|[\s_-])", re.I)
ROOTS = frozenset("html body main article".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "html body main article section div p ul ol li dl dt dd table thead tbody tfoot tr td th caption pre blockquote "
    "figure figcaption address details summary fieldset hr center".split()) | HEADINGS | OUTSIDE | HIDDEN
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that an element of the same set ends when its own end tag is missing.
ENDED_BY_NEXT = (frozenset(["p", *HEADINGS]), frozenset(["li"]), frozenset(["dt", "dd"]), frozenset(["td", "th"]), frozenset(["tr"]))
# Parts of class names that differ from page to page, or that would be read as parts of a path.
VARYING = re.compile(r"[/!]|\d{3,}")

#: Pages of different content that must share a text before it counts as a part of the template.
TEMPLATE_PAGES = 3
LONGEST_GROUP = 4
#: How much less text counts for each marked element around it when the main element is looked for.
MARK_COSTS = 32
#: Parts in which the wrappers of one host are aligned before they meet.
HOST_PARTS = 32
#: Largest table of rules that is sent to every executor; a larger one is joined by host.
SENT_BYTES = 32_000_000
HELD_LAYOUTS = 10_000


@dataclass(frozen=True)
class Block:
    """A text with the path of elements around it; names of marked elements begin with ``!``."""

    path: str
    text: str
    unlinked: int


class _Blocks(HTMLParser):
    """Text blocks of a page in order."""

    def __init__(self, marked: bool):
        super().__init__(convert_charrefs=True)
        self.marked = marked
        self.open: list[tuple[str, str]] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.hidden = self.unlinked = 0
        self.link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.link = True
        if tag not in BLOCKS:
            if tag == "br":
                self.parts.append(" ")
            elif tag not in EMPTY and self.marks(tag, attrs):
                self.enter(tag, "")
            return
        self.end_block()
        if tag == "hr":
            return
        if tag == "body" and self.open and self.open[-1][0] == "head":
            self.leave(len(self.open) - 1)
        for group in ENDED_BY_NEXT:
            if self.open and (tag in group or "p" in group) and self.open[-1][0] in group:
                self.leave(len(self.open) - 1)
        names = "" if tag in ROOTS else VARYING.sub("#", " ".join(v for k, v in attrs if k == "class" and v))
        self.enter(tag, "" if tag in HIDDEN else "!" * self.marks(tag, attrs) + ".".join([tag, *names.split()]))

    def marks(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if not self.marked or tag in ROOTS and not (tag == "article" and attrs):
            return False
        if tag == "header" and any(t == "article" for t, _ in self.open):
            return False
        return tag in OUTSIDE or any(k in ("class", "id", "role") and v and MARKED.search(v) for k, v in attrs)

    def enter(self, tag: str, name: str) -> None:
        """Open an element; one without ``name`` hides its content."""
        self.open.append((tag, name))
        self.hidden += not name

    def leave(self, at: int) -> None:
        self.hidden -= sum(not name for _, name in self.open[at:])
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        if tag in BLOCKS:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                if tag in BLOCKS:
                    self.end_block()
                self.leave(at)
                break
            if self.open[at][0] in ROOTS and tag not in ROOTS:
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if not self.link:
                self.unlinked += len(data)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            tags = [tag for tag, _ in self.open]
            names = [name for _, name in self.open if name]
            if self.marked and "article" in tags and "header" in tags and not HEADINGS.intersection(tags):
                names.append("!")  # In an article's own header only headings are main text.
            self.blocks.append(Block("/".join(names), text, min(self.unlinked, len(text))))
        self.parts, self.unlinked = [], 0


def read_blocks(html: str | None, marked: bool = True) -> list[Block]:
    """Text blocks in page order. Without ``marked``, no element is marked by its name or class."""
    parser = _Blocks(marked)
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def text_hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), signed=True)


def marks_in(path: str) -> int:
    return f"/{path}".count("/!")


def leaf(path: str) -> str:
    return path.rpartition("/")[2].lstrip("!").partition(".")[0]


def layout(blocks: list[Block]) -> str:
    """Path of the page's title: its highest heading, or its longest text where it has none.

    Pages of one host that agree in it are taken as pages of one template.
    """
    headings = [b.path for b in blocks if leaf(b.path) in HEADINGS]
    if headings:
        return min(headings, key=lambda path: (marks_in(path), leaf(path)))
    return max(blocks, key=weight, default=Block("", "", 0)).path


def weight(block: Block) -> int:
    return block.unlinked * MARK_COSTS ** max(0, 4 - marks_in(block.path))


@dataclass(frozen=True)
class Item:
    """A place in a wrapper: a text that all its pages share, or a slot (``text`` is None).

    An optional item stands for all that only some pages have there; its path is that of
    the element around it. ``weight`` is the amount of text that pages have at the place.
    """

    path: str
    text: int | None
    weight: int
    optional: bool = False
    repeated: bool = False


@dataclass(frozen=True)
class Wrapper:
    """Items in page order, and up to ``TEMPLATE_PAGES`` different longest texts of its pages.

    Copies of a page have one longest text, so they count as one page.
    """

    subjects: tuple[int, ...]
    items: tuple[Item, ...]


def merge(a: Item, b: Item, repeated: bool = False) -> Item:
    return Item(a.path, a.text if a.text == b.text else None, a.weight + b.weight, a.optional or b.optional,
                repeated or a.repeated or b.repeated)


def fold(items: list[Item]) -> list[Item]:
    """Turn groups of up to ``LONGEST_GROUP`` blocks that follow each other alike into one repeated group."""
    for size in range(1, LONGEST_GROUP + 1):
        out: list[Item] = []
        at = 0
        while at < len(items):
            group = items[at:at + size]
            if len(out) >= size and [i.path for i in out[-size:]] == [i.path for i in group]:
                out[-size:] = [merge(x, y, True) for x, y in zip(out[-size:], group)]
                at += size
            else:
                out.append(items[at])
                at += 1
        items = out
    return items


def page_wrapper(blocks: list[Block]) -> Wrapper:
    longest = max((b.text for b in blocks), key=lambda text: (len(text), text), default="")
    return Wrapper((text_hash(longest),), tuple(fold([Item(b.path, text_hash(b.text), weight(b)) for b in blocks])))


def in_step(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of places at which two rows of paths agree, in order.

    Common beginnings and ends are paired, and between them the longest row of paths
    that occur once on either side, which takes little more than linear time.
    """
    first = len(commonprefix([a, b]))
    last = len(commonprefix([a[first:][::-1], b[first:][::-1]]))
    left, right = a[first:len(a) - last], b[first:len(b) - last]
    once = [{path for path, n in Counter(side).items() if n == 1} for side in (left, right)]
    at = {path: n for n, path in enumerate(right) if path in once[0] & once[1]}
    ends: list[int] = []
    rows: list[tuple] = []
    for n, path in enumerate(left):
        if path in at:
            length = bisect_left(ends, at[path])
            row = (n, at[path], rows[length - 1] if length else None)
            ends[length:length + 1], rows[length:length + 1] = [at[path]], [row]
    middle, row = [], rows[-1] if rows else None
    while row:
        middle.append((first + row[0], first + row[1]))
        row = row[2]
    return ([(n, n) for n in range(first)] + middle[::-1]
            + [(len(a) - n, len(b) - n) for n in range(last, 0, -1)])


def gather(items: list[Item]) -> Item:
    """One optional item for all that stands between two places."""
    around = commonprefix([i.path.split("/") for i in items])
    return Item("/".join(around), None, sum(i.weight for i in items), optional=True)


def align(a: Wrapper, b: Wrapper) -> Wrapper:
    """The wrapper of all pages of two wrappers."""
    subjects = tuple(sorted({*a.subjects, *b.subjects})[:TEMPLATE_PAGES])
    if [(i.path, i.optional) for i in a.items] == [(i.path, i.optional) for i in b.items]:
        return Wrapper(subjects, tuple(merge(x, y) for x, y in zip(a.items, b.items)))
    left, right = ([n for n, i in enumerate(w.items) if not i.optional] for w in (a, b))
    pairs = in_step([a.items[n].path for n in left], [b.items[n].path for n in right])
    out: list[Item] = []
    i = j = 0
    for n, m in [(left[n], right[m]) for n, m in pairs] + [(len(a.items), len(b.items))]:
        if between := [*a.items[i:n], *b.items[j:m]]:
            out.append(gather(between))
        if n < len(a.items):
            out.append(merge(a.items[n], b.items[m]))
        i, j = n + 1, m + 1
    return Wrapper(subjects, tuple(out))


def main_element(wrapper: Wrapper, title: str) -> str:
    """Path, with a slash at its end, of the element that holds the main text; empty for the whole page.

    It is around the title and holds most of the text: the outermost ``article`` or
    ``main``, or else an element that is marked, which then was marked wrongly.
    """
    # Texts that all pages share say nothing about where their own text is.
    items = [i for i in wrapper.items if i.text is None or len(wrapper.subjects) < TEMPLATE_PAGES]
    around = title.split("/")[:-1]
    total = sum(i.weight for i in items)

    def holds_most(depth: int) -> bool:
        path = "/".join(around[:depth]) + "/"
        return 2 * sum(i.weight for i in items if f"{i.path}/".startswith(path)) > total

    depth = next((n for n in range(len(around), 0, -1) if holds_most(n)), 0)
    while depth and not around[depth - 1].startswith("!"):
        if around[depth - 1] in ("article", "main") and not {"article", "main"}.intersection(around[:depth - 1]):
            break
        depth -= 1
    return "".join(name + "/" for name in around[:depth])


def is_main(path: str, element: str) -> bool:
    return path.startswith(element) and not marks_in(path[len(element):])


def block_key(path: str, text: int) -> int:
    return text_hash(f"{path} {text}")


def template_texts(wrapper: Wrapper, element: str) -> list[int]:
    """Keys of the texts in the main element that belong to the template.

    All pages have them, and at least ``TEMPLATE_PAGES`` pages differ otherwise. Lines right
    below a title that differs, such as the author's, and headings between texts that differ
    are the article's own, even if all pages share them.
    """
    found, begun, below_title = [], False, False
    for item in wrapper.items if len(wrapper.subjects) >= TEMPLATE_PAGES else ():
        if item.optional or not is_main(item.path, element):
            continue
        heading = leaf(item.path) in HEADINGS
        if item.text is None or item.repeated:
            begun, below_title = True, heading
        elif not below_title and not (begun and heading):
            found.append(block_key(item.path, item.text))
    return found


RULES = "host string, layout string, element string, template array<long>"
PACKED = "host string, layout string, wrapper string"


def _pack(layouts: dict[tuple[str, str], Wrapper]) -> pa.RecordBatch:
    packed = [json.dumps([w.subjects, [[i.path, i.text, i.weight, i.optional, i.repeated] for i in w.items]])
              for w in layouts.values()]
    return pa.RecordBatch.from_arrays(
        [pa.array([k[n] for k in layouts], pa.string()) for n in (0, 1)] + [pa.array(packed, pa.string())],
        ["host", "layout", "wrapper"])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, str], Wrapper]]:
    """Wrappers of rows that come sorted by host and layout, aligned."""
    last, held = None, None
    for batch in batches:
        for row in batch.to_pylist():
            subjects, items = json.loads(row["wrapper"])
            own = Wrapper(tuple(subjects), tuple(Item(*i) for i in items))
            key = (row["host"], row["layout"])
            if held and key != last:
                yield last, held
            held = align(held, own) if held and key == last else own
            last = key
    if held:
        yield last, held


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key, wrapper in _joined(batches):
        yield _pack({key: wrapper})


def _rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (host, title), wrapper in _joined(batches):
        element = main_element(wrapper, title)
        yield pa.RecordBatch.from_arrays(
            [pa.array([host]), pa.array([title]), pa.array([element]),
             pa.array([template_texts(wrapper, element)], pa.list_(pa.int64()))],
            ["host", "layout", "element", "template"])


def main_texts(pages: DataFrame, marked: bool = True) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks are joined by an empty line, white space in a block is one space, and
    character references are decoded. A page without main text, or without any
    markup, has an empty ``text``. Pages without a host are taken as one host's, and
    each of several equal rows is returned. With ``marked`` off, names and classes of
    elements tell nothing and wrappers alone find the main text. Only wrappers are
    shuffled, a few for each host and task; pages are read in place.
    """
    prepare_for_texts(pages.sparkSession)
    own = pages.select("page_id", "url", "html", F.expr("coalesce(lower(try_parse_url(url, 'HOST')), '')").alias("host"))

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layouts: dict[tuple[str, str], Wrapper] = {}
        for batch in batches:
            for host, html in zip(batch.column("host"), batch.column("html")):
                if blocks := read_blocks(html.as_py(), marked):
                    key, wrapper = (host.as_py(), layout(blocks)), page_wrapper(blocks)
                    layouts[key] = align(layouts[key], wrapper) if key in layouts else wrapper
                if len(layouts) >= HELD_LAYOUTS:
                    yield _pack(layouts)
                    layouts = {}
        yield _pack(layouts)

    order = ("host", "layout", "wrapper")
    parts = own.select("host", "html").mapInArrow(infer, PACKED).withColumn("part", F.expr(f"pmod(xxhash64(wrapper), {HOST_PARTS})"))
    fewer = parts.repartition("host", "layout", "part").sortWithinPartitions("part", *order).drop("part").mapInArrow(_join, PACKED)
    rules = stored(fewer.repartition("host", "layout").sortWithinPartitions(*order).mapInArrow(_rules, RULES), "page-rules")
    size = rules.agg(F.sum(F.expr(
        "octet_length(host) + octet_length(layout) + octet_length(element) + 8 * size(template) + 64"))).first()[0] or 0

    kind = pa.struct([("layout", pa.string()), ("blocks", pa.list_(pa.struct([
        ("path", pa.string()), ("text", pa.string()), ("key", pa.int64())])))])

    @text_udf("struct<layout: string, blocks: array<struct<path: string, text: string, key: long>>>")
    def read(html: pa.Array) -> pa.Array:
        rows = []
        for page in html:
            blocks = read_blocks(page.as_py(), marked)
            rows.append({"layout": layout(blocks), "blocks": [
                {"path": b.path, "text": b.text, "key": block_key(b.path, text_hash(b.text))} for b in blocks]})
        return pa.array(rows, kind)

    found = own.select("page_id", "url", "host", read("html").alias("page")).select("page_id", "url", "host", "page.*")
    inside = "substr(b.path, length(element) + 1)"
    return found.join(F.broadcast(rules) if size <= SENT_BYTES else rules, ["host", "layout"], "left").select(
        "page_id", "url", F.expr(f"""coalesce(array_join(transform(filter(blocks, b -> startswith(b.path, element)
            AND NOT contains(concat('/', {inside}), '/!') AND NOT array_contains(template, b.key)), b -> b.text), '\n\n'), '')""")
        .alias("text"))
