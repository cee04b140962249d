"""Broken page markup loses no listing card (the markup is made up for the test)."""

import pyarrow as pa
import pytest

from rentgrid.config import PORTAL_A, PORTAL_Z
from rentgrid.functions import html_cards
from rentgrid.functions.html_cards import parse_html, read_page, text_after, text_of
from rentgrid.operators.pages import _reader

STRAY = '<img alt="Casa 5"">'


def page_a(ids):
    cards = "".join(f'<div><a data-item-card="{i}" href="/x/{i}">{STRAY if i in (2, 5) else ""}<br>t</a></div>' for i in ids)
    return f'<p class="listing-header__results">7 resultados</p><div class="listing__items">{cards}</div>'


def page_z(ids):
    cards = "".join(f'<div data-qa="posting PROPERTY" data-id="{i}">{STRAY if i in (2, 5) else ""}<b>t</div>' for i in ids)
    return f'<h1 class="sc-1oqs0ed-0 cvTPma">7 casas</h1><div class="postings-container">{cards}</div>'


@pytest.mark.parametrize("page, portal", [(page_a, PORTAL_A), (page_z, PORTAL_Z)])
def test_stray_quotes_keep_every_card(page, portal):
    ids = [str(i) for i in range(1, 8)]
    _, cards = read_page(page(range(1, 8)), portal)
    assert [c["id_attr"] for c in cards] == ids


def test_tree_of_unclosed_and_stray_tags():
    root = parse_html("<ul><li>one<li>two &amp; three</ul></span><p>cut <b>off")
    assert [n.tag for n in root.doc] == ["ul", "li", "li", "p", "b"]
    assert text_of(root) == "onetwo & threecut off"
    assert all(n.end is not None for n in root.doc)


# Made-up page of plain markup: comments, scripts, entities, unclosed and stray tags.
PLAIN = """<!DOCTYPE html><title>a &amp; b</title><script>if (a < b) go("x>y");</script><!-- <p>old</p> -->
<p class="listing-header__results">2 resultados</p><div class="listing__items">
<div><a data-item-card="1" href="/x?a=1&amp;b=2"><span class="card__currency">$</span> 1<!-- . -->00</i>0 <b>x</b><br/>
<p class="card__info">uno <i>dos<style>p {}</style></p></a></div><div><a data-item-card="2">t</div></div>"""


def test_plain_markup_gives_the_tolerant_parsers_tree():
    def elements(root):
        return [(n.tag, n.attrs, n.start, text_of(n), text_after(n)) for n in root.doc if n.tag not in ("script", "style")]

    assert elements(html_cards._plain_tree(PLAIN)) == elements(html_cards._tolerant_tree(PLAIN))
    assert html_cards._plain_tree(page_a(range(1, 8))) is None


def test_plain_pages_need_no_tolerant_parser(monkeypatch):
    monkeypatch.setattr(html_cards.HTMLParser, "feed", lambda *_: pytest.fail("read by the slow parser"))
    _, cards = read_page(PLAIN, PORTAL_A)
    assert [(c["id_attr"], c["rent_after_text"], c["description_text"]) for c in cards] == [
        ("1", " 1000 ", "uno dos"), ("2", None, None)]


# The same made-up page with every element closed in order.
CLOSED = PLAIN.replace("</i>0", "0").replace("</style></p>", "</style></i></p>").replace(">t</div>", ">t</a></div>")


def test_pages_with_all_elements_closed_need_no_tree(monkeypatch):
    by_tree = html_cards._read_cards(html_cards.TreePage(parse_html(CLOSED), "portal_a"), PORTAL_A, True)
    monkeypatch.setattr(html_cards, "parse_html", lambda *_: pytest.fail("read as a tree"))
    assert read_page(CLOSED, PORTAL_A) == by_tree
    assert [c["id_attr"] for c in by_tree[1]] == ["1", "2"]


def test_large_batches_are_read_a_few_pages_at_a_time():
    n = 100
    batch = pa.RecordBatch.from_pydict({
        "url": [str(i) for i in range(n)], "html": [PLAIN] * n, "status": pa.array([200] * n, pa.int32()),
        "fetched_at": pa.array([0] * n, pa.timestamp("us", "UTC")), "base": ["portal_a"] * n})
    out = list(_reader(True, False)(iter([batch])))
    assert max(b.num_rows for b in out) < n
    assert [u for b in out for u in b.column("url").to_pylist()] == [str(i) for i in range(n)]
    assert all(len(c) == 2 for b in out for c in b.column("cards").to_pylist())
