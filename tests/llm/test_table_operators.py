"""Operators on whole tables against brute force, with rows made up for the tests."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from rentgrid.llm import bit_sliced, linking, mixing, revisits, simhash

DOCS = "doc_id long, text string, source string, n_chars long, size string"


def test_links_connect_what_all_pairs_connect(spark):
    draw = np.random.default_rng(5)
    codes = draw.integers(0, 4, (600, 1)).astype(np.uint8) * 60 + draw.integers(0, 9, (600, 1)).astype(np.uint8)
    close = lambda many, one: np.abs(many[:, 0].astype(int) - int(one[0])) <= 1
    keyed = spark.createDataFrame([(7, n) for n in range(600)], "key long, node long")
    held = spark.createDataFrame([(n, bytearray(c.tobytes())) for n, c in enumerate(codes)], "node long, code binary")
    links = linking.close_links(keyed, held, close, chunk_rows=100)
    got = {r.node: r.component for r in linking.components(links).collect()}
    assert links.count() < 600 * 12
    for low in range(0, 240, 60):
        members = np.flatnonzero((codes[:, 0] >= low) & (codes[:, 0] < low + 60))
        assert {got[n] for n in members} == {members.min()}


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1, 300).selectExpr("id AS a", "id - 1 AS b")
    assert {r.component for r in linking.components(links).collect()} == {0}


def test_near_duplicates_by_brute_force(spark):
    words = [f"w{n}" for n in range(300)]
    texts = [" ".join(words), " ".join([*words[:299], "x"]), " ".join(reversed(words)), None, "", " ".join(words)]
    docs = spark.createDataFrame([(n, t, "s", 0, "z") for n, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    prints = [simhash.text_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[m] for m in range(len(texts)) if (prints[n] ^ prints[m]).bit_count() <= 4) for n in range(len(texts))]
    assert got == dict(enumerate(group)) and got[5] == 0 and got[4] == 3
    assert sorted(r.doc_id for r in simhash.keep_one(docs).collect()) == sorted(set(group))
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_one_row_of_each_group_stays(spark):
    long = " ".join(f"w{n}" for n in range(300))
    rows = [(1, long, "s", 0, "z"), (1, long, "s", 0, "z"), (2, long, "s", 0, "z"), (None, long.upper(), "s", 0, "z"),
            (2, "another text of the same id", "s", 0, "z"), (None, "without any id", "s", 0, "z"), (None, "without any id", "t", 0, "z"),
            (3, None, "s", 0, "z"), (4, "", "s", 0, "z")]
    got = sorted((r.doc_id or 0, r.text) for r in simhash.keep_one(spark.createDataFrame(rows, DOCS)).collect())
    assert got == [(0, "without any id"), (1, long), (2, "another text of the same id"), (3, None)]


def test_mix_reaches_targets_and_repeats_small_sources(spark):
    rows = [(n, "a b c d e", "big", 9, "z") for n in range(200)] + [(1000, "x y z", None, 5, "z"), (1001, None, "small", 0, "z"),
                                                                  (1002, "p q", "small", 3, "z")]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix(docs).collect()
    by_source = defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 3 * r["size"]
        by_source[r.source_size, r.target] += r.taken
    # Both small sources stop at three times their size; the large one gets the rest.
    assert {k: v for k, v in by_source.items()} == {(1000, 990.0): 990, (3, 9.0): 9, (2, 6.0): 6}
    taken = mixing.take(docs).collect()
    # 990 words are 198 whole texts; texts are never cut.
    assert len([r for r in taken if r.source == "big"]) == 198 and len([r for r in taken if r.source is None]) == 3
    assert {tuple(r) for r in taken} <= {tuple(r) for r in rows}
    assert mixing.mix(docs.where("false")).count() == 0


def test_top_rows_by_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = [draw.normal(0, 0.3, 8).tolist() for _ in range(300)] + [[0.25] * 8] * 8
    rows = [(n, v) for n, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (903, [])]
    whole = bit_sliced.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = bit_sliced.top_k(bit_sliced.build_index(whole), whole.where("vec_id % 50 = 0"), 5).collect()
    x = np.floor(256 * np.array(vectors)).astype(int)
    want = set()
    for q in range(0, len(x), 50):
        best = sorted((-int(s), n) for n, s in enumerate(x @ x[q]) if n != q)[:5]
        want |= {(q, rank, n, -s) for rank, (s, n) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want


def test_large_components_are_ranked_exactly(spark):
    vectors = [[1.0, 2.0], [9e6, -9e6], [9e6, -8999999.5], [2.0**46, 1.0], [2.0**46, -(2.0**46)], [1e300, 0.0]]
    whole = bit_sliced.integer_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"))
    got = bit_sliced.top_k(bit_sliced.build_index(whole), whole, 5).collect()
    x = [[math.floor(256 * v) for v in vector] for vector in vectors[:5]]
    want = set()
    for q, query in enumerate(x):
        scores = [(-sum(a * b for a, b in zip(query, other)), n) for n, other in enumerate(x) if n != q]
        want |= {(q, rank, n, -s if abs(s) < 2**63 else None) for rank, (s, n) in enumerate(sorted(scores), 1)}
    assert {tuple(r) for r in got} == want


def test_no_vectors_have_no_neighbours(spark):
    none = bit_sliced.integer_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"))
    assert bit_sliced.top_k(bit_sliced.build_index(none), none).count() == 0


@pytest.mark.parametrize("a, b, same", [
    ("http://www.x.example:80/a/?b=1&a=2#t", "https://X.example/a?a=2&b=1", True), ("http://x.example/A", "http://x.example/a", False)])
def test_canonical_urls(spark, a, b, same):
    left, right = (revisits.canonical_url(f"'{u}'") for u in (a, b))
    assert spark.sql(f"SELECT {left} = {right}").first()[0] is same


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda hour: dt.datetime(2026, 1, 1) + dt.timedelta(hours=hour)
    url = "http://x.example/"
    rows = [
        (1, url, at(0), 200, {"etag": "a", "content-length": "9", "date": "0"}), (2, url, at(5), 200, {"etag": "b"}),
        (3, url, at(4.5), 304, {"etag": "W/a", "content-length": "0", "date": "4"}), (4, url, at(5.1), 304, {"etag": "a"}),
        (5, url, at(9), 304, None), (6, url, at(0), 304, {"etag": "a"}), (7, None, at(9), 304, {}), (8, url, None, 304, {})]
    captures = spark.createDataFrame(
        rows, "record_id long, url string, captured_at timestamp, status int, headers map<string, string>")
    got = {r.record_id: r for r in revisits.resolve_revisits(captures).collect()}
    assert {k: (r.response_id, r.outcome) for k, r in got.items()} == {
        3: (1, "resolved"), 4: (None, "changed"), 5: (2, "unchecked"), 6: (None, "missing"), 7: (None, "missing"),
        8: (None, "missing")}
    assert got[3].headers == {"etag": "W/a", "content-length": "9", "date": "4"}


def test_repeated_responses_return_a_revisit_once(spark):
    at = dt.datetime(2026, 1, 1)
    response = (1, "http://x.example/", at, 200, {"etag": "a"})
    rows = [response, response, (None, "http://x.example/", at + dt.timedelta(hours=1), 200, {"etag": "b"}),
            (2, "http://x.example/", at + dt.timedelta(hours=2), 304, {"etag": "a"})]
    captures = spark.createDataFrame(
        rows, "record_id long, url string, captured_at timestamp, status int, headers map<string, string>")
    got = revisits.resolve_revisits(captures).collect()
    assert [(r.record_id, r.response_id, r.outcome) for r in got] == [(2, 1, "resolved")]
    assert revisits.resolve_revisits(captures.where("false")).count() == 0
