"""Operators on single texts against brute force; odd texts are made up for the tests."""

import base64
import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from rentgrid.llm import byte_bpe, edit_fingerprints, jobs, language_spans, license_scan, simhash, toxicity, wrappers

ODD = [None, "", " ", "a", "a" * 70_000, "x y " * 3, "x y " * 3, "\x00\x01", "日本語 テキスト", "½ ² é‍", "\x1c \x85 \xa0\n\n",
       "Released under the MIT License. CC BY-NC", "'s 'S don't <|endoftext|>", "𝕏 😀 Ünder"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(n, text, "kept") for n, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def test_tokens_are_those_of_the_rank_file_and_decode_to_the_text(spark, odd):
    path = jobs.vocabulary_path()
    vocabulary = byte_bpe.read_vocabulary(spark, path)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = odd.select("text", byte_bpe.encode(odd["text"], vocabulary).alias("ids"))
    rows = ids.select("*", byte_bpe.decode(F.col("ids"), vocabulary).alias("back"),
                      byte_bpe.char_offsets(F.col("ids"), vocabulary).alias("at")).collect()
    for row in rows:
        text = row.text or ""
        assert row.ids == other.encode_ordinary(text)
        assert bytes(row.back) == text.encode()
        assert row.at == other.decode_with_offsets(row.ids)[1]


def test_checked_tokens_are_the_same_tokens(spark, odd):
    vocabulary = byte_bpe.read_vocabulary(spark, jobs.vocabulary_path())
    rows = odd.select(byte_bpe.encode(odd["text"], vocabulary).alias("ids"),
                      byte_bpe.encode_exactly(odd["text"], vocabulary).alias("found")).collect()
    assert len(rows) == len(ODD) and all(r.found.exact and r.found.ids == r.ids for r in rows)


def test_license_phrases_by_brute_force(odd):
    for row in odd.select("text", license_scan.licenses(odd["text"]).alias("got")).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (row.text or "").translate({n: n + 32 for n in range(65, 91)}))
        found = [(n, label) for phrase, label in license_scan.PHRASES.items() for n in range(len(words))
                 if words[n:n + len(phrase.split())] == phrase.split()]
        assert (row.got.n_words, row.got.n_base) == (len(words), len(found))
        assert row.got.first_word == min((n for n, _ in found), default=None)
        assert row.got.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(row.got.base_labels.split(",")) <= set(row.got.labels.split(",")) or not found


def test_license_templates_take_optional_and_any_words_but_no_others():
    automaton = license_scan.compile_template("x", "one <<optional>> two <<end>> three <<any 2>> four")
    accepts = lambda text: bool(automaton.accept(text.encode().split(), 0))
    assert accepts("one three four") and accepts("one two three a b four")
    assert not accepts("one two two three four") and not accepts("one three a b c four") and not accepts("one three")


@pytest.mark.parametrize("label, changed", [
    ("mit", "warranty of any kind"), ("bsd", "are disclaimed"), ("isc", "disclaims all warranties"), ("apache-2", "without warranties")])
def test_licenses_need_their_whole_wording(label, changed):
    template = license_scan.TEMPLATES[label][-1]
    automata = [license_scan.compile_template(label, template)]
    text = " ".join(re.sub(r"<<optional>>.*?<<end>>|<<any \d+>>", " ", template, flags=re.S).split())
    labels = lambda text: license_scan.scan_text(text, {}, automata)["labels"]
    assert labels(text) == label and changed in text
    assert labels(text.replace(changed, "some other words")) == "" and labels(text[:text.index(changed)]) == ""


def test_license_text_in_typographic_quotes():
    template = license_scan.TEMPLATES["mit"][-1]
    text = " ".join(re.sub(r"<<optional>>.*?<<end>>|<<any \d+>>", " ", template, flags=re.S).split())
    printed = text.replace("as is", "\u201cas is\u201d").replace("non infringement", "non\u2011infringement")
    automata = [license_scan.compile_template("mit", template)]
    assert printed != text and license_scan.scan_text(printed, {}, automata)["labels"] == "mit"
    assert license_scan.scan_text("cc\u2019by nc", {b" cc by nc ": "cc-by-nc"}, [])["n_base"] == 0


@pytest.mark.parametrize("text, label", [
    ("GNU General Public License, version 3", "gpl"), ("GNU General Public License version two", ""),
    ("gnu general public license as published by the free software foundation, either version 2 or later", "gpl")])
def test_gpl_needs_a_version(text, label):
    automata = [license_scan.compile_template("gpl", t) for t in license_scan.TEMPLATES["gpl"]]
    assert license_scan.scan_text(text, {}, automata)["labels"] == label


def test_json_license_is_not_mit():
    mit = " ".join(re.sub(r"<<optional>>.*?<<end>>|<<any \d+>>", " ", license_scan.TEMPLATES["mit"][-1], flags=re.S).split())
    text = mit.replace(" the software is provided", " the software shall be used for good not evil the software is provided")
    automata = [license_scan.compile_template("mit", license_scan.TEMPLATES["mit"][-1])]
    assert text != mit and license_scan.scan_text(text, {}, automata)["labels"] == ""


def test_fingerprint_bits_by_brute_force(spark):
    text = "A b c d e\tf g a b c d"
    shingles = [" ".join(text.lower().split()[n:n + 4]) for n in range(8)]
    hashes = [spark.sql("SELECT xxhash64(:s) h", args={"s": s}).first().h % 2**64 for s in shingles]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.text_fingerprint(text) == want
    assert simhash.text_fingerprint(None) == simhash.text_fingerprint(" \n") == 0


def test_edits_move_fingerprints_little():
    draw = np.random.default_rng(1)
    texts = ["".join(draw.choice(list("etaoin shrdlu"), 2000)) for _ in range(40)]
    edited = [t[:900] + "zq" + t[901:] for t in texts]
    a, b = edit_fingerprints.embed(texts), edit_fingerprints.embed(edited)
    assert edit_fingerprints.likeness(a, b).mean() > 0.85
    assert edit_fingerprints.likeness(a[1:], a[:-1]).max() < 0.2
    assert (edit_fingerprints.embed(texts[3:4])[0] == a[3]).all()


def test_most_copies_with_ten_edits_stay_near():
    draw = np.random.default_rng(4)
    texts = ["".join(draw.choice(list("etaoin shrdlu"), n)) for n in draw.integers(1500, 6000, 200)]
    edited = []
    for text in texts:
        for at in draw.integers(0, len(text) - 1, 10):
            text = text[:at] + ("", "z", "z" + text[at])[draw.integers(3)] + text[at + 1:]
        edited.append(text)
    near = edit_fingerprints.likeness(edit_fingerprints.embed(texts), edit_fingerprints.embed(edited))
    assert (near >= edit_fingerprints.LEAST_LIKENESS).mean() > 0.75


def test_every_accepted_likeness_is_linked(spark):
    draw = np.random.default_rng(6)
    places = edit_fingerprints.SLOTS // edit_fingerprints.WALKS
    rows = []
    for n in range(0, 400, 2):
        one = draw.integers(0, 256, edit_fingerprints.SLOTS, np.uint8)
        other = one + np.uint8(1)
        other[:places] = one[:places]
        other[draw.choice(places, 12, replace=False)] += np.uint8(1)
        assert edit_fingerprints.likeness(one, other) >= edit_fingerprints.LEAST_LIKENESS
        rows += [(n, bytearray(one.tobytes())), (n + 1, bytearray(other.tobytes()))]
    prints = spark.createDataFrame(rows, "doc_id long, fingerprint binary")
    groups = {bytes(r.fingerprint): r.group_id for r in edit_fingerprints.near_copies(prints).collect()}
    assert all(groups[bytes(fingerprint)] == n - n % 2 for n, fingerprint in rows)


def test_edited_copies_follow_descending_ids_in_a_ring(odd):
    got = {r.doc_id: r for r in edit_fingerprints.edit_report(odd).collect()}
    assert sorted(got) == list(range(len(ODD)))
    for n in got:
        text, following = ODD[n] or "", ODD[n - 1] or ""
        copy = text[:len(text) - len(text) // 3] + following[:len(text) // 3]
        assert got[n].edited_sha256 == hashlib.sha256(copy.encode()).hexdigest() and got[n].n_chars == len(text)
    assert got[5].fingerprint == got[6].fingerprint and got[6].near_next == 1 and got[6].group_id == 5


def test_language_and_toxicity_on_held_out_documents(spark, mid):
    rows = jobs.document_languages(spark, mid).where("held_out").join(
        spark.read.parquet(os.path.join(mid, "documents.parquet")).select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    scored = jobs.toxicity_scores(spark, mid).where("held_out").join(
        spark.read.parquet(os.path.join(mid, "labels.parquet")), "doc_id").collect()
    high, low = ([r.score for r in scored if r.toxic == t] for t in (1, 0))
    assert np.mean([a > b for a in high for b in low]) > 0.8


def test_spans_of_a_text_in_two_languages(spark, odd, mid):
    docs = spark.read.parquet(os.path.join(mid, "documents.parquet"))
    model = language_spans.learn(docs)
    parts = {r.lang: " ".join(r.text.split()[:60]) for r in docs.where("lang IN ('en', 'es') AND length(text) > 900").collect()}
    found = language_spans.label_text(parts["en"] + " " + parts["es"], model)
    assert [s["lang"] for s in found["spans"]] == ["en", "es"]
    got = odd.select("doc_id", language_spans.language(odd["text"], model).alias("x")).collect()
    assert [r.doc_id for r in got if r.x.lang == "und"] == [n for n, t in enumerate(ODD) if not any(map(str.isalpha, t or ""))]
    empty = language_spans.learn(docs.where("false"))
    assert language_spans.label_text("some words", empty)["lang"] == "und"


def test_best_path_by_brute_force():
    from itertools import product

    draw = np.random.default_rng(3)
    for _ in range(30):
        scores = draw.normal(0, 3, (3, 6))
        value = lambda path: sum(scores[k, n] for n, k in enumerate(path)) - 2 * sum(a != b for a, b in zip(path, path[1:]))
        assert value(language_spans.best_path(scores, 2)) == pytest.approx(max(map(value, product(range(3), repeat=6))))


def test_toxicity_without_toxic_texts(spark, odd):
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")
    model = toxicity.learn(odd, labels)
    assert all(r[0] < 0.1 for r in odd.select(toxicity.toxicity(odd["text"], model)).collect())


def test_pages_of_a_host_without_article_element(spark):
    page = "<div id=menu>Home</div><div class=top>Our site</div><div class=post><h2>T {0}</h2><p>long text {0} of {0}<p>a &amp; b</div>"
    rows = [(n, "http://h.example/x", page.format(n)) for n in range(5)] + [(9, None, None), (10, "::", "only <b>text")]
    got = {r.page_id: r.text for r in wrappers.main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "T 3\n\nlong text 3 of 3\n\na & b"
    assert got[9] == "" and got[10] == "only text"


@pytest.fixture()
def texts_of_one_host(spark):
    def texts(pages, marked=True):
        rows = [(n, "http://h.example/x", page) for n, page in enumerate(pages)]
        table = spark.createDataFrame(rows, "page_id long, url string, html string")
        return [r.text for r in wrappers.main_texts(table, marked).orderBy("page_id").collect()]

    return texts


@pytest.mark.parametrize("page, want", [
    ("<div class=post><h1>Title {0}</h1><p>opening {0}</p><ul><li>{1}</li></ul></div>", "Title {0}|opening {0}|{1}"),
    ("<div class=a><p>first part {0}</p></div><div class=b><p>{1}</p></div>", "first part {0}|{1}"),
    ("<main><p>text {0}</p><article class=card><p>{1}</p></article></main>", "text {0}|{1}"),
    ("<article class=a><p>one {0}</p></article><article class=b><p>{1}</p></article>", "one {0}|{1}"),
])
def test_all_parts_of_an_article_stay(texts_of_one_host, page, want):
    fill = [(n, f"long text {n} " * 20 + "end") for n in range(5)]
    got = texts_of_one_host(["<div class=top>Our site</div>" + page.format(*x) for x in fill])
    assert got == [want.format(*x).replace("|", "\n\n") for x in fill]


@pytest.mark.parametrize("page, want", [
    ("<div class='content has-sidebar'><p>{0}</p><div class=sidebar>Links</div></div>", "{0}"),
    ("<article class='post comments-open'><h1>T {0}</h1><p>{0}</p></article><div class=comments><p>me too</div>", "T {0}|{0}"),
    ("<form><div class=post><h1>T {0}</h1><p class=by>By Ann Example</p><p>{0}</p></div></form>", "T {0}|By Ann Example|{0}"),
    ("<article><h1>T {0}</h1><p>{0}</p><h2>Sources</h2><ul><li>a {0}</ul><p>Write to us.</p></article>", "T {0}|{0}|Sources|a {0}"),
])
def test_wrappers_tell_the_main_element_and_its_template(texts_of_one_host, page, want):
    fill = [f"story {n} " * 20 + "end" for n in range(5)]
    got = texts_of_one_host(["<nav><a href=/>Home</a></nav>" + page.format(x) for x in fill])
    assert got == [want.format(x).replace("|", "\n\n") for x in fill]


def test_wrappers_alone_find_the_articles_of_the_stored_pages(spark, mid):
    pages = spark.read.parquet(f"{mid}/pages.parquet")
    told, alone = (wrappers.main_texts(pages, marked) for marked in (True, False))
    assert told.exceptAll(alone).count() <= 0.01 * pages.count() and told.where("text <> ''").count() > 200


def test_odd_pages(spark):
    kind = "page_id long, url string, html string, text string, host string"
    rows = [(1, None, None, "x", "y"), (1, None, None, "x", "y"), (None, "http://a.example", "", None, None),
            (2, "http://a.example", "<p>" + "long words " * 200_000 + "<h2>x</h2><ul><li>y</ul>" * 5_000, None, None)]
    got = wrappers.main_texts(spark.createDataFrame(rows, kind)).collect()
    assert sorted(len(r.text) for r in got) == [0, 0, 0, 11 * 200_000 - 1 + 6 * 5_000]
    assert wrappers.main_texts(spark.createDataFrame([], kind)).count() == 0


def test_rows_of_paths_in_step():
    assert wrappers.in_step(list("abcxydz"), list("abqdxyz")) == [(0, 0), (1, 1), (3, 4), (4, 5), (6, 6)]
    assert wrappers.in_step([], ["a"]) == [] and wrappers.in_step(["a"], ["a"]) == [(0, 0)]


@pytest.mark.parametrize("dates", [("May 1", "May 1", "May 1"), ("May 1", "May 2", "May 3")])
def test_copies_of_an_article_keep_text_that_others_lack(texts_of_one_host, dates):
    page = "<div class=top>Our site</div><div class=date>{}</div><div class=post><h2>{}</h2><p>{}</p>{}</div>"
    rows = [(f"June {n}", f"Title {n}", f"long text {n} of {n}", "") for n in range(5)]
    rows += [(date, "Copied", "a text that stands on three pages", "<blockquote>closing words</blockquote>") for date in dates]
    got = texts_of_one_host([page.format(*row) for row in rows])
    assert got[0] == "June 0\n\nTitle 0\n\nlong text 0 of 0"
    assert [text.split("\n\n")[1:] for text in got[5:]] == [["Copied", "a text that stands on three pages", "closing words"]] * 3


@pytest.mark.parametrize("seed", range(4))
def test_toxicity_cut_holds_for_every_seed(seed):
    draw = np.random.default_rng(seed)
    rates = lambda n, toxic: np.column_stack([draw.poisson(2 * toxic, n), draw.poisson(1 * toxic, n), draw.poisson(0.02, n), draw.poisson(1, n)])
    clean, prior = rates(4000, False), 0.1
    weights, bias = toxicity.fit_linear(rates(1500, True), np.concatenate((clean, rates(444, True))), prior, seed=seed)
    assert (rates(1000, True) @ weights + bias > 0).mean() > 0.9
    assert (clean @ weights + bias > 0).mean() < 0.01
