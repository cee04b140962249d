"""URL verdicts, source differences and periodic runs against brute force, with rows made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rentgrid.llm import host_reputation, periodic_runs, source_divergence

RULES = [("shop", "/", "allow"), ("bad.shop", "/en/", "block"), ("good.bad.shop", "/en/", "allow"), ("info", "/x", "block")]


def verdicts(spark, urls, rules=RULES):
    pages = spark.createDataFrame([(n, u, "other") for n, u in enumerate(urls)], "page_id long, url string, host string")
    told = spark.createDataFrame(rules, "host string, path string, verdict string")
    return {r.page_id: r for r in host_reputation.judge_urls(pages, told).collect()}


def test_longest_fitting_rule_decides(spark):
    urls = ["http://A.Bad.Shop/en/1?x#y", "http://good.bad.shop/en/", "bad.shop/en/", None, "http://bad.shop/de", "http://notbad.shop/en/",
            "x://y://info/x1", "http://info?x", "http://bad.shop", "http://ÄB.info/x", ""]
    got = verdicts(spark, urls)
    assert [(r.host, r.path, r.rule) for _, r in sorted(got.items())] == [
        ("a.bad.shop", "/en/1", "bad.shop/en/"), ("good.bad.shop", "/en/", "good.bad.shop/en/"), ("", "", None), ("", "", None),
        ("bad.shop", "/de", "shop/"), ("notbad.shop", "/en/", "shop/"), ("y:", "//info/x1", None), ("info", "", None),
        ("bad.shop", "", None), ("Äb.info", "/x", "info/x"), ("", "", None)]
    assert [got[n].verdict for n in (0, 1, 4, 9)] == ["block", "allow", "allow", "block"]
    assert verdicts(spark, []) == {} and {r.verdict for r in verdicts(spark, urls, []).values()} == {"allow"}


def test_bad_hosts_lend_their_reputation_to_pages_without_rule(spark):
    bad, good = [f"http://a{n // 5}.bad.info/x{n}" for n in range(40)], [f"http://h{n}.fine{n}.info/{n}" for n in range(80)]
    asked = ["http://a1.bad.info/other", "http://b.bad.info/new", "http://h1.fine1.info/new", "http://never.seen.example/"]
    got = verdicts(spark, bad + good + asked)
    assert [got[120 + n].verdict for n in range(4)] == ["block", "block", "allow", "allow"]


def shares(counts, kept):
    total = sum(counts[t] for t in kept) + 5 * len(kept)
    return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}


@pytest.mark.parametrize("digest_bits", [63, 3])
def test_source_differences_by_brute_force(spark, digest_bits):
    draw = np.random.default_rng(4)
    terms = ["Ä", "ä", "The", "the", "x1y", "日本", "end.", "of"] + [f"t{'abcdefghij'[n]}" for n in range(10)]
    rows = [(" ".join(draw.choice(terms, draw.integers(0, 30), p=draw.dirichlet(np.ones(18)))), str(draw.choice(["en", "de"])),
             str(draw.choice(["s1", "s2", "s3"])), "z") for _ in range(120)]
    rows += [(None, None, None, "z"), ("", "en", "empty", "z"), ("only once", "fr", "a", "z"), ("", "fr", "b", "z"), rows[0], rows[0]]
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, _ in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        counts[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    want = set()
    for lang in holders:
        kept = [t for t, n in holders[lang].items() if n >= 20]
        of = {s: shares(c, kept) for (at, s), c in counts.items() if at == lang}
        usual = shares(sum((c for (at, _), c in counts.items() if at == lang), Counter()), kept)
        for s, own in of.items():
            pairs = [(-sum(abs(own[t] - q[t]) for t in kept), other) for other, q in of.items() if other != s]
            more = [(usual[t] - own[t], t) for t in kept if counts[lang, s][t] and own[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(more)[:3])):
                want |= {(lang, s, part, item, -v, rank) for rank, (v, item) in enumerate(found, 1)}
    docs = spark.createDataFrame(rows, "text string, lang string, source string, term string")
    got = source_divergence.source_divergence(docs, least_documents=20, top_terms=3, digest_bits=digest_bits).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_documents_have_no_sources(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.source_divergence(docs).count() == 0


def test_texts_of_terms_come_from_kept_terms_alone(spark):
    docs = spark.createDataFrame([("red green", "en", s) for s in "ab" for _ in range(3)] + [("red", "en", "a")], "text string, lang string, source string")
    got = source_divergence.source_divergence(docs, least_documents=2)
    assert [(r.source, r.item) for r in got.where("part = 'term'").orderBy("source").collect()] == [("a", "red"), ("b", "green")]
    assert not [f for f in got.inputFiles() if "/term-counts-" in f]


def test_shares_of_huge_counts_are_exact():
    got = source_divergence.shares(np.array([3 * 10**16 + 1]), np.array([7 * 10**16]))
    assert got.tolist() == [1 + 10**9 * (3 * 10**16 + 1) // (7 * 10**16)]


def runs_by_brute_force(words):
    found = set()
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            shorter = any(all(words[i] == words[i + p] for i in range(at, at + length - p)) for p in range(1, period))
            if end > at and length >= max(6, 4 * period) and not shorter:
                found.add((at, length, period))
            at = max(end, at + 1)
    return sorted(found)


def test_runs_by_brute_force():
    draw = np.random.default_rng(3)
    for _ in range(1500):
        words = draw.integers(1, draw.integers(2, 6), draw.integers(0, 120))
        for _ in range(draw.integers(0, 3)):
            if len(words) > 8:
                period, start = draw.integers(1, len(words) // 3), draw.integers(0, len(words) // 2)
                for i in range(start + period, min(len(words), start + period * draw.integers(2, 9))):
                    words[i] = words[i - period]
        assert periodic_runs.find_runs(words) == runs_by_brute_force(words.tolist())


def test_runs_of_texts(spark):
    texts = [None, "", " \n", "a b " * 4 + "c", "a " * 5, "A a " * 3, "x " * 50_000, "pre " + "one two three " * 5 + "one"]
    rows = spark.createDataFrame([(t, "z") for t in texts], "text string, runs string")
    got = [(r.found.n_words, [tuple(x) for x in r.found.runs], r.found.collapsed)
           for r in rows.select(periodic_runs.periodic_runs(rows["text"]).alias("found")).collect()]
    assert got == [(0, [], ""), (0, [], ""), (0, [], ""), (9, [(0, 8, 2)], "a b c"), (5, [], "a a a a a"), (6, [], "A a A a A a"),
                   (50_000, [(0, 50_000, 1)], "x"), (17, [(1, 16, 3)], "pre one two three")]
    assert rows.where("false").select(periodic_runs.periodic_runs(rows["text"])).count() == 0
