"""How the wording of sources differs: from each other, and from their language as a whole.

Terms are counted under 63-bit digests, so the large shuffles carry numbers only. Each
task tells the text of a term once. The smallest and the largest text of a digest differ
where terms collide; those terms then get digests of their own and all are counted anew.
Only terms in the result get their text back.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.session import prepare_for_texts, stored

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SCALE_DIGITS = 9
SMOOTHING = 5
HELD_TERMS = 400_000

# A term is made of letters A-Z in either case and of characters beyond ASCII. All other
# bytes become spaces, and letters are lower-cased, so terms are what bytes.split() returns.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))

COUNTS = "lang string, source string, digest long, n long, term string"


def count_terms(docs: DataFrame, apart: dict[bytes, int] | None = None, digest_bits: int = 63) -> DataFrame:
    """Counts by task: places of a term in a source, and documents that hold it in a language.

    Rows without a ``source`` count documents and have the term's text. ``apart`` gives
    terms negative digests of their own.
    """
    own = dict(apart or {})

    def digest(term: bytes) -> int:
        return own[term] if term in own else xxhash.xxh64_intdigest(term) >> (64 - digest_bits)

    def told(places: dict, holders: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in [*places.items(), *(((lang, None), c) for lang, c in holders.items())]:
            n = len(counts)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                pa.array(map(digest, counts), pa.int64()), pa.array(counts.values(), pa.int64()),
                pa.array([t.decode("utf-8", "surrogatepass") for t in counts], pa.string()) if source is None
                else pa.nulls(n, pa.string())], ["lang", "source", "digest", "n", "term"])
        places.clear()
        holders.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[tuple[str, str], Counter] = {}
        holders: dict[str, Counter] = {}
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
                lang, source = lang.as_py(), source.as_py()
                terms = text.as_py().encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()
                places.setdefault((lang, source), Counter()).update(terms)
                holders.setdefault(lang, Counter()).update(set(terms))
            if sum(map(len, places.values())) > HELD_TERMS:
                yield from told(places, holders)
        yield from told(places, holders)

    prepare_for_texts(docs.sparkSession)
    return docs.selectExpr(*(f"coalesce({c}, '') AS {c}" for c in ("lang", "source", "text"))).mapInArrow(count, COUNTS)


def shares(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * counts / sizes)`` by long division, exact for sizes below 9 * 10**17."""
    whole, rest = np.divmod(counts, sizes)
    for _ in range(SCALE_DIGITS):
        digit, rest = np.divmod(10 * rest, sizes)
        whole = 10 * whole + digit
    return whole + 1


def _compare(sizes: dict[str, dict[str, int]]):
    """Batches of terms with their counts by source into differences of shares.

    A row with an ``item`` is a part of the difference between two sources; one with a
    ``digest`` is a term that a source uses more than its language.
    """

    def rows(lang: str, sources: list[str], items: list[str | None], digests: list | np.ndarray | None,
             values: np.ndarray) -> pa.RecordBatch:
        n = len(values)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * n, pa.string()), pa.array(sources, pa.string()), pa.array(items, pa.string()),
             pa.nulls(n, pa.int64()) if digests is None else pa.array(digests, pa.int64()), pa.array(values, pa.int64())],
            ["lang", "source", "item", "digest", "value"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart: dict[str, np.ndarray] = {}
        columns = {lang: {source: i for i, source in enumerate(known)} for lang, known in sizes.items()}
        names = {lang: list(known) for lang, known in sizes.items()}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in dict.fromkeys(langs):
                part = batch.filter(pa.array(langs == lang))
                found = part.column("found")
                at = np.repeat(np.arange(len(part)), np.diff(found.offsets.to_numpy()))
                of, n = found.flatten().flatten()
                counts = np.zeros((len(part), len(names[lang])), np.int64)
                counts[at, [columns[lang][s] for s in of.to_pylist()]] = n.to_numpy()
                totals = np.fromiter(sizes[lang].values(), np.int64)
                between = apart.setdefault(lang, np.zeros((len(totals), len(totals)), np.int64))
                share = shares(counts + SMOOTHING, totals)
                for i in range(len(totals)):
                    between[i] += np.abs(share - share[:, i:i + 1]).sum(axis=0)
                usual = shares(counts.sum(axis=1) + SMOOTHING, np.int64(part.column("lang_size")[0].as_py()))
                more = share - usual[:, None]
                term, column = np.nonzero((counts > 0) & (more > 0))
                digests = part.column("digest").to_numpy()[term]
                yield rows(lang, [names[lang][i] for i in column], [None] * len(term), digests, more[term, column])
        for lang, table in apart.items():
            one, other = np.nonzero(~np.eye(len(table), dtype=bool))
            yield rows(lang, [names[lang][i] for i in one], [names[lang][i] for i in other], None, table[one, other])

    return run


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS,
                      digest_bits: int = 63) -> DataFrame:
    """``lang, source, part, item, value, rank`` for the sources of ``docs`` (``text``, ``lang``, ``source``).

    A language keeps the terms that at least ``least_documents`` of its documents hold. A
    term's share of a source is its smoothed count among all kept terms, in billionths.
    Part ``pair`` has each other source of the language, with the summed difference of
    all shares; part ``term`` has the ``top_terms`` terms that the source uses most
    beyond its language's share. Ranks go by falling value, then by item.

    Nulls count as empty text, and the empty language and source are ones like any
    other. A source without terms has the smoothed shares; a language without kept terms
    has differences of 0. Repeated rows count each time, other columns are ignored, and an
    empty table gives no rows. The result has a row for each two sources of a language, so
    the sources' sizes, which tasks are sent, are few next to it.
    """
    groups = stored(docs.selectExpr("coalesce(lang, '') AS lang", "coalesce(source, '') AS source").distinct(), "sources")
    apart: dict[bytes, int] = {}
    while True:
        counts = stored(count_terms(docs, apart, digest_bits), "term-counts")
        holders = counts.where("source IS NULL")
        kept = stored(holders.groupBy("lang", "digest").agg(F.sum("n").alias("documents"))
                      .where(F.col("documents") >= least_documents).select("lang", "digest"), "kept-terms")
        texts = holders.select("lang", "digest", "term").join(kept, ["lang", "digest"], "left_semi")
        spelt = stored(texts.groupBy("digest").agg(F.min("term").alias("low"), F.max("term").alias("high")), "kept-texts")
        # Terms that share a digest are nearly always none, and few where there are any.
        mixed = spelt.where("low <> high").select("digest")
        if mixed.isEmpty():
            break
        clashing = texts.join(mixed, "digest", "left_semi").select("term").distinct().collect()
        for (term,) in clashing:
            apart.setdefault(term.encode("utf-8", "surrogatepass"), -1 - len(apart))

    found = (counts.where("source IS NOT NULL").join(kept, ["lang", "digest"], "left_semi")
             .groupBy("lang", "digest", "source").agg(F.sum("n").alias("n")))
    found = stored(found.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("found")), "term-sources")
    terms = {r.lang: r["count"] for r in kept.groupBy("lang").count().collect()}
    words = {(r.lang, r.source): r.n for r in found.selectExpr("lang", "inline(found)").groupBy("lang", "source")
             .agg(F.sum("n").alias("n")).collect()}
    sizes: dict[str, dict[str, int]] = {}
    for lang, source in groups.orderBy("lang", "source").collect():
        sizes.setdefault(lang, {})[source] = words.get((lang, source), 0) + SMOOTHING * terms.get(lang, 0)
    lang_sizes = {lang: sum(n for (of, _), n in words.items() if of == lang) + SMOOTHING * terms.get(lang, 0) for lang in sizes}
    sized = found.join(F.broadcast(docs.sparkSession.createDataFrame(list(lang_sizes.items()), "lang string, lang_size long")), "lang")
    compared = stored(sized.mapInArrow(_compare(sizes), "lang string, source string, item string, digest long, value long"),
                      "source-differences")

    group = Window.partitionBy("lang", "source")
    by_value = group.orderBy(F.desc("value"), "item")
    # Sources of a language without kept terms differ by nothing.
    others = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source <> item")
    differences = compared.select("lang", "source", "item", "value").where("item IS NOT NULL").unionByName(
        others.select("lang", "source", "item", F.lit(0).cast("long").alias("value")))
    pairs = (differences.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .withColumn("rank", F.row_number().over(by_value)).withColumn("part", F.lit("pair")))
    # Equal values may reach beyond the last rank; which of them stay depends on their texts.
    top = compared.where("item IS NULL").drop("item").withColumn("place", F.rank().over(group.orderBy(F.desc("value"))))
    top = stored(top.where(F.col("place") <= top_terms), "top-terms")
    items = spelt.selectExpr("digest", "low AS item")
    named = top.join(items, "digest").withColumn("rank", F.row_number().over(by_value))
    named = named.where(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.select(*columns).unionByName(named.select(*columns))
