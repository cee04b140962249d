"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is cut into blocks. Two fingerprints that differ in at most
``max_bits`` bits agree in at least ``blocks - max_bits`` whole blocks, so they
share a key made of that many blocks; rows that share a key are then checked by
their true bit distance. Equal fingerprints are first merged into one node.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.linking import close_links, components
from rentgrid.llm.udfs import text_udf
from rentgrid.session import prepare_for_texts, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
BLOCKS = 6
HASH_SEED = 42

# Lower case for A-Z only; every other byte, UTF-8 sequences included, stays.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Words end at space, tab, line feed, vertical tab, form feed and carriage
# return: the six bytes at which bytes.split() splits.


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits: each is set when it is set in over half of the shingles' hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]
    first = np.concatenate(([0], ends[: len(last) - 1] + 1))
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(first.tolist(), last.tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of each text as a signed long; a null or wordless text has 0."""

    @text_udf("long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.array(found.view(np.int64))

    return run(text)


def block_keys(max_bits: int, blocks: int = BLOCKS) -> str:
    """SQL for the keys of a fingerprint ``fp``: its number, then the kept blocks' bits."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    keys = []
    for n, kept in enumerate(combinations(range(blocks), blocks - max_bits)):
        mask = sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in kept)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(f"xxhash64({n}, fp & {signed}L)" if signed != -(1 << 63) else f"xxhash64({n}, fp & bigint('{signed}'))")
    return f"array({', '.join(keys)})"


def _within(max_bits: int):
    def close(many: np.ndarray, one: np.ndarray) -> np.ndarray:
        return np.bitwise_count(many.view(np.uint64)[:, 0] ^ one.view(np.uint64)[0]) <= max_bits

    return close


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    blocks: int = BLOCKS) -> DataFrame:
    """``doc_id, fp, component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits, the row's own included. Null, empty and wordless
    texts share fingerprint 0 and are linked like any other. Rows without a
    ``doc_id`` keep their fingerprint, take part in no group unless their
    fingerprint has other rows, and get that group's id. Repeated rows return
    repeated; other columns are ignored; an empty table returns no rows.
    """
    prepare_for_texts(docs.sparkSession)
    prints = stored(docs.select("doc_id", fingerprint(docs["text"], shingle_words).alias("fp")), "simhash")
    return linked(prints, max_bits, blocks).select("doc_id", "fp", "component_id")


def linked(prints: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """The stored rows ``prints`` (``doc_id``, ``fp`` and others) with the ``component_id`` of each."""
    if not max_bits < blocks <= 64:
        raise ValueError("blocks must exceed max_bits")
    nodes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "simhash-nodes")
    known = nodes.where("node IS NOT NULL")
    keyed = known.selectExpr("node", f"explode({block_keys(max_bits, blocks)}) AS key")
    codes = known.selectExpr("node", "unhex(lpad(hex(fp), 16, '0')) AS code")
    groups = components(close_links(keyed, codes, _within(max_bits)))
    classes = stored(
        nodes.join(groups, "node", "left").selectExpr("fp", "coalesce(component, node) AS component_id"),
        "simhash-groups",
    )
    return prints.join(classes, "fp")


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` that stand for their near-duplicate group: one row of each.

    The smallest ``doc_id`` of a group stays with all its columns; where several texts
    have that id, one of them, and of equal rows one. Rows without a ``doc_id`` stay only
    where no row of their group has one.
    """
    prepare_for_texts(docs.sparkSession)
    told_by = ["doc_id", "text_id"]
    prints = stored(docs.select("doc_id", F.xxhash64("text").alias("text_id"),
                                fingerprint(docs["text"], shingle_words).alias("fp")), "simhash")
    # Without any id in it, a group is a fingerprint.
    found = stored(linked(prints, max_bits).selectExpr(
        *told_by, "component_id", "if(component_id IS NULL, fp, 0) AS other_id"), "simhash-rows")
    first = found.groupBy("component_id", "other_id").agg(F.expr(
        "min_by(struct(doc_id, text_id), struct(doc_id IS NULL, doc_id, text_id)) AS first"))
    keys = (found.alias("r").join(first.alias("g"), F.expr("r.component_id <=> g.component_id AND r.other_id = g.other_id"))
            .selectExpr("r.doc_id", "r.text_id", "r.doc_id <=> first.doc_id AND r.text_id = first.text_id AS stays"))
    keys = stored(keys.groupBy(*told_by).agg(F.first("stays").alias("stays"), F.count("*").alias("rows"))
                  .where("NOT stays OR rows > 1"), "simhash-copies")
    same = F.expr("d.doc_id <=> k.doc_id AND xxhash64(d.text) = k.text_id")
    # Keys are hashed, so that whole texts need no sorting.
    rest = docs.alias("d").join(keys.alias("k").hint("shuffle_hash"), same, "left_anti")
    repeated = keys.where("stays")
    if repeated.isEmpty():
        return rest
    return rest.unionAll(docs.alias("d").join(repeated.alias("k").hint("shuffle_hash"), same, "left_semi").dropDuplicates(["doc_id", "text"]))
