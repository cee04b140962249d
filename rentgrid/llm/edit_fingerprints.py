"""Document fingerprints whose likeness follows edit distance.

A text is embedded by a random walk: at each step the current character is put out
and a coin, shared by all texts for that step and character, tells whether to move
on. Two walks that an edit has put out of step so meet again soon, and edit distance
has become Hamming distance. A fingerprint holds two such embeddings at places drawn
at random, as a walk sometimes stays out of step for long, and the more alike of the
two counts; bands of such places bring all near copies together, and whole
fingerprints verify them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.linking import close_links, components
from rentgrid.llm.udfs import text_udf
from rentgrid.session import prepare_for_texts, stored

SLOTS = 128
WALKS = 2
LEAST_LIKENESS = 0.8
#: Bands of a walk: one more than the places in which near copies may differ, so one band is equal.
BANDS = SLOTS // WALKS - math.ceil(LEAST_LIKENESS * (SLOTS // WALKS)) + 1
SEED = 11
STEPS = 4096
#: Characters put out for a place: the current one and those that follow it.
CONTEXT = 4
#: Characters that one task embeds at once.
HELD_CHARS = 12_000_000


@lru_cache(maxsize=128)
def walk(number: int, block: int) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Moves and drawn places of a walk's steps ``block * STEPS`` and following.

    A slot draws step ``n``, counted from 1, with probability ``1 / n`` and keeps its
    latest draw, so at the end of any walk each of its steps is equally likely.
    """
    draw = np.random.default_rng((SEED, number, block))
    moves = draw.integers(0, 2, (STEPS, 256), np.uint8)
    moves[:, 0] = 0
    steps = block * STEPS + np.arange(1, STEPS + 1)
    drawn = draw.random((STEPS, SLOTS // WALKS)) * steps[:, None] < 1
    return moves, {int(step): np.flatnonzero(drawn[step]) + number * SLOTS // WALKS for step in np.flatnonzero(drawn.any(axis=1))}


def embed(texts: list[str]) -> np.ndarray:
    """Fingerprints of many texts, one row of ``SLOTS`` bytes each, walked side by side."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    end = np.zeros(CONTEXT, np.uint8)
    parts, starts, at = [], [], 0
    for i in order:
        points = np.frombuffer(texts[i].encode("utf-32-le", "surrogatepass"), np.uint32)
        classes = ((points * np.uint32(2654435761)) >> np.uint32(16)) % np.uint32(255) + np.uint32(1)
        parts += [classes.astype(np.uint8), end]
        starts.append(at)
        at += len(points) + len(end)
    chars = np.concatenate(parts) if parts else end
    told = chars.copy()
    for n in range(1, CONTEXT):
        told[:-n] = told[:-n] * np.uint8(167) + chars[n:] + np.uint8(n)
    prints = np.zeros((len(texts), SLOTS), np.uint8)
    for number in range(WALKS):
        _follow(number, chars, told, np.array(starts, np.int64), prints)
    back = np.empty_like(prints)
    back[order] = prints
    return back


def _follow(number: int, chars: np.ndarray, told: np.ndarray, place: np.ndarray, prints: np.ndarray) -> None:
    """Walk from all ``place`` at once, longest text first, and fill in what is drawn."""
    live, block = len(place), 0
    while live:
        moves, drawn = walk(number, block)
        for step in range(STEPS):
            here = place[:live]
            char = chars.take(here)
            if step in drawn:
                going = np.flatnonzero(char)
                prints[np.ix_(going, drawn[step])] = told[here[going], None]
            here += moves[step].take(char)
            if step % 64 == 63:
                going = np.flatnonzero(chars.take(here))
                live = int(going[-1]) + 1 if len(going) else 0
                if not live:
                    break
        block += 1


def likeness(many: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Share of equal places in the walk that has more of them, for each row."""
    return (many == other).reshape(*many.shape[:-1], WALKS, -1).mean(axis=-1).max(axis=-1)


def fingerprint(text: Column) -> Column:
    """Fingerprint of each whole text as ``2 * SLOTS`` hexadecimal digits.

    Equal texts have equal fingerprints; null counts as empty, whose fingerprint is 0.
    """

    @text_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [row.tobytes().hex() for held in in_parts((t.as_py() or "" for t in texts), len)
                    for row in embed(held)]
            yield pa.array(rows, pa.string())

    return run(text)


def in_parts(items: Iterable, size) -> Iterator[list]:
    """Lists of neighbouring items of ``HELD_CHARS`` at most, or of one larger item."""
    held, total = [], 0
    for item in items:
        if held and total + size(item) > HELD_CHARS:
            yield held
            held, total = [], 0
        held.append(item)
        total += size(item)
    if held:
        yield held


def _alike(many: np.ndarray, one: np.ndarray) -> np.ndarray:
    return likeness(many, one) >= LEAST_LIKENESS


def band_keys() -> str:
    """SQL for the keys of a ``fingerprint``, one for each band of each walk."""
    places = SLOTS // WALKS
    edges = [first + round(n * places / BANDS) for first in range(0, SLOTS, places) for n in range(BANDS)] + [SLOTS]
    return "array({})".format(", ".join(
        f"xxhash64({n}, substr(fingerprint, {a + 1}, {b - a}))" for n, (a, b) in enumerate(zip(edges, edges[1:]))))


def near_copies(prints: DataFrame) -> DataFrame:
    """``fingerprint, group_id`` for each fingerprint in ``prints``.

    ``prints`` has ``doc_id`` and ``fingerprint``, its bytes. Fingerprints that agree in a whole
    band are compared; at a likeness of ``LEAST_LIKENESS`` they are linked. A group's
    id is the smallest ``doc_id`` that its links reach.
    """
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "edit-nodes")
    known = nodes.where("node IS NOT NULL")
    keyed = known.selectExpr("node", f"explode({band_keys()}) AS key")
    links = components(close_links(keyed, known.selectExpr("node", "fingerprint AS code"), _alike))
    return nodes.join(links, "node", "left").selectExpr("fingerprint", "coalesce(component, node) AS group_id")


REPORT = ("doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
          "near_edited double, near_next double")
ENDS = ", part int, tail boolean, text string"


def _compare(rows: list[tuple[int, str]]) -> Iterator[dict]:
    """Report rows for all but the last of neighbouring (doc_id, text)."""
    texts = [text for _, text in rows]
    edited = [a[:len(a) - len(a) // 3] + b[:len(a) // 3] for a, b in zip(texts, texts[1:])]
    prints = embed(texts + edited)
    own, other = prints[:len(texts)], prints[len(texts):]
    for n, new in enumerate(edited):
        yield {
            "doc_id": rows[n][0], "n_chars": len(texts[n]),
            "edited_sha256": hashlib.sha256(new.encode("utf-8", "replace")).digest(),
            "fingerprint": own[n].tobytes(), "edited_fingerprint": other[n].tobytes(),
            "near_edited": float(likeness(own[n], other[n])), "near_next": float(likeness(own[n], own[n + 1])),
        }


def edit_report(docs: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited copy from another text, for each document.

    A document's edited copy has its last third replaced by the beginning of the next
    document in descending ``doc_id``; after the last comes the first. ``near_edited``
    and ``near_next`` are the likeness of its fingerprint to those of the copy and of
    the next document, ``group_id`` the group of near copies that it belongs to.

    Null texts count as empty. Rows of one ``doc_id`` follow each other in the order of
    their texts; a single row is its own next. An empty table returns no rows.
    """
    prepare_for_texts(docs.sparkSession)
    order = (F.desc("doc_id"), F.asc("text"))
    kind = pa.schema([
        ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.binary()), ("fingerprint", pa.binary()),
        ("edited_fingerprint", pa.binary()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
        ("part", pa.int32()), ("tail", pa.bool_()), ("text", pa.string())])

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str]]:
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                yield doc_id.as_py(), text.as_py() or ""

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compares neighbours in a range; its first and last document are left for their neighbours."""
        part, last = TaskContext.get().partitionId(), None
        for held in in_parts(rows_of(batches), lambda row: 2 * len(row[1])):
            ends = [] if last else [{"doc_id": held[0][0], "text": held[0][1], "part": part, "tail": False}]
            held = [last, *held] if last else held
            last = held[-1]
            yield pa.RecordBatch.from_pylist([*ends, *_compare(held)], kind)
        if last:
            yield pa.RecordBatch.from_pylist([{"doc_id": last[0], "text": last[1], "part": part, "tail": True}], kind)

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compares each range's last document with the next range's first."""
        first = last = None
        for n, row in enumerate(rows_of(batches)):
            if n == 0:
                first = row
            elif n % 2:
                last = row
            else:
                yield pa.RecordBatch.from_pylist(list(_compare([last, row])), kind)
        if last:
            yield pa.RecordBatch.from_pylist(list(_compare([last, first])), kind)

    ranged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(F.desc("doc_id"))
    found = stored(ranged.sortWithinPartitions(*order).mapInArrow(inside, REPORT + ENDS), "edit-report")
    # Two rows for each range, whatever the number of documents.
    ends = found.where("part IS NOT NULL").repartition(1).sortWithinPartitions("part", "tail")
    columns = [c.split()[0] for c in REPORT.split(", ")]
    rows = found.where("part IS NULL").select(columns).unionAll(
        ends.select("doc_id", "text").mapInArrow(between, REPORT + ENDS).select(columns))
    return rows.join(near_copies(rows), "fingerprint").select(
        *(F.lower(F.hex(c)).alias(c) if c.endswith(("fingerprint", "sha256")) else c for c in columns), "group_id")
