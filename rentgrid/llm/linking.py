"""Link rows whose codes are close, and find the groups that the links make.

Rows that may be close share a key. A key can hold a large part of all rows, so
its rows are never paired one with another: a crowded key is split into chunks,
every pair of chunks is one bounded piece of work, and each piece returns a
spanning forest of its links, which joins the same rows as all links together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.session import prepare_for_texts, stored

CHUNK_ROWS = 16384

Close = Callable[[np.ndarray, np.ndarray], np.ndarray]


def spanning_links(codes: np.ndarray, close: Close) -> list[tuple[int, np.ndarray]]:
    """Links (row, rows) that connect exactly the rows connected by close codes.

    ``close(many, one)`` tells which of many codes are close to one. A row that
    has been reached is not compared with again, so dense groups take about one
    comparison a row.
    """
    rest = np.arange(1, len(codes))
    frontier, links = [0], []
    while len(rest):
        if not frontier:
            frontier, rest = [rest[0]], rest[1:]
            continue
        row = frontier.pop()
        near = close(codes[rest], codes[row])
        if near.any():
            links.append((row, rest[near]))
            frontier.extend(rest[near])
            rest = rest[~near]
    return links


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Node ids and codes of each run of equal (key, piece) in sorted batches."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("key").to_numpy(zero_copy_only=False)
        piece = batch.column("piece").to_numpy(zero_copy_only=False)
        node = batch.column("node").to_numpy(zero_copy_only=False)
        code = batch.column("code")
        width = len(code[0].as_py())
        codes = np.frombuffer(b"".join(code.to_pylist()), np.uint8).reshape(-1, width)
        cuts = np.flatnonzero((key[1:] != key[:-1]) | (piece[1:] != piece[:-1])) + 1
        starts = [0, *cuts.tolist(), batch.num_rows]
        for a, b in zip(starts, starts[1:]):
            if last is not None and last != (key[a], piece[a]):
                yield np.concatenate([n for n, _ in held]), np.concatenate([c for _, c in held])
                held = []
            last = (key[a], piece[a])
            held.append((node[a:b], codes[a:b]))
    if held:
        yield np.concatenate([n for n, _ in held]), np.concatenate([c for _, c in held])


def close_links(keyed: DataFrame, codes: DataFrame, close: Close, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Links ``a, b`` between nodes that share a key and have close codes.

    ``keyed`` has ``key`` and ``node`` (long); ``codes`` has one row for each
    ``node`` with its ``code`` (binary, all of one length). Not every close pair
    is returned, but every close pair is connected through returned links.
    """
    prepare_for_texts(keyed.sparkSession)
    shared = stored(
        keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
        .selectExpr("key", f"cast(ceil(n / {int(chunk_rows)}) as int) AS chunks"),
        "shared-keys",
    )
    pieces = (
        keyed.join(shared, "key")
        .selectExpr("key", "node", "chunks", "cast(pmod(xxhash64(node), chunks) as int) AS own")
        .selectExpr("key", "node", "explode(sequence(0, chunks - 1)) AS other", "own", "chunks")
        .selectExpr("key", "node", "least(own, other) * chunks + greatest(own, other) AS piece")
        .join(codes, "node")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, held = [], [], 0
        for nodes, own in _runs(batches):
            for row, others in spanning_links(own, close):
                a.append(np.full(len(others), nodes[row]))
                b.append(nodes[others])
                held += len(others)
            if held > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)], ["a", "b"])
                a, b, held = [], [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)], ["a", "b"])

    return (
        pieces.repartition("key", "piece").sortWithinPartitions("key", "piece", "node")
        .mapInArrow(link, "a long, b long")
    )


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node: the smallest node it reaches.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest neighbour, then its smaller ones are. The number of
    links never grows, and it takes about as many rounds as the logarithm of the
    longest chain. Each round is stored in the shared folder.
    """
    now = stored(
        links.where("a <> b").selectExpr("greatest(a, b) AS u", "least(a, b) AS v").distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.expr("xxhash64(u, v) % 1000000007"))).first()
        if state == before or not state[0]:
            return now.selectExpr("u AS node", "v AS component").union(
                now.selectExpr("v AS node", "v AS component").distinct())
        before = state
        both = now.union(now.selectExpr("v AS u", "u AS v"))
        low = stored(both.groupBy("u").agg(F.min("v").alias("w")).selectExpr("u", "least(u, w) AS w"), "lowest")
        large = both.join(low, "u").where("v > u").selectExpr("v AS u", "w AS v").distinct()
        large = stored(large, "links")
        low = stored(large.groupBy("u").agg(F.min("v").alias("w")), "lowest")
        small = large.join(low, "u").where("v <> w").selectExpr("v AS u", "w AS v")
        now = stored(small.union(low.selectExpr("u", "w AS v")).distinct(), "links")
