"""Exact top-k inner products over a bit-sliced index.

The index keeps integer vectors by bit: for each component and each binary place, one
bitmap tells which vectors of a block have that bit. A query's scores for a whole
block are then summed with bitmap logic alone, which gives one bitmap for each binary
place of the scores. Top rows are picked from the highest place downward; rows that
tie at the last place are told apart by their ids.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.session import prepare_for_texts, stored

SCALE = 256
#: Bits of the largest integer component; sums of such products still fit 38 digits.
LARGEST_BITS = 56
#: Components that a block of the index holds at most, and queries that one task answers at once.
BLOCK_VALUES = 4_194_304
QUERIES_AT_ONCE = 256

INDEX = "block int, size int, rows int, ids binary, lowest binary, places int, slices binary"


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, size, vector`` with components ``floor(scale * x)``.

    Vectors that are null or empty, or that hold a null or a component that is not finite, are
    left out. So are those with an integer component of over 56 bits, whose products no
    number type of Spark holds.
    """
    return (
        vectors.selectExpr("cast(vec_id as long) AS vec_id", "cast(embedding as array<double>) AS x")
        .where("vec_id IS NOT NULL AND size(x) > 0")
        .where(f"forall(x, v -> v IS NOT NULL AND NOT isnan(v) AND abs(v) < {2**LARGEST_BITS / scale})")
        .selectExpr("vec_id", "size(x) AS size", f"transform(x, v -> cast(floor({scale} * v) as long)) AS vector")
    )


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy() for c in column.chunks]).reshape(-1, size)


def _dot(a: np.ndarray, b: np.ndarray) -> int:
    """Exact inner product, with whole numbers of any size where 63 bits may not do."""
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * len(a)
    return int(a @ b) if largest < 2**63 else sum(x * y for x, y in zip(a.tolist(), b.tolist()))


def _bitmaps(bits: np.ndarray) -> np.ndarray:
    """Bitmaps, along the last axis, of 64-bit words."""
    pad = -bits.shape[-1] % 64
    held = np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, pad)])
    return np.ascontiguousarray(np.packbits(held, axis=-1, bitorder="little")).view(np.uint64)


def build_index(vectors: DataFrame) -> DataFrame:
    """One row for each block of vectors of one size, with the bitmaps of their components."""
    prepare_for_texts(vectors.sparkSession)
    values = vectors.agg(F.sum(F.col("size").cast("long"))).first()[0] or 0
    blocks = -(-values // BLOCK_VALUES) or 1

    def build(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        block, size = (k.as_py() for k in key)
        rows = rows.sort_by("vec_id")
        x = _matrix(rows.column("vector"), size)
        lowest = x.min(axis=0)
        above = (x - lowest).T
        places = max(1, int(above.max()).bit_length())
        slices = np.stack([_bitmaps((above >> p & 1).astype(np.uint8)) for p in range(places)], axis=1)
        return pa.Table.from_pylist([{
            "block": block, "size": size, "rows": len(x), "ids": rows.column("vec_id").to_numpy().tobytes(),
            "lowest": lowest.tobytes(), "places": places, "slices": slices.tobytes(),
        }], pa.schema([("block", pa.int32()), ("size", pa.int32()), ("rows", pa.int32()), ("ids", pa.binary()),
                       ("lowest", pa.binary()), ("places", pa.int32()), ("slices", pa.binary())]))

    return (vectors.withColumn("block", F.expr(f"cast(pmod(xxhash64(vec_id), {blocks}) as int)"))
            .groupBy("block", "size").applyInArrow(build, INDEX))


def add_bitmaps(columns: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Sum, for every row, of all bitmaps' bits times two to the power of their place.

    ``columns`` has arrays of bitmaps for each place. Three bitmaps of one place become
    their sum in that place and their carry in the next, until one is left.
    """
    total, place = [], 0
    while columns:
        held = columns.pop(place, None)
        if held:
            maps = np.concatenate(held)
            while len(maps) > 1:
                third = max(1, len(maps) // 3)
                if len(maps) == 2:
                    carry, maps = (maps[0] & maps[1])[None], (maps[0] ^ maps[1])[None]
                else:
                    a, b, c = maps[:third], maps[third:2 * third], maps[2 * third:3 * third]
                    odd = a ^ b
                    carry = a & b | odd & c
                    maps = np.concatenate([odd ^ c, maps[3 * third:]])
                columns.setdefault(place + 1, []).append(carry)
            total.append(maps[0])
        else:
            total.append(None)
        place += 1
    blank = next((np.zeros_like(t) for t in total if t is not None), None)
    return [blank if t is None else t for t in total]


def top_rows(scores: list[np.ndarray], among: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the ``k`` rows of ``among`` with the highest sums, ties to smaller numbers."""
    sure, open_ = np.zeros_like(among), among
    for bits in reversed(scores):
        higher = sure | open_ & bits
        found = int(np.bitwise_count(higher).sum())
        if found > k:
            open_ = open_ & bits
        else:
            sure, open_ = higher, open_ & ~bits
            if found == k:
                open_ = np.zeros_like(among)
                break
    numbers = [np.flatnonzero(np.unpackbits(m.view(np.uint8), bitorder="little")) for m in (sure, open_)]
    return np.concatenate([numbers[0], numbers[1][:k - len(numbers[0])]])


class _Block:
    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.lowest = np.frombuffer(row["lowest"], np.int64)
        self.slices = np.frombuffer(row["slices"], np.uint64).reshape(row["size"], row["places"], -1)
        self.all = _bitmaps(np.ones(row["rows"], np.uint8))

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, list[Decimal]]:
        """Ids and scores of the best ``k`` vectors other than ``own``.

        A negative weight is made positive by counting down from the highest value that
        a component's places can hold, which inverts its bitmaps.
        """
        places = self.slices.shape[1]
        base = _dot(query, self.lowest) + sum(min(0, int(q)) for q in query) * ((1 << places) - 1)
        weights = np.abs(query)
        maps = np.where((query < 0)[:, None, None], ~self.slices, self.slices)
        columns: dict[int, list[np.ndarray]] = {}
        for bit in range(int(weights.max(initial=0)).bit_length()):
            chosen = maps[(weights >> bit & 1).astype(bool)]
            for place in range(places if len(chosen) else 0):
                columns.setdefault(bit + place, []).append(chosen[:, place])
        scores = add_bitmaps(columns)
        among = self.all.copy()
        for n in range(np.searchsorted(self.ids, own), np.searchsorted(self.ids, own, "right")):
            among[n // 64] &= ~(np.uint64(1) << np.uint64(n % 64))
        rows = top_rows(scores, among, k)
        words, shift = rows // 64, (rows % 64).astype(np.uint64)
        sums = [base] * len(rows)
        for place, bits in enumerate(scores):
            for n in np.flatnonzero(bits[words] >> shift & np.uint64(1)):
                sums[n] += 1 << place
        return self.ids[rows], [Decimal(s) for s in sums]


def top_k(index: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` highest inner products.

    ``queries`` has ``vec_id``, ``size`` and ``vector`` as from ``integer_vectors``. Only
    vectors of the query's size are compared, and none with the query's own id. Ties go
    to the smaller ``vec_id``; with fewer candidates than ``k``, all are returned. A score
    that a long can't hold is null, but ranked by its true value.
    """
    index = stored(index, "bit-slices")
    groups = -(-queries.count() // QUERIES_AT_ONCE) or 1
    blocks = index.selectExpr("block AS asked_block", "size AS asked_size").distinct()
    asked = (queries.withColumn("asked_part", F.expr(f"cast(pmod(xxhash64(vec_id, 1), {groups}) as int)"))
             .join(blocks, F.expr("size = asked_size")).drop("size"))
    held = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    kind = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.decimal128(38))])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        for row in left.to_pylist() if right.num_rows else ():
            block = _Block(row)
            for own, query in zip(right.column("vec_id").to_pylist(), _matrix(right.column("vector"), row["size"])):
                ids, scores = block.search(query, own, k)
                found.append(pa.Table.from_arrays([pa.array(np.full(len(ids), own)), pa.array(ids), pa.array(scores, kind.field("score").type)],
                                                  schema=kind))
        return pa.concat_tables(found) if found else kind.empty_table()

    best = held.groupBy("size", "block", "part").cogroup(
        asked.groupBy("asked_size", "asked_block", "asked_part")
    ).applyInArrow(search, "query_id long, vec_id long, score decimal(38, 0)")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (best.select("query_id", rank.alias("rank"), "vec_id", F.expr("try_cast(score AS long)").alias("score"))
            .where(F.col("rank") <= k))
