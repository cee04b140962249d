"""Periodic runs of words: passages that repeat themselves end to end.

A run is a longest stretch of words in which words ``period`` apart are equal. The
search goes through block sizes 1, 2, 4 and so on. A run of four periods or more holds
a whole block whose size is at most its period and over half of it, and that block comes
again one period later. So each block is compared with the text after it by a
convolution of squared differences: where the sum is zero, the block occurs, and that
distance is tried as a period. Sums are whole numbers modulo a prime, by a
number-theoretic transform, so no occurrence is missed; extending a stretch compares
the words themselves, so none is made up.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from rentgrid.llm.udfs import text_udf

LEAST_WORDS = 6
LEAST_PERIODS = 4

# A prime of the form k * 2**30 + 1 whose squares fit 64 bits, and a generator of its units.
PRIME = 3 * 2**30 + 1
GENERATOR = 5
#: Numbers that one batch of transforms holds at once.
HELD_NUMBERS = 1 << 20


@lru_cache(64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first ``size / 2`` powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, PRIME - 2, PRIME) if inverse else root
    powers = np.ones(max(1, size // 2), np.uint64)
    done = 1
    while done < len(powers):
        powers[done:2 * done] = powers[:done] * np.uint64(pow(root, done, PRIME)) % np.uint64(PRIME)
        done *= 2
    return powers


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row; the row length is a power of two.

    Each step halves the number of separate parts and doubles their length, and
    leaves results in natural order.
    """
    n, size = rows.shape
    prime = np.uint64(PRIME)
    parts = rows.reshape(n, size, 1)
    while parts.shape[1] > 1:
        half = parts.shape[1] // 2
        length = 2 * parts.shape[2]
        even, odd = parts[:, :half], parts[:, half:] * _roots(length, inverse) % prime
        parts = np.concatenate(((even + odd) % prime, (even + (prime - odd)) % prime), axis=2)
    out = parts.reshape(n, size)
    return out * np.uint64(pow(size, PRIME - 2, PRIME)) % prime if inverse else out


def block_matches(words: np.ndarray, starts: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Each start and each distance from ``block`` to ``2 * block - 1`` at which its block occurs again.

    ``words`` are whole numbers below the prime. Blocks that would go past the end match nowhere.
    """
    prime = np.uint64(PRIME)
    padded = np.concatenate((words, np.zeros(3 * block, words.dtype))).astype(np.uint64)
    squares = np.concatenate(([0], np.cumsum(padded * padded % prime, dtype=np.uint64)))
    found = []
    rows_each = max(1, HELD_NUMBERS // (2 * block))
    for at in range(0, len(starts), rows_each):
        own = starts[at:at + rows_each]
        ahead = padded[own[:, None] + np.arange(block, 3 * block)]
        # Reversed and kept to the first half, a block's product with the text is a sum over the block.
        turned = np.zeros_like(ahead)
        turned[:, -np.arange(block)] = padded[own[:, None] + np.arange(block)]
        products = transform(transform(ahead) * transform(turned) % prime, True)[:, :block]
        there = own[:, None] + np.arange(block, 2 * block)
        sums = (squares[own + block] - squares[own])[:, None] + squares[there + block] - squares[there]
        row, distance = np.nonzero((sums % prime == 2 * products % prime) & (there + block <= len(words)))
        found.append((own[row], distance + block))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([s for s, _ in found]), np.concatenate([d for _, d in found])


def _equal_words(words: np.ndarray, at: int, distance: int, step: int) -> int:
    """How many words from ``at`` on (back, if ``step`` is -1) equal those ``distance`` later."""
    done, size = 0, 32
    most = at + 1 if step < 0 else len(words) - distance - at
    while done < most:
        size = min(2 * size, most - done)
        low = at - done - size + 1 if step < 0 else at + done
        unlike = np.flatnonzero((words[low:low + size] != words[low + distance:low + distance + size])[::step])
        if len(unlike):
            return done + int(unlike[0])
        done += size
    return done


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of four periods and ``least_words`` or more, sorted by start, then period.

    ``words`` has a whole number for each word, equal for equal words.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    # Distance to the next place of the same word, for whole blocks: the largest in the block.
    spread = np.full(n, n, np.int64)
    spread[order[again]] = order[again + 1] - order[again]
    runs: list[tuple[int, int, int]] = []
    block = 1
    while LEAST_PERIODS * block <= n:
        # In a run, every word of the block comes again within a period, which is under two blocks.
        starts = np.flatnonzero(spread < 2 * block) * block
        starts = starts[starts + 2 * block <= n]
        if len(starts):
            runs += _runs_of_block(words, starts, block, runs)
        spread = np.maximum(spread[0:len(spread) // 2 * 2:2], spread[1::2])
        block *= 2
    return sorted(r for r in runs if r[1] >= least_words)


def _ends(runs: list[tuple[int, int, int]], n: int, longest_period: int, covered: int) -> np.ndarray:
    """For each place, the end of the run that holds the next ``covered`` words, or 0.

    With at least two periods in that many words, there is one such run at most.
    """
    ends = np.zeros(n, np.int64)
    for start, length, period in runs:
        if period <= longest_period and length >= covered:
            ends[start:start + length - covered + 1] = start + length
    return ends


def _runs_of_block(words: np.ndarray, starts: np.ndarray, block: int,
                   shorter: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Runs whose period is from ``block`` to ``2 * block - 1``; ``shorter`` are all with shorter periods."""
    at, distance = block_matches(words, starts, block)
    if not len(at):
        return []
    if shorter:
        # What lies in a run of a shorter period has no other one.
        inside = _ends(shorter, len(words), block - 1, 2 * block)[at] >= at + distance + block
        # A block that itself repeats occurs at many distances. Its run of repeats comes again
        # one period later and ends there alike, which leaves one distance.
        ends = _ends(shorter, len(words), block // LEAST_PERIODS, block)
        astray = (ends[at] > 0) & (ends[at + distance] - ends[at] != distance)
        at, distance = at[~inside & ~astray], distance[~inside & ~astray]
    found = []
    reached: dict[int, int] = defaultdict(int)
    for start, period in zip(at.tolist(), distance.tolist()):
        if start < reached[period]:
            continue
        right = _equal_words(words, start, period, 1)
        left = _equal_words(words, start - 1, period, -1)
        reached[period] = start + right
        if right and left + right + period >= LEAST_PERIODS * period:
            found.append((start - left, left + right + period, period))
    return found


def read_runs(text: str | None, least_words: int = LEAST_WORDS) -> tuple[int, list[tuple[int, int, int]], str]:
    """Number of words, runs, and the words that stay when each run keeps its first period, one space apart."""
    told = (text or "").encode("utf-8", "surrogatepass").split()
    numbers: dict[bytes, int] = defaultdict(count(1).__next__)
    words = np.fromiter(map(numbers.__getitem__, told), np.int64, len(told))
    runs = find_runs(words, least_words)
    if runs:
        change = np.zeros(len(told) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        told = [told[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return len(words), runs, b" ".join(told).decode("utf-8", "surrogatepass")


def periodic_runs(text: Column, least_words: int = LEAST_WORDS) -> Column:
    """``n_words``, ``runs`` (``start, length, period`` in words, from 0) and ``collapsed`` of each whole text.

    Words stand between spaces, tabs and line ends. ``collapsed`` has each run's first
    period only, and one space between words. Null, empty and wordless texts have no
    words and no runs, and an empty ``collapsed``.
    """

    @text_udf("struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def run(texts: pa.Array) -> pa.Array:
        rows = [read_runs(t.as_py(), least_words) for t in texts]
        run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        runs = [[dict(zip(("start", "length", "period"), r)) for r in found] for _, found, _ in rows]
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _, _ in rows], pa.int64()), pa.array(runs, pa.list_(run_type)),
             pa.array([kept for _, _, kept in rows], pa.string())], ["n_words", "runs", "collapsed"])

    return run(text)
