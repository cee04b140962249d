"""Byte-level BPE: texts to token ids with character offsets, and back.

Each match of the split pattern is encoded by itself, so a match has the same ids
wherever it stands: every task encodes a match once, with the ``tokenizers``
library, and reuses its ids. Tokens are runs of bytes and may end inside a
character; offsets and decoding work on bytes and then return to characters.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession

from rentgrid.llm.udfs import text_udf

# Split pattern of the vocabulary: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same pattern with its classes written out for texts without characters from
# U+0250 on, for which the standard library's faster module can split.
SPACES, LETTERS, NUMBERS = r"\t-\r \x85\xa0", "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾"
NARROW_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
    rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
WIDE = re.compile("[\u0250-\U0010ffff]")
#: Matches whose ids a task keeps; longer matches are rare and are not kept.
CACHED_MATCHES = 250_000
CACHED_LENGTH = 48
TEXTS_AT_ONCE = 256


@dataclass(frozen=True)
class Vocabulary:
    """Bytes of every token, in the order of their ids."""

    tokens: tuple[bytes, ...]


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a rank file: a base64 token and its id on each line, ids from 0 without gaps."""
    lines = spark.read.text(path).where("value <> ''").collect()
    ranks = sorted((int(rank), base64.b64decode(token)) for token, rank in (r.value.split() for r in lines))
    if [rank for rank, _ in ranks] != list(range(len(ranks))):
        raise ValueError(f"ids in {path} have gaps or repeat")
    return Vocabulary(tuple(token for _, token in ranks))


@cache
def byte_letters() -> tuple[str, ...]:
    """The printable character that stands for each byte inside the tokenizer.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return tuple(chr(b if b in plain else next(others)) for b in range(256))


def build_tokenizer(vocabulary: Vocabulary):
    """A BPE model with the merges that the ids imply.

    A token longer than a byte is made by its last merge: the pair of parts left
    when its bytes are merged with smaller ids only.
    """
    from tokenizers import Tokenizer
    from tokenizers.models import BPE

    letters = byte_letters()
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    spelled = ["".join(letters[b] for b in token) for token in vocabulary.tokens]
    merges = []
    for rank, token in enumerate(vocabulary.tokens):
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            low, at = min((ranks.get(parts[i] + parts[i + 1], rank), i) for i in range(len(parts) - 1))
            if low >= rank:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            merges.append(tuple("".join(letters[b] for b in part) for part in parts))
    return Tokenizer(BPE({token: rank for rank, token in enumerate(spelled)}, merges, cache_capacity=0))


class Encoder:
    """Encodes texts in one task; keeps the ids of matches as bytes of 32-bit numbers."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokenizer = build_tokenizer(vocabulary)
        self.letters = dict(enumerate(byte_letters()))
        self.known: dict[str, bytes] = {}
        self.narrow, self.wide = re.compile(NARROW_PATTERN).findall, regex.compile(PATTERN).findall

    def split(self, text: str) -> list[str]:
        return self.wide(text) if WIDE.search(text) else self.narrow(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.split(text) for text in texts]
        new = list(set().union(*split) - self.known.keys())
        spelled = [m.encode("utf-8", "replace").decode("latin-1").translate(self.letters) for m in new]
        found = self.tokenizer.encode(spelled, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, np.int32).tobytes()
        cuts = (4 * np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(new) + 1))).tolist()
        full = len(self.known) >= CACHED_MATCHES
        self.known.update((match, ids[a:b]) for match, a, b in zip(new, cuts, cuts[1:]))
        rows = [b"".join(map(self.known.__getitem__, matches)) for matches in split]
        for match in new:
            if full or len(match) > CACHED_LENGTH:
                del self.known[match]
        return rows


@cache
def task_encoder(vocabulary: Vocabulary) -> Encoder:
    """One encoder for all tasks that run in the same Python process."""
    return Encoder(vocabulary)


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids of each whole text, without special tokens; null counts as empty."""
    held = _shared(vocabulary)

    @text_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = task_encoder(held.value)
        for texts in batches:
            rows = []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                rows += encoder.encode([t or "" for t in texts.slice(at, TEXTS_AT_ONCE).to_pylist()])
            ends = np.cumsum([0, *map(len, rows)]) // 4
            ids = np.frombuffer(b"".join(rows), np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))

    return run(text)


def encode_exactly(text: Column, vocabulary: Vocabulary) -> Column:
    """``ids`` of each whole text, and whether they decode to it (``exact``); null counts as empty."""
    held = _shared(vocabulary)

    @text_udf("struct<ids: array<int>, exact: boolean>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, token = task_encoder(held.value), held.value.tokens.__getitem__
        for texts in batches:
            told = [t or "" for t in texts.to_pylist()]
            ids = [np.frombuffer(row, np.int32) for row in encoder.encode(told)]
            exact = [b"".join(map(token, own.tolist())) == t.encode("utf-8", "surrogatepass") for own, t in zip(ids, told)]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(exact, pa.bool_())], ["ids", "exact"])

    return run(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that each list of ids stands for; null counts as empty.

    Bytes are returned, not text, because a list may begin or end inside a
    character; ``decode(ids).cast("string")`` is the text of a whole document.
    """
    held = _shared(vocabulary)

    @text_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = held.value.tokens.__getitem__
        for lists in batches:
            yield pa.array([b"".join(map(token, own.as_py() or ())) for own in lists], pa.binary())

    return run(ids)


def char_offsets(ids: Column, vocabulary: Vocabulary) -> Column:
    """For each token, the number of the character in which it begins.

    A token that begins inside a character has that character's number, as has the
    token before it.
    """
    held = _shared(vocabulary)

    @text_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = held.value.tokens
        for lists in batches:
            rows = []
            for own in lists:
                parts = [tokens[i] for i in own.as_py() or ()]
                begins = np.cumsum([0, *map(len, parts)])[:-1]
                # Bytes 10xxxxxx continue a character; every other byte begins one.
                first = (np.frombuffer(b"".join(parts), np.uint8) & 0xC0) != 0x80
                rows.append((np.cumsum(first) - 1)[begins] if parts else begins)
            yield pa.array(rows, pa.list_(pa.int32()))

    return run(ids)


def _shared(vocabulary: Vocabulary):
    return SparkSession.active().sparkContext.broadcast(vocabulary)
