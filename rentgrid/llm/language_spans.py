"""Language of texts and of the spans inside mixed-language texts.

Every word gets one score for each learned language from its letter trigrams.
The script of its letters narrows the languages that come into question. The
best labelling of the whole word sequence, where each change of language costs
``switch_penalty``, gives the spans; the language with most words is the text's.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.samples import about_rows_each
from rentgrid.llm.udfs import text_udf
from rentgrid.session import prepare_for_texts

ROWS_PER_LANGUAGE = 2000
SWITCH_PENALTY = 16.0
#: The most that one word can count against a language.
WORD_WEIGHT = 6.0
FOREIGN_SCRIPT = 12.0
UNKNOWN = "und"

# First and last code point of the letters of scripts, by Unicode block.
SCRIPTS = (
    ("latin", 0x0041, 0x024F), ("greek", 0x0370, 0x03FF), ("cyrillic", 0x0400, 0x052F),
    ("armenian", 0x0530, 0x058F), ("hebrew", 0x0590, 0x05FF), ("arabic", 0x0600, 0x077F),
    ("devanagari", 0x0900, 0x097F), ("bengali", 0x0980, 0x09FF), ("tamil", 0x0B80, 0x0BFF),
    ("thai", 0x0E00, 0x0E7F), ("georgian", 0x10A0, 0x10FF), ("hangul", 0x1100, 0x11FF),
    ("latin", 0x1E00, 0x1EFF), ("greek", 0x1F00, 0x1FFF), ("kana", 0x3040, 0x30FF),
    ("han", 0x3400, 0x9FFF), ("hangul", 0xAC00, 0xD7AF), ("han", 0x20000, 0x3FFFF),
)
SCRIPT_NAMES = tuple(dict.fromkeys(["other", *(name for name, _, _ in SCRIPTS)]))

#: Letters fall into this many classes; a-z and the accented Latin-1 letters have their own.
CLASSES = 96
OWN_CLASSES = 59

SPANS = "struct<lang: string, score: double, spans: array<struct<lang: string, first_word: int, words: int>>>"


@cache
def letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Class of every code point (0: no letter) and the number of its script."""
    points = np.arange(sys.maxunicode + 1)
    classes = (OWN_CLASSES + points % (CLASSES - OWN_CLASSES)).astype(np.uint8)
    classes[ord("a"):ord("z") + 1] = np.arange(1, 27)
    classes[0xDF:0xFF] = np.arange(27, 59)
    classes[[not chr(p).isalpha() for p in range(len(points))]] = 0
    scripts = np.zeros(len(points), np.uint8)
    for name, first, last in SCRIPTS:
        scripts[first:last + 1] = SCRIPT_NAMES.index(name)
    return classes, scripts


def text_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram number around each letter, where words start among them, and each word's script."""
    classes, scripts = letter_tables()
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    held = classes[points].astype(np.int32)
    letters = np.flatnonzero(held)
    grams = (held[letters - 1] * CLASSES + held[letters]) * CLASSES + held[letters + 1]
    starts = np.flatnonzero(held[letters - 1] == 0)
    return grams, starts, scripts[points[letters[starts]]]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    #: A row for each language and a column for each trigram number: logarithm of its frequency.
    grams: np.ndarray
    #: Whether a language is written in a script, a column for each script's number.
    scripts: np.ndarray

    def word_scores(self, grams: np.ndarray, starts: np.ndarray, scripts: np.ndarray) -> np.ndarray:
        """A column for each word: 0 for the likeliest language, less for the others."""
        scores = np.stack([np.add.reduceat(own[grams], starts) for own in self.grams])
        if self.scripts[:, np.unique(scripts)].all():
            return np.maximum(scores - scores.max(axis=0), -WORD_WEIGHT)
        used = self.scripts[:, scripts]
        known = used.any(axis=0)
        scores = np.where(used, scores, -np.inf)
        best = np.where(known, scores.max(axis=0), 0)
        scores = np.maximum(scores - best, np.where(used, -WORD_WEIGHT, -FOREIGN_SCRIPT))
        return np.where(known, scores, 0)


def learn(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``rows_per_language`` whole texts of each ``lang``.

    Rows with a null ``text`` or ``lang`` teach nothing. With no such row left the
    model has no language and every text is ``und``.
    """
    prepare_for_texts(docs.sparkSession)
    chosen = about_rows_each(docs.select("doc_id", "text", "lang").where("text IS NOT NULL"),
                             "lang", rows_per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang")):
                grams, _, scripts = text_words(text.as_py())
                own = seen.setdefault(lang.as_py(), (np.zeros(CLASSES**3, np.int64), np.zeros(256, np.int64)))
                np.add.at(own[0], grams, 1)
                np.add.at(own[1], scripts, 1)
        for lang, counts in seen.items():
            for kind, n in zip(("gram", "script"), counts):
                at = np.flatnonzero(n)
                yield pa.RecordBatch.from_pydict(
                    {"lang": [lang] * len(at), "kind": [kind] * len(at), "at": at, "n": n[at]})

    rows = (chosen.select("text", "lang").mapInArrow(count, "lang string, kind string, at long, n long")
            .groupBy("lang", "kind", "at").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(rows["lang"].unique()))
    grams = np.zeros((CLASSES**3, len(languages)))
    scripts = np.zeros((len(SCRIPT_NAMES), len(languages)))
    for table, kind in ((grams, "gram"), (scripts, "script")):
        own = rows[rows["kind"] == kind]
        table[own["at"].to_numpy(int), own["lang"].map(languages.index).to_numpy(int)] = own["n"]
    found = max(1, np.count_nonzero(grams.any(axis=1)))
    return LanguageModel(
        languages,
        np.ascontiguousarray(np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * found)).T, np.float32),
        ((scripts > 0) & (scripts >= 0.01 * scripts.sum(axis=0))).T,
    )


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Label of each column of ``scores`` so that their sum less the price of changes is largest."""
    main = int(scores.sum(axis=1).argmax())
    # What any stretch of words would gain under another label. If that is at most
    # half a change's price everywhere, no labelling with changes is better.
    if all(_largest_stretch(own - scores[main]) <= penalty / 2 for k, own in enumerate(scores) if k != main):
        return np.full(scores.shape[1], main)
    languages = range(len(scores))
    state, back = scores[:, 0].tolist(), []
    for column in scores[:, 1:].T.tolist():
        top = max(state)
        at, changed = state.index(top), top - penalty
        back.append([k if state[k] >= changed else at for k in languages])
        state = [max(state[k], changed) + column[k] for k in languages]
    path = [state.index(max(state))]
    for step in reversed(back):
        path.append(step[path[-1]])
    return np.array(path[::-1])


def _largest_stretch(gains: np.ndarray) -> float:
    """Largest sum of neighbouring values, 0 at least."""
    total = np.concatenate(([0.0], np.cumsum(gains, dtype=float)))
    return float((total - np.minimum.accumulate(total)).max())


def label_text(text: str | None, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> dict:
    """``lang``, ``score`` and ``spans`` of one text; words are numbered from 0."""
    grams, starts, scripts = text_words(text or "")
    if not len(starts) or not model.languages:
        return {"lang": UNKNOWN, "score": 0.0, "spans": []}
    scores = model.word_scores(grams, starts, scripts)
    path = best_path(scores, penalty)
    first = np.concatenate(([0], np.flatnonzero(path[1:] != path[:-1]) + 1))
    lengths = np.diff(np.append(first, len(path)))
    main = int(np.bincount(path, minlength=len(model.languages)).argmax())
    own = scores[:, path == main].sum(axis=1, dtype=float)
    odds = np.exp(np.clip(own - own[main], -700, 700)).sum()
    return {
        "lang": model.languages[main],
        "score": float(min(1.0, (path == main).mean() / odds)),
        "spans": [{"lang": model.languages[path[a]], "first_word": a, "words": n}
                  for a, n in zip(first.tolist(), lengths.tolist())],
    }


def language(text: Column, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY) -> Column:
    """``lang``, ``score`` (0 to 1) and ``spans`` of each whole text.

    ``lang`` is ``und``, with score 0 and no spans, where a text is null or has no
    letter. A text in a script that no learned language uses gets some learned
    language with a score near one over their number.
    """

    @text_udf(SPANS)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct({"lang": pa.string(), "score": pa.float64(), "spans": pa.list_(
            pa.struct({"lang": pa.string(), "first_word": pa.int32(), "words": pa.int32()}))})
        for texts in batches:
            yield pa.array([label_text(t.as_py(), model, switch_penalty) for t in texts], kind)

    return run(text)
