"""Find licenses in texts by templates with optional and replaceable regions.

Every template is compiled into an automaton over words. It accepts a stretch of a
text whose mandatory words are all there, in order and with nothing else between
them than the template allows. The automaton starts only at words where the first
mandatory words of a template stand, which a plain search finds quickly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column

from rentgrid.llm.license_templates import TEMPLATES
from rentgrid.llm.udfs import text_udf

#: Wordings that are counted wherever their words stand in a row.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Letters a-z, digits and every byte of other characters make words; A-Z is lowered.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

# Typographic quotes, dashes, dots and spaces, which printed licenses have between their words.
TYPOGRAPHY = re.compile("[\u00a0\u00ab\u00bb\u2000-\u206f\u3000]+")

RESULT = ("struct<n_words: long, n_base: long, first_word: long, last_word: long, base_labels: string, "
          "labels: string, score: double>")


@dataclass(frozen=True)
class Automaton:
    """States are places between a template's items; ``skips`` are free moves onward."""

    label: str
    words: tuple[bytes | None, ...]
    skips: tuple[tuple[int, ...], ...]
    opening: bytes

    def accept(self, words: list[bytes], start: int) -> int:
        """How many words from ``start`` on are accepted at least; 0 if none are."""
        states = self.spread({0})
        for n, word in enumerate(words[start:start + len(self.words)]):
            if len(self.words) in states:
                return n
            states = self.spread({s + 1 for s in states if self.words[s] is None or self.words[s] == word})
            if not states:
                return 0
        return min(len(words) - start, len(self.words)) if len(self.words) in states else 0

    def spread(self, states: set[int]) -> set[int]:
        """The states with all that are reached from them by free moves."""
        found, open_ = set(states), list(states)
        while open_:
            for to in self.skips[open_.pop()]:
                if to not in found:
                    found.add(to)
                    open_.append(to)
        return found


def compile_template(label: str, template: str) -> Automaton:
    """Compile markup: ``<<optional>> ... <<end>>`` (may be nested) and ``<<any N>>``."""
    words: list[bytes | None] = []
    skips: dict[int, set[int]] = {}
    begun: list[int] = []
    for item in re.findall(r"<<[^>]*>>|[^\s<>]+", template):
        if item == "<<optional>>":
            begun.append(len(words))
        elif item == "<<end>>":
            skips.setdefault(begun.pop(), set()).add(len(words))
        elif item.startswith("<<any "):
            for _ in range(int(item[6:-2])):
                skips.setdefault(len(words), set()).add(len(words) + 1)
                words.append(None)
        else:
            words.append(item.encode().translate(WORD_BYTES))
    if begun:
        raise ValueError(f"optional region without end in a template of {label}")
    # Leading optional words don't help to find a template; it starts behind them.
    lead = max(skips.get(0, {0}))
    rest = words[lead:]
    opening = []
    for n, word in enumerate(rest):
        if word is None or skips.get(lead + n):
            break
        opening.append(word)
    if not opening:
        raise ValueError(f"a template of {label} has no mandatory word at its start")
    return Automaton(
        label, tuple(rest), tuple(tuple(to - lead for to in sorted(skips.get(lead + n, ()))) for n in range(len(rest) + 1)),
        b" " + b" ".join(opening) + b" ")


def places(joined: bytes, phrase: bytes) -> Iterator[int]:
    """Numbers of the words at which ``phrase`` begins; both have a space at each end."""
    at, word, counted = joined.find(phrase), 0, 0
    while at >= 0:
        word += joined.count(b" ", counted, at)
        counted = at
        yield word
        at = joined.find(phrase, at + 1)


def split_words(text: str) -> tuple[list[bytes], bytes]:
    """The words of a text, and all of them with a space around each."""
    words = text.encode("utf-8", "replace").translate(WORD_BYTES).split()
    return words, b" " + b" ".join(words) + b" "


def scan_text(text: str | None, phrases: Mapping[bytes, str], automata: list[Automaton]) -> dict:
    text = text or ""
    words, joined = split_words(text)
    n_words = len(words)
    found: list[tuple[int, str]] = [(n, label) for phrase, label in phrases.items() for n in places(joined, phrase)]
    base = {label for _, label in found}
    labels, longest = set(base), 4 * bool(base)
    if TYPOGRAPHY.search(text):
        words, joined = split_words(TYPOGRAPHY.sub(" ", text))
    for automaton in automata:
        for start in places(joined, automaton.opening):
            if accepted := automaton.accept(words, start):
                labels.add(automaton.label)
                longest = max(longest, accepted)
    return {
        "n_words": n_words, "n_base": len(found),
        "first_word": min(found)[0] if found else None, "last_word": max(found)[0] if found else None,
        "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)),
        "score": 1 - 1 / (1 + longest),
    }


def licenses(text: Column, phrases: Mapping[str, str] | None = None,
             templates: Mapping[str, tuple[str, ...]] | None = None) -> Column:
    """Licenses that each whole text carries.

    Returns a struct: ``n_words``; ``n_base``, ``first_word`` and ``last_word``, the number
    of places where a phrase stands and the first and last of them, in words from 0;
    ``base_labels`` of those phrases; ``labels`` with those of accepted templates added,
    both distinct, sorted and joined by commas; ``score``, which is 0 without any license
    and nears 1 with the length of the longest accepted wording. A null text is empty.
    Templates see typographic quotes and dashes as spaces; phrases see them as letters.
    """
    spelled = {b" " + k.encode().translate(WORD_BYTES).strip() + b" ": v for k, v in (phrases or PHRASES).items()}
    automata = [compile_template(k, t) for k, ts in (templates or TEMPLATES).items() for t in ts]
    kind = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                      ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                      ("score", pa.float64())])

    @text_udf(RESULT)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([scan_text(t.as_py(), spelled, automata) for t in texts], kind)

    return run(text)
