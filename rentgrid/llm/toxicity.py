"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

No text is taken to be clean: a linear model is trained with a risk estimate that
corrects for the toxic share among unlabelled texts and is kept from falling below
zero, which would mean fitting noise (non-negative positive-unlabelled learning).
Features are how often words and word beginnings occur in 100 words of a text, so
insults are also found in inflected forms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.samples import about_rows_each
from rentgrid.llm.udfs import text_udf
from rentgrid.session import prepare_for_texts, stored

SAMPLE_ROWS = 4000
VOCABULARY = 1024
#: A telling feature is in this share of toxic texts at least, and so many times as common there.
LEAST_SHARE = 0.02
TIMES_AS_COMMON = 3
BEGINNINGS = (4, 5, 6, 7, 8)
LEAST_WORDS = 20
CACHED_WORDS = 200_000
HELD_FEATURES = 500_000

WORD = re.compile(r"[^\W\d_]+")


def features(word: str) -> list[str]:
    """The whole word, marked by a closing ``$``, and its beginnings."""
    return [word + "$", *(word[:n] for n in BEGINNINGS if n <= len(word))]


def per_hundred(words: int) -> float:
    """Factor that turns counts in a text of so many words into counts in 100 words."""
    return 100 / max(words, LEAST_WORDS)


class _WordWeights(dict):
    """Summed feature weights of each word, worked out when it is first met."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = found = sum(self.weights.get(f, 0.0) for f in features(word))
        return found


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None, known: _WordWeights) -> float:
        words = WORD.findall(text.lower()) if text else []
        margin = self.bias + per_hundred(len(words)) * sum(map(known.__getitem__, words))
        return float(1 / (1 + np.exp(-min(30.0, max(-30.0, margin)))))


def fit_linear(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600,
               rate: float = 0.05, decay: float = 1e-4, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear model, by the non-negative risk estimate.

    ``prior`` is the share of positives among unlabelled rows. The risk is
    ``prior * P(+) + max(0, U(-) - prior * P(-))`` with the logistic loss; where the
    second part is negative, its gradient is followed backwards. Single steps still move much
    at the end, so the model is the mean over the second half of them. Last, the bias is set
    so that a margin of 0 is the cut with the fewest expected errors.
    """
    draw = np.random.default_rng(seed)
    weights = np.zeros(positive.shape[1] + 1)
    mean, square, summed = np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(weights)
    weights[-1] = np.log(prior / (1 - prior))

    def sigmoid(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def slope(x: np.ndarray, s: np.ndarray) -> np.ndarray:
        return np.append(x.T @ s, s.sum()) / len(x)

    for step in range(1, steps + 1):
        p = positive[draw.integers(0, len(positive), 512)]
        u = unlabelled[draw.integers(0, len(unlabelled), 512)]
        at_p, at_u = p @ weights[:-1] + weights[-1], u @ weights[:-1] + weights[-1]
        risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        negative = slope(u, sigmoid(at_u)) - prior * slope(p, sigmoid(at_p))
        grad = prior * slope(p, sigmoid(at_p) - 1) + negative if risk >= 0 else -negative
        grad[:-1] += decay * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        if step > steps // 2:
            summed += weights
    weights = summed / (steps - steps // 2)
    at_p, at_u = (rows @ weights[:-1] + weights[-1] for rows in (positive, unlabelled))
    return weights[:-1], float(weights[-1] - best_cut(at_p, at_u, prior))


def best_cut(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> float:
    """The margin above which texts are best taken for toxic.

    Missed texts are ``prior`` times the missed share of positives; false alarms are what
    unlabelled texts have above the cut, less the toxic ones among them.
    """
    positive, unlabelled = np.sort(positive), np.sort(unlabelled)
    caught = 1 - np.arange(len(positive)) / len(positive)
    alarms = 1 - np.searchsorted(unlabelled, positive) / len(unlabelled)
    # Of equally good cuts, the highest leaves the most clean texts alone.
    best = positive[::-1][np.argmin((alarms - 2 * prior * caught)[::-1])]
    below = np.concatenate((positive[positive < best], unlabelled[unlabelled < best]))
    return float((best + below.max()) / 2 if len(below) else best - 1)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and in how many unlabelled texts each feature is."""
    seen = {"toxic": Counter(), "any": Counter()}

    def told() -> Iterator[pa.RecordBatch]:
        for part, counts in seen.items():
            yield pa.RecordBatch.from_pydict({
                "feature": pa.array(counts.keys(), pa.string()),
                "in_toxic": pa.array([n * (part == "toxic") for n in counts.values()], pa.int64()),
                "in_any": pa.array([n * (part == "any") for n in counts.values()], pa.int64())})
            counts.clear()

    for batch in batches:
        for part, text in zip(batch.column("part"), batch.column("text")):
            words = set(WORD.findall(text.as_py().lower()))
            seen[part.as_py()].update({f for w in words for f in features(w)})
            if sum(map(len, seen.values())) > HELD_FEATURES:
                yield from told()
    yield from told()


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
          vocabulary: int = VOCABULARY) -> ToxicityModel:
    """Fit on about ``sample_rows`` toxic and as many unlabelled whole texts.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``.
    Labels other than 1 only serve to estimate the toxic share. With no toxic text to
    learn from, every score is near 0. Null texts and null labels are left out.
    """
    prepare_for_texts(docs.sparkSession)
    marks = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = marks.agg(F.avg(F.expr("if(toxic = 1, 1.0D, 0.0D)"))).first()[0] or 0.0
    toxic = marks.where("toxic = 1").select("doc_id", F.lit("toxic").alias("part"))
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    # The sample's ids are at most about sample_rows, so they go to the texts, not texts to them.
    chosen = F.broadcast(about_rows_each(toxic, "part", sample_rows))
    sample = stored(
        texts.join(chosen, "doc_id").select("part", "text").unionByName(
            about_rows_each(texts.select("doc_id", "text", F.lit("any").alias("part")), "part", sample_rows)
            .select("part", "text")),
        "toxicity-sample")
    n = {part: count for part, count in sample.groupBy("part").count().collect()}
    if not n.get("toxic") or not n.get("any") or not 0 < prior < 1:
        return ToxicityModel({}, 6.0 if prior == 1 else -6.0)
    names = [r.feature for r in (
        sample.mapInArrow(_count_features, "feature string, in_toxic long, in_any long")
        .groupBy("feature").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_any").alias("in_any"))
        .where(F.col("in_toxic") >= max(3, LEAST_SHARE * n["toxic"]))
        .where(F.col("in_toxic") / n["toxic"] >= TIMES_AS_COMMON * F.col("in_any") / n["any"])
        .orderBy(F.desc("in_toxic"), "feature").limit(vocabulary).collect())]
    column = {name: i for i, name in enumerate(names)}

    @text_udf("map<int, float>")
    def rates(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = WORD.findall(text.as_py().lower())
            found = Counter(column[f] for w in words for f in features(w) if f in column)
            rows.append([(k, v * per_hundred(len(words))) for k, v in found.items()])
        return pa.array(rows, pa.map_(pa.int32(), pa.float32()))

    parts: dict[str, list[dict[int, float]]] = {"toxic": [], "any": []}
    for row in sample.select("part", rates("text").alias("rates")).collect():
        parts[row.part].append(row.rates)
    tables = {}
    for part, rows in parts.items():
        tables[part] = np.zeros((len(rows), len(names)), np.float32)
        for at, row in enumerate(rows):
            tables[part][at, list(row)] = list(row.values())
    weights, bias = fit_linear(tables["toxic"], tables["any"], prior)
    return ToxicityModel(dict(zip(names, weights.tolist())), bias)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each whole text, 0 to 1; higher is likelier toxic. Null counts as empty."""

    @text_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _WordWeights(model.weights)
        for texts in batches:
            yield pa.array([model.score(t.as_py(), known) for t in texts], pa.float64())

    return run(text)
