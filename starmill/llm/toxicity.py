"""Toxic documents and their offending sentences by multiple-instance learning.

Only whole documents are labelled. A document is taken as a bag of sentences,
each toxic with a probability that depends on its words, and as toxic if any
sentence is (noisy-or). Fitting the document labels through that rule teaches
which words, and beginnings of words, make a sentence toxic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.common import Remembered, map_rows, text_function
from starmill.llm.labelled import training_sample

# Labelled documents learned from, at most.
SAMPLE_DOCS = 20_000
# Words and beginnings of words that a model weighs, at most.
TERMS = 2000
# Documents a term must occur in.
SEEN = 3
THRESHOLD = 0.3
# A word's beginnings of these lengths in bytes count beside the whole word.
_BEGINNINGS = (4, 5, 6)
_ENDS = b".!?\n\r"
_CLEAN = bytes(10 if b in _ENDS else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
# Words whose weights are remembered in a task.
_REMEMBERED = 200_000


def sentences(text: str | None) -> list[list[bytes]]:
    """Lower-cased words of each part between full stops, question and
    exclamation marks and line breaks; parts without words count as well."""
    if not text:
        return []
    return [s.split() for s in text.lower().encode("utf-8", "replace").translate(_CLEAN).split(b"\n")]


def terms(word: bytes) -> list[bytes]:
    """The word, ended by a blank, and its beginnings."""
    return [word + b" ", *(word[:n] for n in _BEGINNINGS if len(word) >= n)]


@dataclass
class ToxicityModel:
    weights: dict[bytes, float]
    bias: float

    def scorer(self) -> Callable[..., Column]:
        """A function from a text column to a struct of the document's ``score``
        and the sentences with a probability of 0.3 or more, by their number
        from 0, as ``sentences``."""
        def make():
            weight = self.weights.get
            known = Remembered(lambda word: max(0.0, sum(weight(t, 0.0) for t in terms(word))), _REMEMBERED)

            def score(text):
                parts = sentences(text)
                z = self.bias + np.array([sum(map(known.__getitem__, words)) for words in parts] or [0.0])
                # Sentences without any toxic word say nothing, however many there are.
                p = np.where(z > self.bias, 1 / (1 + np.exp(-np.clip(z, -30, 30))), 0.0)
                clean = np.log1p(-np.minimum(p, 1 - 1e-12)).sum() - np.log1p(np.exp(self.bias))
                return {"score": float(-np.expm1(clean)),
                        "sentences": np.flatnonzero(p >= THRESHOLD).tolist()}
            return score
        return text_function(make, "score double, sentences array<int>")


def telling_terms(sample: DataFrame, most: int = TERMS) -> list[bytes]:
    """The terms that occur in a greater share of toxic than of other documents,
    those that tell most (by likelihood ratio) first."""
    def make():
        def step(batch):
            seen = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["label"]):
                seen[label].update({t for words in sentences(text) for w in words for t in terms(w)})
            for term in seen[0].keys() | seen[1].keys():
                yield term, seen[1][term], seen[0][term]
        return step
    counts = (map_rows(sample, make, "term binary, toxic long, clean long").groupBy("term")
              .agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b")).where(F.col("a") >= SEEN))
    docs = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    m, n = (F.lit(float(docs.get(k, 0))) for k in (1, 0))
    a, b = F.col("a"), F.col("b")
    even = (a + b) / (m + n)
    gain = a * F.log(a / m / even) + F.when(b > 0, b * F.log(b / n / even)).otherwise(0.0)
    rows = counts.where(a / m > 2 * b / F.greatest(n, F.lit(1.0))).orderBy(gain.desc(), "term").limit(most)
    return [bytes(r["term"]) for r in rows.collect()]


def fit(bags: list[list[list[int]]], toxic: np.ndarray, n_terms: int, decay: float = 2e-4,
        steps: int = 400, rate: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights of the terms and the bias, by gradient steps (Adam) on the
    noisy-or likelihood. A bag lists the terms of each sentence that has any."""
    doc = np.array([d for d, bag in enumerate(bags) for _ in bag], int)
    rows = [s for bag in bags for s in bag]
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    term = np.array([t for r in rows for t in r], int)
    w, bias = np.zeros(n_terms), -3.0
    theta = np.append(w, bias)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        w, bias = theta[:-1], theta[-1]
        z = bias + np.bincount(at, w[term], len(rows))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        base = 1 / (1 + np.exp(-np.clip(bias, -30, 30)))
        clean = (np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-9)), len(bags)) + np.log1p(-base))
        p_doc = np.clip(-np.expm1(clean), 1e-6, 1 - 1e-9)
        pull = np.where(toxic, (1 - p_doc) / p_doc, -1.0)
        g = pull[doc] * p
        slope = np.append(np.bincount(term, g[at], n_terms), g.sum() + (pull * base).sum()) / len(bags)
        slope[:-1] -= decay * w
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        theta = theta + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        theta[:-1] = np.maximum(theta[:-1], 0)
    return theta[:-1], float(theta[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = SAMPLE_DOCS,
                   most: int = TERMS) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id, label``, 1 for toxic) of ``docs``.
    Without toxic examples no document is toxic."""
    sample = training_sample(docs, labels, max_docs)
    chosen = telling_terms(sample, most)
    if not chosen:
        return ToxicityModel({}, -30.0)
    index = {t: i for i, t in enumerate(chosen)}

    def make():
        def step(batch):
            for text, label in zip(batch["text"], batch["label"]):
                found = ([index[t] for w in words for t in terms(w) if t in index] for words in sentences(text))
                yield [s for s in found if s], label
        return step
    rows = map_rows(sample, make, "bag array<array<int>>, label int").collect()
    weights, bias = fit([r["bag"] for r in rows], np.array([r["label"] == 1 for r in rows]), len(chosen))
    return ToxicityModel({t: float(w) for t, w in zip(chosen, weights) if w > 1e-3}, bias)
