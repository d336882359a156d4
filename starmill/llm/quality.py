"""Document quality by Bradley-Terry ranking.

A document's strength is a weighted sum of simple measures of its text. The
weights are learned from pairs of a good and a bad document: the logistic loss
of the difference of their measures makes the good one win. A quantile of the
strengths then separates the documents to keep.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.common import map_rows, text_function
from starmill.operators.ranking import with_positions
from starmill.operators.transforms import small_side

# Labelled documents that are compared with each other at once, and how many of
# them should at least be good, and bad.
GROUP_DOCS = 2000
RARE_DOCS = 50
# Score of a document whose strength lies exactly at the threshold.
THRESHOLD = 0.7

# Bytes that are counted together, then each kind of ASCII punctuation alone.
_GROUPS = [range(65, 91), range(97, 123), range(48, 58), range(128, 256), [32], [10, 13], [9], [*range(9), 11, 12, *range(14, 32), 127]]
_GROUPS += [[b] for b in range(33, 127) if not chr(b).isalnum()]
_KINDS = np.zeros((256, len(_GROUPS)))
for _k, _bytes in enumerate(_GROUPS):
    _KINDS[list(_bytes), _k] = 1
# Words looked at together for repetition, so that long texts aren't penalised.
_RUN = 200


def measures(text: str | None) -> np.ndarray:
    """What a text looks like, whatever it says: shares of kinds of characters,
    word lengths, and how much its words and lines repeat. An empty text has
    zeros and a mark."""
    words = text.split() if text else []
    if not words:
        return np.eye(1, 2 * len(_GROUPS) + 9, 2 * len(_GROUPS) + 8)[0]
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    share = np.bincount(data, minlength=256) @ _KINDS / len(data)
    runs = [words[i:i + _RUN] for i in range(0, len(words), _RUN)]
    distinct = sum(len(set(r)) for r in runs) / len(words)
    again = sum(a == b for a, b in zip(words, words[1:])) / len(words)
    lines = text.split("\n")
    repeated = 1 - len(set(lines)) / len(lines)
    length = len(data) / len(words)
    rest = [distinct, np.sqrt(again), again, np.sqrt(repeated), np.log(length), abs(np.log(length / 6)),
            np.log(len(words)) / 10, 1 / len(words), 0]
    return np.concatenate([share, np.sqrt(share), rest])


@dataclass
class QualityModel:
    weights: np.ndarray
    threshold: float

    def strength(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Strengths on a scale from 0 to 1 on which the threshold is 0.7."""
        at = np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(self.strength(x) - self.threshold + at, -30, 30)))

    def scorer(self) -> Callable[..., Column]:
        """A function from a text column to a struct with the field ``score``."""
        def make():
            return lambda text: {"score": float(self.score(measures(text)))}
        return text_function(make, "score double")


def _total(df: DataFrame, make: Callable[[], Callable[[dict], np.ndarray]]) -> np.ndarray:
    """The sum of the vectors that ``make()`` gives for parts of ``df``. Spark adds
    them up, in ascending order, so that repeated runs agree to the last bit."""
    def one_row():
        step = make()
        return lambda batch: [(step(batch).tolist(),)]
    parts = map_rows(df, one_row, "v array<double>").select(F.posexplode("v").alias("at", "v"))
    added = F.aggregate(F.array_sort(F.collect_list("v")), F.lit(0.0), lambda a, b: a + b)
    return np.array([r["v"] for r in parts.groupBy("at").agg(added.alias("v")).orderBy("at").collect()])


def _matrix(rows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows)).reshape(len(rows), -1)


def deal_groups(rows: DataFrame, sides: dict[int, int], size: int = GROUP_DOCS) -> DataFrame:
    """Measured documents dealt into groups of about ``size``, as lists ``good`` and
    ``bad``. Every document is in a group; those of a rare side are in several, so
    that each group has both. ``sides`` gives the number of documents by label."""
    groups = -(-sum(sides.values()) // size)
    times = {label: min(groups, -(-RARE_DOCS * groups // n)) for label, n in sides.items()}
    again = F.when(F.col("label") == 1, times[1]).otherwise(times[0])
    dealt = rows.select("x", "label", F.explode(F.sequence(F.lit(0), again - 1)).alias("n"), "doc_id").select(
        "x", "label", F.pmod(F.xxhash64("doc_id") + F.col("n"), F.lit(groups)).alias("group"))
    side = lambda label: F.sort_array(F.collect_list(F.when(F.col("label") == label, F.col("x"))))
    return dealt.groupBy("group").agg(side(1).alias("good"), side(0).alias("bad")).checkpoint()


def fit(groups: DataFrame, scale: np.ndarray, decay: float = 1e-3, steps: int = 25) -> np.ndarray:
    """Weights of the measures, from all pairs of a good and a bad document that
    share a group. Each of Newton's steps is one pass over the groups."""
    w = np.zeros(len(scale))
    for _ in range(steps):
        def make(w=w):
            def pairs(good, bad):
                if not good or not bad:
                    return np.zeros(1 + len(w) + len(w) ** 2)
                a, b = _matrix(good) / scale, _matrix(bad) / scale
                p = 1 / (1 + np.exp(-np.clip((a @ w)[:, None] - b @ w, -30, 30)))
                v = p * (1 - p)
                cross = a.T @ v @ b
                curve = (a.T * v.sum(axis=1)) @ a + (b.T * v.sum(axis=0)) @ b - cross - cross.T
                slope = a.T @ (p - 1).sum(axis=1) - b.T @ (p - 1).sum(axis=0)
                return np.concatenate([[p.size], slope, curve.ravel()])
            return lambda batch: sum(map(pairs, batch["good"], batch["bad"]))
        total = _total(groups, make)
        slope, curve = np.split(total[1:] / total[0], [len(w)])
        move = np.linalg.solve(curve.reshape(len(w), -1) + decay * np.eye(len(w)), slope + decay * w)
        w = w - move
        if np.abs(move).max() < 1e-6:
            break
    return w / scale


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all ``labels`` (``doc_id, label``, 1 for good, 0 for bad) of
    ``docs``. Without both good and bad ones, every document gets the threshold's
    score. Ties in strength share a score; empty texts are scored like any other."""
    def make():
        return lambda batch: ((i, measures(t).tobytes(), y) for i, t, y in zip(batch["doc_id"], batch["text"], batch["label"]))
    chosen = (labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").cast("long"), F.col("label").cast("int")))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(small_side(chosen), "doc_id")
    rows = map_rows(texts, make, "doc_id long, x binary, label int").checkpoint()
    sides = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sides) < 2:
        return QualityModel(np.zeros(len(measures(None))), 0.0)

    def squares():
        return lambda batch: np.concatenate([(x := _matrix(batch["x"])).sum(axis=0), (x * x).sum(axis=0)])
    mean, square = np.split(_total(rows, squares) / sum(sides.values()), 2)
    scale = np.sqrt(np.maximum(square - mean**2, 0)) + 1e-2
    model = QualityModel(fit(deal_groups(rows, sides), scale), 0.0)

    def strengths():
        return lambda batch: ((float(s),) for s in model.strength(_matrix(batch["x"])))
    # Halfway between the two documents at the quantile that the labels set.
    ranked = with_positions(map_rows(rows.select("x"), strengths, "s double"), ["s"])
    beside = ranked.where(F.col("position").isin(sides[0], sides[0] + 1)).agg(F.avg("s")).first()[0]
    return QualityModel(model.weights, beside)
