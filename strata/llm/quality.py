"""Telling well-formed texts from junk by a linear model with naive Bayes features.

Indicators of character patterns are scaled by the logarithm of how much more often they
occur in good texts than in bad ones, counted over all labelled rows. A linear model with
hinge loss is then fitted by dual coordinate descent on a bounded sample, and its margin is
turned into a probability on rows of the sample that it has not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import texts, with_column
from strata.llm.features import SPACE, count_features, sample_rows, shapes

#: Labelled rows on which weights are fitted, at most about.
SAMPLE = 6000


def fit_hinge(rows: list[np.ndarray], scale: np.ndarray, signs: np.ndarray, cost: float = 1.0, passes: int = 12) -> np.ndarray:
    """Weights of least norm and squared hinge loss over unit rows of scaled indicators.

    The last weight is the intercept. Each step solves for one row's dual variable.
    """
    weights, dual = np.zeros(len(scale) + 1), np.zeros(len(rows))
    vectors = [unit(row, scale) for row in rows]
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, values = vectors[i]
            gradient = signs[i] * (weights[at] @ values + weights[-1]) - 1 + dual[i] / (2 * cost)
            new = max(dual[i] - gradient / (2 + 1 / (2 * cost)), 0.0)
            step = (new - dual[i]) * signs[i]
            weights[at] += step * values
            weights[-1] += step
            dual[i] = new
    return weights


def unit(row: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's scaled indicators with length 1 (or none)."""
    values = scale[row]
    return row, values / max(np.sqrt(values @ values), 1e-9)


def fit_line(margins: np.ndarray, ones: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the log-odds of label 1 over the margin, by Newton's method;
    labels count as slightly uncertain, so that separable classes give finite values."""
    x = np.stack([margins, np.ones(len(margins))])
    n1, n0 = ones.sum(), len(ones) - ones.sum()
    target = np.where(ones, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    line = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-(line @ x)))
        curvature = (x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
        line += np.linalg.solve(curvature, x @ (target - p) - 1e-3 * line)
    return float(line[0]), float(line[1])


@dataclass(frozen=True)
class QualityModel:
    """Scores texts from 0 to 1; higher means that label 1 is likelier."""

    scale: np.ndarray
    weights: np.ndarray
    line: tuple[float, float]

    def margin(self, row: np.ndarray) -> float:
        at, values = unit(row, self.scale)
        return float(self.weights[at] @ values + self.weights[-1])

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.line[0] * self.margin(shapes(text)) + self.line[1], -30, 30))))


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id", sample: int = SAMPLE) -> QualityModel:
    """Learn from rows with label 0 or 1 (others are passed over). With one label only, or no
    rows, every text gets the share of ones, 0.5 without rows."""
    labelled = labelled.where(F.col(label).isin(0, 1))
    counts = count_features(labelled, shapes, [label], text)
    ones, zeros = counts[label], counts["texts"] - counts[label]
    n1, n0 = ones.get(-1, 0), zeros.get(-1, 0)
    scale = np.zeros(SPACE)
    if not n1 or not n0:
        share = (n1 + 1) / (n1 + n0 + 2)
        return QualityModel(scale, np.zeros(SPACE + 1), (0.0, float(np.log(share / (1 - share)))))
    ratio = np.log((ones + 1) / (n1 + 2)) - np.log((zeros + 1) / (n0 + 2))
    scale[ratio.index.drop(-1)] = ratio.drop(-1)

    def collect(batches):
        for batch in batches:
            rows = [shapes(value) for value in texts(batch, text)]
            yield pa.record_batch({"key": batch.column(key), "features": rows, "label": batch.column(label).cast("int32")})

    chosen = sample_rows(labelled.select(F.col(key).cast("long").alias(key), text, label), sample, key)
    rows = chosen.mapInArrow(collect, "key long, features array<long>, label int").toPandas()
    rows = rows.sort_values("key", ignore_index=True)
    features = [np.asarray(row, "i8") for row in rows["features"]]
    ones = rows["label"].to_numpy() == 1
    unseen = np.arange(len(rows)) % 4 == 3
    signs = np.where(ones, 1.0, -1.0)
    weights = fit_hinge([f for f, u in zip(features, unseen, strict=True) if not u], scale, signs[~unseen])
    model = QualityModel(scale, weights, (1.0, 0.0))
    margins = np.array([model.margin(f) for f, u in zip(features, unseen, strict=True) if u])
    return QualityModel(scale, weights, fit_line(margins, ones[unseen]))


def score_quality(df: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score`` (double) to all rows; NULL texts are scored as empty ones."""
    kept = df.drop(score)

    def add(batches):
        for batch in batches:
            yield with_column(batch, score, pa.array([model.score(v) for v in texts(batch, text)], pa.float64()))

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(add, f"{types}, `{score}` double")
