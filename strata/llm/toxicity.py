"""Toxicity by category with a chain of linear models.

The categories have an order. The model of each sees the words of a text and how likely the
earlier categories are. While it is trained, those likelihoods come from models that have
not seen the row (out of fold), as they will for new texts.

Where labels only say that a text is toxic, kinds of toxicity can come first in the chain. They
are found in the labelled texts, whatever their language: telling features that occur in the
same texts make a kind.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import texts
from strata.llm.features import SPACE, count_features, sample_rows, word_starts

#: Labelled rows on which weights are fitted, at most about.
SAMPLE = 20_000
#: Features kept for each category; how many times likelier one has to make it, and how
#: telling it has to be: twice the logarithm of the likelihood ratio between separate and
#: equal shares of texts with the feature.
KEPT, LIKELIER, TELLING = 3000, 3.0, 12.0
FOLDS = 5


def telling(counts: pd.DataFrame, category: str) -> np.ndarray:
    """The features that best point to a category, from counts over all labelled rows."""
    if -1 not in counts.index:
        return np.empty(0, "i8")
    total, n1 = counts.loc[-1, ["texts", category]]
    counts = counts.drop(index=-1).sort_index()
    a, both = counts[category].to_numpy("f8"), counts["texts"].to_numpy("f8")

    def part(n, of):
        return np.where(n > 0, n * np.log(np.maximum(n, 1) / max(of, 1)), 0.0)

    b, n0 = both - a, total - n1
    apart = part(a, n1) + part(n1 - a, n1) + part(b, n0) + part(n0 - b, n0)
    gain = 2 * (apart - part(both, total) - part(total - both, total))
    found = np.flatnonzero((gain >= TELLING) & (a * max(n0, 1) >= LIKELIER * b * max(n1, 1)))
    return counts.index.to_numpy()[found[np.argsort(-gain[found], kind="stable")[:KEPT]]]


def grouped(rows: np.ndarray, columns: np.ndarray, width: int, count: int) -> np.ndarray:
    """Which of ``count`` groups each feature is in: the one whose features it occurs with most.
    ``rows`` (ascending) and ``columns`` say which texts have which features."""
    together = np.zeros((width, width), "f4")
    for start in range(0, int(rows.max(initial=-1)) + 1, 1024):
        a, b = np.searchsorted(rows, [start, start + 1024])
        some = np.zeros((1024, width), "f4")
        some[rows[a:b] - start, columns[a:b]] = 1
        together += some.T @ some
    often = np.diag(together).copy()
    alike = together / np.sqrt(np.maximum(np.outer(often, often), 1))
    # Each group starts from a common feature that seldom occurs with those chosen before.
    near = np.zeros((width, 0), "f4")
    for _ in range(min(count, width)):
        near = np.column_stack([near, alike[:, np.argmax(often * (1 - near.max(axis=1, initial=0)))]])
    own = near.argmax(axis=1) if width else np.empty(0, "i8")
    for _ in range(20):
        members = own[:, None] == np.arange(count)
        before, own = own, (alike @ members / np.maximum(members.sum(axis=0), 1)).argmax(axis=1)
        if (own == before).all():
            break
    return own


@dataclass(frozen=True)
class Linear:
    """Log-odds of a category: weights of features and of earlier categories, intercept."""

    weights: np.ndarray
    earlier: np.ndarray
    base: float


def fit_linear(rows: np.ndarray, columns: np.ndarray, width: int, before: np.ndarray, ones: np.ndarray, steps: int = 500) -> Linear:
    """Logistic regression with a small L2 penalty by scaled gradient steps. ``rows`` and
    ``columns`` say where indicators are set; ``before`` has earlier categories' likelihoods."""
    n = max(len(ones), 1)
    share = (ones.sum() + 0.5) / (n + 1)
    weights, earlier, base = np.zeros(width), np.zeros(before.shape[1]), float(np.log(share / (1 - share)))
    squares = [np.full(width, 1e-8), np.full(before.shape[1], 1e-8), 1e-8]
    for _ in range(steps):
        odds = base + before @ earlier + np.bincount(rows, weights[columns], len(ones))
        miss = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - ones) / n
        slopes = [np.bincount(columns, miss[rows], width) + 1e-6 * weights, miss @ before + 1e-6 * earlier, miss.sum()]
        squares = [s + g * g for s, g in zip(squares, slopes, strict=True)]
        moves = [0.5 * g / np.sqrt(s) for s, g in zip(squares, slopes, strict=True)]
        weights, earlier, base = weights - moves[0], earlier - moves[1], base - float(moves[2])
    return Linear(weights, earlier, base)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model for each category, in order; ``position`` maps features to weights."""

    categories: tuple[str, ...]
    position: np.ndarray
    models: tuple[Linear, ...]

    def predict(self, features: np.ndarray) -> list[float]:
        """The likelihood of each category."""
        at = self.position[features]
        at, found = at[at >= 0], []
        for model in self.models:
            odds = model.base + model.weights[at].sum() + model.earlier @ np.array(found)
            found.append(float(1 / (1 + np.exp(-np.clip(odds, -30, 30)))))
        return found


def fit_toxicity(
    labelled: DataFrame, categories: Sequence[str], text: str = "text", key: str = "doc_id", sample: int = SAMPLE, kinds: Sequence[str] = ()
) -> ToxicityModel:
    """Learn from rows that have 0 or 1 in the column of each category (others are passed
    over). Features are chosen by counts over all of these rows. A category without examples
    is as likely as its share, whatever the text. ``kinds`` names categories to be found among
    the texts of the last category; they come first in the chain, and a text can be of several."""
    labelled = labelled.where(F.forall(F.array(*categories), lambda c: c.isin(0, 1)))
    counts = count_features(labelled, word_starts, categories, text)
    chosen = np.unique(np.concatenate([telling(counts, c) for c in categories]))
    position = np.full(SPACE, -1, "i8")
    position[chosen] = np.arange(len(chosen))

    def collect(batches):
        for batch in batches:
            found = [position[word_starts(value)] for value in texts(batch, text)]
            labels = {c: batch.column(c).cast("int32") for c in categories}
            yield pa.record_batch({"key": batch.column(key), "at": [row[row >= 0] for row in found], **labels})

    some = sample_rows(labelled.select(F.col(key).cast("long").alias(key), text, *categories), sample, key)
    types = "".join(f", `{c}` int" for c in categories)
    rows = some.mapInArrow(collect, f"key long, at array<long>{types}").toPandas().sort_values("key", ignore_index=True)
    columns = np.concatenate([np.empty(0, "i8"), *rows["at"]]).astype("i8")
    row = np.repeat(np.arange(len(rows)), [len(x) for x in rows["at"]])
    if kinds:
        toxic = rows[categories[-1]].to_numpy() == 1
        used = toxic[row]
        group = grouped(row[used], columns[used], len(chosen), len(kinds))
        for i, kind in enumerate(kinds):
            rows[kind] = np.bincount(row[used], group[columns[used]] == i, len(rows)) > 0
        categories = (*kinds, *categories)
    fold, before, models = np.arange(len(rows)) % FOLDS, np.zeros((len(rows), 0)), []
    for category in categories:
        ones = rows[category].to_numpy("f8")
        models.append(fit_linear(row, columns, len(chosen), before, ones))
        unseen = np.zeros(len(rows))
        for k in range(FOLDS):
            own, number = fold != k, np.cumsum(fold != k) - 1
            used = own[row]
            model = fit_linear(number[row[used]], columns[used], len(chosen), before[own], ones[own])
            odds = model.base + before @ model.earlier + np.bincount(row, model.weights[columns], len(rows))
            unseen[~own] = 1 / (1 + np.exp(-np.clip(odds[~own], -30, 30)))
        before = np.column_stack([before, unseen])
    return ToxicityModel(tuple(categories), position, tuple(models))


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add a column (double) for each category to all rows; NULL texts count as empty.
    Columns with the categories' names are replaced."""
    kept = df.drop(*model.categories)

    def add(batches):
        for batch in batches:
            found = np.array([model.predict(word_starts(v)) for v in texts(batch, text)]).reshape(-1, len(model.categories))
            columns = [*batch.columns, *(pa.array(found[:, i]) for i in range(found.shape[1]))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *model.categories])

    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]
    return kept.mapInArrow(add, ", ".join([*types, *(f"`{c}` double" for c in model.categories)]))
