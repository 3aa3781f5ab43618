"""Toxicity by a classifier chain.

One linear model per category scores a text, in a fixed order. Each model also
sees the probabilities of the categories before it. While training, those
probabilities come from models that have not seen the document (out-of-fold
predictions), so later models learn from errors as large as they will meet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from temporada.llm.shared import labelled, pick, stored

#: Labelled documents to learn from, at most.
TRAINING_ROWS = 5000
#: Features kept for each category, at most.
FEATURES = 500
FOLDS = 3
WORD = re.compile(r"\w+")


class Chain(NamedTuple):
    """A trained chain: the place of each feature, and one row of weights per category.

    A row holds the weights of all features, then of the earlier categories'
    probabilities (less one half), and last the intercept.
    """

    categories: tuple[str, ...]
    features: dict[str, int]
    weights: tuple[np.ndarray, ...]


def features(text: str | None) -> set[str]:
    """The distinct lower-case words of a whole text, and their first four and five letters."""
    found = set(WORD.findall((text or "").lower()))
    return found | {w[:5] + "*" for w in found} | {w[:4] + "*" for w in found}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights and intercept of a logistic regression, by accelerated gradient steps.

    Both classes count alike in sum, so rare categories are not overlooked.
    """
    x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3) if len(y) else 0.5
    weight = np.where(y > 0, 0.5 / share, 0.5 / (1 - share)).astype(np.float32) / max(1, len(y))
    top = np.ones(x.shape[1], dtype=np.float32)
    for _ in range(15):  # the largest curvature sets the length of the steps
        top = x.T @ (weight * (x @ top))
        curve = float(np.linalg.norm(top)) or 1.0
        top /= curve
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    for k in range(steps):
        slope = x.T @ (weight * (_sigmoid(x @ ahead) - y)) + penalty * ahead
        new = ahead - slope / (0.25 * curve + penalty)
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w


def _predict(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return _sigmoid(x @ w[:-1] + w[-1]).astype(np.float32)


def train_chain(x: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, ...]:
    """Weights of each category in turn; ``labels`` has one column per category."""
    fold, weights = np.arange(len(x)) % FOLDS, []
    for y in labels.T:
        weights.append(fit(x, y))
        unseen = np.zeros(len(x), dtype=np.float32)
        for k in range(FOLDS):
            if (fold == k).any():
                unseen[fold == k] = _predict(x[fold == k], fit(x[fold != k], y[fold != k]))
        x = np.hstack([x, unseen[:, None] - 0.5])
    return tuple(weights)


def learn(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], rows: int = TRAINING_ROWS) -> Chain:
    """Train a chain on labelled documents.

    ``labels`` has doc_id and a 0/1 column per category, in the order of the
    chain. At most ``rows`` documents of ``docs`` with labels, chosen by the
    hash of their id, are used; rows with a null label are not. Of several texts with the
    same id, the first in order is used. Without any, all probabilities are 0.
    """
    sample = stored(labelled(docs, labels, categories, rows))
    sums = [f"y{i}" for i in range(len(categories))]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [Counter() for _ in range(1 + len(categories))]
            for text, *ys in zip(batch["text"], *[batch[c] for c in categories]):
                found = features(text)
                for counter, y in zip(counts, (1, *ys)):
                    if y:
                        counter.update(found)
            yield pd.DataFrame([(f, *[float(c[f]) for c in counts]) for f in counts[0]], columns=["feature", "n", *sums])

    totals = sample.agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col(c).cast("double")).alias(s) for c, s in zip(categories, sums)]).first()
    if not totals.n:
        return Chain(categories, {}, tuple(np.array([*[0.0] * i, -30.0]) for i in range(len(categories))))
    seen = sample.mapInPandas(count, "feature string, n double, " + ", ".join(f"{s} double" for s in sums))
    seen = stored(seen.groupBy("feature").agg(*[F.sum(c).alias(c) for c in ("n", *sums)]).where("n >= 3"))
    chosen: set[str] = set()
    for s in sums:
        with_, without = max(1.0, totals[s]), max(1.0, totals.n - totals[s])
        apart = F.abs(F.col(s) / with_ - (F.col("n") - F.col(s)) / without)
        chosen |= {r.feature for r in seen.orderBy(apart.desc(), "feature").limit(FEATURES).select("feature").collect()}
    places = {f: i for i, f in enumerate(sorted(chosen))}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[places[f] for f in features(t) if f in places] for t in batch["text"]]
            yield batch[["doc_id", *categories]].astype("int64").assign(found=found)

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in categories) + ", found array<int>"
    rows_ = sample.mapInPandas(encode, schema).orderBy("doc_id").toPandas()
    x = np.zeros((len(rows_), len(places)), dtype=np.float32)
    for i, found in enumerate(rows_["found"]):
        x[i, found] = 1
    return Chain(categories, places, train_chain(x, rows_[[*categories]].to_numpy(dtype=np.float32)))


def probabilities(text: Column, chain: Chain) -> Column:
    """Each category's probability for a text, as an array in the order of the chain."""

    @F.pandas_udf("array<double>")
    def score(texts: pd.Series) -> pd.Series:
        places, size = chain.features, len(chain.features)
        heads = np.stack([w[:size] for w in chain.weights], axis=1) if size else np.zeros((0, len(chain.weights)))
        sums = np.array([heads[[places[f] for f in features(t) if f in places]].sum(axis=0) for t in texts]).reshape(len(texts), -1)
        for k, w in enumerate(chain.weights):
            sums[:, k] = _sigmoid(sums[:, k] + (sums[:, :k] - 0.5) @ w[size:-1] + w[-1])
        return pd.Series(list(sums.astype(float)))

    return score(text)


def scored(docs: DataFrame, chain: Chain) -> DataFrame:
    """doc_id, one probability per category, and ``toxic``: whether the last one is at least one half.

    A null text counts as an empty one.
    """
    rows = pick(docs, "doc_id", "text").select("doc_id", probabilities(F.col("text"), chain).alias("p"))
    each = [F.col("p")[i].alias(f"p_{c}") for i, c in enumerate(chain.categories)]
    return rows.select("doc_id", *each, (F.col("p")[len(each) - 1] >= 0.5).alias("toxic"))
