"""Text quality by a generalised additive model with pairwise interactions.

Each text is reduced to a few statistics of its characters, words and lines.
Training bins every statistic and boosts shallow trees on one statistic at a
time, round after round over all of them; the trees add up to one lookup table
per statistic.  Pairs of statistics that explain most of what is left then get
a two-way table each.  A score is the sum of the table entries of a text's
bins, so every part of it can be read off and checked.

Training uses a bounded sample of labelled rows; scoring reads whole texts.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rxflow.llm.columns import add_fields
from rxflow.llm.logistic import sigmoid
from rxflow.llm.samples import sample_rows

STATISTICS = (
    "bytes", "upper", "digits", "spaces", "sentence marks", "other marks", "beyond ascii",
    "word length", "distinct words", "repeated neighbours", "distinct lines", "words per line",
)

# Classes of bytes, in the order of STATISTICS from "upper" on.
_CLASS = np.full(256, 6, np.uint8)
_CLASS[:128] = 5
_CLASS[[ord(c) for c in "abcdefghijklmnopqrstuvwxyz"]] = 0
_CLASS[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
_CLASS[[ord(c) for c in "0123456789"]] = 2
_CLASS[[ord(c) for c in " \t\r\n\v\f"]] = 3
_CLASS[[ord(c) for c in ".,;:'\"()-?"]] = 4


def text_statistics(text: str | None) -> list[float]:
    """The STATISTICS of one text; zeros for a NULL or empty one."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return [0.0] * len(STATISTICS)
    shares = np.bincount(_CLASS[data], minlength=7) / len(data)
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    return [
        float(np.log1p(len(data))),
        *shares[1:].tolist(),
        (1 - shares[3]) * len(data) / n,
        len(set(words)) / n,
        sum(map(operator.eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        float(np.log1p(n / len(lines))),
    ]


def _best_cuts(slope: np.ndarray, weight: np.ndarray, leaves: int, smooth: float) -> np.ndarray:
    """A shallow tree over ordered bins: the value it gives each bin."""
    bounds, value = [0, len(slope)], None
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for lo, hi in zip(bounds, bounds[1:]):
            s, w = np.cumsum(slope[lo:hi]), np.cumsum(weight[lo:hi])
            gain = s**2 / (w + smooth) + (s[-1] - s) ** 2 / (w[-1] - w + smooth) - s[-1] ** 2 / (w[-1] + smooth)
            at = int(np.argmax(gain[:-1])) if hi - lo > 1 else 0
            if hi - lo > 1 and gain[at] > best[0]:
                best = (gain[at], lo + at + 1)
        if best[1] is None:
            break
        bounds = sorted([*bounds, best[1]])
    value = np.zeros(len(slope))
    for lo, hi in zip(bounds, bounds[1:]):
        value[lo:hi] = slope[lo:hi].sum() / (weight[lo:hi].sum() + smooth)
    return value


def _best_quadrants(slope: np.ndarray, weight: np.ndarray, smooth: float) -> tuple[float, np.ndarray]:
    """The best tree with one cut on each of two statistics: gain and values."""
    s, w = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def parts(t):
        corner = t[:-1, :-1]
        right, below = t[:-1, -1:] - corner, t[-1:, :-1] - corner
        return np.stack([corner, right, below, t[-1, -1] - corner - right - below])

    sums, weights = parts(s), parts(w)
    gain = (sums**2 / (weights + smooth)).sum(axis=0)
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    leaf = sums[:, i, j] / (weights[:, i, j] + smooth)
    value = np.empty_like(slope)
    value[: i + 1, : j + 1], value[: i + 1, j + 1 :], value[i + 1 :, : j + 1], value[i + 1 :, j + 1 :] = leaf
    return float(gain[i, j] - s[-1, -1] ** 2 / (w[-1, -1] + smooth)), value


@dataclass
class AdditiveModel:
    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        z = self.start + sum(table[b[:, f]] for f, table in enumerate(self.tables))
        for (f, g), table in self.pairs.items():
            z = z + table[b[:, f], b[:, g]]
        return sigmoid(z)


def fit(
    x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 40, n_pairs: int = 6, bins: int = 32, rate: float = 0.1
) -> AdditiveModel:
    """Boost the tables of single statistics, then those of the best pairs."""
    prior = (y.sum() + 1.0) / (len(y) + 2.0)
    cuts = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(column, cuts)) if len(x) else np.zeros(0) for column in x.T]
    model = AdditiveModel(float(np.log(prior / (1 - prior))), edges, [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(y)) < 2:
        return model
    b, z, smooth = model.bins(x), np.full(len(y), model.start), 2.0
    for _ in range(rounds):
        for f, table in enumerate(model.tables):
            p = sigmoid(z)
            tree = rate * _best_cuts(
                np.bincount(b[:, f], y - p, len(table)), np.bincount(b[:, f], p * (1 - p), len(table)), 3, smooth
            )
            table += tree
            z += tree[b[:, f]]

    def grid(f, g, values):
        shape = (len(model.tables[f]), len(model.tables[g]))
        return np.bincount(b[:, f] * shape[1] + b[:, g], values, shape[0] * shape[1]).reshape(shape)

    def tree_of(f, g):
        p = sigmoid(z)
        return _best_quadrants(grid(f, g, y - p), grid(f, g, p * (1 - p)), smooth)

    able = [f for f, table in enumerate(model.tables) if len(table) > 1]
    gains = sorted(((tree_of(f, g)[0], f, g) for f, g in combinations(able, 2)), reverse=True)
    model.pairs = {(f, g): np.zeros((len(model.tables[f]), len(model.tables[g]))) for _, f, g in gains[:n_pairs]}
    for _ in range(pair_rounds):
        for (f, g), table in model.pairs.items():
            tree = rate * tree_of(f, g)[1]
            table += tree
            z += tree[b[:, f], b[:, g]]
    return model


def train(rows: DataFrame, text: str, label: str, key: str, examples: int = 10000) -> AdditiveModel:
    """Learn from at most about ``examples`` rows labelled 0 or 1; rows with
    another label or none are left out."""
    labelled = rows.where(F.col(label).isin(0, 1)).select(
        F.col(text).alias("text"), F.col(label).cast("int").alias("label"), F.col(key).alias("key")
    )

    def statistics(batches):
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "x": [text_statistics(t) for t in batch["text"]]})

    got = sample_rows(labelled, "key", examples).select("text", "label").mapInPandas(statistics, "label int, x array<double>").toPandas()
    x = np.array([*got["x"]], float).reshape(len(got), len(STATISTICS))
    y = got["label"].to_numpy(float)
    order = np.lexsort([*x.T, y])  # tasks may end in any order
    return fit(x[order], y[order])


def predict(rows: DataFrame, text: str, model: AdditiveModel, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from the
    threshold on).  NULL and empty texts are scored as texts without words;
    without any labelled row every text gets 0.5."""

    @pandas_udf("score double, predicted int")
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            x = np.array([text_statistics(t) for t in batch], float).reshape(len(batch), len(STATISTICS))
            score = model.score(x)
            yield pd.DataFrame({"score": score, "predicted": (score >= threshold).astype(int)})

    return add_fields(rows, judge(text), ["score", "predicted"])
