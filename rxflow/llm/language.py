"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One logistic classifier per bit, over
hashed character trigrams, predicts that bit for a text; decoding picks the
codeword with the smallest loss, where each bit counts by how well its
classifier does.  Two codewords at nearly the same loss mark the text as
ambiguous.

Training uses a bounded sample of rows per language (``per_language``).
Prediction reads every text whole, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rxflow.llm.columns import add_fields
from rxflow.llm.logistic import fit_logistic, sigmoid
from rxflow.llm.samples import sample_per_class

BUCKETS = 4096
BLOCK_BYTES = 1 << 21
BLOCK_TEXTS = 128
UNDETERMINED = "und"


def _block_counts(parts: list[bytes]) -> np.ndarray:
    """Trigram counts of each part; parts are kept apart by two spaces."""
    data = np.frombuffer(b"  ".join(parts) + b"    ", np.uint8).astype(np.uint32)
    gram = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    bucket = (gram * np.uint32(2654435761)) >> np.uint32(20)  # the top 12 bits
    row = np.repeat(np.arange(len(parts), dtype=np.int64), [len(p) + 2 for p in parts])
    flat = row * BUCKETS + bucket[: len(row)]
    return np.bincount(flat, minlength=len(parts) * BUCKETS).reshape(len(parts), BUCKETS)


def trigram_features(texts) -> Iterator[np.ndarray]:
    """Unit-length rows of square-rooted trigram counts, block by block."""

    def unit(counts):
        x = np.sqrt(counts.astype(np.float32))
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    block: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").lower().encode("utf-8", "replace")
        if block and (size + len(data) > BLOCK_BYTES or len(block) == BLOCK_TEXTS):
            yield unit(_block_counts(block))
            block, size = [], 0
        if len(data) > BLOCK_BYTES:
            slices = (data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES))
            yield unit(sum(_block_counts([s]) for s in slices))
        else:
            block.append(data)
            size += len(data)
    if block:
        yield unit(_block_counts(block))


def codewords(classes: int) -> np.ndarray:
    """One row of -1/1 bits per class.

    Up to seven classes get every way to split them in two; more get random
    balanced splits, the best of 50 draws by the smallest distance of two rows.
    """
    if classes <= 7:
        splits = np.arange(1, 2 ** (classes - 1)) if classes > 1 else np.arange(1, 2)
        return np.array([[1 if s >> c & 1 else -1 for s in splits] for c in range(classes)])
    rng = np.random.default_rng(5)
    bits = int(np.ceil(10 * np.log2(classes)))
    half = np.where(np.arange(classes) % 2, 1, -1)
    best, distance = None, -1
    for _ in range(50):
        code = np.stack([rng.permutation(half) for _ in range(bits)], axis=1)
        apart = (bits - code @ code.T) / 2
        np.fill_diagonal(apart, bits)
        if apart.min() > distance:
            best, distance = code, apart.min()
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray  # of each bit; the mean is 1

    def losses(self, x: np.ndarray) -> np.ndarray:
        margin = x @ self.weights[:-1] + self.weights[-1]
        return np.stack([(self.trust * np.logaddexp(0, -margin * word)).sum(axis=1) for word in self.code], axis=1)


def train(rows: DataFrame, text: str, label: str, key: str, per_language: int = 500) -> LanguageModel:
    """Learn from at most about ``per_language`` rows of each label."""
    sample = sample_per_class(rows.where(F.col(text).isNotNull()), label, key, per_language)

    def features(batches):
        for batch in batches:
            x = list(trigram_features(batch["text"]))
            yield pd.DataFrame({"label": batch["label"], "x": [row.tobytes() for part in x for row in part]})

    got = (
        sample.select(F.col(label).alias("label"), F.col(text).alias("text"))
        .mapInPandas(features, "label string, x binary")
        .toPandas()
        .sort_values(["label", "x"])
    )
    languages = sorted(got["label"].unique())
    code = codewords(len(languages)) if languages else np.zeros((0, 1))
    if len(languages) < 2:
        return LanguageModel(languages, code, np.zeros((BUCKETS + 1, code.shape[1]), np.float32), np.ones(code.shape[1]))
    x = np.frombuffer(b"".join(got["x"]), np.float32).reshape(len(got), BUCKETS)
    y = (code[np.searchsorted(languages, got["label"])] > 0).astype(np.float32)
    weights = fit_logistic(x, y, l2=1e-5, steps=150)
    right = ((sigmoid(x @ weights[:-1] + weights[-1]) > 0.5) == (y > 0.5)).mean(axis=0)
    trust = np.maximum(right - 0.5, 0.01)
    return LanguageModel(languages, code, weights, trust / trust.mean())


def predict(rows: DataFrame, text: str, model: LanguageModel, margin: float = 0.2) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous``.

    Texts that are NULL or hold no letter, and all texts when nothing was
    learned, get the language ``und`` with score 0.  ``ambiguous`` is true when
    the two best languages' scores differ by less than ``margin``.
    """

    @pandas_udf("lang_pred string, score double, runner_up string, ambiguous boolean")
    def decode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*model.languages, UNDETERMINED, None], dtype=object)
        for batch in texts:
            known = batch.notna().to_numpy() & bool(model.languages)
            best, second = np.full((2, len(batch)), len(model.languages))
            score, gap = np.zeros((2, len(batch)))
            second += 1
            if known.any():
                loss = np.concatenate([model.losses(x) for x in trigram_features(batch[known])])
                share = np.exp(loss.min(axis=1, keepdims=True) - loss)
                share /= share.sum(axis=1, keepdims=True)
                order = np.argsort(-share, axis=1, kind="stable")
                best[known] = order[:, 0]
                score[known] = gap[known] = share[np.arange(len(share)), order[:, 0]]
                if len(model.languages) > 1:
                    second[known] = order[:, 1]
                    gap[known] -= share[np.arange(len(share)), order[:, 1]]
            yield pd.DataFrame(
                {"lang_pred": names[best], "score": score, "runner_up": names[second], "ambiguous": known & (gap < margin)}
            )

    letters = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    return add_fields(rows, decode(letters), ["lang_pred", "score", "runner_up", "ambiguous"])
