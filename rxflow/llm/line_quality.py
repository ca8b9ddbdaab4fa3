"""Content or boilerplate, line by line, with a conditional random field.

Every line with a word is described by a few shares of its characters and
words.  A linear-chain conditional random field weighs these and how likely
content and boilerplate follow themselves or each other; Viterbi decoding marks the lines of
a whole text with their likeliest sequence.  A document is kept if enough of
its words stand in content lines.

No line needs a label of its own.  Training starts from documents labelled good or
bad as a whole, gives each line the label of its document, and then lets lines of bad
documents that look like content change sides.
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
from rxflow.llm.logistic import fit_logistic
from rxflow.llm.samples import sample_rows
from rxflow.llm.words import Words, chunks, names_of_pairs

FEATURES = (
    "upper", "digits", "spaces", "sentence marks", "symbols", "other marks", "beyond ascii",
    "length", "words", "repeated neighbours", "repeated windows", "repeated line",
)
SYMBOLS = "#*$%&|<>"
WINDOW = 8
PIECE = 32

# Kinds of bytes: lower case, then FEATURES up to "beyond ascii", then later bytes
# of a character and line feeds.
_LATER, _FEED = 8, 9
_KIND = np.full(256, 7, np.uint8)
_KIND[:128] = 6
_KIND[0x80:0xC0] = _LATER
_KIND[[ord(c) for c in "abcdefghijklmnopqrstuvwxyz"]] = 0
_KIND[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
_KIND[[ord(c) for c in "0123456789"]] = 2
_KIND[[ord(c) for c in " \t\r\v\f"]] = 3
_KIND[[ord(c) for c in ".,;:'\"()-?"]] = 4
_KIND[[ord(c) for c in SYMBOLS]] = 5
_KIND[ord("\n")] = _FEED


def in_repeated_windows(words: Words, width: int = WINDOW) -> np.ndarray:
    """Whether each word is in a window of ``width`` words, a power of two, that its text has
    twice or more."""
    code, n = words.code, len(words.code)
    _, number, count = np.unique(code, return_inverse=True, return_counts=True)
    # Only places where all words of the window recur can start a repeated one.
    often = np.concatenate([[0], np.cumsum(count[number] > 1)])
    start = np.flatnonzero(often[width:] - often[:-width] == width) if n >= width else np.zeros(0, np.int64)
    own = np.searchsorted(words.first, start, side="right") == np.searchsorted(words.first, start + width - 1, side="right")
    start = start[own]
    names = number[start[:, None] + np.arange(width)]
    while names.shape[1] > 1:
        half = names_of_pairs(names[:, ::2].ravel(), names[:, 1::2].ravel())
        names = half.reshape(len(start), names.shape[1] // 2)
    _, name, times = np.unique(names.ravel(), return_inverse=True, return_counts=True)
    found = start[times[name] > 1]
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, found, 1)
    np.add.at(steps, found + width, -1)
    return np.cumsum(steps[:-1]) > 0


@dataclass
class Lines:
    """The lines with a word of some texts; text ``k`` has those from ``first[k]`` up
    to ``first[k + 1]``.  ``measures`` has a row of plain counts per text."""

    features: np.ndarray
    n_words: np.ndarray
    first: np.ndarray
    measures: np.ndarray

    MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    @classmethod
    def of(cls, texts: list[str]) -> Lines:
        words = Words.of(texts)
        # Joined by line feeds, all lines of all texts follow each other.
        kind = _KIND[np.frombuffer("\n".join(texts).encode(), np.uint8)]
        line = np.cumsum(kind == _FEED) - (kind == _FEED)
        split = [text.split("\n") for text in texts]
        n_lines = np.array([len(s) for s in split], np.int64)
        total = int(n_lines.sum())
        counts = np.bincount(line * 10 + kind, minlength=10 * total).reshape(total, 10)

        letter = (kind != 3) & (kind != _FEED)
        begins = np.flatnonzero(letter & ~np.concatenate([[False], letter[:-1]]))
        of_word = line[begins]
        n_words = np.bincount(of_word, minlength=total)
        window = in_repeated_windows(words)
        next_same = np.zeros(len(window), bool)
        next_same[1:] = (words.code[1:] == words.code[:-1]) & (of_word[1:] == of_word[:-1])

        repeated = np.zeros(total, bool)
        at = 0
        for lines in split:
            seen = set()
            for text in lines:
                if text in seen:
                    repeated[at] = n_words[at] > 0
                else:
                    seen.add(text)
                at += 1

        size = np.maximum(counts[:, :_LATER].sum(axis=1), 1)
        per_word = np.maximum(n_words, 1)
        features = np.column_stack([
            counts[:, 1:_LATER] / size[:, None], np.log1p(size), np.log1p(n_words),
            np.bincount(of_word, next_same, total) / per_word, np.bincount(of_word, window, total) / per_word, repeated,
        ])
        text_of = np.repeat(np.arange(len(texts)), n_lines)
        chars = counts[:, :_LATER].sum(axis=1) - counts[:, 3]
        measures = np.column_stack([
            np.bincount(text_of, v, len(texts)).astype(np.int64)
            for v in (n_words, chars, counts[:, 5], repeated, np.bincount(of_word, window, total))
        ])
        filled = n_words > 0
        first = np.concatenate([[0], np.cumsum(np.bincount(text_of, filled, len(texts)).astype(np.int64))])
        return cls(features[filled], n_words[filled], first, measures)


@dataclass
class LineModel:
    """``weights`` score a line as content, after ``centre`` and ``scale``; the last is
    a constant.  ``moves[a, b]`` scores a line of kind b after one of kind a; 1 is content."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def gains(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) / self.scale @ self.weights[:-1] + self.weights[-1]

    def decode(self, gains: list[float]) -> list[bool]:
        """The likeliest sequence of content (True) and boilerplate, ties as content."""
        if not gains:
            return []
        (stay, rise), (fall, keep) = self.moves.tolist()
        worse, better, came = 0.0, gains[0], []
        for gain in gains[1:]:
            down, up = fall + better >= stay + worse, keep + better >= rise + worse
            came.append((down, up))
            worse, better = (fall + better if down else stay + worse), (keep + better if up else rise + worse) + gain
        marks = [better >= worse]
        for pointers in reversed(came):
            marks.append(pointers[marks[-1]])
        return marks[::-1]


def _expected(gains: np.ndarray, moves: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over padded sequences, one per column: the chance of content
    per line and the expected number of each move."""
    length, n = gains.shape
    score = np.stack([np.zeros_like(gains), gains], axis=1)
    ahead, behind = np.zeros((length, 2, n)), np.zeros((length, 2, n))
    ahead[0] = score[0]
    for t in range(1, length):
        step = np.logaddexp(ahead[t - 1, 0] + moves[0][:, None], ahead[t - 1, 1] + moves[1][:, None]) + score[t]
        ahead[t] = np.where(real[t], step, ahead[t - 1])
    for t in range(length - 2, -1, -1):
        later = score[t + 1] + behind[t + 1]
        behind[t] = np.where(real[t + 1], np.logaddexp(moves[:, :1] + later[0], moves[:, 1:] + later[1]), 0.0)
    total = np.logaddexp(ahead[-1, 0], ahead[-1, 1])
    content = np.exp(ahead[:, 1] + behind[:, 1] - total) * real
    later = score + behind
    pairs = [[(np.exp(ahead[:-1, i] + moves[i, j] + later[1:, j] - total) * real[1:]).sum() for j in (0, 1)] for i in (0, 1)]
    return content, np.array(pairs)


def fit(sequences: list[np.ndarray], labels: list[np.ndarray], model: LineModel, steps: int = 60, rate: float = 0.05, l2: float = 1e-3) -> LineModel:
    """Maximise the likelihood of the labelled sequences by gradient steps from a first model."""
    d, n, length = len(FEATURES), len(sequences), max(map(len, sequences))
    x, y, real = np.zeros((length, n, d + 1)), np.zeros((length, n)), np.zeros((length, n), bool)
    for k, (rows, label) in enumerate(zip(sequences, labels)):
        x[: len(rows), k, :-1] = (rows - model.centre) / model.scale
        x[: len(rows), k, -1] = 1.0
        y[: len(rows), k], real[: len(rows), k] = label, True
    seen = np.bincount((2 * y[:-1] + y[1:]).astype(int)[real[1:]], minlength=4).reshape(2, 2)
    point, mean, square = np.concatenate([model.weights, model.moves.ravel()]), np.zeros(d + 5), np.zeros(d + 5)
    lines = x.reshape(-1, d + 1)
    for t in range(1, steps + 1):
        content, moved = _expected(x @ point[: d + 1], point[d + 1 :].reshape(2, 2), real)
        slope = np.concatenate([((y - content) * real).ravel() @ lines, (seen - moved).ravel()]) / real.sum() - l2 * point
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        point = point + rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return LineModel(model.centre, model.scale, point[: d + 1], point[d + 1 :].reshape(2, 2))


def train(rows: DataFrame, text: str, label: str, key: str, examples: int = 4000, pieces: int = 8, turns: int = 2) -> LineModel:
    """Learn from at most about ``examples`` documents labelled 1 (good) or 0 (bad), and from
    each at most ``pieces`` stretches of ``PIECE`` lines, spread over the text.

    Without a document of each label, the model marks every line as content."""
    labelled = rows.where(F.col(label).isin(0, 1)).select(
        F.col(text).alias("text"), F.col(label).cast("int").alias("label"), F.col(key).alias("key")
    )

    def describe(batches):
        for batch in batches:
            label, got = iter(batch["label"]), []
            for texts in chunks(batch["text"]):
                lines = Lines.of(texts)
                for a, b in zip(lines.first, lines.first[1:]):
                    y, starts = next(label), np.arange(a, b, PIECE)
                    spread = np.unique(np.linspace(0, len(starts) - 1, pieces).astype(int)) if len(starts) else []
                    got += [(y, lines.features[s : min(s + PIECE, b)].ravel()) for s in starts[spread]]
            yield pd.DataFrame(got, columns=["label", "x"])

    got = sample_rows(labelled, "key", examples).select("text", "label").mapInPandas(describe, "label int, x array<double>").toPandas()
    sequences = [np.asarray(x, float).reshape(-1, len(FEATURES)) for x in got["x"]]
    good = got["label"].to_numpy() == 1
    if good.all() or not good.any():
        d = len(FEATURES)
        return LineModel(np.zeros(d), np.ones(d), np.zeros(d + 1), np.zeros((2, 2)))
    # Tasks may end in any order.
    order = sorted(range(len(good)), key=lambda k: (good[k], sequences[k].tobytes()))
    sequences, good = [sequences[k] for k in order], good[order]
    every, of_good = np.concatenate(sequences), np.repeat(good, [len(s) for s in sequences])
    centre, scale = every.mean(axis=0), np.maximum(every.std(axis=0), 1e-3)
    # Line by line first: lines of bad documents take the side they look like.
    every, content = (every - centre) / scale, of_good
    for _ in range(turns + 1):
        weights = fit_logistic(every, content[:, None].astype(float))[:, 0]
        content = of_good | (every @ weights[:-1] + weights[-1] >= 0)
    labels = np.split(content, np.cumsum([len(s) for s in sequences])[:-1])
    return fit(sequences, labels, LineModel(centre, scale, weights, np.zeros((2, 2))))


def judge(rows: DataFrame, text: str, model: LineModel) -> DataFrame:
    """Add plain counts of every whole text, ``marks`` and ``content_share``.

    The counts are ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that repeat an earlier line) and
    ``n_repeat_words`` (words in windows of eight words that occur twice or more).
    ``marks`` has a letter for each line with a word, c for content and b for
    boilerplate; ``content_share`` is the share of words in content lines, 0 for
    NULL and blank texts.  Columns of these names are replaced."""
    names = [*Lines.MEASURES, "marks", "content_share"]

    @pandas_udf(", ".join(f"{m} long" for m in Lines.MEASURES) + ", marks string, content_share double")
    def look(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            got = []
            for texts in chunks(batch):
                lines = Lines.of(texts)
                gains = model.gains(lines.features)
                for k, measures in enumerate(lines.measures.tolist()):
                    a, b = lines.first[k], lines.first[k + 1]
                    marks = model.decode(gains[a:b].tolist())
                    content = int(lines.n_words[a:b][marks].sum()) if marks else 0
                    got.append((*measures, "".join(["bc"[m] for m in marks]), content / max(measures[0], 1)))
            yield pd.DataFrame(got, columns=names)

    return add_fields(rows, look(text), names)
