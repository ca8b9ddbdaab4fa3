"""Periodic runs: stretches of a text that say the same words over and over.

A run has a smallest period q, is at least twice as long as it and at least
``LEAST`` words long, and no neighbouring word extends it.  Every word of a run
therefore occurs twice within it.  A word that occurs only once within its segment of the text splits
the segment, since no run can contain it; this repeats until every word left has a
partner.  The surviving segments are scanned lag by lag: a run of period q holds
q neighbouring places where the words q apart agree, so only every q-th place
needs a look, and a whole scan takes about n log n looks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from rxflow.llm.columns import add_fields
from rxflow.llm.words import Words, chunks, names_of_pairs

LEAST = 12
PASSES = 10
LOOKS = 2_000_000
RUNS = "array<struct<start:long,length:long,period:long>>"


def _neighbours(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the same word before and after each place; -1 and the number
    of places where there is none."""
    order = np.argsort(code, kind="stable")
    same = code[order[1:]] == code[order[:-1]]
    before, after = np.full(len(code), -1), np.full(len(code), len(code))
    before[order[1:][same]], after[order[:-1][same]] = order[:-1][same], order[1:][same]
    return before, after


def _split_inwards(low: int, high: int, before: np.ndarray, after: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Split one segment to the end, looking for single words from both ends
    inwards: a split costs as much as its smaller part is long."""
    todo = [(low, high)]
    while todo:
        low, high = todo.pop()
        done, step, cut = 0, 64, None
        while high - low >= least and cut is None:
            if 2 * done >= high - low:
                yield low, high
                break
            for a, b in ((low + done, min(low + done + step, high)), (max(high - done - step, low), high - done)):
                single = np.flatnonzero((before[a:b] < low) & (after[a:b] >= high))
                if len(single):
                    cut = a + int(single[0])
                    todo += [(low, cut), (cut + 1, high)]
                    break
            done, step = done + step, 2 * step


def segments(code: np.ndarray, first: np.ndarray, least: int = LEAST) -> np.ndarray:
    """Start and end of every segment in which all words occur twice or more."""
    before, after = _neighbours(code)
    bounds = np.stack([first[:-1], first[1:]], axis=1)
    for _ in range(PASSES):
        bounds = bounds[bounds[:, 1] - bounds[:, 0] >= least]
        sizes = bounds[:, 1] - bounds[:, 0]
        low, high = np.repeat(bounds[:, 0], sizes), np.repeat(bounds[:, 1], sizes)
        at = low + np.arange(len(low)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        single = (before[at] < low) & (after[at] >= high)
        if not single.any():
            return bounds
        cuts = at[single]
        bounds = np.stack([np.sort(np.concatenate([bounds[:, 0], cuts + 1])), np.sort(np.concatenate([bounds[:, 1], cuts]))], axis=1)
    found = [s for low, high in bounds.tolist() for s in _split_inwards(low, high, before, after, least)]
    return np.array(sorted(found), np.int64).reshape(-1, 2)


def _agreement(names: list[np.ndarray], p: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many places before ``p``, and from it on, agree with those ``q`` later."""
    back, on = np.zeros(len(p), np.int64), np.zeros(len(p), np.int64)
    for level in range(len(names) - 1, -1, -1):
        name, size = names[level], 1 << level
        on += size * (name[np.minimum(p + on, len(name) - 1)] == name[np.minimum(p + q + on, len(name) - 1)])
        at = p - back - size
        back += size * ((at >= 0) & (name[np.maximum(at, 0)] == name[np.maximum(at + q, 0)]))
    return back, on


def scan(code: np.ndarray, bounds: np.ndarray, least: int = LEAST) -> np.ndarray:
    """``start, length, period`` of every run within the segments, in this order."""
    if not len(bounds):
        return np.zeros((0, 3), np.int64)
    # The segments one after the other, each closed by a value of its own.
    sizes = bounds[:, 1] - bounds[:, 0] + 1
    begin = np.cumsum(sizes) - sizes
    at = np.repeat(bounds[:, 0] - begin, sizes) + np.arange(sizes.sum())
    word = code[np.minimum(at, len(code) - 1)]
    word[begin + sizes - 1] = code.max() + 1 + np.arange(len(bounds))
    names = [np.unique(word, return_inverse=True)[1]]
    while 2 << (len(names) - 1) < sizes.max():
        last, half = names[-1], 1 << (len(names) - 1)
        names.append(names_of_pairs(last, np.concatenate([last[half:], np.zeros(half, last.dtype)])[: len(last)]))

    # One entry per segment and lag, then one per place to look at.
    lags = (sizes - 1) // 2
    lag = np.arange(lags.sum()) - np.repeat(np.cumsum(lags) - lags, lags) + 1
    start, size = np.repeat(begin, lags), np.repeat(sizes - 1, lags)
    looks = -(-(size - lag) // lag)
    slices = np.searchsorted(np.cumsum(looks), np.arange(0, looks.sum() + LOOKS, LOOKS))
    found = []
    for a, b in zip(slices, [*slices[1:], len(looks)]):
        n = looks[a:b]
        q = np.repeat(lag[a:b], n)
        p = np.repeat(start[a:b], n) + q * (np.arange(len(q)) - np.repeat(np.cumsum(n) - n, n))
        same = names[0][p] == names[0][p + q]
        p, q = p[same], q[same]
        back, on = _agreement(names, p, q)
        length = back + on + q
        runs = length >= np.maximum(least, 2 * q)
        found.append(np.stack([(p - back)[runs], length[runs], q[runs]], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    # A run also agrees at multiples of its period; the smallest comes first.
    runs = runs[np.unique(runs[:, :2], axis=0, return_index=True)[1]]
    runs[:, 0] = at[runs[:, 0]]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _repeated(runs: np.ndarray, n: int) -> np.ndarray:
    """Whether each place is in a run, after that run's first period."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(steps[:-1]) > 0


def find(rows: DataFrame, text: str, least: int = LEAST) -> DataFrame:
    """Add ``n_words``, ``runs`` (start, length and period in words, by start and
    period) and ``collapsed``: the words joined by single spaces, where of each run only the
    first period is left.  Runs may overlap; a word goes if any run repeats it.
    NULL and blank texts have no words, no runs and an empty ``collapsed``.
    Columns of these names are replaced."""

    @pandas_udf(f"n_words long, runs {RUNS}, collapsed string")
    def look(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            got = []
            for texts in chunks(batch):
                words = Words.of(texts)
                runs = scan(words.code, segments(words.code, words.first, least), least)
                gone = _repeated(runs, len(words.words))
                of_text = np.searchsorted(runs[:, 0], words.first)
                for k in range(len(texts)):
                    a, b = int(words.first[k]), int(words.first[k + 1])
                    own = runs[of_text[k] : of_text[k + 1]].tolist()
                    left = words.words[a:b] if not own else [w for w, g in zip(words.words[a:b], gone[a:b].tolist()) if not g]
                    got.append((b - a, [{"start": s - a, "length": n, "period": q} for s, n, q in own], b" ".join(left).decode()))
            yield pd.DataFrame(got, columns=["n_words", "runs", "collapsed"])

    return add_fields(rows, look(text), ["n_words", "runs", "collapsed"])
