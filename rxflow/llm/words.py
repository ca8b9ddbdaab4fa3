"""Words of many texts at once, as arrays of numbers.

A word is a stretch of characters other than space, tab, line feed, vertical
tab, form feed and carriage return, which is how Python splits bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd


def chunks(texts: Iterable[str | None], size: int = 2_000_000) -> Iterator[list[str]]:
    """Whole texts in lists of about ``size`` characters; a longer text has a list of
    its own.  NULL texts are empty."""
    chunk, total = [], 0
    for text in texts:
        text = text or ""
        if chunk and total + len(text) > size:
            yield chunk
            chunk, total = [], 0
        chunk.append(text)
        total += len(text)
    if chunk:
        yield chunk


_BORDER = re.compile(r"(?<=\S)(?= .)", re.S)
_SPACES = re.compile(r"\s ")


def stretches(text: str) -> list[str]:
    """Cut a text before the spaces that follow a word.

    Where a space can only start a token, no token crosses such a border, and a stretch has the
    same tokens in every text."""
    if text[-1:] == " " or _SPACES.search(text):
        return _BORDER.split(text)
    start, *words = text.split(" ")
    return [start] * bool(start) + [" " + word for word in words]


def numbered(values: list[str]) -> tuple[np.ndarray, list[str]]:
    """The number of every value in the list of distinct ones, and that list."""
    distinct = list(dict.fromkeys(values))
    place = dict(zip(distinct, range(len(distinct))))
    return np.array([place[v] for v in values], np.int64), distinct


def take_ranges(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The values of several ranges, one range after the other."""
    return values[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


@dataclass
class Words:
    """``code`` is equal for equal words of one text and differs between texts;
    text ``k`` has the words from ``first[k]`` up to ``first[k + 1]``."""

    words: list[bytes]
    code: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        split = [text.encode().split() for text in texts]
        sizes = np.array([len(s) for s in split], np.int64)
        words = [word for s in split for word in s]
        code, distinct = pd.factorize(np.array(words, object))
        return cls(words, code + np.repeat(np.arange(len(texts)), sizes) * len(distinct), np.concatenate([[0], np.cumsum(sizes)]))


def names_of_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Numbers from 0 that are equal where both values are; for values from 0 to 2^31."""
    return np.unique(left.astype(np.int64) << 31 | right, return_inverse=True)[1]
