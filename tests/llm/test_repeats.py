"""Periodic runs against a plain search; all texts are made up."""

import random

import numpy as np

from rxflow.llm import repeats
from rxflow.llm.words import Words


def runs_by_definition(words, least=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i) + 1
    return [(s, n, q) for (s, n), q in sorted(found.items(), key=lambda f: (f[0][0], f[1]))]


def made_up_texts(rng, n):
    for _ in range(n):
        words = []
        while len(words) < rng.randrange(90):
            part = [rng.choice("a a\0 b c d e f g".split()[: rng.randrange(1, 9)]) for _ in range(rng.randrange(1, 9))]
            words += part * rng.randrange(1, 7) + part[: rng.randrange(len(part))]
        yield words


def test_runs_match_the_definition():
    texts = [*made_up_texts(random.Random(3), 600), [], ["a"], ["a"] * 5000]
    words = Words.of([" ".join(t) for t in texts])
    found = repeats.scan(words.code, repeats.segments(words.code, words.first))
    k = np.searchsorted(words.first, found[:, 0], side="right") - 1
    for i, text in enumerate(texts[:-1]):
        own = found[k == i]
        assert [(s - words.first[i], n, q) for s, n, q in own.tolist()] == runs_by_definition(text), text
    assert found[k == len(texts) - 1][:, 1:].tolist() == [[5000, 1]]


def test_long_chains_of_splits_end():
    # Each split leaves one more single word behind.
    pairs = [w for i in range(60_000) for w in (i, i - 2)]
    words = Words.of([" ".join(map(str, pairs + [7] * 30))])
    bounds = repeats.segments(words.code, words.first)
    assert repeats.scan(words.code, bounds)[:, 1:].tolist() == [[30, 1]]


def test_texts_are_collapsed(spark, odd, empty):
    text = "so é " + "one\ttwo \n" * 9 + "one end\x85 x" + " y" * 12
    rows = repeats.find(spark.createDataFrame([(text, 1)], "text string, runs int"), "text").collect()
    assert rows[0].collapsed == "so é one two end\x85 x y" and rows[0].n_words == 35
    assert [tuple(r) for r in rows[0].runs] == [(2, 19, 2), (23, 12, 1)]
    found = repeats.find(odd, "text").collect()
    assert len(found) == 9 and {r.collapsed for r in found if not (r.text or "").split()} == {""}
    assert all(r.collapsed == " ".join(r.text.split()) for r in found if r.text)
    assert repeats.find(empty, "text").count() == 0
