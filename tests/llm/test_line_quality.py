"""Line marks and text counts against plain versions; all texts are made up."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxflow.llm import line_quality
from rxflow.llm.line_quality import FEATURES, Lines

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_counts(text):
    words, lines = WORD.findall(text), text.split("\n")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    repeated = sum(1 for i, line in enumerate(lines) if WORD.search(line) and line in lines[:i])
    return [len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), repeated, len(inside)]


def test_counts_match_a_plain_version():
    rng = random.Random(1)
    parts = ["a", "b", "é#", " ", " ", " ", "\n", "\n", "\x85", "\t", "a b a b a b a b a", "<\U0001f600|", "\r"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]
    assert Lines.of(texts).measures.tolist() == [plain_counts(t) for t in texts]


def test_decoding_finds_the_best_sequence():
    rng = np.random.default_rng(2)
    for _ in range(40):
        model = line_quality.LineModel(np.zeros(1), np.ones(1), np.zeros(2), rng.normal(size=(2, 2)))
        gains = rng.normal(size=7)

        def score(marks):
            return sum(g for g, m in zip(gains, marks) if m) + sum(model.moves[int(a), int(b)] for a, b in zip(marks, marks[1:]))

        assert score(model.decode(gains.tolist())) == pytest.approx(max(map(score, itertools.product([False, True], repeat=7))))


def test_expectations_match_a_sum_over_all_sequences():
    rng = np.random.default_rng(3)
    gains, moves = rng.normal(size=(2, 5)), rng.normal(size=(2, 2))
    real = np.array([[True] * 5, [True] * 3 + [False] * 2])
    content, moved = line_quality._expected(gains.T, moves, real.T)
    pairs = np.zeros((2, 2))
    for k, length in enumerate((5, 3)):
        ways = list(itertools.product([0, 1], repeat=length))
        weight = np.exp([sum(gains[k, t] * m for t, m in enumerate(w)) + sum(moves[a, b] for a, b in zip(w, w[1:])) for w in ways])
        weight /= weight.sum()
        assert content[:length, k] == pytest.approx(weight @ np.array(ways))
        for w, way in zip(weight, ways):
            for a, b in zip(way, way[1:]):
                pairs[a, b] += w
    assert moved == pytest.approx(pairs)


def made_up(rng, good):
    def prose():
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 8))) for _ in range(rng.randrange(5, 25))) + "."

    def junk():
        return rng.choice([" | ".join("menu home about".split()) + " |", "BUY NOW !! CLICK HERE !!", "x x x x x x x x x x"])

    lines = [prose() if good or rng.random() < 0.2 else junk() for _ in range(rng.randrange(2, 12))]
    return "\n".join(lines), "".join("c" if line.endswith(".") else "b" for line in lines)


def test_held_out_lines_are_marked(spark, odd, empty):
    rng = random.Random(4)
    rows = [(i, *made_up(rng, i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "id long, text string, truth string, good int")
    model = line_quality.train(table.where("id < 400"), "text", "good", "id")
    held = line_quality.judge(table.where("id >= 400"), "text", model).collect()
    right = sum(m == t for r in held for m, t in zip(r.marks, r.truth))
    assert right / sum(len(r.truth) for r in held) > 0.97
    judged = line_quality.judge(odd.withColumn("marks", F.lit(1)), "text", model).collect()
    assert len(judged) == 9 and all(r.n_words == len((r.text or "").split()) for r in judged)
    assert all(r.content_share == 0 and r.marks == "" for r in judged if not r.n_words)
    assert line_quality.judge(empty, "text", model).count() == 0


def test_without_labels_every_line_is_content(spark, odd):
    model = line_quality.train(odd.withColumn("good", F.lit(None).cast("int")), "text", "good", "doc_id")
    assert len(model.weights) == len(FEATURES) + 1
    assert all(r.content_share == 1 for r in line_quality.judge(odd, "text", model).collect() if r.n_words)
