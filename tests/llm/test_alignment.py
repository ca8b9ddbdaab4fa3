"""Token links against a plain version with both tokenizers; all texts are made up."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from rxflow.llm import alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return definition, file.read()


def plain_tokens(text, first, second):
    """(id, bytes) of both sides for a space and the whole text."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    value = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    got = first.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(value[c] for c in t)) for i, t in zip(got.ids, got.tokens)]
    pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
    whole = (" " + text).encode()
    return (a, b) if all(b"".join(t for _, t in side) == whole for side in (a, b)) else ([], [])


def spans(tokens):
    at = 0
    for i, data in tokens:
        yield i, at, at + len(data)
        at += len(data)


def plain_alignment(texts, files):
    first, second = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    links, rows = [], []
    for text in texts:
        a, b = [list(spans(t)) for t in (plain_tokens(text, first, second) if text else ([], []))]
        links.append([(j, i) for i, s, e in a for j, x, y in b if s < y and x < e])
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ";".join(
            "|".join(",".join(str(i) for i, s, e in side if low < e <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts)
        )
        rows.append([len(a), len(b), len(cuts), len(links[-1]), groups])
    count = Counter(p for found in links for p in found)
    best = {}
    for (j, _), n in count.items():
        best[j] = max(best.get(j, 0), n)
    return [
        (*row[:4], sum(count[p] == best[p[0]] for p in found), sum(count[p] for p in found), row[4]) for row, found in zip(rows, links)
    ]


def test_links_match_a_plain_version(spark, files):
    rng = random.Random(5)
    parts = ["the", "tokenizer", "é", "über", "\U0001f600", " ", " ", " ", "  ", "\n", "\t", ".", "'s", "12", "\x85", "　", "<s>", "<|endoftext|>", "\x1c", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(300)] + [None, "", " ", "a▁b c", "the end ", "the end"]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    rows = {r.key: r for r in alignment.align(table, "id", "text", *files, keep_groups=True).collect()}
    for i, expected in enumerate(plain_alignment(texts, files)):
        r = rows[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) == expected, texts[i]
        assert r.groups_sha256 == (hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "")


def test_odd_rows(spark, odd, empty, files):
    found = alignment.align(odd, "doc_id", "text", *files).collect()
    assert len(found) == 9 and len({tuple(r) for r in found if r.key == 1}) == 1
    assert all((r.n_a > 0) == (r.groups_sha256 != "") for r in found)
    assert alignment.align(empty, "doc_id", "text", *files).count() == 0
