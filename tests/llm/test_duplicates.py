"""Near-duplicates and fingerprints against brute force."""

import random
import re
from collections import Counter

import numpy as np
import xxhash

from rxflow.llm import fingerprints, shards, simhash, vectors


def groups_of(n, linked):
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    return label


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centre = rng.standard_normal((30, 16))
    x = centre[rng.integers(0, 30, 240)] + rng.standard_normal((240, 16)) * rng.choice([0.0, 0.05, 0.2], (240, 1))
    x = x.astype(np.float32).astype(float)
    label = rng.integers(0, 3, 240)
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label))]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(close, False)
    group = groups_of(240, lambda i, j: close[i, j])
    found = vectors.near_duplicates(spark.createDataFrame(rows, "id long, v array<float>, label int"), "id", "v", "label")
    got = {r.id: (r.n_links, r.component_id, r.kept) for r in found.collect()}
    assert got == {i: (int(close[i].sum()), group[i], group[i] == i) for i in range(240)}


def test_unusable_vectors_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], None), (4, None, 1), (5, [0.0, 0.0], 1), (6, [1.0, None], 1),
            (7, [float("nan"), 1.0], 1), (8, [], 1), (9, [1.0], 1), (None, [0.0, 1.0], 1), (1, [1.0, 0.0], 1)]
    table = spark.createDataFrame(rows, "id long, v array<double>, label int")
    found = sorted((r.id or 0, r.n_links, r.component_id or 0) for r in vectors.near_duplicates(table, "id", "v", "label").collect())
    assert found == [(0, 0, 0), (1, 2, 1), (1, 2, 1), (2, 2, 1), *[(i, 0, i) for i in range(3, 10)]]
    assert vectors.near_duplicates(table.where("id > 99"), "id", "v", "label").count() == 0


def test_columns_of_vectors_may_have_any_name(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], 1, "x", "y", "z")], "id long, v array<double>, label int, _links string, `a.b` string, kept string")
    found = vectors.near_duplicates(table, "id", "v", "label")
    assert found.columns == ["id", "v", "label", "_links", "a.b", "n_links", "component_id", "kept"]
    assert found.first()[3:] == ("x", "y", 0, 1, True)


def test_split_shards_bring_every_pair_together_once(spark):
    rows = spark.range(60).selectExpr("id", "id % 2 as k")
    split = shards.split_shards(rows, ["k"], "id", limit=7).toPandas().sort_values(shards.GROUP).reset_index(drop=True)
    met = Counter()
    for i, j in shards.pairs_in_groups(shards.group_bounds(split), most=50):
        ok = shards.met_here(split, i, j)
        met.update(tuple(sorted(p)) for p in zip(split["id"][i[ok]], split["id"][j[ok]]))
    assert met == Counter((a, b) for a in range(60) for b in range(a + 1, 60) if (a - b) % 2 == 0)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One  two\tthree FOUR five\nsix É"
    words = "one two three four five six É".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(4)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 4)
    assert simhash.fingerprint(text, 4) % (1 << 64) == expected
    assert simhash.fingerprint("a b", 4) % (1 << 64) == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \n", 4) == 0


def test_vantage_tree_finds_all_close_pairs(monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 8)
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 1 << 63, 300).astype(np.uint64)
    codes = np.concatenate([codes, codes[:150] ^ (np.uint64(1) << rng.integers(0, 60, 150).astype(np.uint64))])
    everyone = np.arange(len(codes))
    near = np.bitwise_count(codes[:, None] ^ codes) <= 4
    found = {tuple(sorted(p)) for i, j in simhash.close_pairs(codes, everyone, None, 4) for p in zip(i.tolist(), j.tolist())}
    assert found == {(i, j) for i, j in zip(*np.nonzero(near)) if i < j}
    across = {(a, b) for i, j in simhash.close_pairs(codes, everyone[:300], everyone[300:], 4) for a, b in zip(i.tolist(), j.tolist())}
    assert across == {(i, j) for i, j in zip(*np.nonzero(near)) if i < 300 <= j}


def test_texts_match_all_pairs_and_one_stays(spark, odd, odd_rows, empty):
    rng = random.Random(6)
    base = [" ".join(rng.choice("abcdefgh") * 3 + str(rng.randrange(99)) for _ in range(80)) for _ in range(25)]
    texts = [t if rng.random() < 0.3 else t + " " + str(rng.randrange(9)) for t in base * 3]
    prints = np.array([simhash.fingerprint(t, 4) for t in texts]).view(np.uint64)
    group = groups_of(75, lambda i, j: np.bitwise_count(prints[i] ^ prints[j]) <= 4)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = simhash.near_duplicates(table, "doc_id", "text")
    assert {r.key: r.component_id for r in found.collect()} == dict(enumerate(group))
    assert sorted(r.doc_id for r in simhash.keep_one(table, found, "doc_id", "text").collect()) == sorted(set(group))

    kept = simhash.keep_one(odd, simhash.near_duplicates(odd, "doc_id", "text"), "doc_id", "text")
    assert kept.columns == odd.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 5, 7]
    assert simhash.near_duplicates(empty, "doc_id", "text").count() == 0


def test_samples_agree_as_often_as_weights_overlap(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(k, k + 40)], k=200)) for k in range(0, 60, 2)]
    rows = fingerprints.signatures(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), ["id"], "text").collect()
    signature = {r.id: r.signature for r in rows}
    errors = []
    for i in range(30):
        for j in range(i):
            a, b = Counter(texts[i].split()), Counter(texts[j].split())
            share = np.mean([x == y for x, y in zip(signature[i], signature[j])])
            errors.append(share - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.05


def test_long_texts_are_not_underrated(spark):
    # The same 20,000 words once and four times: a quarter of the weight is shared.
    texts = [(k, " ".join(f"w{k // 2}x{i} " * (1 if k % 2 else 4) for i in range(20_000))) for k in range(16)]
    rows = fingerprints.signatures(spark.createDataFrame(texts, "id long, text string"), ["id"], "text").collect()
    signature = {r.id: r.signature for r in rows}
    found = [np.mean([x == y for x, y in zip(signature[k], signature[k + 1])]) for k in range(0, 16, 2)]
    assert abs(np.mean(found) - 0.25) < 0.05


def test_paired_signatures_are_those_of_the_single_texts(spark, monkeypatch):
    pairs = [("a b b c", "a b c c d"), ("a a", "a a"), ("x y", " "), (None, "z"), ("", None)]
    texts = spark.createDataFrame([(k, *pair) for k, pair in enumerate(pairs)], "id long, left string, right string")
    single = {side: {r.id: r.signature for r in fingerprints.signatures(texts, ["id"], side).collect()} for side in ("left", "right")}
    drawn, races = [], fingerprints._races
    monkeypatch.setattr(fingerprints, "_races", lambda blocks, keep: drawn.append(blocks) or races(blocks, keep))
    paired = {r.id: (r.signature_0, r.signature_1) for r in fingerprints.paired_signatures(texts, ["id"], ("left", "right")).collect()}
    assert paired == {k: (single["left"].get(k), single["right"].get(k)) for k in range(4)}
    # a once, b and c twice, d once; then a once for both, x, y and z.
    assert drawn[0].count() == 10 * fingerprints.SAMPLES // fingerprints.BLOCK


def test_words_are_counted_within_their_text(spark):
    texts = spark.createDataFrame([(1, "a b", "a c")], "id long, left string, right string")
    for signed in (fingerprints.signatures(texts, ["id"], "left"), fingerprints.paired_signatures(texts, ["id"], ("left", "right"))):
        grouped = re.findall(r"Aggregate \[([^\]]*)\]", signed._jdf.queryExecution().optimizedPlan().toString())
        # A group for each word would keep the words of all texts of a task in memory.
        assert grouped and {name.split("#")[0] for keys in grouped for name in keys.split(", ")} <= {"id", "_side", "_block"}


def test_repeated_rows_and_missing_keys_have_the_signature_of_one_text(spark):
    rows = [(1, "a b b", "a b", 1), (2, "a b b", "a b", 2), (2, "a b b", "a b", 2), (None, "a b b", "a b", 1), (3, None, "a b", 1), (4, None, " ", 1)]
    texts = spark.createDataFrame(rows, "id long, left string, right string, copies long")
    found = {r.id: r[1:] for r in fingerprints.paired_signatures(texts, ["id"], ("left", "right"), repeats="copies").collect()}
    assert found == {1: found[1], 2: found[1], None: found[1], 3: (None, found[1][1])}
