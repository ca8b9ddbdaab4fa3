"""Practice history jobs checked against brute-force Python versions."""

import datetime as dt

from pyspark.sql import functions as F

from rxflow.plans import practices
from rxflow.schemas import BRONZE_SCHEMA, SOURCE_FIELDS
from rxflow.sources.tables import read_bronze


def _rows(spark, records):
    """Bronze rows from dicts; unspecified fields are NULL."""
    out = []
    for r in records:
        out.append(tuple(r.get(c) for c in SOURCE_FIELDS) + (r["data_load"], r.get("part")))
    return spark.createDataFrame(out, BRONZE_SCHEMA)


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in pairs:
        if node in parent:
            by_key.setdefault(key, []).append(node)
    for members in by_key.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    result = {}
    for members in groups.values():
        for n in members:
            result[n] = (min(members), len(members))
    return result


def test_entity_resolution_matches_union_find(spark, odd_dir):
    bronze = read_bronze(spark, odd_dir)
    got = {r.practice_code: (r.entity_code, r.group_size) for r in practices.practice_entity_resolution(bronze).collect()}
    ident = practices.identified_practice_rows(bronze)
    nodes = {r[0] for r in ident.select("practice_code").distinct().collect()}
    pairs = [
        (r[0], r[1])
        for r in ident.select("practice_code", practices.postcode_key().alias("k"))
        .where(F.col("k").isNotNull())
        .distinct()
        .collect()
    ]
    assert got == _union_find(pairs, nodes)


def test_entity_resolution_links_transitively(spark):
    d = dt.date(2020, 1, 1)
    # Made-up practices: A-B share a postcode (one written with a no-break
    # space), B-C another (spacing and case differ), D stands alone with an
    # empty postcode.
    records = [
        {"practice_code": "C", "postcode": "ab1 2cd", "regional_office_name": "NORTH", "data_load": d},
        {"practice_code": "B", "postcode": "AB1 2CD", "regional_office_name": "NORTH", "data_load": d},
        {"practice_code": "B", "postcode": "ZZ9\u00a09ZZ", "regional_office_name": "NORTH", "data_load": d},
        {"practice_code": "A", "postcode": "ZZ99ZZ", "regional_office_name": None, "data_load": d},
        {"practice_code": "D", "postcode": " ", "regional_office_name": "NORTH", "data_load": d},
        {"practice_code": "E", "postcode": "ZZ99ZZ", "regional_office_name": "Unidentified ", "data_load": d},
    ]
    got = sorted(tuple(r) for r in practices.practice_entity_resolution(_rows(spark, records)).collect())
    assert got == [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1)]


def test_register_merge_month_by_month_equals_one_shot(spark, small_dir):
    bronze = read_bronze(spark, small_dir)
    attrs = practices.practice_month_attributes(bronze).cache()
    months = sorted(r[0] for r in attrs.select("month").distinct().collect())[-6:]
    base = attrs.where(F.col("month") < months[0])
    register = practices.merge_into_register(practices.empty_register(spark), base)
    for m in months:
        register = practices.merge_into_register(register, attrs.where(F.col("month") == m))
    # Merging an old month again changes nothing.
    again = practices.merge_into_register(register, attrs.where(F.col("month") == months[2]))
    one_shot = practices.merge_practice_register(bronze)
    cols = one_shot.columns
    assert sorted(register.select(cols).collect()) == sorted(one_shot.collect())
    assert sorted(again.select(cols).collect()) == sorted(one_shot.collect())
    attrs.unpersist()


def test_history_rerun_on_more_months_only_closes_or_adds(spark, small_dir, tmp_path):
    bronze = read_bronze(spark, small_dir)
    cut = dt.date(2020, 1, 1)
    path = str(tmp_path / "history")
    before = practices.store_practice_history(spark, bronze.where(F.col("data_load") < F.lit(cut)), path)
    old = {(r.practice_code, r.valid_from): r for r in before.collect()}
    after = practices.store_practice_history(spark, bronze, path)
    new = {(r.practice_code, r.valid_from): r for r in after.collect()}
    attrs = practices.PRACTICE_ATTRIBUTES
    for key, r in old.items():
        assert key in new, key
        n = new[key]
        assert [r[a] for a in attrs] == [n[a] for a in attrs]
        if r.valid_to is not None:
            assert n.valid_to == r.valid_to
        else:
            assert n.valid_to is None or n.valid_to >= cut
    assert all(k[1] >= cut for k in set(new) - set(old))


def test_stored_register_merge_twice_changes_nothing(spark, small_dir, tmp_path):
    bronze = read_bronze(spark, small_dir)
    attrs = practices.practice_month_attributes(bronze)
    root = str(tmp_path / "register")
    first = sorted(practices.store_register(spark, root, attrs).drop("version").collect())
    last_month = attrs.where(F.col("month") == attrs.select(F.max("month")).first()[0])
    second = sorted(practices.store_register(spark, root, last_month).drop("version").collect())
    assert first == second


def test_interrupted_version_does_not_block_the_next(spark, small_dir, tmp_path):
    attrs = practices.practice_month_attributes(read_bronze(spark, small_dir))
    root = tmp_path / "register"
    # What a write leaves behind when it stops before its commit.
    (root / "version=1" / "attempt=astopped" / "_temporary" / "0").mkdir(parents=True)
    first = sorted(practices.store_register(spark, str(root), attrs).collect())
    (root / "version=2" / "attempt=astopped" / "_temporary" / "0").mkdir(parents=True)
    assert first and sorted(practices.store_register(spark, str(root), attrs).collect()) == first


def test_top_pairs_with_tiles_equals_brute_force(spark, small_dir, monkeypatch):
    from itertools import combinations

    from rxflow.operators import baskets

    bronze = read_bronze(spark, small_dir)
    rows = bronze.where("practice_code IS NOT NULL AND practice_code <> '-' AND bnf_code IS NOT NULL")
    brute = {}
    groups = {}
    for code, month, item in rows.select("practice_code", "data_load", "bnf_code").distinct().collect():
        groups.setdefault((code, month), set()).add(item)
    for items in groups.values():
        for a, b in combinations(sorted(items), 2):
            brute[(a, b)] = brute.get((a, b), 0) + 1
    expected = sorted(brute.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    expected = [(i + 1, a, b, n) for i, ((a, b), n) in enumerate(expected)]
    # Small sizes spread the items over several tiles.
    for first, tile in ((256, 2048), (4, 24)):
        monkeypatch.setattr(baskets, "FIRST_ITEMS", first)
        monkeypatch.setattr(baskets, "ITEMS_PER_TILE", tile)
        monkeypatch.setattr(baskets, "BASKETS_PER_BLOCK", 64)
        got = baskets.top_pairs(rows, ["practice_code", "data_load"], "bnf_code", 5)
        assert [tuple(r) for r in got.select("rank", "item_a", "item_b", "n_baskets").collect()] == expected


def test_cosine_neighbours_match_brute_force_across_blocks(spark, small_dir):
    import numpy as np

    from rxflow.operators.similarity import top_k_cosine
    from rxflow.plans.models import practice_vectors

    vectors, _ = practice_vectors(read_bronze(spark, small_dir), "unit")
    rows = vectors.collect()
    ids = np.array([r.practice_code for r in rows])
    mat = np.array([r.v for r in rows])
    sims = np.round(mat @ mat.T, 12)
    expected = []
    for i, pid in enumerate(ids):
        cand = [(-sims[i, j], ids[j]) for j in range(len(ids)) if j != i]
        for rank, (neg, nid) in enumerate(sorted(cand)[:5], start=1):
            expected.append((pid, rank, nid, -neg))
    # A tiny block size forces many pairs of blocks.
    got = top_k_cosine(vectors, 5, id_col="practice_code", vec_col="v", block_rows=7)
    got = sorted(tuple(r) for r in got.collect())
    assert [g[:3] for g in got] == [e[:3] for e in sorted(expected)]
    assert all(abs(g[3] - e[3]) < 1e-9 for g, e in zip(got, sorted(expected)))
