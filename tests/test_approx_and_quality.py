"""Approximate queries against exact answers; sampling and quarantine properties."""

import math
import os
import re
import tempfile
from collections import Counter
from rxflow.plans import quality
from rxflow.sources.tables import read_bronze


def test_quarantine_counts_add_up(spark, odd_dir):
    bronze = read_bronze(spark, odd_dir)
    out = tempfile.mkdtemp(prefix="rxflow-quarantine-")
    clean_path, bad_path = quality.write_quarantine(bronze, os.path.join(out, "split"))
    clean, bad = quality.read_split(spark, clean_path), quality.read_split(spark, bad_path)
    assert clean.count() + bad.count() == bronze.count()
    assert bad.count() == quality.quarantine_bad_rows(bronze).count()
    assert clean.where("reason IS NOT NULL").count() == 0
    reasons = {r[0] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"no_practice", "no_product", "bad_quantity", "bad_total_quantity", "bad_nic"}


def test_quarantine_writes_each_folder_by_one_task(spark, odd_dir, tmp_path):
    clean_path, _ = quality.write_quarantine(read_bronze(spark, odd_dir).repartition(4), str(tmp_path / "split"))
    clean = quality.read_split(spark, clean_path)
    assert len(clean.inputFiles()) == clean.select("part").distinct().count()


def test_frequent_and_rare_repeats_are_counted_alike(spark, odd_dir):
    few = read_bronze(spark, odd_dir).limit(20).localCheckpoint()
    bronze = few
    for _ in range(4):
        bronze = bronze.unionByName(few.limit(5))
    expected = Counter(tuple(r) for r in bronze.collect())
    for many in (0, 3, 100):
        found = quality.dedup_exact_repeats(bronze, many).collect()
        assert {tuple(r)[:-1]: r.copies for r in found} == expected and len(found) == len(expected)


def test_validation_shuffles_digests_instead_of_rows(spark, odd_dir):
    plan = quality.validate_bronze_rows(read_bronze(spark, odd_dir))._jdf.queryExecution().toString()
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert keys and not any("address_1" in k for k in keys)
