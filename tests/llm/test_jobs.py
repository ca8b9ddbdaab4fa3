"""The jobs over a data directory and the pipeline's stages, on small made-up tables."""

import os
import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from rxflow.llm import jobs, mixing

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder, documents):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(d[0], i % 2, int(i % 5 == 0)) for i, d in enumerate(documents) if d[0] is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def rows():
    """Every second document is of good quality, the others are mostly symbols; odd rows follow."""
    rng = random.Random(20)
    made = []
    for i in range(120):
        words = [rng.choice(["river", "stone", "light", "garden", "winter", "paper"]) + str(rng.randrange(50)) for _ in range(rng.randrange(20, 60))]
        text = " ".join(words) if i % 2 else " ## ".join(w.upper() for w in words)
        made.append((i, text, "en", "aab"[i % 3], len(text)))
    long_text = "a long line of words " * 200
    return made + [(200, None, None, None, None), (201, "", "en", None, 0), (202, long_text, "en", "a", len(long_text)), made[3], made[3]]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("corpus"), rows)


def test_quality_learns_from_other_documents_only(spark, folder, rows):
    found = jobs.document_quality(spark, folder).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    assert all(r.predicted == r.doc_id % 2 for r in found if r.held_out and r.doc_id < 200)


def test_the_mix_prefers_good_documents(spark, folder, rows):
    found = jobs.source_mix(spark, folder).collect()
    size = {r[0]: len((r[1] or "").split()) for r in rows}
    of_source, taken, target = Counter(), Counter(), {}
    for doc_id, _, _, source, _ in rows:
        of_source[source] += size[doc_id]
    source_of = {r[0]: r[3] for r in rows}
    expected = mixing.source_targets(dict(of_source))
    for r in found:
        source = source_of[r.doc_id]
        assert (r.size, r.source_size) == (size[r.doc_id], of_source[source]) and r.taken <= 2 * r.size
        assert r.target == pytest.approx(expected[source])
        taken[source] += r.taken
        target[source] = r.target
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    # Both sources are taken once and in part: the part goes to good documents for the most part.
    again = {k: [r.taken > r.size for r in found if r.doc_id < 120 and r.doc_id % 2 == k] for k in (0, 1)}
    assert sum(again[1]) / len(again[1]) > sum(again[0]) / len(again[0]) + 0.2
    assert sorted(map(tuple, found)) == sorted(map(tuple, jobs.source_mix(spark, folder).collect()))


def test_a_stored_ledger_is_continued(spark, folder, tmp_path):
    ledger = str(tmp_path / "ledger")
    first, again = (sorted(map(tuple, jobs.document_secrets(spark, folder, ledger).collect())) for _ in range(2))
    stored = spark.read.option("recursiveFileLookup", "true").parquet(ledger)
    # A NULL text counts as an empty one.
    assert first == again and stored.count() == 122


def test_each_stage_hands_documents_on(spark, folder, rows):
    docs = jobs.table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        ids = Counter(r.doc_id for r in kept.select("doc_id").collect())
        if name == "secrets":
            assert ids == Counter(r[0] for r in rows)
        if name == "near-duplicates":
            assert max(ids.values()) == 1 and {0, 1, 2, 3, 200, 202} <= set(ids)


def test_stages_take_empty_tables(spark, tmp_path):
    folder = write(spark, tmp_path / "none", [])
    assert os.environ["TOKENIZER_DIR"] and corpus_pipeline.run(spark, folder).count() == 0
