"""Streaming jobs: restarts neither lose nor repeat rows, and the final
results equal the batch answers."""

import datetime as dt
import json
import os
import tempfile
import time

from rxflow.plans import loading, quality
from rxflow.schemas import BRONZE_COLUMNS
from rxflow.sources import landed
from rxflow.sources.tables import read_bronze, read_landed_docs
from rxflow.streaming import landed_stream

AS_OF, START = dt.date(2024, 2, 15), dt.date(2016, 1, 1)


def _land(df, folder, name):
    """Write one file into a landing folder, as an upstream writer would."""
    tmp = tempfile.mkdtemp(prefix="rxflow-stage-")
    df.coalesce(1).write.parquet(os.path.join(tmp, "x"))
    part = [f for f in os.listdir(os.path.join(tmp, "x")) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(tmp, "x", part), os.path.join(folder, f"{name}.parquet"))
    time.sleep(1.1)


def test_landed_stream_restart_equals_batch_load(spark, small_dir):
    docs = read_landed_docs(spark, small_dir).orderBy("landed_at").collect()
    root = tempfile.mkdtemp(prefix="rxflow-landed-")
    landing, work = os.path.join(root, "landing"), os.path.join(root, "work")
    append = os.path.join(root, "bronze")
    base = os.path.join(small_dir, "rx_bronze.parquet")
    schema = read_landed_docs(spark, small_dir).schema

    def run():
        loader = landed_stream.LandedToBronze(spark, [base, append], append, work, AS_OF, START)
        loader.start_query(landing, max_files_per_trigger=1).awaitTermination()
        return loader

    # First two documents land, the stream runs and stops.
    for i, row in enumerate(docs[:2]):
        _land(spark.createDataFrame([row], schema), landing, f"doc{i}")
    run()
    # The rest land; the stream restarts from its checkpoint, then settles.
    for i, row in enumerate(docs[2:], start=2):
        _land(spark.createDataFrame([row], schema), landing, f"doc{i}")
    run().settle()
    streamed = spark.read.schema(read_bronze(spark, small_dir).schema).parquet(append)

    batch_root = tempfile.mkdtemp(prefix="rxflow-batch-")
    batch = loading.load_bronze_increment(
        spark, [base, os.path.join(batch_root, "b")], os.path.join(batch_root, "b"),
        read_landed_docs(spark, small_dir), AS_OF, START,
    )
    assert sorted(streamed.select(*BRONZE_COLUMNS).collect(), key=repr) == sorted(
        batch.rows.select(*BRONZE_COLUMNS).collect(), key=repr
    )
    assert {r[0] for r in streamed.select("data_load").distinct().collect()} == {
        dt.date(2023, 9, 1),
        dt.date(2023, 10, 1),
    }


def _made_up_docs(spark, schema, chunks):
    """One landed document per (month, chunk number, item codes); made up for the test."""
    rows = []
    for i, (month, chunk_no, codes) in enumerate(chunks):
        records = [{"BNF_CODE": code, "YEAR_MONTH": month} for code in codes]
        row = dict.fromkeys(schema.names)
        row |= {
            "doc_id": i,
            "resource_id": f"RXM_{month}",
            "chunk_no": chunk_no,
            "landed_at": dt.datetime(2024, 1, 1, i),
            "body": json.dumps({"success": True, "result": {"result": {"records": records}}}),
        }
        rows.append(tuple(row[name] for name in schema.names))
    return [spark.createDataFrame([row], schema) for row in rows]


def test_late_chunk_joins_its_loaded_month_once(spark, small_dir):
    schema = read_landed_docs(spark, small_dir).schema
    docs = _made_up_docs(
        spark,
        schema,
        [("202301", 1, ["a", "a"]), ("202302", 1, ["b"]), ("202301", 2, ["a", "c"]), ("202303", 1, ["d"])],
    )
    root = tempfile.mkdtemp(prefix="rxflow-late-chunk-")
    landing, append = os.path.join(root, "landing"), os.path.join(root, "bronze")
    as_of, start = dt.date(2023, 4, 15), dt.date(2023, 1, 1)

    def run():
        loader = landed_stream.LandedToBronze(spark, [append], append, os.path.join(root, "work"), as_of, start)
        loader.start_query(landing, max_files_per_trigger=1).awaitTermination()
        return loader

    def stored():
        rows = spark.read.schema(read_bronze(spark, small_dir).schema).parquet(append)
        return sorted(tuple(r) for r in rows.select("part", "bnf_code").collect())

    for i, doc in enumerate(docs[:2]):
        _land(doc, landing, f"doc{i}")
    run()
    assert stored() == [("202301", "a"), ("202301", "a")]
    for i, doc in enumerate(docs[2:], start=2):
        _land(doc, landing, f"doc{i}")
    loader = run()
    # A replayed batch stores its documents a second time.
    seen = os.path.join(root, "work", "seen_docs", "epoch=2")
    spark.read.parquet(seen).drop("attempt").write.parquet(os.path.join(seen, "attempt=a-replay"))
    loader.settle()
    loader.settle()
    everything = [("202301", "a")] * 3 + [("202301", "c"), ("202302", "b"), ("202303", "d")]
    assert stored() == everything


def test_seen_documents_are_read_without_sorting_them(spark, small_dir, tmp_path):
    loader = landed_stream.LandedToBronze(spark, [], str(tmp_path / "bronze"), str(tmp_path / "work"), dt.date(2024, 2, 15), dt.date(2023, 9, 1))
    docs = landed.classified_documents(read_landed_docs(spark, small_dir))
    docs.write.parquet(f"{loader.seen_path}/epoch=0/attempt=a1")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = loader.seen_docs()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan
