"""Months without usable rows or documents, repeated refreshes and long fetches."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from rxflow.functions import lenient_int
from rxflow.plans import blocks, jobs, loading, practices, reports
from rxflow.schemas import BRONZE_SCHEMA, LANDED_DOCS_SCHEMA
from rxflow.sources import extract_source
from rxflow.sources.tables import read_bronze, read_landed_docs


def month(m):
    return dt.date(2020, m, 1)


def test_a_month_without_practice_codes_counts_none(spark):
    rows = [(month(1), "A"), (month(2), None), (month(3), "A"), (month(3), "B")]
    fields = [{"data_load": m, "practice_code": p, "regional_office_name": "NORTH"} for m, p in rows]
    bronze = spark.createDataFrame([tuple(f.get(c.name) for c in BRONZE_SCHEMA) for f in fields], BRONZE_SCHEMA)
    changes = practices.new_and_closed_practices(bronze).orderBy("month").collect()
    assert [tuple(r)[1:] for r in changes] == [(1, 1, 0), (0, 0, 1), (2, 2, 0)]
    dim = reports.bronze_dimension(bronze)
    assert sorted(tuple(r) for r in reports.prescriber_count_change(dim).collect()) == [
        (month(1), 1, 0), (month(2), 0, -1), (month(3), 2, 2),
    ]


def extract(n):
    return json.dumps({"success": True, "result": {"result": {"records": [{"ITEMS": i} for i in range(n)]}}})


def test_records_stop_at_a_month_without_document(spark, monkeypatch):
    docs = [(i, f"RXM_2020{m:02d}", 0, dt.datetime(2020, 9, 1), 200, extract(2)) for i, m in enumerate([1, 2, 4])]
    landed_docs = spark.createDataFrame(docs, LANDED_DOCS_SCHEMA)
    raw = blocks.raw_records(landed_docs)
    assert [(r.month, r.status) for r in raw.where("record IS NULL").collect()] == [(month(3), "not_found")]
    monkeypatch.setattr(blocks, "read_landed_docs", lambda *_: landed_docs)
    assert {r.month for r in blocks.src_contiguous_months(spark, "").collect()} == {month(1), month(2)}


def test_a_month_is_fetched_page_by_page(spark, tmp_path):
    for offset, n in ((0, 3), (3, 3), (6, 1)):
        (tmp_path / f"202001-{offset}.json").write_text(extract(n))
    pages = extract_source.fetch_months(spark, [month(1)], f"file://{tmp_path}/{{month}}-{{offset}}.json", page_size=3)
    assert sorted((r.chunk_no, extract_source.record_count(r.body)) for r in pages.collect()) == [(0, 3), (1, 3), (2, 1)]


def test_a_repeated_refresh_stores_no_second_report(spark, small_dir):
    layout = loading.Layout(tempfile.mkdtemp(prefix="rxflow-twice-"))
    bronze = f"{small_dir}/rx_bronze.parquet"
    args = (spark, layout, read_landed_docs(spark, small_dir), jobs.DEFAULT_AS_OF, jobs.DEFAULT_START, [bronze])
    loading.refresh_all_layers(*args)
    stored = spark.read.parquet(layout.gold(reports.LAST_REPORT)).count()
    loading.refresh_all_layers(*args)
    assert spark.read.parquet(layout.gold(reports.LAST_REPORT)).count() == stored


def test_a_line_end_is_no_part_of_a_number(spark):
    rows = spark.createDataFrame([("12\n",), ("12",)], "t string").select(lenient_int("t").alias("n")).collect()
    assert [r.n for r in rows] == [None, 12]


def test_half_a_surrogate_pair_is_replaced(spark):
    body = extract(1).replace('"ITEMS": 0', r'"ITEMS": "a\ud83dz \ud83d\ude00"')
    docs = spark.createDataFrame([(1, "RXM_202001", 0, dt.datetime(2020, 9, 1), 200, body)], LANDED_DOCS_SCHEMA)
    row = blocks.raw_records(docs).first()
    assert (row.status, row.record) == ("ok", {"ITEMS": "a\ufffdz \U0001f600"})


def test_cluster_profiles_add_up(spark, small_dir):
    rows = jobs.practice_cluster_profiles(spark, small_dir).collect()
    sizes = {r.cluster_id: r.n_practices for r in rows}
    bronze = read_bronze(spark, small_dir).where("practice_code <> '-'")
    assert len(sizes) > 1 and sum(sizes.values()) == bronze.select("practice_code").distinct().count()
    for cluster in sizes:
        assert abs(sum(r.mean_share for r in rows if r.cluster_id == cluster) - 1) < 1e-9
    assert len(rows) == len(sizes) * bronze.select(F.coalesce("bnf_chapter_plus_code", F.lit("-"))).distinct().count()
