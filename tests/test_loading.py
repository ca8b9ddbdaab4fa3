"""Landed-document parsing and incremental loads, checked against plain Python."""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rxflow.plans import jobs, loading, reports
from rxflow.schemas import BRONZE_SCHEMA, LANDED_DOCS_SCHEMA, REPORT_HISTORY_SCHEMA, SOURCE_FIELDS
from rxflow.sources import landed, tables
from rxflow.sources.tables import read_bronze, read_if_exists, read_landed_docs, read_prescribers, read_prescriptions
from rxflow.testing import diff_rows


def _python_records(spark, data_dir):
    """(doc_id, pos, fields) of every usable document, parsed with json."""
    out = {}
    for r in read_landed_docs(spark, data_dir).collect():
        try:
            doc = json.loads(r.body, parse_float=str, parse_int=str)
        except ValueError:
            continue
        if doc.get("success") is not True:
            continue
        for pos, rec in enumerate(doc["result"]["result"]["records"]):
            fields = []
            for name in SOURCE_FIELDS:
                v = rec.get(name.upper())
                fields.append({True: "true", False: "false"}.get(v, v) if isinstance(v, bool) else v)
            out[(r.doc_id, pos)] = tuple(fields)
    return out


def test_parsed_records_keep_source_text(spark, odd_dir):
    parsed = landed.parse_landed_records(read_landed_docs(spark, odd_dir))
    ok = {(r.doc_id, r.pos): tuple(r[c] for c in SOURCE_FIELDS) for r in parsed.where("status = 'ok'").collect()}
    assert ok == _python_records(spark, odd_dir)
    markers = {r.doc_id: r.status for r in parsed.where("status <> 'ok'").collect()}
    assert sorted(markers.values()) == ["malformed", "unsuccessful"]


def test_classify_body_cases():
    # Made-up response bodies.
    assert landed.classify_body('{"success": tru')[0] == "malformed"
    assert landed.classify_body('{"success": false}')[0] == "unsuccessful"
    assert landed.classify_body('{"success": "true", "result": {"result": {"records": [{"A": 1}]}}}')[0] == "unsuccessful"
    assert landed.classify_body('{"success": true, "result": {"result": {"records": []}}}')[0] == "empty"
    assert landed.classify_body('{"success": true, "result": {"result": {"records": [{"A": NaN}]}}}')[0] == "malformed"
    status, records = landed.classify_body(
        '{"success": true, "result": {"result": {"records": [{"NIC": 12345678.50, "B": 1.0, "Y": 202310, "U": false, "N": null}]}}}'
    )
    assert status == "ok"
    assert json.loads(records) == [{"NIC": "12345678.50", "B": "1.0", "Y": "202310", "U": "false", "N": None}]


def test_long_documents_are_parsed_in_blocks(spark):
    # Made-up response bodies: one with about three million characters of records, one without any.
    body = json.dumps({"success": True, "result": {"result": {"records": [{"ITEMS": i, "PCO_NAME": "é" * 300} for i in range(9000)]}}}, ensure_ascii=False)
    rows = [(1, "RXM_202301", 0, None, 200, body), (2, "RXM_202302", 0, None, 200, body[:-1]), (3, "RXM_202303", 0, None, 200, None)]
    parsed = landed.classified_documents(spark.createDataFrame(rows, LANDED_DOCS_SCHEMA), materialise=True)
    sizes = [len(r.records) for r in parsed.where("doc_id = 1").collect()]
    assert sum(sizes) == 9000 and max(sizes) < 4000
    found = landed.exploded_records(parsed).select("doc_id", "pos", F.col("record")["ITEMS"]).collect()
    assert sorted(tuple(r) for r in found) == [(1, i, str(i)) for i in range(9000)]
    assert sorted(tuple(r) for r in parsed.where("doc_id > 1").select("doc_id", "status").collect()) == [(2, "malformed"), (3, "malformed")]


def test_long_documents_reach_python_in_small_batches(spark):
    rows = [(1, "RXM_202301", 0, None, 200, "x")]
    long = spark.createDataFrame(rows, LANDED_DOCS_SCHEMA).withColumn("body", F.repeat("body", F.lit(60_000_000)))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.nbytes]})

    assert 0 < landed._in_pieces(long).mapInArrow(sizes, "n long").agg(F.max("n")).first()[0] < 30_000_000


def test_values_cut_anywhere_are_read_whole():
    # A made-up response body.
    body = '{"success": true, "result": {"result": {"records": [{"NIC": 12.50e+3, "A": "\\u00e9\\"", "N": null}, {"B": true}]}}, "z": 10}'
    whole = landed.classify_body(body)
    assert whole[0] == "ok"
    for length in range(1, len(body)):
        pieces = [body[i : i + length] for i in range(0, len(body), length)]
        assert list(landed.classify_pieces(pieces)) == [("ok", 2, 0, whole[1])]


def test_each_month_is_written_by_one_task(spark, small_dir, tmp_path):
    mixed = read_bronze(spark, small_dir).repartition(4)
    loading.write_by_month(mixed, str(tmp_path / "bronze"))
    stored = spark.read.schema(BRONZE_SCHEMA).parquet(str(tmp_path / "bronze"))
    assert len(stored.inputFiles()) == stored.select("part").distinct().count()
    assert not diff_rows(stored.select(*mixed.columns).collect(), mixed.collect())


def test_cap_records_matches_sorted_positions(spark, small_dir):
    docs = read_landed_docs(spark, small_dir)
    capped = sorted(tuple(r) for r in landed.cap_records_per_month(docs, row_cap=40).collect())
    rows = (
        landed.exploded_records(landed.classified_documents(docs))
        .select("month", "chunk_no", "doc_id", "pos")
        .collect()
    )
    expected = []
    by_month = {}
    for r in sorted(rows, key=lambda r: (r.month, r.chunk_no, r.doc_id, r.pos)):
        seq = by_month.get(r.month, 0) + 1
        by_month[r.month] = seq
        if seq <= 40:
            expected.append((r.month, r.doc_id, r.pos, seq))
    assert capped == sorted(expected)


def test_bronze_load_then_rerun_adds_nothing(spark, small_dir):
    root = tempfile.mkdtemp(prefix="rxflow-load-")
    base = os.path.join(small_dir, "rx_bronze.parquet")
    append = os.path.join(root, "bronze")
    docs = read_landed_docs(spark, small_dir)
    first = loading.load_bronze_increment(
        spark, [base, append], append, docs, dt.date(2024, 2, 15), dt.date(2016, 1, 1)
    )
    assert first.months == [dt.date(2023, 9, 1), dt.date(2023, 10, 1)]
    assert (first.stopped_at, first.reason) == (dt.date(2023, 11, 1), "unsuccessful")
    expected = sum(1 for (doc, _pos) in _python_records(spark, small_dir) if doc in (1, 2))
    assert first.rows.count() == expected
    stored = spark.read.schema(BRONZE_SCHEMA).parquet(append)
    assert {r[0] for r in stored.select("part").distinct().collect()} == {"202309", "202310"}
    second = loading.load_bronze_increment(
        spark, [base, append], append, docs, dt.date(2024, 2, 15), dt.date(2016, 1, 1)
    )
    assert not second.wrote and second.months == []
    assert stored.count() == spark.read.schema(BRONZE_SCHEMA).parquet(append).count()


def test_silver_builds_catch_up_and_ignore_late_rows(spark, small_dir):
    root = tempfile.mkdtemp(prefix="rxflow-silver-")
    bronze = read_bronze(spark, small_dir)
    early = bronze.where(F.col("data_load") <= F.lit(dt.date(2020, 1, 1)))
    rx, dim = os.path.join(root, "prescriptions"), os.path.join(root, "prescribers")
    n1 = loading.build_prescriptions(spark, early, rx)
    d1 = loading.build_prescribers(spark, early, dim)
    assert n1 == early.count()
    # Catch up several months in one run.
    n2 = loading.build_prescriptions(spark, bronze, rx)
    d2 = loading.build_prescribers(spark, bronze, dim)
    assert n1 + n2 == bronze.count() == read_prescriptions(spark, rx).count()
    assert d1 + d2 == read_prescribers(spark, dim).count()
    # A rerun writes nothing; a late row for an old month is ignored.
    late = bronze.limit(1).withColumn("data_load", F.lit(dt.date(2016, 3, 1)))
    assert loading.build_prescriptions(spark, bronze.unionByName(late), rx) == 0
    assert loading.build_prescribers(spark, bronze, dim) == 0
    assert read_prescriptions(spark, rx).count() == bronze.count()


def test_rebuild_month_replaces_only_that_month(spark, small_dir):
    root = tempfile.mkdtemp(prefix="rxflow-rebuild-")
    bronze = read_bronze(spark, small_dir)
    rx = os.path.join(root, "prescriptions")
    loading.build_prescriptions(spark, bronze, rx)
    month = dt.date(2021, 6, 1)
    other = os.path.join(rx, "part=202105")
    before = {f: os.path.getmtime(os.path.join(other, f)) for f in os.listdir(other)}
    # Simulate an interrupted append that doubled the month.
    loading.prescription_facts(bronze.where(F.col("data_load") == F.lit(month))).write.mode(
        "append"
    ).partitionBy("part").parquet(rx)
    rebuilt = sorted(loading.rebuild_silver_month(spark, bronze, rx, month).collect(), key=repr)
    n = bronze.where(F.col("data_load") == F.lit(month)).count()
    assert len(rebuilt) == n
    again = loading.rebuild_silver_month(spark, bronze, rx, month)
    assert sorted(again.collect(), key=repr) == rebuilt
    assert {f: os.path.getmtime(os.path.join(other, f)) for f in os.listdir(other)} == before
    assert read_prescriptions(spark, rx).count() == bronze.count()


def test_refresh_twice_appends_nothing(spark, small_dir):
    layout = loading.Layout(tempfile.mkdtemp(prefix="rxflow-refresh-"))
    docs = read_landed_docs(spark, small_dir)
    base = [os.path.join(small_dir, "rx_bronze.parquet")]
    args = (spark, layout, docs, dt.date(2024, 2, 15), dt.date(2016, 1, 1), base)
    first, _ = loading.refresh_all_layers(*args)
    second, load = loading.refresh_all_layers(*args)
    marks1 = {r.table_name: r.high_water_mark for r in first.collect()}
    added2 = {r.table_name: (r.rows_added, r.high_water_mark) for r in second.collect()}
    assert all(n == 0 for n, _ in added2.values())
    assert {k: m for k, (_, m) in added2.items()} == marks1 == {
        "bronze": dt.date(2023, 10, 1),
        "prescribers": dt.date(2023, 10, 1),
        "prescriptions": dt.date(2023, 10, 1),
    }
    assert load.stopped_at == dt.date(2023, 11, 1)


def test_jobs_continue_a_stored_warehouse(spark, small_dir, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    first = jobs.refresh_all_layers(spark, small_dir, warehouse=warehouse)
    assert all(r.rows_added > 0 for r in first.collect())
    layout = loading.Layout(warehouse)
    stored = {name: os.listdir(layout.gold(name)) for name in os.listdir(os.path.join(warehouse, "gold"))}
    assert len(stored) == 8
    again = jobs.refresh_all_layers(spark, small_dir, warehouse=warehouse)
    assert all(r.rows_added == 0 for r in again.collect())
    assert stored == {name: os.listdir(layout.gold(name)) for name in os.listdir(os.path.join(warehouse, "gold"))}


def test_report_history_keeps_every_run_once(spark, small_dir, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    early, late = dt.date(2023, 10, 15), dt.date(2024, 2, 15)

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    one = rows(jobs.gold_report_history(spark, small_dir, (early,), warehouse=warehouse))
    both = jobs.gold_report_history(spark, small_dir, (late, late), warehouse=warehouse)
    assert both.columns == REPORT_HISTORY_SCHEMA.names
    assert rows(both.where(F.col("run_date") == F.lit(early))) == one
    assert {r[0] for r in both.select("run_date").distinct().collect()} == {early, late}

    layout = loading.Layout(warehouse)
    bronze = read_if_exists(spark, [os.path.join(small_dir, "rx_bronze.parquet"), layout.bronze], BRONZE_SCHEMA)
    for run_date, last_month in ((early, dt.date(2023, 9, 1)), (late, dt.date(2023, 10, 1))):
        present = bronze.where(F.col("data_load") <= F.lit(last_month))
        made = reports.all_reports(reports.bronze_facts(present), reports.bronze_dimension(present))
        for name, report in made.items():
            kept = both.where((F.col("run_date") == F.lit(run_date)) & (F.col("report") == name))
            assert rows(kept.select(*report.columns)) == rows(report), (run_date, name)


def test_stored_reports_keep_their_row_order(spark, small_dir):
    bronze = read_bronze(spark, small_dir)
    made = reports.all_reports(reports.bronze_facts(bronze), reports.bronze_dimension(bronze))
    by_month = reports.in_report_order("top_cost_products_by_month", made["top_cost_products_by_month"])
    places = [(r.month, r["rank"]) for r in by_month.collect()]
    assert places == sorted(places)
    counts = [r.n_regions for r in reports.in_report_order("regions_by_prescriber", made["regions_by_prescriber"]).collect()]
    assert counts == sorted(counts, reverse=True)


def test_each_run_continues_from_the_tables_of_the_one_before(spark, small_dir):
    rows = jobs.continue_stored_warehouse(spark, small_dir).collect()
    runs = {(r.run_no, r.table_name): r for r in rows}
    assert len(rows) == len(runs) == 9
    for table in ("bronze", "prescribers", "prescriptions"):
        first, second, third = (runs[n, table] for n in (1, 2, 3))
        assert first.rows_added > 0 and second.rows_added > 0 and third.rows_added == 0
        assert second.total_rows == first.total_rows + second.rows_added == third.total_rows
        assert (first.high_water_mark, second.high_water_mark) == (dt.date(2023, 9, 1), dt.date(2023, 10, 1))
    base = read_bronze(spark, small_dir).count()
    assert runs[1, "bronze"].total_rows == base + runs[1, "bronze"].rows_added
    assert runs[1, "prescriptions"].rows_added == runs[1, "prescriptions"].total_rows == runs[1, "bronze"].total_rows


def test_reconciliation_names_months_that_did_not_reach_every_layer(spark):
    # Made-up counts: (month, landed records, bronze rows, facts, dimension rows).
    months = [
        (1, 2, 2, 2, 1, "complete"),
        (2, 0, 3, 3, 2, "complete"),
        (3, 2, 2, 1, 1, "incomplete"),
        (4, 2, 3, 3, 1, "incomplete"),
        (5, 2, 0, 0, 0, "waiting"),
        (6, 0, 0, 0, 0, "missing"),
    ]

    def table(column, place):
        days = [(dt.date(2023, m[0], 1),) for m in months for _ in range(m[place])]
        return spark.createDataFrame(days, f"{column} date")

    landed_docs = spark.createDataFrame(
        [(dt.date(2023, m[0], 1), landed.OK if m[1] else landed.UNSUCCESSFUL, [{}] * m[1] or None) for m in months if m[0] != 2],
        "month date, status string, records array<map<string,string>>",
    )
    outcomes = spark.createDataFrame([(dt.date(2023, 1, 1), "ok"), (dt.date(2023, 7, 1), "not_found")], "month date, outcome string")
    found = loading.reconcile_layers(
        landed_docs, outcomes, table("data_load", 2), table("month", 3), table("month", 4)
    )
    expected = [(dt.date(2023, m[0], 1), "ok" if m[0] == 1 else None, *m[1:]) for m in months]
    expected.append((dt.date(2023, 7, 1), "not_found", 0, 0, 0, 0, "missing"))
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_reports_share_two_summaries_of_the_facts(spark, odd_dir):
    bronze = read_bronze(spark, odd_dir)
    facts, dim = reports.bronze_facts(bronze), reports.bronze_dimension(bronze)
    shared = reports.all_reports(facts, dim)
    alone = {
        "top_products_by_region": reports.top_products_by_region(facts, dim),
        "top_cost_products_by_month": reports.top_cost_products_by_month(facts),
        "most_common_chapters": reports.most_common_chapters(facts),
        "top_product_by_prescriber": reports.top_product_by_prescriber(facts, dim),
        "avg_cost_latest_month": reports.avg_cost_latest_month(facts),
        "costliest_row_by_prescriber": reports.costliest_row_by_prescriber(facts, dim),
    }
    for name, report in alone.items():
        assert not diff_rows([tuple(r) for r in shared[name].collect()], [tuple(r) for r in report.collect()]), name


@pytest.mark.parametrize("table", ["bronze", "prescribers", "prescriptions"])
def test_a_load_stopped_while_committing_is_completed(spark, small_dir, tmp_path, monkeypatch, table):
    """The first write leaves only the files of some partitions, then stops."""
    bronze = read_bronze(spark, small_dir)
    docs = read_landed_docs(spark, small_dir)
    as_of, start = dt.date(2024, 2, 15), dt.date(2023, 9, 1)

    def load(path):
        if table == "bronze":
            loading.load_bronze_increment(spark, [path], path, docs, as_of, start)
            return spark.read.schema(BRONZE_SCHEMA).parquet(path)
        getattr(loading, f"build_{table}")(spark, bronze, path)
        return getattr(tables, f"read_{table}")(spark, path)

    whole = load(str(tmp_path / "whole"))
    write = loading.write_by_month

    def stop_halfway(df, path, rebalance=False):
        write(df.where(F.pmod(F.xxhash64(*df.columns), F.lit(3)) > 0), path, rebalance)
        raise RuntimeError("stopped")

    monkeypatch.setattr(loading, "write_by_month", stop_halfway)
    with pytest.raises(RuntimeError, match="stopped"):
        load(str(tmp_path / "part"))
    monkeypatch.setattr(loading, "write_by_month", write)
    repaired = load(str(tmp_path / "part"))
    columns = whole.columns
    assert repaired.count() == whole.count() > 0
    assert repaired.select(columns).exceptAll(whole).isEmpty()
    files = len(repaired.inputFiles())
    assert len(load(str(tmp_path / "part")).inputFiles()) == files
