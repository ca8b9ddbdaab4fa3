"""A hand-sized case with known answers for the reports, silver tables and
incremental loads.

The eleven rows below are made up for this test.  Columns not listed hold a
constant; ``data_load`` is the first day of the stated month.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from rxflow.plans import loading, reports
from rxflow.schemas import BRONZE_SCHEMA, LANDED_DOCS_SCHEMA, SOURCE_FIELDS
from rxflow.sources.tables import read_prescribers, read_prescriptions

# (year_month, region code, region name, practice code, practice name,
#  product, chapter, quantity, nic)
ROWS = [
    ("202207", "R1", "NORTH", "P1", "OAK", "Aspirin", "02", "28.0", "10.0"),
    ("202207", "R1", "NORTH", "P1", "OAK", "Aspirin", "02", "28.0", "10.0"),
    ("202207", "R1", "NORTH", "P1", "OAK", "Insulin", "06", "2.5", "50.0"),
    ("202207", "R2", "SOUTH", "P2", "OAK", "Aspirin", "02", "56.0", "20.0"),
    ("202208", "R2", "SOUTH", "P2", "OAK", "Aspirin", "02", "abc", "5.0"),
    ("202208", "R1", "NORTH", "P3", "ELM", "Insulin", "06", "1e3", "30.0"),
    ("202208", "R2", "SOUTH", "P4", "ASH", "Codeine", "04", "7.0", "5.0"),
    ("202208", "-", "UNIDENTIFIED", "-", "UNKNOWN", "Zinc", "09", "1.0", "1.5"),
    ("202209", "R1", "NORTH EAST", "P3", "ELM NEW", "Insulin", "06", "3.0", "40.0"),
    ("202209", "R1", "NORTH EAST", "P3", "ELM NEW", "Insulin", "06", "3.0", "n/a"),
    ("202209", None, None, "P5", "YEW", "Codeine", "04", "-2.9", "2.0"),
]


def _record(row):
    ym, rc, rn, pc, pn, product, chapter, qty, nic = row
    rec = {name.upper(): "X" for name in SOURCE_FIELDS}
    rec.update(
        {
            "YEAR_MONTH": ym,
            "REGIONAL_OFFICE_CODE": rc,
            "REGIONAL_OFFICE_NAME": rn,
            "PRACTICE_CODE": pc,
            "PRACTICE_NAME": pn,
            "BNF_DESCRIPTION": product,
            "BNF_CHAPTER_PLUS_CODE": chapter,
            "QUANTITY": qty,
            "NIC": nic,
        }
    )
    return rec


def _month(ym):
    return dt.date(int(ym[:4]), int(ym[4:]), 1)


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for row in ROWS:
        rec = _record(row)
        rows.append(tuple(rec[n.upper()] for n in SOURCE_FIELDS) + (_month(row[0]), row[0]))
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def _m(day_month):
    return dt.date(2022, day_month, 1)


def _run(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_reports(golden):
    facts, dim = reports.bronze_facts(golden), reports.bronze_dimension(golden)
    assert _run(reports.top_products_by_region(facts, dim)) == sorted(
        [(1, "Insulin", "NORTH"), (2, "Aspirin", "NORTH"), (1, "Insulin", "NORTH EAST"),
         (2, "Aspirin", "NORTH EAST"), (1, "Aspirin", "SOUTH"), (2, "Codeine", "SOUTH")], key=repr)
    assert _run(reports.top_cost_products_by_month(facts)) == sorted(
        [(_m(7), 1, "Insulin", 50.0), (_m(7), 2, "Aspirin", 40.0), (_m(8), 1, "Insulin", 30.0),
         (_m(8), 2, "Aspirin", 5.0), (_m(8), 3, "Codeine", 5.0), (_m(8), 4, "Zinc", 1.5),
         (_m(9), 1, "Insulin", 40.0), (_m(9), 2, "Codeine", 2.0)], key=repr)
    assert _run(reports.most_common_chapters(facts)) == [(1, "02"), (2, "06"), (3, "04"), (4, "09")]
    assert _run(reports.top_product_by_prescriber(facts, dim)) == sorted(
        [("ELM", "Insulin", 3), ("ELM NEW", "Insulin", 3), ("OAK", "Aspirin", 2), ("ASH", "Codeine", 1),
         ("SEM IDENTIFICACAO", "Codeine", 1), ("SEM IDENTIFICACAO", "Zinc", 1)], key=repr)
    assert _run(reports.prescriber_count_change(dim)) == [(_m(7), 2, 0), (_m(8), 3, 1), (_m(9), 1, -2)]
    assert _run(reports.regions_by_prescriber(dim)) == sorted(
        [("OAK", 2), ("ASH", 1), ("ELM", 1), ("ELM NEW", 1)], key=repr)
    assert _run(reports.avg_cost_latest_month(facts)) == sorted(
        [(_m(9), "Codeine", 2.0), (_m(9), "Insulin", 40.0)], key=repr)
    assert _run(reports.costliest_row_by_prescriber(facts, dim)) == sorted(
        [("OAK", "06", 50.0), ("ELM", "06", 40.0), ("ELM NEW", "06", 40.0), ("OAK", "02", 20.0),
         ("ASH", "04", 5.0), ("NAO IDENTIFICADO", "04", 2.0), ("NAO IDENTIFICADO", "09", 1.5)], key=repr)


def test_silver_tables(spark, golden, tmp_path):
    rx, dim = str(tmp_path / "rx"), str(tmp_path / "dim")
    loading.build_prescriptions(spark, golden, rx)
    loading.build_prescribers(spark, golden, dim)
    got = sorted((r.month, r.practice_code) for r in read_prescribers(spark, dim).collect())
    assert got == sorted([(_m(7), "P1"), (_m(7), "P2"), (_m(8), "P2"), (_m(8), "P3"), (_m(8), "P4"), (_m(9), "P3")])
    quantities = sorted((r.quantity for r in read_prescriptions(spark, rx).collect()), key=lambda q: (q is None, q or 0))
    assert quantities == sorted([28, 28, 2, 56, None, None, 7, 1, 3, 3, -2], key=lambda q: (q is None, q or 0))


def _docs(spark, months):
    """Landed documents, one per listed month, holding that month's rows."""
    docs = []
    for i, ym in enumerate(months):
        recs = [_record(r) for r in ROWS if r[0] == ym]
        body = json.dumps({"success": True, "result": {"result": {"records": recs}}})
        docs.append((i + 1, f"RXM_{ym}", 0, dt.datetime(2022, 10, 1), 200, body))
    return spark.createDataFrame(docs, LANDED_DOCS_SCHEMA)


def _counts(spark, layout):
    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(layout.bronze)
    return (
        bronze.count(),
        read_prescriptions(spark, layout.prescriptions).count(),
        read_prescribers(spark, layout.prescribers).count(),
    )


def test_incremental_scenarios(spark, tmp_path):
    start = dt.date(2022, 7, 1)
    all_docs = _docs(spark, ["202207", "202208", "202209"])
    layout = loading.Layout(str(tmp_path / "a"))
    loading.refresh_all_layers(spark, layout, all_docs, dt.date(2022, 9, 15), start)
    assert _counts(spark, layout) == (8, 8, 5)
    # The same refresh again writes nothing.
    summary, _ = loading.refresh_all_layers(spark, layout, all_docs, dt.date(2022, 9, 15), start)
    assert {r.rows_added for r in summary.collect()} == {0}
    assert _counts(spark, layout) == (8, 8, 5)
    # A later run date adds only September.
    loading.refresh_all_layers(spark, layout, all_docs, dt.date(2022, 10, 1), start)
    assert _counts(spark, layout) == (11, 11, 6)

    # July loaded, August missing: September waits for August.
    other = loading.Layout(str(tmp_path / "b"))
    loading.refresh_all_layers(spark, other, _docs(spark, ["202207"]), dt.date(2022, 8, 15), start)
    summary, load = loading.refresh_all_layers(
        spark, other, _docs(spark, ["202207", "202209"]), dt.date(2022, 10, 1), start
    )
    assert (load.stopped_at, load.reason) == (dt.date(2022, 8, 1), "not_found")
    assert _counts(spark, other) == (4, 4, 2)
    assert {r.table_name: r.rows_added for r in summary.collect()} == {"bronze": 0, "prescribers": 0, "prescriptions": 0}


def test_late_row_is_ignored_by_silver(spark, golden, tmp_path):
    rx = str(tmp_path / "rx")
    loading.build_prescriptions(spark, golden, rx)
    late = golden.where(F.col("data_load") == F.lit(_m(7))).limit(1)
    assert loading.build_prescriptions(spark, golden.unionByName(late), rx) == 0
    assert read_prescriptions(spark, rx).count() == 11
