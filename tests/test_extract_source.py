"""The monthly extract source, fetching from file URLs."""

import datetime as dt

from pyspark.sql import functions as F

from rxflow.plans import loading
from rxflow.sources import extract_source, landed
from rxflow.sources.tables import read_landed_docs


def test_fetch_months_round_trip_and_gate(spark, small_dir, tmp_path):
    docs = read_landed_docs(spark, small_dir).where(F.col("chunk_no") == 0).collect()
    for d in docs:
        (tmp_path / f"{d.resource_id}.json").write_text(d.body, encoding="utf-8")
    template = f"file://{tmp_path}/RXM_{{month}}.json"
    months = [dt.date(2023, 9, 1), dt.date(2023, 10, 1), dt.date(2023, 11, 1), dt.date(2023, 12, 1), dt.date(2024, 1, 1)]
    fetched = extract_source.fetch_months(spark, months, template)
    rows = {r.resource_id: r for r in fetched.collect()}
    # Every month with a file comes back unchanged; the missing month is a 404.
    for d in docs:
        assert rows[d.resource_id].body == d.body and rows[d.resource_id].http_status == 200
    assert rows["RXM_202401"].http_status == 404
    landed_docs = fetched.where(F.col("http_status") == 200)
    pending = spark.createDataFrame([(m,) for m in months], "month date")
    decided = {r.month: (r.outcome, r.loaded) for r in loading.contiguous_loadable_months(landed_docs, pending).collect()}
    assert decided[dt.date(2023, 9, 1)] == ("ok", True)
    assert decided[dt.date(2023, 11, 1)] == ("unsuccessful", False)
    assert decided[dt.date(2024, 1, 1)] == ("not_found", False)
    assert landed.parse_landed_records(landed_docs).where("status = 'ok'").count() > 0
