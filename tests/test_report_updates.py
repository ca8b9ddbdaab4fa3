"""Reports kept current from new months equal those made from all rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxflow.plans import jobs, reports
from rxflow.sources.tables import read_bronze
from rxflow.testing import diff_rows


def from_scratch(bronze):
    return reports.in_one_table(reports.all_reports(reports.bronze_facts(bronze), reports.bronze_dimension(bronze)))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_each_load_equals_a_full_computation(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = jobs.update_gold_reports(spark, data_dir).collect()
    bronze = read_bronze(spark, data_dir)
    for load_no, end in enumerate((dt.date(2022, 1, 1), dt.date(2023, 7, 1), dt.date(2100, 1, 1)), start=1):
        expected = [tuple(r) for r in from_scratch(bronze.where(F.col("data_load") < F.lit(end))).collect()]
        assert not diff_rows([tuple(r)[1:] for r in rows if r.load_no == load_no], expected)
