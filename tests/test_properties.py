"""Results do not depend on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from rxflow.plans import costs, practices, quality, reports
from rxflow.sources.tables import read_bronze
from rxflow.testing import diff_rows

JOBS = {
    "top_products_by_region": lambda b: reports.top_products_by_region(reports.bronze_facts(b), reports.bronze_dimension(b)),
    "top_cost_products_by_month": lambda b: reports.top_cost_products_by_month(reports.bronze_facts(b)),
    "costliest_row_by_prescriber": lambda b: reports.costliest_row_by_prescriber(reports.bronze_facts(b), reports.bronze_dimension(b)),
    "cost_percentiles_by_chapter": costs.cost_percentiles_by_chapter,
    "practice_history_versions": practices.practice_history_versions,
    "product_catalogue": practices.product_catalogue,
    "new_and_closed_practices": practices.new_and_closed_practices,
    "validate_bronze_rows": quality.validate_bronze_rows,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_result_under_other_partitionings(spark, odd_dir, name):
    bronze = read_bronze(spark, odd_dir)
    job = JOBS[name]
    base = [tuple(r) for r in job(bronze).collect()]
    shuffled = bronze.repartition(13, F.rand(seed=5))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = [tuple(r) for r in job(shuffled).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert not diff_rows(other, base)
