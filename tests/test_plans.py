"""The physical plans have the shape the jobs are designed for."""

import contextlib
import io

from rxflow.plans import costs, loading, reports
from rxflow.sources.tables import read_bronze, read_prescriptions
from rxflow.testing import diff_rows


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _reports(bronze):
    facts, dim = reports.bronze_facts(bronze), reports.bronze_dimension(bronze)
    return reports.reports_over(facts, facts, dim)


def test_top_k_reports_limit_each_group_before_the_shuffle(spark, small_dir):
    made = _reports(read_bronze(spark, small_dir))
    for name in ("top_products_by_region", "top_cost_products_by_month", "top_product_by_prescriber", "costliest_row_by_prescriber"):
        plan = _plan(made[name])
        assert "WindowGroupLimit" in plan and "Partial" in plan, name


def test_latest_month_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(_reports(read_bronze(spark, small_dir))["avg_cost_latest_month"])
    assert "EqualTo(data_load,ScalarSubquery" in plan.replace(" ", "")


def test_latest_month_of_stored_facts_opens_one_folder(spark, small_dir, tmp_path):
    bronze = read_bronze(spark, small_dir)
    loading.build_prescriptions(spark, bronze, str(tmp_path / "facts"))
    report = reports.avg_cost_latest_month(reports.silver_facts(read_prescriptions(spark, str(tmp_path / "facts"))))
    partition_filters = _plan(report).split("PartitionFilters: [")[1].split("]")[0]
    assert "part" in partition_filters and "ubquery" in partition_filters
    expected = reports.avg_cost_latest_month(reports.bronze_facts(bronze))
    assert not diff_rows([tuple(r) for r in report.collect()], [tuple(r) for r in expected.collect()])


def test_reports_run_without_python(spark, small_dir):
    for name, df in _reports(read_bronze(spark, small_dir)).items():
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, name


def test_published_reports_read_stored_summaries_instead_of_the_facts(spark, small_dir):
    bronze = read_bronze(spark, small_dir)
    made = reports.all_reports(reports.bronze_facts(bronze), reports.bronze_dimension(bronze))
    for name in ("top_cost_products_by_month", "most_common_chapters", "avg_cost_latest_month"):
        assert "FileScan" not in _plan(made[name]), name


def test_scans_read_only_the_columns_used(spark, small_dir):
    plan = _plan(costs.monthly_cost_by_region(read_bronze(spark, small_dir)))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    schema = read_schema.split("ReadSchema: ")[1]
    for used in ("data_load", "regional_office_code", "items", "nic", "actual_cost"):
        assert used in schema
    for unused in ("postcode", "practice_name", "bnf_description", "address_1"):
        assert unused not in schema


def test_aggregations_combine_on_the_map_side(spark, small_dir):
    plan = _plan(costs.practice_monthly_totals(read_bronze(spark, small_dir)))
    assert "partial_sum" in plan and "partial_count" in plan
