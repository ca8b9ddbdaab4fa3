"""Runnable jobs: each takes a session and a data directory, returns a DataFrame.

A data directory holds the project's tables (see ``rxflow.sources.tables``).
These functions read what a job needs and call the DataFrame-level code in the
other plan modules; they are what the command line and schedulers invoke.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxflow.plans import approx, coherent, costs, loading, models, practices, pricing, quality, report_updates, reports
from rxflow.schemas import BRONZE_SCHEMA, PRESCRIBERS_SCHEMA
from rxflow.session import new_work_dir
from rxflow.sources import fetch_log, landed
from rxflow.streaming import arrival_alerts, bronze_streams, landed_stream
from rxflow.sources.tables import (
    BRONZE,
    FETCH_LOG,
    LANDED_DOCS,
    read_bronze,
    read_fetch_log,
    read_if_exists,
    read_landed_docs,
    read_list_sizes,
    read_prescribers,
    read_prescriptions,
    table_path,
)

# Run date and first month of the scheduled load these jobs perform when no
# other is given: the run of 2024-02-15 over extracts from 2016-01 on.
DEFAULT_AS_OF = dt.date(2024, 2, 15)
DEFAULT_START = dt.date(2016, 1, 1)
# Records per month an extract request returns at most.
DEFAULT_ROW_CAP = 30000
# Where the loads of incremental reports begin, after the first one.
DEFAULT_LOAD_STARTS = (dt.date(2022, 1, 1), dt.date(2023, 7, 1))
# The month rebuilt by the restart job unless another is given.
DEFAULT_REBUILD_MONTH = dt.date(2021, 6, 1)


def _bronze_inputs(spark: SparkSession, data_dir: str):
    bronze = read_bronze(spark, data_dir)
    return reports.bronze_facts(bronze), reports.bronze_dimension(bronze)


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, dim = _bronze_inputs(spark, data_dir)
    return reports.top_products_by_region(facts, dim)


def top_cost_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, _ = _bronze_inputs(spark, data_dir)
    return reports.top_cost_products_by_month(facts)


def most_common_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, _ = _bronze_inputs(spark, data_dir)
    return reports.most_common_chapters(facts)


def top_product_by_prescriber(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, dim = _bronze_inputs(spark, data_dir)
    return reports.top_product_by_prescriber(facts, dim)


def prescriber_count_change(spark: SparkSession, data_dir: str) -> DataFrame:
    _, dim = _bronze_inputs(spark, data_dir)
    return reports.prescriber_count_change(dim)


def regions_by_prescriber(spark: SparkSession, data_dir: str) -> DataFrame:
    _, dim = _bronze_inputs(spark, data_dir)
    return reports.regions_by_prescriber(dim)


def avg_cost_latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, _ = _bronze_inputs(spark, data_dir)
    return reports.avg_cost_latest_month(facts)


def costliest_row_by_prescriber(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, dim = _bronze_inputs(spark, data_dir)
    return reports.costliest_row_by_prescriber(facts, dim)


# Cost and volume analytics


def monthly_cost_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.monthly_cost_by_region(read_bronze(spark, data_dir))


def cost_rollup_region_icb(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.cost_rollup_region_icb(read_bronze(spark, data_dir))


def practice_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.practice_monthly_totals(read_bronze(spark, data_dir))


def top_practices_by_cost_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.top_practices_by_cost_per_region(read_bronze(spark, data_dir))


def chapter_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.chapter_mix_by_region(read_bronze(spark, data_dir))


def product_unit_cost_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.product_unit_cost_by_month(read_bronze(spark, data_dir))


def product_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.product_price_index(read_bronze(spark, data_dir))


def product_cost_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.product_cost_month_over_month(read_bronze(spark, data_dir))


def rolling_three_month_cost_by_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.rolling_three_month_cost_by_practice(read_bronze(spark, data_dir))


def actual_to_nic_ratio_by_icb(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.actual_to_nic_ratio_by_icb(read_bronze(spark, data_dir))


def cost_percentiles_by_chapter(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.cost_percentiles_by_chapter(read_bronze(spark, data_dir))


def unit_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.unit_cost_outliers(read_bronze(spark, data_dir))


def chapter_cost_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.chapter_cost_year_over_year(read_bronze(spark, data_dir))


def substance_cost_share_by_icb(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.substance_cost_share_by_icb(read_bronze(spark, data_dir))


def practice_cost_rank_in_icb(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.practice_cost_rank_in_icb(read_bronze(spark, data_dir))


# Practice and product history


def region_practice_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return practices.region_practice_counts_by_month(read_bronze(spark, data_dir))


def care_board_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return practices.care_board_transitions(read_bronze(spark, data_dir))


def new_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return practices.new_products_by_month(read_bronze(spark, data_dir))


def renamed_practices(spark: SparkSession, data_dir: str) -> DataFrame:
    return practices.renamed_practices(read_bronze(spark, data_dir))


def practices_changing_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return practices.practices_changing_region(read_bronze(spark, data_dir))


def shared_practice_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return practices.shared_practice_names(read_bronze(spark, data_dir))


def new_and_closed_practices(spark: SparkSession, data_dir: str) -> DataFrame:
    return practices.new_and_closed_practices(read_bronze(spark, data_dir))


def practice_active_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return practices.practice_active_span(read_bronze(spark, data_dir))


def region_code_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return practices.region_code_name_history(read_bronze(spark, data_dir))


def product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return practices.product_catalogue(read_bronze(spark, data_dir))


def fill_missing_region_from_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    return practices.fill_missing_region_from_practice(read_bronze(spark, data_dir))


def practice_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return practices.practice_entity_resolution(read_bronze(spark, data_dir))


# Data quality


def dedup_exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedup_exact_repeats(read_bronze(spark, data_dir))


def validate_bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_bronze_rows(read_bronze(spark, data_dir))


def late_rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_rows_by_month(read_bronze(spark, data_dir))


def numeric_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.numeric_parse_audit(read_bronze(spark, data_dir))


def unidentified_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unidentified_share_by_month(read_bronze(spark, data_dir))


# Approximate and sampled views


def approx_distinct_practices_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_practices_by_month(read_bronze(spark, data_dir))


def approx_nic_quantiles_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_nic_quantiles_by_product(read_bronze(spark, data_dir))


def heavy_hitter_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitter_products_by_region(read_bronze(spark, data_dir))


def sample_rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sample_rows_by_month(read_bronze(spark, data_dir))


# Landed extracts, fetch log and incremental loads


def parse_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.parse_landed_records(read_landed_docs(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.schema_drift_report(read_landed_docs(spark, data_dir))


def classify_month_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_log.classify_month_outcomes(read_fetch_log(spark, data_dir))


def cap_records_per_month(spark: SparkSession, data_dir: str, row_cap: int = DEFAULT_ROW_CAP) -> DataFrame:
    return landed.cap_records_per_month(read_landed_docs(spark, data_dir), row_cap)


def _stored_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_if_exists(spark, table_path(data_dir, BRONZE), BRONZE_SCHEMA)


def bronze_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.bronze_high_water_mark(_stored_bronze(spark, data_dir))


def pending_months(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, start: dt.date = DEFAULT_START
) -> DataFrame:
    mark = loading.high_water_mark(_stored_bronze(spark, data_dir), "data_load")
    return loading.pending_months(spark, mark, as_of, start)


def contiguous_loadable_months(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, start: dt.date = DEFAULT_START
) -> DataFrame:
    pending = pending_months(spark, data_dir, as_of, start)
    return loading.contiguous_loadable_months(read_landed_docs(spark, data_dir), pending)


def _folder(spark: SparkSession, warehouse: str | None, name: str) -> str:
    """The named folder of a stored warehouse, or a fresh one under the
    session's shared working folder; the data directory is only read."""
    return os.path.join(warehouse, name) if warehouse else new_work_dir(spark, name)


def _layout(spark: SparkSession, warehouse: str | None) -> loading.Layout:
    return loading.Layout(warehouse or new_work_dir(spark, "warehouse"))


def _bronze_paths(data_dir: str, layout: loading.Layout) -> list[str]:
    return [table_path(data_dir, BRONZE), layout.bronze]


def _all_bronze(spark: SparkSession, data_dir: str, layout: loading.Layout) -> DataFrame:
    return read_if_exists(spark, _bronze_paths(data_dir, layout), BRONZE_SCHEMA)


# Each job below continues the warehouse whose folder is given; without one it
# starts from the data directory's bronze alone.


def load_bronze_increment(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    start: dt.date = DEFAULT_START,
    warehouse: str | None = None,
) -> DataFrame:
    """Rows the load appends on top of the bronze stored so far."""
    layout = _layout(spark, warehouse)
    docs = read_landed_docs(spark, data_dir)
    return loading.load_bronze_increment(
        spark, _bronze_paths(data_dir, layout), layout.bronze, docs, as_of, start
    ).rows


def build_prescribers(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The prescriber dimension, brought up to date with the whole of bronze."""
    layout = _layout(spark, warehouse)
    loading.build_prescribers(spark, _all_bronze(spark, data_dir, layout), layout.prescribers)
    return read_prescribers(spark, layout.prescribers).select(*PRESCRIBERS_SCHEMA.names)


def build_prescriptions(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The typed fact table, brought up to date with the whole of bronze."""
    layout = _layout(spark, warehouse)
    loading.build_prescriptions(spark, _all_bronze(spark, data_dir, layout), layout.prescriptions)
    return read_prescriptions(spark, layout.prescriptions)


def rebuild_silver_month(
    spark: SparkSession, data_dir: str, month: dt.date = DEFAULT_REBUILD_MONTH, warehouse: str | None = None
) -> DataFrame:
    """Bring the fact table up to date, then rebuild one month of it in place."""
    layout = _layout(spark, warehouse)
    bronze = _all_bronze(spark, data_dir, layout)
    loading.build_prescriptions(spark, bronze, layout.prescriptions)
    return loading.rebuild_silver_month(spark, bronze, layout.prescriptions, month)


def refresh_all_layers(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    start: dt.date = DEFAULT_START,
    warehouse: str | None = None,
) -> DataFrame:
    """One scheduled refresh on top of the bronze stored so far."""
    layout = _layout(spark, warehouse)
    summary, _ = loading.refresh_all_layers(
        spark, layout, read_landed_docs(spark, data_dir), as_of, start, [table_path(data_dir, BRONZE)]
    )
    return summary


def continue_stored_warehouse(
    spark: SparkSession,
    data_dir: str,
    run_dates: tuple[dt.date, ...] = (dt.date(2023, 10, 15), DEFAULT_AS_OF, DEFAULT_AS_OF),
    start: dt.date = DEFAULT_START,
    warehouse: str | None = None,
) -> DataFrame:
    """Refresh one warehouse on each date in turn; what every run added to each
    table and what the table held after it."""
    layout = _layout(spark, warehouse)
    docs = read_landed_docs(spark, data_dir)
    classified = landed.classified_documents(docs, materialise=True)
    runs = []
    for number, as_of in enumerate(run_dates, 1):
        summary, _ = loading.refresh_all_layers(
            spark, layout, docs, as_of, start, [table_path(data_dir, BRONZE)], classified=classified
        )
        stored = {
            "bronze": _all_bronze(spark, data_dir, layout),
            "prescribers": read_prescribers(spark, layout.prescribers),
            "prescriptions": read_prescriptions(spark, layout.prescriptions),
        }
        runs += [
            (number, as_of, r.table_name, r.rows_added, stored[r.table_name].count(), r.high_water_mark)
            for r in summary.collect()
        ]
    schema = "run_no int, run_date date, table_name string, rows_added bigint, total_rows bigint, high_water_mark date"
    return spark.createDataFrame(runs, schema)


def reconcile_layers(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    start: dt.date = DEFAULT_START,
    warehouse: str | None = None,
) -> DataFrame:
    """Refresh, then count each month's records in every layer."""
    layout = _layout(spark, warehouse)
    docs = read_landed_docs(spark, data_dir)
    classified = landed.classified_documents(docs, materialise=True)
    loading.refresh_all_layers(
        spark, layout, docs, as_of, start, [table_path(data_dir, BRONZE)], classified=classified
    )
    return loading.reconcile_layers(
        classified,
        fetch_log.classify_month_outcomes(read_fetch_log(spark, data_dir)),
        _all_bronze(spark, data_dir, layout),
        read_prescriptions(spark, layout.prescriptions),
        read_prescribers(spark, layout.prescribers),
    )


def gold_report_history(
    spark: SparkSession,
    data_dir: str,
    run_dates: tuple[dt.date, ...] = (dt.date(2023, 10, 15), DEFAULT_AS_OF),
    start: dt.date = DEFAULT_START,
    warehouse: str | None = None,
) -> DataFrame:
    """Refresh one warehouse on each date, keeping every run's reports."""
    layout = _layout(spark, warehouse)
    docs = read_landed_docs(spark, data_dir)
    for as_of in run_dates:
        loading.refresh_all_layers(
            spark, layout, docs, as_of, start, [table_path(data_dir, BRONZE)], keep_history=True
        )
    return loading.report_history(spark, layout)


def publish_gold_reports(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Bring both silver tables up to date, store the eight reports, and
    return each stored report's name, row count and location."""
    layout = _layout(spark, warehouse)
    bronze = _all_bronze(spark, data_dir, layout)
    loading.build_prescribers(spark, bronze, layout.prescribers)
    loading.build_prescriptions(spark, bronze, layout.prescriptions)
    paths = loading.publish_reports(spark, layout)
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("report_name"), "n_rows", F.lit(path).alias("location")
        )
        for name, path in sorted(paths.items())
    ]
    result = counts[0]
    for frame in counts[1:]:
        result = result.unionByName(frame)
    return result


def update_gold_reports(
    spark: SparkSession, data_dir: str, load_starts: tuple[dt.date, ...] = DEFAULT_LOAD_STARTS, warehouse: str | None = None
) -> DataFrame:
    """Deliver bronze in several loads by date and bring the eight reports up to date
    after each, reading only that load's months."""
    root = _folder(spark, warehouse, "report-parts")
    bronze = read_bronze(spark, data_dir)
    result = None
    for load_no, (first, after) in enumerate(zip((None, *load_starts), (*load_starts, None)), start=1):
        load = bronze if first is None else bronze.where(F.col("data_load") >= F.lit(first))
        load = load if after is None else load.where(F.col("data_load") < F.lit(after))
        made = report_updates.update_reports(spark, load, root, load_no)
        result = made if result is None else result.unionByName(made)
    return result


# Streaming: each job runs its stream over everything available now and returns
# the resulting table.  A stored warehouse keeps the stream's checkpoint, so the
# next run goes on from there.


def stream_landed_docs_to_bronze(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    start: dt.date = DEFAULT_START,
    warehouse: str | None = None,
) -> DataFrame:
    layout = _layout(spark, warehouse)
    return landed_stream.stream_landed_docs_to_bronze(
        spark,
        table_path(data_dir, LANDED_DOCS),
        _bronze_paths(data_dir, layout),
        layout.bronze,
        _folder(spark, warehouse, "landed-stream"),
        as_of,
        start,
    )


def stream_monthly_cost_totals(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    work = _folder(spark, warehouse, "cost-stream")
    return bronze_streams.run_monthly_cost_totals(spark, table_path(data_dir, BRONZE), work)


def stream_dedup_records(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    work = _folder(spark, warehouse, "dedup-stream")
    return bronze_streams.run_distinct_rows(spark, table_path(data_dir, BRONZE), work)


def stream_late_row_alerts(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    work = _folder(spark, warehouse, "late-stream")
    return bronze_streams.run_late_row_alerts(spark, table_path(data_dir, BRONZE), work)


def stream_practice_activity(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    work = _folder(spark, warehouse, "activity-stream")
    return bronze_streams.run_practice_activity(spark, table_path(data_dir, BRONZE), work)


def stream_missing_extract_alerts(
    spark: SparkSession,
    data_dir: str,
    now: dt.datetime = dt.datetime.combine(DEFAULT_AS_OF, dt.time(0), dt.timezone.utc),
    warehouse: str | None = None,
) -> DataFrame:
    """Follow the fetch log and the landed documents up to now, then raise due alerts."""
    work = _folder(spark, warehouse, "arrival-alerts")
    watch = arrival_alerts.ArrivalAlerts(spark, table_path(data_dir, FETCH_LOG), table_path(data_dir, LANDED_DOCS), work)
    watch.follow()
    watch.ring(now)
    return watch.alerts()


# Models and pairwise analytics


def distinct_practices_by_period(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store a sketch of each new month's practices and estimate all periods from them."""
    sketches = approx.store_practice_sketches(spark, read_bronze(spark, data_dir), _folder(spark, warehouse, "practice-sketches"))
    return approx.distinct_practices_by_period(sketches)


def cost_against_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.cost_against_last_price(read_bronze(spark, data_dir))


def price_regimes_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_regimes_by_product(read_bronze(spark, data_dir))


def cost_by_practice_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return practices.cost_by_practice_version(read_bronze(spark, data_dir))


def coherent_cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return coherent.coherent_cost_forecast(read_bronze(spark, data_dir))


def coherent_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return coherent.coherent_forecast_backtest(read_bronze(spark, data_dir))


def practice_similarity_by_chapter_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return practices.practice_similarity_by_chapter_mix(read_bronze(spark, data_dir))


def product_pairs_in_practice_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return practices.product_pairs_in_practice_month(read_bronze(spark, data_dir))


def forecast_product_cost_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.forecast_product_cost_next_month(read_bronze(spark, data_dir))


def practice_clusters_by_prescribing_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.practice_clusters_by_prescribing_mix(read_bronze(spark, data_dir))


def practice_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.practice_cluster_profiles(read_bronze(spark, data_dir))


def practice_cost_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    return practices.practice_cost_per_patient(read_bronze(spark, data_dir), read_list_sizes(spark, data_dir))


def cost_by_current_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return practices.cost_by_current_board(read_bronze(spark, data_dir))


def practice_price_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.practice_price_savings(read_bronze(spark, data_dir))


def cost_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.cost_change_drivers(read_bronze(spark, data_dir))


def cost_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.cost_anomaly_scores(read_bronze(spark, data_dir))


def chapter_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.chapter_seasonality(read_bronze(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.forecast_backtest(read_bronze(spark, data_dir))


# Jobs that maintain stored tables


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bronze into a clean and a quarantine table; return the quarantine."""
    _, quarantine = quality.write_quarantine(read_bronze(spark, data_dir), new_work_dir(spark, "quarantine"))
    return quality.read_split(spark, quarantine)


def practice_history_versions(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the practice version table and return it."""
    root = _folder(spark, warehouse, "practice-history")
    return practices.store_practice_history(spark, read_bronze(spark, data_dir), root)


def merge_practice_register(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Upsert every bronze month into a stored register and return it."""
    attributes = practices.practice_month_attributes(read_bronze(spark, data_dir))
    return practices.store_register(spark, _folder(spark, warehouse, "practice-register"), attributes)
