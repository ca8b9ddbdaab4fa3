"""The eight fixed prescribing reports.

Each report takes a *facts* frame (one row per prescription, or sums of them) and, where it
needs names, a *dimension* frame (prescriber rows).  ``bronze_facts`` and
``bronze_dimension`` build both straight from bronze; ``silver_facts`` and the
stored prescriber table serve the same reports after a refresh.

Frequencies are row counts (repeats included) and cost is the net ingredient
cost.  Name labels come from the dimension over all months, so a practice known
under two names shows under both, and identical output rows merge.

Plan shape, at any size: aggregate first (partial aggregation on the map side
collapses hot keys before the shuffle), rank the aggregated rows with a window
limited to the top n, and only then join the small distinct (code, name) side,
which adaptive execution measures and broadcasts when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxflow.functions import AMOUNT_TYPE, decimal_amount, lenient_double
from rxflow.operators.dimension import dimension_rows
from rxflow.operators.ranking import top_n_per_group
from rxflow.schemas import REPORT_HISTORY_SCHEMA
from rxflow.session import checkpoint_root

# Labels for practices with no name in the dimension, as the reports print them.
NO_NAME_TOP_PRODUCT = "SEM IDENTIFICACAO"
NO_NAME_COSTLIEST_ROW = "NAO IDENTIFICADO"

FACT_COLUMNS = [
    "month",
    "product",
    "chapter",
    "regional_office_code",
    "practice_code",
    "nic_exact",
    "nic_value",
    "n_rows",
    "n_costs",
]


def _with_counts(facts: DataFrame) -> DataFrame:
    """Add how many prescriptions and how many known costs a row stands for."""
    return facts.withColumn("n_rows", F.lit(1)).withColumn("n_costs", F.col("nic_exact").isNotNull().cast("int"))


def bronze_facts(bronze: DataFrame) -> DataFrame:
    """Report facts from bronze text: cost as exact decimal and as double."""
    return bronze.select(
        F.col("data_load").alias("month"),
        F.col("bnf_description").alias("product"),
        F.col("bnf_chapter_plus_code").alias("chapter"),
        "regional_office_code",
        "practice_code",
        decimal_amount("nic").alias("nic_exact"),
        lenient_double("nic").alias("nic_value"),
    ).transform(_with_counts)


def silver_facts(prescriptions: DataFrame) -> DataFrame:
    """Report facts from the typed prescription table, with the key of its month folders."""
    nic = F.col("nic")
    return prescriptions.select(
        "month",
        "part",
        F.col("bnf_description").alias("product"),
        F.col("bnf_chapter_plus_code").alias("chapter"),
        "regional_office_code",
        "practice_code",
        F.when(~F.isnan(nic), nic.try_cast(AMOUNT_TYPE)).alias("nic_exact"),
        nic.alias("nic_value"),
    ).transform(_with_counts)


def bronze_dimension(bronze: DataFrame) -> DataFrame:
    """Identified bronze rows with ``month``; the reports only project and
    deduplicate it, so the full 14-column distinct is not needed here."""
    return dimension_rows(bronze).select(
        F.col("data_load").alias("month"),
        "practice_code",
        "practice_name",
        "regional_office_code",
        "regional_office_name",
    )


def _label(ranked: DataFrame, dim: DataFrame, code: str, name: str, label: str, fallback):
    names = dim.select(code, F.col(name).alias(label)).distinct()
    joined = ranked.join(names, on=code, how="left")
    if fallback is not None:
        joined = joined.withColumn(label, F.coalesce(F.col(label), F.lit(fallback)))
    return joined


def top_products_by_region(facts: DataFrame, dim: DataFrame, k: int = 10) -> DataFrame:
    """Ten most frequent products per region code, labelled with region names.

    Codes that are NULL or contain '-' drop.  Ties go to the product in
    ascending order, NULL last.
    """
    counts = (
        facts.where(~F.col("regional_office_code").contains("-"))
        .groupBy("regional_office_code", "product")
        .agg(F.sum("n_rows").alias("n"))
    )
    ranked = top_n_per_group(
        counts,
        ["regional_office_code"],
        [F.col("n").desc(), F.col("product").asc_nulls_last()],
        k,
    )
    labelled = _label(ranked, dim, "regional_office_code", "regional_office_name", "region", None)
    return labelled.select(F.col("rank").cast("int"), "product", "region").distinct()


def top_cost_products_by_month(facts: DataFrame, k: int = 10) -> DataFrame:
    """Ten products with the largest exact total cost in each month.

    Ranking uses the unrounded exact sum, NULL last; the reported total is
    rounded half away from zero to two places.
    """
    totals = facts.groupBy("month", "product").agg(F.sum("nic_exact").alias("total"))
    ranked = top_n_per_group(
        totals,
        ["month"],
        [F.col("total").desc_nulls_last(), F.col("product").asc_nulls_last()],
        k,
    )
    return ranked.select(
        "month",
        F.col("rank").cast("int"),
        "product",
        F.round("total", 2).cast("double").alias("total_cost"),
    )


def most_common_chapters(facts: DataFrame) -> DataFrame:
    """All chapters ranked by row count; ties by chapter ascending, NULL last.

    The global ranking window runs over one row per chapter, never raw rows.
    """
    counts = facts.groupBy("chapter").agg(F.sum("n_rows").alias("n"))
    ranked = top_n_per_group(
        counts, [], [F.col("n").desc(), F.col("chapter").asc_nulls_last()], None
    )
    return ranked.select(F.col("rank").cast("int"), "chapter")


def top_product_by_prescriber(
    facts: DataFrame, dim: DataFrame, fallback: str = NO_NAME_TOP_PRODUCT
) -> DataFrame:
    """Most frequent product of each practice code, labelled by practice name."""
    counts = facts.groupBy("practice_code", "product").agg(
        F.sum("n_rows").alias("n_prescriptions")
    )
    best = top_n_per_group(
        counts,
        ["practice_code"],
        [F.col("n_prescriptions").desc(), F.col("product").asc_nulls_last()],
        1,
    )
    labelled = _label(best, dim, "practice_code", "practice_name", "prescriber", fallback)
    return labelled.select("prescriber", "product", "n_prescriptions").distinct()


def prescriber_count_change(dim: DataFrame, latest_only: bool = False) -> DataFrame:
    """Distinct practices per dimension month and the net change from the
    previous month present (0 for the first month, negative for a drop)."""
    # A month whose rows all lack a practice code counts none, but stays.
    per_month = dim.groupBy("month").agg(F.count_distinct("practice_code").alias("n_prescribers"))
    # One row per month reaches this window, so a single partition is fine.
    previous = F.lag("n_prescribers").over(Window.orderBy("month"))
    result = per_month.select(
        "month",
        "n_prescribers",
        (F.col("n_prescribers") - F.coalesce(previous, F.col("n_prescribers"))).alias("net_change"),
    )
    if latest_only:
        result = result.where(F.col("month") == per_month.select(F.max("month")).scalar())
    return result


def regions_by_prescriber(dim: DataFrame, min_regions: int = 0) -> DataFrame:
    """Distinct region codes per practice name over the whole dimension."""
    result = dim.groupBy(F.col("practice_name").alias("prescriber")).agg(
        F.count_distinct("regional_office_code").alias("n_regions")
    )
    if min_regions:
        result = result.where(F.col("n_regions") >= min_regions)
    return result


def avg_cost_latest_month(facts: DataFrame) -> DataFrame:
    """Mean exact cost per product over the latest month.

    The latest month is a scalar subquery, which the scan uses as a filter.  Facts from the
    stored table carry its folder key ``part``; then only the latest folder is opened.
    """
    key = "part" if "part" in facts.columns else "month"
    latest = facts.select(F.max(key)).scalar()
    return (
        facts.where(F.col(key) == latest)
        .groupBy("month", "product")
        .agg((F.sum("nic_exact").cast("double") / F.nullif(F.sum("n_costs"), F.lit(0))).alias("avg_cost"))
    )


def costliest_row_by_prescriber(
    facts: DataFrame, dim: DataFrame, fallback: str = NO_NAME_COSTLIEST_ROW
) -> DataFrame:
    """Chapter and cost of each practice code's single costliest row.

    NaN ranks above every number and NULL below; ties go to the chapter in
    ascending order, NULL last.  The maximum is taken per (practice, chapter)
    first, a partially aggregated shuffle, so the ranking window sees at most
    one row per chapter of a practice however busy the practice is.
    """
    per_chapter = facts.groupBy("practice_code", "chapter").agg(
        F.max("nic_value").alias("cost")
    )
    best = top_n_per_group(
        per_chapter,
        ["practice_code"],
        [F.col("cost").desc_nulls_last(), F.col("chapter").asc_nulls_last()],
        1,
    )
    labelled = _label(best, dim, "practice_code", "practice_name", "prescriber", fallback)
    return labelled.select("prescriber", "chapter", "cost").distinct()


# Stored after the other seven.
LAST_REPORT = "costliest_row_by_prescriber"


def all_reports(facts: DataFrame, dim: DataFrame) -> dict[str, DataFrame]:
    """The eight reports over one facts frame and one dimension frame.

    The six reports over facts share two summaries, which are checkpointed, so
    the facts are read twice however many reports there are.
    """
    checkpoint_root(facts.sparkSession)
    by_month, by_practice = summaries(facts)
    return reports_over(by_month.checkpoint(), by_practice.checkpoint(), dim)


def summaries(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two sums of facts that the reports can be made from."""
    by_month = facts.groupBy("month", "product").agg(*[F.sum(c).alias(c) for c in ("nic_exact", "n_costs")])
    by_practice = facts.groupBy("regional_office_code", "practice_code", "product", "chapter").agg(
        F.sum("n_rows").alias("n_rows"), F.max("nic_value").alias("nic_value")
    )
    return by_month, by_practice


def reports_over(by_month: DataFrame, by_practice: DataFrame, dim: DataFrame) -> dict[str, DataFrame]:
    """The eight reports over facts, or over sums of them that keep month and
    product, or region, practice, product and chapter."""
    return {
        "top_products_by_region": top_products_by_region(by_practice, dim),
        "top_cost_products_by_month": top_cost_products_by_month(by_month),
        "most_common_chapters": most_common_chapters(by_practice),
        "top_product_by_prescriber": top_product_by_prescriber(by_practice, dim),
        "prescriber_count_change": prescriber_count_change(dim),
        "regions_by_prescriber": regions_by_prescriber(dim),
        "avg_cost_latest_month": avg_cost_latest_month(by_month),
        "costliest_row_by_prescriber": costliest_row_by_prescriber(by_practice, dim),
    }


def in_one_table(made: dict[str, DataFrame]) -> DataFrame:
    """All reports with their names, in the columns of the report history; those
    that a report lacks are NULL."""
    columns = [c for c in REPORT_HISTORY_SCHEMA if c.name not in ("run_date", "report")]
    rows = None
    for name, df in made.items():
        filled = in_report_order(name, df).select(
            F.lit(name).alias("report"),
            *[(F.col(c.name) if c.name in df.columns else F.lit(None)).cast(c.dataType).alias(c.name) for c in columns],
        )
        rows = filled if rows is None else rows.unionByName(filled)
    return rows


def in_report_order(name: str, report: DataFrame) -> DataFrame:
    """The report with its rows sorted as it is read; two reports have no order."""
    order = {
        "top_products_by_region": [F.col("region"), F.col("rank")],
        "top_cost_products_by_month": [F.col("month"), F.col("rank")],
        "most_common_chapters": [F.col("rank")],
        "top_product_by_prescriber": [F.col("n_prescriptions").desc()],
        "regions_by_prescriber": [F.col("n_regions").desc()],
        "costliest_row_by_prescriber": [F.col("cost").desc()],
    }
    return report.orderBy(*order[name]) if name in order else report
