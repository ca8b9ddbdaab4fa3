"""The building blocks of the pipeline, each run on its own over whole tables.

The reports and loads compose these steps; running one alone shows what it
does to the data and lets it be checked by itself.  Every function takes a
session and a data directory and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxflow.functions import decimal_amount, lenient_date, lenient_double, lenient_int, month_key
from rxflow.operators.dimension import dimension_rows, prescriber_dimension
from rxflow.operators.ranking import top_n_per_group
from rxflow.plans import jobs, loading, reports
from rxflow.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from rxflow.session import new_work_dir
from rxflow.sources import landed
from rxflow.sources.tables import read_bronze, read_landed_docs


# Sources and sinks


def raw_records(docs: DataFrame) -> DataFrame:
    """``month, status, pos, record`` per record of each month from the first
    to the last landed one; a month that is not usable, or has no document, is
    one row with its outcome and a NULL record."""
    classified = landed.classified_documents(docs, materialise=True)
    span = classified.agg(F.min("month").alias("a"), F.max("month").alias("b")).where(F.col("a").isNotNull())
    months = span.select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    outcomes = landed.outcomes_of(classified, months)
    records = landed.exploded_records(classified).select(
        "month", F.col("pos").cast("int").alias("pos"), "record"
    )
    good = outcomes.where(F.col("outcome") == landed.OK).select("month", F.col("outcome").alias("status"))
    ok_rows = records.join(F.broadcast(good), "month").select("month", "status", "pos", "record")
    failed = outcomes.where(F.col("outcome") != landed.OK).select(
        "month",
        F.col("outcome").alias("status"),
        F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("map<string,string>").alias("record"),
    )
    return ok_rows.unionByName(failed)


def src_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of every landed month, failed months as marker rows."""
    return raw_records(read_landed_docs(spark, data_dir))


def string_table(raw: DataFrame) -> DataFrame:
    """One nullable string column per record key found in the data.

    The key list is discovered with a distinct over the record keys; it is
    bounded by the width of the extract, not by its length.
    """
    keys = sorted(
        r[0]
        for r in raw.select(F.explode(F.map_keys("record"))).distinct().collect()
    )
    usable = raw.where(F.col("record").isNotNull())
    return usable.select("month", "pos", *[F.col("record")[k].alias(k) for k in keys])


def src_string_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return string_table(raw_records(read_landed_docs(spark, data_dir)))


def src_contiguous_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of the landed months before the first failed one."""
    raw = raw_records(read_landed_docs(spark, data_dir))
    first_failure = raw.where(F.col("status") != landed.OK).select(F.min("month")).scalar()
    return raw.where(F.coalesce(F.col("month") < first_failure, F.lit(True)))


def scan_parquet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month of bronze, with its declared schema."""
    return read_bronze(spark, data_dir)


def sink_partitioned_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze appended to a new table with one folder per month, read back."""
    path = new_work_dir(spark, "bronze-copy")
    loading.write_by_month(read_bronze(spark, data_dir), path)
    return spark.read.schema(BRONZE_SCHEMA).parquet(path).select(*BRONZE_COLUMNS)


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chapter ranking written in SQL over temporary views of the silver
    tables derived from bronze."""
    bronze = read_bronze(spark, data_dir)
    loading.prescription_facts(bronze).createOrReplaceTempView("prescriptions")
    prescriber_dimension(bronze).createOrReplaceTempView("prescribers")
    return spark.sql(
        """
        SELECT CAST(row_number() OVER (ORDER BY n DESC, chapter ASC NULLS LAST) AS INT) AS rank, chapter
        FROM (SELECT bnf_chapter_plus_code AS chapter, count(*) AS n FROM prescriptions GROUP BY 1)
        """
    )


# Projections and filters


def proj_load_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records with ``data_load`` (the requested month) and ``part``
    (their stated month), over every usable landed month."""
    classified = landed.classified_documents(read_landed_docs(spark, data_dir), materialise=True)
    months = landed.outcomes_of(classified, classified.select("month").distinct()).where(
        F.col("outcome") == landed.OK
    )
    return loading.landed_bronze_rows(classified, months.select("month"))


def proj_prescriber_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 organisation and address columns with ``data_load`` as month."""
    from rxflow.schemas import DIMENSION_COLUMNS

    return read_bronze(spark, data_dir).select(F.col("data_load").alias("month"), *DIMENSION_COLUMNS)


def proj_prescription_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product, measure and key columns with ``data_load`` as month, as text."""
    return read_bronze(spark, data_dir).select(
        F.col("data_load").alias("month"),
        "bnf_code",
        "bnf_chemical_substance",
        "chemical_substance_bnf_descr",
        "bnf_description",
        "bnf_chapter_plus_code",
        "quantity",
        "total_quantity",
        "items",
        "adqusage",
        "nic",
        "actual_cost",
        "regional_office_code",
        "practice_code",
    )


def filter_identified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows whose region name is present and not 'unidentified'."""
    return dimension_rows(read_bronze(spark, data_dir))


def filter_region_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows whose region code is present and has no '-'."""
    return read_bronze(spark, data_dir).where(~F.col("regional_office_code").contains("-"))


def _region_product_counts(bronze: DataFrame) -> DataFrame:
    return (
        bronze.where(~F.col("regional_office_code").contains("-"))
        .groupBy("regional_office_code", F.col("bnf_description").alias("product"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _region_order():
    return [F.col("n").desc(), F.col("product").asc_nulls_last()]


def filter_rank_range(spark: SparkSession, data_dir: str, lo: int = 1, hi: int = 10) -> DataFrame:
    """Products per region code ranked by rows, ranks ``lo`` to ``hi`` kept."""
    ranked = top_n_per_group(
        _region_product_counts(read_bronze(spark, data_dir)), ["regional_office_code"], _region_order(), None
    )
    return ranked.where(F.col("rank").between(lo, hi)).withColumn("rank", F.col("rank").cast("int"))


# Joins


def join_region_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-code counts labelled with every dimension name of the code."""
    bronze = read_bronze(spark, data_dir)
    counts = bronze.groupBy("regional_office_code").agg(F.count(F.lit(1)).alias("n"))
    names = dimension_rows(bronze).select("regional_office_code", "regional_office_name").distinct()
    return counts.join(names, "regional_office_code", "left")


def join_practice_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Practice-code counts labelled with every dimension name of the code."""
    bronze = read_bronze(spark, data_dir)
    counts = bronze.groupBy("practice_code").agg(F.count(F.lit(1)).alias("n"))
    names = dimension_rows(bronze).select("practice_code", "practice_name").distinct()
    return counts.join(names, "practice_code", "left")


def join_latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows of the latest loaded month."""
    return rows_of_latest(read_bronze(spark, data_dir), "data_load").select(*BRONZE_COLUMNS)


def rows_of_latest(df: DataFrame, column: str) -> DataFrame:
    """Rows with the largest value of ``column``, found by a scalar subquery, so the filter
    reaches the scan: on a table stored by that column, no other folder is opened."""
    return df.where(F.col(column) == df.select(F.max(column)).scalar())


# Aggregations


def agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per region code and product; NULL is a group."""
    return (
        read_bronze(spark, data_dir)
        .groupBy("regional_office_code", F.col("bnf_description").alias("product"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def agg_sum_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact cost per month and product; NULL when every value is NULL."""
    facts = reports.bronze_facts(read_bronze(spark, data_dir))
    return facts.groupBy("month", "product").agg(F.sum("nic_exact").cast("double").alias("total_cost"))


def agg_avg_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean exact cost per row, per month and product."""
    facts = reports.bronze_facts(read_bronze(spark, data_dir))
    return facts.groupBy("month", "product").agg(F.avg("nic_exact").cast("double").alias("avg_cost"))


def agg_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct practice codes per dimension month."""
    dim = reports.bronze_dimension(read_bronze(spark, data_dir))
    return dim.groupBy("month").agg(F.count_distinct("practice_code").alias("n_prescribers"))


def agg_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct prescriber dimension rows (NULLs equal)."""
    return prescriber_dimension(read_bronze(spark, data_dir))


def agg_group_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (practice name, product) pairs of the identified rows."""
    return (
        dimension_rows(read_bronze(spark, data_dir))
        .select("practice_name", F.col("bnf_description").alias("product"))
        .distinct()
    )


# Windows


def win_rank_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product of a region code numbered by rows, ties by product."""
    ranked = top_n_per_group(
        _region_product_counts(read_bronze(spark, data_dir)), ["regional_office_code"], _region_order(), None
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def win_rank_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chapters numbered by rows over the whole table, with the row count."""
    counts = read_bronze(spark, data_dir).groupBy(F.col("bnf_chapter_plus_code").alias("chapter")).agg(
        F.count(F.lit(1)).alias("n")
    )
    ranked = top_n_per_group(counts, [], [F.col("n").desc(), F.col("chapter").asc_nulls_last()], None)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def win_max_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The costliest row of each practice code (NaN highest, NULL lowest; a
    code whose costs are all NULL still has a row), with its chapter."""
    facts = reports.bronze_facts(read_bronze(spark, data_dir))
    per_chapter = facts.groupBy("practice_code", "chapter").agg(F.max("nic_value").alias("cost"))
    best = top_n_per_group(
        per_chapter,
        ["practice_code"],
        [F.col("cost").desc_nulls_last(), F.col("chapter").asc_nulls_last()],
        1,
    )
    return best.select("practice_code", "chapter", "cost")


def win_lag_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct practices per dimension month with the previous month's
    count, defaulting to the month's own count for the first month."""
    per_month = agg_count_distinct(spark, data_dir)
    previous = F.lag("n_prescribers").over(Window.orderBy("month"))
    return per_month.select(
        "month", "n_prescribers", F.coalesce(previous, F.col("n_prescribers")).alias("previous")
    )


# Sorting and limits


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top product per practice report, sorted by count descending."""
    bronze = read_bronze(spark, data_dir)
    report = reports.top_product_by_prescriber(reports.bronze_facts(bronze), reports.bronze_dimension(bronze))
    return report.orderBy(F.col("n_prescriptions").desc(), "prescriber", F.col("product").asc_nulls_last())


def topk_per_group(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent products per region code, with their counts."""
    ranked = top_n_per_group(
        _region_product_counts(read_bronze(spark, data_dir)), ["regional_office_code"], _region_order(), k
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def limit_report_head(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The first ``n`` rows of the top products report in its display order."""
    bronze = read_bronze(spark, data_dir)
    report = reports.top_products_by_region(reports.bronze_facts(bronze), reports.bronze_dimension(bronze))
    return report.orderBy(F.col("region").asc_nulls_first(), "rank", F.col("product").asc_nulls_last()).limit(n)


# Scalar functions, applied to every bronze row


def fn_cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    b = read_bronze(spark, data_dir)
    return b.select("quantity", lenient_int("quantity").alias("quantity_int"),
                    "total_quantity", lenient_int("total_quantity").alias("total_quantity_int"))


def fn_cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    b = read_bronze(spark, data_dir)
    return b.select(*[x for c in ("adqusage", "nic", "actual_cost") for x in (F.col(c), lenient_double(c).alias(f"{c}_double"))])


def fn_cast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first day of the stated month, written as yyyy-MM-dd, and as a date."""
    first_day = F.concat_ws("-", F.substring("year_month", 1, 4), F.substring("year_month", 5, 2), F.lit("01"))
    b = read_bronze(spark, data_dir).select("year_month", first_day.alias("first_day"))
    return b.withColumn("stated_month", lenient_date("first_day"))


def fn_month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    b = read_bronze(spark, data_dir)
    return b.select("data_load", month_key("data_load").alias("month_key"))


def fn_month_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    b = read_bronze(spark, data_dir)
    return b.select(
        "data_load",
        F.trunc("data_load", "month").alias("month_start"),
        F.add_months(F.trunc("data_load", "month"), 1).alias("next_month"),
    )


def fn_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    b = read_bronze(spark, data_dir)
    return b.select("regional_office_name", F.lower("regional_office_name").alias("lowered"))


def fn_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact cost rounded half away from zero to two places."""
    b = read_bronze(spark, data_dir)
    return b.select("nic", F.round(decimal_amount("nic"), 2).cast("double").alias("nic_rounded"))


def fn_null_label(spark: SparkSession, data_dir: str) -> DataFrame:
    b = read_bronze(spark, data_dir)
    return b.select(
        "practice_name",
        F.coalesce("practice_name", F.lit(reports.NO_NAME_TOP_PRODUCT)).alias("label_top_product"),
        F.coalesce("practice_name", F.lit(reports.NO_NAME_COSTLIEST_ROW)).alias("label_costliest_row"),
    )


def fn_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count minus its lagged value, per dimension month."""
    lagged = win_lag_default(spark, data_dir)
    return lagged.select("month", "n_prescribers", "previous", (F.col("n_prescribers") - F.col("previous")).alias("difference"))



# Steps that are whole jobs elsewhere, under their building-block names.


def agg_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest loaded month of bronze (and the largest partition key)."""
    return jobs.bronze_high_water_mark(spark, data_dir)


def inc_pending_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months a load must still fetch, for the default run date."""
    return jobs.pending_months(spark, data_dir)


def limit_rows_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records capped per month at the request limit."""
    return jobs.cap_records_per_month(spark, data_dir)


def proj_bronze_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records pinned to the 28 bronze columns."""
    return proj_load_stamp(spark, data_dir)


def build_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows one bronze load appends."""
    return jobs.load_bronze_increment(spark, data_dir)


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scheduled refresh of every layer."""
    return jobs.refresh_all_layers(spark, data_dir)
