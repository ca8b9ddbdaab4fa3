"""Data-quality reports over bronze: expectations, quarantine, repeats, late
rows and numeric parse profiles.

Most rows occur once or a few times.  Collecting them per task before the shuffle
would save nothing and spill them all to disk, so they are dealt to tasks by their
values first.  Only rows with very many copies are collapsed inside each task
before the shuffle, so even a row copied millions of times moves as a handful of
(row, copies) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxflow.functions import (
    decimal_amount,
    has_fraction,
    is_unidentified_region,
    lenient_int,
    month_index,
    month_key,
    row_digest,
    trimmed,
)
from rxflow.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from rxflow.sources.tables import read_if_exists

QUARANTINE_SCHEMA = T.StructType(BRONZE_SCHEMA.fields + [T.StructField("reason", T.StringType(), True)])

INTEGER_FIELDS = ["quantity", "total_quantity", "items"]
DECIMAL_FIELDS = ["adqusage", "nic", "actual_cost"]

# A row with more copies than this is frequent.
MANY_COPIES = 10_000


def _bad_int(c: str) -> Column:
    return F.col(c).isNotNull() & lenient_int(c).isNull()


def _bad_decimal(c: str) -> Column:
    return F.col(c).isNotNull() & decimal_amount(c).isNull()


def dedup_exact_repeats(bronze: DataFrame, many: int = MANY_COPIES) -> DataFrame:
    """One row per distinct bronze row (NULLs equal) with its number of copies.

    Rows with more than ``many`` copies are told by a hash.  Rows that share one
    by chance go the same way, and whole rows are compared on both.
    """
    hashed = bronze.select(F.xxhash64(*BRONZE_COLUMNS).alias("_hash"), *BRONZE_COLUMNS)
    # At most one hash per ``many`` rows of the table.
    frequent = F.broadcast(hashed.groupBy("_hash").count().where(F.col("count") > many).select("_hash"))
    copies = F.count(F.lit(1)).alias("copies")
    dealt = hashed.join(frequent, "_hash", "left_anti").select(*BRONZE_COLUMNS).repartition(*BRONZE_COLUMNS)
    heavy = hashed.join(frequent, "_hash", "left_semi").select(*BRONZE_COLUMNS)
    return dealt.groupBy(*BRONZE_COLUMNS).agg(copies).unionByName(heavy.groupBy(*BRONZE_COLUMNS).agg(copies))


def validate_bronze_rows(bronze: DataFrame) -> DataFrame:
    """Per loaded month, rows breaking each basic expectation.

    Copies are told by the digest of a row, so that no whole row is shuffled.
    """
    checks = {
        "n_unidentified": F.lower(trimmed("unidentified")) == "true",
        "n_late": F.col("part") != month_key("data_load"),
        "n_bad_quantity": _bad_int("quantity"),
        "n_bad_nic": _bad_decimal("nic"),
        "n_missing_region": F.col("regional_office_code").isNull(),
    }
    # Copies fail the same checks.
    failed = [F.coalesce(check, F.lit(False)).alias(name) for name, check in checks.items()]
    checked = bronze.select(F.col("data_load").alias("month"), row_digest(*BRONZE_COLUMNS).alias("_digest"), *failed)
    distinct = checked.groupBy("month", "_digest", *checks).agg(F.count(F.lit(1)).alias("copies"))
    copies = F.col("copies")
    return distinct.groupBy("month").agg(
        F.sum(copies).cast("bigint").alias("n_rows"),
        *[F.sum(F.when(F.col(name), copies).otherwise(0)).cast("bigint").alias(name) for name in checks],
        (F.sum(copies) - F.count(F.lit(1))).cast("bigint").alias("n_repeat_copies"),
    )


def _missing(c: str) -> Column:
    return F.coalesce(trimmed(c), F.lit("")) == ""


def quarantine_reason(df: DataFrame) -> Column:
    """The first failed check of a row, or NULL when it passes them all."""
    return (
        F.when(_missing("practice_code"), "no_practice")
        .when(_missing("bnf_code"), "no_product")
        .when(lenient_int("quantity").isNull(), "bad_quantity")
        .when(lenient_int("total_quantity").isNull(), "bad_total_quantity")
        .when(decimal_amount("nic").isNull(), "bad_nic")
    )


def split_bronze(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``); together they are the input."""
    tagged = bronze.withColumn("reason", quarantine_reason(bronze))
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return clean, quarantined


def quarantine_bad_rows(bronze: DataFrame) -> DataFrame:
    """Quarantined bronze rows, each with the first check it failed."""
    return split_bronze(bronze)[1]


def write_quarantine(bronze: DataFrame, root: str) -> tuple[str, str]:
    """Write clean and quarantined rows with one scan and one write.

    Rows are tagged with their first failed check and written once,
    partitioned by ``kind`` and ``part``: ``root/kind=clean`` is the clean
    table (``reason`` NULL) and ``root/kind=quarantine`` the quarantine
    table.  Rows are regrouped by folder first: a task sorts what it writes by
    folder, and would spill the rows of a large file.  Returns the two table paths.
    """
    tagged = bronze.withColumn("reason", quarantine_reason(bronze)).withColumn(
        "kind", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    )
    tagged.hint("rebalance", "kind", "part").write.mode("append").partitionBy("kind", "part").parquet(root)
    return f"{root}/kind=clean", f"{root}/kind=quarantine"


def read_split(spark, path: str) -> DataFrame:
    """A clean or quarantine table written by ``write_quarantine``."""
    return read_if_exists(spark, path, QUARANTINE_SCHEMA).select(*QUARANTINE_SCHEMA.names)


def late_rows_by_month(bronze: DataFrame) -> DataFrame:
    """Rows whose stated month differs from the extract month that delivered
    them, per (extract month, stated month), with the lateness in months."""
    ym = F.col("year_month")
    stated = F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 5, 2).cast("int")
    lateness = F.when(ym.rlike(r"^[0-9]{6}$"), month_index("data_load") - stated)
    return (
        bronze.where(ym != month_key("data_load"))
        .groupBy("data_load", "year_month")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("data_load", "year_month", lateness.cast("int").alias("lateness_months"), "n_rows")
    )


def numeric_parse_audit(bronze: DataFrame) -> DataFrame:
    """Missing, blank, unparseable, fractional and negative values per numeric
    text field, from a single scan and one global aggregate."""

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    # Parse each field once per row; the aggregate then only counts flags.
    parsed = bronze.select(
        *[F.col(c) for c in INTEGER_FIELDS + DECIMAL_FIELDS],
        *[(lenient_int(c) if c in INTEGER_FIELDS else decimal_amount(c)).alias(f"{c}__value") for c in INTEGER_FIELDS + DECIMAL_FIELDS],
    )
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in INTEGER_FIELDS + DECIMAL_FIELDS:
        value = F.col(f"{c}__value")
        blank = F.col(c).isNotNull() & (trimmed(c) == "")
        aggs += [
            n(F.col(c).isNull()).alias(f"{c}__null"),
            n(blank).alias(f"{c}__blank"),
            n(F.col(c).isNotNull() & ~blank & value.isNull()).alias(f"{c}__unparseable"),
            (n(value.isNotNull() & has_fraction(c)) if c in INTEGER_FIELDS else F.lit(0).cast("bigint")).alias(
                f"{c}__fractional"
            ),
            n(value < 0).alias(f"{c}__negative"),
        ]
    totals = parsed.agg(*aggs)
    fields = INTEGER_FIELDS + DECIMAL_FIELDS
    stacked = ", ".join(
        f"'{c}', n_rows, `{c}__null`, `{c}__blank`, `{c}__unparseable`, `{c}__fractional`, `{c}__negative`"
        for c in fields
    )
    return totals.selectExpr(
        f"stack({len(fields)}, {stacked}) AS "
        "(column_name, n_rows, n_null, n_blank, n_unparseable, n_fractional, n_negative)"
    ).select(
        "column_name",
        *[F.col(c).cast("bigint").alias(c) for c in ("n_rows", "n_null", "n_blank", "n_unparseable", "n_fractional", "n_negative")],
    )


def unidentified_share_by_month(bronze: DataFrame) -> DataFrame:
    """Share of each month's rows that cannot be attributed to a practice."""
    unattributed = F.coalesce(is_unidentified_region("regional_office_name", trim=True), F.lit(False)) | (
        F.coalesce(F.col("practice_code") == "-", F.lit(False))
    )
    return (
        bronze.groupBy(F.col("data_load").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(unattributed, F.lit(1))).alias("n_unidentified"),
        )
        .withColumn("share", F.col("n_unidentified") / F.col("n_rows"))
    )
