"""Column lists and schemas of the stored tables.

Bronze keeps the monthly extract as delivered: 26 nullable source text fields
plus the requested month (``data_load``) and the partition key (``part``).
Silver refines it into a prescriber dimension and a typed prescription fact
table.  All names are lower case; Spark resolves them case-insensitively.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 source fields of a monthly extract, in the order bronze stores them.
SOURCE_FIELDS = [
    "bnf_code",
    "total_quantity",
    "postcode",
    "year_month",
    "unidentified",
    "practice_name",
    "icb_name",
    "bnf_chapter_plus_code",
    "icb_code",
    "actual_cost",
    "quantity",
    "regional_office_code",
    "items",
    "address_4",
    "address_1",
    "address_2",
    "address_3",
    "bnf_chemical_substance",
    "adqusage",
    "pco_code",
    "regional_office_name",
    "nic",
    "chemical_substance_bnf_descr",
    "practice_code",
    "pco_name",
    "bnf_description",
]

BRONZE_COLUMNS = SOURCE_FIELDS + ["data_load", "part"]

BRONZE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in SOURCE_FIELDS]
    + [
        T.StructField("data_load", T.DateType(), True),
        T.StructField("part", T.StringType(), True),
    ]
)

# Organisation and address columns that make up one prescriber dimension row.
DIMENSION_COLUMNS = [
    "regional_office_code",
    "regional_office_name",
    "icb_code",
    "icb_name",
    "pco_code",
    "pco_name",
    "practice_name",
    "practice_code",
    "address_1",
    "address_2",
    "address_3",
    "address_4",
    "postcode",
]

PRESCRIBERS_SCHEMA = T.StructType(
    [T.StructField("month", T.DateType(), True)]
    + [T.StructField(name, T.StringType(), True) for name in DIMENSION_COLUMNS]
    + [T.StructField("part", T.StringType(), True)]
)

PRESCRIPTIONS_SCHEMA = T.StructType(
    [
        T.StructField("month", T.DateType(), True),
        T.StructField("bnf_code", T.StringType(), True),
        T.StructField("bnf_chemical_substance", T.StringType(), True),
        T.StructField("chemical_substance_bnf_descr", T.StringType(), True),
        T.StructField("bnf_description", T.StringType(), True),
        T.StructField("bnf_chapter_plus_code", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("total_quantity", T.IntegerType(), True),
        T.StructField("items", T.StringType(), True),
        T.StructField("adqusage", T.DoubleType(), True),
        T.StructField("nic", T.DoubleType(), True),
        T.StructField("actual_cost", T.DoubleType(), True),
        T.StructField("regional_office_code", T.StringType(), True),
        T.StructField("practice_code", T.StringType(), True),
        T.StructField("part", T.StringType(), True),
    ]
)

LANDED_DOCS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType(), True),
        T.StructField("resource_id", T.StringType(), True),
        T.StructField("chunk_no", T.IntegerType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

LIST_SIZES_SCHEMA = T.StructType(
    [
        T.StructField("practice_code", T.StringType(), True),
        T.StructField("month", T.DateType(), True),
        T.StructField("icb_code", T.StringType(), True),
        T.StructField("n_patients", T.LongType(), True),
    ]
)

FETCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType(), True),
        T.StructField("resource_id", T.StringType(), True),
        T.StructField("month", T.DateType(), True),
        T.StructField("attempted_at", T.TimestampType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("success", T.BooleanType(), True),
        T.StructField("message", T.StringType(), True),
    ]
)

# Extract documents name their month as RXM_yyyyMM.
RESOURCE_PREFIX = "RXM_"

# Rows of all eight reports, each with the columns of its own report filled.
REPORT_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("report", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("region", T.StringType()),
        T.StructField("prescriber", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("chapter", T.StringType()),
        T.StructField("total_cost", T.DoubleType()),
        T.StructField("n_prescriptions", T.LongType()),
        T.StructField("n_prescribers", T.LongType()),
        T.StructField("net_change", T.LongType()),
        T.StructField("n_regions", T.LongType()),
        T.StructField("avg_cost", T.DoubleType()),
        T.StructField("cost", T.DoubleType()),
    ]
)
