"""Readers for the stored tables.

A data directory holds one Parquet table per name (``rx_bronze.parquet``,
``rx_landed_docs.parquet``, ``rx_fetch_log.parquet``); each may be a single file
or a folder of files, partitioned or not.  Every reader declares its schema, so
nothing is inferred and only the columns a query uses are read from storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from rxflow.schemas import (
    BRONZE_SCHEMA,
    FETCH_LOG_SCHEMA,
    LANDED_DOCS_SCHEMA,
    LIST_SIZES_SCHEMA,
    PRESCRIBERS_SCHEMA,
    PRESCRIPTIONS_SCHEMA,
)

BRONZE = "rx_bronze"
LANDED_DOCS = "rx_landed_docs"
FETCH_LOG = "rx_fetch_log"
LIST_SIZES = "rx_list_sizes"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data directory."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, BRONZE), BRONZE_SCHEMA)


def read_landed_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, LANDED_DOCS), LANDED_DOCS_SCHEMA)


def read_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, FETCH_LOG), FETCH_LOG_SCHEMA)


def read_list_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, LIST_SIZES), LIST_SIZES_SCHEMA)


def read_if_exists(spark: SparkSession, paths, schema) -> DataFrame:
    """Union of the tables at ``paths`` that exist; an empty frame if none do.

    A table that was never written has no mark, so the first load of a layer
    starts from nothing instead of failing on the missing path.
    """
    if isinstance(paths, str):
        paths = [paths]
    frames = []
    for path in paths:
        try:
            frames.append(spark.read.schema(schema).parquet(path))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
    if not frames:
        return spark.createDataFrame([], schema)
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def read_prescribers(spark: SparkSession, path: str) -> DataFrame:
    return read_if_exists(spark, path, PRESCRIBERS_SCHEMA)


def read_prescriptions(spark: SparkSession, path: str) -> DataFrame:
    return read_if_exists(spark, path, PRESCRIPTIONS_SCHEMA)
