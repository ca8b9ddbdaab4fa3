"""The prescriber dimension and the practice views derived from bronze.

The dimension holds one row per month and distinct combination of the 13
organisation and address columns, leaving out rows whose region name reads
'unidentified' (or is NULL).  It is a monthly snapshot, not unique on practice
code: a renamed or moved practice has several rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxflow.functions import is_unidentified_region, month_key, usable_code
from rxflow.schemas import DIMENSION_COLUMNS


def dimension_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows that belong in the prescriber dimension.

    The region name is lower-cased without trimming; NULL names drop.
    """
    return bronze.where(~is_unidentified_region("regional_office_name"))


def prescriber_dimension(bronze: DataFrame) -> DataFrame:
    """Distinct dimension rows with ``month`` and the ``part`` key.

    The filter runs before the distinct so that the shuffle only carries
    identified rows; map-side partial aggregation collapses repeats early.
    """
    return (
        dimension_rows(bronze)
        .select(F.col("data_load").alias("month"), *DIMENSION_COLUMNS)
        .distinct()
        .withColumn("part", month_key("month"))
    )


def identified_practice_rows(bronze: DataFrame) -> DataFrame:
    """Rows that can be attributed to a practice.

    The practice code is present and not '-', and the region name, trimmed and
    lower-cased, is not 'unidentified' (a NULL region name is kept).
    """
    unidentified = is_unidentified_region("regional_office_name", trim=True)
    return bronze.where(usable_code("practice_code") & ~F.coalesce(unidentified, F.lit(False)))
