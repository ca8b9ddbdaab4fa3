"""Ranking helpers: top-n per group after aggregation.

Every ranking here runs on already aggregated rows, so a window partition holds
at most one row per item of its group (products per region, chapters per
practice), never the raw rows of a hot key.  ``row_number`` followed by a
filter on it plans as ``WindowGroupLimit``, which also trims each group before
the window's shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    n: int | None,
    rank_col: str = "rank",
) -> DataFrame:
    """Number rows 1, 2, 3 within each group by ``order`` and keep ranks <= n.

    ``order`` must make the ranking total (add tie-breaks) so that results do
    not depend on partitioning.  ``n=None`` keeps every row.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    if n is not None:
        ranked = ranked.where(F.col(rank_col) <= n)
    return ranked


def mode_value(df: DataFrame, key_cols: list[str], value_cols: list[str], out: str) -> DataFrame:
    """The most frequent value set per key, ties by smallest value, NULL last.

    Rows are first counted per (key, value), a partially aggregated shuffle;
    only then does a window pick the winner among the distinct values of a
    key, so a key holding a third of all rows is still one small group here.
    Returns ``key_cols`` plus a struct column ``out`` holding the values.
    """
    counted = df.groupBy(*key_cols, *value_cols).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col("_n").desc()] + [F.col(c).asc_nulls_last() for c in value_cols]
    best = top_n_per_group(counted, key_cols, order, 1, rank_col="_r")
    return best.select(*key_cols, F.struct(*value_cols).alias(out))
