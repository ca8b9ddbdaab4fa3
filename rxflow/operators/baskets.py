"""Exact top-k item pairs by the number of baskets holding both items.

The count of a pair is an entry of B^T B for the basket-by-item incidence
matrix B.  Nothing here enumerates the pairs of a basket as rows: baskets are
hashed into blocks and items into tiles, and each task multiplies one block's
incidence matrices of two tiles in numpy.  Only the non-zero entries leave the
task, one row per pair and block, summed afterwards by a grouped aggregation.
A task's memory is bounded by the sizes of a block and a tile.

Items that can't be in a top pair are left out first.  A pair's count is at
most the basket frequency of either item, so the k-th best count among the
most frequent items is a frequency that every item of a top pair reaches.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxflow.session import checkpoint_root

# Ship this module's functions to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Two incidence matrices of 2048 x 2048 float32 values take 32 MB.
BASKETS_PER_BLOCK = 2048
ITEMS_PER_TILE = 2048
# Frequent items whose pairs give the first bound.
FIRST_ITEMS = 256


def _incidence(rows: pd.DataFrame, baskets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    items, item_index = np.unique(rows["item"].to_numpy().astype(str), return_inverse=True)
    matrix = np.zeros((len(baskets), len(items)), dtype=np.float32)
    matrix[np.searchsorted(baskets, rows["basket"].to_numpy()), item_index] = 1.0
    return items, matrix


def _tile_pairs(pdf: pd.DataFrame) -> pd.DataFrame:
    """Counts of the pairs with one item in each of the group's two tiles."""
    low, high = pdf["low"].iloc[0], pdf["high"].iloc[0]
    baskets = np.unique(pdf["basket"].to_numpy())
    left_items, left = _incidence(pdf[pdf["tile"] == low], baskets)
    right_items, right = (left_items, left) if low == high else _incidence(pdf[pdf["tile"] == high], baskets)
    together = left.T @ right
    i, j = np.nonzero(np.triu(together, k=1) if low == high else together)
    a, b = left_items[i], right_items[j]
    swap = a > b
    return pd.DataFrame(
        {"item_a": np.where(swap, b, a), "item_b": np.where(swap, a, b), "n": together[i, j].astype(np.int64)}
    )


def baskets_of(memberships: DataFrame, basket_cols: list[str], item_col: str) -> DataFrame:
    """Distinct (basket, item) memberships with the basket as one key."""
    return memberships.select(
        F.to_json(F.struct(*basket_cols)).alias("basket"), F.col(item_col).alias("item")
    ).distinct()


def _count_among(members: DataFrame, items: DataFrame, n_items: int, n_blocks: int) -> DataFrame:
    """Exact counts of all pairs of ``items`` (column ``item``)."""
    n_tiles = max(1, math.ceil(n_items / ITEMS_PER_TILE))
    tile = F.pmod(F.xxhash64("item"), F.lit(n_tiles)).cast("int")
    # Each membership goes to every pair of tiles that its own tile is part of.
    others = F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1)))
    dealt = (
        members.join(items.select("item"), "item")
        .select("basket", "item", tile.alias("tile"), others.alias("other"))
        .withColumn("block", F.pmod(F.xxhash64("basket"), F.lit(n_blocks)))
        .withColumn("low", F.least("tile", "other"))
        .withColumn("high", F.greatest("tile", "other"))
    )
    per_block = dealt.groupBy("block", "low", "high").applyInPandas(_tile_pairs, "item_a string, item_b string, n long")
    return per_block.groupBy("item_a", "item_b").agg(F.sum("n").alias("n_baskets"))


def top_pairs(memberships: DataFrame, basket_cols: list[str], item_col: str, k: int = 100) -> DataFrame:
    """``rank, item_a, item_b, n_baskets`` of the k pairs held together by
    most baskets, ties by ``item_a`` then ``item_b``; ``item_a < item_b``."""
    checkpoint_root(memberships.sparkSession)
    members = baskets_of(memberships, basket_cols, item_col).checkpoint()
    n_baskets = members.select("basket").distinct().count()
    n_blocks = max(1, math.ceil(n_baskets / BASKETS_PER_BLOCK))
    freq = members.groupBy("item").agg(F.count(F.lit(1)).alias("f")).checkpoint()

    frequent = freq.orderBy(F.col("f").desc(), F.col("item").asc()).limit(FIRST_ITEMS)
    best = _count_among(members, frequent, FIRST_ITEMS, n_blocks).orderBy(F.col("n_baskets").desc()).limit(k)
    found, smallest = best.agg(F.count(F.lit(1)), F.min("n_baskets")).first()
    candidates = freq.where(F.col("f") >= (smallest if found == k else 1))
    counts = _count_among(members, candidates, candidates.count(), n_blocks)

    order = [F.col("n_baskets").desc(), F.col("item_a").asc(), F.col("item_b").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
