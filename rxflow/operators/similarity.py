"""Exact top-k cosine neighbours without a pairwise join.

Every row is scored against every other, but no pair ever becomes a row: the
vectors are hashed into blocks, each task multiplies two blocks in numpy, and
each vector keeps only its best ``k`` candidates of the other block.  A window
over at most ``k`` rows per block then picks the best of all.  Vectors never
pass through the driver, and a task's memory is bounded by the block size.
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

# The similarities of two blocks of 2000 rows take 32 MB.
BLOCK_ROWS = 2000
# Similarities are compared after rounding, so that float noise in the last
# bits cannot reorder true ties; ties then go to the smaller neighbour id.
SIMILARITY_DIGITS = 12


def _best_of_each(ids: np.ndarray, others: np.ndarray, sims: np.ndarray, k: int) -> pd.DataFrame:
    """The k most similar of ``others`` for each of ``ids``, itself left out."""
    sims = np.where(ids[:, None] == others[None, :], -np.inf, sims)
    kth = -np.partition(-sims, min(k, len(others)) - 1, axis=1)[:, min(k, len(others)) - 1]
    found = []
    for i, row in enumerate(sims):
        near = np.nonzero((row >= kth[i]) & np.isfinite(row))[0]
        near = near[np.lexsort((others[near], -row[near]))[:k]]
        found.append(pd.DataFrame({"id": ids[i], "neighbour": others[near], "similarity": row[near]}))
    return pd.concat(found)


def _score_blocks(k: int):
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        low, high = pdf["low"].iloc[0], pdf["high"].iloc[0]
        left = pdf[pdf["block"] == low]
        right = pdf[pdf["block"] == high]
        if left.empty or right.empty:
            return pd.DataFrame({"id": [], "neighbour": [], "similarity": []})
        left_ids, right_ids = (side["id"].to_numpy().astype(str) for side in (left, right))
        sims = np.round(np.vstack(left["v"].to_numpy()) @ np.vstack(right["v"].to_numpy()).T, SIMILARITY_DIGITS)
        found = _best_of_each(left_ids, right_ids, sims, k)
        return found if low == high else pd.concat([found, _best_of_each(right_ids, left_ids, sims.T, k)])

    return score


def top_k_cosine(
    vectors: DataFrame, k: int = 5, id_col: str = "id", vec_col: str = "v", block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``id, rank, neighbour, similarity`` for each row's k most similar other
    rows; ``vectors`` holds unit-length arrays of equal size."""
    checkpoint_root(vectors.sparkSession)
    # Read for the count and for the scores: materialise one row per id.
    data = vectors.select(F.col(id_col).alias("id"), F.col(vec_col).alias("v")).checkpoint()
    n_blocks = max(1, math.ceil(data.count() / block_rows))
    paired = (
        data.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .select("id", "v", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    candidates = paired.groupBy("low", "high").applyInPandas(
        _score_blocks(k), "id string, neighbour string, similarity double"
    )
    w = Window.partitionBy("id").orderBy(F.col("similarity").desc(), F.col("neighbour").asc())
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("id", F.col("rank").cast("int"), "neighbour", "similarity")
    )
