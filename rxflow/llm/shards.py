"""Comparing rows within shards, in tasks of bounded size.

Rows that share a shard are compared with each other.  A shard with more than
``limit`` rows is split into parts, and each pair of parts becomes a group of its own
that holds the rows of both, so no task gathers a hot shard, and every pair of
rows meets in exactly one group per shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ["shard", "part_a", "part_b"]


def split_shards(rows: DataFrame, shard: list[str], row_id: str, limit: int = 4000) -> DataFrame:
    """Add ``shard`` (a hash of the ``shard`` columns), ``part_a``, ``part_b``
    and ``part``; shards of a single row are left out."""
    keyed = rows.withColumn("shard", F.xxhash64(*shard))
    sizes = keyed.groupBy("shard").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    parts = F.ceil(F.col("_n") / limit).cast("int")
    part = F.pmod(F.xxhash64(F.lit(3), row_id), F.col("_parts")).cast("int")
    return (
        keyed.join(sizes, "shard")
        .withColumn("_parts", parts)
        .withColumn("part", part)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .withColumn("part_a", F.least("part", "_other"))
        .withColumn("part_b", F.greatest("part", "_other"))
        .drop("_n", "_parts", "_other")
    )


def in_whole_groups(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut a stream sorted by GROUP into frames that hold whole groups."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[GROUP].to_numpy()
        last = keys[-1]
        # Rows of the last group may go on in the next batch.
        cut = int(np.argmax((keys == last).all(axis=1)))
        if held and (cut or (held[-1][GROUP].to_numpy()[-1] != last).any()):
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = []
        elif cut:
            yield batch.iloc[:cut].reset_index(drop=True)
        held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def compare(rows: DataFrame, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``work`` on frames of whole groups of ``split_shards`` rows."""

    def run(batches):
        for frame in in_whole_groups(batches):
            yield work(frame)

    return rows.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInPandas(run, schema)


def group_bounds(frame: pd.DataFrame) -> np.ndarray:
    """First row of each group, and the number of rows."""
    keys = frame[GROUP].to_numpy()
    return np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(frame)]])


def met_here(frame: pd.DataFrame, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether a pair belongs to its group: in a group of two parts, rows of
    the same part have met elsewhere."""
    a, b, part = (frame[c].to_numpy() for c in ("part_a", "part_b", "part"))
    return (a[i] == b[i]) | (part[i] != part[j])


def pairs_in_groups(bounds: np.ndarray, most: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of rows i < j of the same group, in chunks of about ``most``."""
    size = np.diff(bounds)
    later = np.repeat(bounds[1:], size) - np.arange(bounds[-1]) - 1  # rows after each row in its group
    total = np.concatenate([[0], np.cumsum(later)])
    at = 0
    while at < len(later):
        to = max(at + 1, int(np.searchsorted(total, total[at] + most, side="right")) - 1)
        n = later[at:to]
        i = np.repeat(np.arange(at, to), n)
        yield i, i + 1 + np.arange(len(i)) - np.repeat(total[at:to] - total[at], n)
        at = to


class Groups:
    """Union-find over row numbers, for the pairs found within a frame."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, i: np.ndarray, j: np.ndarray) -> None:
        while len(i):
            a, b = self.root[i], self.root[j]
            apart = a != b
            i, j = i[apart], j[apart]
            low, high = np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])
            np.minimum.at(self.root, high, low)
            while True:  # follow to the roots
                up = self.root[self.root]
                if (up == self.root).all():
                    break
                self.root = up
