"""Bounded, repeatable samples of training rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_fraction(*columns: str | Column, seed: int = 0) -> Column:
    """A value in [0, 1) that depends on the columns and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def sample_per_class(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows of each label, all of them where there are fewer.

    Rows are kept by the hash of ``key`` against a share taken from the label's
    count, so no label's rows are sorted or gathered.  Labels are a short code
    list; rows with a NULL label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, size / n))])
    return rows.where(hash_fraction(key, seed=17) < share[F.col(label)])


def sample_rows(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows chosen by the hash of ``key``; all of a smaller table."""
    return rows.where(hash_fraction(key, seed=17) < size / max(rows.count(), 1))
