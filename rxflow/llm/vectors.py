"""Near-duplicate vectors by collision-counting projections.

Vectors are unit-length, so vectors of a high cosine are close, and stay close
on any random line.  ``WINDOWS`` such lines are sorted; a pair collides on a
line when one vector lies in the window centred on the other, and only pairs
that collide on enough lines are verified by their cosine in double precision.
The count needed is taken from the binomial distribution, so that a pair at the
threshold itself is missed with a probability below ``MISS``.

Candidates come from shards: each table cuts ``LINES`` further lines into cells
and a shard holds the vectors of one cell.  The number of tables follows from
the same bound on missed pairs.  A pair is counted in the first table that
brings it together.  Equal vectors are compared once, as a class.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxflow.llm.columns import quoted
from rxflow.llm.shards import Groups, compare, group_bounds, met_here, pairs_in_groups, split_shards
from rxflow.operators.graph import link_components

WINDOWS = 24
LINES = 8
MISS = 1e-4


def table_count(distance: float, cell: float, miss: float = MISS) -> int:
    """Tables needed for a pair at ``distance`` to share a cell in one of them."""
    t = cell / distance
    tail = math.erfc(t / math.sqrt(2))
    together = 1 - tail - 2 / (math.sqrt(2 * math.pi) * t) * (1 - math.exp(-t * t / 2))
    return math.ceil(math.log(miss) / math.log(1 - together**LINES))


def collisions_needed(inside: float, miss: float = MISS) -> int:
    """The largest count that a close pair falls short of with chance ``miss``."""
    short = 0.0
    for count in range(WINDOWS + 1):
        short += math.comb(WINDOWS, count) * inside**count * (1 - inside) ** (WINDOWS - count)
        if short > miss:
            return count
    return WINDOWS


def unit_rows(vectors) -> np.ndarray:
    x = np.array([*vectors], dtype=np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class Lines:
    """The random lines for vectors of one size: cells of the tables, windows."""

    def __init__(self, size: int, cosine: float):
        rng = np.random.default_rng(size)
        self.distance = math.sqrt(2 - 2 * cosine)
        self.cell = 8 * self.distance
        self.tables = table_count(self.distance, self.cell)
        self.of_tables = rng.standard_normal((size, self.tables * LINES))
        self.shift = rng.random(self.tables * LINES) * self.cell
        self.of_windows = rng.standard_normal((size, WINDOWS))
        self.width = 3 * self.distance
        self.needed = collisions_needed(math.erf(3 / math.sqrt(2)))
        self.mixer = rng.integers(1, 1 << 62, LINES) | 1

    def cells(self, x: np.ndarray) -> np.ndarray:
        """One number per vector and table; equal in equal cells."""
        at = np.floor((x @ self.of_tables + self.shift) / self.cell).astype(np.int64)
        return (at.reshape(len(x), self.tables, LINES) * self.mixer).sum(axis=2)

    def windows(self, x: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per line: each vector's place in sorted order and its window's ends.
        Groups lie apart on the lines."""
        on = x @ self.of_windows
        on += group[:, None] * (2 * np.abs(on).max() + 2 * self.width)
        place, first, last = (np.empty(on.shape, np.int32) for _ in range(3))
        for k, line in enumerate(on.T):
            order = np.argsort(line, kind="stable")
            place[order, k] = np.arange(len(line))
            first[:, k] = np.searchsorted(line[order], line - self.width)
            last[:, k] = np.searchsorted(line[order], line + self.width, side="right")
        return place, first, last


def _links(cosine: float):
    """Count each class's links within a frame of shards, and group the classes."""

    def same_size(frame: pd.DataFrame) -> pd.DataFrame:
        x = unit_rows(frame["vector"])
        lines, bounds = Lines(x.shape[1], cosine), group_bounds(frame)
        group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        place, first, last = lines.windows(x, group)
        cells, table = lines.cells(x), frame["table"].to_numpy()
        copies, links, groups = frame["copies"].to_numpy(), np.zeros(len(frame)), Groups(len(frame))
        for i, j in pairs_in_groups(bounds):
            ok = met_here(frame, i, j)
            i, j = i[ok], j[ok]
            hits = ((first[i] <= place[j]) & (place[j] < last[i])).sum(axis=1)
            i, j = i[hits >= lines.needed], j[hits >= lines.needed]
            close = np.einsum("ij,ij->i", x[i], x[j]) >= cosine
            i, j = i[close], j[close]
            groups.link(i, j)
            here = (cells[i] == cells[j]).argmax(axis=1) == table[i]
            i, j = i[here], j[here]
            links += np.bincount(i, copies[j], len(frame)) + np.bincount(j, copies[i], len(frame))
        name = frame["class"].to_numpy()
        out = pd.DataFrame({"class": name, "links": links.astype(np.int64), "other": name[groups.root]})
        return out[(out["links"] > 0) | (out["class"] != out["other"])]

    def any_size(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([same_size(part.reset_index(drop=True)) for _, part in frame.groupby(frame["vector"].map(len))])

    return any_size


def near_duplicates(rows: DataFrame, key: str, vector: str, label: str, cosine: float = 0.98) -> DataFrame:
    """Add ``n_links`` (other rows with the same label at ``cosine`` or more),
    ``component_id`` (smallest key reachable over links) and ``kept`` (whether
    that is the row itself).

    A row without a label or with an unusable vector (NULL, empty, all zero, or
    with a NULL or non-finite component) links with nothing.  Vectors of
    different sizes never link.  Rows that repeat a key count as rows of their own.
    """
    value = quoted(vector).cast("array<double>")
    usable = (
        quoted(label).isNotNull()
        & F.coalesce(F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
        & F.coalesce(F.exists(value, lambda v: v != 0), F.lit(False))
    )
    name = F.when(usable, F.xxhash64(quoted(label), quoted(vector)))
    classes = (
        rows.where(usable)
        .groupBy(quoted(label).alias("label"), quoted(vector).alias("vector"), name.alias("class"))
        .agg(F.min(quoted(key)).alias("first"), F.count(F.lit(1)).alias("copies"))
    )

    def with_cells(batches):
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                cells = Lines(size, cosine).cells(unit_rows(part["vector"]))
                yield part.assign(size=size, cells=[*cells])

    types = dict(classes.dtypes)
    schema = f"label {types['label']}, class long, copies long, vector {types['vector']}, size int, cells array<long>"
    in_tables = (
        classes.select("label", "class", "copies", "vector")
        .mapInPandas(with_cells, schema)
        .select("label", "size", "class", "copies", "vector", F.posexplode("cells").alias("table", "cell"))
    )
    shards = split_shards(in_tables, ["label", "size", "table", "cell"], "class").drop("label", "size", "cell")
    found = compare(shards, _links(cosine), "class long, links long, other long").checkpoint()

    groups = link_components(found, "class", "other").toDF("class", "group")
    counted = found.groupBy("class").agg(F.sum("links").alias("links"))
    known = (
        classes.select("class", "first", "copies")
        .join(counted, "class", "left")
        .join(groups, "class", "left")
        .withColumn("group", F.coalesce("group", "class"))
    )
    smallest = known.groupBy("group").agg(F.min("first").alias("_smallest"))
    summary = known.join(smallest, "group").select(
        F.col("class").alias("_class"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("_links"), "_smallest"
    )
    # Rows travel as one column, so that theirs may have any name.
    whole = rows.select(F.struct(*[quoted(c) for c in rows.columns]).alias("row"), quoted(key).alias("key"), name.alias("of"))
    joined = whole.join(summary, F.col("of") == F.col("_class"), "left")
    component = F.coalesce("_smallest", "key")
    return joined.select(
        *[F.col("row")[c].alias(c) for c in rows.columns if c.lower() not in ("n_links", "component_id", "kept")],
        F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("key")).alias("kept"),
    )
