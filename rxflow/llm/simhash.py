"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
text's word shingles.  Texts whose fingerprints differ in few bits are linked.

The search is exact.  Fingerprints are dealt to shards by bands of their bits:
two of them that differ in at most ``distance`` bits agree on at least one of
``distance + 1`` bands, so they meet in a shard.  Within a shard, a vantage-point
tree partitions the fingerprints by their Hamming distance to a vantage
fingerprint; the triangle inequality leaves only the strips on both sides of a
boundary to be compared across it.  Equal fingerprints are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rxflow.llm.columns import quoted
from rxflow.llm.shards import Groups, compare, group_bounds, split_shards
from rxflow.operators.graph import link_components
from rxflow.session import new_work_dir

SEED = 42
LEAF = 256
_BLOCK = 1 << 15


def fingerprint(text: str | None, shingle: int) -> int:
    """The text's fingerprint as a signed 64-bit number; 0 without words.

    A-Z are lower-cased; words end at ASCII white space.  A text shorter than a
    shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_digest
    for at in range(0, len(last), _BLOCK):
        hashes = b"".join([digest(line[a:b], SEED) for a, b in zip(starts[at : at + _BLOCK].tolist(), last[at : at + _BLOCK])])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(last)).tobytes(), "big", signed=True)


def close_pairs(codes: np.ndarray, left: np.ndarray, right: np.ndarray | None, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs at most ``distance`` bits apart, within ``left`` or, when
    ``right`` is given, between ``left`` and ``right``."""
    todo = [(left, right)]
    while todo:
        a, b = todo.pop()
        others = a if b is None else b
        if not len(a) or not len(others):
            continue
        if len(a) * len(others) > LEAF * LEAF:
            vantage = codes[a[0]]
            to_a, to_b = (np.bitwise_count(codes[x] ^ vantage).astype(int) for x in (a, others))
            cut = int(np.median(to_a))
            inner, outer = a[to_a <= cut], a[to_a > cut]
            if b is None:
                parts = [(inner, None), (outer, None), (a[(to_a <= cut) & (to_a > cut - distance)], a[(to_a > cut) & (to_a <= cut + distance)])]
            else:
                parts = [(inner, b[to_b <= cut + distance]), (outer, b[to_b > cut - distance])]
            work = sum(len(x) * len(x if y is None else y) for x, y in parts)
            if len(outer) and work < 0.9 * len(a) * len(others):
                todo += parts
                continue
        step = max(1, LEAF * LEAF * 16 // len(others))
        for at in range(0, len(a), step):
            near = np.bitwise_count(codes[a[at : at + step], None] ^ codes[others]) <= distance
            i, j = np.nonzero(near)
            if b is None:
                i, j = i[j > i + at], j[j > i + at]
            yield a[at + i], others[j]


def _groups(distance: int):
    def search(frame: pd.DataFrame) -> pd.DataFrame:
        signed = frame["print"].to_numpy()
        codes, bounds, groups = signed.view(np.uint64), group_bounds(frame), Groups(len(frame))
        a, b, part = (frame[c].to_numpy() for c in ("part_a", "part_b", "part"))
        for lo, hi in zip(bounds, bounds[1:]):
            rows = np.arange(lo, hi)
            sides = (rows, None) if a[lo] == b[lo] else (rows[part[lo:hi] == a[lo]], rows[part[lo:hi] == b[lo]])
            for i, j in close_pairs(codes, *sides, distance):
                groups.link(i, j)
        linked = groups.root != np.arange(len(frame))
        return pd.DataFrame({"print": signed[linked], "other": signed[groups.root[linked]]})

    return search


def link_fingerprints(prints: DataFrame, column: str, distance: int) -> DataFrame:
    """``print, component`` for distinct fingerprints linked, over others too,
    by at most ``distance`` differing bits."""
    edges = np.linspace(0, 64, distance + 2).astype(int)
    bands = [
        F.struct(F.lit(n).alias("band"), F.shiftrightunsigned("print", int(lo)).bitwiseAND((1 << int(hi - lo)) - 1).alias("bits"))
        for n, (lo, hi) in enumerate(zip(edges, edges[1:]))
    ]
    distinct = prints.select(F.col(column).alias("print")).distinct()
    dealt = distinct.select("print", F.explode(F.array(*bands)).alias("_in")).select("print", "_in.*")
    shards = split_shards(dealt, ["band", "bits"], "print", limit=20000).drop("band", "bits")
    links = compare(shards, _groups(distance), "print long, other long")
    return link_components(links, "print", "other").toDF("print", "component")


def near_duplicates(rows: DataFrame, key: str, text: str, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: ``key``, ``content`` (hash of the text), ``print``
    (fingerprint), ``group`` (a fingerprint that names the group) and
    ``component_id`` (the group's smallest key; NULL when all are).

    NULL and empty texts have the fingerprint 0 and are linked like others.
    """

    @pandas_udf("long")
    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    path = new_work_dir(rows.sparkSession, "fingerprints")
    rows.select(
        quoted(key).alias("key"), F.xxhash64(quoted(text)).alias("content"), prints(quoted(text)).alias("print")
    ).write.parquet(path)
    documents = rows.sparkSession.read.parquet(path)
    groups = link_fingerprints(documents, "print", distance)
    # One row per distinct fingerprint, so that copies are counted before the joins.
    firsts = documents.groupBy("print").agg(F.min("key").alias("first")).join(groups, "print", "left")
    firsts = firsts.select("print", "first", F.coalesce("component", "print").alias("group"))
    smallest = firsts.groupBy("group").agg(F.min("first").alias("component_id"))
    return documents.join(firsts.select("print", "group").join(smallest, "group"), "print").select(
        "key", "content", "print", "group", "component_id"
    )


def keep_one(rows: DataFrame, found: DataFrame, key: str, text: str) -> DataFrame:
    """One row of each group: the smallest key, then the smallest hash."""
    best = F.min(F.struct(F.col("key").isNull().alias("none"), F.col("key").alias("_key"), F.col("content").alias("_content")))
    winners = found.groupBy("group").agg(best.alias("w")).select("w._key", "w._content")
    kept = rows.join(winners, (F.xxhash64(quoted(text)) == F.col("_content")) & quoted(key).eqNullSafe(F.col("_key")))
    # A row may be repeated as a whole.
    return kept.dropDuplicates(["_key", "_content"]).select(*[quoted(c) for c in rows.columns])
