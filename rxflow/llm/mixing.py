"""Mixing sources to target weights by weighted sampling with exponential keys.

Every document draws a key ``-ln(u) / weight`` from its own hash, so good
documents tend to come first, and a rerun draws the same keys.  A source whose
budget exceeds its size is taken whole as often as it fits (complete epochs);
the rest of the budget goes to the documents with the smallest keys, up to the
word at which it is spent.

The order within a source comes from slices of the key range: a running sum
within each slice plus the sum of the slices before it.  A source that holds a
third of all rows is spread over all its slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxflow.llm.columns import add_fields, quoted
from rxflow.llm.samples import hash_fraction
from rxflow.session import new_work_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SLICES = 256  # per unit of the key; a slice holds less than 1/256 of a source
WEIGHTS = (3.0, 1.0, 2.0)
LEAST_WEIGHT = 0.05  # the worst documents still have a chance


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights=WEIGHTS, share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, NULL last, weigh ``weights`` in turn and share
    ``share`` times all words.  No source gets more than ``most`` times its own
    size; what it can't take is shared anew among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_ = share * sum(sizes.values()), list(order)
    targets = {}
    while open_:
        rate = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if rate * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: rate * weight[s] for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in full]
    return targets


def mix(
    rows: DataFrame, key: str, text: str, source: str, quality: str | None = None,
    weights=WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 1,
) -> DataFrame:
    """One row per document: ``key``, ``content`` (hash of the text), ``size``,
    ``source_size``, ``target`` (of the source) and ``taken``, in words.

    The column ``quality`` (0 to 1) weighs the documents of a source against each other;
    NULL and values below ``LEAST_WEIGHT`` count as that.  Without it all weigh the same.
    Documents without words take nothing.  Rows that repeat key and text are
    separate documents; which of them is cut at the end of a budget is open,
    but the numbers are the same in every run.
    """
    spark = rows.sparkSession
    content = F.xxhash64(quoted(text))
    weight = F.greatest(quoted(quality).cast("double"), F.lit(LEAST_WEIGHT)) if quality else F.lit(1.0)
    draw = -F.log1p(-hash_fraction(quoted(key), content, seed=seed)) / weight
    path = new_work_dir(spark, "mix")
    rows.select(
        quoted(key).alias("key"), quoted(source).alias("source"), content.alias("content"),
        word_count(quoted(text)).alias("size"), draw.alias("draw"),
    ).write.parquet(path)
    drawn = spark.read.parquet(path)

    # One row per source comes to the driver.
    sizes = {r["source"]: r["size"] for r in drawn.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, share, most)
    budgets = spark.createDataFrame(
        [(s, n, float(targets[s])) for s, n in sizes.items()], "_source string, source_size long, target double"
    )
    sliced = drawn.withColumn("slice", F.floor(F.col("draw") * SLICES))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = (
        sliced.groupBy("source", "slice")
        .agg(F.sum("size").alias("n"))
        .select(F.col("source").alias("_in"), F.col("slice").alias("_slice"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    )
    within = (
        Window.partitionBy("source", "slice").orderBy("draw", "key", "content").rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = (
        sliced.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(sums, F.col("source").eqNullSafe(F.col("_in")) & (F.col("slice") == F.col("_slice")))
        .join(F.broadcast(budgets), F.col("source").eqNullSafe(F.col("_source")))
    )
    words = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    rest = words - epochs * F.col("source_size") - F.col("earlier") - F.col("inside")
    part = F.greatest(F.lit(0), F.least("size", rest))
    return placed.select("key", "content", "size", "source_size", "target", (epochs * F.col("size") + part).cast("long").alias("taken"))


def leading_words(text: Column, words: Column) -> Column:
    """The text up to the end of its first ``words`` words."""
    leading_space = text.rlike("^" + WHITE_SPACE).cast("int")
    rest = F.element_at(F.split(text, WHITE_SPACE, (words + leading_space + 1).cast("int")), -1)
    return F.regexp_replace(F.substring(text, F.lit(1), F.length(text) - F.length(rest)), WHITE_SPACE + "$", "")


def take(rows: DataFrame, mixed: DataFrame, key: str, text: str) -> DataFrame:
    """The mix itself, with the columns of ``rows``: a row per whole epoch of a
    document and, where a budget ends within it, one more with the first words."""
    plan = mixed.where(F.col("taken") > 0).select(
        F.col("key").alias("_key"), F.col("content").alias("_content"), F.col("size").alias("_size"), F.col("taken").alias("_taken")
    )
    # Rows that repeat key and text share one plan: their words are spread over them.
    plan = plan.groupBy("_key", "_content", "_size").agg(F.sum("_taken").alias("_taken"), F.count(F.lit(1)).alias("_rows"))
    share = F.ceil(F.col("_taken") / F.col("_rows"))
    joined = rows.join(plan, quoted(key).eqNullSafe(F.col("_key")) & (F.xxhash64(quoted(text)) == F.col("_content"))).withColumn("_share", share)
    each = joined.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.ceil(F.col("_share") / F.col("_size")).cast("int") - 1)))
    words = F.least("_size", F.col("_share") - F.col("_copy") * F.col("_size"))
    cut = F.when(words < F.col("_size"), leading_words(quoted(text), words)).otherwise(quoted(text))
    return add_fields(each, F.struct(cut.alias(text)), [text]).select(*[quoted(c) for c in rows.columns])
