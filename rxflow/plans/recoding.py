"""Practices that go on under a new code, found by record linkage.

Pairs of a code that ended and one that began later are candidates if two of their name, first
address line and postcode agree, so no pair is made from a common name alone.  Each pair is described by which
attributes agree, differ or are missing.  How often attributes agree by chance follows from how
common their values are; how often they agree for one practice, and how many pairs are one, is
learned from the pairs themselves by expectation-maximisation.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxflow.operators.dimension import identified_practice_rows
from rxflow.session import checkpoint_root

COMPARED = ["practice_name", "address_1", "address_2", "postcode", "icb_code", "pco_code"]
BLOCKING = ["practice_name", "address_1", "postcode"]


def code_spans(bronze: DataFrame) -> DataFrame:
    """First and last month of every code, with its attributes then; case and
    white space are evened out."""
    plain = [F.nullif(F.trim(F.regexp_replace(F.upper(c), r"\s+", " ")), F.lit("")).alias(c) for c in COMPARED]
    rows = identified_practice_rows(bronze).select("practice_code", F.col("data_load").alias("month"), *plain)
    # The most complete of a month's rows decides, then the largest.
    facts = F.struct(*COMPARED)
    return (
        rows.groupBy("practice_code", "month")
        .agg(F.max(facts).alias("a"))
        .groupBy("practice_code")
        .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.min_by("a", "month").alias("start"), F.max_by("a", "month").alias("end"))
    )


def learn_weights(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability of being one practice for every pattern of agreements.

    ``patterns`` has 1 for agreement, 0 for a difference and -1 where a value is
    missing, which tells nothing.  ``chance`` is each attribute's agreement among unrelated pairs."""
    known, agree = patterns >= 0, patterns == 1
    share, same = 0.5, np.full(patterns.shape[1], 0.9)

    def likelihood(p):
        return np.where(known, np.where(agree, p, 1 - p), 1.0).prod(axis=1)

    for _ in range(rounds):
        one, other = share * likelihood(same), (1 - share) * likelihood(chance)
        belief = one / (one + other)
        weight = (counts * belief)[:, None] * known
        # A weak prior keeps every rate inside 0 and 1.
        same = ((weight * agree).sum(axis=0) + 0.9) / (weight.sum(axis=0) + 1.0)
        share = ((counts * belief).sum() + 0.5) / (counts.sum() + 1.0)
    return belief


def recoded_practices(bronze: DataFrame) -> DataFrame:
    """Pairs of codes that are probably one practice; each code is at most once the
    old and once the new one."""
    spark = bronze.sparkSession
    checkpoint_root(spark)
    spans = code_spans(bronze).checkpoint()
    reach = spans.agg(F.min("first_month").alias("low"), F.max("last_month").alias("high")).first()
    ended = spans.where(F.col("last_month") < F.lit(reach.high)).select(F.col("practice_code").alias("old_code"), "last_month", "end")
    began = spans.where(F.col("first_month") > F.lit(reach.low)).select(F.col("practice_code").alias("new_code"), "first_month", "start")

    def keyed(rows: DataFrame, side: str) -> DataFrame:
        keys = [
            F.when(F.col(f"{side}.{a}").isNotNull() & F.col(f"{side}.{b}").isNotNull(), F.concat_ws("\n", F.lit(a + b), f"{side}.{a}", f"{side}.{b}"))
            for a, b in combinations(BLOCKING, 2)
        ]
        return rows.withColumn("key", F.explode(F.array_compact(F.array(*keys))))

    pairs = keyed(ended, "end").join(keyed(began, "start"), "key").where(F.col("last_month") < F.col("first_month"))
    levels = [F.coalesce((F.col(f"end.{c}") == F.col(f"start.{c}")).cast("int"), F.lit(-1)) for c in COMPARED]
    pairs = pairs.drop("key").distinct().select("old_code", "new_code", "last_month", "first_month", F.array(*levels).alias("pattern")).checkpoint()

    # One row per pattern of agreements, 3^6 at most.
    found = pairs.groupBy("pattern").count().collect()
    if not found:
        return pairs.select("old_code", "new_code", "last_month", "first_month", F.lit(0.0).alias("match_probability"))
    common = []
    for c in COMPARED:
        sizes = spans.where(F.col(f"start.{c}").isNotNull()).groupBy(f"start.{c}").count()
        r = sizes.agg(F.sum(F.pow("count", F.lit(2))).alias("squares"), F.sum("count").alias("n")).first()
        common.append(min(max((r.squares or 0) / max(r.n or 0, 1) ** 2, 1e-6), 0.99))
    belief = learn_weights(np.array([r.pattern for r in found]), np.array([r["count"] for r in found], float), np.array(common))
    table = spark.createDataFrame([(r.pattern, float(b)) for r, b in zip(found, belief)], "pattern array<int>, match_probability double")

    # The nearest in time comes first among equals, and both codes must prefer each other.
    order = [F.col("match_probability").desc(), F.datediff("first_month", "last_month"), F.col("old_code"), F.col("new_code")]
    scored = pairs.join(F.broadcast(table), "pattern").where(F.col("match_probability") > 0.5)
    for side in ("old_code", "new_code"):
        scored = scored.withColumn(f"_{side}", F.row_number().over(Window.partitionBy(side).orderBy(*order)))
    return scored.where((F.col("_old_code") == 1) & (F.col("_new_code") == 1)).select(
        "old_code", "new_code", "last_month", "first_month", "match_probability"
    )
