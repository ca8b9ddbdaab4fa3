"""Forecasts, peer clusters and anomaly scores over practice and product
aggregates.

All three start from monthly aggregates (one row per product or practice and
month), so their cost after the first aggregation follows the number of
products, practices and months, not the number of prescription rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxflow.functions import decimal_amount, month_index, usable_code
from rxflow.session import checkpoint_root

# Two-sided 95% normal quantile for prediction intervals.
Z_95 = 1.959963984540054
# A month this many months back counts half as much as the newest one.
HALF_LIFE_MONTHS = 12.0


def product_monthly_cost(bronze: DataFrame) -> DataFrame:
    """Exact total cost per product code and month, as double."""
    return (
        bronze.where(F.col("bnf_code").isNotNull())
        .groupBy("bnf_code", F.col("data_load").alias("month"))
        .agg(F.sum(decimal_amount("nic")).cast("double").alias("total_nic"))
    )


def month_after(d: dt.date, k: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 + k, 12)
    return dt.date(y, m + 1, 1)


def _t_95(dof: Column) -> Column:
    """Two-sided 95% quantile of Student's t, from the normal quantile by its
    expansion in 1/dof (within 4% from two degrees of freedom on)."""
    z = Z_95
    terms = [
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
    ]
    return sum((F.lit(t) / F.pow(dof, F.lit(i)) for i, t in enumerate(terms, start=1)), F.lit(z))


def trend_forecasts(monthly: DataFrame, targets: list[dt.date], half_life: float = HALF_LIFE_MONTHS) -> DataFrame:
    """Linear-trend forecast of every product's cost in each target month,
    fitted on all of the product's months before that month.

    ``monthly`` has ``bnf_code, month, total_nic``.  A product's history runs
    from its first month with rows; later months without rows count as zero
    cost.  Months weigh half as much for every ``half_life`` months of age.
    Absent months add nothing to the sums that hold a cost, and the sums of
    weights follow from the length of the history, so the fit is one grouped
    aggregation without a calendar grid.

    Returns ``bnf_code, target, actual_nic`` (0 without rows), ``forecast_nic,
    half_width`` (of the 95% interval; NULL below four months),
    ``trend_per_month, n_months``.
    """
    dates = F.array(*[F.lit(t) for t in targets])
    aged = (
        monthly.select("bnf_code", "month", F.coalesce("total_nic", F.lit(0.0)).alias("y"), F.explode(dates).alias("target"))
        .withColumn("age", month_index("target") - month_index("month"))
        .where(F.col("age") >= 0)
    )

    def weight(age):
        return F.pow(F.lit(0.5), age / F.lit(half_life))

    w = F.when(F.col("age") > 0, weight(F.col("age")))
    y = F.col("y")
    sums = (
        aged.groupBy("bnf_code", "target")
        .agg(
            F.max("age").alias("n"),
            F.coalesce(F.sum(F.when(F.col("age") == 0, y)), F.lit(0.0)).alias("actual_nic"),
            F.sum(w * y).alias("sy"),
            F.sum(w * F.col("age") * y).alias("say"),
            F.sum(w * y * y).alias("syy"),
        )
        .where(F.col("n") > 0)
    )

    def over_history(term):
        return F.aggregate(F.sequence(F.lit(1), F.col("n")), F.lit(0.0), lambda total, age: total + term(age))

    # Sums of weights, and of squared weights, times powers of age.
    for power in range(3):
        sums = sums.withColumn(f"w{power}", over_history(lambda a, p=power: weight(a) * F.pow(a, F.lit(p))))
        sums = sums.withColumn(f"v{power}", over_history(lambda a, p=power: weight(a) * weight(a) * F.pow(a, F.lit(p))))
    w0, w1, w2, v0, v1, v2, sy, say, syy = (
        F.col(c) for c in ("w0", "w1", "w2", "v0", "v1", "v2", "sy", "say", "syy")
    )
    det = w0 * w2 - w1 * w1
    # The target month has age 0, so the forecast is the line's intercept.
    slope = F.when(F.col("n") > 1, (w0 * say - w1 * sy) / det).otherwise(F.lit(0.0))
    fitted = sums.withColumn("slope", slope).withColumn("forecast_nic", (sy - F.col("slope") * w1) / w0)
    sse = F.greatest(syy - F.col("forecast_nic") * sy - F.col("slope") * say, F.lit(0.0))
    # Months are equally noisy whatever their weight: the weights enter the
    # variance of the residuals and of the intercept.
    variance = sse / (w0 - (w2 * v0 - 2 * w1 * v1 + w0 * v2) / det)
    intercept_variance = (w2 * w2 * v0 - 2 * w2 * w1 * v1 + w1 * w1 * v2) / (det * det)
    half_width = _t_95(w0 * w0 / v0 - 2) * F.sqrt(variance * (1 + intercept_variance))
    return fitted.select(
        "bnf_code",
        "target",
        "actual_nic",
        "forecast_nic",
        F.when(F.col("n") >= 4, half_width).alias("half_width"),
        (-F.col("slope")).alias("trend_per_month"),
        F.col("n").cast("int").alias("n_months"),
    )


def forecast_product_cost_next_month(bronze: DataFrame, half_life: float = HALF_LIFE_MONTHS) -> DataFrame:
    """Forecast of each product's total cost for the month after the latest
    loaded month, with a 95% prediction interval (see ``trend_forecasts``)."""
    latest = bronze.select(F.max("data_load")).first()[0]
    # Without a loaded month there are no products, so any target will do.
    targets = [month_after(latest or dt.date(1970, 1, 1), 1)]
    return trend_forecasts(product_monthly_cost(bronze), targets, half_life).select(
        "bnf_code",
        F.col("target").alias("forecast_month"),
        "forecast_nic",
        (F.col("forecast_nic") - F.col("half_width")).alias("lower_nic"),
        (F.col("forecast_nic") + F.col("half_width")).alias("upper_nic"),
        "trend_per_month",
        "n_months",
    )


def practice_chapter_counts(bronze: DataFrame) -> DataFrame:
    """Rows per usable practice code and chapter (NULL chapter included)."""
    return (
        bronze.where(usable_code("practice_code"))
        .groupBy("practice_code", F.col("bnf_chapter_plus_code").alias("chapter"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


# Map key standing for the NULL chapter in practice vectors.
NULL_CHAPTER_KEY = "\u0000"


def practice_vectors(bronze: DataFrame, normalise: str = "share") -> tuple[DataFrame, list[str]]:
    """One dense vector per practice over all chapters, in a fixed order.

    ``normalise='share'`` divides counts by the practice's rows (chapter mix);
    ``'unit'`` scales them to length one (for cosine similarity).  The list of
    chapters is collected to fix the dimension order; it is bounded by the
    chapter classification, not by the data volume.
    """
    counts = practice_chapter_counts(bronze).withColumn(
        "chapter", F.coalesce("chapter", F.lit(NULL_CHAPTER_KEY))
    )
    chapters = sorted(r[0] for r in counts.select("chapter").distinct().collect())
    per_practice = counts.groupBy("practice_code").agg(
        F.map_from_entries(F.collect_list(F.struct("chapter", F.col("n").cast("double")))).alias("m")
    )
    vec = F.array(*[F.coalesce(F.col("m")[F.lit(c)], F.lit(0.0)) for c in chapters])
    with_vec = per_practice.select("practice_code", vec.alias("v"))
    if normalise == "share":
        scale = F.aggregate("v", F.lit(0.0), lambda acc, x: acc + x)
    else:
        scale = F.sqrt(F.aggregate("v", F.lit(0.0), lambda acc, x: acc + x * x))
    return with_vec.select("practice_code", F.transform("v", lambda x: x / scale).alias("v")), chapters


def practice_clusters_by_prescribing_mix(bronze: DataFrame, k: int = 8, seed: int = 17) -> DataFrame:
    """Cluster practices by their share of rows per chapter with k-means.

    MLlib's k-means runs distributed (k-means|| initialisation, then Lloyd
    iterations that aggregate per cluster), so only k centroids ever reach
    the driver.  Output: practice, cluster id and distance to its centroid.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array

    vectors, _ = practice_vectors(bronze, "share")
    # k-means makes one pass per iteration: materialise the practice vectors
    # (one row per practice) in the checkpoint folder so that no iteration
    # recomputes them from bronze.
    checkpoint_root(bronze.sparkSession)
    features = vectors.select("practice_code", array_to_vector("v").alias("features")).checkpoint()
    model = KMeans(k=k, seed=seed, featuresCol="features").fit(features)
    centres = model.clusterCenters()
    assigned = model.transform(features)
    centre_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    feat = vector_to_array("features")
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(feat, centre_col[F.col("prediction")], lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    return assigned.select(
        "practice_code", F.col("prediction").cast("int").alias("cluster"), dist.alias("distance")
    )


def practice_cluster_profiles(bronze: DataFrame, k: int = 8, seed: int = 17) -> DataFrame:
    """Size and mean chapter shares of each cluster of practices.

    A practice without rows in a chapter counts with share 0, so the shares of
    a cluster add up to 1.
    """
    clusters = practice_clusters_by_prescribing_mix(bronze, k, seed).select("practice_code", "cluster").checkpoint()
    counts = practice_chapter_counts(bronze)
    totals = counts.groupBy("practice_code").agg(F.sum("n").alias("total"))
    shares = (
        counts.join(totals, "practice_code")
        .join(clusters, "practice_code")
        .groupBy("cluster", "chapter")
        .agg(F.sum(F.col("n") / F.col("total")).alias("share"))
    )
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_practices"))
    # Clusters times chapters: both short lists.
    chapters = counts.agg(F.collect_set(F.struct("chapter")).alias("all"))
    every = sizes.withColumn("all", chapters.scalar()).select("cluster", "n_practices", F.inline("all"))
    same = (F.col("e.cluster") == F.col("s.cluster")) & F.col("e.chapter").eqNullSafe(F.col("s.chapter"))
    return every.alias("e").join(shares.alias("s"), same, "left").select(
        F.col("e.cluster").alias("cluster_id"),
        "e.chapter",
        "n_practices",
        (F.coalesce("share", F.lit(0.0)) / F.col("n_practices")).alias("mean_share"),
    )


def cost_anomaly_scores(bronze: DataFrame, history_months: int = 12) -> DataFrame:
    """Score each practice-month for unusual cost against its own history and
    its care-board peers, and rank the month's cases for review.

    ``z_history`` compares the month's exact cost with the mean and standard
    deviation of the practice's previous ``history_months`` months present;
    ``z_peer`` compares log cost with the practices of the same board (the
    board on most of the practice's rows that month) and month.  ``score`` is the larger absolute value; ``review_rank`` orders a
    month's practice-months by score, highest first.
    """
    per_board = (
        bronze.where(usable_code("practice_code"))
        .groupBy("practice_code", F.col("data_load").alias("month"), "icb_code")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(decimal_amount("nic")).alias("nic"))
    )
    # The practice's board that month is the one on most of its rows; ties go
    # to the smaller code, NULL last.
    same_month = Window.partitionBy("practice_code", "month")
    by_rows = same_month.orderBy(F.col("n").desc(), F.col("icb_code").asc_nulls_last())
    monthly = (
        per_board.withColumn("place", F.row_number().over(by_rows))
        .withColumn("total_nic", F.sum("nic").over(same_month).cast("double"))
        .where(F.col("place") == 1)
    )
    past = Window.partitionBy("practice_code").orderBy("month").rowsBetween(-history_months, -1)
    log_cost = F.log1p(F.greatest(F.col("total_nic"), F.lit(0.0)))
    peers = Window.partitionBy("month", "icb_code")
    scored = monthly.select(
        "practice_code",
        "month",
        "icb_code",
        "total_nic",
        F.avg("total_nic").over(past).alias("_h_mean"),
        F.stddev_samp("total_nic").over(past).alias("_h_sd"),
        log_cost.alias("_lc"),
        F.avg(log_cost).over(peers).alias("_p_mean"),
        F.stddev_samp(log_cost).over(peers).alias("_p_sd"),
    )
    z_hist = F.when(F.col("_h_sd") > 0, (F.col("total_nic") - F.col("_h_mean")) / F.col("_h_sd"))
    z_peer = F.when(F.col("_p_sd") > 0, (F.col("_lc") - F.col("_p_mean")) / F.col("_p_sd"))
    with_z = scored.select(
        "practice_code", "month", "icb_code", "total_nic", z_hist.alias("z_history"), z_peer.alias("z_peer")
    )
    score = F.greatest(F.abs("z_history"), F.abs("z_peer"))
    ranked = with_z.withColumn("score", score).withColumn(
        "review_rank",
        F.row_number().over(
            Window.partitionBy("month").orderBy(F.col("score").desc_nulls_last(), "practice_code")
        ),
    )
    return ranked


def forecast_backtest(bronze: DataFrame, test_months: int = 6, half_life: float = HALF_LIFE_MONTHS) -> DataFrame:
    """Held-out accuracy of ``forecast_product_cost_next_month``.

    For each of the last ``test_months`` calendar months up to the latest
    loaded one, every product with rows before that month is forecast from its
    earlier months only, by the same fit, and compared with what was loaded.
    """
    latest = bronze.select(F.max("data_load")).first()[0] or dt.date(1970, 1, 1)
    targets = [month_after(latest, -back) for back in range(test_months)]
    error = F.col("forecast_nic") - F.col("actual_nic")
    return trend_forecasts(product_monthly_cost(bronze), targets, half_life).select(
        "bnf_code",
        F.col("target").alias("month"),
        "actual_nic",
        "forecast_nic",
        error.alias("error"),
        F.when(F.col("actual_nic") != 0, F.abs(error) / F.abs("actual_nic")).alias("abs_pct_error"),
        "n_months",
    )
