"""Cost forecasts for products, chapters and the total that add up.

Each series is forecast from its own past.  The forecasts are then moved as little as
possible, a series with larger past errors further than one with smaller ones, until every chapter
equals the sum of its products and the total that of the chapters.  In a
tree this weighted least-squares problem has a closed form: sums go up level by level,
each combined with the level's own forecast by inverse variance, and corrections come down
in proportion to the variances.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxflow.functions import decimal_amount
from rxflow.plans.models import month_after, trend_forecasts
from rxflow.session import checkpoint_root

# Months before a forecast whose errors give its variance.
ERROR_MONTHS = 6
# A perfect record still leaves a cent of doubt.
LEAST_VARIANCE = 1e-4


def cost_series(bronze: DataFrame) -> DataFrame:
    """Monthly exact cost of every product in its chapter, every chapter and in
    total; ``bnf_code`` holds the series (level, chapter, code)."""
    products = bronze.groupBy(
        F.col("data_load").alias("month"), F.col("bnf_chapter_plus_code").alias("chapter"), F.col("bnf_code").alias("code")
    ).agg(F.sum(decimal_amount("nic")).alias("nic"))

    def series(level, chapter, code):
        return F.struct(F.lit(level).alias("level"), chapter.alias("chapter"), code.alias("code"))

    none = F.lit(None).cast("string")
    levels = F.array(series("product", F.col("chapter"), F.col("code")), series("chapter", F.col("chapter"), none), series("total", none, none))
    return (
        products.select("month", F.explode(levels).alias("bnf_code"), "nic")
        .groupBy("bnf_code", "month")
        .agg(F.sum("nic").cast("double").alias("total_nic"))
    )


def base_forecasts(series: DataFrame, targets: list[dt.date]) -> DataFrame:
    """``month, level, chapter, bnf_code, base_forecast, error_variance, actual`` of every
    series in each target month; variances come from the months before it."""
    tested = sorted({month_after(t, -k) for t in targets for k in range(ERROR_MONTHS + 1)})
    made = trend_forecasts(series, tested)
    error = F.pow(F.col("forecast_nic") - F.col("actual_nic"), F.lit(2))
    before = Window.partitionBy("bnf_code").orderBy("target").rowsBetween(-ERROR_MONTHS, -1)
    # A series without a past forecast may miss by all of its cost.
    variance = F.coalesce(F.avg(error).over(before), F.pow("forecast_nic", F.lit(2)))
    return (
        made.select("bnf_code", "target", "forecast_nic", "actual_nic", F.greatest(variance, F.lit(LEAST_VARIANCE)).alias("error_variance"))
        .where(F.col("target").isin(targets))
        .select(
            F.col("target").alias("month"), "bnf_code.level", "bnf_code.chapter", F.col("bnf_code.code").alias("bnf_code"),
            F.col("forecast_nic").alias("base_forecast"), "error_variance", F.col("actual_nic").alias("actual"),
        )
    )


def reconcile(forecasts: DataFrame) -> DataFrame:
    """Add ``forecast``: the nearest values to the base forecasts, by error
    variance, that add up in every month."""
    level, base, variance = F.col("level"), F.col("base_forecast"), F.col("error_variance")

    def of(name, value):
        return F.when(level == name, value)

    # Sums of the products, moved towards the chapter's own forecast.
    chapters = forecasts.where(level != "total").groupBy("month", "chapter").agg(
        F.sum(of("product", base)).alias("s"), F.sum(of("product", variance)).alias("sv"),
        F.max(of("chapter", base)).alias("b"), F.max(of("chapter", variance)).alias("bv"),
    )
    chapters = chapters.select(
        F.col("month").alias("_month"), F.col("chapter").alias("_chapter"), "s", "sv",
        F.expr("s + sv / (sv + bv) * (b - s)").alias("m"), F.expr("sv * bv / (sv + bv)").alias("mv"),
    )
    # One row per month: the total, between the chapters' sum and its own forecast.
    own = forecasts.where(level == "total").select(F.col("month").alias("_month"), base.alias("t"), variance.alias("tv"))
    totals = chapters.groupBy("_month").agg(F.sum("m").alias("all_m"), F.sum("mv").alias("all_mv")).join(own, "_month")
    totals = totals.withColumn("total", F.expr("all_m + all_mv / (all_mv + tv) * (t - all_m)")).select("_month", "all_m", "all_mv", "total")
    fixed = chapters.join(totals, "_month").withColumn("fixed", F.expr("m + mv / all_mv * (total - all_m)"))
    parts = fixed.select("_month", "_chapter", "s", "sv", "fixed")
    whole = totals.select("_month", F.col("total").alias("fixed"))

    below = forecasts.where(level != "total").join(
        parts, (F.col("month") == F.col("_month")) & F.col("chapter").eqNullSafe(F.col("_chapter"))
    )
    moved = F.when(level == "chapter", F.col("fixed")).otherwise(base + variance / F.col("sv") * (F.col("fixed") - F.col("s")))
    top = forecasts.where(level == "total").join(whole, F.col("month") == F.col("_month"))
    return below.select(*forecasts.columns, moved.alias("forecast")).unionByName(
        top.select(*forecasts.columns, F.col("fixed").alias("forecast"))
    )


def coherent_cost_forecast(bronze: DataFrame) -> DataFrame:
    """Forecasts that add up for the month after the latest loaded one."""
    checkpoint_root(bronze.sparkSession)
    latest = bronze.select(F.max("data_load")).first()[0] or dt.date(1970, 1, 1)
    made = base_forecasts(cost_series(bronze), [month_after(latest, 1)]).checkpoint()
    return reconcile(made).select("month", "level", "chapter", "bnf_code", "base_forecast", "error_variance", "forecast")


def coherent_forecast_backtest(bronze: DataFrame, months: int = 6) -> DataFrame:
    """Root mean square error per level of both forecasts in the last loaded
    months, each forecast from the months before it."""
    checkpoint_root(bronze.sparkSession)
    latest = bronze.select(F.max("data_load")).first()[0] or dt.date(1970, 1, 1)
    made = base_forecasts(cost_series(bronze), [month_after(latest, -k) for k in range(months)]).checkpoint()

    def error(column: str):
        return F.sqrt(F.avg(F.pow(F.col(column) - F.col("actual"), F.lit(2))))

    return reconcile(made).groupBy("level").agg(
        F.count(F.lit(1)).alias("n_forecasts"), error("base_forecast").alias("base_error"), error("forecast").alias("coherent_error")
    )
