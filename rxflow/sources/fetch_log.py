"""The log of attempts to fetch each month's extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def classify_month_outcomes(fetch_log: DataFrame) -> DataFrame:
    """Outcome of each requested month from its latest logged attempt.

    Identical repeated log rows count once.  The latest attempt has the
    largest ``attempted_at``, ties by largest ``attempt_id``: a maximum over a
    struct ordered that way, which aggregates partially like any maximum.
    """
    latest = F.max(F.struct("attempted_at", "attempt_id", "http_status", "success"))
    per_month = fetch_log.distinct().groupBy("month").agg(
        latest.alias("_last"), F.count_distinct("attempt_id").alias("attempts")
    )
    status, success = F.col("_last.http_status"), F.col("_last.success")
    outcome = (
        F.when((status == 200) & F.coalesce(success, F.lit(False)), "ok")
        .when(status == 404, "not_found")
        .otherwise("error")
    )
    return per_month.select(
        "month", outcome.alias("outcome"), "attempts", F.col("_last.attempted_at").alias("last_attempt_at")
    )
