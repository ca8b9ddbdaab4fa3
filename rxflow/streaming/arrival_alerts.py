"""Alerts for months whose extract has not arrived when it is due.

Two streams follow the fetch log and the landed documents.  Each micro-batch keeps what it
tells about the arrival of a month, in one folder per micro-batch and attempt.  The
clock, not a further row, raises an alert: ``ring`` looks at every month due by now, so
a month that nothing was ever logged for gets its alert too.  Rows may come late and in any order, so
it is called after the streams have read what is there.

Streams go on from their checkpoint, and stored alerts are never raised again nor
withdrawn, so a restart neither loses nor repeats one.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxflow.schemas import FETCH_LOG_SCHEMA, LANDED_DOCS_SCHEMA
from rxflow.sources import landed
from rxflow.sources.tables import read_if_exists
from rxflow.streaming.bronze_streams import stream_table

SEEN = "month date, at timestamp, attempt_id bigint, http_status int, arrived boolean, epoch bigint, attempt string"
ALERTS = "month date, due_at timestamp, attempts bigint, last_status int, run string"
GRACE_MINUTES = 60


def attempts_of(log: DataFrame) -> DataFrame:
    arrived = F.coalesce((F.col("http_status") == 200) & F.col("success"), F.lit(False))
    return log.select("month", F.col("attempted_at").alias("at"), "attempt_id", "http_status", arrived.alias("arrived"))


def arrivals_of(docs: DataFrame) -> DataFrame:
    none = F.lit(None)
    # One row per document: the one with its first records, if any.
    parsed = landed.classified_documents(docs).where(F.col("first_pos") == 0)
    return parsed.select(
        "month", F.col("landed_at").alias("at"), none.cast("bigint").alias("attempt_id"), none.cast("int").alias("http_status"),
        (F.col("status") == landed.OK).alias("arrived"),
    )


def due_at(month: Column) -> Column:
    """The grace period after the start, in UTC, of the following month."""
    days = F.datediff(F.add_months(month, 1), F.lit(dt.date(1970, 1, 1)))
    return F.timestamp_seconds(days.cast("bigint") * 86400 + GRACE_MINUTES * 60)


class ArrivalAlerts:
    def __init__(self, spark: SparkSession, log: str, documents: str, work_dir: str):
        self.spark, self.work_dir = spark, work_dir
        self.sources = {"log": (log, FETCH_LOG_SCHEMA, attempts_of), "documents": (documents, LANDED_DOCS_SCHEMA, arrivals_of)}

    def follow(self, max_files_per_trigger: int | None = None) -> None:
        """Read everything available now from both streams."""
        queries = []
        for name, (path, schema, facts) in self.sources.items():
            def keep(batch: DataFrame, epoch: int, name=name, facts=facts) -> None:
                folder = os.path.join(self.work_dir, f"seen-{name}", f"epoch={epoch}", f"attempt=a{uuid.uuid4().hex[:12]}")
                facts(batch).write.parquet(folder)

            writer = stream_table(self.spark, path, schema, max_files_per_trigger).writeStream.foreachBatch(keep)
            writer = writer.option("checkpointLocation", os.path.join(self.work_dir, f"checkpoint-{name}"))
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()

    def seen(self) -> DataFrame:
        """All kept facts; a replayed micro-batch only adds copies, which don't count."""
        return read_if_exists(self.spark, [os.path.join(self.work_dir, f"seen-{name}") for name in self.sources], SEEN)

    def alerts(self) -> DataFrame:
        stored = read_if_exists(self.spark, os.path.join(self.work_dir, "alerts"), ALERTS)
        # At most one alert per month; of two runs at once, the first in name order counts.
        first = F.min_by(F.struct("due_at", "attempts", "last_status"), "run").alias("a")
        return stored.groupBy("month").agg(first).select("month", "a.*")

    def ring(self, now: dt.datetime) -> None:
        """Store an alert for every month that was due by ``now`` (with its time zone) without its extract."""
        seen = self.seen()
        clock = F.timestamp_seconds(F.lit(now.timestamp()))
        last = F.add_months(F.lit(now.astimezone(dt.timezone.utc).date().replace(day=1)), -1)
        # The calendar from the earliest month named anywhere: one row per month.
        months = seen.agg(F.min("month").alias("first")).where(F.col("first") <= last)
        months = months.select(F.explode(F.sequence(F.trunc("first", "month"), last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
        watched = months.withColumn("due_at", due_at(F.col("month"))).where(F.col("due_at") <= clock)
        in_time = watched.join(seen, "month", "left").withColumn("known", F.col("at") <= F.col("due_at"))
        attempt = F.col("known") & F.col("attempt_id").isNotNull()
        found = in_time.groupBy("month", "due_at").agg(
            F.count_distinct(F.when(attempt, F.col("attempt_id"))).alias("attempts"),
            F.max(F.when(attempt, F.struct("at", "attempt_id", "http_status"))).alias("latest"),
            F.coalesce(F.bool_or(F.col("known") & F.col("arrived")), F.lit(False)).alias("arrived"),
        )
        fresh = found.where(~F.col("arrived")).join(self.alerts().select("month"), "month", "left_anti")
        run = now.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S-") + uuid.uuid4().hex[:12]
        rows = fresh.select("month", "due_at", "attempts", F.col("latest.http_status").alias("last_status"), F.lit(run).alias("run"))
        rows.coalesce(1).write.mode("append").parquet(os.path.join(self.work_dir, "alerts"))
