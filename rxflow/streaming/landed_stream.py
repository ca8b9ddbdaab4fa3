"""Continuous ingest of landed extract documents into bronze.

Documents are read as a stream.  Every micro-batch first parses the documents
it received and stores them parsed, in one folder per micro-batch and attempt,
so no document is parsed twice.  It then runs the batch loader's month gate
over all documents seen so far:

* a month is considered only once it is *sealed*: a document of a later month
  has landed (``settle`` lifts this once the input is known to be complete);
* pending months load in order and stop at the first one that is not usable,
  so a month never loads before every earlier pending month has;
* a usable chunk that arrives after its month has loaded is appended to it.

Nothing but bronze itself records what has loaded.  The mark tells which months
have, and because the chunks of a month join it in the order they were seen, the
month's row count tells which chunks have.  So a batch replayed after a failure
appends only what is missing, and the result is the same set of rows the batch
load appends, whatever the stop and restart points.  One case can't be undone: a
late chunk that is not usable leaves its month, already loaded, as it is.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxflow.plans import loading
from rxflow.schemas import BRONZE_SCHEMA, LANDED_DOCS_SCHEMA
from rxflow.sources import landed
from rxflow.sources.tables import read_if_exists
from rxflow.streaming.bronze_streams import stream_table

# Parsed documents with the folders they are stored in.
SEEN_SCHEMA = T.StructType(
    [*landed.CLASSIFIED_SCHEMA, T.StructField("epoch", T.LongType()), T.StructField("attempt", T.StringType())]
)


class LandedToBronze:
    """Gated bronze load driven by a stream of landed documents."""

    def __init__(
        self,
        spark: SparkSession,
        bronze_paths: list[str],
        append_path: str,
        work_dir: str,
        as_of: dt.date,
        start: dt.date,
    ):
        self.spark = spark
        self.bronze_paths = list(bronze_paths)
        self.append_path = append_path
        self.seen_path = os.path.join(work_dir, "seen_docs")
        self.checkpoint = os.path.join(work_dir, "checkpoint")
        self.as_of = as_of
        self.start = start

    def seen_docs(self) -> DataFrame:
        """Every document seen so far, parsed, with the micro-batch (``epoch``)
        that brought it; a replayed batch counts once."""
        seen = read_if_exists(self.spark, self.seen_path, SEEN_SCHEMA)
        # One row per micro-batch, read from the folder names.  Broadcast, it leaves
        # the documents where they are, instead of sorting them with all their records.
        first_attempts = seen.groupBy("epoch").agg(F.min("attempt").alias("attempt"))
        return seen.join(F.broadcast(first_attempts), ["epoch", "attempt"], "left_semi").drop("attempt")

    def append_late_chunks(self, docs: DataFrame) -> None:
        """Append the usable documents that loaded months are still missing.

        After an interrupted load, the next one completes its months first."""
        if loading.RunLog(self.spark, self.append_path).interrupted:
            return
        loaded = (
            read_if_exists(self.spark, self.append_path, BRONZE_SCHEMA)
            .groupBy(F.col("data_load").alias("month"))
            .agg(F.count(F.lit(1)).alias("stored"))
        )
        in_order = Window.partitionBy("month").orderBy("epoch")
        arrived = (
            docs.where(F.col("status") == landed.OK)
            .groupBy("month", "epoch")
            .agg(F.sum(F.size("records")).alias("n"))
            .withColumn("upto", F.sum("n").over(in_order))
        )
        late = arrived.join(loaded, "month").where(F.col("upto") > F.col("stored")).collect()
        torn = sorted({r.month for r in late if r.upto - r.n < r.stored})
        if torn:
            raise RuntimeError(f"bronze holds part of a chunk of {torn[0]:%Y-%m}: a write was interrupted while committing")
        if late:
            missing = self.spark.createDataFrame([(r.month, r.epoch) for r in late], "month date, epoch long")
            chunks = docs.join(F.broadcast(missing), ["month", "epoch"], "left_semi")
            loading.write_by_month(loading.landed_bronze_rows(chunks, missing.select("month").distinct()), self.append_path)

    def release(self, sealed_only: bool) -> loading.BronzeLoad:
        """Load every usable pending month, in order, from the documents seen."""
        docs = self.seen_docs()
        self.append_late_chunks(docs)
        if sealed_only:
            latest = docs.select(F.max("month")).first()[0]
            if latest is None:
                return loading.BronzeLoad(None, [], None, None, False)
            # Only months strictly before the latest month seen are complete.
            as_of = latest
        else:
            as_of = self.as_of
        as_of = min(as_of, loading.first_of_month(self.as_of))
        return loading.load_bronze_increment(
            self.spark, self.bronze_paths, self.append_path, None, as_of, self.start, classified=docs
        )

    def _on_batch(self, batch: DataFrame, epoch_id: int) -> None:
        attempt = f"a{uuid.uuid4().hex[:12]}"
        parsed = landed.classified_documents(batch)
        parsed.write.parquet(os.path.join(self.seen_path, f"epoch={epoch_id}", f"attempt={attempt}"))
        self.release(sealed_only=True)

    def start_query(self, source: str, available_now: bool = True, max_files_per_trigger: int | None = None):
        docs = stream_table(self.spark, source, LANDED_DOCS_SCHEMA, max_files_per_trigger)
        writer = docs.writeStream.option("checkpointLocation", self.checkpoint).foreachBatch(self._on_batch)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def settle(self) -> loading.BronzeLoad:
        """Release the remaining usable months once every document is read."""
        return self.release(sealed_only=False)


def stream_landed_docs_to_bronze(
    spark: SparkSession,
    source: str,
    bronze_paths: list[str],
    append_path: str,
    work_dir: str,
    as_of: dt.date,
    start: dt.date,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the stream over all documents available now, settle, and return
    the rows it appended to bronze."""
    loader = LandedToBronze(spark, bronze_paths, append_path, work_dir, as_of, start)
    loader.start_query(source, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    loader.settle()
    return read_if_exists(spark, append_path, BRONZE_SCHEMA)
