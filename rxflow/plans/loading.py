"""Incremental loading: landed extracts into bronze, bronze into silver.

Each layer keeps its own high-water mark, read from its data: bronze the
largest ``data_load``, silver tables the largest ``month``.  A missing or empty
table has no mark.  Loads append one folder per month (``part``) and write
nothing when there is nothing new, so a rerun changes nothing.

Bronze may be split over several folders: a read-only base (an archive or a
copy received from elsewhere) and the folder this loader appends to.  The mark
is taken over all of them, so no base data has to be copied to load on top of
it.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from rxflow.functions import lenient_double, lenient_int, month_key
from rxflow.operators.dimension import prescriber_dimension
from rxflow.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, REPORT_HISTORY_SCHEMA
from rxflow.sources import landed
from rxflow.sources.tables import read_if_exists, read_prescribers, read_prescriptions


def high_water_mark(df: DataFrame, column: str) -> dt.date | None:
    """Largest value of ``column``, None for an empty table (one scalar)."""
    return df.select(F.max(column)).first()[0]


def bronze_high_water_mark(bronze: DataFrame) -> DataFrame:
    """One row: the largest ``data_load`` and the largest ``part`` text."""
    return bronze.agg(F.max("data_load").alias("high_water_mark"), F.max("part").alias("max_part"))


def first_of_month(d: dt.date) -> dt.date:
    return d.replace(day=1)


def next_month(d: dt.date) -> dt.date:
    return (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def pending_months(spark: SparkSession, mark: dt.date | None, as_of: dt.date, start: dt.date) -> DataFrame:
    """Months after the mark (or from ``start``) up to, not including, the
    month of ``as_of``; no rows when that range is empty."""
    lo = next_month(first_of_month(mark)) if mark is not None else first_of_month(start)
    hi = first_of_month(as_of)
    months = spark.range(1).select(
        F.explode(
            F.when(
                F.lit(lo) < F.lit(hi),
                F.sequence(F.lit(lo), F.add_months(F.lit(hi), -1), F.expr("INTERVAL 1 MONTH")),
            ).otherwise(F.array().cast("array<date>"))
        ).alias("month")
    )
    return months


def contiguous_loadable_months(docs: DataFrame, pending: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Outcome of each pending month and whether it may load: only months
    before the first month, in date order, whose outcome is not 'ok'.
    ``classified`` may pass documents already parsed."""
    if classified is None:
        classified = landed.classified_documents(docs)
    outcomes = landed.outcomes_of(classified, pending)
    first_failure = outcomes.where(F.col("outcome") != landed.OK).select(F.min("month")).scalar()
    loaded = F.coalesce(F.col("month") < first_failure, F.lit(True))
    return outcomes.select("month", "outcome", loaded.alias("loaded"), F.col("n_records").cast("bigint"))


class RunLog:
    """The begun and finished loads of one table, kept beside it.

    A load that stops while its files are committed can leave any part of its months.  The
    next load finds it here, starts again from the mark it had, and appends only
    the rows that are missing.
    """

    SCHEMA = "run string, mark date, finished boolean"

    def __init__(self, spark: SparkSession, table_path: str):
        self.spark, self.path = spark, f"{table_path}-runs"
        runs = read_if_exists(spark, self.path, self.SCHEMA).groupBy("run", "mark").agg(F.max("finished").alias("finished"))
        # Interrupted loads only: none or a few rows.
        self.interrupted = [(r.run, r.mark) for r in runs.where(~F.col("finished")).collect()]

    def mark(self, stored: dt.date | None) -> dt.date | None:
        """The mark to load from: that of the table, or of its earliest interrupted load."""
        marks = [stored, *[mark for _, mark in self.interrupted]]
        return None if None in marks else min(marks)

    def missing(self, wanted: DataFrame, stored: DataFrame) -> DataFrame:
        """The wanted rows, without those an interrupted load left; repeats count."""
        return wanted.exceptAll(stored.select(*wanted.columns)) if self.interrupted else wanted

    def begin(self, mark: dt.date | None) -> None:
        self.interrupted.append((uuid.uuid4().hex, mark))
        self._write(self.interrupted[-1:], False)

    def finish(self) -> None:
        self._write(self.interrupted, True)
        self.interrupted = []

    def _write(self, runs: list[tuple[str, dt.date | None]], finished: bool) -> None:
        rows = self.spark.createDataFrame([(*run, finished) for run in runs], self.SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(self.path)


@dataclass
class BronzeLoad:
    """What a bronze load did."""

    rows: DataFrame
    months: list[dt.date]
    stopped_at: dt.date | None
    reason: str | None
    wrote: bool


def landed_bronze_rows(classified: DataFrame, months: DataFrame) -> DataFrame:
    """Bronze rows of the given months from parsed landed documents: 26
    source columns as text, ``data_load`` the month and ``part`` the stated
    month."""
    records = landed.exploded_records(classified)
    # One row per loadable month: bounded by the calendar.
    chosen = records.join(F.broadcast(months.select("month")), "month")
    return chosen.select(
        *landed.record_fields(),
        F.col("month").alias("data_load"),
        F.col("record")["YEAR_MONTH"].alias("part"),
    ).select(*BRONZE_COLUMNS)


def load_bronze_increment(
    spark: SparkSession,
    bronze_paths: list[str],
    append_path: str,
    docs: DataFrame,
    as_of: dt.date,
    start: dt.date,
    classified: DataFrame | None = None,
) -> BronzeLoad:
    """Append each pending month's landed records to bronze, in month order,
    stopping at the first month whose extract failed.

    ``bronze_paths`` are all folders that hold bronze (the mark is read over
    them); new months are appended under ``append_path``, one folder per
    ``part``, one month after the other.  After an interrupted load, the next one
    appends the rows that are missing.  ``classified`` may pass the documents
    already parsed (as ``sources.landed.classified_documents`` returns them).
    """
    bronze = read_if_exists(spark, bronze_paths, BRONZE_SCHEMA)
    log = RunLog(spark, append_path)
    mark = log.mark(high_water_mark(bronze, "data_load"))
    pending = pending_months(spark, mark, as_of, start)
    # Parse each landed document once for the gate and for the rows.
    if classified is None:
        classified = landed.classified_documents(docs, materialise=True)
    decided = contiguous_loadable_months(docs, pending, classified).collect()
    loadable = sorted(r.month for r in decided if r.loaded)
    failed = sorted((r.month, r.outcome) for r in decided if not r.loaded)
    stopped_at, reason = failed[0] if failed else (None, None)
    empty = spark.createDataFrame([], BRONZE_SCHEMA)
    if not loadable:
        return BronzeLoad(empty, [], stopped_at, reason, False)
    parts = []
    for month in loadable:
        rows = landed_bronze_rows(classified, spark.createDataFrame([(month,)], "month date"))
        parts.append(log.missing(rows, bronze.where(F.col("data_load") == F.lit(month))))
    log.begin(mark)
    for rows in parts:
        write_by_month(rows, append_path)
    log.finish()
    written = read_if_exists(spark, append_path, BRONZE_SCHEMA).where(F.col("data_load").isin(loadable))
    return BronzeLoad(written, loadable, stopped_at, reason, True)


def prescription_facts(bronze: DataFrame) -> DataFrame:
    """Typed prescription facts, one per bronze row, numbers parsed leniently."""
    return bronze.select(
        F.col("data_load").alias("month"),
        "bnf_code",
        "bnf_chemical_substance",
        "chemical_substance_bnf_descr",
        "bnf_description",
        "bnf_chapter_plus_code",
        lenient_int("quantity").alias("quantity"),
        lenient_int("total_quantity").alias("total_quantity"),
        "items",
        lenient_double("adqusage").alias("adqusage"),
        lenient_double("nic").alias("nic"),
        lenient_double("actual_cost").alias("actual_cost"),
        "regional_office_code",
        "practice_code",
        month_key("data_load").alias("part"),
    )


def build_prescribers(spark: SparkSession, bronze: DataFrame, target_path: str) -> int:
    """Append the dimension rows of every bronze month newer than the
    dimension's mark; returns the rows after that mark (0 writes nothing)."""
    return _append_new_months(spark, bronze, prescriber_dimension, read_prescribers, target_path)


def build_prescriptions(spark: SparkSession, bronze: DataFrame, target_path: str) -> int:
    """Append typed facts for every bronze row newer than the fact table's
    mark; returns the rows after that mark (0 writes nothing)."""
    return _append_new_months(spark, bronze, prescription_facts, read_prescriptions, target_path)


def _append_new_months(spark: SparkSession, bronze: DataFrame, build, read, target_path: str) -> int:
    """Append what ``build`` makes of the bronze months after the table's mark,
    and what an interrupted build left out."""
    stored, log = read(spark, target_path), RunLog(spark, target_path)
    mark = log.mark(high_water_mark(stored, "month"))

    def newer(rows: DataFrame, month: str) -> DataFrame:
        return rows if mark is None else rows.where(F.col(month) > F.lit(mark))

    delta = log.missing(build(newer(bronze, "data_load")), newer(stored, "month"))
    if not delta.isEmpty():
        log.begin(mark)
        write_by_month(delta, target_path)
    if log.interrupted:
        log.finish()
    return newer(read(spark, target_path), "month").count()


def write_by_month(df: DataFrame, path: str, rebalance: bool = True) -> None:
    """Append with one folder per ``part``.

    A task sorts its rows by folder before it writes them, and a task that reads
    a large file can't hold that many: it would spill all of them to disk.
    So the hint regroups rows by month first, and adaptive execution splits a
    month larger than the advisory partition size over several tasks and files.
    ``rebalance=False`` is for few rows, which are written as they are.
    """
    if rebalance:
        df = df.hint("rebalance", "part")
    df.write.mode("append").partitionBy("part").parquet(path)


def rebuild_silver_month(spark: SparkSession, bronze: DataFrame, target_path: str, month: dt.date) -> DataFrame:
    """Replace one month of the fact table with facts rebuilt from bronze.

    Dynamic partition overwrite replaces only that month's folder; every other
    month's files stay untouched, and running it twice gives the same rows.
    """
    facts = prescription_facts(bronze.where(F.col("data_load") == F.lit(month)))
    (
        facts.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("part")
        .parquet(target_path)
    )
    key = month.strftime("%Y%m")
    return read_prescriptions(spark, target_path).where(F.col("part") == key)


@dataclass
class Layout:
    """Folders of one warehouse: bronze append folder, silver and gold."""

    root: str

    @property
    def bronze(self) -> str:
        return os.path.join(self.root, "bronze")

    @property
    def prescribers(self) -> str:
        return os.path.join(self.root, "silver", "prescribers")

    @property
    def prescriptions(self) -> str:
        return os.path.join(self.root, "silver", "prescriptions")

    def gold(self, name: str) -> str:
        return os.path.join(self.root, "gold", name)

    @property
    def report_history(self) -> str:
        return self.gold("report_history")


def publish_reports(spark: SparkSession, layout: Layout) -> dict[str, str]:
    """Compute the eight reports from the silver tables and store each as its
    own table; returns name -> path of this run's results.

    Each run writes a new ``run=<id>`` folder under the report's table, so
    earlier results are never deleted and readers take the latest run.
    """
    from rxflow.plans import reports

    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    facts = reports.silver_facts(read_prescriptions(spark, layout.prescriptions))
    dim = read_prescribers(spark, layout.prescribers)
    paths = {}
    for name, df in reports.all_reports(facts, dim).items():
        path = f"{layout.gold(name)}/run={run_id}"
        reports.in_report_order(name, df).write.parquet(path)
        paths[name] = path
    return paths


def record_reports(spark: SparkSession, layout: Layout, bronze: DataFrame, run_date: dt.date) -> None:
    """Add the eight reports over ``bronze`` to the report history.

    Recording a date again writes a new attempt beside the earlier one, and
    readers take the latest, so nothing is deleted and nothing doubles.
    """
    from rxflow.plans import reports

    made = reports.all_reports(reports.bronze_facts(bronze), reports.bronze_dimension(bronze))
    attempt = dt.datetime.now(dt.timezone.utc).strftime("at%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    reports.in_one_table(made).write.parquet(f"{layout.report_history}/run_date={run_date.isoformat()}/attempt={attempt}")


def report_history(spark: SparkSession, layout: Layout) -> DataFrame:
    """The reports of every recorded run, one row per run and report row."""
    stored = read_if_exists(spark, layout.report_history, T.StructType([*REPORT_HISTORY_SCHEMA, T.StructField("attempt", T.StringType())]))
    # One row per run, read from the folder names.
    latest = stored.groupBy("run_date").agg(F.max("attempt").alias("attempt"))
    return stored.join(latest, ["run_date", "attempt"], "left_semi").select(*REPORT_HISTORY_SCHEMA.names)


def reports_published(spark: SparkSession, layout: Layout) -> bool:
    """Whether a run stored its last report, and with it all eight."""
    from rxflow.plans import reports

    try:
        return bool(spark.read.parquet(layout.gold(reports.LAST_REPORT)).columns)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return False


def refresh_all_layers(
    spark: SparkSession,
    layout: Layout,
    docs: DataFrame,
    as_of: dt.date,
    start: dt.date,
    base_bronze: list[str] = (),
    keep_history: bool = False,
    classified: DataFrame | None = None,
) -> tuple[DataFrame, BronzeLoad]:
    """Bronze load, then both silver builds over all of bronze, then the eight
    reports; each table appends only rows after its own mark, and the reports
    are stored again only when a table gained rows.  With ``keep_history`` every
    run adds its reports to the history under ``as_of`` instead.  ``classified``
    may pass the documents already parsed.

    Returns one row per table (rows added by this run and its mark after it)
    and the bronze load outcome.
    """
    bronze_paths = list(base_bronze) + [layout.bronze]
    load = load_bronze_increment(spark, bronze_paths, layout.bronze, docs, as_of, start, classified)
    bronze_rows_added = load.rows.count() if load.wrote else 0
    bronze = read_if_exists(spark, bronze_paths, BRONZE_SCHEMA)
    added_prescribers = build_prescribers(spark, bronze, layout.prescribers)
    added_prescriptions = build_prescriptions(spark, bronze, layout.prescriptions)
    if keep_history:
        record_reports(spark, layout, bronze, as_of)
    elif bronze_rows_added or added_prescribers or added_prescriptions or not reports_published(spark, layout):
        publish_reports(spark, layout)
    marks = [
        ("bronze", bronze_rows_added, high_water_mark(bronze, "data_load")),
        ("prescribers", added_prescribers, high_water_mark(read_prescribers(spark, layout.prescribers), "month")),
        ("prescriptions", added_prescriptions, high_water_mark(read_prescriptions(spark, layout.prescriptions), "month")),
    ]
    summary = spark.createDataFrame(marks, "table_name string, rows_added bigint, high_water_mark date")
    return summary, load


def reconcile_layers(
    classified: DataFrame, outcomes: DataFrame, bronze: DataFrame, prescriptions: DataFrame, prescribers: DataFrame
) -> DataFrame:
    """How many records of each month every layer holds, and whether it is whole.

    ``classified`` are parsed landed documents, ``outcomes`` the fetch outcome
    of each month.  A month is 'missing' when nothing landed or loaded, 'waiting'
    when landed records are not in bronze yet, 'incomplete' when the facts or
    the landed records differ in number from bronze, else 'complete'.  Each
    layer is counted before the counts meet, one row per month.
    """
    counts = ["landed_records", "bronze_rows", "prescription_rows", "prescriber_rows"]

    def per_month(rows: DataFrame, month: str, name: str, n=F.lit(1)) -> DataFrame:
        found = rows.groupBy(F.col(month).alias("month")).agg(F.sum(n).alias("_n"))
        return found.select(
            "month", F.lit(None).cast("string").alias("fetch_outcome"), *[(F.col("_n") if c == name else F.lit(0)).cast("bigint").alias(c) for c in counts]
        )

    landed_records = F.when(F.col("status") == landed.OK, F.size("records")).otherwise(0)
    parts = outcomes.select("month", F.col("outcome").alias("fetch_outcome"), *[F.lit(0).cast("bigint").alias(c) for c in counts])
    for part in (
        per_month(classified, "month", "landed_records", landed_records),
        per_month(bronze, "data_load", "bronze_rows"),
        per_month(prescriptions, "month", "prescription_rows"),
        per_month(prescribers, "month", "prescriber_rows"),
    ):
        parts = parts.unionByName(part)
    in_landed, in_bronze, in_facts = (F.col(c) for c in counts[:3])
    status = (
        F.when((in_landed == 0) & (in_bronze == 0), "missing")
        .when(in_bronze == 0, "waiting")
        .when((in_facts != in_bronze) | ((in_landed > 0) & (in_landed != in_bronze)), "incomplete")
        .otherwise("complete")
    )
    return (
        parts.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.max("fetch_outcome").alias("fetch_outcome"), *[F.sum(c).alias(c) for c in counts])
        .withColumn("status", status)
    )


__all__ = [
    "BronzeLoad",
    "Layout",
    "bronze_high_water_mark",
    "build_prescribers",
    "build_prescriptions",
    "contiguous_loadable_months",
    "high_water_mark",
    "landed_bronze_rows",
    "load_bronze_increment",
    "pending_months",
    "prescription_facts",
    "publish_reports",
    "rebuild_silver_month",
    "reconcile_layers",
    "record_reports",
    "refresh_all_layers",
    "report_history",
]
