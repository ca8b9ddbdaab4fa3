"""Practice and product history derived from bronze.

Most reports here start from *identified* rows: a usable practice code and a
region name that does not read 'unidentified'.  Monthly attributes of a
practice are the most frequent attribute set of its rows that month, so one
stray row cannot open a new version.  Every per-practice window runs over one
row per practice and month, never over raw rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxflow.functions import decimal_amount, lenient_int, month_index, usable_code
from rxflow.operators.dimension import dimension_rows, identified_practice_rows
from rxflow.operators.graph import connected_components
from rxflow.operators.ranking import mode_value
from rxflow.schemas import BRONZE_COLUMNS

# Attributes that make up a practice version, in tie-break order.
PRACTICE_ATTRIBUTES = ["practice_name", "regional_office_code", "icb_code", "pco_code", "postcode"]


def region_practice_counts_by_month(bronze: DataFrame) -> DataFrame:
    """Distinct identified practices and rows per month and region code."""
    return (
        identified_practice_rows(bronze)
        .groupBy(F.col("data_load").alias("month"), "regional_office_code")
        .agg(
            F.count_distinct("practice_code").alias("n_practices"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def monthly_board(bronze: DataFrame) -> DataFrame:
    """Each practice's care board per month: the code on most of its rows."""
    modes = mode_value(
        identified_practice_rows(bronze).withColumnRenamed("data_load", "month"),
        ["practice_code", "month"],
        ["icb_code"],
        "_board",
    )
    return modes.select("practice_code", "month", F.col("_board.icb_code").alias("icb_code"))


def care_board_transitions(bronze: DataFrame) -> DataFrame:
    """Practices per (month, from board, to board) that changed board against
    their previous month present."""
    boards = monthly_board(bronze)
    previous = F.lag("icb_code").over(Window.partitionBy("practice_code").orderBy("month"))
    first = F.row_number().over(Window.partitionBy("practice_code").orderBy("month")) == 1
    moves = (
        boards.select("practice_code", "month", "icb_code", previous.alias("from_icb"), first.alias("_first"))
        .where(~F.col("_first") & ~F.col("from_icb").eqNullSafe(F.col("icb_code")))
    )
    return moves.groupBy("month", "from_icb", F.col("icb_code").alias("to_icb")).agg(
        F.count(F.lit(1)).alias("n_practices")
    )


def new_products_by_month(bronze: DataFrame) -> DataFrame:
    """Product codes first seen each month and their rows in that month."""
    per_month = (
        bronze.where(F.col("bnf_code").isNotNull())
        .groupBy("bnf_code", F.col("data_load").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    first = F.min("month").over(Window.partitionBy("bnf_code"))
    return (
        per_month.withColumn("_first", first)
        .where(F.col("month") == F.col("_first"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("n_new_products"), F.sum("n").alias("n_rows"))
    )


def practice_month_attributes(bronze: DataFrame) -> DataFrame:
    """One row per identified practice and month with its prevailing attributes."""
    modes = mode_value(
        identified_practice_rows(bronze).withColumnRenamed("data_load", "month"),
        ["practice_code", "month"],
        PRACTICE_ATTRIBUTES,
        "_attrs",
    )
    return modes.select(
        "practice_code", "month", *[F.col(f"_attrs.{c}").alias(c) for c in PRACTICE_ATTRIBUTES]
    )


def practice_history_versions(bronze: DataFrame) -> DataFrame:
    """Slowly changing history: one row per run of consecutive present months
    with equal attributes, with its validity months."""
    attrs = practice_month_attributes(bronze)
    w = Window.partitionBy("practice_code").orderBy("month")
    current = F.struct(*PRACTICE_ATTRIBUTES)
    changed = F.coalesce(~F.lag(current).over(w).eqNullSafe(current), F.lit(True))
    versions = (
        attrs.withColumn("_new", changed.cast("int"))
        .withColumn("_version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("practice_code", "_version", *PRACTICE_ATTRIBUTES)
        .agg(F.min("month").alias("valid_from"))
    )
    nxt = F.lead("valid_from").over(Window.partitionBy("practice_code").orderBy("valid_from"))
    return versions.select(
        "practice_code",
        *PRACTICE_ATTRIBUTES,
        "valid_from",
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def cost_by_practice_version(bronze: DataFrame) -> DataFrame:
    """Rows and cost of each practice under every version of its attributes.

    Rows are summed by practice and month first.  A version starts in a month
    of its practice, so every month belongs to the latest version started by then.
    """
    versions = practice_history_versions(bronze).drop("is_current")
    months = (
        identified_practice_rows(bronze)
        .groupBy("practice_code", F.col("data_load").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(decimal_amount("nic")).alias("nic"))
    )
    starts = versions.select("practice_code", F.col("valid_from").alias("month"), F.struct(*versions.columns[1:]).alias("started"))
    so_far = Window.partitionBy("practice_code").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("nic").cast("double")
    return (
        months.join(starts, ["practice_code", "month"], "left")
        .withColumn("version", F.last("started", ignorenulls=True).over(so_far))
        .groupBy("practice_code", "version")
        .agg(F.count(F.lit(1)).alias("n_months"), F.sum("n").alias("n_rows"), total.alias("total_nic"))
        .select(
            "practice_code", "version.valid_from", "version.valid_to", *[f"version.{c}" for c in PRACTICE_ATTRIBUTES],
            "n_months", "n_rows", "total_nic", (F.col("total_nic") / F.col("n_months")).alias("nic_per_month"),
        )
    )


def empty_register(spark) -> DataFrame:
    schema = (
        "practice_code string, practice_name string, regional_office_code string, "
        "icb_code string, pco_code string, postcode string, first_seen date, last_seen date"
    )
    return spark.createDataFrame([], schema)


def merge_into_register(register: DataFrame, month_attributes: DataFrame) -> DataFrame:
    """Upsert a batch of monthly practice attributes into a register.

    The batch may hold several months: it is first reduced to each code's
    latest month, which is what merging its months one by one in date order
    leaves behind.  A code's attributes are replaced only by a month at or
    after its ``last_seen``, so merging an old or the same month again changes
    nothing.  Codes absent from the batch keep their row; nothing is deleted.
    """
    latest = month_attributes.groupBy("practice_code").agg(
        F.max_by(F.struct(*PRACTICE_ATTRIBUTES), "month").alias("_new"),
        F.min("month").alias("_first"),
        F.max("month").alias("_last"),
    )
    joined = register.join(latest, "practice_code", "full_outer")
    take_new = F.col("_last").isNotNull() & (
        F.col("last_seen").isNull() | (F.col("_last") >= F.col("last_seen"))
    )
    return joined.select(
        "practice_code",
        *[F.when(take_new, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in PRACTICE_ATTRIBUTES],
        F.least("first_seen", "_first").alias("first_seen"),
        F.greatest("last_seen", "_last").alias("last_seen"),
    )


def merge_practice_register(bronze: DataFrame, register: DataFrame | None = None) -> DataFrame:
    """The register after merging every month of bronze into ``register``
    (an empty register when none is given)."""
    if register is None:
        register = empty_register(bronze.sparkSession)
    return merge_into_register(register, practice_month_attributes(bronze))


def _sorted_set(col: str) -> F.Column:
    return F.array_sort(F.collect_set(col))


def renamed_practices(bronze: DataFrame) -> DataFrame:
    """Practice codes seen under two or more distinct names."""
    pairs = (
        identified_practice_rows(bronze)
        .where(F.col("practice_name").isNotNull())
        .select("practice_code", "practice_name")
        .distinct()
    )
    return (
        pairs.groupBy("practice_code")
        .agg(F.count(F.lit(1)).alias("n_names"), _sorted_set("practice_name").alias("names"))
        .where(F.col("n_names") >= 2)
    )


def practices_changing_region(bronze: DataFrame) -> DataFrame:
    """Practice codes attached to two or more region codes over time, with the
    first month that brought a region code not seen in an earlier month."""
    first_seen = (
        identified_practice_rows(bronze)
        .where(F.col("regional_office_code").isNotNull())
        .groupBy("practice_code", "regional_office_code")
        .agg(F.min("data_load").alias("first_month"))
    )
    start = F.min("first_month").over(Window.partitionBy("practice_code"))
    later = first_seen.withColumn("_start", start)
    return (
        later.groupBy("practice_code")
        .agg(
            F.count(F.lit(1)).alias("n_regions"),
            _sorted_set("regional_office_code").alias("region_codes"),
            F.min(F.when(F.col("first_month") > F.col("_start"), F.col("first_month"))).alias(
                "first_change"
            ),
        )
        .where(F.col("n_regions") >= 2)
    )


def shared_practice_names(bronze: DataFrame) -> DataFrame:
    """Practice names carried by two or more practice codes."""
    pairs = (
        identified_practice_rows(bronze)
        .where(F.col("practice_name").isNotNull())
        .select("practice_name", "practice_code")
        .distinct()
    )
    return (
        pairs.groupBy("practice_name")
        .agg(F.count(F.lit(1)).alias("n_codes"), _sorted_set("practice_code").alias("practice_codes"))
        .where(F.col("n_codes") >= 2)
    )


def postcode_key(c: str = "postcode") -> F.Column:
    """Postcode upper-cased with all white space removed; empty becomes NULL."""
    # (?U) makes \s match every Unicode white space, not only ASCII.
    key = F.upper(F.regexp_replace(F.col(c), r"(?U)\s+", ""))
    return F.when(key != "", key)


def practice_entity_resolution(bronze: DataFrame) -> DataFrame:
    """Group practice codes linked, transitively, by a shared postcode key.

    ``entity_code`` is the smallest code of the group.
    """
    rows = identified_practice_rows(bronze)
    nodes = rows.select(F.col("practice_code").alias("node"))
    edges = rows.select(F.col("practice_code").alias("node"), postcode_key().alias("key"))
    components = connected_components(nodes, edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("practice_code"), F.col("component").alias("entity_code"), "group_size"
    )


def new_and_closed_practices(bronze: DataFrame) -> DataFrame:
    """Per dimension month: practices present, added since and removed since
    the previous month present.

    One pass over the distinct (month, practice) pairs: a window over each
    practice's own months gives its previous and next month present, and a
    practice is continuing into a month exactly when its previous month is
    the dimension's previous month.  No set is joined against another.
    """
    rows = dimension_rows(bronze).select(F.col("data_load").alias("month"), "practice_code").distinct()
    present = rows.where(F.col("practice_code").isNotNull())
    # One row per month: its size is bounded by the calendar, not the data.
    months = rows.select("month").distinct()
    calendar = months.select(
        "month",
        F.lag("month").over(Window.orderBy("month")).alias("dim_prev"),
        F.lead("month").over(Window.orderBy("month")).alias("dim_next"),
    )
    own = Window.partitionBy("practice_code").orderBy("month")
    flagged = present.select(
        "month",
        F.lag("month").over(own).alias("own_prev"),
        F.lead("month").over(own).alias("own_next"),
    ).join(F.broadcast(calendar), "month")
    added = ~F.col("own_prev").eqNullSafe(F.col("dim_prev")) | F.col("dim_prev").isNull()
    # A practice present now but not next month is a removal of the next month.
    leaves = F.col("dim_next").isNotNull() & ~F.col("own_next").eqNullSafe(F.col("dim_next"))
    found = flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_prescribers"),
        F.count(F.when(added, 1)).alias("n_added"),
        F.count(F.when(leaves, 1)).alias("n_leaving"),
    )
    # A month whose rows all lack a practice code counts none, but stays.
    per_month = months.join(found, "month", "left").na.fill(0)
    # One row per month reaches this window; removals of a month are the
    # practices that left the month before it.
    removed = F.lag("n_leaving").over(Window.orderBy("month"))
    return per_month.select(
        "month",
        "n_prescribers",
        "n_added",
        F.coalesce(removed, F.lit(0)).cast("bigint").alias("n_removed"),
    )


def practice_cost_per_patient(bronze: DataFrame, list_sizes: DataFrame) -> DataFrame:
    """Monthly items and cost per 1,000 registered patients, for each practice
    and for each care board.

    Practices come from the month's prescribing or its list sizes; a board's
    figures cover only practices with registered patients.  Lists delivered
    twice count once.
    """
    keys = ["month", "practice_code"]
    spent = (
        bronze.where(usable_code("practice_code"))
        .groupBy(F.col("data_load").alias("month"), "practice_code")
        .agg(F.sum(lenient_int("items").cast("bigint")).alias("items"), F.sum(decimal_amount("nic")).alias("total_nic"))
    )
    months = bronze.select(F.col("data_load").alias("month")).distinct()
    lists = list_sizes.where(usable_code("practice_code")).distinct().join(months, "month", "left_semi")
    practice = lists.join(spent, keys, "full").select(
        "month",
        "icb_code",
        "practice_code",
        "n_patients",
        F.coalesce("items", F.lit(0)).alias("items"),
        F.coalesce("total_nic", F.lit(0)).alias("total_nic"),
    )
    board = (
        practice.where(F.col("n_patients") > 0)
        .groupBy("month", "icb_code")
        .agg(*[F.sum(c).alias(c) for c in ("n_patients", "items", "total_nic")])
        .withColumn("practice_code", F.lit(None).cast("string"))
    )
    both = practice.withColumn("level", F.lit("practice")).unionByName(board.withColumn("level", F.lit("board")))

    def per_1000(c: str) -> F.Column:
        return F.when(F.col("n_patients") > 0, F.col(c).cast("double") * 1000 / F.col("n_patients"))

    return both.select(
        "month",
        "level",
        "icb_code",
        "practice_code",
        "n_patients",
        "items",
        F.col("total_nic").cast("double").alias("total_nic"),
        per_1000("items").alias("items_per_1000"),
        per_1000("total_nic").alias("nic_per_1000"),
    )


def cost_by_current_board(bronze: DataFrame) -> DataFrame:
    """Monthly cost by care board, restated for the board each practice belongs
    to now, beside the cost as reported.

    The current board comes from the practice register; rows of practices
    outside it keep their own board.  ``n_practices`` counts the practices of
    the restated cost.
    """
    spent = bronze.groupBy(F.col("data_load").alias("month"), "practice_code", "icb_code").agg(
        F.sum(decimal_amount("nic")).alias("nic")
    )
    register = merge_practice_register(bronze).select(
        "practice_code", F.struct(F.col("icb_code").alias("board")).alias("_now")
    )
    current = F.when(F.col("_now").isNull(), F.col("icb_code")).otherwise(F.col("_now.board"))
    nothing = F.lit(None)
    uses = F.array(
        F.struct(
            current.alias("board"),
            F.when(usable_code("practice_code"), F.col("practice_code")).alias("practice"),
            F.col("nic").alias("restated"),
            nothing.cast("decimal(38,10)").alias("reported"),
        ),
        F.struct(
            F.col("icb_code").alias("board"),
            nothing.cast("string").alias("practice"),
            nothing.cast("decimal(38,10)").alias("restated"),
            F.col("nic").alias("reported"),
        ),
    )
    return (
        spent.join(register, "practice_code", "left")
        .select("month", F.inline(uses))
        .groupBy("month", F.col("board").alias("icb_code"))
        .agg(
            F.count_distinct("practice").alias("n_practices"),
            F.sum("restated").cast("double").alias("restated_nic"),
            F.sum("reported").cast("double").alias("reported_nic"),
        )
    )


def practice_active_span(bronze: DataFrame) -> DataFrame:
    """First and last active month per practice code, months active, and the
    number of runs of calendar months without activity in between."""
    months = identified_practice_rows(bronze).select(
        "practice_code", F.col("data_load").alias("month")
    ).distinct()
    w = Window.partitionBy("practice_code").orderBy("month")
    gap = (month_index("month") - F.lag(month_index("month")).over(w)) > 1
    return (
        months.withColumn("_gap", F.coalesce(gap, F.lit(False)).cast("int"))
        .groupBy("practice_code")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count(F.lit(1)).alias("n_months"),
            F.sum("_gap").cast("bigint").alias("n_gaps"),
        )
    )


def region_code_name_history(bronze: DataFrame) -> DataFrame:
    """Every (region code, name) pair with its first and last month."""
    return (
        bronze.where(F.col("regional_office_code").isNotNull() & F.col("regional_office_name").isNotNull())
        .groupBy(
            F.col("regional_office_code").alias("region_code"),
            F.col("regional_office_name").alias("region_name"),
        )
        .agg(
            F.min("data_load").alias("first_month"),
            F.max("data_load").alias("last_month"),
            F.count_distinct("data_load").alias("n_months"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


CATALOGUE_ATTRIBUTES = [
    "bnf_description",
    "bnf_chemical_substance",
    "chemical_substance_bnf_descr",
    "bnf_chapter_plus_code",
]


def product_catalogue(bronze: DataFrame) -> DataFrame:
    """One row per product code with the prevailing value of each attribute.

    Rows are counted once per code and attribute combination; the four
    attributes are then unpivoted so that one grouped vote and one window
    choose every attribute's winner, and a last aggregation per code pivots
    them back.  The scan and each shuffle happen once.
    """
    combos = (
        bronze.where(F.col("bnf_code").isNotNull())
        .groupBy("bnf_code", *CATALOGUE_ATTRIBUTES)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("data_load").alias("first_month"),
            F.max("data_load").alias("last_month"),
        )
    )
    pairs = F.array(
        *[F.struct(F.lit(a).alias("attr"), F.col(a).alias("value")) for a in CATALOGUE_ATTRIBUTES]
    )
    votes = (
        combos.select("bnf_code", "n", "first_month", "last_month", F.explode(pairs).alias("kv"))
        .groupBy("bnf_code", F.col("kv.attr").alias("attr"), F.col("kv.value").alias("value"))
        .agg(
            F.sum("n").alias("n"),
            F.min("first_month").alias("first_month"),
            F.max("last_month").alias("last_month"),
        )
    )
    w = Window.partitionBy("bnf_code", "attr").orderBy(F.col("n").desc(), F.col("value").asc_nulls_last())
    ranked = votes.withColumn("_r", F.row_number().over(w))
    first_attr = F.col("attr") == CATALOGUE_ATTRIBUTES[0]
    winners = [
        F.max(F.when((F.col("attr") == a) & (F.col("_r") == 1), F.col("value"))).alias(a)
        for a in CATALOGUE_ATTRIBUTES
    ]
    return ranked.groupBy("bnf_code").agg(
        *winners,
        F.count(F.when(first_attr & F.col("value").isNotNull(), 1)).alias("n_descriptions"),
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        F.sum(F.when(first_attr, F.col("n"))).cast("bigint").alias("n_rows"),
    )


def fill_missing_region_from_practice(bronze: DataFrame) -> DataFrame:
    """Rows without a region code, repaired with the region (code and name)
    found on most rows of the same practice and month."""
    donors = mode_value(
        bronze.where(usable_code("practice_code") & F.col("regional_office_code").isNotNull()),
        ["practice_code", "data_load"],
        ["regional_office_code", "regional_office_name"],
        "_donor",
    )
    targets = bronze.where(
        F.col("regional_office_code").isNull() & usable_code("practice_code")
    )
    joined = targets.join(donors, ["practice_code", "data_load"], "left")
    replaced = {
        "regional_office_code": F.col("_donor.regional_office_code"),
        "regional_office_name": F.col("_donor.regional_office_name"),
    }
    return joined.select(
        *[replaced[c].alias(c) if c in replaced else F.col(c) for c in BRONZE_COLUMNS],
        F.col("_donor").isNotNull().alias("filled"),
    )


def practice_similarity_by_chapter_mix(bronze: DataFrame, k: int = 5) -> DataFrame:
    """Each practice's five most similar other practices by the cosine of
    their row counts per chapter (ties by neighbour code)."""
    from rxflow.operators.similarity import top_k_cosine
    from rxflow.plans.models import practice_vectors

    vectors, _ = practice_vectors(bronze, "unit")
    result = top_k_cosine(vectors, k, id_col="practice_code", vec_col="v")
    return result.select(
        F.col("id").alias("practice_code"), "rank", F.col("neighbour").alias("neighbour_code"), "similarity"
    )


def product_pairs_in_practice_month(bronze: DataFrame, k: int = 100) -> DataFrame:
    """The hundred product pairs found together in most practice-month
    baskets, ties by the pair's codes."""
    from rxflow.operators.baskets import top_pairs

    rows = bronze.where(usable_code("practice_code") & F.col("bnf_code").isNotNull())
    ranked = top_pairs(rows, ["practice_code", "data_load"], "bnf_code", k)
    return ranked.select(
        F.col("rank").cast("int"),
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        "n_baskets",
    )


def _latest_version(spark, root: str):
    """(number, path) of the newest stored version under ``root``; (0, None)
    without one.  An interrupted write leaves a folder without rows, which
    doesn't count."""
    from pyspark.sql.utils import AnalysisException

    try:
        latest = spark.read.parquet(root).select(F.max(F.struct("version", "attempt"))).first()[0]
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        latest = None
    return (0, None) if latest is None else (latest.version, f"{root}/version={latest.version}/attempt={latest.attempt}")


def _new_version(root: str, number: int) -> str:
    """A folder for version ``number`` that no earlier attempt has used."""
    return f"{root}/version={number}/attempt=a{uuid.uuid4().hex[:12]}"


def store_register(spark, register_root: str, month_attributes: DataFrame) -> DataFrame:
    """Upsert monthly practice attributes into the stored register.

    Each merge writes a new version of the register next to the previous one
    (``version=N``), so the table being read is never overwritten in place and
    an interrupted merge leaves the previous version intact.  Merging a batch of
    months equals merging them one by one in month order; merging a month that
    is already in the register changes nothing.
    """
    number, path = _latest_version(spark, register_root)
    current = empty_register(spark) if path is None else spark.read.parquet(path)
    merged = merge_into_register(current, month_attributes)
    target = _new_version(register_root, number + 1)
    merged.write.parquet(target)
    return spark.read.parquet(target)


def store_practice_history(spark, bronze: DataFrame, path: str) -> DataFrame:
    """Write the version table of every practice as a new version of it.

    Versions are recomputed from the monthly attributes; for months already
    seen the attributes do not change, so a run over more months leaves old
    versions as they were, closes a current version whose attributes changed
    (``valid_to`` set, ``is_current`` false) and adds the new ones.
    """
    number, _ = _latest_version(spark, path)
    target = _new_version(path, number + 1)
    practice_history_versions(bronze).write.parquet(target)
    return spark.read.parquet(target)
