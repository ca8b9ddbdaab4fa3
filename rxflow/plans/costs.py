"""Cost and volume analytics over bronze rows.

Costs are read from text as exact decimals, summed exactly and returned as
doubles; quantities and items use the integer rule.  Repeats and unidentified
rows count unless a report says otherwise.  Every report aggregates first and
only runs windows over the aggregated rows, whose groups are bounded by
products, chapters, months or practices rather than by raw row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxflow.functions import decimal_amount, lenient_int, month_index, usable_code
from rxflow.operators.percentiles import nearest_rank_percentiles
from rxflow.operators.ranking import top_n_per_group
from rxflow.schemas import BRONZE_COLUMNS


def _ratio(num, den) -> F.Column:
    """num / den as double, NULL when either is NULL or den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def monthly_cost_by_region(bronze: DataFrame) -> DataFrame:
    """Rows, items and exact costs per month and region code."""
    return bronze.groupBy(F.col("data_load").alias("month"), "regional_office_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(lenient_int("items").cast("bigint")).alias("items"),
        F.sum(decimal_amount("nic")).cast("double").alias("total_nic"),
        F.sum(decimal_amount("actual_cost")).cast("double").alias("total_actual_cost"),
    )


def cost_rollup_region_icb(bronze: DataFrame) -> DataFrame:
    """Cost per month at three levels: (region, board), region, month total.

    A grouping-sets aggregate expands each row once per level before the
    partial aggregation, so the shuffle still carries one row per group.
    ``level`` tells a rolled-up NULL from a NULL code in the data.
    """
    g = bronze.select(
        F.col("data_load").alias("month"),
        "regional_office_code",
        "icb_code",
        decimal_amount("nic").alias("nic"),
    )
    rolled_up = F.grouping("regional_office_code") + F.grouping("icb_code")
    return g.groupingSets(
        [["month", "regional_office_code", "icb_code"], ["month", "regional_office_code"], ["month"]],
        "month",
        "regional_office_code",
        "icb_code",
    ).agg(
        (F.lit(2) - rolled_up).cast("int").alias("level"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("nic").cast("double").alias("total_nic"),
    ).select("month", "level", "regional_office_code", "icb_code", "n_rows", "total_nic")


def practice_monthly_totals(bronze: DataFrame) -> DataFrame:
    """Rows, distinct products, items, quantity and costs per practice-month."""
    return bronze.groupBy(F.col("data_load").alias("month"), "practice_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("bnf_code").alias("n_products"),
        F.sum(lenient_int("items").cast("bigint")).alias("items"),
        F.sum(lenient_int("total_quantity").cast("bigint")).alias("total_quantity"),
        F.sum(decimal_amount("nic")).cast("double").alias("total_nic"),
        F.sum(decimal_amount("actual_cost")).cast("double").alias("total_actual_cost"),
    )


def top_practices_by_cost_per_region(bronze: DataFrame, k: int = 10) -> DataFrame:
    """Ten practices with the highest exact total cost per region code."""
    totals = (
        bronze.where(usable_code("regional_office_code") & usable_code("practice_code"))
        .groupBy("regional_office_code", "practice_code")
        .agg(F.sum(decimal_amount("nic")).alias("total"))
    )
    ranked = top_n_per_group(
        totals,
        ["regional_office_code"],
        [F.col("total").desc_nulls_last(), F.col("practice_code").asc()],
        k,
    )
    return ranked.select(
        "regional_office_code",
        F.col("rank").cast("int"),
        "practice_code",
        F.col("total").cast("double").alias("total_nic"),
    )


def chapter_mix_by_region(bronze: DataFrame) -> DataFrame:
    """Share of each region code's rows per chapter."""
    counts = bronze.groupBy(
        "regional_office_code", F.col("bnf_chapter_plus_code").alias("chapter")
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    region_total = F.sum("n_rows").over(Window.partitionBy("regional_office_code"))
    return counts.withColumn("share", F.col("n_rows") / region_total)


def product_unit_cost_by_month(bronze: DataFrame) -> DataFrame:
    """Exact cost over total quantity per month and product code, over rows
    where both parse."""
    parsed = bronze.select(
        F.col("data_load").alias("month"),
        "bnf_code",
        decimal_amount("nic").alias("nic"),
        lenient_int("total_quantity").cast("bigint").alias("tq"),
    ).where(F.col("nic").isNotNull() & F.col("tq").isNotNull())
    totals = parsed.groupBy("month", "bnf_code").agg(
        F.sum("nic").alias("total_nic"), F.sum("tq").alias("total_quantity")
    )
    return totals.select(
        "month",
        "bnf_code",
        F.col("total_nic").cast("double").alias("total_nic"),
        "total_quantity",
        _ratio(F.col("total_nic"), F.col("total_quantity")).alias("unit_cost"),
    )


def product_price_index(bronze: DataFrame) -> DataFrame:
    """Monthly unit cost per product as an index against its first month with
    a positive unit cost (= 100)."""
    unit = product_unit_cost_by_month(bronze).where(F.col("unit_cost").isNotNull())
    whole = Window.partitionBy("bnf_code").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    positive = F.col("unit_cost") > 0
    with_base = unit.select(
        "month",
        "bnf_code",
        "unit_cost",
        F.first(F.when(positive, F.col("month")), ignorenulls=True).over(whole).alias("base_month"),
        F.first(F.when(positive, F.col("unit_cost")), ignorenulls=True).over(whole).alias("base_cost"),
    )
    return with_base.where(
        F.col("base_month").isNotNull() & (F.col("month") >= F.col("base_month"))
    ).select(
        "month",
        "bnf_code",
        "base_month",
        "unit_cost",
        (F.col("unit_cost") / F.col("base_cost") * 100).alias("price_index"),
    )


def product_cost_month_over_month(bronze: DataFrame) -> DataFrame:
    """Monthly exact cost per product and its change from the product's
    previous month present."""
    totals = bronze.groupBy(
        F.col("data_load").alias("month"), F.col("bnf_description").alias("product")
    ).agg(F.sum(decimal_amount("nic")).alias("total"))
    w = Window.partitionBy("product").orderBy("month")
    prev = F.lag("total").over(w)
    change = F.col("total") - F.col("prev_total")
    return (
        totals.withColumn("prev_month", F.lag("month").over(w))
        .withColumn("prev_total", prev)
        .select(
            "month",
            "product",
            F.col("total").cast("double").alias("total_nic"),
            "prev_month",
            F.col("prev_total").cast("double").alias("prev_total_nic"),
            change.cast("double").alias("change"),
            _ratio(change, F.col("prev_total")).alias("pct_change"),
        )
    )


def rolling_three_month_cost_by_practice(bronze: DataFrame) -> DataFrame:
    """Each practice's cost over the month and the two calendar months before.

    The window ranges over calendar month numbers, so absent months count as
    nothing and a gap shortens the window instead of reaching further back.
    """
    monthly = bronze.groupBy("practice_code", F.col("data_load").alias("month")).agg(
        F.sum(decimal_amount("nic")).alias("month_total")
    )
    w = (
        Window.partitionBy("practice_code")
        .orderBy(month_index("month"))
        .rangeBetween(-2, Window.currentRow)
    )
    return monthly.select(
        "practice_code",
        "month",
        F.col("month_total").cast("double").alias("month_nic"),
        F.sum("month_total").over(w).cast("double").alias("rolling_nic"),
        F.count(F.lit(1)).over(w).cast("int").alias("months_in_window"),
    )


def actual_to_nic_ratio_by_icb(bronze: DataFrame) -> DataFrame:
    """Actual cost over net ingredient cost per month and care board, over rows
    where both parse."""
    parsed = bronze.select(
        F.col("data_load").alias("month"),
        "icb_code",
        decimal_amount("nic").alias("nic"),
        decimal_amount("actual_cost").alias("actual"),
    ).where(F.col("nic").isNotNull() & F.col("actual").isNotNull())
    totals = parsed.groupBy("month", "icb_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("nic").alias("total_nic"),
        F.sum("actual").alias("total_actual_cost"),
    )
    return totals.select(
        "month",
        "icb_code",
        "n_rows",
        F.col("total_nic").cast("double").alias("total_nic"),
        F.col("total_actual_cost").cast("double").alias("total_actual_cost"),
        _ratio(F.col("total_actual_cost"), F.col("total_nic")).alias("ratio"),
    )


def cost_percentiles_by_chapter(bronze: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of row cost per
    chapter and year."""
    values = bronze.select(
        F.col("bnf_chapter_plus_code").alias("chapter"),
        F.year("data_load").alias("year"),
        decimal_amount("nic").alias("nic"),
    )
    result = nearest_rank_percentiles(values, ["chapter", "year"], "nic", {"p50": 50, "p90": 90, "p99": 99})
    return result.select(
        "chapter",
        F.col("year").cast("int"),
        "n_values",
        *[F.col(c).cast("double").alias(c) for c in ("p50", "p90", "p99")],
    )


def unit_cost_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows with their unit cost (cost over total quantity), defined
    when both parse and the quantity is above zero."""
    tq = lenient_int("total_quantity")
    nic = decimal_amount("nic")
    return bronze.withColumn(
        "unit_cost", F.when(nic.isNotNull() & (tq > 0), nic.cast("double") / tq.cast("double"))
    )


def unit_cost_outliers(bronze: DataFrame, factor: float = 10.0) -> DataFrame:
    """Rows whose unit cost is above ``factor`` times or below 1/``factor`` of
    the lower median unit cost of their month and product code.

    Medians are exact, one row per (month, product); joining them back lets
    adaptive execution broadcast them when small and split a hot product's
    rows across tasks otherwise.
    """
    rows = unit_cost_rows(bronze)
    medians = nearest_rank_percentiles(
        rows.select("data_load", "bnf_code", "unit_cost"),
        ["data_load", "bnf_code"],
        "unit_cost",
        {"median_unit_cost": 50},
        count_col=None,
    )
    medians = medians.withColumnRenamed("data_load", "_m_month").withColumnRenamed("bnf_code", "_m_code")
    joined = rows.where(F.col("unit_cost").isNotNull()).join(
        medians,
        on=[F.col("data_load") == F.col("_m_month"), F.col("bnf_code").eqNullSafe(F.col("_m_code"))],
    )
    u, m = F.col("unit_cost"), F.col("median_unit_cost")
    return joined.where((u > m * factor) | (u < m / factor)).select(
        *BRONZE_COLUMNS, "unit_cost", "median_unit_cost"
    )


def chapter_cost_year_over_year(bronze: DataFrame) -> DataFrame:
    """Yearly exact cost per chapter and its change against the year before."""
    yearly = bronze.groupBy(
        F.col("bnf_chapter_plus_code").alias("chapter"), F.year("data_load").cast("int").alias("year")
    ).agg(F.sum(decimal_amount("nic")).alias("total"))
    w = Window.partitionBy("chapter").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("total").over(w))
    with_prev = yearly.withColumn("prev", prev)
    change = F.col("total") - F.col("prev")
    return with_prev.select(
        "chapter",
        "year",
        F.col("total").cast("double").alias("total_nic"),
        F.col("prev").cast("double").alias("prev_total_nic"),
        change.cast("double").alias("yoy_change"),
        _ratio(change, F.col("prev")).alias("yoy_pct"),
    )


def substance_cost_share_by_icb(bronze: DataFrame) -> DataFrame:
    """Each chemical substance's share of its care board's monthly cost."""
    sums = bronze.groupBy(
        F.col("data_load").alias("month"), "icb_code", "bnf_chemical_substance"
    ).agg(F.sum(decimal_amount("nic")).alias("substance"))
    board = F.sum("substance").over(Window.partitionBy("month", "icb_code"))
    with_board = sums.withColumn("board", board)
    return with_board.select(
        "month",
        "icb_code",
        "bnf_chemical_substance",
        F.col("substance").cast("double").alias("substance_nic"),
        F.col("board").cast("double").alias("icb_nic"),
        _ratio(F.col("substance"), F.col("board")).alias("share"),
    )


def practice_cost_rank_in_icb(bronze: DataFrame) -> DataFrame:
    """Rank and percentile standing of each practice's monthly cost among the
    practices of its care board (ascending, NULL first, ties share a rank)."""
    totals = (
        bronze.where(usable_code("practice_code") & usable_code("icb_code"))
        .groupBy(F.col("data_load").alias("month"), "icb_code", "practice_code")
        .agg(F.sum(decimal_amount("nic")).alias("total"))
    )
    w = Window.partitionBy("month", "icb_code").orderBy(F.col("total").asc_nulls_first())
    return totals.select(
        "month",
        "icb_code",
        "practice_code",
        F.col("total").cast("double").alias("total_nic"),
        F.rank().over(w).cast("int").alias("cost_rank"),
        F.percent_rank().over(w).alias("pct_rank"),
    )


def chapter_seasonality(bronze: DataFrame) -> DataFrame:
    """Seasonal index of each chapter's cost by calendar month.

    Each month's exact total for a chapter is divided by the mean of that
    chapter's monthly totals in the same year (months present only); the
    index of a calendar month is the mean of those ratios over the years,
    with ``n_years`` the number of years averaged.  1.0 is an average month.
    The window runs over at most twelve monthly totals per chapter and year.
    """
    monthly = bronze.groupBy(
        F.col("bnf_chapter_plus_code").alias("chapter"), F.col("data_load").alias("month")
    ).agg(F.sum(decimal_amount("nic")).cast("double").alias("total"))
    year_mean = F.avg("total").over(Window.partitionBy("chapter", F.year("month")))
    ratios = monthly.withColumn("_mean", year_mean).select(
        "chapter",
        F.month("month").alias("month_of_year"),
        F.when(F.col("_mean") != 0, F.col("total") / F.col("_mean")).alias("ratio"),
    )
    return ratios.groupBy("chapter", "month_of_year").agg(
        F.avg("ratio").alias("seasonal_index"),
        F.count("ratio").alias("n_years"),
    )


def practice_price_savings(bronze: DataFrame) -> DataFrame:
    """What each practice could save per year by paying the unit cost that the
    cheapest tenth of practices reaches for the same product.

    Costs and quantities are summed per year, product and practice first, so the
    ranking window holds one row per practice.  Groups without a positive cost
    and quantity, such as pure adjustments, have no unit cost and are left out.
    """
    parsed = bronze.where(usable_code("practice_code") & F.col("bnf_code").isNotNull()).select(
        F.year("data_load").alias("year"),
        "bnf_code",
        "practice_code",
        decimal_amount("nic").alias("nic"),
        lenient_int("total_quantity").cast("bigint").alias("tq"),
    )
    bought = (
        parsed.where(F.col("nic").isNotNull() & F.col("tq").isNotNull())
        .groupBy("year", "bnf_code", "practice_code")
        .agg(F.sum("nic").alias("nic"), F.sum("tq").alias("tq"))
        .where((F.col("nic") > 0) & (F.col("tq") > 0))
        .withColumn("unit_cost", _ratio(F.col("nic"), F.col("tq")))
    )
    product = Window.partitionBy("year", "bnf_code")
    place = F.row_number().over(product.orderBy("unit_cost", "practice_code"))
    tenth = F.ceil(F.count(F.lit(1)).over(product) / 10)
    compared = bought.withColumn("_at", place == tenth).withColumn(
        "benchmark", F.max(F.when(F.col("_at"), F.col("unit_cost"))).over(product)
    )
    above = (F.col("unit_cost") - F.col("benchmark")) * F.col("tq")
    return (
        compared.groupBy("year", "practice_code")
        .agg(
            F.count(F.lit(1)).alias("n_products"),
            F.sum("nic").cast("double").alias("total_nic"),
            F.sum(F.greatest(above, F.lit(0.0))).alias("saving"),
        )
        .withColumn("saving_share", F.col("saving") / F.col("total_nic"))
    )


def cost_change_drivers(bronze: DataFrame) -> DataFrame:
    """Each chapter's cost change against the same month a year before, split
    into price, volume, new products, dropped products and the rest.

    Every product's monthly sums are listed twice, once for their own month and
    once as the past of the month a year later, so one grouping brings both
    together without a self-join.  A chapter and month appear when the chapter
    has rows in both months.
    """
    parsed = bronze.select(
        F.col("data_load").alias("month"),
        F.col("bnf_chapter_plus_code").alias("chapter"),
        "bnf_code",
        decimal_amount("nic").alias("nic"),
        lenient_int("total_quantity").cast("bigint").alias("tq"),
    ).where(F.col("nic").isNotNull() & F.col("tq").isNotNull())
    sums = parsed.groupBy("month", "chapter", "bnf_code").agg(F.sum("nic").alias("nic"), F.sum("tq").alias("tq"))
    uses = F.array(
        F.struct(F.col("month").alias("month"), F.lit(True).alias("now")),
        F.struct(F.add_months("month", 12).alias("month"), F.lit(False).alias("now")),
    )
    listed = sums.select("chapter", "bnf_code", "nic", "tq", F.inline(uses))

    def of(column: str, now: bool) -> F.Column:
        return F.max(F.when(F.col("now") == now, F.col(column)))

    products = listed.groupBy("month", "chapter", "bnf_code").agg(
        of("nic", True).alias("n"), of("tq", True).alias("q"), of("nic", False).alias("n0"), of("tq", False).alias("q0")
    )
    n, q, n0, q0 = (F.col(c) for c in ("n", "q", "n0", "q0"))
    priced = F.coalesce((q > 0) & (q0 > 0), F.lit(False))
    old_price = _ratio(n0, q0)
    effects = {
        "price_effect": F.when(priced, n.cast("double") - q * old_price),
        "volume_effect": F.when(priced, (q - q0) * old_price),
        "new_effect": F.when(n0.isNull(), n).cast("double"),
        "dropped_effect": F.when(n.isNull(), -n0).cast("double"),
        "other_effect": F.when(~priced, n - n0).cast("double"),
    }
    return (
        products.groupBy("month", "chapter")
        .agg(
            F.sum(n).alias("_now"),
            F.sum(n0).alias("_then"),
            *[F.coalesce(F.sum(effect), F.lit(0.0)).alias(name) for name, effect in effects.items()],
        )
        .where(F.col("_now").isNotNull() & F.col("_then").isNotNull())
        .select(
            "month",
            "chapter",
            F.col("_now").cast("double").alias("total_nic"),
            F.col("_then").cast("double").alias("prev_total_nic"),
            (F.col("_now") - F.col("_then")).cast("double").alias("change"),
            *effects,
        )
    )
