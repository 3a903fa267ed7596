"""Views over the commercial-activity and weekly marts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from yieldlens.config import DEFAULT
from yieldlens.functions.cleaning import cents, fill_missing, fixed_text, percent_text, week_change
from yieldlens.functions.periods import period_label, quarter_complete
from yieldlens.operators.joins import join_null_safe
from yieldlens.operators.ranking import hierarchy_order, page_bounds
from yieldlens.operators.rules import attach_line_rules, merged_line

LEVELS = {0: "leaf", 1: "group", 6: "product", 7: "total"}


def level_id():
    """Which of DSP, connection and product a grouping set rolls up, as bits 4, 2 and 1."""
    return F.grouping("dsp_group_name") * 4 + F.grouping("connection_type") * 2 + F.grouping("product")


def commercial_subtotals(commercial: DataFrame) -> DataFrame:
    """Revenue and impressions at leaf, DSP-connection group, product and grand-total level per quarter.

    Product is the category with NULL shown as 'Other'. Unused key columns are
    NULL on a level's rows; every level sums to the same totals.
    """
    df = commercial.select("dsp_group_name", "connection_type", F.coalesce("product_category", F.lit("Other")).alias("product"),
                           "quarter", "rev_gross", "impressions")
    keys = ["dsp_group_name", "connection_type", "product", "quarter"]
    sets = df.groupingSets(
        [keys, ["dsp_group_name", "connection_type", "quarter"], ["product", "quarter"], ["quarter"]], *keys
    ).agg(level_id().alias("_gid"), F.sum(cents("rev_gross")).alias("_rev"), F.sum("impressions").alias("_imps"))
    level = F.create_map(*[x for k, v in LEVELS.items() for x in (F.lit(k), F.lit(v))])[F.col("_gid")]
    return sets.select(level.alias("level"), *keys, F.col("_rev").cast("double").alias("rev_gross"),
                       F.col("_imps").cast("long").alias("impressions"))


def commercial_group_page(commercial: DataFrame, page: int = 2, size: int = 8) -> DataFrame:
    """One page of whole DSP groups (largest first, then name) with the grand total over every page."""
    groups = commercial.groupBy(fill_missing("dsp_group_name").alias("dsp_group_name")).agg(
        F.sum(cents("rev_gross")).alias("_rev"), F.sum("impressions").alias("_imps")
    )
    # One row per DSP group: the group list is small, so a single ordered window is cheap.
    w = Window.orderBy(F.col("_rev").desc_nulls_last(), F.col("dsp_group_name"))
    ranked = groups.withColumn("group_position", F.row_number().over(w).cast("long")).withColumn(
        "grand", F.sum("_rev").over(Window.partitionBy())
    )
    offset, length = page_bounds(groups.count(), page, size)
    on_page = ranked.filter((F.col("group_position") > offset) & (F.col("group_position") <= offset + length))
    return on_page.select(
        "group_position", "dsp_group_name", F.col("_rev").cast("double").alias("revenue"),
        F.col("_imps").cast("long").alias("impressions"), F.col("grand").cast("double").alias("grand_revenue"),
    )


def merged_line_revenue(commercial: DataFrame, line_rules: DataFrame) -> DataFrame:
    """Commercial revenue per quarter and merged business line (unmatched lines pass through)."""
    df = attach_line_rules(commercial, line_rules)
    return df.groupBy("quarter", merged_line().alias("line")).agg(
        F.sum(cents("rev_gross")).cast("double").alias("rev_gross"), F.sum("impressions").cast("long").alias("impressions")
    )


def commercial_pivot(commercial: DataFrame, line_rules: DataFrame, as_of: dt.date = DEFAULT.as_of, merge_lines: bool = True) -> DataFrame:
    """Revenue and impressions pivoted to line x quarter columns plus a total column.

    Rows are DSP x connection x product leaves, a DSP-connection subtotal only
    when the group has more than one product, per-product totals and a grand
    total; revenue and impressions are paired metric rows. DSPs come by revenue,
    within them connections and within these products. Quarter labels mark
    the open quarter as pacing. The pivot columns are passed explicitly.
    """
    df = commercial
    if merge_lines:
        df = attach_line_rules(df, line_rules).withColumn("business_line", merged_line())
    keys = ["dsp_group_name", "connection_type", "product"]
    label = F.concat(
        fill_missing("business_line"), F.lit(" | "), period_label("quarter", "quarter"),
        F.when(~quarter_complete("quarter", as_of), F.lit(" (pacing)")).otherwise(F.lit("")),
    )
    cells = df.select("dsp_group_name", "connection_type", F.coalesce("product_category", F.lit("Other")).alias("product"),
                      "business_line", "quarter", label.alias("column"), "rev_gross", "impressions")
    group = ["dsp_group_name", "connection_type"]
    sets = cells.groupingSets(
        [[*keys, "column"], keys, [*group, "column"], group, ["product", "column"], ["product"], ["column"], []],
        *keys, "column",
    ).agg(
        level_id().alias("_gid"),
        F.grouping("column").alias("_all_columns"),
        F.sum(cents("rev_gross")).alias("revenue"),
        F.sum("impressions").cast("decimal(38,2)").alias("impressions"),
    )
    products = cells.groupBy(*group).agg(F.count_distinct("product").alias("_products"))
    sets = join_null_safe(sets, products, group, "left")
    sets = sets.filter((F.col("_gid") != 1) | (F.col("_products") > 1))
    level = F.create_map(*[x for k, v in LEVELS.items() for x in (F.lit(k), F.lit(v))])[F.col("_gid")]
    long = sets.select(
        level.alias("level"), *keys,
        F.when(F.col("_all_columns") == 1, F.lit("total")).otherwise(F.col("column")).alias("column"),
        "revenue", "impressions",
    ).unpivot(["level", *keys, "column"], ["revenue", "impressions"], "metric", "value")
    axis = cells.select("business_line", "quarter", "column").distinct().orderBy(
        F.col("business_line").asc_nulls_last(), "quarter").collect()
    ordered = list(dict.fromkeys(r["column"] for r in axis)) + ["total"]
    wide = long.groupBy("level", *keys, "metric").pivot("column", ordered).agg(F.first("value"))
    # Rows of all DSPs together stand last, and a sum behind its products.
    wide = wide.withColumn("_all", F.col("level").isin("product", "total")).withColumn(
        "_size", F.when((F.col("metric") == "revenue") & F.col("level").isin("leaf", "product"), F.col("total")))
    place = F.row_number().over(Window.orderBy(*hierarchy_order(["_all", *keys], "_size"), F.desc("metric")))
    return wide.withColumn("_place", place).orderBy("_place").select("level", *keys, "metric", *[F.col(f"`{c}`").cast("double").alias(c) for c in ordered])


WEEK_DIMS = ("business_line", "connection_type", "product_category", "dsp_group_name", "account")


def weekly_change(weekly: DataFrame, dims: Sequence[str] = ("business_line",)) -> DataFrame:
    """Current versus previous rolling week and change per dimension values, largest gain first.

    The last row is the total, also without any other rows.
    """
    dims = list(dict.fromkeys(dims))
    if not dims or any(d not in WEEK_DIMS for d in dims):
        raise ValueError(f"dims must be a non-empty subset of {WEEK_DIMS}")
    df = weekly.select(*[fill_missing(d, ("", "nan")).alias(d) for d in dims], "period", "rev_gross")
    cur = F.sum(F.when(F.col("period") == "current_week", cents("rev_gross")))
    prev = F.sum(F.when(F.col("period") == "previous_week", cents("rev_gross")))
    total = df.agg(cur.alias("_cur"), prev.alias("_prev")).select(*[F.lit(None).cast("string").alias(d) for d in dims], F.lit(True).alias("is_total"), "_cur", "_prev")
    sets = df.groupBy(*dims).agg(F.lit(False).alias("is_total"), cur.alias("_cur"), prev.alias("_prev")).unionByName(total)
    cur0 = F.coalesce(F.col("_cur"), F.lit(0))
    prev0 = F.coalesce(F.col("_prev"), F.lit(0))
    usd, pct = week_change(cur0, prev0)
    rows = sets.select(
        *dims, "is_total", cur0.cast("double").alias("current_week"),
        prev0.cast("double").alias("previous_week"), usd.alias("change_usd"), pct.alias("change_pct"),
    )
    return rows.orderBy("is_total", F.desc("change_usd"), *[F.asc_nulls_last(d) for d in dims])


def weekly_change_export(change: DataFrame, dims: Sequence[str] = ("business_line",)) -> DataFrame:
    """The weekly change rows as display text in display order (largest gain first, total last)."""
    dims = list(dims)
    order = [F.col("is_total").asc(), F.col("change_usd").desc(), *[F.col(d).asc_nulls_last() for d in dims]]
    first = dims[0]
    labelled = [F.when(F.col("is_total"), F.lit("Total")).otherwise(F.col(first)).alias(first), *dims[1:]]
    return change.orderBy(*order).select(
        *labelled,
        fixed_text("current_week").alias("current_week"),
        fixed_text("previous_week").alias("previous_week"),
        fixed_text("change_usd").alias("change_usd"),
        F.coalesce(percent_text("change_pct", 1), F.lit("")).alias("change_pct"),
    )
