"""Report-wide views: period axes and filter facets across the marts."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from yieldlens.config import MISSING_LABEL
from yieldlens.functions.cleaning import cents
from yieldlens.functions.periods import month_of
from yieldlens.operators.filters import matching_terms


def period_axis(commercial: DataFrame, deals: DataFrame, oa: DataFrame, splice: DataFrame, new: DataFrame,
                daily: DataFrame) -> DataFrame:
    """Sorted distinct periods of each unfiltered mart (1-based position), plus the daily series' last date (position 0)."""
    parts = [
        commercial.select(F.lit("commercial_activity").alias("mart"), F.col("quarter").alias("period")),
        deals.select(F.lit("consolidated_deals").alias("mart"), F.col("quarter").alias("period")),
        oa.select(F.lit("open_auction").alias("mart"), F.col("quarter").alias("period")),
        splice.select(F.lit("splice_monthly").alias("mart"), F.col("month").alias("period")),
        new.select(F.lit("new_deals").alias("mart"), month_of("activation_date").alias("period")),
    ]
    periods = reduce(DataFrame.unionByName, parts).filter(F.col("period").isNotNull()).distinct()
    # Each mart has a few dozen periods at most, so the per-mart ranking window is small.
    w = Window.partitionBy("mart").orderBy("period")
    ranked = periods.withColumn("position", F.row_number().over(w).cast("long"))
    last = daily.agg(F.max("date").alias("period")).filter(F.col("period").isNotNull()).select(
        F.lit("new_deal_daily").alias("mart"), "period", F.lit(0).cast("long").alias("position")
    )
    return ranked.unionByName(last)


def facet_values(commercial: DataFrame, deals: DataFrame, oa: DataFrame, brands: DataFrame, splice: DataFrame,
                 new: DataFrame) -> DataFrame:
    """Filter options for DSP, channel and business line, ranked within each facet by revenue over the marts.

    The marts overlap, so the score is a ranking key, not a total.
    """
    sources = [
        (commercial, "dsp_group_name", "channel_id", "business_line", "rev_gross"),
        (deals, "advertiser", "channel_id", "business_line", "rev_gross"),
        (oa, "advertiser", None, None, "rev_gross"),
        (brands, "dsp_group_name", "channel_id", "business_line", "rev_gross"),
        (splice, "dsp_group_name", None, "business_line", "revenue"),
        (new, "dsp_group_name", None, "business_line", "revenue_since_activation"),
    ]
    parts = []
    for df, dsp, channel, line, measure in sources:
        named = [(facet, col) for facet, col in (("dsp", dsp), ("channel", channel), ("business_line", line)) if col is not None]
        # All facets of a mart row at once, so that each mart is read once.
        facets = F.explode(F.array(*[F.struct(F.lit(facet).alias("facet"), F.col(col).alias("value")) for facet, col in named]))
        parts.append(df.select(facets.alias("of"), cents(measure).alias("amount")).select("of.facet", "of.value", "amount"))
    values = reduce(DataFrame.unionByName, parts).filter(
        F.col("value").isNotNull() & ~F.col("value").isin("", MISSING_LABEL)
    )
    scores = values.groupBy("facet", "value").agg(F.sum("amount").alias("_score"))
    w = Window.partitionBy("facet").orderBy(F.col("_score").desc_nulls_last(), F.col("value"))
    return scores.select("facet", "value", F.col("_score").cast("double").alias("score"), F.row_number().over(w).cast("long").alias("rank"))


def view_search(terms: Iterable[str], oa_overview: DataFrame, brands: DataFrame, targets: DataFrame, new: DataFrame) -> DataFrame:
    """Entities of the open-auction, brand, reactivation and new-deal views that hold a search term.

    One row per term, view and entity, however many of its fields match. The
    amount is the entity's revenue, or the loss of a reactivation target.
    """
    by_brand = brands.groupBy("dsp_group_name", "adomain").agg(F.sum(cents("rev_gross")).cast("double").alias("amount"))
    sought = {
        "open_auction": (oa_overview.filter("quarter is null"), "ad_name", "revenue", ["ad_name"]),
        "brands": (by_brand, "adomain", "amount", ["adomain"]),
        "reactivation": (targets, "deal_name", "loss", ["deal_name", "deal_ids"]),
        "new_deals": (new, "deal_name", "revenue_since_activation", ["deal_name", "dsp_group_name", "account", "deal_ids"]),
    }
    parts = []
    for view, (df, name, amount, fields) in sought.items():
        kept = [(F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c) for c in ("dsp_group_name", "business_line")]
        parts.append(matching_terms(df, fields, terms).select("term", F.lit(view).alias("view"), *kept, F.col(name).alias("name"), F.col(amount).alias("amount")))
    return reduce(DataFrame.unionByName, parts)
