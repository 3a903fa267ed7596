"""Campaign views: reactivation targets over the monthly marts and the new-deal tracker.

Peaks and losses are recomputed at each grouping from monthly sums (never
summed from finer groups). Daily series are aggregated apart from deal
totals, so a deal with many daily rows is counted once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from yieldlens.config import DEFAULT, Calendar
from yieldlens.functions.cleaning import blank_to_empty, cents, merged_id_list, split_id_list
from yieldlens.functions.periods import add_months
from yieldlens.operators.filters import search_predicate

SEGMENTS = ("dsp_group_name", "account", "deal_name")


def _segments(segments: Sequence[str]) -> list[str]:
    segs = list(dict.fromkeys(segments))
    if not segs or any(s not in SEGMENTS for s in segs):
        raise ValueError(f"segments must be a non-empty subset of {SEGMENTS}")
    return segs


def splice_monthly(baseline: DataFrame, followup: DataFrame, cal: Calendar = DEFAULT) -> DataFrame:
    """Baseline rows plus only the follow-up months from the cutover on, so overlaps count once."""
    return baseline.unionByName(followup.filter(F.col("month") >= F.lit(cal.cutover)))


def _tracked(splice: DataFrame, segments: list[str], cal: Calendar) -> DataFrame:
    """Rows of the tracked lines with the segment values merged (NULL and '' become '')."""
    df = splice.filter(F.col("business_line").isin(*cal.vocab.tracked_lines))
    return df.select("business_line", *[blank_to_empty(s).alias(s) for s in segments], "month", "revenue", "deal_ids")


def _segment_monthly(splice: DataFrame, segments: list[str], cal: Calendar) -> DataFrame:
    """Monthly revenue sums per tracked line and segment values."""
    return _tracked(splice, segments, cal).groupBy("business_line", *segments, "month").agg(
        F.sum(cents("revenue")).alias("m_rev"))


def _segment_ids(splice: DataFrame, segments: list[str], cal: Calendar) -> DataFrame:
    """Each tracked segment's cleaned deal ids, distinct, sorted and joined by ', '.

    The ids are de-duplicated by a distributed distinct before they are
    gathered, so a large segment (a DSP with many deals) gathers each id once.
    """
    keys = ["business_line", *segments]
    ids = _tracked(splice, segments, cal).select(*keys, F.explode(split_id_list("deal_ids")).alias("_id")).distinct()
    return ids.groupBy(*keys).agg(F.array_join(F.array_sort(F.collect_list("_id")), ", ").alias("deal_ids"))


def reactivation_candidates(splice: DataFrame, segments: Sequence[str] = ("deal_name",), cal: Calendar = DEFAULT) -> DataFrame:
    """Peak, anchor, loss and merged ids per tracked line and segment, before the peak floor."""
    segs = _segments(segments)
    monthly = _segment_monthly(splice, segs, cal)
    agg = monthly.groupBy("business_line", *segs).agg(
        F.max(F.when(F.col("month") < F.lit(cal.peak_end), F.col("m_rev"))).alias("_peak"),
        F.sum(F.when(F.col("month") == F.lit(cal.anchor_month), F.col("m_rev"))).alias("_anchor"),
    )
    ids = _segment_ids(splice, segs, cal)
    agg = agg.join(ids, ["business_line", *segs], "left").withColumn("deal_ids", F.coalesce(F.col("deal_ids"), F.lit("")))
    peak = F.greatest(F.coalesce(F.col("_peak"), F.lit(0)), F.lit(0))
    anchor = F.coalesce(F.col("_anchor"), F.lit(0))
    return agg.select("business_line", *segs, peak.alias("_p"), anchor.alias("_a"), "deal_ids").select(
        "business_line", *segs, F.col("_p").cast("double").alias("peak"), F.col("_a").cast("double").alias("anchor"),
        (F.col("_p") - F.col("_a")).cast("double").alias("loss"), "deal_ids",
    )


def reactivation_targets(splice: DataFrame, segments: Sequence[str] = ("deal_name",), min_peak: float = 1000.0,
                         search: str | None = None, cal: Calendar = DEFAULT) -> DataFrame:
    """Segments of tracked lines whose baseline peak month reached ``min_peak``, with loss to the anchor month.

    Search (trimmed, case-insensitive) runs after grouping on the segment keys.
    """
    segs = _segments(segments)
    cands = reactivation_candidates(splice, segs, cal)
    return cands.filter(F.col("peak") >= F.lit(min_peak)).filter(search_predicate(segs, search))


def reactivation_by_dsp(splice: DataFrame, cal: Calendar = DEFAULT) -> DataFrame:
    """Reactivation targets grouped by DSP, with peak and loss recomputed at that grain."""
    return reactivation_targets(splice, ["dsp_group_name"], cal=cal)


def reactivation_followup(splice: DataFrame, targets: DataFrame, segments: Sequence[str] = ("deal_name",),
                          cal: Calendar = DEFAULT) -> DataFrame:
    """Each target's revenue in every month of the splice, with follow-up months beside the same month a year earlier.

    The month axis is the splice's distinct months, a calendar-bounded list,
    so it is applied by exploding a literal array rather than a join.
    """
    segs = _segments(segments)
    months = [r[0] for r in splice.select("month").distinct().orderBy("month").collect()]
    keys = ["business_line", *segs]
    monthly = _segment_monthly(splice, segs, cal).select(*keys, "month", "m_rev")
    grid = targets.select(*keys).withColumn("month", F.explode(F.array(*[F.lit(m) for m in months])) if months
                                            else F.lit(None).cast("date"))
    if not months:
        grid = grid.limit(0)
    prior = monthly.select(*keys, F.add_months("month", 12).alias("month"), F.col("m_rev").alias("p_rev"))
    out = grid.join(monthly, [*keys, "month"], "left").join(prior, [*keys, "month"], "left")
    follow = F.col("month") >= F.lit(cal.cutover)
    return out.select(
        *keys, "month",
        F.coalesce(F.col("m_rev"), F.lit(0)).cast("double").alias("revenue"),
        F.when(follow, F.coalesce(F.col("p_rev"), F.lit(0))).cast("double").alias("prior_year_revenue"),
    )


def reactivation_totals(targets: DataFrame) -> DataFrame:
    """Net signed loss and number of targets per tracked line; gains offset losses."""
    return targets.groupBy("business_line").agg(
        F.count(F.lit(1)).cast("long").alias("targets"),
        F.sum(F.col("loss").cast("decimal(38,2)")).cast("double").alias("net_loss"),
    )


def _cohort(new: DataFrame, month: dt.date | None, search: str | None, segments: list[str]) -> DataFrame:
    df = new
    if month is not None:
        start = dt.date(month.year, month.month, 1)
        df = df.filter((F.col("activation_date") >= F.lit(start)) & (F.col("activation_date") < F.lit(add_months(start, 1))))
    return df.filter(search_predicate(["dsp_group_name", "account", "deal_name", "deal_ids"], search))


def new_deal_tracker(new: DataFrame, daily: DataFrame, segments: Sequence[str] = ("dsp_group_name",),
                     month: dt.date | None = None, search: str | None = None) -> DataFrame:
    """New deals grouped by segment: counts, first activation, last date, revenue, lines, ids and revenue days.

    Revenue days are distinct dates on which any member's daily revenue,
    rounded to cents, is not zero; they are counted from a separate join of
    members to daily rows, so deal totals never fan out.
    """
    segs = _segments(segments)
    members = _cohort(new, month, search, segs).select(*[blank_to_empty(s).alias(f"_g_{s}") for s in segs], "*")
    gkeys = [f"_g_{s}" for s in segs]
    stats = members.groupBy(*gkeys).agg(
        F.count(F.lit(1)).cast("long").alias("deals"),
        F.min("activation_date").alias("first_activation"),
        F.max("last_seen").alias("last_seen"),
        F.sum(cents("revenue_since_activation")).cast("double").alias("revenue"),
        F.array_join(F.array_sort(F.collect_set("business_line")), ", ").alias("lines"),
        merged_id_list("deal_ids").alias("deal_ids"),
    )
    earning_days = daily.filter(F.col("revenue") != 0).select("deal_name", "date")
    days = (
        members.select(*gkeys, "deal_name").join(earning_days, "deal_name", "inner")
        .groupBy(*gkeys).agg(F.count_distinct("date").cast("long").alias("revenue_days"))
    )
    out = stats.join(days, gkeys, "left")
    return out.select(*[F.col(f"_g_{s}").alias(s) for s in segs], "deals", "first_activation", "last_seen", "revenue", "lines",
                      "deal_ids", F.coalesce("revenue_days", F.lit(0)).cast("long").alias("revenue_days"))


def new_deal_cohort(new: DataFrame, daily: DataFrame, month: dt.date = dt.date(2026, 8, 1)) -> DataFrame:
    """The tracker for deals activated in one month, grouped by deal name."""
    return new_deal_tracker(new, daily, ["deal_name"], month=month)


def new_deal_kpis(new: DataFrame, month: dt.date | None = None, search: str | None = None) -> DataFrame:
    """Exactly one row: new, earning (revenue >= 0.01) and idle deal counts and the earners' revenue."""
    df = _cohort(new, month, search, [])
    earning = F.col("revenue_since_activation") >= F.lit(0.01)
    agg = df.agg(
        F.count(F.lit(1)).cast("long").alias("new_deals"),
        F.count_if(earning).cast("long").alias("earning"),
        F.coalesce(F.sum(F.when(earning, cents("revenue_since_activation"))), F.lit(0)).cast("double").alias("earning_revenue"),
    )
    return agg.select("new_deals", "earning", (F.col("new_deals") - F.col("earning")).alias("idle"), "earning_revenue")


def new_deal_trend(new: DataFrame, daily: DataFrame, segments: Sequence[str] = ("dsp_group_name",),
                   month: dt.date | None = None, search: str | None = None) -> DataFrame:
    """Zero-filled daily revenue per tracker group from its first activation to the series' last date.

    ``scaled`` is revenue over ``max(peak, 1)``, where peak is the group's
    largest daily revenue. Groups without daily rows have no rows.
    """
    segs = _segments(segments)
    gkeys = [f"_g_{s}" for s in segs]
    members = _cohort(new, month, search, segs).select(
        *[blank_to_empty(s).alias(g) for s, g in zip(segs, gkeys)], "deal_name", "activation_date"
    )
    end = daily.agg(F.max("date")).collect()[0][0]
    empty_schema = ", ".join([f"{s} string" for s in segs] + ["date date", "revenue double", "scaled double"])
    if end is None:
        return daily.sparkSession.createDataFrame([], empty_schema)
    starts = members.groupBy(*gkeys).agg(F.min("activation_date").alias("start"))
    per_day = (
        members.select(*gkeys, "deal_name").join(daily, "deal_name", "inner")
        .groupBy(*gkeys, "date").agg(F.sum(cents("revenue")).alias("d_rev"))
    )
    active = per_day.select(*gkeys).distinct()
    spans = starts.join(active, gkeys, "left_semi").filter(F.col("start") <= F.lit(end))
    grid = spans.select(*gkeys, F.explode(F.sequence(F.col("start"), F.lit(end))).alias("date"))
    filled = grid.join(per_day, [*gkeys, "date"], "left").withColumn("revenue", F.coalesce(F.col("d_rev"), F.lit(0)))
    peak = F.max("revenue").over(Window.partitionBy(*gkeys))
    return filled.select(
        *[F.col(g).alias(s) for s, g in zip(segs, gkeys)], "date", F.col("revenue").cast("double").alias("revenue"),
        (F.col("revenue").cast("double") / F.greatest(peak.cast("double"), F.lit(1.0))).alias("scaled"),
    )
