"""Views over the deals and open-auction marts.

A view takes mart DataFrames (fresh or reloaded) and returns a long
DataFrame. Money from a mart is re-summed as exact cents, so totals do not
depend on partitioning. Per-entity results use grouping sets, so the
quarter rows and the total row of an entity come from one aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from yieldlens.config import DEFAULT
from yieldlens.functions.cleaning import blank_to_empty, cents, fill_missing, growth
from yieldlens.functions.periods import quarter_complete
from yieldlens.operators.filters import apply_selection, search_predicate
from yieldlens.operators.joins import join_null_safe
from yieldlens.operators.ranking import head_entities, page_rows

DEAL_KEYS = ["account", "ad_name", "deal_id"]
# Mart column behind each selection facet.
DEAL_FIELDS = {"dsp": "advertiser", "channel": "channel_id", "business_line": "business_line"}


def _dbl(col: str):
    return F.col(col).cast("double")


def selected_marts(deals: DataFrame, selection: Mapping[str, Iterable[str]], field_map: Mapping[str, str] = DEAL_FIELDS) -> DataFrame:
    """The mart rows that pass one DSP / channel / line selection, unchanged."""
    return apply_selection(deals, selection, field_map)


def _overview(df: DataFrame, entity: str) -> DataFrame:
    sets = df.groupingSets([[entity, "quarter"], [entity]], entity, "quarter").agg(
        F.sum(cents("rev_gross")).alias("_rev"),
        F.count_distinct("ad_name").alias("deals"),
    )
    return sets.select(
        entity,
        "quarter",
        F.col("deals").cast("long").alias("deals"),
        _dbl("_rev").alias("revenue"),
        F.when(F.col("deals") > 0, F.col("_rev").cast("double") / F.col("deals")).alias("avg_per_deal"),
    )


def dsp_overview(deals: DataFrame) -> DataFrame:
    """Distinct deals, revenue and average spend per deal for each DSP by quarter and overall.

    The overall deal count is counted over all quarters, not summed.
    """
    df = deals.select(fill_missing("advertiser", ("", "nan")).alias("dsp_group_name"), "quarter", "ad_name", "rev_gross")
    return _overview(df, "dsp_group_name")


def account_overview(deals: DataFrame, line: str = DEFAULT.vocab.curated_line) -> DataFrame:
    """As the DSP overview, per curator account on one line (the curated partner line by default)."""
    df = deals.filter(F.col("business_line") == F.lit(line)).select(
        fill_missing("account", ("", "nan")).alias("account"), "quarter", "ad_name", "rev_gross"
    )
    return _overview(df, "account")


def axis_frame(mart: DataFrame) -> DataFrame:
    """The mart's quarter axis as a DataFrame: each quarter with the previous axis quarter and the
    quarter a year earlier when that one is on the axis.

    It stays inside the plan, so the mart is computed once for both the axis and the view.
    """
    quarters = mart.filter(F.col("quarter").isNotNull()).select("quarter").distinct()
    # The axis holds one row per quarter, so the ordered window covers a handful of rows.
    with_prev = quarters.withColumn("prev_q", F.lag("quarter").over(Window.orderBy("quarter")))
    year = quarters.select(F.col("quarter").alias("year_q"))
    return with_prev.join(year, F.add_months(with_prev["quarter"], -12) == year["year_q"], "left")


def period_variation(deals: DataFrame, as_of: dt.date = DEFAULT.as_of, axis: DataFrame | None = None,
                     entity: str = "advertiser", name: str = "dsp_group_name") -> DataFrame:
    """QoQ and YoY revenue change per DSP (or another ``entity`` column, shown as ``name``) and axis quarter.

    A complete quarter compares its full sum with the entity's sum in the
    previous axis quarter and in the quarter a year earlier (if on the axis).
    The open quarter compares the day-matched QTD sums instead. The axis is
    that of ``deals`` unless another mart's axis is given.
    """
    pair_df = axis if axis is not None else axis_frame(deals)
    df = deals.select(fill_missing(entity, ("", "nan")).alias(name), "quarter", "rev_gross", "rev_qtd_current",
                      "rev_qtd_prev_qtd", "rev_qtd_prev_year")
    per_q = df.groupBy(name, "quarter").agg(F.sum(cents("rev_gross")).alias("s"))
    per_entity = df.groupBy(name).agg(
        F.sum(cents("rev_qtd_current")).alias("qc"),
        F.sum(cents("rev_qtd_prev_qtd")).alias("qp"),
        F.sum(cents("rev_qtd_prev_year")).alias("qy"),
    )
    rows = per_q.join(pair_df, "quarter", "inner")
    prev = per_q.select(name, F.col("quarter").alias("prev_q"), F.col("s").alias("s_prev"))
    year = per_q.select(name, F.col("quarter").alias("year_q"), F.col("s").alias("s_year"))
    rows = rows.join(prev, [name, "prev_q"], "left").join(year, [name, "year_q"], "left")
    rows = rows.join(per_entity, name, "left")
    complete = quarter_complete("quarter", as_of)
    cur = F.when(complete, F.col("s")).otherwise(F.col("qc"))
    qoq_base = F.when(complete, F.col("s_prev")).otherwise(F.col("qp"))
    yoy_base = F.when(complete, F.col("s_year")).otherwise(F.col("qy"))
    rows = rows.select(name, "quarter", complete.alias("complete"), cur.alias("cur"),
                       qoq_base.alias("qoq_base"), yoy_base.alias("yoy_base"))
    qoq_pct, qoq_usd = growth("cur", "qoq_base")
    yoy_pct, yoy_usd = growth("cur", "yoy_base")
    return rows.select(
        name, "quarter", "complete", _dbl("cur").alias("revenue"),
        qoq_pct.alias("qoq_pct"), qoq_usd.alias("qoq_usd"), yoy_pct.alias("yoy_pct"), yoy_usd.alias("yoy_usd"),
    )


def account_variation(deals: DataFrame, as_of: dt.date = DEFAULT.as_of, line: str = DEFAULT.vocab.curated_line) -> DataFrame:
    """The variation per curator account of one line, on the quarters of the whole mart."""
    on_line = deals.filter(F.col("business_line") == F.lit(line))
    return period_variation(on_line, as_of, axis_frame(deals), "account", "account")


def deal_revenue_bridge(deals: DataFrame, as_of: dt.date = DEFAULT.as_of) -> DataFrame:
    """Revenue of each DSP and complete quarter as that of the quarter before plus what its deals changed.

    A deal is new when it was never there before and returning when it was, but
    not in the quarter before. Deals in both quarters grow or decline; those that
    are gone take their revenue with them.
    """
    keys = ["dsp_group_name", *DEAL_KEYS]
    keyed = deal_keyed(deals).withColumn("dsp_group_name", fill_missing("advertiser", ("", "nan")))
    per_quarter = keyed.groupBy(*keys, "quarter").agg(F.coalesce(F.sum(cents("rev_gross")), F.lit(0)).alias("rev"))
    axis = axis_frame(deals).select("quarter", "prev_q")
    following = axis.select(F.col("prev_q").alias("quarter"), F.col("quarter").alias("next_q"))
    # One row per quarter of a deal, so these windows are short.
    w = Window.partitionBy(*keys).orderBy("quarter")
    rows = per_quarter.join(axis, "quarter").join(following, "quarter", "left").select(
        "*", F.lag("quarter").over(w).alias("was_q"), F.lag("rev").over(w).alias("was"), F.lead("quarter").over(w).alias("then_q"))
    both = F.coalesce(F.col("was_q") == F.col("prev_q"), F.lit(False))
    change = F.col("rev") - F.col("was")
    parts = {
        "new_deals": F.when(F.col("was_q").isNull(), F.col("rev")),
        "returning": F.when(F.col("was_q").isNotNull() & ~both, F.col("rev")),
        "growth": F.when(both & (change > 0), change),
        "decline": F.when(both & (change < 0), change),
        "revenue": F.col("rev"),
    }
    gone = ~F.coalesce(F.col("then_q") == F.col("next_q"), F.lit(False))
    here = F.struct("quarter", *[v.alias(k) for k, v in parts.items()], F.lit(0).alias("previous_revenue"), F.lit(0).alias("lost"))
    after = F.struct(F.col("next_q").alias("quarter"), *[F.lit(0).alias(k) for k in parts], F.col("rev").alias("previous_revenue"),
                     F.when(gone, -F.col("rev")).alias("lost"))
    moved = rows.select("dsp_group_name", F.explode(F.array(here, after)).alias("part")).select("dsp_group_name", "part.*")
    columns = ["previous_revenue", "new_deals", "returning", "growth", "decline", "lost", "revenue"]
    compared = axis.filter(F.col("prev_q").isNotNull() & quarter_complete("quarter", as_of)).select("quarter")
    return moved.join(compared, "quarter", "left_semi").groupBy("dsp_group_name", "quarter").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in columns])


def deal_keyed(deals: DataFrame) -> DataFrame:
    """Mart rows with the deal keys (account, name, id) merged: NULL and '' become ''."""
    return deals.select(*[blank_to_empty(k).alias(k) for k in DEAL_KEYS], *[c for c in deals.columns if c not in DEAL_KEYS])


def first_dsp(deals: DataFrame) -> DataFrame:
    """Per deal: the advertiser of its row in the earliest quarter with the highest revenue, NULL revenue last
    (then advertiser ascending, NULL last)."""
    order = F.struct(F.col("quarter"), F.col("rev_gross").isNull().alias("rev_null"), (-cents("rev_gross")).alias("neg_rev"), F.col("advertiser").isNull().alias("adv_null"),
                     F.col("advertiser"))
    return deal_keyed(deals).groupBy(*DEAL_KEYS).agg(F.min_by("advertiser", order).alias("first_dsp"))


def deal_overview(deals: DataFrame) -> DataFrame:
    """Per deal (account, name, id; NULL and '' merged): quarter rows and a total row with QTD growth."""
    keyed = deal_keyed(deals)
    sets = keyed.groupingSets([[*DEAL_KEYS, "quarter"], DEAL_KEYS], *DEAL_KEYS, "quarter").agg(
        F.grouping_id().alias("_gid"),
        F.sum(cents("rev_gross")).alias("_rev"),
        F.sum("impressions").alias("_imps"),
        F.sum("outgoing_bids").alias("_bids"),
        F.sum(cents("rev_qtd_current")).alias("_qc"),
        F.sum(cents("rev_qtd_prev_qtd")).alias("_qp"),
        F.sum(cents("rev_qtd_prev_year")).alias("_qy"),
    )
    out = sets.join(first_dsp(deals), DEAL_KEYS, "left")
    total = F.col("_gid") == 1
    qoq_pct, qoq_usd = growth("_qc", "_qp")
    yoy_pct, yoy_usd = growth("_qc", "_qy")
    return out.select(
        *DEAL_KEYS, "quarter", "first_dsp",
        _dbl("_rev").alias("revenue"),
        F.col("_imps").cast("long").alias("impressions"),
        F.col("_bids").cast("long").alias("bids"),
        F.when(total, _dbl("_qc")).alias("qtd"),
        F.when(total, qoq_pct).alias("qoq_pct"),
        F.when(total, qoq_usd).alias("qoq_usd"),
        F.when(total, yoy_pct).alias("yoy_pct"),
        F.when(total, yoy_usd).alias("yoy_usd"),
    )


def deal_totals(overview: DataFrame) -> DataFrame:
    return overview.filter(F.col("quarter").isNull())


def deal_search(overview: DataFrame, text: str | None = "  prime ") -> DataFrame:
    """Deal total rows whose keys or first DSP contain the search text (trimmed, case-insensitive)."""
    totals = deal_totals(overview).select(*DEAL_KEYS, "first_dsp", "revenue", "impressions", "bids", "qtd")
    return totals.filter(search_predicate([*DEAL_KEYS, "first_dsp"], text))


def view_totals(view: DataFrame, measures: Mapping[str, str] | None = None) -> DataFrame:
    """Exactly one row: the row count and each measure's total over the whole view (0 when empty)."""
    measures = measures or {"revenue": "double", "impressions": "long", "bids": "long"}
    aggs = [F.count(F.lit(1)).cast("long").alias("rows")]
    for m, t in measures.items():
        s = F.sum(cents(m)) if t == "double" else F.sum(m)
        aggs.append(F.coalesce(s, F.lit(0)).cast(t).alias(m))
    return view.agg(*aggs)


def deal_page(overview: DataFrame, page: int = 3, size: int = 50) -> DataFrame:
    """One page of the deal totals in display order (revenue descending, then keys ascending, NULL last)."""
    totals = deal_totals(overview)
    order = [F.col("revenue").desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in DEAL_KEYS]]
    return page_rows(totals, order, page, size).select("position", *DEAL_KEYS, "revenue")


def deal_metrics(deals: DataFrame) -> DataFrame:
    """Five metric rows per deal and quarter and in total; ratios from the sums of the same cell."""
    keyed = deal_keyed(deals)
    sets = keyed.groupingSets([[*DEAL_KEYS, "quarter"], DEAL_KEYS], *DEAL_KEYS, "quarter").agg(
        F.sum(cents("rev_gross")).alias("_rev"),
        F.sum("impressions").alias("_imps"),
        F.sum("outgoing_bids").alias("_bids"),
    )
    wide = sets.select(
        *DEAL_KEYS, "quarter",
        _dbl("_rev").alias("revenue"),
        _dbl("_imps").alias("impressions"),
        _dbl("_bids").alias("bids"),
        F.when(F.col("_bids") != 0, F.col("_imps") / F.col("_bids")).cast("double").alias("win_rate"),
        F.when(F.col("_imps") != 0, F.col("_rev").cast("double") * 1000 / F.col("_imps")).cast("double").alias("ecpm"),
    )
    return wide.unpivot([*DEAL_KEYS, "quarter"], ["revenue", "impressions", "bids", "win_rate", "ecpm"], "metric", "value")


def dsp_any_row_deals(deals: DataFrame, dsps: Iterable[str] = ("Avrelo",)) -> DataFrame:
    """Deals with any row of a selected DSP, keeping all their revenue (older selection rule)."""
    values = sorted(set(dsps))
    keyed = deal_keyed(deals)
    agg = keyed.groupBy(*DEAL_KEYS).agg(
        F.max(F.col("advertiser").isin(*values).cast("int")).alias("_hit"),
        F.sum(cents("rev_gross")).alias("_rev"),
        F.count_distinct("advertiser").alias("dsps"),
    )
    return agg.filter(F.col("_hit") == 1).select(*DEAL_KEYS, _dbl("_rev").alias("revenue"), F.col("dsps").cast("long"))


def dsp_menu_legacy(deals: DataFrame, oa: DataFrame) -> DataFrame:
    """Deal DSPs ranked by revenue, then DSPs found only in open auction, alphabetically (binary order)."""
    first = (
        deals.filter(F.col("advertiser").isNotNull())
        .groupBy("advertiser")
        .agg(F.sum(cents("rev_gross")).alias("_rev"))
        .withColumn("_block", F.lit(0))
    )
    only_oa = (
        oa.filter(F.col("advertiser").isNotNull()).select("advertiser").distinct()
        .join(first.select("advertiser"), "advertiser", "left_anti")
        .withColumn("_rev", F.lit(None).cast("decimal(38,2)"))
        .withColumn("_block", F.lit(1))
    )
    menu = first.unionByName(only_oa)
    # The menu holds one row per DSP, so a single ordered window stays small.
    w = Window.orderBy(F.col("_block"), F.col("_rev").desc_nulls_last(), F.col("advertiser"))
    return menu.select(
        F.col("advertiser").alias("dsp_group_name"),
        F.row_number().over(w).cast("long").alias("position"),
        F.when(F.col("_block") == 0, F.lit("deals")).otherwise(F.lit("open_auction")).alias("block"),
    )


def open_auction_overview(oa: DataFrame, axis_mart: DataFrame) -> DataFrame:
    """Per open-auction deal name: revenue per axis quarter, a total over all quarters, and QTD growth.

    The axis is the quarters of ``axis_mart`` (the deals mart), so the total
    can exceed the quarter columns.
    """
    df = oa.select(fill_missing("ad_name").alias("ad_name"), "quarter", "rev_gross", *[c for c in oa.columns if c.startswith("rev_qtd")])
    axis_df = axis_mart.filter(F.col("quarter").isNotNull()).select("quarter").distinct()
    per_q = (
        df.join(axis_df, "quarter", "left_semi")
        .groupBy("ad_name", "quarter")
        .agg(F.sum(cents("rev_gross")).alias("_rev"))
        .select("ad_name", "quarter", _dbl("_rev").alias("revenue"),
                *[F.lit(None).cast("double").alias(c) for c in ("qtd", "qoq_pct", "qoq_usd", "yoy_pct", "yoy_usd")])
    )
    tot = df.groupBy("ad_name").agg(
        F.sum(cents("rev_gross")).alias("_rev"),
        F.sum(cents("rev_qtd_current")).alias("_qc"),
        F.sum(cents("rev_qtd_prev_qtd")).alias("_qp"),
        F.sum(cents("rev_qtd_prev_year")).alias("_qy"),
    )
    qoq_pct, qoq_usd = growth("_qc", "_qp")
    yoy_pct, yoy_usd = growth("_qc", "_qy")
    tot = tot.select("ad_name", F.lit(None).cast("date").alias("quarter"), _dbl("_rev").alias("revenue"), _dbl("_qc").alias("qtd"),
                     qoq_pct.alias("qoq_pct"), qoq_usd.alias("qoq_usd"), yoy_pct.alias("yoy_pct"), yoy_usd.alias("yoy_usd"))
    return per_q.unionByName(tot)


def deal_head_tail(deals: DataFrame, min_deals: int = 25, coverage: float = 0.995, max_deals: int | None = None) -> DataFrame:
    """Per advertiser: top deals kept quarter by quarter, the long tail rolled into one row per quarter.

    A deal is (ad_name, deal_id); head deals follow the rank/coverage rule of
    ``head_entities``. Head plus tail revenue equals the input.
    """
    df = deals.select("advertiser", "quarter", "ad_name", "deal_id", cents("rev_gross").alias("rev"))
    entities = df.groupBy("advertiser", "ad_name", "deal_id").agg(F.sum("rev").alias("total"))
    head = head_entities(entities, ["advertiser"], ["ad_name", "deal_id"], "total", min_deals, coverage, max_deals)
    head = head.select("advertiser", "ad_name", "deal_id", F.lit(True).alias("_head"))
    flagged = join_null_safe(df, head, ["advertiser", "ad_name", "deal_id"], "left")
    is_head = F.coalesce(F.col("_head"), F.lit(False))
    head_rows = (
        flagged.filter(is_head)
        .groupBy("advertiser", "quarter", "ad_name", "deal_id")
        .agg(F.sum("rev").alias("_rev"))
        .select("advertiser", "quarter", "ad_name", "deal_id", F.lit(False).alias("is_tail"), _dbl("_rev").alias("revenue"),
                F.lit(None).cast("long").alias("tail_deals"))
    )
    tail = flagged.filter(~is_head)
    tail_counts = tail.groupBy("advertiser").agg(
        F.count_distinct(F.struct("ad_name", "deal_id")).cast("long").alias("tail_deals")
    )
    tail_rows = tail.groupBy("advertiser", "quarter").agg(F.sum("rev").alias("_rev"))
    tail_rows = join_null_safe(tail_rows, tail_counts, ["advertiser"], "left").select(
        "advertiser", "quarter", F.lit(None).cast("string").alias("ad_name"), F.lit(None).cast("string").alias("deal_id"),
        F.lit(True).alias("is_tail"), _dbl("_rev").alias("revenue"), "tail_deals",
    )
    return head_rows.unionByName(tail_rows)
