"""The report marts: small aggregates of the daily fact tables.

Each mart is one lazy plan over the sources. Date bounds are literals on the
raw ``date`` column, so they reach the Parquet scan; rule and lookup tables are
broadcast behind a size check; every aggregate sums exact decimals with
partial (map-side) aggregation before the shuffle, which also absorbs hot keys
such as one deal or DSP holding a large share of the rows.
"""

from __future__ import annotations

import datetime as dt
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from yieldlens.config import DEFAULT, Calendar
from yieldlens.functions.cleaning import (
    brand_of,
    clean_id,
    count_or_zero,
    fill_missing,
    money,
    sorted_id_list,
    usd_from_thousandths,
)
from yieldlens.functions.periods import (
    add_months,
    in_range,
    month_of,
    qtd_windows,
    quarter_of,
    quarter_start,
    rolling_week,
)
from yieldlens.operators.filters import scope_keep_nulls, scope_strict
from yieldlens.operators.rules import (
    attach_bidder_lookup,
    attach_channel_rules,
    attach_product_line,
    resolve_dsp,
)
from yieldlens.sources.tables import Sources

RESOLVED_COLUMNS = [
    "date", "bidder_id", "channel_id", "source_type", "product_type", "product_category", "deal_id",
    "deal_name", "adomain", "brand", "dsp_group_name", "business_line", "connection_type", "is_partner",
    "revenue", "total_response_bids", "total_impressions",
]


def resolve_responses(responses: DataFrame, src: Sources, with_line: bool = True) -> DataFrame:
    """Attach the resolved DSP, own business line, connection type, partner flag and brand.

    ``responses`` is the raw response fact, already filtered by the caller so
    the filters reach the scan. ``revenue`` is the exact USD decimal.
    """
    df = attach_bidder_lookup(responses, src.bidder_lookup)
    df = attach_channel_rules(df, src.channel_rules)
    df = df.withColumn(
        "dsp_group_name",
        resolve_dsp(F.col("cr_override_mode"), F.col("cr_dsp_override"), F.col("map_group"), F.col("map_name")),
    )
    if with_line:
        df = attach_product_line(df, src.product_rules, "product_type", "business_line")
    return df.select(
        "*",
        F.col("cr_connection_type").alias("connection_type"),
        F.col("cr_is_partner").alias("is_partner"),
        brand_of("adomain").alias("brand"),
        usd_from_thousandths("net_imp_paid").alias("revenue"),
    )


def resolved_responses(src: Sources) -> DataFrame:
    """Every bid response with its resolved DSP, own line, connection type, brand and USD revenue."""
    df = resolve_responses(src.bid_responses, src)
    return df.select(*[F.col(c).cast("double").alias(c) if c == "revenue" else F.col(c) for c in RESOLVED_COLUMNS])


def _direct_relabel(df: DataFrame, src: Sources, vocab) -> DataFrame:
    """After scoping, the connection becomes Direct where the channel's rule names the row's DSP."""
    df = attach_channel_rules(df, src.channel_rules)
    return df.withColumn(
        "connection_type",
        F.when(F.col("cr_direct_for_dsp") == F.col("dsp_group_name"), F.lit(vocab.direct_connection)).otherwise(
            F.col("connection_type")
        ),
    )


def commercial_activity(src: Sources, cal: Calendar = DEFAULT, date_from: dt.date | None = None, as_of: dt.date | None = None) -> DataFrame:
    """In-scope demand revenue and impressions per quarter, connection, line, category, DSP and channel.

    Reads ``date_from <= date < as_of``; keeps groups with positive revenue.
    """
    date_from = date_from or cal.date_from
    as_of = as_of or cal.as_of
    d = src.demand_daily.filter(in_range("date", date_from, as_of)).filter(scope_strict(cal.vocab))
    d = _direct_relabel(d, src, cal.vocab)
    keys = ["connection_type", "business_line", "product_category", "dsp_group_name", "channel_id"]
    agg = d.groupBy(quarter_of("date").alias("quarter"), *keys).agg(
        F.sum("revenue_gross").alias("_rev"), F.sum("total_impressions").alias("_imps")
    )
    return agg.filter(F.col("_rev") > 0).select(
        "quarter", *keys, money("_rev").alias("rev_gross"), count_or_zero("_imps").alias("impressions")
    )


def _qtd_sums(value: str, as_of: dt.date) -> list:
    w = qtd_windows(as_of)
    names = ("rev_qtd_current", "rev_qtd_prev_qtd", "rev_qtd_prev_year")
    return [
        F.sum(F.when(in_range("date", s, e), F.col(value))).alias(n)
        for n, (s, e) in zip(names, (w.current, w.prev_quarter, w.prev_year))
    ]


DEAL_KEYS = ["quarter", "advertiser", "business_line", "channel_id", "account", "ad_name", "deal_id"]
QTD_COLUMNS = ["rev_qtd_current", "rev_qtd_prev_qtd", "rev_qtd_prev_year"]


def consolidated_deals(src: Sources, cal: Calendar = DEFAULT, date_from: dt.date | None = None, as_of: dt.date | None = None,
                       date_to: dt.date | None = None) -> DataFrame:
    """Deal revenue, impressions, bids and day-matched QTD sums per quarter.

    Two branches: partner ledger rows outside open auction, and own private-market
    responses that are not partner traffic. Each branch keeps groups with
    positive bids at a grain that includes the product category, before the
    branches are merged to the output grain (so the floor applies per branch).
    The range is whole quarters from ``date_from``'s through ``as_of``'s.
    """
    as_of = as_of or cal.as_of
    start = quarter_start(date_from or cal.date_from)
    end = date_to or add_months(quarter_start(as_of), 3)
    vocab = cal.vocab
    period = in_range("date", start, end)

    ledger = src.partner_ledger.filter(period).filter(F.col("business_line") != F.lit(vocab.open_market_line)).select(
        "date",
        F.col("dsp_group_name").alias("advertiser"),
        "business_line", "channel_id", "account",
        F.col("deal_name").alias("ad_name"),
        "deal_id", "product_category", "revenue", "total_impressions", "total_response_bids",
    )
    raw = src.bid_responses.filter(period).filter(F.col("product_type").startswith(vocab.own_pmp_prefix)).filter(
        ~F.col("source_type").isin(*vocab.partner_source_types)
    )
    resp = resolve_responses(raw, src, with_line=False).filter(~F.col("is_partner")).select(
        "date",
        F.col("dsp_group_name").alias("advertiser"),
        F.lit(vocab.own_pmp_line).alias("business_line"),
        "channel_id",
        F.lit(None).cast("string").alias("account"),
        F.col("deal_name").alias("ad_name"),
        "deal_id", "product_category", "revenue", "total_impressions", "total_response_bids",
    )

    def branch(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(quarter_of("date").alias("quarter"), *DEAL_KEYS[1:], "product_category")
            .agg(
                F.sum("revenue").alias("rev"),
                F.sum("total_impressions").alias("imps"),
                F.sum("total_response_bids").alias("bids"),
                *_qtd_sums("revenue", as_of),
            )
            .filter(F.col("bids") > 0)
        )

    merged = branch(ledger).unionByName(branch(resp)).groupBy(*DEAL_KEYS).agg(
        F.sum("rev").alias("rev"),
        F.sum("imps").alias("imps"),
        F.sum("bids").alias("bids"),
        *[F.sum(c).alias(c) for c in QTD_COLUMNS],
    )
    return merged.select(
        *DEAL_KEYS,
        money("rev").alias("rev_gross"),
        count_or_zero("imps").alias("impressions"),
        count_or_zero("bids").alias("outgoing_bids"),
        *[money(c).alias(c) for c in QTD_COLUMNS],
    )


def open_auction(src: Sources, cal: Calendar = DEFAULT, date_from: dt.date | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Partner open-auction revenue per quarter, DSP and deal name, with day-matched QTD sums.

    No upper date bound: rows after the build date count in their quarter.
    """
    as_of = as_of or cal.as_of
    df = src.partner_ledger.filter(F.col("date") >= F.lit(date_from or cal.date_from)).filter(
        F.col("business_line") == F.lit(cal.vocab.open_market_line)
    )
    agg = df.groupBy(
        quarter_of("date").alias("quarter"),
        F.col("dsp_group_name").alias("advertiser"),
        F.col("deal_name").alias("ad_name"),
    ).agg(F.sum("revenue").alias("rev"), *_qtd_sums("revenue", as_of))
    return agg.filter(F.col("rev") > 0).select(
        "quarter", "advertiser", "ad_name", money("rev").alias("rev_gross"), *[money(c).alias(c) for c in QTD_COLUMNS]
    )


BRAND_KEYS = ["quarter", "dsp_group_name", "channel_id", "business_line", "connection_type", "brand"]


def brand_revenue(src: Sources, cal: Calendar = DEFAULT, date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    """Untrimmed brand revenue per quarter, DSP, channel, line, connection and brand (exact decimal ``rev``).

    Each branch keeps its groups above $1 before scoping and merging.
    """
    start = date_from or cal.brand_from
    end = date_to or add_months(quarter_start(cal.as_of), 3)
    period = in_range("date", start, end)
    ledger = src.partner_ledger.filter(period).select(
        "date", "dsp_group_name", "channel_id", "business_line", "connection_type",
        brand_of("adomain").alias("brand"), "revenue",
    )
    resp = resolve_responses(src.bid_responses.filter(period), src).filter(~F.col("is_partner")).select(
        "date", "dsp_group_name", "channel_id", "business_line", "connection_type", "brand", "revenue"
    )

    def branch(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(quarter_of("date").alias("quarter"), *BRAND_KEYS[1:])
            .agg(F.sum("revenue").alias("rev"))
            .filter(F.col("rev") > 1)
        )

    scoped = branch(ledger).unionByName(branch(resp)).filter(scope_keep_nulls(cal.vocab))
    return scoped.groupBy(*BRAND_KEYS).agg(F.sum("rev").alias("rev"))


def brand_coverage(src: Sources, cal: Calendar = DEFAULT, date_from: dt.date | None = None, date_to: dt.date | None = None,
                   share: float = 0.9) -> DataFrame:
    """Brand revenue trimmed, within each (quarter, DSP, channel, line, connection), to the brands
    that make up ``share`` of the group: a brand is kept while the revenue of the brands before it
    (largest first, then brand ascending with NULL last) is below ``share`` of the group total,
    so the brand that crosses the line is kept."""
    from yieldlens.operators.ranking import coverage_head

    rev = brand_revenue(src, cal, date_from, date_to)
    head = coverage_head(rev, BRAND_KEYS[:-1], "brand", "rev", share)
    return head.select(*BRAND_KEYS[:-1], F.col("brand").alias("adomain"), money("rev").alias("rev_gross"))


def brand_coverage_untrimmed(src: Sources, cal: Calendar = DEFAULT, share: float = 0.9) -> DataFrame:
    """Every brand of every group with the revenue before it and whether ``brand_coverage`` keeps it."""
    from yieldlens.operators.ranking import coverage_places

    placed = coverage_places(brand_revenue(src, cal), BRAND_KEYS[:-1], "brand", "rev", share)
    return placed.select(*BRAND_KEYS[:-1], F.col("brand").alias("adomain"), money("rev").alias("rev_gross"),
                         money("group_total").alias("group_revenue"), money("before").alias("revenue_before"), "kept")


def weekly_revenue(src: Sources, cal: Calendar = DEFAULT, as_of: dt.date | None = None) -> DataFrame:
    """In-scope demand revenue for the current and previous rolling seven-day weeks before ``as_of``."""
    as_of = as_of or cal.as_of
    d = src.demand_daily.filter(in_range("date", as_of - dt.timedelta(days=14), as_of)).filter(scope_strict(cal.vocab))
    d = _direct_relabel(d, src, cal.vocab)
    keys = ["connection_type", "business_line", "product_category", "dsp_group_name", "account", "channel_id"]
    agg = d.groupBy(rolling_week("date", as_of).alias("period"), *keys).agg(F.sum("revenue_gross").alias("_rev"))
    return agg.filter(F.col("_rev") > 0).select("period", *keys, money("_rev").alias("rev_gross"))


MONTHLY_KEYS = ["month", "business_line", "dsp_group_name", "account", "deal_name"]


def _baseline_range(cal: Calendar) -> Column:
    return in_range("date", cal.baseline_from, cal.baseline_to, end_inclusive=True)


def _followup_range(cal: Calendar) -> Column:
    return in_range("date", cal.prior_from, cal.prior_to, end_inclusive=True) | (F.col("date") >= F.lit(cal.cutover))


def _monthly_deal_revenue(src: Sources, cal: Calendar, *ranges: Column) -> DataFrame:
    """Monthly revenue and ids per line, DSP, account and deal, on its own for each of the date ranges, in one pass."""
    df = src.partner_ledger.filter(reduce(operator.or_, ranges)).filter(F.col("business_line") != F.lit(cal.vocab.house_line))
    in_ranges = F.array_compact(F.array(*[F.when(r, F.lit(i)) for i, r in enumerate(ranges)]))
    agg = df.withColumn("_range", F.explode(in_ranges) if len(ranges) > 1 else F.lit(0)).groupBy(
        "_range",
        month_of("date").alias("month"),
        "business_line",
        fill_missing("dsp_group_name", ("",)).alias("dsp_group_name"),
        fill_missing("account", ("", "nan")).alias("account"),
        "deal_name",
    ).agg(
        sorted_id_list(clean_id("deal_id"), empty_as_null=True).alias("deal_ids"),
        F.sum("revenue").alias("_rev"),
    )
    return agg.select(*MONTHLY_KEYS, "deal_ids", money("_rev").alias("revenue"))


def monthly_baseline(src: Sources, cal: Calendar = DEFAULT) -> DataFrame:
    """Monthly ledger revenue and cleaned deal-id lists per line, DSP, account and deal over the baseline."""
    return _monthly_deal_revenue(src, cal, _baseline_range(cal))


def monthly_followup(src: Sources, cal: Calendar = DEFAULT) -> DataFrame:
    """The baseline shape over the prior-year comparison range and everything from the cutover on."""
    return _monthly_deal_revenue(src, cal, _followup_range(cal))


def spliced_months(src: Sources, cal: Calendar = DEFAULT) -> DataFrame:
    """The baseline and the follow-up months from the cutover on, as their splice has them, from one pass over the ledger."""
    return _monthly_deal_revenue(src, cal, _baseline_range(cal), _followup_range(cal) & (month_of("date") >= F.lit(cal.cutover)))


NEW_DEAL_COLUMNS = [
    "deal_name", "activation_date", "dsp_group_name", "account", "business_line", "deal_ids",
    "revenue_since_activation", "active_days", "last_seen",
]


def deal_history(ledger: DataFrame, ids_since: dt.date | None = None) -> DataFrame:
    """Per deal name over all history: first and last date, distinct active days, rows, exact revenue,
    the attributes of one row on the latest date, and the list of raw ids (only of rows from ``ids_since`` on, if given)."""
    ids = F.col("deal_id") if ids_since is None else F.when(F.col("date") >= F.lit(ids_since), F.col("deal_id"))
    latest = F.max(F.struct("date", "business_line", "dsp_group_name", "account"))
    return ledger.groupBy("deal_name").agg(
        F.min("date").alias("first_seen"),
        F.max("date").alias("last_seen"),
        F.count_distinct("date").alias("active_days"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("revenue").alias("rev"),
        latest.alias("latest"),
        sorted_id_list(ids, empty_as_null=False).alias("deal_ids"),
    )


def new_deals(src: Sources, cal: Calendar = DEFAULT, since: dt.date | None = None, days: DataFrame | None = None) -> DataFrame:
    """Deals first seen on or after ``since`` whose latest line is tracked (not NULL, house or open market).

    Activation is the first date over all history, so the scan cannot be
    limited by date; attributes come together from one row on the latest date.
    All rows of a new deal are as recent, so ids of older rows are not gathered.
    With the stored ``days`` of all deals, these tell which deals are new, and
    only ledger rows from ``since`` on are read.
    """
    since = since or cal.since
    v = cal.vocab
    ledger = src.partner_ledger.select("deal_name", "date", "business_line", "dsp_group_name", "account", "revenue", "deal_id")
    if days is not None:
        names = days.groupBy(F.col("deal_name").alias("_name")).agg(F.min("date").alias("_first")).filter(F.col("_first") >= F.lit(since))
        ledger = ledger.filter(F.col("date") >= F.lit(since)).join(names, F.col("deal_name").eqNullSafe(F.col("_name")), "left_semi")
    hist = deal_history(ledger, since)
    out = hist.filter(F.col("first_seen") >= F.lit(since)).select(
        "deal_name",
        F.col("first_seen").alias("activation_date"),
        F.col("latest.dsp_group_name").alias("dsp_group_name"),
        F.col("latest.account").alias("account"),
        F.col("latest.business_line").alias("business_line"),
        "deal_ids",
        money("rev").alias("revenue_since_activation"),
        F.col("active_days").cast("long").alias("active_days"),
        "last_seen",
    )
    return out.filter(F.col("business_line").isNotNull() & ~F.col("business_line").isin(v.house_line, v.open_market_line))


def new_deal_daily(src: Sources, cal: Calendar = DEFAULT, since: dt.date | None = None, days: DataFrame | None = None) -> DataFrame:
    """Daily revenue of every deal name first seen on or after ``since``, whatever its line.

    Rows are reduced to (deal, day) first; the first-seen test is a window over
    those daily rows, so no raw row crosses the shuffle twice. The stored
    ``days`` of all deals take the place of the ledger.
    """
    since = since or cal.since
    daily = (
        (src.partner_ledger if days is None else days).filter(F.col("deal_name").isNotNull())
        .groupBy("deal_name", "date")
        .agg(F.sum("revenue").alias("_rev"))
    )
    first = F.min("date").over(Window.partitionBy("deal_name"))
    return (
        daily.withColumn("_first", first)
        .filter(F.col("_first") >= F.lit(since))
        .select("date", "deal_name", money("_rev").alias("revenue"))
    )
