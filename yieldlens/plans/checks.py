"""Input checks and lifecycle summaries that run before or beside the marts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlens.functions.cleaning import count_or_zero, money, usd_from_thousandths
from yieldlens.functions.periods import quarter_of
from yieldlens.operators.rules import attach_bidder_lookup, attach_channel_rules, attach_product_line, resolve_dsp
from yieldlens.plans.marts import consolidated_deals, deal_history
from yieldlens.session import materialize
from yieldlens.sources.schemas import FACT_TABLES
from yieldlens.sources.tables import Sources

# Time of the previous build: rows ingested at or after it are new.
DEFAULT_SINCE = dt.datetime(2026, 8, 7, 0, 0, 0)


def bidder_lookup_conflicts(src: Sources) -> DataFrame:
    """Lookup keys listed more than once; an empty result means the lookup is safe to join."""
    return (
        src.bidder_lookup.groupBy("bidder_id", "channel_name")
        .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("dsp_group_name").alias("dsp_groups"))
        .filter(F.col("entries") >= 2)
        .select("bidder_id", "channel_name", F.col("entries").cast("long"), F.col("dsp_groups").cast("long"))
    )


def ntz(moment: dt.datetime):
    """A wall-clock timestamp literal without a zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def new_rows(src: Sources, since: dt.datetime = DEFAULT_SINCE, tables=FACT_TABLES) -> DataFrame:
    """(table_name, date) of every fact row ingested at or after ``since``."""
    parts = [
        src.table(t).filter(F.col("ingested_at") >= ntz(since)).select(F.lit(t).alias("table_name"), "date")
        for t in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def correction_quarters(src: Sources, since: dt.datetime = DEFAULT_SINCE, tables=FACT_TABLES) -> DataFrame:
    """Quarters of each fact table holding rows ingested since the previous build."""
    return (
        new_rows(src, since, tables)
        .groupBy("table_name", quarter_of("date").alias("quarter"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("new_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


# USD revenue of one row of each fact table.
FACT_REVENUE = {
    "bid_responses": lambda: usd_from_thousandths("net_imp_paid"),
    "partner_ledger": lambda: F.col("revenue"),
    "enriched_responses": lambda: F.col("revenue"),
    "demand_daily": lambda: F.col("revenue_gross"),
}


def late_revenue_share(src: Sources, since: dt.datetime = DEFAULT_SINCE, tables=FACT_TABLES) -> DataFrame:
    """How much of each fact table's quarter arrived since the previous build.

    Per table and quarter of the row date: all rows and their revenue, the rows
    ingested at or after ``since`` and their revenue, the late share of the
    quarter's revenue (NULL when the quarter's revenue is 0), and the largest
    delay in days between a late row's date and its arrival. A correction run
    sized by this reads only the quarters with late rows. Each table is read
    once, with the late sums taken beside the totals in the same aggregation.
    """
    parts = []
    for t in tables:
        late = F.col("ingested_at") >= ntz(since)
        parts.append(src.table(t).select(
            F.lit(t).alias("table_name"), "date", late.alias("_late"), FACT_REVENUE[t]().cast("decimal(38,9)").alias("_rev"),
            F.date_diff(F.to_date("ingested_at"), F.col("date")).alias("_delay"),
        ))
    rows = reduce(DataFrame.unionByName, parts)
    agg = rows.groupBy("table_name", quarter_of("date").alias("quarter")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if("_late").alias("_late_rows"),
        F.coalesce(F.sum("_rev"), F.lit(0)).alias("_all"),
        F.coalesce(F.sum(F.when(F.col("_late"), F.col("_rev"))), F.lit(0)).alias("_new"),
        F.max(F.when(F.col("_late"), F.col("_delay"))).alias("max_days_late"),
    )
    return agg.select(
        "table_name", "quarter",
        F.col("_rows").cast("long").alias("rows"),
        F.col("_late_rows").cast("long").alias("late_rows"),
        money("_all").alias("revenue"),
        money("_new").alias("late_revenue"),
        F.when(F.col("_all") != 0, F.col("_new").cast("double") / F.col("_all").cast("double")).alias("late_share"),
        F.col("max_days_late").cast("int").alias("max_days_late"),
    )


def deal_lifecycle(src: Sources) -> DataFrame:
    """First and last date, distinct active days, rows and revenue of every ledger deal name."""
    hist = deal_history(src.partner_ledger.select("deal_name", "date", "business_line", "dsp_group_name", "account", "revenue", "deal_id"))
    return hist.select(
        "deal_name", "first_seen", "last_seen",
        F.col("active_days").cast("long").alias("active_days"),
        F.col("rows").cast("long").alias("rows"),
        money("rev").alias("revenue"),
    )


def unmapped_revenue(src: Sources) -> DataFrame:
    """Response revenue without a DSP, connection type or business line, per entry missing from the lookup and rules.

    Responses are summed per bidder, channel and product type before anything is
    joined, so a lookup key that is listed twice counts its rows once.
    """
    keys = ["bidder_id", "channel_id", "product_type"]
    sums = src.bid_responses.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(usd_from_thousandths("net_imp_paid")), F.lit(0)).alias("rev"))
    ruled = attach_channel_rules(sums, src.channel_rules).filter(~F.col("cr_is_partner"))
    dsp = resolve_dsp(F.col("cr_override_mode"), F.col("cr_dsp_override"), F.col("map_group"), F.col("map_name"))
    mapped = attach_bidder_lookup(ruled, src.bidder_lookup).groupBy(*keys, "rows", "rev", "cr_connection_type").agg(F.max(dsp).alias("dsp"))
    found = materialize(attach_product_line(mapped, src.product_rules))
    total = found.agg(F.sum("rev")).first()[0]

    def gap(name: str, missing: str, used: list[str]) -> Column:
        entry = [(F.col(k) if k in used else F.lit(None).cast("string")).alias(k) for k in keys]
        return F.when(F.col(missing).isNull(), F.struct(F.lit(name).alias("gap"), *entry))

    gaps = F.array(gap("dsp", "dsp", keys[:2]), gap("connection", "cr_connection_type", keys[1:2]), gap("line", "business_line", keys[2:]))
    summed = found.select(F.explode(gaps).alias("at"), "rows", "rev").filter("at is not null").groupBy("at").agg(
        F.sum("rows").cast("long").alias("rows"), F.sum("rev").alias("rev"))
    share = F.col("rev").cast("double") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return summed.select("at.*", "rows", money("rev").alias("revenue"), share.alias("share"))


def mart_changes(old: DataFrame, new: DataFrame, keys: list[str], measures: list[str], revenue: str) -> DataFrame:
    """Keys that only one version of a mart has or whose measures differ, with the revenue of both versions."""
    sides = old.select(*keys, F.struct(*measures).alias("old"), F.lit(None).alias("new")).unionByName(
        new.select(*keys, F.lit(None).alias("old"), F.struct(*measures).alias("new")))
    both = sides.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    was, now = F.col(f"old.{revenue}"), F.col(f"new.{revenue}")
    difference = F.round(F.coalesce(now, F.lit(0.0)) - F.coalesce(was, F.lit(0.0)), 2)
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *keys, change.alias("change"), was.alias("old_revenue"), now.alias("new_revenue"), difference.alias("revenue_change"))


def build_changes(src: Sources, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Deals whose figures the rows ingested since the previous build change."""
    earlier = src.restricted({t: F.col("ingested_at") < ntz(since) for t in ("partner_ledger", "bid_responses")})
    keys = ["quarter", "advertiser", "business_line", "channel_id", "account", "ad_name", "deal_id"]
    return mart_changes(consolidated_deals(earlier), consolidated_deals(src), keys, ["rev_gross", "impressions", "outgoing_bids"], "rev_gross")


def repeated_rows(rows: DataFrame) -> DataFrame:
    """Rows of a fact table that were loaded more than once, each once with its number of ``copies``.

    Rows are the same if all columns but the time of arrival agree, NULL with NULL.
    """
    same = [c for c in rows.columns if c != "ingested_at"]
    return rows.groupBy(*same).agg(F.count("*").alias("copies")).filter("copies > 1")


def source_audit(src: Sources, folder: str, tables=FACT_TABLES) -> DataFrame:
    """Per fact table and quarter: rows, those loaded more than once with the revenue they add, and days without data.

    The repeated rows of each table are stored under ``folder`` for review.
    Quarters between a table's first and last date appear also without rows.
    """
    parts = []
    for t in tables:
        repeated_rows(src.table(t)).write.mode("overwrite").parquet(f"{folder}/{t}")
        surplus = F.col("copies") - 1
        again = src.spark.read.parquet(f"{folder}/{t}").groupBy(quarter_of("date").alias("quarter")).agg(
            F.sum(surplus).alias("repeated_rows"), F.sum(FACT_REVENUE[t]() * surplus).alias("_rev"))
        # One row per date.
        days = materialize(src.table(t).groupBy("date").agg(F.count("*").alias("n")))
        span = days.agg(F.min("date").alias("first"), F.max("date").alias("last")).filter("first is not null")
        quarters = span.select("*", F.explode(F.sequence(quarter_of("first"), quarter_of("last"), F.expr("interval 3 months"))).alias("quarter"))
        filled = days.groupBy(quarter_of("date").alias("quarter")).agg(F.sum("n").alias("rows"), F.count("*").alias("_days"))
        length = F.date_diff(F.least("last", F.date_sub(F.add_months("quarter", 3), 1)), F.greatest("first", "quarter")) + 1
        parts.append(quarters.join(filled, "quarter", "left").join(again, "quarter", "left").select(
            F.lit(t).alias("table_name"), "quarter",
            count_or_zero("rows").alias("rows"), count_or_zero("repeated_rows").alias("repeated_rows"),
            money(F.coalesce("_rev", F.lit(0))).alias("repeated_revenue"),
            (length - F.coalesce("_days", F.lit(0))).cast("long").alias("missing_days")))
    return reduce(DataFrame.unionByName, parts)
