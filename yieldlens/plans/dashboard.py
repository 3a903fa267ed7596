"""The dashboard: every view for one selection, computed from a set of marts and stored.

Views are computed from marts only (fresh or reloaded), so a dashboard can be
rebuilt from a stored build without touching the source tables. A selection
(DSP, channel, business line) is applied to each mart's rows before any view
aggregates them; period axes come from the unfiltered marts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlens.config import DEFAULT, Calendar
from yieldlens.functions.periods import month_start
from yieldlens.operators.filters import apply_selection
from yieldlens.plans import brand_views, campaign_views, commercial_views, deal_views, report_views
from yieldlens.plans.builds import RULES_FOLDER, current_build, load_marts, read_mart, report_build
from yieldlens.sources.snapshots import read_parquet
from yieldlens.sources.tables import Sources

# Mart column behind each selection facet; a mart without the column ignores the facet.
FIELD_MAPS: dict[str, dict[str, str]] = {
    "commercial_activity": {"dsp": "dsp_group_name", "channel": "channel_id", "business_line": "business_line"},
    "consolidated_deals": {"dsp": "advertiser", "channel": "channel_id", "business_line": "business_line"},
    "open_auction": {"dsp": "advertiser"},
    "brand_coverage": {"dsp": "dsp_group_name", "channel": "channel_id", "business_line": "business_line"},
    "weekly_revenue": {"dsp": "dsp_group_name", "channel": "channel_id", "business_line": "business_line"},
    "monthly_baseline": {"dsp": "dsp_group_name", "business_line": "business_line"},
    "monthly_followup": {"dsp": "dsp_group_name", "business_line": "business_line"},
    "new_deals": {"dsp": "dsp_group_name", "business_line": "business_line"},
    "new_deal_daily": {},
}


def select_marts(m: Mapping[str, DataFrame], selection: Mapping[str, Iterable[str]] | None) -> dict[str, DataFrame]:
    """Apply one selection to every mart's rows."""
    selection = selection or {}
    return {n: apply_selection(df, selection, FIELD_MAPS.get(n, {})) for n, df in m.items()}


def views(m: Mapping[str, DataFrame], line_rules: DataFrame, cal: Calendar = DEFAULT,
          selection: Mapping[str, Iterable[str]] | None = None) -> dict[str, Callable[[], DataFrame]]:
    """Every dashboard view as a lazily built DataFrame, for one selection."""
    s = select_marts(m, selection)
    splice = campaign_views.splice_monthly(s["monthly_baseline"], s["monthly_followup"], cal)
    full_splice = campaign_views.splice_monthly(m["monthly_baseline"], m["monthly_followup"], cal)

    def overview():
        return deal_views.deal_overview(s["consolidated_deals"])

    def targets():
        return campaign_views.reactivation_targets(splice, cal=cal)

    return {
        "commercial_pivot": lambda: commercial_views.commercial_pivot(s["commercial_activity"], line_rules, cal.as_of),
        "commercial_subtotals": lambda: commercial_views.commercial_subtotals(s["commercial_activity"]),
        "merged_line_revenue": lambda: commercial_views.merged_line_revenue(s["commercial_activity"], line_rules),
        "dsp_overview": lambda: deal_views.dsp_overview(s["consolidated_deals"]),
        "account_overview": lambda: deal_views.account_overview(s["consolidated_deals"], cal.vocab.curated_line),
        "period_variation": lambda: deal_views.period_variation(
            s["consolidated_deals"], cal.as_of, deal_views.axis_frame(m["consolidated_deals"])),
        "account_variation": lambda: deal_views.account_variation(s["consolidated_deals"], cal.as_of, cal.vocab.curated_line),
        "deal_revenue_bridge": lambda: deal_views.deal_revenue_bridge(s["consolidated_deals"], cal.as_of),
        "deal_overview": overview,
        "deal_metrics": lambda: deal_views.deal_metrics(s["consolidated_deals"]),
        "deal_head_tail": lambda: deal_views.deal_head_tail(s["consolidated_deals"]),
        "open_auction_overview": lambda: deal_views.open_auction_overview(s["open_auction"], m["consolidated_deals"]),
        "brand_dsp_ranking": lambda: brand_views.brand_dsp_ranking(s["brand_coverage"]),
        "brand_overview": lambda: brand_views.brand_overview(s["brand_coverage"]),
        "brand_top_n": lambda: brand_views.brand_top_n(s["brand_coverage"]),
        "weekly_change": lambda: commercial_views.weekly_change(s["weekly_revenue"]),
        "reactivation_targets": targets,
        "reactivation_followup": lambda: campaign_views.reactivation_followup(splice, targets(), cal=cal),
        "reactivation_totals": lambda: campaign_views.reactivation_totals(targets()),
        "reactivation_by_dsp": lambda: campaign_views.reactivation_by_dsp(splice),
        "new_deal_cohort": lambda: campaign_views.new_deal_cohort(
            s["new_deals"], m["new_deal_daily"], month_start(cal.as_of)),
        "new_deal_tracker": lambda: campaign_views.new_deal_tracker(s["new_deals"], m["new_deal_daily"]),
        "new_deal_kpis": lambda: campaign_views.new_deal_kpis(s["new_deals"]),
        "new_deal_trend": lambda: campaign_views.new_deal_trend(s["new_deals"], m["new_deal_daily"]),
        "period_axis": lambda: report_views.period_axis(m["commercial_activity"], m["consolidated_deals"], m["open_auction"],
                                                        full_splice, m["new_deals"], m["new_deal_daily"]),
        "facet_values": lambda: report_views.facet_values(m["commercial_activity"], m["consolidated_deals"], m["open_auction"],
                                                          m["brand_coverage"], full_splice, m["new_deals"]),
    }


def store_views(spark: SparkSession, build_path: str, m: Mapping[str, DataFrame], line_rules: DataFrame, cal: Calendar,
                selection: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    """Compute and write every view under the build folder; returns (view, rows)."""
    counts = []
    for name, make in views(m, line_rules, cal, selection).items():
        path = f"{build_path}/views/{name}"
        make().write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "view string, rows bigint")


def dashboard_refresh(src: Sources, store: str, cal: Calendar = DEFAULT,
                      selection: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    """Nightly run: build and store the marts and the rules they use, then every view for the selection."""
    spark = src.spark
    report_build(src, store, cal)
    path, _ = current_build(spark, store)
    m, _ = load_marts(spark, store)
    return store_views(spark, path, m, read_parquet(spark, f"{path}/{RULES_FOLDER}"), cal, selection)


def dashboard_from_snapshot(spark: SparkSession, store: str, selection: Mapping[str, Iterable[str]] | None = None,
                            cal: Calendar | None = None) -> DataFrame:
    """Rebuild every view from the stored marts and rules of the current build, using the stored build date."""
    path, as_of = current_build(spark, store)
    cal = cal or Calendar(as_of=as_of)
    m, _ = load_marts(spark, store)
    return store_views(spark, path, m, read_parquet(spark, f"{path}/{RULES_FOLDER}"), cal, selection)


def legacy_report_build(src: Sources, store: str, cal: Calendar = DEFAULT, dsps: Iterable[str] = ()) -> DataFrame:
    """The older three-view build: DSP overview, deal totals and open-auction totals, plus the DSP menu.

    Selecting DSPs keeps whole entities that have any row of a selected DSP,
    with all of their revenue (not only the selected DSPs' rows).
    """
    spark = src.spark
    report_build(src, store, cal, names=["consolidated_deals", "open_auction"])
    path, _ = current_build(spark, store)
    m = {n: read_mart(spark, path, n).drop("as_of") for n in ("consolidated_deals", "open_auction")}
    deals, oa = m["consolidated_deals"], m["open_auction"]
    chosen = sorted(set(dsps))
    if chosen:
        keys = deal_views.DEAL_KEYS
        hit = deal_views.dsp_any_row_deals(deals, chosen).select(*keys)
        deals = deal_views.deal_keyed(deals).join(hit, keys, "left_semi")
        oa_hit = oa.filter(F.col("advertiser").isin(*chosen)).select("ad_name").distinct()
        oa = oa.join(oa_hit, oa["ad_name"].eqNullSafe(oa_hit["ad_name"]), "left_semi")
    legacy = {
        "dsp_overview": deal_views.dsp_overview(deals),
        "deal_overview": deal_views.deal_overview(deals),
        "open_auction_overview": deal_views.open_auction_overview(oa, m["consolidated_deals"]),
        "dsp_menu": deal_views.dsp_menu_legacy(m["consolidated_deals"], m["open_auction"]),
    }
    counts = []
    for name, df in legacy.items():
        out = f"{path}/legacy/{name}"
        df.write.mode("overwrite").parquet(out)
        counts.append((name, spark.read.parquet(out).count()))
    return spark.createDataFrame(counts, "view string, rows bigint")
