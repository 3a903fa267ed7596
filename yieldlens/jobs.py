"""Runnable jobs: each takes a Spark session and a source folder and returns a DataFrame.

Every job reads the source tables under ``source_dir`` with their declared
schemas and runs with the report's default parameters. Jobs that store
results write under the session's shared store (see ``yieldlens.session``),
in a sub-folder per source folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from yieldlens.config import DEFAULT, Calendar
from yieldlens.plans import (
    brand_views,
    builds,
    campaign_views,
    checks,
    commercial_views,
    dashboard,
    deal_views,
    details,
    explore,
    exports,
    marts,
    report_views,
)
from yieldlens.session import materialize, store_path
from yieldlens.sources.snapshots import (
    read_csv_snapshot,
    read_latest_snapshot,
    write_csv_snapshot,
    write_dated_snapshot,
)
from yieldlens.sources.tables import Sources
from yieldlens.streaming import deal_days


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


def report_store(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Store folder of one source folder: a readable name plus a short hash of its full path."""
    base = os.path.basename(os.path.normpath(source_dir)) or "source"
    digest = hashlib.sha1(os.path.abspath(source_dir).encode("utf-8")).hexdigest()[:10]
    return store_path(spark, "reports", f"{base}-{digest}", *parts)


# Marts and source-level queries.

def resolved_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.resolved_responses(_src(spark, source_dir))


def commercial_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.commercial_activity(_src(spark, source_dir))


def consolidated_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.consolidated_deals(_src(spark, source_dir))


def open_auction(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.open_auction(_src(spark, source_dir))


def brand_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.brand_coverage(_src(spark, source_dir))


def brand_coverage_untrimmed(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.brand_coverage_untrimmed(_src(spark, source_dir))


def weekly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.weekly_revenue(_src(spark, source_dir))


def monthly_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.monthly_baseline(_src(spark, source_dir))


def monthly_followup(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.monthly_followup(_src(spark, source_dir))


def new_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.new_deals(_src(spark, source_dir))


def new_deal_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.new_deal_daily(_src(spark, source_dir))


def dsp_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return details.dsp_details(_src(spark, source_dir))


def dsp_details_single(spark: SparkSession, source_dir: str) -> DataFrame:
    return details.single_dsp_details(_src(spark, source_dir), "Avrelo")


def demand_base_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.demand_base_view(_src(spark, source_dir))


# Rows that the picker and the charts can take.
PICKER_ROWS, ALL_DSP_ROWS, EVOLUTION_ROWS = 10_000, 5_000_000, 1_000_000


def dsp_universe(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.dsp_universe(_src(spark, source_dir), cap=PICKER_ROWS)


def all_dsp_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.all_dsp_chart(_src(spark, source_dir), cap=ALL_DSP_ROWS)


def all_dsp_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.all_dsp_table(_src(spark, source_dir), cap=ALL_DSP_ROWS)


def time_evolution_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.time_evolution_chart(_src(spark, source_dir), cap=EVOLUTION_ROWS)


def time_evolution_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.time_evolution_table(_src(spark, source_dir), cap=EVOLUTION_ROWS)


def channel_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.channel_concentration(_src(spark, source_dir))


def bidder_lookup_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.bidder_lookup_conflicts(_src(spark, source_dir))


def correction_quarters(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.correction_quarters(_src(spark, source_dir))


def late_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.late_revenue_share(_src(spark, source_dir))


def unmapped_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.unmapped_revenue(_src(spark, source_dir))


def build_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.build_changes(_src(spark, source_dir))


def source_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.source_audit(_src(spark, source_dir), report_store(spark, source_dir, "repeated-rows"))


def deal_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.deal_lifecycle(_src(spark, source_dir))


# Views over marts. Marts that several jobs read are stored once per state of
# the source files. Those of the campaign views are aggregated in one pass over
# the ledger, into the checkpoint folder, and their branches read that copy.

def _stored(spark, source_dir, *names):
    return builds.stored_marts(_src(spark, source_dir), report_store(spark, source_dir, "marts"), list(names)).values()


def _deals(spark, source_dir):
    return next(iter(_stored(spark, source_dir, "consolidated_deals")))


def _brands(spark, source_dir):
    return next(iter(_stored(spark, source_dir, "brand_coverage")))


def _splice(spark, source_dir):
    return materialize(marts.spliced_months(_src(spark, source_dir)))


def _new_deals(spark, source_dir):
    """The new deals and their daily series; the ledger before the campaign is read only for the first date of every deal."""
    src = _src(spark, source_dir)
    days = materialize(deal_days.day_figures(src.partner_ledger))
    return materialize(marts.new_deals(src, days=days)), materialize(marts.new_deal_daily(src, days=days))


def dsp_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return deal_views.dsp_overview(_deals(spark, source_dir))


def account_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return deal_views.account_overview(_deals(spark, source_dir))


def period_variation(spark: SparkSession, source_dir: str) -> DataFrame:
    return deal_views.period_variation(_deals(spark, source_dir), DEFAULT.as_of)


def account_variation(spark: SparkSession, source_dir: str) -> DataFrame:
    return deal_views.account_variation(_deals(spark, source_dir), DEFAULT.as_of)


def deal_revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return deal_views.deal_revenue_bridge(_deals(spark, source_dir), DEFAULT.as_of)


def deal_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return deal_views.deal_overview(_deals(spark, source_dir))


def deal_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return deal_views.deal_metrics(_deals(spark, source_dir))


def deal_search(spark: SparkSession, source_dir: str) -> DataFrame:
    return deal_views.deal_search(deal_views.deal_overview(_deals(spark, source_dir)), "  prime ")


def view_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return deal_views.view_totals(deal_search(spark, source_dir))


def deal_page(spark: SparkSession, source_dir: str) -> DataFrame:
    return deal_views.deal_page(deal_views.deal_overview(_deals(spark, source_dir)), page=3, size=50)


def selected_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    selection = {"dsp": {"Avrelo", "Brimsa"}, "channel": set(), "business_line": {"Private Market - Exchange", "PMP Web - Own"}}
    return deal_views.selected_marts(_deals(spark, source_dir), selection)


def dsp_any_row_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    return deal_views.dsp_any_row_deals(_deals(spark, source_dir), {"Avrelo"})


def dsp_menu_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    return deal_views.dsp_menu_legacy(*_stored(spark, source_dir, "consolidated_deals", "open_auction"))


def open_auction_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return deal_views.open_auction_overview(*_stored(spark, source_dir, "open_auction", "consolidated_deals"))


def deal_head_tail(spark: SparkSession, source_dir: str) -> DataFrame:
    return deal_views.deal_head_tail(_deals(spark, source_dir), min_deals=25, coverage=0.995, max_deals=2000)


def commercial_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    return commercial_views.commercial_subtotals(marts.commercial_activity(_src(spark, source_dir)))


def commercial_group_page(spark: SparkSession, source_dir: str) -> DataFrame:
    return commercial_views.commercial_group_page(marts.commercial_activity(_src(spark, source_dir)), page=2, size=8)


def merged_line_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return commercial_views.merged_line_revenue(marts.commercial_activity(src), src.line_rules)


def commercial_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return commercial_views.commercial_pivot(marts.commercial_activity(src), src.line_rules, DEFAULT.as_of)


def weekly_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return commercial_views.weekly_change(marts.weekly_revenue(_src(spark, source_dir)), ["business_line"])


def weekly_change_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the weekly change export as one CSV file (the view has one row per line) and returns its rows."""
    export = commercial_views.weekly_change_export(weekly_change(spark, source_dir))
    write_csv_snapshot(export.coalesce(1), report_store(spark, source_dir, "exports", "weekly_change"))
    return export


def commercial_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the commercial view as CSV in display order and returns its cells as read back."""
    src = _src(spark, source_dir)
    return exports.commercial_export(marts.commercial_activity(src), src.line_rules, report_store(spark, source_dir, "exports", "commercial"))


def deal_metrics_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the metrics of every deal as CSV and returns its lines as read back."""
    return exports.deal_metrics_export(_deals(spark, source_dir), report_store(spark, source_dir, "exports", "deal_metrics"))


def brand_dsp_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return brand_views.brand_dsp_ranking(_brands(spark, source_dir))


def brand_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return brand_views.brand_overview(_brands(spark, source_dir), "Avrelo")


def brand_top_n(spark: SparkSession, source_dir: str) -> DataFrame:
    return brand_views.brand_top_n(_brands(spark, source_dir), 50)


def splice_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return _splice(spark, source_dir)


def reactivation_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    return campaign_views.reactivation_targets(_splice(spark, source_dir), ["deal_name"])


def reactivation_by_dsp(spark: SparkSession, source_dir: str) -> DataFrame:
    return campaign_views.reactivation_by_dsp(_splice(spark, source_dir))


def reactivation_followup(spark: SparkSession, source_dir: str) -> DataFrame:
    splice = _splice(spark, source_dir)
    return campaign_views.reactivation_followup(splice, campaign_views.reactivation_targets(splice))


def reactivation_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return campaign_views.reactivation_totals(reactivation_targets(spark, source_dir))


def new_deal_tracker(spark: SparkSession, source_dir: str) -> DataFrame:
    return campaign_views.new_deal_tracker(*_new_deals(spark, source_dir), ["dsp_group_name"])


def new_deal_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return campaign_views.new_deal_cohort(*_new_deals(spark, source_dir), dt.date(2026, 8, 1))


def new_deal_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return campaign_views.new_deal_kpis(marts.new_deals(_src(spark, source_dir)))


def new_deal_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return campaign_views.new_deal_trend(*_new_deals(spark, source_dir), ["dsp_group_name"])


def period_axis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The axes, read from the stored marts."""
    commercial, deals, oa, baseline, followup, new, daily = _stored(
        spark, source_dir, "commercial_activity", "consolidated_deals", "open_auction", "monthly_baseline", "monthly_followup", "new_deals", "new_deal_daily")
    return report_views.period_axis(commercial, deals, oa, campaign_views.splice_monthly(baseline, followup), new, daily)


def view_search(spark: SparkSession, source_dir: str) -> DataFrame:
    oa, deals, brands, new = _stored(spark, source_dir, "open_auction", "consolidated_deals", "brand_coverage", "new_deals")
    targets = campaign_views.reactivation_targets(_splice(spark, source_dir))
    return report_views.view_search([" TRAVEL ", "00001"], deal_views.open_auction_overview(oa, deals), brands, targets, new)


def facet_values(spark: SparkSession, source_dir: str) -> DataFrame:
    commercial, deals, oa, brands, new = _stored(
        spark, source_dir, "commercial_activity", "consolidated_deals", "open_auction", "brand_coverage", "new_deals")
    return report_views.facet_values(commercial, deals, oa, brands, _splice(spark, source_dir), new)


# Stored builds, snapshots and refreshes.

def report_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return builds.report_build(_src(spark, source_dir), report_store(spark, source_dir, "report"))


def mart_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, then read the stored deals mart back with its declared schema and stored build date."""
    store = report_store(spark, source_dir, "report")
    builds.report_build(_src(spark, source_dir), store)
    path, _ = builds.current_build(spark, store)
    return builds.read_mart(spark, path, "consolidated_deals")


def mart_csv_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the new-deals mart as a CSV snapshot and read it back with its types."""
    path = report_store(spark, source_dir, "csv", "new_deals")
    write_csv_snapshot(marts.new_deals(_src(spark, source_dir)), path)
    return read_csv_snapshot(spark, path, builds.MART_SCHEMAS["new_deals"])


def dated_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the weekly mart for two build dates as dated and current copies, then read the newest."""
    src = _src(spark, source_dir)
    root = report_store(spark, source_dir, "snapshots", "weekly_revenue")
    for day in (dt.date(2026, 8, 6), dt.date(2026, 8, 7)):
        write_dated_snapshot(marts.weekly_revenue(src, Calendar(as_of=day)), root, day)
    schema = StructType([*builds.MART_SCHEMAS["weekly_revenue"].fields, StructField("snapshot_date", DateType())])
    return read_latest_snapshot(spark, root, schema)


def quarter_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute the deals mart from 2026-04-01's quarter through the build date's into its partitioned table."""
    table = report_store(spark, source_dir, "partitioned", "consolidated_deals")
    out = builds.quarter_refresh(_src(spark, source_dir), table, dt.date(2026, 4, 1))
    return out.drop("as_of")


def view_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the marts, write every view of the build as CSV, and list what was written."""
    store = report_store(spark, source_dir, "exports")
    builds.report_build(_src(spark, source_dir), store)
    stored, _ = builds.load_marts(spark, store)
    path, _ = builds.current_build(spark, store)
    return exports.view_exports(stored, f"{path}/exports")


def deal_day_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored daily figures per deal up to date with the ledger and return them.

    A ledger that was written anew, so that its oldest file is another one, gets a new table.
    """
    ledger = f"{source_dir}/partner_ledger.parquet"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(ledger)
    written = files.agg(F.min("modificationTime").cast("double")).first()[0]
    store = report_store(spark, source_dir, "deal-days", str(written))
    deal_days.follow_ledger(spark, ledger, store)
    return deal_days.shown_days(deal_days.deal_days(spark, store))


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.dashboard_refresh(_src(spark, source_dir), report_store(spark, source_dir, "dashboard"))


def dashboard_from_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every view from the stored dashboard build, building it first if the store has none."""
    store = report_store(spark, source_dir, "dashboard")
    try:
        builds.current_build(spark, store)
    except FileNotFoundError:
        builds.report_build(_src(spark, source_dir), store)
    return dashboard.dashboard_from_snapshot(spark, store)


def legacy_report_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.legacy_report_build(_src(spark, source_dir), report_store(spark, source_dir, "legacy"), dsps=["Avrelo"])

