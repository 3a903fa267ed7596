"""Report builds: store the marts, reload them, refresh quarters and apply late corrections.

A build writes every mart into a fresh build folder under the store, with the
build date stored beside the rows, and only then releases it to readers; a
run that fails or is stopped therefore leaves the previous build in place. The four quarter-grained marts are stored partitioned by quarter,
so a correction run recomputes only the quarters that received late rows. It
publishes a new build as well. Superseded builds stay until their owner deletes
them.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from yieldlens.config import DEFAULT, Calendar
from yieldlens.functions.periods import add_months, quarter_start, quarters_through
from yieldlens.plans import marts
from yieldlens.plans.checks import bidder_lookup_conflicts, correction_quarters
from yieldlens.sources.schemas import columns_schema
from yieldlens.sources.snapshots import newest_release, path_exists, read_parquet, refresh_partitions, release
from yieldlens.sources.tables import Sources

MART_SCHEMAS: dict[str, StructType] = {
    "commercial_activity": columns_schema(
        "quarter date, connection_type string, business_line string, product_category string, dsp_group_name string, "
        "channel_id string, rev_gross double, impressions bigint"),
    "consolidated_deals": columns_schema(
        "quarter date, advertiser string, business_line string, channel_id string, account string, ad_name string, "
        "deal_id string, rev_gross double, impressions bigint, outgoing_bids bigint, rev_qtd_current double, "
        "rev_qtd_prev_qtd double, rev_qtd_prev_year double"),
    "open_auction": columns_schema(
        "quarter date, advertiser string, ad_name string, rev_gross double, rev_qtd_current double, "
        "rev_qtd_prev_qtd double, rev_qtd_prev_year double"),
    "brand_coverage": columns_schema(
        "quarter date, dsp_group_name string, channel_id string, business_line string, connection_type string, "
        "adomain string, rev_gross double"),
    "weekly_revenue": columns_schema(
        "period string, connection_type string, business_line string, product_category string, dsp_group_name string, "
        "account string, channel_id string, rev_gross double"),
    "monthly_baseline": columns_schema(
        "month date, business_line string, dsp_group_name string, account string, deal_name string, deal_ids string, "
        "revenue double"),
    "monthly_followup": columns_schema(
        "month date, business_line string, dsp_group_name string, account string, deal_name string, deal_ids string, "
        "revenue double"),
    "new_deals": columns_schema(
        "deal_name string, activation_date date, dsp_group_name string, account string, business_line string, "
        "deal_ids string, revenue_since_activation double, active_days bigint, last_seen date"),
    "new_deal_daily": columns_schema("date date, deal_name string, revenue double"),
}

MART_BUILDERS: dict[str, Callable[[Sources, Calendar], DataFrame]] = {
    "commercial_activity": lambda src, cal: marts.commercial_activity(src, cal),
    "consolidated_deals": lambda src, cal: marts.consolidated_deals(src, cal),
    "open_auction": lambda src, cal: marts.open_auction(src, cal),
    "brand_coverage": lambda src, cal: marts.brand_coverage(src, cal),
    "weekly_revenue": lambda src, cal: marts.weekly_revenue(src, cal),
    "monthly_baseline": lambda src, cal: marts.monthly_baseline(src, cal),
    "monthly_followup": lambda src, cal: marts.monthly_followup(src, cal),
    "new_deals": lambda src, cal: marts.new_deals(src, cal),
    "new_deal_daily": lambda src, cal: marts.new_deal_daily(src, cal),
}


@dataclass(frozen=True)
class QuarterMart:
    """A mart stored partitioned by quarter: its fact inputs and the date range it covers."""

    tables: tuple[str, ...]
    start: Callable[[Calendar], dt.date]
    end: Callable[[Calendar], dt.date | None]


def _quarter_end(cal: Calendar) -> dt.date:
    return add_months(quarter_start(cal.as_of), 3)


QUARTER_MARTS: dict[str, QuarterMart] = {
    "commercial_activity": QuarterMart(("demand_daily",), lambda c: c.date_from, lambda c: c.as_of),
    "consolidated_deals": QuarterMart(("partner_ledger", "bid_responses"), lambda c: quarter_start(c.date_from), _quarter_end),
    "open_auction": QuarterMart(("partner_ledger",), lambda c: c.date_from, lambda c: None),
    "brand_coverage": QuarterMart(("partner_ledger", "bid_responses"), lambda c: c.brand_from, _quarter_end),
}

# Spark leaves this file in a folder once all of a write is in place.
FINISHED = "_SUCCESS"
RULES_FOLDER = "rules/line_rules"
AS_OF = StructField("as_of", DateType())


def _write_mart(df: DataFrame, path: str, name: str, as_of: dt.date) -> None:
    out = df.withColumn("as_of", F.lit(as_of))
    writer = out.write.mode("overwrite")
    if name in QUARTER_MARTS:
        writer = writer.partitionBy("quarter")
    writer.parquet(path)
    if name in QUARTER_MARTS and read_stored(df.sparkSession, path, name).isEmpty():
        # A partitioned write of no rows leaves no file, and so no schema for other readers.
        empty = df.sparkSession.createDataFrame([], out.drop("quarter").schema)
        empty.coalesce(1).write.mode("overwrite").parquet(f"{path}/quarter=__HIVE_DEFAULT_PARTITION__")


def read_mart(spark: SparkSession, build_path: str, name: str) -> DataFrame:
    """A stored mart with its declared schema plus the stored ``as_of``."""
    return read_stored(spark, f"{build_path}/{name}", name)


def read_stored(spark: SparkSession, table_path: str, name: str) -> DataFrame:
    """A stored mart table at ``table_path`` with the mart's declared schema plus ``as_of``."""
    schema = StructType(list(MART_SCHEMAS[name].fields) + [AS_OF])
    return read_parquet(spark, table_path, schema)


def current_build(spark: SparkSession, store: str) -> tuple[str, dt.date]:
    """Folder and build date of the store's current build."""
    current = newest_release(spark, store)
    if not current:
        raise FileNotFoundError(f"no report build under {store}")
    return f"{store}/{current['folder']}", current["as_of"]


def _new_build(cal: Calendar) -> str:
    return f"build-{cal.as_of.isoformat()}-{uuid.uuid4().hex[:12]}"


def report_build(src: Sources, store: str, cal: Calendar = DEFAULT, names: list[str] | None = None) -> DataFrame:
    """Compute and store the nine marts for ``cal.as_of``; returns (mart, rows, as_of).

    Lookup keys listed more than once multiply revenue, so they are logged first.

    Each mart is one Spark write; any failure aborts before the build is
    released, so readers keep the previous one.
    """
    spark = src.spark
    names = names or list(MART_BUILDERS)
    conflicts = bidder_lookup_conflicts(src).count()
    if conflicts:
        logging.getLogger(__name__).warning("%d keys of bidder_lookup are listed more than once", conflicts)
    build = _new_build(cal)
    path = f"{store}/{build}"
    for name in names:
        _write_mart(MART_BUILDERS[name](src, cal), f"{path}/{name}", name, cal.as_of)
    # The line rules travel with the build, so views can be rebuilt from the store alone.
    src.line_rules.write.mode("overwrite").parquet(f"{path}/{RULES_FOLDER}")
    release(spark, store, build, cal.as_of)
    return mart_counts(spark, path, names, cal.as_of)


def mart_counts(spark: SparkSession, build_path: str, names: list[str], as_of: dt.date | None = None) -> DataFrame:
    rows = [(n, read_mart(spark, build_path, n).count(), as_of) for n in names]
    return spark.createDataFrame(rows, "mart string, rows bigint, as_of date")


def load_marts(spark: SparkSession, store: str) -> tuple[dict[str, DataFrame], dt.date]:
    """All stored marts of the current build (without the ``as_of`` column) and the stored build date."""
    path, as_of = current_build(spark, store)
    return {n: read_mart(spark, path, n).drop("as_of") for n in MART_BUILDERS}, as_of


def stored_marts(src: Sources, store: str, names: list[str], cal: Calendar = DEFAULT) -> dict[str, DataFrame]:
    """Marts for views, each computed once for a build date and state of the source files and then read from the store."""
    out = {}
    for name in names:
        kept = f"{store}/{cal.as_of.isoformat()}-{src.version()}/{name}"
        if not newest_release(src.spark, kept):
            report_build(src, kept, cal, [name])
        out[name] = read_mart(src.spark, current_build(src.spark, kept)[0], name).drop("as_of")
    return out


def _quarter_predicate(quarters: list[dt.date]):
    pred = F.lit(False)
    for q in quarters:
        pred = pred | ((F.col("date") >= F.lit(q)) & (F.col("date") < F.lit(add_months(q, 3))))
    return pred


def _in_mart_range(q: dt.date, spec: QuarterMart, cal: Calendar) -> bool:
    end = spec.end(cal)
    return add_months(q, 3) > spec.start(cal) and (end is None or q < end)


def refresh_quarters(src: Sources, table_path: str, name: str, quarters: list[dt.date], cal: Calendar = DEFAULT) -> list[dt.date]:
    """Recompute the given quarters of a quarter-partitioned mart and replace their partitions.

    Quarters outside the mart's range are skipped; a refreshed quarter that
    now has no rows is left empty, not stale. Returns the refreshed quarters.
    """
    spec = QUARTER_MARTS[name]
    todo = sorted(q for q in set(quarters) if _in_mart_range(q, spec, cal))
    if not todo:
        return []
    restricted = src.restricted({t: _quarter_predicate(todo) for t in spec.tables})
    df = MART_BUILDERS[name](restricted, cal).withColumn("as_of", F.lit(cal.as_of))
    refresh_partitions(df, table_path, "quarter", todo)
    return todo


def quarter_refresh(src: Sources, table_path: str, refresh_from: dt.date = dt.date(2026, 4, 1), cal: Calendar = DEFAULT,
                    name: str = "consolidated_deals") -> DataFrame:
    """Recompute a quarter-partitioned mart from ``refresh_from``'s quarter through the build date's quarter.

    The table is built in full first unless an earlier full build of it was
    finished. Returns the whole stored table after the refresh.
    """
    spark = src.spark
    if not path_exists(spark, f"{table_path}/{FINISHED}"):
        _write_mart(MART_BUILDERS[name](src, cal), table_path, name, cal.as_of)
    refresh_quarters(src, table_path, name, quarters_through(refresh_from, cal.as_of), cal)
    return read_stored(spark, table_path, name)


def correction_refresh(src: Sources, store: str, since: dt.datetime, cal: Calendar = DEFAULT) -> DataFrame:
    """Publish a new build with the rows ingested since ``since``, for the build date of the current one.

    The quarter-partitioned marts recompute only the quarters of their input
    tables that received new rows and take the others from the current build; the
    other marts are rebuilt in full. A stopped run leaves the current build as it
    was. Returns (mart, rows) of the new build.
    """
    spark = src.spark
    old, as_of = current_build(spark, store)
    cal = replace(cal, as_of=as_of)
    build = _new_build(cal)
    path = f"{store}/{build}"
    late: dict[str, set[dt.date]] = {}
    for r in correction_quarters(src, since).select("table_name", "quarter").collect():
        late.setdefault(r["table_name"], set()).add(r["quarter"])
    for name, builder in MART_BUILDERS.items():
        if name not in QUARTER_MARTS:
            _write_mart(builder(src, cal), f"{path}/{name}", name, as_of)
            continue
        spec = QUARTER_MARTS[name]
        quarters = sorted(q for t in spec.tables for q in late.get(t, ()) if _in_mart_range(q, spec, cal))
        stays = read_mart(spark, old, name).drop("as_of").filter(F.col("quarter").isNull() | ~F.col("quarter").isin(quarters))
        anew = builder(src.restricted({t: _quarter_predicate(quarters) for t in spec.tables}), cal)
        _write_mart(stays.unionByName(anew) if quarters else stays, f"{path}/{name}", name, as_of)
    read_parquet(spark, f"{old}/{RULES_FOLDER}").write.parquet(f"{path}/{RULES_FOLDER}")
    release(spark, store, build, cal.as_of)
    return mart_counts(spark, path, list(MART_BUILDERS)).select("mart", "rows")
