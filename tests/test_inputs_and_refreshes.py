"""Inputs that are wrong or empty, rules that change, and refreshes that were stopped."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.conftest import data_dir
from yieldlens.config import DEFAULT
from yieldlens.operators.rules import attach_product_line
from yieldlens.plans import builds, checks, commercial_views, deal_views, marts
from yieldlens.sources.tables import Sources


@pytest.fixture(scope="module")
def src(spark):
    return Sources(spark, data_dir("sf0.001"))


def rows(df):
    return Counter(map(str, df.collect()))


def test_missing_column_is_an_error(spark, src, tmp_path):
    src.demand_daily.drop("revenue_gross").write.parquet(f"{tmp_path}/demand_daily.parquet")
    with pytest.raises(ValueError, match="revenue_gross"):
        _ = Sources(spark, str(tmp_path)).demand_daily


def test_restrictions_add_up(src):
    none = src.restricted({"demand_daily": F.lit(False)}).restricted({"demand_daily": F.col("date") > dt.date(2025, 1, 1)})
    assert none.demand_daily.count() == 0


def test_longest_prefix_wins_and_new_rules_apply_at_once(spark, tmp_path):
    types = spark.createDataFrame([("Zed",), ("Web X",), ("Web PMP",), (None,)], "product_type string")
    path = str(tmp_path / "rules")
    for rules, expected in (([("", "Rest"), ("Web", "W"), ("Web PMP", "P")], ["Rest", "W", "P", None]), ([("Web", "V")], [None, "V", "V", None])):
        spark.createDataFrame(rules, "product_prefix string, business_line string").write.mode("overwrite").parquet(path)
        found = {r.product_type: r.business_line for r in attach_product_line(types, spark.read.parquet(path)).collect()}
        assert found == dict(zip(["Zed", "Web X", "Web PMP", None], expected))


def test_first_dsp_ignores_rows_without_revenue(spark):
    deals = spark.createDataFrame(
        [("a", "n", "1", dt.date(2026, 1, 1), None, "Empty"), ("a", "n", "1", dt.date(2026, 1, 1), 5.0, "Paid")],
        "account string, ad_name string, deal_id string, quarter date, rev_gross double, advertiser string")
    assert deal_views.first_dsp(deals).first().first_dsp == "Paid"


def test_weeks_without_rows_still_have_a_total(src):
    change = commercial_views.weekly_change(marts.weekly_revenue(src.restricted({"demand_daily": F.lit(False)})))
    assert [(r.is_total, r.current_week, r.previous_week) for r in change.collect()] == [(True, 0.0, 0.0)]


def test_quarter_refresh_rebuilds_a_half_written_table(spark, src, tmp_path):
    table = f"{tmp_path}/deals"
    full = marts.consolidated_deals(src)
    # A full build that stopped midway leaves some quarters and no success file.
    full.where(F.col("quarter") == dt.date(2025, 1, 1)).withColumn("as_of", F.lit(DEFAULT.as_of)).write.partitionBy("quarter").parquet(table)
    (tmp_path / "deals" / builds.FINISHED).unlink()
    assert rows(builds.quarter_refresh(src, table).drop("as_of")) == rows(full)


def test_correction_publishes_a_new_build_for_the_stored_date(spark, src, tmp_path):
    store, since, day = f"{tmp_path}/store", dt.datetime(2026, 7, 20), dt.date(2026, 8, 6)
    early = src.restricted({t: F.col("ingested_at") < F.lit(since).cast("timestamp_ntz") for t in ("partner_ledger", "bid_responses", "demand_daily")})
    cal = builds.replace(DEFAULT, as_of=day)
    builds.report_build(early, store, cal)
    old, _ = builds.current_build(spark, store)
    before = builds.read_mart(spark, old, "commercial_activity").count()
    builds.correction_refresh(src, store, since)
    new, as_of = builds.current_build(spark, store)
    assert new != old and as_of == day
    assert builds.read_mart(spark, old, "commercial_activity").count() == before
    assert rows(builds.read_mart(spark, new, "commercial_activity").drop("as_of")) == rows(marts.commercial_activity(src, cal))


def test_marts_without_rows_keep_their_schema(spark, src, tmp_path):
    nothing = src.restricted({t: F.lit(False) for t in ("partner_ledger", "bid_responses", "demand_daily")})
    builds.report_build(nothing, str(tmp_path), names=["open_auction", "commercial_activity"])
    path, _ = builds.current_build(spark, str(tmp_path))
    stored = spark.read.parquet(f"{path}/open_auction")
    assert stored.count() == 0 and "rev_gross" in stored.columns


def test_source_audit(spark, tmp_path):
    # Made-up ledger: a row loaded three times, and a second quarter without any rows.
    base = spark.read.parquet(f"{data_dir('sf0.001')}/partner_ledger.parquet").filter("revenue = revenue").dropDuplicates(["date"])
    first = base.filter("date between '2025-01-05' and '2025-03-31'")
    twice = first.orderBy("date").limit(1)
    later = base.filter("date between '2025-07-01' and '2025-07-03'")
    late = twice.withColumn("ingested_at", F.lit("2026-01-01 00:00:00").cast(twice.schema["ingested_at"].dataType))
    reduce(DataFrame.unionByName, [first, twice, late, later]).write.parquet(f"{tmp_path}/partner_ledger.parquet")
    found = [tuple(r) for r in checks.source_audit(Sources(spark, str(tmp_path)), f"{tmp_path}/out", ["partner_ledger"]).orderBy("quarter").collect()]
    days = first.count()
    begin = first.agg(F.min("date")).first()[0]
    added = round(2 * float(twice.first().revenue) + 1e-9, 2)
    assert found == [
        ("partner_ledger", dt.date(2025, 1, 1), days + 2, 2, pytest.approx(added, abs=0.011), (dt.date(2025, 3, 31) - begin).days + 1 - days),
        ("partner_ledger", dt.date(2025, 4, 1), 0, 0, 0.0, 91),
        ("partner_ledger", dt.date(2025, 7, 1), later.count(), 0, 0.0, (later.agg(F.max("date")).first()[0] - dt.date(2025, 7, 1)).days + 1 - later.count())]
    assert [r.copies for r in spark.read.parquet(f"{tmp_path}/out/partner_ledger").collect()] == [3]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_audit_counts_every_surplus_row(spark, tmp_path, folder):
    found = checks.source_audit(Sources(spark, data_dir(folder)), f"{tmp_path}/out").groupBy("table_name").agg(F.sum("rows"), F.sum("repeated_rows")).collect()
    for name, rows, repeated in found:
        table = Sources(spark, data_dir(folder)).table(name)
        assert (rows, rows - repeated) == (table.count(), table.drop("ingested_at").distinct().count())
    assert len(found) == 4
