"""Stored builds: exact round trips through Parquet and CSV, and refreshes equal to one full pass."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from yieldlens.config import Calendar
from yieldlens.plans import builds, campaign_views, marts
from yieldlens.plans.checks import DEFAULT_SINCE, ntz
from yieldlens.sources import snapshots
from yieldlens.sources.schemas import FACT_TABLES, SOURCE_SCHEMAS, columns_schema
from yieldlens.sources.snapshots import read_csv_snapshot, read_latest_snapshot, write_csv_snapshot, write_dated_snapshot
from yieldlens.sources.tables import Sources

FOLDER = "sf0.001"


def _fresh_dir(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"yieldlens-{prefix}-")


def test_csv_snapshot_round_trip_keeps_awkward_text(spark):
    # Made-up rows for the test: separators, quotes, line breaks, edge spaces and non-ASCII text.
    schema = columns_schema("name string, day date, revenue double, rows bigint")
    rows = [
        ("plain", dt.date(2026, 8, 1), 1.25, 3),
        ("comma, inside", dt.date(2026, 8, 2), -0.5, 0),
        ('quote " inside', None, None, None),
        ("line\nbreak", dt.date(2026, 8, 3), 1e9, 7),
        ("  edge spaces  ", dt.date(2026, 8, 4), 0.01, 1),
        ("Zürich Ω", dt.date(2026, 8, 5), 2.5, 2),
        (None, dt.date(2026, 8, 6), 3.0, 4),
    ]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(_fresh_dir("csv"), "snapshot")
    write_csv_snapshot(df, path)
    back = read_csv_snapshot(spark, path, columns_schema("name string, day date, revenue double, rows bigint, missing_count bigint"))
    expected = df.toPandas()
    expected["rows"] = expected["rows"].fillna(0)
    expected["missing_count"] = 0
    assert_same_rows(back, expected)


def test_optional_csv_snapshot_missing_is_empty(spark):
    schema = columns_schema("name string, revenue double")
    df = read_csv_snapshot(spark, os.path.join(_fresh_dir("csv"), "absent"), schema, optional=True)
    assert df.count() == 0 and df.schema == schema


def test_latest_dated_snapshot(spark):
    root = _fresh_dir("dated")
    schema = columns_schema("k string, v bigint, snapshot_date date")
    for day, v in ((dt.date(2026, 8, 6), 1), (dt.date(2026, 8, 7), 2)):
        write_dated_snapshot(spark.createDataFrame([("a", v)], "k string, v bigint"), root, day)
    latest = read_latest_snapshot(spark, root, schema).collect()
    assert [(r["k"], r["v"], r["snapshot_date"]) for r in latest] == [("a", 2, dt.date(2026, 8, 7))]
    history = spark.read.parquet(f"{root}/history").select("snapshot_date").distinct().count()
    assert history == 2


@pytest.mark.parametrize("stopped_at", ["history", "current copy", "release"])
def test_stopped_snapshot_leaves_the_previous_one(spark, monkeypatch, stopped_at):
    root = _fresh_dir("dated")
    schema = columns_schema("k string, v bigint, snapshot_date date")
    write_dated_snapshot(spark.createDataFrame([("a", 1)], "k string, v bigint"), root, dt.date(2026, 8, 6))
    unreadable = F.raise_error(F.lit("stopped")).cast("bigint")
    after = {"history": 0, "current copy": 1}.get(stopped_at)
    writes = iter(range(10))
    parquet = DataFrameWriter.parquet

    def stop_here(writer, path, *args, **kw):
        return stopped_write(path) if next(writes) == after else parquet(writer, path, *args, **kw)

    def stopped_write(path):
        # What a stop leaves: a folder with unfinished files only.
        os.makedirs(f"{path}/_temporary/0", exist_ok=True)
        spark.range(1).select(unreadable).collect()

    def stopped_release(*args):
        stopped_write(f"{root}/releases")

    monkeypatch.setattr(DataFrameWriter, "parquet", stop_here)
    if stopped_at == "release":
        monkeypatch.setattr(snapshots, "release", stopped_release)
    with pytest.raises(Exception, match="stopped"):
        write_dated_snapshot(spark.createDataFrame([("a", 2)], "k string, v bigint"), root, dt.date(2026, 8, 7))
    monkeypatch.undo()
    assert [r["v"] for r in read_latest_snapshot(spark, root, schema).collect()] == [1]
    write_dated_snapshot(spark.createDataFrame([("a", 3)], "k string, v bigint"), root, dt.date(2026, 8, 7))
    assert [r["v"] for r in read_latest_snapshot(spark, root, schema).collect()] == [3]


def test_snapshot_without_a_current_copy(spark):
    root = _fresh_dir("dated")
    with pytest.raises(FileNotFoundError):
        read_latest_snapshot(spark, root, columns_schema("v bigint, snapshot_date date"))
    for day in (6, 7):
        spark.range(day, day + 1).select(F.col("id").alias("v")).write.parquet(f"{root}/history/snapshot_date=2026-08-0{day}")
    assert [r["v"] for r in read_latest_snapshot(spark, root, columns_schema("v bigint, snapshot_date date")).collect()] == [7]


@pytest.mark.parametrize("stopped_at", ["open_auction", "weekly_revenue", "release"])
def test_stopped_build_leaves_the_previous_one(spark, monkeypatch, stopped_at):
    src, store = Sources(spark, data_dir(FOLDER)), _fresh_dir("stopped")
    names = ["open_auction", "weekly_revenue"]
    builds.report_build(src, store, names=names)
    before = builds.current_build(spark, store)

    def stop(*args):
        raise RuntimeError("stopped")

    if stopped_at == "release":
        monkeypatch.setattr(builds, "release", stop)
    else:
        monkeypatch.setitem(builds.MART_BUILDERS, stopped_at, stop)
    with pytest.raises(RuntimeError):
        builds.report_build(src, store, Calendar(as_of=dt.date(2026, 8, 6)), names)
    monkeypatch.undo()
    assert builds.current_build(spark, store) == before
    assert all(builds.read_mart(spark, before[0], name).count() > 0 for name in names)


@pytest.fixture(scope="module")
def built(spark):
    src = Sources(spark, data_dir(FOLDER))
    store = _fresh_dir("store")
    counts = builds.report_build(src, store)
    return src, store, {r["mart"]: r["rows"] for r in counts.collect()}


def test_reloaded_marts_equal_a_fresh_build(spark, built):
    src, store, counts = built
    stored, as_of = builds.load_marts(spark, store)
    assert as_of == Calendar().as_of
    for name, df in stored.items():
        fresh = builds.MART_BUILDERS[name](src, Calendar())
        assert counts[name] == df.count()
        assert_same_rows(df.select(*fresh.columns), fresh.toPandas())


def test_quarter_refresh_equals_one_pass(spark):
    src = Sources(spark, data_dir(FOLDER))
    table = os.path.join(_fresh_dir("quarters"), "consolidated_deals")
    # Seed the table with only the early rows, so the refresh must really replace quarters.
    early = src.restricted({t: F.col("date") < F.lit(dt.date(2026, 4, 1)) for t in FACT_TABLES})
    builds.quarter_refresh(early, table, dt.date(2030, 1, 1))
    refreshed = builds.quarter_refresh(src, table, dt.date(2026, 4, 1)).drop("as_of")
    fresh = marts.consolidated_deals(src)
    assert_same_rows(refreshed.select(*fresh.columns), fresh.toPandas())


def test_correction_refresh_equals_a_fresh_build(spark):
    src = Sources(spark, data_dir(FOLDER))
    store = _fresh_dir("corrections")
    earlier = src.restricted({t: F.col("ingested_at") < ntz(DEFAULT_SINCE) for t in FACT_TABLES})
    builds.report_build(earlier, store)
    builds.correction_refresh(src, store, DEFAULT_SINCE)
    stored, _ = builds.load_marts(spark, store)
    for name, df in stored.items():
        fresh = builds.MART_BUILDERS[name](src, Calendar())
        assert_same_rows(df.select(*fresh.columns), fresh.toPandas())


def test_marts_for_views_are_stored_once_per_source_state(spark, monkeypatch):
    folder, store = _fresh_dir("source"), _fresh_dir("marts")
    for name in SOURCE_SCHEMAS:
        spark.read.parquet(f"{data_dir(FOLDER)}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    src = Sources(spark, folder)
    first = builds.stored_marts(src, store, ["open_auction"])["open_auction"]
    assert_same_rows(first, marts.open_auction(src).toPandas())
    with monkeypatch.context() as m:
        m.setattr(builds, "report_build", None)
        builds.stored_marts(src, store, ["open_auction"])
    before = first.agg(F.sum("rev_gross")).first()[0]
    ledger = spark.read.parquet(f"{data_dir(FOLDER)}/partner_ledger.parquet")
    ledger.write.mode("append").parquet(f"{folder}/partner_ledger.parquet")
    again = builds.stored_marts(Sources(spark, folder), store, ["open_auction"])["open_auction"]
    assert again.agg(F.sum("rev_gross")).first()[0] == pytest.approx(2 * before, abs=1)


@pytest.mark.parametrize("cal", [Calendar(), Calendar(cutover=dt.date(2026, 5, 1), prior_to=dt.date(2026, 5, 15))])
def test_spliced_months_in_one_pass(spark, cal):
    src = Sources(spark, data_dir("sf0.01"))
    spliced = campaign_views.splice_monthly(marts.monthly_baseline(src, cal), marts.monthly_followup(src, cal), cal)
    assert_same_rows(marts.spliced_months(src, cal), spliced.toPandas())
