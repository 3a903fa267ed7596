"""The streamed table of daily deal figures: equal to one pass over the ledger, whatever the batches and stops."""

from __future__ import annotations

import os
import random
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same_rows, run_sql
from yieldlens import jobs
from yieldlens.plans import marts
from yieldlens.sources.tables import Sources
from yieldlens.streaming import deal_days

DAYS_SQL = """
SELECT date, deal_name, count(*) AS rows, coalesce(round(sum(revenue), 2), 0)::DOUBLE AS revenue,
       coalesce(sum(total_impressions), 0)::BIGINT AS impressions, coalesce(sum(total_response_bids), 0)::BIGINT AS bids
FROM partner_ledger GROUP BY ALL
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def pieces(spark, folder):
    """The ledger as many files with its rows in random order."""
    out = tempfile.mkdtemp(prefix="yieldlens-pieces-")
    rows = spark.read.parquet(f"{folder}/partner_ledger.parquet")
    rows.repartition(9, F.rand(5)).write.mode("overwrite").parquet(out)
    return sorted(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet"))


def test_job_equals_sql_also_when_repeated(spark, folder):
    expected = run_sql(folder, DAYS_SQL)
    for _ in range(2):
        assert_same_rows(jobs.deal_day_stream(spark, folder), expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_order_stops_and_restarts_change_nothing(spark, folder, pieces, monkeypatch, seed):
    root = tempfile.mkdtemp(prefix="yieldlens-stream-")
    ledger, store = f"{root}/ledger", f"{root}/store"
    os.mkdir(ledger)
    draw = random.Random(seed)
    files = draw.sample(pieces, len(pieces))
    add_batch = deal_days.add_batch

    def stopped_after(batch, batch_id, **kw):
        add_batch(batch, batch_id, **kw)
        raise RuntimeError("stopped before the stream noted its progress")

    def stopped_before_log(batch, batch_id, store, **kw):
        deal_days.day_figures(batch).write.parquet(f"{store}/days-unfinished-{draw.random()}")
        raise RuntimeError("stopped before the batch was entered")

    for i, file in enumerate(files):
        shutil.copy(file, ledger)
        if i % 3:
            monkeypatch.setattr(deal_days, "add_batch", (stopped_after, stopped_before_log)[i % 2])
            with pytest.raises(Exception, match="stopped"):
                deal_days.follow_ledger(spark, ledger, store, files_per_batch=1, merge_after=3)
            monkeypatch.undo()
        if i % 2:
            deal_days.follow_ledger(spark, ledger, store, files_per_batch=1, merge_after=3)
    deal_days.follow_ledger(spark, ledger, store, files_per_batch=1, merge_after=3)
    days = deal_days.deal_days(spark, store)
    assert_same_rows(deal_days.shown_days(days), run_sql(folder, DAYS_SQL))
    assert len(deal_days.current_folders(deal_days.logged(spark, store))) <= 4

    src = Sources(spark, folder)
    assert_same_rows(marts.new_deals(src, days=days), marts.new_deals(src).toPandas())
    assert_same_rows(marts.new_deal_daily(src, days=days), marts.new_deal_daily(src).toPandas())


def test_table_before_the_first_batch_is_empty(spark):
    assert deal_days.deal_days(spark, tempfile.mkdtemp(prefix="yieldlens-stream-")).isEmpty()
