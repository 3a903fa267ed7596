"""Variation, bridge, coverage, mapping-gap and build-change reports against plain re-computations."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from yieldlens import jobs
from yieldlens.config import DEFAULT
from yieldlens.operators import ranking
from yieldlens.plans import checks, deal_views, marts
from yieldlens.session import materialize
from yieldlens.sources.tables import Sources


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def deals(spark, folder):
    return materialize(marts.consolidated_deals(Sources(spark, folder)))


def test_bridge_explains_every_quarter(deals):
    revenue = defaultdict(lambda: defaultdict(float))
    for r in deals.collect():
        dsp = "—" if r.advertiser in (None, "", "nan") else r.advertiser
        revenue[dsp, r.account or "", r.ad_name or "", r.deal_id or ""][r.quarter] += r.rev_gross or 0
    axis = sorted({q for by in revenue.values() for q in by})
    expected = defaultdict(lambda: defaultdict(float))
    for before, q in zip(axis, axis[1:]):
        if (q.year, q.month) >= (2026, 7):
            continue
        for (dsp, *_), by in revenue.items():
            if q not in by and before not in by:
                continue
            out = expected[dsp, q]
            now, was = by.get(q, 0), by.get(before, 0)
            out["revenue"] += now
            out["previous_revenue"] += was
            if q not in by:
                out["lost"] -= was
            elif before in by:
                out["growth" if now > was else "decline"] += now - was
            else:
                out["returning" if min(by) < q else "new_deals"] += now
    found = {(r.dsp_group_name, r.quarter): r for r in deal_views.deal_revenue_bridge(deals).collect()}
    assert found.keys() == expected.keys()
    for key, r in found.items():
        for column in ("previous_revenue", "new_deals", "returning", "growth", "decline", "lost", "revenue"):
            assert r[column] == pytest.approx(expected[key][column], abs=0.005)


def test_account_variation_uses_the_quarters_of_the_whole_mart(deals):
    rows = deals.collect()
    axis = sorted({r.quarter for r in rows})
    sums, day_matched = defaultdict(float), defaultdict(lambda: [None, None])
    for r in rows:
        if r.business_line == DEFAULT.vocab.curated_line:
            account = "—" if r.account in (None, "", "nan") else r.account
            sums[account, r.quarter] += r.rev_gross or 0
            for k, v in enumerate((r.rev_qtd_current, r.rev_qtd_prev_qtd)):
                if v is not None:
                    day_matched[account][k] = (day_matched[account][k] or 0) + v
    found = {(r.account, r.quarter): r for r in deal_views.account_variation(deals).collect()}
    assert found.keys() == sums.keys()
    for (account, q), r in found.items():
        if r.complete:
            at = axis.index(q)
            current, base = sums[account, q], sums.get((account, axis[at - 1])) if at else None
        else:
            current, base = day_matched[account]
        expected = current - base if current is not None and base else None
        assert r.qoq_usd == (None if expected is None else pytest.approx(expected, abs=0.005))


def test_kept_brands_are_those_of_the_trimmed_mart(spark, folder):
    src = Sources(spark, folder)
    every = marts.brand_coverage_untrimmed(src)
    columns = marts.brand_coverage(src).columns
    kept = sorted(map(str, every.where("kept").select(*columns).collect()))
    assert kept == sorted(map(str, marts.brand_coverage(src).collect()))
    groups = every.groupBy("quarter", "dsp_group_name", "channel_id", "business_line", "connection_type")
    assert groups.agg(F.max("kept").alias("any")).where("not any").isEmpty()


GAPS_SQL = """
WITH resolved AS (
  SELECT r.rowid AS id, r.bidder_id, r.channel_id, r.product_type, r.net_imp_paid / 1000 AS revenue, c.connection_type,
         CASE WHEN c.override_mode = 'always' THEN c.dsp_override
              WHEN c.override_mode = 'if_unmapped' AND l.dsp_group_name IS NULL THEN c.dsp_override
              ELSE coalesce(l.dsp_group_name, l.dsp_name) END AS dsp
  FROM (SELECT *, row_number() OVER () AS rowid FROM bid_responses) r
  LEFT JOIN bidder_lookup l ON r.bidder_id = l.bidder_id AND r.channel_id = l.channel_name
  LEFT JOIN channel_rules c ON r.channel_id = c.channel_id
  WHERE NOT coalesce(c.is_partner, false)
), once AS (
  SELECT id, bidder_id, channel_id, product_type, revenue, connection_type, max(dsp) AS dsp FROM resolved GROUP BY ALL
), gaps AS (
  SELECT 'dsp' AS gap, bidder_id, channel_id, NULL AS product_type, revenue FROM once WHERE dsp IS NULL
  UNION ALL SELECT 'connection', NULL, channel_id, NULL, revenue FROM once WHERE connection_type IS NULL
  UNION ALL SELECT 'line', NULL, NULL, product_type, revenue FROM once
    WHERE NOT coalesce((SELECT bool_or(starts_with(product_type, product_prefix)) FROM product_rules), false)
)
SELECT gap, bidder_id, channel_id, product_type, count(*), coalesce(sum(revenue), 0)::DOUBLE FROM gaps GROUP BY ALL
"""


def test_mapping_gaps(spark, folder):
    db = duckdb.connect()
    for name in ("bid_responses", "bidder_lookup", "channel_rules", "product_rules"):
        db.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    expected = {row[:4]: row[4:] for row in db.sql(GAPS_SQL).fetchall()}
    found = {tuple(r)[:4]: r for r in jobs.unmapped_revenue(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for key, (rows, revenue) in expected.items():
        assert found[key].rows == rows and found[key].revenue == pytest.approx(revenue, abs=0.0051)


def test_build_changes_add_up(spark, folder):
    src = Sources(spark, folder)
    earlier = src.restricted({t: F.col("ingested_at") < checks.ntz(checks.DEFAULT_SINCE) for t in ("partner_ledger", "bid_responses")})
    old, new = ({tuple(r)[:7]: r for r in marts.consolidated_deals(s).collect()} for s in (earlier, src))
    measured = ("rev_gross", "impressions", "outgoing_bids")
    expected = {k for k in old.keys() | new.keys() if k not in old or k not in new or any(old[k][m] != new[k][m] for m in measured)}
    found = {tuple(r)[:7]: r for r in checks.build_changes(src).collect()}
    assert found.keys() == expected
    assert all(r.change == ("added" if k not in old else "removed" if k not in new else "changed") for k, r in found.items())
    difference = sum(r.rev_gross or 0 for r in new.values()) - sum(r.rev_gross or 0 for r in old.values())
    assert sum(r.revenue_change for r in found.values()) == pytest.approx(difference, abs=0.01)


def test_large_groups_are_ranked_in_several_tasks(spark, monkeypatch):
    # Made-up rows: one group holds nearly all of them, and many have equal values.
    rows = [("hot" if i % 10 else None, f"item{i * 7919 % 1000:03}" if i else None, Decimal(i % 13)) for i in range(1000)]
    stored = []
    monkeypatch.setattr(ranking, "materialize", lambda df: stored.append(materialize(df)) or stored[-1])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "g string, item string, v decimal(10,2)")
        found = ranking.running_places(df, ["g"], [F.desc("v"), F.asc_nulls_last("item")], "v").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert stored[0].where("g = 'hot'").select("_range").distinct().count() > 4
    expected = {}
    for g in ("hot", None):
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1] is None, r[1] or ""))
        for i, r in enumerate(mine):
            expected[r[:2]] = (i + 1, sum(x[2] for x in mine[:i]), sum(x[2] for x in mine))
    assert {(r.g, r.item): (r["rank"], r.before, r.group_total) for r in found} == expected
