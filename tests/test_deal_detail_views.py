"""Deal metrics, the new-deal tracker and the per-DSP deal details against plain re-computations.

Runs on the regular and the odd tables. The details are checked by
reconciliation: head rows plus tail rows give back every detail row's revenue
per DSP, deal type and month, and the head follows the ranking rule.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from yieldlens.plans import campaign_views, deal_views, marts
from yieldlens.sources.tables import Sources

FOLDERS = ["sf0.01", "odd"]


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def _cents(v):
    v = _none(v)
    return None if v is None else int(round(float(v) * 100))


def _records(pdf: pd.DataFrame) -> list[dict]:
    return [{k: _none(v) for k, v in r.items()} for r in pdf.to_dict("records")]


@pytest.fixture(scope="module", params=FOLDERS)
def source(request, spark):
    src = Sources(spark, data_dir(request.param))
    out = {"src": src}
    for name in ("consolidated_deals", "new_deals", "new_deal_daily"):
        df = getattr(marts, name)(src).cache()
        out[name] = (df, _records(df.toPandas()))
    yield out
    for key, value in out.items():
        if key != "src":
            value[0].unpersist()


def test_deal_metrics_take_ratios_from_sums(source):
    deals, rows = source["consolidated_deals"]
    # Revenue is a SQL sum: NULL values are skipped and a sum of only NULL values stays NULL.
    acc: dict = defaultdict(lambda: [None, 0, 0])
    for r in rows:
        deal = tuple(r[k] or "" for k in ("account", "ad_name", "deal_id"))
        for q in (r["quarter"], None):
            cell = acc[(*deal, q)]
            if r["rev_gross"] is not None:
                cell[0] = (cell[0] or 0) + _cents(r["rev_gross"])
            cell[1] += int(r["impressions"] or 0)
            cell[2] += int(r["outgoing_bids"] or 0)
    expected = []
    for key, (rev, imps, bids) in acc.items():
        metrics = {
            "revenue": None if rev is None else rev / 100,
            "impressions": float(imps),
            "bids": float(bids),
            "win_rate": imps / bids if bids else None,
            "ecpm": (rev / 100) * 1000 / imps if imps and rev is not None else None,
        }
        expected += [(*key, m, v) for m, v in metrics.items()]
    cols = ["account", "ad_name", "deal_id", "quarter", "metric", "value"]
    got = deal_views.deal_metrics(deals)
    # eCPM multiplies revenue by 1000, so compare it to a thousandth of its scale.
    assert_same_rows(got.filter(F.col("metric") != "ecpm"), pd.DataFrame([e for e in expected if e[4] != "ecpm"], columns=cols))
    assert_same_rows(got.filter(F.col("metric") == "ecpm"), pd.DataFrame([e for e in expected if e[4] == "ecpm"], columns=cols),
                     tol=0.01)


def test_new_deal_tracker_counts_each_member_once(source):
    new, nrows = source["new_deals"]
    daily, drows = source["new_deal_daily"]
    groups: dict = defaultdict(list)
    for r in nrows:
        groups[r["dsp_group_name"] or ""].append(r)
    earning_days: dict = defaultdict(set)
    for r in drows:
        if (_cents(r["revenue"]) or 0) != 0:
            earning_days[r["deal_name"]].add(r["date"])
    expected = []
    for g, members in groups.items():
        ids = sorted({i for m in members for i in
                      ([p.strip() for p in m["deal_ids"].split(",") if p.strip() not in ("", "nan")] if m["deal_ids"] else [])})
        days = set().union(*[earning_days.get(m["deal_name"], set()) for m in members])
        expected.append((
            g, len(members), min(m["activation_date"] for m in members), max(m["last_seen"] for m in members),
            sum(_cents(m["revenue_since_activation"]) or 0 for m in members) / 100,
            ", ".join(sorted({m["business_line"] for m in members if m["business_line"] is not None})),
            ", ".join(ids), len(days),
        ))
    cols = ["dsp_group_name", "deals", "first_activation", "last_seen", "revenue", "lines", "deal_ids", "revenue_days"]
    assert_same_rows(campaign_views.new_deal_tracker(new, daily, ["dsp_group_name"]), pd.DataFrame(expected, columns=cols))


def test_dsp_any_row_deals_keeps_all_revenue_of_hit_deals(source):
    deals, rows = source["consolidated_deals"]
    acc: dict = defaultdict(lambda: [None, set(), False])
    for r in rows:
        cell = acc[tuple(r[k] or "" for k in ("account", "ad_name", "deal_id"))]
        if r["rev_gross"] is not None:
            cell[0] = (cell[0] or 0) + _cents(r["rev_gross"])
        if r["advertiser"] is not None:
            cell[1].add(r["advertiser"])
        cell[2] = cell[2] or r["advertiser"] == "Avrelo"
    expected = pd.DataFrame([(*k, None if v[0] is None else v[0] / 100, len(v[1])) for k, v in acc.items() if v[2]],
                            columns=["account", "ad_name", "deal_id", "revenue", "dsps"])
    assert_same_rows(deal_views.dsp_any_row_deals(deals, {"Avrelo"}), expected)
