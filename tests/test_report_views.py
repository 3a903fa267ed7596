"""Open-auction, account, brand, commercial, facet and selection views against plain re-computations.

The marts come from Spark; each view is recomputed from the mart rows with
money in whole cents. Sums follow SQL: NULL values are skipped and a sum of
only NULL values stays NULL. Runs on the regular and the odd tables.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from yieldlens.config import DEFAULT, MISSING_LABEL
from yieldlens.plans import brand_views, campaign_views, commercial_views, deal_views, marts, report_views
from yieldlens.sources.tables import Sources

FOLDERS = ["sf0.01", "odd"]
MARTS = ("consolidated_deals", "open_auction", "commercial_activity", "brand_coverage", "monthly_baseline",
         "monthly_followup", "new_deals")


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def _cents(v):
    v = _none(v)
    return None if v is None else int(round(float(v) * 100))


def _records(pdf: pd.DataFrame) -> list[dict]:
    return [{k: _none(v) for k, v in r.items()} for r in pdf.to_dict("records")]


def _add(d: dict, key, cents) -> None:
    """SQL sum into ``d[key]``: NULL is skipped, and a key with only NULL inputs stays NULL."""
    if cents is None:
        d.setdefault(key, None)
    else:
        d[key] = (d.get(key) or 0) + cents


def _usd(c):
    return None if c is None else c / 100


def _growth(cur, base):
    if cur is None or base is None or base == 0:
        return None, None
    return cur / base - 1, (cur - base) / 100


def _missing(v, sentinels=()):
    return MISSING_LABEL if v is None or v in sentinels else v


@pytest.fixture(scope="module", params=FOLDERS)
def mart_rows(request, spark):
    src = Sources(spark, data_dir(request.param))
    out = {"src": src}
    for name in MARTS:
        df = getattr(marts, name)(src).cache()
        out[name] = (df, _records(df.toPandas()))
    yield out
    for name in MARTS:
        out[name][0].unpersist()


def test_open_auction_overview(mart_rows):
    oa, rows = mart_rows["open_auction"]
    deals, drows = mart_rows["consolidated_deals"]
    axis = {r["quarter"] for r in drows if r["quarter"] is not None}
    per_q: dict = {}
    tot: dict = defaultdict(dict)
    for r in rows:
        name = _missing(r["ad_name"])
        if r["quarter"] in axis:
            _add(per_q, (name, r["quarter"]), _cents(r["rev_gross"]))
        for col in ("rev_gross", "rev_qtd_current", "rev_qtd_prev_qtd", "rev_qtd_prev_year"):
            _add(tot[name], col, _cents(r[col]))
    expected = [(n, q, _usd(v), None, None, None, None, None) for (n, q), v in per_q.items()]
    for n, t in tot.items():
        qc = t["rev_qtd_current"]
        expected.append((n, None, _usd(t["rev_gross"]), _usd(qc), *_growth(qc, t["rev_qtd_prev_qtd"]),
                         *_growth(qc, t["rev_qtd_prev_year"])))
    cols = ["ad_name", "quarter", "revenue", "qtd", "qoq_pct", "qoq_usd", "yoy_pct", "yoy_usd"]
    assert_same_rows(deal_views.open_auction_overview(oa, deals), pd.DataFrame(expected, columns=cols))


def test_account_overview(mart_rows):
    deals, rows = mart_rows["consolidated_deals"]
    rev: dict = {}
    names: dict = defaultdict(set)
    for r in rows:
        if r["business_line"] != DEFAULT.vocab.curated_line:
            continue
        account = _missing(r["account"], ("", "nan"))
        for q in (r["quarter"], None):
            _add(rev, (account, q), _cents(r["rev_gross"]))
            names[(account, q)]
            if r["ad_name"] is not None:
                names[(account, q)].add(r["ad_name"])
    expected = []
    for key, v in rev.items():
        n = len(names[key])
        expected.append((*key, n, _usd(v), (v / 100) / n if n and v is not None else None))
    cols = ["account", "quarter", "deals", "revenue", "avg_per_deal"]
    assert_same_rows(deal_views.account_overview(deals), pd.DataFrame(expected, columns=cols))


@pytest.mark.parametrize("page", [1, 2, 1000])
def test_commercial_group_page(mart_rows, page):
    commercial, rows = mart_rows["commercial_activity"]
    rev: dict = {}
    imps: dict = defaultdict(int)
    for r in rows:
        g = _missing(r["dsp_group_name"])
        _add(rev, g, _cents(r["rev_gross"]))
        imps[g] += int(r["impressions"] or 0)
    order = sorted(rev, key=lambda g: (rev[g] is None, -(rev[g] or 0), g))
    grand = sum(v for v in rev.values() if v is not None) if any(v is not None for v in rev.values()) else None
    size = 8
    last = max((len(order) + size - 1) // size, 1)
    p = min(page, last)
    start = (p - 1) * size
    expected = [(i + 1, g, _usd(rev[g]), imps[g], _usd(grand)) for i, g in enumerate(order) if start <= i < start + size]
    cols = ["group_position", "dsp_group_name", "revenue", "impressions", "grand_revenue"]
    got = commercial_views.commercial_group_page(commercial, page=page, size=size)
    assert_same_rows(got, pd.DataFrame(expected, columns=cols))


def test_merged_line_revenue(mart_rows):
    commercial, rows = mart_rows["commercial_activity"]
    rules = {r["business_line"]: r["merged_line"] for r in _records(mart_rows["src"].line_rules.toPandas())}
    rev: dict = {}
    imps: dict = defaultdict(int)
    for r in rows:
        merged = rules.get(r["business_line"])
        line = merged if merged is not None else r["business_line"]
        _add(rev, (r["quarter"], line), _cents(r["rev_gross"]))
        imps[(r["quarter"], line)] += int(r["impressions"] or 0)
    expected = pd.DataFrame([(*k, _usd(v), imps[k]) for k, v in rev.items()], columns=["quarter", "line", "rev_gross", "impressions"])
    assert_same_rows(commercial_views.merged_line_revenue(commercial, mart_rows["src"].line_rules), expected)


def test_facet_values(mart_rows):
    base, brows = mart_rows["monthly_baseline"]
    follow, frows = mart_rows["monthly_followup"]
    splice_rows = brows + [r for r in frows if r["month"] >= DEFAULT.cutover]
    sources = [
        (mart_rows["commercial_activity"][1], "dsp_group_name", "channel_id", "business_line", "rev_gross"),
        (mart_rows["consolidated_deals"][1], "advertiser", "channel_id", "business_line", "rev_gross"),
        (mart_rows["open_auction"][1], "advertiser", None, None, "rev_gross"),
        (mart_rows["brand_coverage"][1], "dsp_group_name", "channel_id", "business_line", "rev_gross"),
        (splice_rows, "dsp_group_name", None, "business_line", "revenue"),
        (mart_rows["new_deals"][1], "dsp_group_name", None, "business_line", "revenue_since_activation"),
    ]
    score: dict = {}
    for rows, dsp, channel, line, measure in sources:
        for r in rows:
            for facet, col in (("dsp", dsp), ("channel", channel), ("business_line", line)):
                if col is None or r[col] in (None, "", MISSING_LABEL):
                    continue
                _add(score, (facet, r[col]), _cents(r[measure]))
    expected = []
    for facet in {f for f, _ in score}:
        values = sorted((v for f, v in score if f == facet), key=lambda v: (score[(facet, v)] is None, -(score[(facet, v)] or 0), v))
        expected += [(facet, v, _usd(score[(facet, v)]), i + 1) for i, v in enumerate(values)]
    splice = campaign_views.splice_monthly(base, follow)
    got = report_views.facet_values(mart_rows["commercial_activity"][0], mart_rows["consolidated_deals"][0],
                                    mart_rows["open_auction"][0], mart_rows["brand_coverage"][0], splice,
                                    mart_rows["new_deals"][0])
    assert_same_rows(got, pd.DataFrame(expected, columns=["facet", "value", "score", "rank"]))


@pytest.mark.parametrize("dsp", ["Avrelo", "No Such DSP"])
def test_brand_overview_picks_the_requested_or_largest_dsp(mart_rows, dsp):
    brands, rows = mart_rows["brand_coverage"]
    totals: dict = {}
    for r in rows:
        _add(totals, r["dsp_group_name"], _cents(r["rev_gross"]))
    present = {r["dsp_group_name"] for r in rows}
    if dsp in present:
        chosen = dsp
    else:
        chosen = sorted(totals, key=lambda d: (totals[d] is None, -(totals[d] or 0), d is None, d or ""))[0] if totals else None
    rev: dict = {}
    for r in rows:
        if r["dsp_group_name"] != chosen:
            continue
        brand = _missing(r["adomain"])
        for q in (r["quarter"], None):
            _add(rev, (brand, q), _cents(r["rev_gross"]))
    expected = pd.DataFrame([(chosen, b, q, _usd(v)) for (b, q), v in rev.items()],
                            columns=["dsp_group_name", "adomain", "quarter", "revenue"])
    assert_same_rows(brand_views.brand_overview(brands, dsp), expected)


def test_dsp_menu_legacy(mart_rows):
    deals, drows = mart_rows["consolidated_deals"]
    oa, orows = mart_rows["open_auction"]
    rev: dict = {}
    for r in drows:
        if r["advertiser"] is not None:
            _add(rev, r["advertiser"], _cents(r["rev_gross"]))
    first = sorted(rev, key=lambda d: (rev[d] is None, -(rev[d] or 0), d.encode("utf-8")))
    second = sorted({r["advertiser"] for r in orows if r["advertiser"] is not None} - set(rev), key=lambda d: d.encode("utf-8"))
    expected = [(d, i + 1, "deals") for i, d in enumerate(first)]
    expected += [(d, len(first) + i + 1, "open_auction") for i, d in enumerate(second)]
    got = deal_views.dsp_menu_legacy(deals, oa)
    assert_same_rows(got, pd.DataFrame(expected, columns=["dsp_group_name", "position", "block"]))


def test_selected_marts_keep_passing_rows_unchanged(mart_rows):
    deals, rows = mart_rows["consolidated_deals"]
    dsps = {"Avrelo", "Brimsa"}
    lines = {"Private Market - Exchange", "PMP Web - Own"}
    keep = [r for r in rows if r["advertiser"] in dsps and r["business_line"] in lines]
    selection = {"dsp": dsps, "channel": set(), "business_line": lines}
    assert_same_rows(deal_views.selected_marts(deals, selection), pd.DataFrame(keep, columns=deals.columns))
