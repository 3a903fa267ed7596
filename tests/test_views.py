"""Views over the marts against plain pandas re-computations of their definitions.

The marts come from Spark; each view is then recomputed row by row in pandas
from the mart rows (money in whole cents, so ties and sums are exact) and the
two results must hold the same rows. Runs on the regular and the odd tables.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from yieldlens.config import DEFAULT, MISSING_LABEL
from yieldlens.plans import builds, campaign_views, commercial_views, deal_views, marts
from yieldlens.sources.tables import Sources

FOLDERS = ["sf0.01", "odd"]


def _missing(v, sentinels=("", "nan")):
    return MISSING_LABEL if v is None or (isinstance(v, float) and pd.isna(v)) or v in sentinels else v


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def _cents(v):
    v = _none(v)
    return None if v is None else int(round(float(v) * 100))


def _nulls_last(v):
    return (v is None, v if v is not None else "")


def _acc(d: dict, key, v) -> None:
    """Add to a running SQL sum: NULL values are skipped, and a sum of only NULL values stays NULL."""
    if v is None:
        d.setdefault(key, None)
    else:
        d[key] = (d.get(key) or 0) + v


def _add_months(d: dt.date, n: int) -> dt.date:
    m = d.month - 1 + n
    return dt.date(d.year + m // 12, m % 12 + 1, 1)


def _growth(cur, base):
    if cur is None or base is None or base == 0:
        return None, None
    return cur / base - 1, (cur - base) / 100


@pytest.fixture(scope="module", params=FOLDERS)
def mart_set(request, spark):
    src = Sources(spark, data_dir(request.param))
    out = {}
    for name in ("consolidated_deals", "commercial_activity", "weekly_revenue", "monthly_baseline", "monthly_followup",
                 "new_deals", "new_deal_daily"):
        df = getattr(marts, name)(src).cache()
        out[name] = (df, df.toPandas())
    yield out
    for df, _ in out.values():
        df.unpersist()


def _records(pdf: pd.DataFrame) -> list[dict]:
    return [{k: _none(v) for k, v in r.items()} for r in pdf.to_dict("records")]


def test_period_variation(mart_set):
    deals, pdf = mart_set["consolidated_deals"]
    as_of = DEFAULT.as_of
    rows = _records(pdf)
    axis = sorted({r["quarter"] for r in rows if r["quarter"] is not None})
    prev_of = {q: (axis[i - 1] if i else None) for i, q in enumerate(axis)}
    per_q: dict = {}
    qtd: dict = defaultdict(lambda: [None, None, None])
    for r in rows:
        dsp = _missing(r["advertiser"])
        _acc(per_q, (dsp, r["quarter"]), _cents(r["rev_gross"]))
        for i, c in enumerate(("rev_qtd_current", "rev_qtd_prev_qtd", "rev_qtd_prev_year")):
            v = _cents(r[c])
            if v is not None:
                qtd[dsp][i] = (qtd[dsp][i] or 0) + v
    expected = []
    for (dsp, q), s in per_q.items():
        if q not in axis:
            continue
        complete = _add_months(q, 3) <= as_of
        if complete:
            cur, qb = s, per_q.get((dsp, prev_of[q]))
            yq = _add_months(q, -12)
            yb = per_q.get((dsp, yq)) if yq in axis else None
        else:
            cur, qb, yb = qtd[dsp]
        qp, qu = _growth(cur, qb)
        yp, yu = _growth(cur, yb)
        expected.append((dsp, q, complete, None if cur is None else cur / 100, qp, qu, yp, yu))
    cols = ["dsp_group_name", "quarter", "complete", "revenue", "qoq_pct", "qoq_usd", "yoy_pct", "yoy_usd"]
    assert_same_rows(deal_views.period_variation(deals, as_of), pd.DataFrame(expected, columns=cols))


def test_dsp_overview(mart_set):
    deals, pdf = mart_set["consolidated_deals"]
    rev: dict = {}
    names: dict = defaultdict(set)
    for r in _records(pdf):
        dsp = _missing(r["advertiser"])
        for key in ((dsp, r["quarter"]), (dsp, None)):
            _acc(rev, key, _cents(r["rev_gross"]))
            names[key]
            if r["ad_name"] is not None:
                names[key].add(r["ad_name"])
    expected = []
    for (d, q), v in rev.items():
        n = len(names[(d, q)])
        usd = None if v is None else v / 100
        expected.append((d, q, n, usd, usd / n if n and usd is not None else None))
    cols = ["dsp_group_name", "quarter", "deals", "revenue", "avg_per_deal"]
    assert_same_rows(deal_views.dsp_overview(deals), pd.DataFrame(expected, columns=cols))


def head_tail_by_hand(rows: list[dict], min_deals: int, coverage: float, max_deals: int) -> pd.DataFrame:
    totals: dict = {}
    for r in rows:
        _acc(totals, (r["advertiser"], r["ad_name"], r["deal_id"]), _cents(r["rev_gross"]))
    by_adv: dict = defaultdict(list)
    for (adv, name, did), t in totals.items():
        by_adv[adv].append((name, did, t))
    head = set()
    tail_count: dict = defaultdict(int)
    for adv, items in by_adv.items():
        # Largest total first with NULL totals last, then name and id ascending with NULL last.
        items.sort(key=lambda x: (x[2] is None, -(x[2] or 0), _nulls_last(x[0]), _nulls_last(x[1])))
        known = [t for _, _, t in items if t is not None]
        group_total = sum(known) if known else None
        through = None
        for rank, (name, did, t) in enumerate(items, start=1):
            if t is not None:
                through = (through or 0) + t
            covered = through is not None and group_total is not None and through <= coverage * group_total
            if rank <= min_deals or (rank <= max_deals and covered):
                head.add((adv, name, did))
            else:
                tail_count[adv] += 1
    head_rev: dict = {}
    tail_rev: dict = {}
    for r in rows:
        k = (r["advertiser"], r["ad_name"], r["deal_id"])
        c = _cents(r["rev_gross"])
        if k in head:
            _acc(head_rev, (r["advertiser"], r["quarter"], r["ad_name"], r["deal_id"]), c)
        else:
            _acc(tail_rev, (r["advertiser"], r["quarter"]), c)

    def usd(v):
        return None if v is None else v / 100

    out = [(a, q, n, d, False, usd(v), None) for (a, q, n, d), v in head_rev.items()]
    out += [(a, q, None, None, True, usd(v), tail_count[a]) for (a, q), v in tail_rev.items()]
    return pd.DataFrame(out, columns=["advertiser", "quarter", "ad_name", "deal_id", "is_tail", "revenue", "tail_deals"])


@pytest.mark.parametrize("params", [(25, 0.995, 2000), (1, 0.5, 3), (0, 1.0, 0)])
def test_deal_head_tail(mart_set, params):
    deals, pdf = mart_set["consolidated_deals"]
    got = deal_views.deal_head_tail(deals, *params)
    assert_same_rows(got, head_tail_by_hand(_records(pdf), *params))


def test_weekly_change(mart_set):
    weekly, pdf = mart_set["weekly_revenue"]
    cur: dict = defaultdict(int)
    prev: dict = defaultdict(int)
    for r in _records(pdf):
        line = _missing(r["business_line"])
        target = cur if r["period"] == "current_week" else prev
        target[line] += _cents(r["rev_gross"]) or 0
        (prev if target is cur else cur)[line] += 0
    lines = [(k, False) for k in cur] + [(None, True)]
    expected = []
    for line, is_total in lines:
        c = sum(cur.values()) if is_total else cur[line]
        p = sum(prev.values()) if is_total else prev[line]
        expected.append((line, is_total, c / 100, p / 100, (c - p) / 100, (c / p - 1) if p else None))
    cols = ["business_line", "is_total", "current_week", "previous_week", "change_usd", "change_pct"]
    assert_same_rows(commercial_views.weekly_change(weekly, ["business_line"]), pd.DataFrame(expected, columns=cols))


def test_commercial_subtotals_sum_to_one_total(mart_set):
    commercial, pdf = mart_set["commercial_activity"]
    got = commercial_views.commercial_subtotals(commercial).toPandas()
    acc: dict = defaultdict(lambda: [0, 0])
    for r in _records(pdf):
        product = r["product_category"] if r["product_category"] is not None else "Other"
        dsp, conn, q = r["dsp_group_name"], r["connection_type"], r["quarter"]
        for key in (("leaf", dsp, conn, product, q), ("group", dsp, conn, None, q), ("product", None, None, product, q),
                    ("total", None, None, None, q)):
            acc[key][0] += _cents(r["rev_gross"]) or 0
            acc[key][1] += int(r["impressions"] or 0)
    expected = pd.DataFrame([(*k, v[0] / 100, v[1]) for k, v in acc.items()],
                            columns=["level", "dsp_group_name", "connection_type", "product", "quarter", "rev_gross", "impressions"])
    sub = commercial_views.commercial_subtotals(commercial)
    assert_same_rows(sub, expected)
    per_level = got.groupby("level")["impressions"].sum()
    assert per_level.nunique() <= 1


def test_splice_counts_each_month_once(mart_set):
    base, bpdf = mart_set["monthly_baseline"]
    follow, fpdf = mart_set["monthly_followup"]
    got = campaign_views.splice_monthly(base, follow)
    expected = pd.concat([bpdf, fpdf[fpdf["month"] >= DEFAULT.cutover]], ignore_index=True)
    assert_same_rows(got, expected[got.columns])
    keys = ["month", "business_line", "dsp_group_name", "account", "deal_name"]
    assert got.groupBy(*keys).count().filter("count > 1").count() == 0


def test_new_deal_trend_fills_gaps_and_keeps_the_sum(mart_set):
    new, npdf = mart_set["new_deals"]
    daily, dpdf = mart_set["new_deal_daily"]
    got = campaign_views.new_deal_trend(new, daily, ["dsp_group_name"])
    members = {r["deal_name"]: ((r["dsp_group_name"] or ""), r["activation_date"]) for r in _records(npdf)}
    end = max(dpdf["date"]) if len(dpdf) else None
    per_day: dict = defaultdict(int)
    for r in _records(dpdf):
        if r["deal_name"] in members:
            per_day[(members[r["deal_name"]][0], r["date"])] += _cents(r["revenue"]) or 0
    starts: dict = {}
    for g, a in members.values():
        starts[g] = min(starts.get(g, a), a)
    expected = []
    for g in {g for g, _ in per_day}:
        day = starts[g]
        series = []
        while day <= end:
            series.append((day, per_day.get((g, day), 0)))
            day += dt.timedelta(days=1)
        peak = max((v for _, v in series), default=0)
        expected += [(g, d, v / 100, (v / 100) / max(peak / 100, 1.0)) for d, v in series]
    assert_same_rows(got, pd.DataFrame(expected, columns=["dsp_group_name", "date", "revenue", "scaled"]))


@pytest.mark.parametrize("page", [1, 3, 10_000])
def test_deal_page_is_a_slice_of_the_sorted_totals(mart_set, page):
    deals, _ = mart_set["consolidated_deals"]
    overview = deal_views.deal_overview(deals).cache()
    totals = _records(overview.filter("quarter IS NULL").select("account", "ad_name", "deal_id", "revenue").toPandas())
    totals.sort(key=lambda r: (r["revenue"] is None, -(r["revenue"] or 0), _nulls_last(r["account"]), _nulls_last(r["ad_name"]), _nulls_last(r["deal_id"])))
    size = 50
    last = max((len(totals) + size - 1) // size, 1)
    p = min(page, last)
    chunk = totals[(p - 1) * size: p * size]
    expected = pd.DataFrame([((p - 1) * size + i + 1, r["account"], r["ad_name"], r["deal_id"], r["revenue"]) for i, r in enumerate(chunk)],
                            columns=["position", "account", "ad_name", "deal_id", "revenue"])
    assert_same_rows(deal_views.deal_page(overview, page=page, size=size), expected)
    totals_row = deal_views.view_totals(deal_views.deal_search(overview, None)).collect()[0]
    assert totals_row["rows"] == len(totals)
    assert abs(totals_row["revenue"] - sum(r["revenue"] or 0 for r in totals)) < 0.01
    overview.unpersist()


def test_commercial_pivot_shows_rows_by_revenue(spark):
    # Made-up cells: a DSP without name, and a connection with one product.
    cells = [("b", "x", "p", 5.0), ("b", "x", "q", 7.0), ("b", "y", "q", 20.0), ("a", "x", "p", 1.0), (None, "x", "q", 30.0)]
    quarters = [dt.date(2026, 4, 1), dt.date(2026, 7, 1)]
    rows = [(q, c, "Line", p, d, "ch", v, int(v)) for d, c, p, v in cells for q in quarters]
    commercial = spark.createDataFrame(rows, builds.MART_SCHEMAS["commercial_activity"])
    rules = spark.createDataFrame([], "business_line string, deal_type string, merged_line string")
    found = commercial_views.commercial_pivot(commercial, rules).collect()
    assert [(r.level, r.dsp_group_name, r.connection_type, r["product"], r.metric, r.total) for r in found if r.metric == "revenue"] == [
        ("leaf", "b", "y", "q", "revenue", 40.0), ("leaf", "b", "x", "q", "revenue", 14.0), ("leaf", "b", "x", "p", "revenue", 10.0),
        ("group", "b", "x", None, "revenue", 24.0), ("leaf", None, "x", "q", "revenue", 60.0), ("leaf", "a", "x", "p", "revenue", 2.0),
        ("product", None, None, "q", "revenue", 114.0), ("product", None, None, "p", "revenue", 12.0), ("total", None, None, None, "revenue", 126.0)]
    assert found[0]["Line | 2026 Q2"] == 20.0 and found[0]["Line | 2026 Q3 (pacing)"] == 20.0
    assert [r.metric for r in found[:2]] == ["revenue", "impressions"] and found[1].total == 40.0
