"""Reactivation, new-deal KPI and brand views against plain Python re-computations.

The marts come from Spark; each view is recomputed from the mart rows with
money in whole cents, so sums and ties are exact. Runs on the regular and the
odd tables.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from yieldlens.config import DEFAULT, MISSING_LABEL
from yieldlens.plans import brand_views, campaign_views, marts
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
def marts_of(request, spark):
    src = Sources(spark, data_dir(request.param))
    out = {}
    for name in ("monthly_baseline", "monthly_followup", "new_deals", "brand_coverage"):
        df = getattr(marts, name)(src).cache()
        out[name] = (df, _records(df.toPandas()))
    yield out
    for df, _ in out.values():
        df.unpersist()


def _ids(text):
    if text is None:
        return []
    return [p.strip() for p in text.split(",") if p.strip() not in ("", "nan")]


def reactivation_by_hand(rows: list[dict], segment: str, min_peak_cents: int = 100_000) -> list[tuple]:
    """Peak month before the peak end (at least 0), anchor month, loss and merged ids per line and segment."""
    cal = DEFAULT
    monthly: dict = defaultdict(int)
    ids: dict = defaultdict(set)
    for r in rows:
        if r["business_line"] not in cal.vocab.tracked_lines:
            continue
        key = (r["business_line"], r[segment] or "")
        monthly[(key, r["month"])] += _cents(r["revenue"]) or 0
        ids[key].update(_ids(r["deal_ids"]))
    peaks: dict = {}
    anchors: dict = defaultdict(int)
    for (key, month), v in monthly.items():
        peaks.setdefault(key, 0)
        if month < cal.peak_end:
            peaks[key] = max(peaks[key], v)
        if month == cal.anchor_month:
            anchors[key] += v
    out = []
    for key, peak in peaks.items():
        if peak >= min_peak_cents:
            anchor = anchors[key]
            out.append((*key, peak / 100, anchor / 100, (peak - anchor) / 100, ", ".join(sorted(ids[key]))))
    return out


def _splice(marts_of):
    (base, brows), (follow, frows) = marts_of["monthly_baseline"], marts_of["monthly_followup"]
    rows = brows + [r for r in frows if r["month"] >= DEFAULT.cutover]
    return campaign_views.splice_monthly(base, follow), rows


def test_reactivation_targets_by_deal(marts_of):
    splice, rows = _splice(marts_of)
    got = campaign_views.reactivation_targets(splice, ["deal_name"])
    cols = ["business_line", "deal_name", "peak", "anchor", "loss", "deal_ids"]
    assert_same_rows(got, pd.DataFrame(reactivation_by_hand(rows, "deal_name"), columns=cols))


def test_reactivation_by_dsp_recomputes_the_peak(marts_of):
    splice, rows = _splice(marts_of)
    got = campaign_views.reactivation_by_dsp(splice)
    cols = ["business_line", "dsp_group_name", "peak", "anchor", "loss", "deal_ids"]
    assert_same_rows(got, pd.DataFrame(reactivation_by_hand(rows, "dsp_group_name"), columns=cols))


def test_reactivation_totals_offset_gains(marts_of):
    splice, rows = _splice(marts_of)
    totals: dict = defaultdict(lambda: [0, 0])
    for line, _, peak, anchor, _, _ in reactivation_by_hand(rows, "deal_name"):
        totals[line][0] += 1
        totals[line][1] += int(round(peak * 100)) - int(round(anchor * 100))
    expected = pd.DataFrame([(k, v[0], v[1] / 100) for k, v in totals.items()], columns=["business_line", "targets", "net_loss"])
    got = campaign_views.reactivation_totals(campaign_views.reactivation_targets(splice))
    assert_same_rows(got, expected)


def test_reactivation_followup_puts_the_prior_year_beside_follow_up_months(marts_of):
    splice, rows = _splice(marts_of)
    targets = campaign_views.reactivation_targets(splice)
    keys = {(line, deal) for line, deal, *_ in reactivation_by_hand(rows, "deal_name")}
    months = sorted({r["month"] for r in rows})
    monthly: dict = defaultdict(int)
    for r in rows:
        monthly[(r["business_line"], r["deal_name"] or "", r["month"])] += _cents(r["revenue"]) or 0
    expected = []
    for line, deal in keys:
        for m in months:
            prior = dt.date(m.year - 1, m.month, 1)
            prior_rev = monthly.get((line, deal, prior), 0) / 100 if m >= DEFAULT.cutover else None
            expected.append((line, deal, m, monthly.get((line, deal, m), 0) / 100, prior_rev))
    cols = ["business_line", "deal_name", "month", "revenue", "prior_year_revenue"]
    assert_same_rows(campaign_views.reactivation_followup(splice, targets), pd.DataFrame(expected, columns=cols))


def test_new_deal_kpis(marts_of):
    new, rows = marts_of["new_deals"]
    earning = [r for r in rows if (_cents(r["revenue_since_activation"]) or 0) >= 1]
    expected = pd.DataFrame(
        [(len(rows), len(earning), len(rows) - len(earning), sum(_cents(r["revenue_since_activation"]) for r in earning) / 100)],
        columns=["new_deals", "earning", "idle", "earning_revenue"],
    )
    assert_same_rows(campaign_views.new_deal_kpis(new), expected)


def test_new_deal_kpis_of_an_empty_cohort_is_one_zero_row(marts_of):
    new, _ = marts_of["new_deals"]
    got = campaign_views.new_deal_kpis(new.limit(0)).collect()
    assert [tuple(r) for r in got] == [(0, 0, 0, 0.0)]


def test_brand_dsp_ranking(marts_of):
    brands, rows = marts_of["brand_coverage"]
    rev: dict = defaultdict(int)
    names: dict = defaultdict(set)
    for r in rows:
        dsp = r["dsp_group_name"] if r["dsp_group_name"] is not None else MISSING_LABEL
        rev[dsp] += _cents(r["rev_gross"]) or 0
        names[dsp].add(r["adomain"])
    order = sorted(rev, key=lambda d: (-rev[d], d))
    expected = pd.DataFrame([(d, rev[d] / 100, len(names[d]), i + 1) for i, d in enumerate(order)],
                            columns=["dsp_group_name", "revenue", "brands", "rank"])
    assert_same_rows(brand_views.brand_dsp_ranking(brands), expected)


@pytest.mark.parametrize("n", [1, 50, None])
def test_brand_top_n_keeps_whole_brands(marts_of, n):
    brands, rows = marts_of["brand_coverage"]

    def brand(r):
        return MISSING_LABEL if r["adomain"] in (None, "") else r["adomain"]

    totals: dict = defaultdict(int)
    for r in rows:
        totals[brand(r)] += _cents(r["rev_gross"]) or 0
    order = sorted(totals, key=lambda b: (-totals[b], b))
    kept = set(order if n is None else order[:n])
    expected = pd.DataFrame([r for r in rows if brand(r) in kept], columns=brands.columns)
    assert_same_rows(brand_views.brand_top_n(brands, n), expected)
