"""Exported views against plain re-computations from the mart rows, as read back from the CSV files."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from yieldlens import jobs
from yieldlens.functions.cleaning import number_text, ratio_text
from yieldlens.operators.filters import matching_terms
from yieldlens.plans import brand_views, builds, campaign_views, commercial_views, deal_views, exports, marts
from yieldlens.session import materialize
from yieldlens.sources.exports import read_export, write_export
from yieldlens.sources.tables import Sources


def new_folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="yieldlens-exports-"), "out")


def cent(value) -> Decimal:
    return Decimal(0) if value is None else Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, spark):
    return Sources(spark, data_dir(request.param))


def rounded(top: int, bottom: int, digits: int) -> str:
    """A quotient with fixed decimals, halves away from zero, from exact fractions."""
    exact = abs(Fraction(top, bottom)) * 10**digits
    units = int(exact + Fraction(1, 2))
    text = f"{units // 10**digits}.{units % 10**digits:0{digits}d}"
    return "-" + text if units and (top < 0) != (bottom < 0) else text


def test_ratio_text_is_rounded_once(spark):
    pairs = [(1, 8), (-1, 8), (1, 3), (-1, 1000), (0, 5), (5, 0), (49999999999, 10**13), (5, 1000), (10**18, 3), (-15, 1000), (7, -2)]
    df = spark.createDataFrame(pairs, "a long, b long").select("a", "b", ratio_text(F.col("a"), F.col("b")).alias("text"))
    assert {(r.a, r.b): r.text for r in df.collect()} == {(a, b): rounded(a, b, 2) if b else None for a, b in pairs}


def test_number_text(spark):
    numbers = {-0.004: "0.00", 0.125: "0.13", -0.125: "-0.13", 1.005: "1.01", 123456789012.5: "123456789012.50", 0.0: "0.00", None: None}
    df = spark.createDataFrame([(x,) for x in numbers], "x double").select("x", number_text("x").alias("text"))
    assert {r.x: r.text for r in df.collect()} == numbers


def test_export_keeps_text_order_and_header(spark):
    # Made-up names with everything that CSV could change.
    names = ["a,b", 'say "hi"', "two\nlines", "  spaces  ", "back\\slash", "#5", "é", "cr\rhere", "'", ""]
    folder = new_folder()
    df = spark.createDataFrame([(i, n, None) for i, n in enumerate(names)], "i int, `odd, name` string, nothing string")
    write_export(df, folder, [F.desc("i")])
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(files) == 1 and open(os.path.join(folder, files[0]), encoding="utf-8").readline() == 'i,"odd, name",nothing\n'
    assert [tuple(r) for r in read_export(spark, folder).collect()] == [(str(i), n, "") for i, n in reversed(list(enumerate(names)))]
    write_export(df.limit(0), folder, ["i"])
    assert read_export(spark, folder).columns == df.columns and read_export(spark, folder).isEmpty()
    write_export(df, folder, ["i"], most_rows=3_000_000)
    assert sorted(int(r.i) for r in read_export(spark, folder).collect()) == list(range(len(names)))


def test_commercial_export(spark, source):
    commercial = marts.commercial_activity(source)
    merged = {r.business_line: r.merged_line for r in source.line_rules.collect()}
    cells: dict = defaultdict(lambda: [Decimal(0), 0])
    for r in commercial.collect():
        line = merged.get(r.business_line) or r.business_line
        shown = zip((r.dsp_group_name, r.connection_type, r.product_category), ("—", "—", "Other"))
        cell = cells[tuple(missing if v is None else v for v, missing in shown), line, r.quarter]
        cell[0] += cent(r.rev_gross)
        cell[1] += r.impressions or 0

    def size(**at) -> Decimal:
        of = {"dsp": lambda k: k[0][0], "connection": lambda k: k[0][1], "product": lambda k: k[0][2], "line": lambda k: k[1]}
        return sum((v[0] for k, v in cells.items() if all(of[a](k) == b for a, b in at.items())), Decimal(0))

    def largest(values, **at_name) -> list:
        (name, at), = at_name.items()
        return sorted(values, key=lambda v: (-size(**at, **{name: v}), v))

    places = {k[0] for k in cells}
    rows = []
    for d in largest({p[0] for p in places}, dsp={}):
        for c in largest({p[1] for p in places if p[0] == d}, connection={"dsp": d}):
            products = largest({p[2] for p in places if p[:2] == (d, c)}, product={"dsp": d, "connection": c})
            rows += [((d, c, p), lambda k, at=(d, c, p): k[0] == at) for p in products]
            if len(products) > 1:
                rows.append(((d, c, "TOTAL"), lambda k, at=(d, c): k[0][:2] == at))
    rows += [(("Total", "All", p), lambda k, p=p: k[0][2] == p) for p in largest({p[2] for p in places}, product={})]
    rows.append((("Total", "All", "TOTAL"), lambda k: True))
    columns = [(line, q) for line in largest({k[1] for k in cells}, line={}) for q in sorted({k[2] for k in cells})] + [("Total", None)]
    expected = {}
    for i, (names, counts) in enumerate(rows):
        of_row = {k: v for k, v in cells.items() if counts(k)}
        for j, (line, q) in enumerate(columns):
            here = [v for k, v in of_row.items() if q is None or k[1:] == (line, q)]
            expected[i + 1, j + 1] = (*names, line, q, float(sum(v[0] for v in here)), sum(v[1] for v in here))
    found = exports.commercial_export(commercial, source.line_rules, new_folder()).collect()
    assert {(r.row_position, r.column_position): (*r[1:4], *r[5:]) for r in found} == expected and len(found) == len(expected)


def test_deal_metrics_export(source):
    deals = materialize(marts.consolidated_deals(source))
    sums: dict = defaultdict(lambda: [Decimal(0), 0, 0])
    for r in deals.collect():
        for period in (f"{r.quarter.year} Q{(r.quarter.month + 2) // 3}", "Total"):
            held = sums[r.account or "", r.ad_name or "", r.deal_id or "", period]
            for i, v in enumerate((cent(r.rev_gross), r.impressions or 0, r.outgoing_bids or 0)):
                held[i] += v
    expected = {k: (f"{rev:.2f}", str(imps), str(bids), rounded(100 * imps, bids, 2) + "%" if bids else "",
                    rounded(int(rev * 100) * 10, imps, 2) if imps else "") for k, (rev, imps, bids) in sums.items()}
    found = exports.deal_metrics_export(deals, new_folder()).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == expected and len(found) == len(expected)


def test_every_view_is_exported(spark, source):
    store = new_folder()
    builds.report_build(source, store)
    stored, _ = builds.load_marts(spark, store)
    folder = new_folder()
    written = {r.export: (r.rows, r.amount) for r in exports.view_exports(stored, folder).collect()}

    def expected(view, amount):
        rows = view.collect()
        return len(rows), pytest.approx(float(sum(cent(r[amount]) for r in rows)))

    deals, oa = stored["consolidated_deals"], stored["open_auction"]
    splice = campaign_views.splice_monthly(stored["monthly_baseline"], stored["monthly_followup"])
    leaves = {(r.dsp_group_name, r.connection_type, r.product_category or "Other") for r in stored["commercial_activity"].collect()}
    assert written == {
        "commercial": (len(leaves), expected(stored["commercial_activity"], "rev_gross")[1]),
        "dsp_overview": expected(deal_views.dsp_overview(deals).where("quarter is null"), "revenue"),
        "account_overview": expected(deal_views.account_overview(deals).where("quarter is null"), "revenue"),
        "deals": expected(deal_views.deal_overview(deals).where("quarter is null"), "revenue"),
        "open_auction": expected(deal_views.open_auction_overview(oa, deals).where("quarter is null"), "revenue"),
        "brands": expected(brand_views.brand_overview(stored["brand_coverage"]).where("quarter is null"), "revenue"),
        "weekly": expected(commercial_views.weekly_change(stored["weekly_revenue"]).where("not is_total"), "current_week"),
        "reactivation": expected(campaign_views.reactivation_targets(splice), "loss"),
        "new_deals": expected(stored["new_deals"], "revenue_since_activation"),
    }
    by_quarter = {(r.account, r.ad_name, r.deal_id, r.quarter): r.revenue for r in deal_views.deal_overview(deals).collect()}
    quarters = sorted({q for *_, q in by_quarter if q})
    for line in read_export(spark, f"{folder}/deals").collect():
        for q in quarters:
            assert line[f"revenue {exports.quarter_text(q)}"] == f"{cent(by_quarter.get((*line[:3], q))):.2f}"


def test_views_without_rows_are_exported_with_their_header(spark):
    empty = {name: spark.createDataFrame([], schema) for name, schema in builds.MART_SCHEMAS.items()}
    folder = new_folder()
    assert {(r.rows, r.amount) for r in exports.view_exports(empty, folder).collect()} == {(0, 0.0)}
    assert read_export(spark, f"{folder}/open_auction").columns == ["ad_name", "revenue", "qtd", "qoq_pct", "qoq_usd", "yoy_pct", "yoy_usd"]


def test_search_finds_literal_terms(spark):
    # Made-up names: pattern signs and letters outside ASCII.
    rows = [(1, "100%_off ÉTÉ", None), (2, "1000 off été", "x,00001,y"), (3, None, None), (4, "straße", "a_b")]
    df = spark.createDataFrame(rows, "id int, name string, ids string")
    found = {(r.term, r.id) for r in matching_terms(df, ["name", "ids"], [" 0%_O ", "Été", "_", "00001", "", "été", "OFF"]).collect()}
    assert found == {("0%_o", 1), ("été", 1), ("été", 2), ("_", 1), ("_", 4), ("00001", 2), ("off", 1), ("off", 2)}
    assert matching_terms(df, ["name"], [" "]).isEmpty()


def test_view_search(spark, source):
    found = jobs.view_search(spark, source.location).collect()
    oa, deals, new = (getattr(marts, n)(source) for n in ("open_auction", "consolidated_deals", "new_deals"))
    splice = campaign_views.splice_monthly(marts.monthly_baseline(source), marts.monthly_followup(source))
    brands: dict = defaultdict(Decimal)
    for r in marts.brand_coverage(source).collect():
        brands[r.dsp_group_name, r.adomain] += cent(r.rev_gross)
    entities = [("open_auction", None, None, r.ad_name, r.revenue, [r.ad_name])
                for r in deal_views.open_auction_overview(oa, deals).where("quarter is null").collect()]
    entities += [("brands", dsp, None, name, float(v), [name]) for (dsp, name), v in brands.items()]
    entities += [("reactivation", None, r.business_line, r.deal_name, r.loss, [r.deal_name, r.deal_ids])
                 for r in campaign_views.reactivation_targets(splice).collect()]
    entities += [("new_deals", r.dsp_group_name, r.business_line, r.deal_name, r.revenue_since_activation,
                  [r.deal_name, r.dsp_group_name, r.account, r.deal_ids]) for r in new.collect()]
    expected = [(term, *e[:5]) for term in ("travel", "00001") for e in entities if any(term in f.lower() for f in e[5] if f is not None)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected)) and expected
