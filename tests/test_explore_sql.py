"""Breakdown queries and input checks against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same_rows, reference_sql, run_sql
from yieldlens.plans import checks
from yieldlens.sources.tables import Sources

QUERIES = {
    "bidder_lookup_conflicts": checks.bidder_lookup_conflicts,
    "correction_quarters": checks.correction_quarters,
    "deal_lifecycle": checks.deal_lifecycle,
    "late_revenue_share": checks.late_revenue_share,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    got = QUERIES[name](Sources(spark, path))
    assert_same_rows(got, run_sql(path, reference_sql(name)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_rows_agree_with_correction_quarters(spark, folder):
    src = Sources(spark, data_dir(folder))
    late = {(r["table_name"], r["quarter"]): r["late_rows"] for r in checks.late_revenue_share(src).collect() if r["late_rows"]}
    fresh = {(r["table_name"], r["quarter"]): r["new_rows"] for r in checks.correction_quarters(src).collect()}
    assert late == fresh
