"""Report calendar and vocabulary.

The build date (`as_of`) is an explicit argument everywhere; nothing reads the
wall clock. The values below are the defaults of a report build: the start of
the reporting range, the campaign calendar of the reactivation and new-deal
trackers, and the business-line names the marts filter on.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

D = dt.date


@dataclass(frozen=True)
class Vocabulary:
    """Business-line and source names that the marts select on (exact, case-sensitive)."""

    # Partner open-auction line: read alone by the open-auction mart, excluded from the deals mart.
    open_market_line: str = "Open Market - Exchange"
    # Partner house line: excluded from the monthly campaign marts and from new deals.
    house_line: str = "House PMP"
    # Partner curated line: the scope of the account overview.
    curated_line: str = "Curated Select - Exchange"
    # Line given to own private-market responses in the deals mart.
    own_pmp_line: str = "PMP Web - Own"
    # Source types of partner traffic carried in the response table.
    partner_source_types: tuple[str, ...] = ("partner-feed", "partner-sync")
    # Product-type prefix of own private-market responses in the deals mart.
    own_pmp_prefix: str = "P"
    # Lines whose deals the reactivation tracker follows.
    tracked_lines: tuple[str, ...] = (
        "Private Market - Exchange",
        "Curated Select - Exchange",
        "Open Market - Exchange",
    )
    # Scope rules of the commercial and weekly marts.
    reseller: str = "Reseller"
    direct_connection: str = "Direct"
    out_of_scope_line_words: tuple[str, ...] = ("Direct", "External")


@dataclass(frozen=True)
class Calendar:
    """Dates of one report build."""

    as_of: dt.date = D(2026, 8, 7)
    date_from: dt.date = D(2025, 1, 1)
    brand_from: dt.date = D(2025, 6, 1)
    baseline_from: dt.date = D(2025, 1, 1)
    baseline_to: dt.date = D(2026, 6, 30)
    prior_from: dt.date = D(2025, 7, 1)
    prior_to: dt.date = D(2025, 12, 31)
    cutover: dt.date = D(2026, 7, 1)
    peak_end: dt.date = D(2026, 1, 1)
    anchor_month: dt.date = D(2026, 6, 1)
    vocab: Vocabulary = field(default_factory=Vocabulary)

    @property
    def since(self) -> dt.date:
        """First day of the new-deal campaign (the cutover)."""
        return self.cutover


DEFAULT = Calendar()
MISSING_LABEL = "—"
