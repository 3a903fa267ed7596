"""Declared schemas of the source tables.

Every source is read by name with one of these schemas; nothing is inferred
from values, so ids such as ``007`` stay text and money stays an exact
``decimal(18,6)``. Arrival times are wall-clock timestamps without a zone, so
comparisons with a build time do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 6)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_SIMPLE_TYPES = {
    "string": StringType(),
    "date": DateType(),
    "double": DoubleType(),
    "bigint": LongType(),
    "boolean": BooleanType(),
}


def columns_schema(spec: str) -> StructType:
    """A nullable schema from ``"name type, name type"`` with simple types; needs no Spark session."""
    fields = []
    for part in spec.split(","):
        name, dtype = part.split()
        fields.append(StructField(name, _SIMPLE_TYPES[dtype], True))
    return StructType(fields)


S = StringType()

BID_RESPONSES = _schema(
    ("date", DateType()),
    ("bidder_id", S),
    ("channel_id", S),
    ("source_type", S),
    ("product_type", S),
    ("product_category", S),
    ("deal_id", S),
    ("deal_name", S),
    ("adomain", S),
    ("net_imp_paid", MONEY),
    ("total_response_bids", LongType()),
    ("total_impressions", LongType()),
    ("ingested_at", TimestampNTZType()),
)

PARTNER_LEDGER = _schema(
    ("date", DateType()),
    ("dsp_group_name", S),
    ("channel_id", S),
    ("connection_type", S),
    ("business_line", S),
    ("product_category", S),
    ("account", S),
    ("deal_id", S),
    ("deal_name", S),
    ("adomain", S),
    ("revenue", MONEY),
    ("revenue_net", MONEY),
    ("total_response_bids", LongType()),
    ("total_impressions", LongType()),
    ("ingested_at", TimestampNTZType()),
)

ENRICHED_RESPONSES = _schema(
    ("date", DateType()),
    ("dsp_group_name", S),
    ("channel_id", S),
    ("product_type", S),
    ("deal_id", S),
    ("deal_name", S),
    ("buyer_name", S),
    ("adomain", S),
    ("revenue", MONEY),
    ("ingested_at", TimestampNTZType()),
)

DEMAND_DAILY = _schema(
    ("date", DateType()),
    ("connection_type", S),
    ("business_line", S),
    ("publisher_country", S),
    ("product_category", S),
    ("dsp_group_name", S),
    ("account", S),
    ("channel_id", S),
    ("revenue_gross", MONEY),
    ("total_impressions", LongType()),
    ("ingested_at", TimestampNTZType()),
)

BIDDER_LOOKUP = _schema(
    ("bidder_id", S),
    ("channel_name", S),
    ("dsp_group_name", S),
    ("dsp_name", S),
)

CHANNEL_RULES = _schema(
    ("channel_id", S),
    ("connection_type", S),
    ("override_mode", S),
    ("dsp_override", S),
    ("direct_for_dsp", S),
    ("is_partner", BooleanType()),
)

PRODUCT_RULES = _schema(
    ("product_prefix", S),
    ("business_line", S),
)

LINE_RULES = _schema(
    ("business_line", S),
    ("deal_type", S),
    ("merged_line", S),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "bid_responses": BID_RESPONSES,
    "partner_ledger": PARTNER_LEDGER,
    "enriched_responses": ENRICHED_RESPONSES,
    "demand_daily": DEMAND_DAILY,
    "bidder_lookup": BIDDER_LOOKUP,
    "channel_rules": CHANNEL_RULES,
    "product_rules": PRODUCT_RULES,
    "line_rules": LINE_RULES,
}

# The dated fact tables; each grows with data volume and carries `ingested_at`.
FACT_TABLES = ("bid_responses", "partner_ledger", "enriched_responses", "demand_daily")
