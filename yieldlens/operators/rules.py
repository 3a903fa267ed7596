"""Rule-driven resolution of DSP, business line, connection type and deal type.

The rule tables are configuration: a channel table (DSP overrides, connection
type, direct relabelling, partner flag), a product-prefix table (own business
line) and a line table (deal type and merged display line). They are applied
as equi-joins, broadcast behind a size check, and the prefix rules as one CASE
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlens.operators.joins import broadcast_if_small


def attach_channel_rules(df: DataFrame, channel_rules: DataFrame, channel_col: str = "channel_id", prefix: str = "cr_") -> DataFrame:
    """Left-join the channel rules on the exact channel id; columns come back prefixed.

    Channels without a rule get NULL rule values and ``is_partner`` false.
    The rule table is unique on its channel id, so the join never multiplies rows.
    """
    rules = channel_rules.select(
        F.col("channel_id").alias(f"{prefix}channel_id"),
        F.col("connection_type").alias(f"{prefix}connection_type"),
        F.col("override_mode").alias(f"{prefix}override_mode"),
        F.col("dsp_override").alias(f"{prefix}dsp_override"),
        F.col("direct_for_dsp").alias(f"{prefix}direct_for_dsp"),
        F.col("is_partner").alias(f"{prefix}is_partner_raw"),
    )
    out = df.join(broadcast_if_small(rules), df[channel_col] == rules[f"{prefix}channel_id"], "left")
    return out.withColumn(f"{prefix}is_partner", F.coalesce(F.col(f"{prefix}is_partner_raw"), F.lit(False))).drop(
        f"{prefix}is_partner_raw", f"{prefix}channel_id"
    )


def attach_bidder_lookup(df: DataFrame, bidder_lookup: DataFrame) -> DataFrame:
    """Left-join the (bidder, channel) lookup; adds ``map_group`` and ``map_name``.

    A key listed twice in the lookup yields two rows; NULL keys never match.
    """
    lookup = bidder_lookup.select(
        F.col("bidder_id").alias("lk_bidder_id"),
        F.col("channel_name").alias("lk_channel_name"),
        F.col("dsp_group_name").alias("map_group"),
        F.col("dsp_name").alias("map_name"),
    )
    cond = (df["bidder_id"] == lookup["lk_bidder_id"]) & (df["channel_id"] == lookup["lk_channel_name"])
    return df.join(broadcast_if_small(lookup), cond, "left").drop("lk_bidder_id", "lk_channel_name")


def resolve_dsp(override_mode: Column, dsp_override: Column, mapped_group: Column, mapped_name: Column) -> Column:
    """DSP of a response: channel override ('always', or 'if_unmapped' when the mapped group is NULL),
    else the mapped group, else the mapped DSP name."""
    return (
        F.when(override_mode == F.lit("always"), dsp_override)
        .when((override_mode == F.lit("if_unmapped")) & mapped_group.isNull(), dsp_override)
        .otherwise(F.coalesce(mapped_group, mapped_name))
    )


def _prefix_case(col: Column, rules: list[tuple[str, str]]) -> Column:
    expr = None
    # Longest prefix first, so the result does not depend on the table's row order.
    for prefix, line in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        cond = col.startswith(F.lit(prefix))
        expr = F.when(cond, F.lit(line)) if expr is None else expr.when(cond, F.lit(line))
    return expr if expr is not None else F.lit(None).cast("string")


def attach_product_line(df: DataFrame, product_rules: DataFrame, product_col: str = "product_type", out_col: str = "business_line") -> DataFrame:
    """Own business line from the longest case-sensitive product-type prefix that matches; NULL if none.

    The rules are configuration, written by hand. They are read anew for every plan.
    """
    rules = product_rules.where(F.col("product_prefix").isNotNull()).select("product_prefix", "business_line").collect()
    return df.withColumn(out_col, _prefix_case(F.col(product_col), [tuple(r) for r in rules]))


def attach_line_rules(df: DataFrame, line_rules: DataFrame, line_col: str = "business_line") -> DataFrame:
    """Left-join the line rules on the exact line; adds ``deal_type`` and ``merged_line``."""
    rules = line_rules.select(
        F.col("business_line").alias("lr_line"), F.col("deal_type"), F.col("merged_line")
    )
    return df.join(broadcast_if_small(rules), df[line_col] == rules["lr_line"], "left").drop("lr_line")


def merged_line(line_col: str = "business_line") -> Column:
    """Display line: the rule's merged line when set, else the raw line (after attach_line_rules)."""
    return F.coalesce(F.col("merged_line"), F.col(line_col))
