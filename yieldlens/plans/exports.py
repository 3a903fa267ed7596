"""Exports of the report views as CSV files, and what they hold as read back."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from yieldlens.config import DEFAULT, Calendar
from yieldlens.functions.cleaning import cents, fill_missing, number_text, ratio_text
from yieldlens.functions.periods import period_label
from yieldlens.operators.joins import join_null_safe
from yieldlens.operators.ranking import hierarchy_order
from yieldlens.operators.rules import attach_line_rules, merged_line
from yieldlens.plans import brand_views, campaign_views, commercial_views, deal_views
from yieldlens.session import materialize
from yieldlens.sources.exports import read_export, write_export


def quarter_text(quarter: dt.date) -> str:
    """The label that ``period_label`` gives a quarter."""
    return f"{quarter.year} Q{(quarter.month + 2) // 3}"


def quarter_of_text(text: str) -> dt.date:
    year, number = text.split(" Q")
    return dt.date(int(year), 3 * int(number) - 2, 1)


ROW_KEYS = ["dsp_group_name", "connection_type", "product"]


def commercial_rows(cells: DataFrame) -> DataFrame:
    """Each cell once in every row of the commercial view that counts it.

    ``block`` 0 has the products of each DSP and connection, and their sum with
    product NULL. Block 1 has the products over everything and the grand total.
    """
    def row(block: int, *keys: Column) -> Column:
        return F.struct(F.lit(block).alias("block"), *[key.cast("string").alias(name) for name, key in zip(ROW_KEYS, keys)])

    dsp, connection, product = map(F.col, ROW_KEYS)
    nothing, total, every = F.lit(None), F.lit("Total"), F.lit("All")
    rows = F.array(row(0, dsp, connection, product), row(0, dsp, connection, nothing), row(1, total, every, product), row(1, total, every, nothing))
    return cells.select(F.explode(rows).alias("row"), *[c for c in cells.columns if c not in ROW_KEYS]).select("row.*", "*").drop("row")


def commercial_positions(rows: DataFrame) -> DataFrame:
    """The place of every displayed row, counted from 1.

    DSPs go by revenue, within them connections, and within these products;
    a sum stands behind its products, and only if there are several.
    """
    keys = ["block", *ROW_KEYS]
    sized = rows.groupBy(*keys).agg(F.sum(F.when(F.col("product").isNotNull(), F.col("revenue"))).alias("size"))
    products = F.count("product").over(Window.partitionBy(*keys[:-1]))
    shown = sized.withColumn("products", products).filter((F.col("block") == 1) | F.col("product").isNotNull() | (F.col("products") > 1))
    # One row per displayed line. Both blocks have the same revenue, so that the first stays first.
    place = F.row_number().over(Window.orderBy(*hierarchy_order(keys, "size")))
    return shown.select(*keys, place.cast("long").alias("row_position"))


def commercial_export(commercial: DataFrame, line_rules: DataFrame, folder: str) -> DataFrame:
    """Write the commercial view as CSV in display order, and return its cells as read back.

    Every displayed row is a revenue and an impressions line. There is a column
    per merged line and quarter, with the largest lines first, and one for the total.
    """
    named = attach_line_rules(commercial, line_rules).select(
        fill_missing("dsp_group_name").alias("dsp_group_name"), fill_missing("connection_type").alias("connection_type"),
        F.coalesce("product_category", F.lit("Other")).alias("product"), fill_missing(merged_line()).alias("line"), "quarter", "rev_gross", "impressions")
    cells = materialize(named.groupBy(*ROW_KEYS, "line", "quarter").agg(
        F.sum(cents("rev_gross")).alias("revenue"), F.sum("impressions").alias("impressions")))
    lines = [r["line"] for r in cells.groupBy("line").agg(F.sum("revenue").alias("size")).orderBy(F.desc("size"), "line").collect()]
    quarters = [r["quarter"] for r in cells.select("quarter").distinct().orderBy("quarter").collect()]
    columns = [f"{line} | {quarter_text(q)}" for line in lines for q in quarters] + ["Total"]

    rows = commercial_rows(cells)
    column = F.explode(F.array(F.concat("line", F.lit(" | "), period_label("quarter", "quarter")), F.lit("Total")))
    keys = ["block", *ROW_KEYS, "metric"]
    values = rows.select(*keys[:-1], column.alias("column"), F.col("revenue").cast("decimal(38,2)"), F.col("impressions").cast("decimal(38,2)")).unpivot(
        [*keys[:-1], "column"], ["revenue", "impressions"], "metric", "value")
    wide = values.groupBy(*keys).pivot("column", columns).agg(F.sum("value")).toDF(*keys, *[f"c{i}" for i in range(len(columns))])
    placed = join_null_safe(wide, commercial_positions(rows), keys[:-1])
    whole = F.col("metric") == "impressions"
    texts = [F.when(whole, number_text(value, 0)).otherwise(number_text(value)) for value in (F.coalesce(f"c{i}", F.lit(0)) for i in range(len(columns)))]
    lines_out = placed.select("row_position", *ROW_KEYS[:2], F.coalesce("product", F.lit("TOTAL")).alias("product"), "metric", *texts)
    write_export(lines_out.toDF("row", *ROW_KEYS, "metric", *columns), folder, [F.col("row"), F.col("metric").desc()])
    return read_commercial_export(commercial.sparkSession, folder)


def read_commercial_export(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and impressions of every row and column of an exported commercial view."""
    file = read_export(spark, folder)
    columns = file.columns[5:]
    cells = []
    for i, name in enumerate(columns):
        line, quarter = name.rsplit(" | ", 1) if i < len(columns) - 1 else (name, None)
        cells.append(F.struct(F.lit(i + 1).cast("long").alias("column_position"), F.lit(line).alias("line"),
                              F.lit(quarter and quarter_of_text(quarter)).cast("date").alias("quarter"), F.col(f"c{i}").alias("value")))
    place = ["row_position", *ROW_KEYS, "column_position", "line", "quarter"]
    long = file.toDF("row_position", *ROW_KEYS, "metric", *[f"c{i}" for i in range(len(columns))]).select(
        F.col("row_position").cast("long"), *ROW_KEYS, "metric", F.explode(F.array(*cells)).alias("cell")).select("*", "cell.*")
    return long.groupBy(*place).agg(F.max(F.when(F.col("metric") == "revenue", F.col("value").cast("double"))).alias("revenue"),
                                    F.max(F.when(F.col("metric") == "impressions", F.col("value").cast("long"))).alias("impressions"))


def deal_metrics_export(deals: DataFrame, folder: str) -> DataFrame:
    """Write the metrics of every deal, per quarter and in total, as CSV, and return the lines as read back.

    Win rate and eCPM come from the sums of their line. They are blank without
    bids or impressions.
    """
    keys = deal_views.DEAL_KEYS
    rows = deal_views.deal_keyed(deals)
    sets = rows.groupingSets([[*keys, "quarter"], keys], *keys, "quarter").agg(
        F.coalesce(F.sum(cents("rev_gross")), F.lit(0)).alias("revenue"), F.coalesce(F.sum("impressions"), F.lit(0)).alias("impressions"),
        F.coalesce(F.sum("outgoing_bids"), F.lit(0)).alias("bids"))
    revenue, impressions, bids = map(F.col, ("revenue", "impressions", "bids"))
    lines = sets.select(
        *keys, F.coalesce(period_label("quarter", "quarter"), F.lit("Total")).alias("period"),
        number_text(revenue).alias("revenue"), impressions.cast("string").alias("impressions"), bids.cast("string").alias("bids"),
        F.concat(ratio_text(100 * impressions.cast("decimal(20,0)"), bids), F.lit("%")).alias("win_rate"),
        # Revenue in cents times ten is revenue times a thousand.
        ratio_text((revenue * 100).cast("decimal(30,0)") * 10, impressions).alias("ecpm"))
    write_export(lines, folder, [F.col(k) for k in (*keys, "period")], deals.count() * 2)
    return read_export(deals.sparkSession, folder)


# Columns that are blank where they are undefined; absent sums are 0.
RATIOS = ("avg_per_deal", "qoq_pct", "qoq_usd", "yoy_pct", "yoy_usd", "change_pct")


def value_text(df: DataFrame, name: str, measure: str) -> Column:
    """A measure as text: counts whole, money in cents, shares with six decimals."""
    value = F.col(f"`{name}`")
    if dict(df.dtypes)[name] == "bigint":
        return F.coalesce(value, F.lit(0)).cast("string").alias(name)
    digits = 6 if measure.endswith("_pct") else 2
    return number_text(value if measure in RATIOS else F.coalesce(value, F.lit(0.0)), digits).alias(name)


def entity_lines(view: DataFrame, keys: Sequence[str], measures: Sequence[str], by_period: Sequence[str] = (),
                 periods: Mapping[dt.date, str] | None = None, period: str = "quarter") -> DataFrame:
    """A view with one row per entity and period, and one without period for the whole, as one line per entity.

    ``measures`` are taken from the row of the whole, ``by_period`` from the
    others, with a column for each of the labelled ``periods``.
    """
    cells = {f"{m} {label}": (m, F.col(period) == F.lit(p)) for p, label in (periods or {}).items() for m in by_period}
    cells |= {m: (m, F.col(period).isNull()) for m in measures}
    found = view.groupBy(*keys).agg(*[F.max(F.when(at, F.col(m))).alias(name) for name, (m, at) in cells.items()])
    return found.select(*keys, *[value_text(found, name, m) for name, (m, _) in cells.items()])


class Export(NamedTuple):
    """One exported view: its lines, how many of its columns name the entity, and the column that is summed up."""

    lines: DataFrame
    keys: int
    amount: str


def exported_views(m: Mapping[str, DataFrame], cal: Calendar = DEFAULT) -> dict[str, Export]:
    """The lines of every exported view, computed from the stored marts ``m``."""
    def labels(df: DataFrame, column: str, style: str) -> dict[dt.date, str]:
        found = df.select(column, period_label(column, style).alias("label")).filter(F.col(column).isNotNull()).distinct()
        return dict(found.orderBy(column).collect())

    quarters = labels(m["consolidated_deals"], "quarter", "quarter")
    deals, splice = m["consolidated_deals"], campaign_views.splice_monthly(m["monthly_baseline"], m["monthly_followup"], cal)
    growth = ["qtd", "qoq_pct", "qoq_usd", "yoy_pct", "yoy_usd"]

    leaves = commercial_views.commercial_subtotals(m["commercial_activity"]).filter("level = 'leaf'").drop("level")
    leaves = leaves.select(*[fill_missing(k).alias(k) for k in ROW_KEYS], "quarter", "rev_gross", "impressions")
    commercial = leaves.groupingSets([[*ROW_KEYS, "quarter"], ROW_KEYS], *ROW_KEYS, "quarter").agg(
        F.sum(cents("rev_gross")).cast("double").alias("revenue"), F.sum("impressions").alias("impressions"))

    targets = campaign_views.reactivation_targets(splice, cal=cal)
    months = campaign_views.reactivation_followup(splice, targets, cal=cal).select("business_line", "deal_name", "month", "revenue")
    of_target = ["business_line", "deal_name"]
    reactivation = entity_lines(months.unionByName(targets, allowMissingColumns=True), of_target, ["peak", "anchor", "loss"], ["revenue"],
                                labels(splice, "month", "iso_month"), "month").join(targets.select(*of_target, "deal_ids"), of_target)

    weekly = commercial_views.weekly_change(m["weekly_revenue"]).filter("not is_total")
    changes = ["current_week", "previous_week", "change_usd", "change_pct"]
    names = ["deal_name", "activation_date", "last_seen", "dsp_group_name", "account", "business_line", "deal_ids"]
    new = m["new_deals"]
    entities = ["revenue", "deals", "avg_per_deal"]
    return {
        "commercial": Export(entity_lines(commercial, ROW_KEYS, ["revenue", "impressions"], ["revenue", "impressions"],
                                          labels(m["commercial_activity"], "quarter", "quarter")), 3, "revenue"),
        "dsp_overview": Export(entity_lines(deal_views.dsp_overview(deals), ["dsp_group_name"], entities, entities, quarters), 1, "revenue"),
        "account_overview": Export(entity_lines(deal_views.account_overview(deals, cal.vocab.curated_line), ["account"], entities, entities, quarters), 1, "revenue"),
        "deals": Export(entity_lines(deal_views.deal_overview(deals), [*deal_views.DEAL_KEYS, "first_dsp"], ["revenue", "impressions", "bids", *growth],
                                     ["revenue", "impressions", "bids"], quarters), 3, "revenue"),
        "open_auction": Export(entity_lines(deal_views.open_auction_overview(m["open_auction"], deals), ["ad_name"], ["revenue", *growth],
                                            ["revenue"], quarters), 1, "revenue"),
        "brands": Export(entity_lines(brand_views.brand_overview(m["brand_coverage"]), ["dsp_group_name", "adomain"], ["revenue"], ["revenue"],
                                      labels(m["brand_coverage"], "quarter", "quarter")), 2, "revenue"),
        "weekly": Export(weekly.select("business_line", *[value_text(weekly, c, c) for c in changes]), 1, "current_week"),
        "reactivation": Export(reactivation, 2, "loss"),
        "new_deals": Export(new.select(*names, *[value_text(new, c, c) for c in ("revenue_since_activation", "active_days")]), 1, "revenue_since_activation"),
    }


def view_exports(m: Mapping[str, DataFrame], folder: str, cal: Calendar = DEFAULT) -> DataFrame:
    """Write every exported view to its own folder of CSV, and return (export, rows, amount) as read back."""
    spark = m["consolidated_deals"].sparkSession
    most_rows = max(mart.count() for mart in m.values())
    written = []
    for name, export in exported_views(m, cal).items():
        write_export(export.lines, f"{folder}/{name}", [F.col(c) for c in export.lines.columns[:export.keys]], most_rows)
        amount = F.coalesce(F.sum(F.col(export.amount).cast("decimal(38,2)")), F.lit(0)).cast("double")
        written.append((name, *read_export(spark, f"{folder}/{name}").agg(F.count("*"), amount).first()))
    return spark.createDataFrame(written, "export string, rows bigint, amount double")
