"""Views over the brand-coverage mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from yieldlens.functions.cleaning import cents, fill_missing
from yieldlens.operators.ranking import top_n_keys


def brand_dsp_ranking(brands: DataFrame) -> DataFrame:
    """DSPs ranked by total brand revenue (ties by name), with their distinct brands (NULL counted once)."""
    agg = brands.groupBy(fill_missing("dsp_group_name").alias("dsp_group_name")).agg(
        F.sum(cents("rev_gross")).alias("_rev"),
        F.count_distinct(F.struct("adomain")).cast("long").alias("brands"),
    )
    # One row per DSP: the ranking window covers a short list.
    w = Window.orderBy(F.col("_rev").desc_nulls_last(), F.col("dsp_group_name"))
    return agg.select("dsp_group_name", F.col("_rev").cast("double").alias("revenue"), "brands",
                      F.row_number().over(w).cast("long").alias("rank"))


def chosen_dsp(brands: DataFrame, dsp: str | None) -> DataFrame:
    """One row naming the DSP to show: ``dsp`` if it has rows, else the largest (ties by name)."""
    totals = brands.groupBy("dsp_group_name").agg(F.sum(cents("rev_gross")).alias("_rev"))
    preferred = F.coalesce(F.col("dsp_group_name") == F.lit(dsp), F.lit(False)) if dsp is not None else F.lit(False)
    return totals.orderBy(preferred.desc(), F.col("_rev").desc_nulls_last(), F.col("dsp_group_name").asc_nulls_last()).limit(1).select(
        "dsp_group_name"
    )


def brand_overview(brands: DataFrame, dsp: str | None = "Avrelo") -> DataFrame:
    """Brand revenue by quarter and in total (quarter NULL) for one DSP."""
    pick = chosen_dsp(brands, dsp)
    rows = brands.join(F.broadcast(pick.withColumnRenamed("dsp_group_name", "_pick")),
                       brands["dsp_group_name"].eqNullSafe(F.col("_pick")), "left_semi")
    df = rows.select("dsp_group_name", fill_missing("adomain").alias("adomain"), "quarter", "rev_gross")
    sets = df.groupingSets([["dsp_group_name", "adomain", "quarter"], ["dsp_group_name", "adomain"]],
                           "dsp_group_name", "adomain", "quarter").agg(F.sum(cents("rev_gross")).alias("_rev"))
    return sets.select("dsp_group_name", "adomain", "quarter", F.col("_rev").cast("double").alias("revenue"))


def brand_top_n(brands: DataFrame, n: int | None = 50) -> DataFrame:
    """All rows of the ``n`` brands with the largest total revenue (NULL and '' are one brand).

    The kept keys number at most ``n``, so they are broadcast to the semi-join.
    """
    if n is None:
        return brands
    key = fill_missing("adomain", ("",))
    top = top_n_keys(brands.withColumn("_cents", cents("rev_gross")), key, "_cents", n)
    return brands.join(F.broadcast(top), key == F.col("_key"), "left_semi")
